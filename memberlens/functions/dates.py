"""Date and time text: style detection, strict parsing and calendar names, as Columns.

A raw value is first trimmed of surrounding white space and then must match one of the
23 styles *in full*.  Years have four digits; month, day and hour may have one digit;
minutes and seconds have two.  A missing year is 1970, a missing date 1970-01-01, a
missing day 1 and missing time parts 0.  Parsing builds the value from its parts with
``try_make_timestamp_ntz``, so impossible dates and times give NULL, no time zone is
involved, and a bad value never fails a task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_D1 = r"(\d{1,2})"
_Y = r"(\d{4})"
_HMS = r"(\d{1,2}):(\d{2}):(\d{2})"
_HM = r"(\d{1,2}):(\d{2})"

_SP = " "

# The 23 styles: (style name, full-match pattern, the parts its groups hold in order).
# Parts: y year, M month, d day, H hour, m minute, s second.
STYLES: tuple[tuple[str, str, str], ...] = (
    ("yyyy-MM-dd HH:mm:ss", rf"{_Y}-{_D1}-{_D1}{_SP}{_HMS}", "yMdHms"),
    ("yyyy-MM-dd HH:mm", rf"{_Y}-{_D1}-{_D1}{_SP}{_HM}", "yMdHm"),
    ("yyyy-MM-dd", rf"{_Y}-{_D1}-{_D1}", "yMd"),
    ("yyyy-MM", rf"{_Y}-{_D1}", "yM"),
    ("MM-dd HH:mm:ss", rf"{_D1}-{_D1}{_SP}{_HMS}", "MdHms"),
    ("MM-dd HH:mm", rf"{_D1}-{_D1}{_SP}{_HM}", "MdHm"),
    ("MM-dd", rf"{_D1}-{_D1}", "Md"),
    ("yyyy/MM/dd HH:mm:ss", rf"{_Y}/{_D1}/{_D1}{_SP}{_HMS}", "yMdHms"),
    ("yyyy/MM/dd HH:mm", rf"{_Y}/{_D1}/{_D1}{_SP}{_HM}", "yMdHm"),
    ("yyyy/MM/dd", rf"{_Y}/{_D1}/{_D1}", "yMd"),
    ("yyyy/MM", rf"{_Y}/{_D1}", "yM"),
    ("MM/dd HH:mm:ss", rf"{_D1}/{_D1}{_SP}{_HMS}", "MdHms"),
    ("MM/dd HH:mm", rf"{_D1}/{_D1}{_SP}{_HM}", "MdHm"),
    ("MM/dd", rf"{_D1}/{_D1}", "Md"),
    ("yyyy年MM月dd日 HH:mm:ss", rf"{_Y}年{_D1}月{_D1}日{_SP}{_HMS}", "yMdHms"),
    ("yyyy年MM月dd日 HH:mm", rf"{_Y}年{_D1}月{_D1}日{_SP}{_HM}", "yMdHm"),
    ("yyyy年MM月dd日", rf"{_Y}年{_D1}月{_D1}日", "yMd"),
    ("yyyy年MM月", rf"{_Y}年{_D1}月", "yM"),
    ("MM月dd日 HH:mm:ss", rf"{_D1}月{_D1}日{_SP}{_HMS}", "MdHms"),
    ("MM月dd日 HH:mm", rf"{_D1}月{_D1}日{_SP}{_HM}", "MdHm"),
    ("MM月dd日", rf"{_D1}月{_D1}日", "Md"),
    ("HH:mm:ss", _HMS, "Hms"),
    ("HH:mm", _HM, "Hm"),
)

# A log time: exactly yyyy-MM-dd HH:mm:ss with two-digit fields.
LOG_TIME = ("yyyy-MM-dd HH:mm:ss", r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", "yMdHms")

# Defaults of parts a style does not carry.
_DEFAULTS = {"y": 1970, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}

# Weekday names, Monday first.
WEEKDAY_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEKDAY_SHORT = ("Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun.")
WEEKDAY_CN = ("星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日")


def trimmed(col: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def detect_style(text: Column, styles=STYLES) -> Column:
    """Name of the style whose shape ``text`` has in full, else NULL."""
    out = None
    for name, pattern, _ in styles:
        hit = text.rlike(f"^{pattern}$")
        out = F.when(hit, F.lit(name)) if out is None else out.when(hit, F.lit(name))
    return out


def _part(text: Column, style: Column, styles, part: str) -> Column:
    """One date part of ``text``, read with the pattern of its detected ``style``."""
    out = None
    for name, pattern, parts in styles:
        if part in parts:
            value = F.regexp_extract(text, f"^{pattern}$", parts.index(part) + 1).cast("int")
        else:
            value = F.lit(_DEFAULTS[part])
        hit = style == F.lit(name)
        out = F.when(hit, value) if out is None else out.when(hit, value)
    return out


def parse_styled(text: Column, styles=STYLES, style: Column | None = None) -> Column:
    """Strictly parse ``text`` (already trimmed) in any of ``styles`` as ``timestamp_ntz``.

    ``style`` is the already detected style of ``text``, if at hand; each part is then
    read with one regular expression instead of trying every style again.
    """
    if style is None:
        style = detect_style(text, styles)
    y, mo, d, h, mi, s = (_part(text, style, styles, p) for p in "yMdHms")
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    # make_timestamp rolls a second of 60 into the next minute; a time text may not.
    return F.when(s < 60, ts)


_WRITTEN = {"yyyy": F.year, "MM": F.month, "dd": F.dayofmonth, "HH": F.hour, "mm": F.minute, "ss": F.second}


def styled_text(ts: Column, style: str) -> Column:
    """A ``timestamp_ntz`` written in ``style``, made of yyyy, MM, dd, HH, mm, ss and other signs than ASCII letters.

    Built from the time's own parts: ``date_format`` would move times that the session's time zone skips.
    """
    parts = re.findall("|".join(_WRITTEN) + "|.", style)
    if any(re.fullmatch("[A-Za-z]", p) for p in parts):
        raise ValueError(f"unknown letters in date style {style!r}")
    return F.concat(*[F.lpad(_WRITTEN[p](ts).cast("string"), len(p), "0") if p in _WRITTEN else F.lit(p) for p in parts])


def weekday_number(ts: Column) -> Column:
    """Weekday 1 (Monday) to 7 (Sunday)."""
    return F.weekday(ts) + 1


def weekday_name(ts: Column, names) -> Column:
    """Weekday name from a Monday-first list of seven names."""
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), weekday_number(ts)))
