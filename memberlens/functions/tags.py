"""Tags: declarative member predicates over profile fields, compiled to Spark Columns.

A tag is ``(name, value, type)`` as the tag page sends it.  ``name`` is a profile column
(``order_count``) or its camelCase form (``orderCount``); ``type`` is one of

* ``match``      the field equals the value,
* ``notMatch``   an exclusion: members whose field equals the value are left out,
* ``rangeGte``   the field is at least the value,
* ``rangeLte``   the field is at most the value,
* ``rangeBoth``  ``"lo-hi"``, both bounds inclusive (a reversed range matches nothing),
* ``exists``     the field has a value (the value text is ignored).

Values arrive as text and are converted to the field's type here, on the driver, before
any Column is built, so a bad value is reported instead of failing a Spark task.  On an
array field a test holds if any element passes.  A NULL field fails every test.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_TYPES = ("match", "notMatch", "rangeGte", "rangeLte", "rangeBoth", "exists")

# Profile column -> (camelCase tag name, value kind).  Kinds: int, long, decimal, date,
# string, and the array kinds long[] and date[].
FIELDS: dict[str, tuple[str, str]] = {
    "member_id": ("memberId", "long"),
    "phone": ("phone", "string"),
    "sex": ("sex", "int"),
    "channel": ("channel", "int"),
    "sub_open_id": ("subOpenId", "string"),
    "address": ("address", "long"),
    "reg_time": ("regTime", "date"),
    "order_count": ("orderCount", "long"),
    "order_time": ("orderTime", "date"),
    "order_money": ("orderMoney", "decimal"),
    "fav_goods": ("favGoods", "long[]"),
    "free_coupon_time": ("freeCouponTime", "date"),
    "coupon_times": ("couponTimes", "date[]"),
    "charge_money": ("chargeMoney", "decimal"),
    "over_time": ("overTime", "long"),
    "feedback": ("feedBack", "int"),
}

# Accepted tag names (snake_case column or camelCase form) -> profile column.
FIELD_NAMES: dict[str, str] = {}
for _column, (_camel, _kind) in FIELDS.items():
    FIELD_NAMES[_column] = _column
    FIELD_NAMES[_camel] = _column

_INT_RE = re.compile(r"-?[0-9]+")
# Most digits before and after the point that a money value may have to be compared exactly.
MONEY_DIGITS, MONEY_DECIMALS = 26, 10
_DEC_RE = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_INT_BOUNDS = {"int": 2**31, "long": 2**63}


def convert_value(kind: str, text: Any):
    """Convert tag value ``text`` to the Python value of a field of ``kind``.

    Raises ``ValueError`` when the text is not a valid value of that kind.
    """
    base = kind.rstrip("[]")
    if isinstance(text, bool) or text is None:
        raise ValueError(f"not a {base} value: {text!r}")
    if isinstance(text, (int, float)):
        text = json.dumps(text)
    if not isinstance(text, str):
        raise ValueError(f"not a {base} value: {text!r}")
    if base in _INT_BOUNDS:
        if not _INT_RE.fullmatch(text):
            raise ValueError(f"not an integer: {text!r}")
        value = int(text)
        bound = _INT_BOUNDS[base]
        if not -bound <= value < bound:
            raise ValueError(f"out of range: {text!r}")
        return value
    if base == "decimal":
        if not _DEC_RE.fullmatch(text):
            raise ValueError(f"not a number: {text[:60]!r}")
        whole, _, part = text.lstrip("+-").partition(".")
        if len(whole.lstrip("0")) > MONEY_DIGITS or len(part) > MONEY_DECIMALS:
            raise ValueError(f"number out of range: {text[:60]!r}")
        return _decimal.Decimal(text)
    if base == "date":
        if not _DATE_RE.fullmatch(text):
            raise ValueError(f"not a yyyy-MM-dd date: {text!r}")
        return _dt.date.fromisoformat(text)
    if base == "string":
        if any("\ud800" <= c <= "\udfff" for c in text):
            raise ValueError("text holds half a character pair")
        return text
    raise ValueError(f"unknown kind {kind!r}")


def split_range(kind: str, text: Any) -> tuple[Any, Any]:
    """Split ``"lo-hi"`` at the first hyphen that leaves two valid values of ``kind``."""
    if not isinstance(text, str):
        raise ValueError(f"not a range: {text!r}")
    for i, ch in enumerate(text):
        if ch != "-":
            continue
        try:
            return convert_value(kind, text[:i]), convert_value(kind, text[i + 1 :])
        except ValueError:
            continue
    raise ValueError(f"not a lo-hi range: {text!r}")


@dataclass(frozen=True)
class Tag:
    """One converted tag.  ``value`` holds the bound(s): a scalar, or ``(lo, hi)`` for ranges."""

    field: str
    type: str
    value: Any = None

    @staticmethod
    def parse(name: Any, value: Any, type_: Any) -> "Tag":
        """Validate and convert a tag as sent by the tag page; raises ``ValueError``."""
        if not isinstance(name, str) or name not in FIELD_NAMES:
            raise ValueError(f"unknown field {name!r}")
        if not isinstance(type_, str) or type_ not in TAG_TYPES:
            raise ValueError(f"unknown tag type {type_!r}")
        field = FIELD_NAMES[name]
        kind = FIELDS[field][1]
        if type_ == "exists":
            return Tag(field, type_, None)
        if type_ == "rangeBoth":
            return Tag(field, type_, split_range(kind, value))
        return Tag(field, type_, convert_value(kind, value))

    @property
    def kind(self) -> str:
        return FIELDS[self.field][1]

    @property
    def positive(self) -> bool:
        return self.type != "notMatch"

    def _element_test(self, x: Column) -> Column:
        if self.type in ("match", "notMatch"):
            return x == F.lit(self.value)
        if self.type == "rangeGte":
            return x >= F.lit(self.value)
        if self.type == "rangeLte":
            return x <= F.lit(self.value)
        if self.type == "rangeBoth":
            lo, hi = self.value
            return (x >= F.lit(lo)) & (x <= F.lit(hi))
        return x.isNotNull()

    def _sql_literal(self, v) -> str:
        base = self.kind.rstrip("[]")
        if base == "int":
            return str(int(v))
        if base == "long":
            return f"{int(v)}L"
        if base == "decimal":
            return f"{v:f}BD"
        if base == "date":
            return f"DATE'{v.isoformat()}'"
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"

    def _element_sql(self, x: str) -> str:
        if self.type in ("match", "notMatch"):
            return f"{x} = {self._sql_literal(self.value)}"
        if self.type == "rangeGte":
            return f"{x} >= {self._sql_literal(self.value)}"
        if self.type == "rangeLte":
            return f"{x} <= {self._sql_literal(self.value)}"
        if self.type == "rangeBoth":
            lo, hi = self.value
            return f"({x} >= {self._sql_literal(lo)} AND {x} <= {self._sql_literal(hi)})"
        return f"{x} IS NOT NULL"

    def test_sql(self) -> str:
        """The never-NULL test as Spark SQL text over the profile column."""
        c = f"`{self.field}`"
        raw = f"exists({c}, x -> {self._element_sql('x')})" if self.kind.endswith("[]") else self._element_sql(c)
        return f"coalesce({raw}, false)"

    def raw_test(self, column: Column | None = None) -> Column:
        """The tag's test as a Column that may be NULL where the field is NULL.

        For ``notMatch`` the test is equality: the member is excluded when it holds.
        """
        c = F.col(self.field) if column is None else column
        if self.kind.endswith("[]"):
            return F.exists(c, self._element_test)
        return self._element_test(c)

    def test(self, column: Column | None = None) -> Column:
        """The tag's test as a never-NULL boolean Column (NULL fields fail).

        On the profile column itself the Column is built from :meth:`test_sql` in one
        call, which keeps building large tag catalogs cheap on the driver.  Text values are
        always passed as typed literals, because Spark would expand ``${...}`` inside SQL text.
        """
        if column is None and self.kind.rstrip("[]") != "string":
            return F.expr(self.test_sql())
        return F.coalesce(self.raw_test(column), F.lit(False))

    def holds(self, column: Column | None = None) -> Column:
        """Whether a member carries the tag: the test, negated for ``notMatch``."""
        if column is None and self.kind.rstrip("[]") != "string":
            sql = self.test_sql()
            return F.expr(f"NOT {sql}" if self.type == "notMatch" else sql)
        return ~self.test(column) if self.type == "notMatch" else self.test(column)

    def key(self) -> tuple:
        """Identity of the tag after conversion, used to count distinct tags."""
        return (self.field, self.type, self.value)

    def to_json(self) -> dict:
        def text(v) -> str:  # money without an exponent, as it is read back
            return f"{v:f}" if isinstance(v, _decimal.Decimal) else str(v)

        v = self.value
        if self.type == "rangeBoth":
            v = [text(b) for b in v]
        elif v is not None:
            v = text(v)
        return {"field": self.field, "type": self.type, "value": v}

    @staticmethod
    def from_json(d: dict) -> "Tag":
        kind = FIELDS[d["field"]][1]
        v = d["value"]
        if d["type"] == "rangeBoth":
            v = (convert_value(kind, v[0]), convert_value(kind, v[1]))
        elif v is not None:
            v = convert_value(kind, v)
        return Tag(d["field"], d["type"], v)


@dataclass(frozen=True)
class RequestCheck:
    """Outcome of checking one audience request body."""

    valid: bool
    tag_count: int | None
    reason: str | None
    tags: tuple[Tag, ...] = ()


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_request(body: Any) -> RequestCheck:
    """Check a request body ``{"selectedTags": [{"name", "value", "type"}, ...]}``.

    Keys other than ``selectedTags`` and, inside a tag, other than name, value and type
    are ignored.  ``tag_count`` is the length of the list whenever the body is an object
    holding a list, even when some entry is invalid.
    """
    if not isinstance(body, str) or not body.strip():
        return RequestCheck(False, None, "empty body")
    try:
        doc = json.loads(body, parse_constant=_no_constant)
    except RecursionError:
        return RequestCheck(False, None, "malformed JSON: nested too deeply")
    except ValueError as exc:
        return RequestCheck(False, None, f"malformed JSON: {getattr(exc, 'msg', 'number out of range')}")
    if not isinstance(doc, dict):
        return RequestCheck(False, None, "body is not a JSON object")
    selected = doc.get("selectedTags")
    if not isinstance(selected, list):
        return RequestCheck(False, None, "selectedTags is not a list")
    tags = []
    for i, entry in enumerate(selected):
        if not isinstance(entry, dict):
            return RequestCheck(False, len(selected), f"tag {i} is not an object")
        try:
            tags.append(Tag.parse(entry.get("name"), entry.get("value"), entry.get("type")))
        except ValueError as exc:
            return RequestCheck(False, len(selected), f"tag {i}: {exc}")
    return RequestCheck(True, len(selected), None, tuple(tags))


def distinct_positive(tags) -> list[Tag]:
    """Positive tags with duplicates (same field, type and converted value) removed."""
    seen, out = set(), []
    for t in tags:
        if t.positive and t.key() not in seen:
            seen.add(t.key())
            out.append(t)
    return out


def segment_condition(tags) -> Column:
    """Boolean Column: (any positive tag holds, or there is none) and no exclusion holds."""
    positives = distinct_positive(tags)
    negatives = [t for t in tags if not t.positive]
    cond = F.lit(True)
    if positives:
        any_pos = positives[0].test()
        for t in positives[1:]:
            any_pos = any_pos | t.test()
        cond = any_pos
    for t in negatives:
        cond = cond & ~t.test()
    return cond


def segment_filter(tags) -> Column:
    """Like :func:`segment_condition`, written so that scalar tests reach the Parquet scan.

    A NULL filter result drops the row, so positive scalar tests need no ``coalesce``;
    an exclusion on a scalar uses null-safe equality, which Spark can push down.
    """
    positives = distinct_positive(tags)
    negatives = [t for t in tags if not t.positive]
    cond = None
    if positives:
        for t in positives:
            c = t.raw_test() if not t.kind.endswith("[]") else t.test()
            cond = c if cond is None else (cond | c)
    for t in negatives:
        if t.kind.endswith("[]"):
            c = ~t.test()
        else:
            c = ~F.col(t.field).eqNullSafe(F.lit(t.value))
        cond = c if cond is None else (cond & c)
    return F.lit(True) if cond is None else cond


def matched_count(tags) -> Column:
    """Number of distinct positive tags a member satisfies, as an int Column."""
    positives = distinct_positive(tags)
    total = F.lit(0)
    for t in positives:
        total = total + t.test().cast("int")
    return total.cast("int")
