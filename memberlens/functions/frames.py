"""Small helpers shared by the operators: literals, day bounds and one-row assembly."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """A ``datetime.date`` from a date, a datetime or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_start(day, days_before: int = 0) -> Column:
    """Midnight of ``day - days_before`` as a ``timestamp_ntz`` literal.

    Comparing a raw time column with this literal lets Spark push the bound into the
    Parquet scan, unlike a comparison on a formatted or truncated column.
    """
    d = as_date(day) - _dt.timedelta(days=days_before)
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def date_lit(day, days_before: int = 0) -> Column:
    """``day - days_before`` as a date literal."""
    return F.lit(as_date(day) - _dt.timedelta(days=days_before))


def hour_start(ts: Column) -> Column:
    """The whole hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz``.

    Built from the wall-clock parts, so no session time zone is involved (``date_trunc``
    would return a zoned timestamp).
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def week_start(ts: Column) -> Column:
    """The Monday of the week a time or date falls in, as a date (no time zone involved)."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one wall-clock time column to another (no time zone involved)."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("bigint")


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side, without a join.

    The one-row inputs are stacked (each filling only its own columns) and folded into
    one row by taking each column's non-null value.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def trimmed_lower(col: str) -> Column:
    """Text with leading and trailing white space removed, in lower case."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
