"""Date columns as table jobs: normalize mixed-format text, derive calendar parts, shift times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions import dates as D
from memberlens.functions.frames import date_lit

OUT_STYLE = "yyyy-MM-dd HH:mm:ss"
UNITS = ("years", "months", "days", "hours", "minutes", "seconds")


def normalize_dates(
    df: DataFrame, col: str, key: str = "id", out_style: str = OUT_STYLE, styles=D.STYLES
) -> DataFrame:
    """``key, style, is_date, ts, text`` for a column of date text in mixed styles.

    ``style`` is the style whose shape the trimmed text has (even if the value is
    impossible), ``is_date`` whether it also parses, ``ts`` the value and ``text`` the
    value rewritten in ``out_style``.  ``styles`` limits the accepted styles (default: all
    23).  Bad rows are flagged, never fatal.
    """
    text = D.trimmed(F.col(col))
    styled = df.select(key, text.alias("_t")).select(key, "_t", D.detect_style(F.col("_t"), styles).alias("style"))
    parsed = styled.select(key, "style", D.parse_styled(F.col("_t"), styles, style=F.col("style")).alias("ts"))
    return parsed.select(
        key,
        "style",
        (F.col("style").isNotNull() & F.col("ts").isNotNull()).alias("is_date"),
        "ts",
        (F.substring(F.col("ts").cast("string"), 1, 19) if out_style == OUT_STYLE else D.styled_text(F.col("ts"), out_style)).alias("text"),
    )


def date_style_counts(normalized: DataFrame) -> DataFrame:
    """``style, row_count, valid_count`` over normalized rows; NULL style is a group of its own."""
    return normalized.groupBy("style").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("is_date").alias("valid_count")
    )


def calendar_features(df: DataFrame, col: str, key: str = "id", since="2019-11-30") -> DataFrame:
    """Calendar parts of time column ``col``: year to second, date and time text, weekday
    number (Monday = 1) and names, and ``interval_days``, the absolute number of calendar
    days between the day of the time and ``since``.  All NULL when the time is NULL."""
    t = F.col(col)
    return df.select(
        key,
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
        F.substring(t.cast("string"), 1, 10).alias("date_text"),
        F.substring(t.cast("string"), 12, 8).alias("time_text"),
        D.weekday_number(t).alias("weekday"),
        D.weekday_name(t, D.WEEKDAY_CN).alias("weekday_cn"),
        D.weekday_name(t, D.WEEKDAY_EN).alias("weekday_en"),
        D.weekday_name(t, D.WEEKDAY_SHORT).alias("weekday_short"),
        F.abs(F.datediff(F.to_date(t), date_lit(since))).alias("interval_days"),
    )


def shift_dates(df: DataFrame, cols, unit: str, amount: int) -> DataFrame:
    """Move time columns ``cols`` by ``amount`` ``unit``s (``years`` ... ``seconds``).

    Year and month shifts keep the time of day and clamp the day to the end of the target
    month; smaller units add exact durations.  A string column is parsed in its own
    style and written back in that style.  NULL stays NULL.  The shifted value is added
    as ``shifted`` for a single column, or replaces each column for several.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    if not isinstance(amount, int):
        raise ValueError("amount must be an integer")
    spark_unit = unit[:-1].upper()
    names = [cols] if isinstance(cols, str) else list(cols)
    out = df
    for c in names:
        target = "shifted" if isinstance(cols, str) else c
        if df.schema[c].dataType.simpleString() != "string":
            out = out.withColumn(target, F.timestamp_add(spark_unit, F.lit(amount), F.col(c)))
            continue
        # Text keeps its own style: detect it, parse, shift, and write back in that style.
        # Style and value are materialized as columns so each is computed once per row.
        out = out.withColumn("_style", D.detect_style(D.trimmed(F.col(c))))
        out = out.withColumn(
            "_moved",
            F.timestamp_add(spark_unit, F.lit(amount), D.parse_styled(D.trimmed(F.col(c)), style=F.col("_style"))),
        )
        text = None
        for name, _, _ in D.STYLES:
            v = D.styled_text(F.col("_moved"), name)
            text = F.when(F.col("_style") == name, v) if text is None else text.when(F.col("_style") == name, v)
        out = out.withColumn(target, text).drop("_style", "_moved")
    return out


def _style_case_sql() -> str:
    """A DuckDB CASE naming the style of ``t`` (generated from the same style table)."""
    whens = " ".join(f"WHEN regexp_full_match(t, '{p}') THEN '{name}'" for name, p, _ in D.STYLES)
    return f"CASE {whens} END"


# DuckDB SQL: style, validity, value and text of every raw date; the value is the
# zero-padded rewrite of the parts read with strptime, which fails on impossible dates.
NORMALIZE_DATES_SQL = (
    """WITH x AS (SELECT id, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS t FROM raw_dates),
s AS (SELECT id, t, """
    + _style_case_sql()
    + """ AS style FROM x),
n AS (SELECT id, style, t,
        CASE WHEN style LIKE 'yyyy%' THEN '' ELSE '1970' || CASE WHEN style LIKE 'HH%' THEN '-01-01 ' ELSE '-' END END
        || CASE WHEN style LIKE '%HH:mm:ss' THEN t WHEN style LIKE '%HH:mm' THEN t || ':00'
                WHEN style LIKE '%dd%' OR style LIKE '%dd日' THEN t || ' 00:00:00'
                ELSE t || '-01 00:00:00' END AS full_text
      FROM s)
SELECT id, style,
       style IS NOT NULL AND ts IS NOT NULL AS is_date, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS text
FROM (SELECT id, style, CASE WHEN style IS NOT NULL THEN try_strptime(
        regexp_replace(regexp_replace(regexp_replace(full_text, '[/年月]', '-', 'g'), '日', '', 'g'), '--', '-', 'g'),
        '%Y-%m-%d %H:%M:%S') END AS ts FROM n)"""
)

# DuckDB SQL: raw dates per style and how many are valid.
DATE_STYLE_COUNTS_SQL = (
    "SELECT style, count(*) AS row_count, count(*) FILTER (WHERE is_date) AS valid_count FROM ("
    + NORMALIZE_DATES_SQL
    + ") GROUP BY style"
)

# DuckDB SQL: calendar parts of every member's registration time, since 2019-11-30.
CALENDAR_FEATURES_SQL = """
SELECT id, year(create_time) AS year, month(create_time) AS month, day(create_time) AS day,
       hour(create_time) AS hour, minute(create_time) AS minute, second(create_time) AS second,
       strftime(create_time, '%Y-%m-%d') AS date_text, strftime(create_time, '%H:%M:%S') AS time_text,
       isodow(create_time) AS weekday,
       ['星期一', '星期二', '星期三', '星期四', '星期五', '星期六', '星期日'][isodow(create_time)] AS weekday_cn,
       dayname(create_time) AS weekday_en,
       ['Mon.', 'Tues.', 'Wed.', 'Thur.', 'Fri.', 'Sat.', 'Sun.'][isodow(create_time)] AS weekday_short,
       abs(date_diff('day', CAST(create_time AS DATE), DATE '2019-11-30')) AS interval_days
FROM members
"""

# DuckDB SQL: every member's registration time moved by one month.
SHIFT_ONE_MONTH_SQL = "SELECT id, create_time, create_time + INTERVAL 1 MONTH AS shifted FROM members"
