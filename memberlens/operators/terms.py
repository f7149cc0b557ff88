"""Hot search terms from the raw search log.

A log line is ``time TAB member_id TAB term [TAB client]``.  The term is the third field
exactly as written: case, inner and outer spaces (ASCII or full-width) and Unicode form
all matter.  Lines with fewer than three fields and empty terms are skipped; malformed
lines never fail a job.  Counting is a plain ``groupBy``: partial aggregation combines a
very hot term inside every task before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions import dates as D


def _fields():
    """The tab-separated fields of a log line, trailing empty fields kept."""
    return F.split(F.col("value"), "\t")


def parse_search_log(log: DataFrame) -> DataFrame:
    """``search_time, member_id, term, client`` for every line with three or more fields.

    ``search_time`` reads the first field as ``yyyy-MM-dd HH:mm:ss`` (NULL otherwise);
    ``member_id`` is the second field as a 64-bit integer (NULL for ``-`` or non-integers).
    """
    split = log.select(_fields().alias("f"))
    return split.where(F.size("f") >= 3).select(
        D.parse_styled(F.get("f", 0), (D.LOG_TIME,)).alias("search_time"),
        F.when(F.get("f", 1).rlike(r"^[+-]?[0-9]+$"), F.get("f", 1).try_cast("bigint")).alias("member_id"),
        F.get("f", 2).alias("term"),
        F.get("f", 3).alias("client"),
    )


def short_lines(log: DataFrame) -> DataFrame:
    """Lines with fewer than three tab-separated fields, set aside as a quarantine output."""
    return log.where(F.size(_fields()) < 3).select("value")


def search_terms(log: DataFrame, field: int = 2, sep: str = "\t") -> DataFrame:
    """``term``: one row per counted line.

    The term is field ``field`` (0-based) of the line split at ``sep`` (a literal
    separator); lines without that field and empty terms are skipped.
    """
    parts = F.split(F.col("value"), re.escape(sep))
    return log.select(F.get(parts, field).alias("term")).where(F.col("term").isNotNull() & (F.col("term") != ""))


def term_counts(log: DataFrame, field: int = 2, sep: str = "\t") -> DataFrame:
    """``term, hits``: number of lines carrying each term, repeated lines included."""
    return search_terms(log, field, sep).groupBy("term").agg(F.count(F.lit(1)).alias("hits"))


def hot_terms(log: DataFrame, k: int = 10) -> DataFrame:
    """``rank, term, hits``: the k most searched terms, ties broken by term (code-point order).

    ``orderBy(...).limit(k)`` plans as a top-k per task followed by one merge of k rows
    per task; only the final k rows are ranked.
    """
    top = term_counts(log).orderBy(F.desc("hits"), "term").limit(k)
    w = Window.orderBy(F.desc("hits"), "term")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "hits")


def hot_terms_by_day(log: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, term, hits``: the k most searched terms of each day.

    ``day`` is the date of the first field read as ``yyyy-MM-dd HH:mm:ss``; lines whose
    first field does not read so are skipped.  The rank filter lets Spark keep only each
    day's best k rows within every task before the shuffle by day.
    """
    parsed = parse_search_log(log).where(
        F.col("search_time").isNotNull() & F.col("term").isNotNull() & (F.col("term") != "")
    )
    counts = parsed.groupBy(F.to_date("search_time").alias("day"), "term").agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("day").orderBy(F.desc("hits"), "term")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "term", "hits")
    )


def approx_hot_terms(log: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """``rank, term, hits``: the k most searched terms, estimated with bounded memory per task.

    Every task folds its lines into a frequent-items sketch of at most ``tracked`` terms, and
    the sketches are merged.  With up to three quarters as many different terms the hits are exact;
    beyond that, an estimate is off by at most about 3.5 / ``tracked`` of all counted lines.
    """
    found = search_terms(log).agg(F.expr(f"approx_top_k(term, {min(10 * k, tracked)}, {tracked})").alias("found"))
    top = found.select(F.inline("found")).orderBy(F.desc("count"), "item").limit(k)
    w = Window.orderBy(F.desc("count"), "item")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), F.col("item").alias("term"), F.col("count").alias("hits")
    )


_FIELDS_SQL = "SELECT string_split(value, chr(9)) AS f FROM search_log"

# DuckDB SQL: searches per term.
TERM_COUNTS_SQL = (
    "SELECT f[3] AS term, count(*) AS hits FROM (" + _FIELDS_SQL + ") WHERE len(f) >= 3 AND f[3] <> '' GROUP BY 1"
)

# DuckDB SQL: the ten most searched terms.
HOT_TERMS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, term) AS INTEGER) AS rank, term, hits FROM ("
    + TERM_COUNTS_SQL
    + ") QUALIFY rank <= 10"
)

# DuckDB SQL: typed log rows of lines with three or more fields.
PARSE_SEARCH_LOG_SQL = (
    """SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS search_time,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS member_id,
       f[3] AS term, f[4] AS client
FROM ("""
    + _FIELDS_SQL
    + ") WHERE len(f) >= 3"
)

# DuckDB SQL: the ten most searched terms of each day.
HOT_TERMS_BY_DAY_SQL = (
    "WITH p AS ("
    + PARSE_SEARCH_LOG_SQL
    + """), c AS (SELECT CAST(search_time AS DATE) AS day, term, count(*) AS hits FROM p
       WHERE search_time IS NOT NULL AND term <> '' GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, term) AS INTEGER) AS rank, term, hits
FROM c QUALIFY rank <= 10"""
)
