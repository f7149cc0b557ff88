"""Row-level health of the profile source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference column of each table and the (table, key) it must point into.
REFERENCES = (
    ("members", "id", None),
    ("member_orders", "member_id", ("members", "id")),
    ("order_items", "order_id", ("member_orders", "order_id")),
    ("coupons", "id", None),
    ("coupon_grants", "member_id", ("members", "id")),
    ("deliveries", "member_id", ("members", "id")),
    ("feedback", "member_id", ("members", "id")),
)


def _table_health(df: DataFrame, name: str, ref: str, parent: DataFrame | None, parent_key: str | None) -> DataFrame:
    """One row of counts for one table.

    Exact repeats come from grouping on all columns (NULLs group together).  Orphans are
    found by first counting rows per reference value and then anti-joining those
    distinct values with the parent keys, so a reference value held by many rows is
    joined once.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    sizes = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(ref).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ref_rows"),
    )
    if parent is None:
        orphans = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))
    else:
        per_ref = df.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("n"))
        keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(ref)).distinct()
        orphans = per_ref.join(keys, ref, "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows")
        )
    return sizes.unionByName(orphans, allowMissingColumns=True).agg(
        F.lit(name).alias("table_name"),
        F.first("row_count", ignorenulls=True).alias("row_count"),
        (F.first("row_count", ignorenulls=True) - F.first("distinct_rows", ignorenulls=True)).alias("repeated_rows"),
        F.first("null_ref_rows", ignorenulls=True).alias("null_ref_rows"),
        F.first("orphan_rows", ignorenulls=True).alias("orphan_rows"),
    )


def source_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, repeated_rows, null_ref_rows, orphan_rows`` per source table."""
    out = None
    for name, ref, parent in REFERENCES:
        p = tables[parent[0]] if parent else None
        row = _table_health(tables[name], name, ref, p, parent[1] if parent else None)
        out = row if out is None else out.unionByName(row)
    return out


def _audit_sql(table: str, ref: str, parent: str | None, parent_key: str | None) -> str:
    orphan = (
        f"(SELECT count(*) FROM {table} WHERE {ref} IS NOT NULL AND {ref} NOT IN (SELECT {parent_key} FROM {parent}"
        f" WHERE {parent_key} IS NOT NULL))"
        if parent
        else "0"
    )
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
        f"(SELECT count(*) FROM {table} WHERE {ref} IS NULL) AS null_ref_rows, {orphan} AS orphan_rows"
    )


# DuckDB SQL: the health row of every profile source table.
SOURCE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_sql(t, r, p[0] if p else None, p[1] if p else None) for t, r, p in REFERENCES
)
