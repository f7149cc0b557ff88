"""Declared schemas of the source tables and the scan that reads them.

Every job reads its inputs through :func:`load_table`, which reads Parquet with the
declared schema: the scan reads only the declared columns, no file footers are read on
the driver to infer a schema, and filters that jobs put on the raw columns are pushed
into the scan.  Tables from a catalog are projected and cast onto the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("id", T.LongType()),
        ("phone", T.StringType()),
        ("sex", T.IntegerType()),
        ("member_channel", T.IntegerType()),
        ("mp_open_id", T.StringType()),
        ("address_default_id", T.LongType()),
        ("create_time", _NTZ),
    ),
    "member_orders": _schema(
        ("order_id", T.LongType()),
        ("member_id", T.LongType()),
        ("order_status", T.IntegerType()),
        ("origin_price", _MONEY),
        ("pay_price", _MONEY),
        ("create_time", _NTZ),
    ),
    "order_items": _schema(("order_id", T.LongType()), ("commodity_id", T.LongType())),
    "coupons": _schema(
        ("id", T.LongType()),
        ("coupon_name", T.StringType()),
        ("coupon_price", _MONEY),
        ("create_time", _NTZ),
    ),
    "coupon_grants": _schema(
        ("member_id", T.LongType()),
        ("coupon_id", T.LongType()),
        ("coupon_channel", T.IntegerType()),
        ("create_time", _NTZ),
    ),
    "coupon_uses": _schema(("order_id", T.LongType()), ("coupon_id", T.LongType())),
    "deliveries": _schema(
        ("member_id", T.LongType()), ("pick_time", _NTZ), ("arrive_time", _NTZ)
    ),
    "feedback": _schema(
        ("id", T.LongType()),
        ("member_id", T.LongType()),
        ("feedback_type", T.IntegerType()),
        ("content", T.StringType()),
        ("create_time", _NTZ),
    ),
    "behavior": _schema(
        ("event_id", T.LongType()),
        ("member_id", T.LongType()),
        ("action", T.StringType()),
        ("ts", _NTZ),
    ),
    "search_log": _schema(("value", T.StringType())),
    "raw_dates": _schema(("id", T.LongType()), ("raw", T.StringType())),
    "audience_requests": _schema(
        ("request_id", T.LongType()), ("create_time", _NTZ), ("body", T.StringType())
    ),
}

# The seven tables a member profile is built from.
PROFILE_SOURCES = (
    "members",
    "member_orders",
    "order_items",
    "coupons",
    "coupon_grants",
    "deliveries",
    "feedback",
)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Columns the table lacks are added as typed NULLs; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under a folder that holds one ``<name>.parquet`` per table."""
    return os.path.join(source, f"{name}.parquet")


def load_table(
    spark: SparkSession, name: str, source: str, fmt: str = "parquet"
) -> DataFrame:
    """Read source table ``name`` into its declared schema.

    ``source`` is either a folder holding ``<name>.parquet`` (or ``<name>`` in another
    file format given by ``fmt``), or ``catalog:<database>`` to read ``<database>.<name>``
    from the session catalog.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    if source.startswith("catalog:"):
        return conform(spark.table(f"{source[len('catalog:'):]}.{name}"), name)
    # Reading with the declared schema skips schema inference (no footer reads on the
    # driver) and reads only the declared columns.
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(os.path.join(source, name))


def load_tables(spark: SparkSession, source: str, names=PROFILE_SOURCES) -> dict[str, DataFrame]:
    """Read several source tables into a name -> DataFrame mapping."""
    return {n: load_table(spark, n, source) for n in names}


def read_search_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw search-log lines as ``DataFrame[value: string]``, one row per line.

    A path ending in ``.parquet`` is read as a table with a ``value`` column; anything
    else is read as plain text files.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["search_log"]).parquet(path)
    return spark.read.text(path)
