"""Stream jobs that keep stored tables current while source rows arrive.

Every job takes ``(spark, source)`` where ``source`` holds the source tables (each a
folder of Parquet files that grows, or one file), processes everything available,
stops, and returns the stored result.  ``target`` is the job's folder (default: under
the cluster's shared ``spark.checkpoint.dir``); running the job again resumes from its
checkpoint.  ``files_per_batch`` caps the files read per micro-batch.  With ``interval`` (for example
``"1 minute"``) a job processes what is available and then keeps running in the
background on that trigger; the returned table then reads the stored result as it is
when an action runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.frames import as_date
from memberlens.operators import funnel as FN
from memberlens.operators import profiles as P
from memberlens.operators import series as T
from memberlens.operators import terms as H
from memberlens.sources.tables import PROFILE_SOURCES, SCHEMAS
from memberlens.streaming import incremental as I

AS_OF = config.SHOP_DAY


def _keys(batch: DataFrame, key: str) -> list:
    """Values of a bounded partition key (a day or a member bucket) in one micro-batch."""
    return [r[0] for r in I.affected(batch, key).collect()]


def stream_daily_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Per-day distinct orders, GMV and paid amount, updated in place by day as orders arrive."""
    base = I.job_dir(spark, target, "daily_orders", source)
    landed_path, result = os.path.join(base, "landed", "member_orders"), os.path.join(base, "daily")
    stream = I.read_stream(spark, source, "member_orders", files_per_batch).withColumn(
        "day", F.to_date("create_time")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.land(batch, batch_id, landed_path, ["day"])
        days = _keys(batch, "day")
        if days:
            rows = I.landed_for(spark, landed_path, "member_orders", "day", days)
            I.overwrite_partitions(T.daily_order_totals(rows), result, ["day"])

    I.run(stream, handle, os.path.join(base, "checkpoint"), interval)
    if not I.exists(spark, result):
        return T.daily_order_totals(I.no_rows(spark, "member_orders", "day")).select("day", "order_count", "gmv", "paid")
    return spark.read.parquet(result).select("day", "order_count", "gmv", "paid")


def stream_order_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Per-member order count, last order day and spend, upserted by member as orders arrive."""
    base = I.job_dir(spark, target, "order_features", source)
    landed_path, result = os.path.join(base, "landed", "member_orders"), os.path.join(base, "features")
    stream = I.read_stream(spark, source, "member_orders", files_per_batch).withColumn("bucket", I.member_bucket())

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.land(batch, batch_id, landed_path, ["bucket"])
        buckets = _keys(batch.where(F.col("member_id").isNotNull()), "bucket")
        if buckets:
            rows = I.landed_for(spark, landed_path, "member_orders", "bucket", buckets)
            stats = P.order_stats(rows).withColumn("bucket", I.member_bucket())
            I.overwrite_partitions(stats, result, ["bucket"])

    I.run(stream, handle, os.path.join(base, "checkpoint"), interval)
    if not I.exists(spark, result):
        schema = "member_id bigint, order_count bigint, order_time date, order_money decimal(28,2)"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(result).select("member_id", "order_count", "order_time", "order_money")


def _behavior_days(spark, source, target, files_per_batch, name, compute, interval=None):
    base = I.job_dir(spark, target, name, source)
    landed_path, result = os.path.join(base, "landed", "behavior"), os.path.join(base, "result")
    stream = I.read_stream(spark, source, "behavior", files_per_batch).withColumn("day", F.to_date("ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.land(batch, batch_id, landed_path, ["day"])
        days = _keys(batch, "day")
        if days:
            rows = I.landed_for(spark, landed_path, "behavior", "day", days)
            rows = rows.repartition(I.task_count(rows), "event_id")  # copies of an event meet in tasks of bounded size
            I.overwrite_partitions(compute(rows), result, ["day"])

    I.run(stream, handle, os.path.join(base, "checkpoint"), interval)
    return spark.read.parquet(result) if I.exists(spark, result) else compute(I.no_rows(spark, "behavior", "day"))


def stream_behavior_dedupe(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Land app events exactly once in a stored table, dropping redelivered copies.

    The stored table is partitioned by event day; a copy of an event has the same time,
    so it lands in the same day partition, where the day is rebuilt with one row per
    event id.
    """

    def compute(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["event_id"]).select("event_id", "member_id", "action", "ts", "day")

    out = _behavior_days(spark, source, target, files_per_batch, "behavior_dedupe", compute, interval)
    return out.select("event_id", "member_id", "action", "ts")


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Hourly distinct events, active members and cart-adding members from the behavior stream."""

    def compute(rows: DataFrame) -> DataFrame:
        return FN.hourly_activity(rows).withColumn("day", F.to_date("hour_start"))

    out = _behavior_days(spark, source, target, files_per_batch, "hourly_activity", compute, interval)
    return out.select("hour_start", "events", "active_members", "add_cart_members")


def stream_hot_terms(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    k: int = 10,
    interval: str | None = None,
) -> DataFrame:
    """The k hottest search terms, kept current as log lines arrive.

    Hits per term are a streaming aggregation whose state (one count per distinct term)
    lives in the checkpoint; after every micro-batch the complete counts replace the
    stored term table, so a replayed batch writes the same table.
    """
    base = I.job_dir(spark, target, "hot_terms", source)
    result = os.path.join(base, "term_counts")
    stream = I.read_stream(spark, source, "search_log", files_per_batch)
    counts = H.search_terms(stream).groupBy("term").agg(F.count(F.lit(1)).alias("hits"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    I.run(counts, handle, os.path.join(base, "checkpoint"), interval, output_mode="complete")
    if I.exists(spark, result):
        stored = spark.read.parquet(result)
    else:
        stored = spark.createDataFrame([], "term string, hits bigint")
    top = stored.orderBy(F.desc("hits"), "term").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("hits"), "term")).cast("int").alias("rank"), "term", "hits"
    )


def stream_coupon_reminders(
    spark: SparkSession,
    source: str,
    as_of=AS_OF,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Coupon expiry reminder counts per kind and issue day, kept current as grants arrive.

    The counts are a streaming aggregation (state: one count per kind and day); the
    complete counts replace the stored table after every micro-batch.
    """
    base = I.job_dir(spark, target, f"coupon_reminders_{as_date(as_of).isoformat()}", source)
    result = os.path.join(base, "reminders")
    stream = I.read_stream(spark, source, "coupon_grants", files_per_batch)
    counts = T.coupon_expiry_reminders(stream, as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    I.run(counts, handle, os.path.join(base, "checkpoint"), interval, output_mode="complete")
    if not I.exists(spark, result):
        return spark.createDataFrame([], "kind string, day date, grant_count bigint")
    return spark.read.parquet(result).select("kind", "day", "grant_count")


_FUNNEL_SOURCES = ("behavior", "member_orders", "coupon_grants")


def _tagged_union(spark: SparkSession, source: str, names, files_per_batch) -> DataFrame:
    """One stream of the rows of several tables: a ``src`` tag and every table's columns as
    a struct named after it (NULL for the other tables), so one checkpoint covers all."""
    streams = []
    for name in names:
        s = I.read_stream(spark, source, name, files_per_batch)
        cols = [F.lit(name).alias("src")]
        for other in names:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in SCHEMAS[name].fieldNames()]).alias(other))
            else:
                cols.append(F.lit(None).cast(SCHEMAS[other]).alias(other))
        streams.append(s.select(*cols))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def stream_conversion_funnel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """The six-stage funnel, kept current as behavior events, orders and grants arrive.

    The three streams are read as one, so they share one checkpoint.  Each micro-batch is
    landed per table by member bucket; the stage flags of the members in the touched
    buckets are recomputed from everything landed, and the funnel is counted over the
    stored flags.
    """
    base = I.job_dir(spark, target, "conversion_funnel", source)
    flags_path = os.path.join(base, "member_flags")
    stream = _tagged_union(spark, source, _FUNNEL_SOURCES, files_per_batch)

    def landed_path(name: str) -> str:
        return os.path.join(base, "landed", name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = set()
        for name in _FUNNEL_SOURCES:
            rows = batch.where(F.col("src") == name).select(f"{name}.*").withColumn("bucket", I.member_bucket())
            I.land(rows, batch_id, landed_path(name), ["bucket"])
            touched.update(_keys(rows.where(F.col("member_id").isNotNull()), "bucket"))
        batch.unpersist()
        if not touched:
            return
        tables = {}
        for name in _FUNNEL_SOURCES:
            df = I.landed_for(spark, landed_path(name), name, "bucket", sorted(touched))
            if df is None:
                df = spark.createDataFrame([], SCHEMAS[name]).withColumn("bucket", F.lit(0))
            tables[name] = df
        flags = FN.member_stage_flags(tables["behavior"], tables["member_orders"], tables["coupon_grants"])
        I.overwrite_partitions(flags.withColumn("bucket", I.member_bucket()), flags_path, ["bucket"])

    I.run(stream, handle, os.path.join(base, "checkpoint"), interval)
    if not I.exists(spark, flags_path):
        flags = ", ".join(f"s{step} boolean" for step, _ in FN.STAGES)
        empty = spark.createDataFrame([], f"member_id bigint, {flags}")
        return FN.funnel_from_flags(empty)
    return FN.funnel_from_flags(spark.read.parquet(flags_path))


# Landing partition key of each profile source: the member bucket, or for order lines
# (which carry no member) the bucket of their order id; coupons are a small dimension.
_PROFILE_KEYS = {
    "members": "id",
    "member_orders": "member_id",
    "order_items": "order_id",
    "coupon_grants": "member_id",
    "deliveries": "member_id",
    "feedback": "member_id",
    "coupons": None,
}
_WITHOUT_MEMBER = ("order_items", "coupons")


def stream_member_profiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the stored profile table current while all seven source tables arrive as streams.

    Each micro-batch is landed per table.  The member buckets it touches are found from
    the batch's own member ids and, in the other buckets, from the landed orders of its order
    lines and the landed grants of its coupon rows; the profiles of those buckets are rebuilt
    from everything landed with :func:`build_profiles` and written over their bucket
    partitions.  The batch's own rows stay at hand for that, so only earlier ones are read
    back.  Activity may arrive before its member: the member's bucket is rebuilt
    again when the member row lands.
    """
    base = I.job_dir(spark, target, "member_profiles", source)
    result = os.path.join(base, "profiles")
    names = tuple(_PROFILE_KEYS)
    stream = _tagged_union(spark, source, names, files_per_batch)

    def landed_path(name: str) -> str:
        return os.path.join(base, "landed", name)

    def buckets_of(name: str, buckets: list[int], column: str, values: DataFrame) -> list[int]:
        """Those of ``buckets`` in which landed rows of table ``name`` have one of ``values``."""
        rows = I.landed_for(spark, landed_path(name), name, "bucket", buckets)
        return [] if rows is None else _keys(rows.join(values.distinct(), column, "left_semi"), "bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.lit(0)
        for name, key in _PROFILE_KEYS.items():
            if key:
                bucket = F.when(F.col("src") == name, I.member_bucket(f"{name}.{key}")).otherwise(bucket)
        batch = batch.withColumn("bucket", bucket).persist()
        parts = {name: batch.where(F.col("src") == name).select(f"{name}.*", "bucket") for name in names}
        for name, rows in parts.items():
            I.land(rows, batch_id, landed_path(name), ["bucket"])
        touched = set(_keys(batch.where(~F.col("src").isin(*_WITHOUT_MEMBER)), "bucket"))
        # Order lines and coupons name no member; look for theirs in the buckets that are not rebuilt anyway.
        for name, column, values in (
            ("member_orders", "order_id", parts["order_items"].select("order_id")),
            ("coupon_grants", "coupon_id", parts["coupons"].select(F.col("id").alias("coupon_id"))),
        ):
            others = [b for b in range(I.MEMBER_BUCKETS) if b not in touched]
            touched.update(buckets_of(name, others, column, values))
        touched.discard(-1)
        if touched:
            rebuild(parts, batch_id, sorted(touched))
        batch.unpersist()

    def rebuild(parts: dict[str, DataFrame], batch_id: int, buckets: list[int]) -> None:
        tables = {}
        for name, rows in parts.items():
            held = None if name in _WITHOUT_MEMBER else buckets
            tables[name] = I.landed_with(spark, landed_path(name), name, "bucket", held, rows, batch_id).drop("bucket")
        for name in ("members", "coupons"):
            tables[name] = tables[name].dropDuplicates(["id"])
        if len(buckets) < I.MEMBER_BUCKETS:
            orders = tables["member_orders"].select("order_id").distinct()
            tables["order_items"] = tables["order_items"].join(orders, "order_id", "left_semi")
        rebuilt = P.build_profiles(tables).withColumn("bucket", I.member_bucket())
        I.overwrite_partitions(rebuilt, result, ["bucket"])

    I.run(stream, handle, os.path.join(base, "checkpoint"), interval)
    if not I.exists(spark, result):
        return P.build_profiles({name: spark.createDataFrame([], SCHEMAS[name]) for name in PROFILE_SOURCES})
    return spark.read.parquet(result).select(*P.PROFILE_COLUMNS)
