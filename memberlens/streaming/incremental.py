"""Incremental stream jobs: land every micro-batch once, then recompute only what it touched.

Each job reads its source tables with ``readStream`` and handles every micro-batch in
``foreachBatch``:

1. **Land.**  The batch's rows are written under ``<base>/landed/<table>``, partitioned
   by ``batch`` (and by a key such as ``day`` or a member bucket), with dynamic partition
   overwrite.  A replayed batch id rewrites exactly its own partitions, so after a stop
   and restart no row is lost or counted twice; together with the stream checkpoint the
   landed tables hold every source row exactly once.
2. **Recompute affected keys.**  The keys the batch touched (days, hours, member buckets)
   are recomputed from *all* landed rows of those keys with the same batch operators the
   other jobs use, and written over the matching partitions of the result table.  Late
   rows and repeated deliveries are therefore handled exactly like in the batch jobs:
   nothing is dropped for being late and no watermark bounds the state.

The keys are taken from the whole batch, not from its new rows, so replaying a batch
recomputes the same partitions.  Landed tables are partitioned by the recompute key, so
reading the rows of the affected keys prunes partitions instead of scanning everything.
"""

from __future__ import annotations

import hashlib
import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from memberlens.sources import sinks
from memberlens.sources.tables import SCHEMAS, table_path

# Number of member buckets that member-keyed stored tables are partitioned into.
MEMBER_BUCKETS = 64
# Version of the landed and result layouts; raised whenever a stream job's stored state
# or its meaning changes, so that a changed job starts from fresh state in a new folder
# instead of resuming from state an earlier definition wrote.
STATE_VERSION = 2
# Rows that one task sorts or groups in memory; a larger micro-batch takes more tasks.
ROWS_PER_TASK = 1_500_000


def member_bucket(col: str = "member_id") -> F.Column:
    """Stable bucket of a member id (NULL ids go to bucket -1)."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(col)), F.lit(MEMBER_BUCKETS)), F.lit(-1)).cast("int")


def stream_path(spark: SparkSession, source: str, name: str) -> str:
    """Path a stream of table ``name`` is read from under ``source``.

    A table stored as a folder of files is watched as that folder.  A table stored as a
    single file is read through a glob that matches only that file, because a stream
    source watches folders.
    """
    path = table_path(source, name)
    if sinks.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of table ``name`` in its declared schema."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(stream_path(spark, source, name))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` over the partitions of ``path`` it holds rows for, leaving the others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def task_count(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need, so that the memory of one does not grow with the table."""
    return df.count() // ROWS_PER_TASK + 1


def land(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Store the rows of micro-batch ``batch_id`` under ``path`` (idempotent per batch id).

    A task sorts its rows by key to write them, so a large batch is first cut into ranges of keys; a key
    with many rows takes several.
    """
    tasks = task_count(batch)
    if tasks > 1:
        batch = batch.repartitionByRange(tasks, *keys, F.xxhash64(*batch.columns))
    overwrite_partitions(batch.withColumn("batch", F.lit(batch_id)), path, [*keys, "batch"])


def _landed_schema(name: str, keys: list[str]) -> StructType:
    """Columns of landed rows; declared, because a table may have landed without any row yet."""
    kinds = {"day": DateType(), "bucket": IntegerType(), "batch": LongType()}
    return StructType([*SCHEMAS[name].fields, *[StructField(k, kinds[k]) for k in keys]])


def no_rows(spark: SparkSession, name: str, key: str) -> DataFrame:
    """Table ``name`` with its key column, before any row has landed."""
    return spark.createDataFrame([], _landed_schema(name, [key]))


def landed(spark: SparkSession, path: str, name: str, keys: list[str]) -> DataFrame | None:
    """All landed rows of table ``name`` with their key columns, or None if none landed yet."""
    if not exists(spark, path):
        return None
    return spark.read.schema(_landed_schema(name, keys)).parquet(path)


def landed_for(spark: SparkSession, path: str, name: str, key: str, values) -> DataFrame | None:
    """Landed rows of table ``name`` whose partition ``key`` is one of ``values``.

    Only the folders of those key values are listed and read, so the cost of a
    micro-batch does not grow with the number of partitions landed before it.  Returns
    None when none of them has landed yet.
    """
    paths = [os.path.join(path, f"{key}={v}") for v in values]
    paths = [p for p in paths if exists(spark, p)]
    if not paths:
        return None
    return spark.read.schema(_landed_schema(name, [key])).option("basePath", path).parquet(*paths)


def landed_with(
    spark: SparkSession, path: str, name: str, key: str, values, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Rows of table ``name`` whose ``key`` is one of ``values`` (None: all rows), landed or in hand.

    ``batch`` holds the rows of micro-batch ``batch_id``, which are landed already.  They are taken from there,
    and only the files of other batches are read.
    """
    if values is None:
        earlier = landed(spark, path, name, [key, "batch"])
    else:
        earlier = landed_for(spark, path, name, key, values)
        batch = batch.where(F.col(key).isin(list(values)))
    if earlier is None:
        return batch
    return earlier.where(F.col("batch") != batch_id).drop("batch").unionByName(batch)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    return sinks.path_exists(spark, path)


def run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available in ``stream`` with ``handle``.

    Without ``interval`` the query stops once the available data is processed.  With an
    ``interval`` such as ``"1 minute"`` it processes what is available, then keeps
    running in the background with that processing-time trigger (see
    ``spark.streams.active``; stop it with ``query.stop()``).  Progress is kept in
    ``checkpoint``; running again resumes after the last batch that completed, and
    re-runs a batch that was interrupted.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if interval is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime=interval).start()
    query.processAllAvailable()


def job_dir(spark: SparkSession, target: str | None, name: str, source: str) -> str:
    """Folder of one stream job: result, landed tables and checkpoint live under it.

    The default folder is keyed by the source path and the state version, so that
    streams over different sources, or under different job definitions, never share a
    checkpoint.
    """
    key = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return target or sinks.shared_dir(spark, "streams", f"v{STATE_VERSION}", name, key)


def affected(batch: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` among the batch's rows."""
    return batch.select(key).where(F.col(key).isNotNull()).distinct()
