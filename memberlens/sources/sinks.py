"""Sinks: stored tables, JSON records and audience download files.

These are the only library functions that run Spark actions.  Stored tables are written
with ``mode("overwrite")`` through Spark's file commit protocol: a job that stops part-way
commits nothing, and running it again replaces the whole table, so a rerun or a restart
always leaves exactly the rows of one complete run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that store intermediate or result tables put them here, because every executor
    can read that folder; a machine-local temporary folder would not survive the loss of
    an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(base, "memberlens", *parts)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark is configured for."""
    return _status(spark, path) is not None


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, in order; none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    held = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(s.getPath().getName() for s in held)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder), on any configured file system."""
    status = _status(spark, path)
    return status is not None and status.isFile()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the shared ``spark.checkpoint.dir``.

    Later stages (for example the many passes of a model fit) then read the checkpoint
    files, so a lost executor is recovered from them instead of recomputing the whole
    plan from the source tables.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    **options: str,
) -> None:
    """Store ``df`` at ``path``, replacing what an earlier run stored there.

    ``sort_by`` sorts rows within each output file, so that Parquet row-group statistics
    let point lookups by that key skip most of the file.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.format(fmt).mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table stored by :func:`write_table`."""
    return spark.read.format(fmt).load(path)


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, as ``DataFrame[json: string]``; null fields are left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Store ``df`` as JSON lines (one object per row, null fields left out)."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def write_audience_files(lines: DataFrame, path: str) -> None:
    """Write one UTF-8 download file per request: ``line`` values in ``rank`` order, CRLF ends.

    ``lines`` holds ``request_id, rank, line``.  Rows are clustered by request so that each
    request's lines land in one task and therefore in one file under
    ``request_id=<id>/``; sorting within the partition puts them in rank order.  An export
    is capped per request, so one request's rows are bounded.
    """
    (
        lines.select("request_id", "rank", "line")
        .repartition("request_id")
        .sortWithinPartitions("request_id", "rank")
        .select("request_id", "line")
        .write.mode("overwrite")
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .partitionBy("request_id")
        .text(path)
    )


def write_empty_files(spark: SparkSession, paths: list[str]) -> None:
    """Create an empty file at each of ``paths``, on any configured file system."""
    for path in paths:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target).close()
