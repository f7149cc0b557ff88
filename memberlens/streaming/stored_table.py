"""Tables that streams append to while jobs read and compact them.

A stored table is a folder with three parts:

* ``landed/batch=<id>``: the rows of one micro-batch, written once;
* ``merged/<name>``: rows of earlier batches in fewer, larger files;
* ``current/<version>.json``: which merged folders count, and up to which batch they hold everything.

Readers take the newest version and the batches after it.  Compaction writes its files first and then publishes the next version by
one rename, so a reader sees the old files or the new ones.  A compaction that stops part-way has published nothing, and
its files are never read.  Files that a new version replaces stay, because readers may still use them; remove them when no reader
is older than the version.  ``current`` needs a file system whose renames are atomic.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from memberlens.sources.sinks import folder_names, path_exists

FILE_BYTES = 256 << 20


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _sizes(spark: SparkSession, folder: str) -> list[int]:
    """Bytes of each data file in ``folder``."""
    held = _file_system(spark, folder).listStatus(_hadoop_path(spark, folder))
    return [s.getLen() for s in held if s.getPath().getName()[0] not in "_."]


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def land_batch(rows: DataFrame, batch_id: int, table: str) -> None:
    """Append the rows of a micro-batch.  A batch that is there already, as after a restart, is left alone."""
    folder = os.path.join(table, "landed", f"batch={batch_id:012}")
    if not _complete(rows.sparkSession, folder):
        rows.write.mode("overwrite").parquet(folder)  # replaces only what a stopped write of this batch has left


def land_stream(stream: DataFrame, table: str) -> StreamingQuery:
    """Start to append what is available in ``stream``; after a stop it goes on with the first batch not completed."""
    writer = stream.writeStream.foreachBatch(lambda rows, batch_id: land_batch(rows, batch_id, table))
    return writer.option("checkpointLocation", os.path.join(table, "progress")).trigger(availableNow=True).start()


def _version(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the newest version; version 0 has no merged files."""
    names = [n for n in folder_names(spark, os.path.join(table, "current")) if n.endswith(".json") and n[0] != "_"]
    if not names:
        return 0, {"through": -1, "folders": []}
    text = spark.read.text(os.path.join(table, "current", names[-1]), wholetext=True).first()[0]
    return int(names[-1].removesuffix(".json")), json.loads(text)


def _publish(spark: SparkSession, table: str, number: int, content: dict) -> None:
    """Make ``content`` version ``number``; fails if another compaction has published that number."""
    folder = os.path.join(table, "current")
    written, final = (os.path.join(folder, n) for n in (f"_{uuid.uuid4().hex}", f"{number:012}.json"))
    out = _file_system(spark, folder).create(_hadoop_path(spark, written))
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _file_system(spark, folder).getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context.rename(_hadoop_path(spark, written), _hadoop_path(spark, final), none)


def _landed_after(spark: SparkSession, table: str, batch_id: int) -> dict[int, str]:
    """Folders of the completed batches after ``batch_id``."""
    landed = os.path.join(table, "landed")
    found = {int(n.removeprefix("batch=")): os.path.join(landed, n) for n in folder_names(spark, landed) if n.startswith("batch=")}
    return {i: folder for i, folder in found.items() if i > batch_id and _complete(spark, folder)}


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_stored_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of a stored table; the files are fixed now, whatever lands or is compacted later."""
    _, version = _version(spark, table)
    merged = [os.path.join(table, f) for f in version["folders"]]
    return _read(spark, merged + list(_landed_after(spark, table, version["through"]).values()), schema)


def compact_table(spark: SparkSession, table: str, schema: StructType, file_bytes: int = FILE_BYTES) -> bool:
    """Merge small files into files of about ``file_bytes``; returns whether there was anything to merge.

    Folders whose files are large on average are kept as they are, so a run costs as much as what has landed since
    the last one.  Rows are not changed, repeated ones included.
    """
    number, version = _version(spark, table)
    batches = _landed_after(spark, table, version["through"])
    kept, small = [], {folder: _sizes(spark, folder) for folder in batches.values()}
    for name in version["folders"]:
        sizes = _sizes(spark, os.path.join(table, name))
        if sum(sizes) >= len(sizes) * file_bytes / 2:
            kept.append(name)
        else:
            small[os.path.join(table, name)] = sizes
    parts = max(1, -(-sum(map(sum, small.values())) // file_bytes))
    if sum(map(len, small.values())) <= parts:
        return False
    name = os.path.join("merged", uuid.uuid4().hex)
    _read(spark, list(small), schema).coalesce(parts).write.parquet(os.path.join(table, name))
    _publish(spark, table, number + 1, {"through": max(batches, default=version["through"]), "folders": [*kept, name]})
    return True


def table_report(rows: DataFrame) -> DataFrame:
    """``row_count, distinct_rows`` of a table; nulls are equal."""
    each = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    return each.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count("*").alias("distinct_rows"))


def compact_tables(spark: SparkSession, tables: dict[str, str], schemas: dict[str, StructType], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact each stored table (name to folder) and report what a reader finds afterwards.

    Returns ``table_name, row_count, distinct_rows, files_before, files_after``.
    """
    report = None
    for name, folder in tables.items():
        before = len(read_stored_table(spark, folder, schemas[name]).inputFiles())
        compact_table(spark, folder, schemas[name], file_bytes)
        rows = read_stored_table(spark, folder, schemas[name])
        line = table_report(rows).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows",
            F.lit(before).cast("bigint").alias("files_before"), F.lit(len(rows.inputFiles())).cast("bigint").alias("files_after"),
        )
        report = line if report is None else report.union(line)
    return report
