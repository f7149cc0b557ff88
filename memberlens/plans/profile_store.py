"""The stored profile table: a full build, and a refresh that writes only the members whose profiles changed.

``target`` holds the profiles of the last full build.  Each refresh adds a folder under ``target/_changes`` with the new profiles of
changed members, and a mark for members that are gone.  For each member, readers take the latest.  Spark does not see folders
with a leading underscore as part of a table, and a full build replaces them together with the rest.
A refresh that stops part-way leaves a folder without ``_SUCCESS``, which is never read; running it again completes
the work.  Run one refresh of a table at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.profiles import PROFILE_COLUMNS, build_profiles
from memberlens.sources.sinks import cut_lineage, folder_names, path_exists, write_table

#: After this many refreshes the next one stores all profiles again, so that readers have few folders to merge.
MOST_CHANGE_SETS = 30


def _store(profiles: DataFrame, target: str, fmt: str) -> None:
    write_table(profiles, target, fmt, sort_by=["member_id"], partitionOverwriteMode="static")


def store_profiles(tables: dict[str, DataFrame], target: str, fmt: str = "parquet") -> None:
    """Build profiles from ``tables`` and store them at ``target``, replacing earlier runs.

    ``fmt`` is any format that Spark can write here, such as ``orc``.
    """
    _store(build_profiles(tables), target, fmt)


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def _change_sets(spark: SparkSession, target: str) -> list[str]:
    """Folders of the completed refreshes since the last full build, in order."""
    changes = os.path.join(target, "_changes")
    return [f for n in folder_names(spark, changes) if _complete(spark, f := os.path.join(changes, n))]


def read_stored(spark: SparkSession, target: str, fmt: str = "parquet", fields: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """The stored profiles, or only some ``fields`` of them."""
    full = spark.read.format(fmt).load(target).select(*PROFILE_COLUMNS)
    folders = _change_sets(spark, target)
    if not folders:
        return full.select(*fields)
    changes = spark.read.format(fmt).option("basePath", os.path.join(target, "_changes")).load(folders)
    latest = changes.groupBy(F.col("member_id").alias("id")).agg(F.max("refresh").alias("latest"))
    same = F.col("member_id").eqNullSafe(F.col("id"))
    kept = full.join(latest, same, "left_anti")
    changed = changes.join(latest, same & (F.col("refresh") == F.col("latest")), "left_semi").where("NOT gone")
    return kept.select(*fields).union(changed.select(*fields))


def changed_members(current: DataFrame, stored: DataFrame) -> DataFrame:
    """``id, gone`` of the members whose profile is new, different or no longer there.

    Profiles are compared by two independent hashes, so only these and the ids are moved.
    """
    text = F.to_json(F.struct(*PROFILE_COLUMNS))

    def hashes(profiles: DataFrame, sign: int) -> DataFrame:
        row = profiles.select(F.col("member_id").alias("id"), text.alias("t"))
        return row.select("id", F.lit(sign).alias("n"), *[(sign * h("t").cast("decimal(20,0)")).alias(c) for c, h in (("a", F.xxhash64), ("b", F.hash))])

    sums = hashes(current, 1).union(hashes(stored, -1)).groupBy("id").agg(
        F.max("n").alias("there"), *[F.sum(c).alias(c) for c in ("n", "a", "b")]
    )
    return sums.where("n <> 0 OR a <> 0 OR b <> 0").select("id", (F.col("there") < 0).alias("gone"))


def refresh_profiles(spark: SparkSession, tables: dict[str, DataFrame], target: str, fmt: str = "parquet") -> DataFrame:
    """Bring the profile table at ``target`` up to date with ``tables`` and return it.

    Writes the changed members only, and nothing if there are none.  Builds the full table when ``target`` holds
    none yet.
    """
    if not _complete(spark, target):
        store_profiles(tables, target, fmt)
        return read_stored(spark, target, fmt)
    current = cut_lineage(build_profiles(tables))  # compared and then written
    changed = cut_lineage(changed_members(current, read_stored(spark, target, fmt)))
    if not changed.isEmpty():
        done = [int(os.path.basename(f).removeprefix("refresh=").split("-")[0]) for f in _change_sets(spark, target)]
        if len(done) >= MOST_CHANGE_SETS:
            _store(current, target, fmt)
        else:
            rows = changed.join(current, F.col("id").eqNullSafe(F.col("member_id")), "left")
            rows = rows.select(F.col("id").alias("member_id"), *PROFILE_COLUMNS[1:], "gone")
            name = f"refresh={max(done, default=0) + 1:012}-{uuid.uuid4().hex}"
            write_table(rows, os.path.join(target, "_changes", name), fmt)
    return read_stored(spark, target, fmt)
