"""Removal of boilerplate lines: lines that many different sites carry.

Each distinct line gets a HyperLogLog sketch of its sites, built and merged by aggregation.  Lines
whose estimate lies near the threshold are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.repeats import carried
from memberlens.llm.textscan import BLANKS
from memberlens.sources.sinks import cut_lineage

MIN_SITES = 10
LOG_REGISTERS = 8
DEVIATIONS = 5


def _dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, drop in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = (text or "").split("\n")
            gone = set(drop or ())
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text or "")
            counts.append(len(lines) if text else 0)
            removed.append(len(gone))
        arrays = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, batch.column(3)], ["doc_id", "n_lines", "n_removed", "text", "carried"])


def boilerplate_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes of lines (trimmed of spaces, not blank) that stand on ``min_sites`` sites or more."""
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
    lines = lines.where(F.col("site").isNotNull() & (F.btrim("line", F.lit(BLANKS)) != "")).select("site", F.xxhash64(F.trim("line")).alias("line"))
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sketch"))
    margin = DEVIATIONS * 1.04 / 2 ** (LOG_REGISTERS / 2)
    spread = sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = cut_lineage(spread.where(F.col("sites") >= min_sites * (1 - margin)))
    near = spread.where(F.col("sites") <= min_sites * (1 + margin)).select("line")
    exact = lines.join(near, "line").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return spread.where(F.col("sites") > min_sites * (1 + margin)).select("line").union(exact.select("line"))


def remove_boilerplate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove the lines that stand on at least ``min_sites`` different sites.

    Returns one row per input row: doc_id, n_lines, n_removed and text (the other lines, unchanged).
    Lines are compared without spaces at their ends; lines of white space only always stay.  A null text has
    no lines and gives an empty text.  A row without a site loses such lines too but adds no site.
    Rows without an id and repeated rows are treated like any other.  Only the
    columns named in ``carry`` are kept, unchanged, in the struct ``carried``.
    """
    common = cut_lineage(boilerplate_lines(docs, text_col, site_col, min_sites))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"), carried(carry))
    kind = texts.schema["carried"].dataType.simpleString()
    lines = texts.select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    found = lines.select("doc_id", "key", "at", F.xxhash64(F.trim("line")).alias("line")).join(common, "line")
    drop = found.groupBy(F.col("doc_id").alias("id"), F.col("key").alias("k")).agg(F.collect_set("at").alias("drop"))
    both = texts.join(drop, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("k")), "left")
    found = both.select("doc_id", "text", "drop", "carried").mapInArrow(
        _dropped, f"doc_id long, n_lines long, n_removed long, text string, carried {kind}"
    )
    return found if carry else found.drop("carried")
