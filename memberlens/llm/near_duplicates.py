"""Near-duplicate documents: minimum hashes in bands, signature check, exact check, components.

1. Every text becomes the set of its distinct word shingles (as 64-bit hashes).  Texts with the
   same set form a class, which its smallest id represents from there on.
2. Each class has minima under universal hash functions, in bands of ``ROWS``.  Classes that agree on
   all rows of a band share a bucket.  Every member is compared with the bucket's smallest id.
   Members that are still in another component than the rest are then compared with the whole bucket.
3. A signature drops nearly all unlike pairs inside the join; the full sets of the rest decide.  It
   has one bit of each minimum, and the parities of the shingles that fall into each of ``PARITIES``
   cells.  Two sets differ in at least as many shingles as in parities, so these drop no true pair.

The number of bands and the limit on differing bits follow from the similarity asked for.  Two texts
of just that similarity miss each other in all bands, or differ in too many bits, with a probability of
at most ``MISSED`` each, so fewer than one such pair in a million is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.components import connected_components
from memberlens.llm.repeats import sweep
from memberlens.llm.textscan import Rolling, mix, slices
from memberlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
ROWS = 5
MISSED = 2.5e-7
PARITIES = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

@dataclass(frozen=True)
class Limits:
    """What signatures for a similarity (in percent) need: bands, and the most bits of minima that may differ."""

    percent: int
    bands: int
    most_bits: int

    @property
    def minimum_words(self) -> int:
        return -(-self.bands * ROWS // 64)


def limits(percent: int) -> Limits:
    """The smallest limits that lose at most ``MISSED`` of the pairs of this similarity each."""
    if not 0 < percent < 100:
        raise ValueError(f"a similarity of {percent}% is not between 0 and 100")
    bands = ceil(log(MISSED) / log(1 - (percent / 100) ** ROWS))
    k, odds = bands * ROWS, (1 - percent / 100) / 2  # equal minima have equal bits, others half of the time
    most, tail = k, 0.0
    while (tail := tail + comb(k, most) * odds**most * (1 - odds) ** (k - most)) <= MISSED:
        most -= 1
    return Limits(percent, bands, most)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle make one."""
    for part in slices(column):
        part.data = _LOWER[part.data]
        start, end, first = part.words()
        words = Rolling(part.rolling().ranges(start, end))
        shingles = words.windows(SHINGLE_WORDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield words.ranges(np.array([a]), np.array([b])) if b > a else np.empty(0, np.uint64)


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        out = np.minimum(out, (factors * low[i : i + 2048] + offsets).min(axis=1))
    return out


def _signed(limit: Limits) -> Callable:
    n = limit.bands * ROWS
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, (n, 1), dtype=np.uint32)
    weights = np.random.default_rng(12).integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, bits = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), bands.append(None), bits.append(None)
                    continue
                spread = mix(shingles)
                keys.append(f"{int(spread.sum()):016x}{int(np.bitwise_xor.reduce(mix(spread))):016x}")
                rows = mix(_minima(shingles, factors, offsets).astype(np.uint64)).reshape(limit.bands, ROWS)
                bands.append(mix((rows * weights).sum(axis=1) + np.arange(limit.bands, dtype=np.uint64)).view(np.int64))
                packed = np.zeros(limit.minimum_words * 64 + PARITIES, bool)
                packed[:n] = rows.ravel() & np.uint64(1)
                packed[-PARITIES:] = np.bincount((spread % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
                bits.append(np.packbits(packed).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.string()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(bits, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "bits"],
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "shingles"])


def _alike(limit: Limits) -> Column:
    """Whether the signatures of u and v allow a link."""
    words = limit.minimum_words
    bits = [F.bit_count(F.col("u_bits")[i].bitwiseXOR(F.col("v_bits")[i])) for i in range(words + PARITIES // 64)]
    minima, parities = (reduce(lambda x, y: x + y, b) for b in (bits[:words], bits[words:]))
    differing = (100 - limit.percent) * (F.col("u_size") + F.col("v_size"))
    return (minima <= limit.most_bits) & ((100 + limit.percent) * parities <= differing)


def _named(signatures: DataFrame, end: str) -> DataFrame:
    return signatures.select(*[F.col(c).alias(f"{end}_{n}" if n else end) for c, n in (("doc_id", ""), ("n_shingles", "size"), ("bits", "bits"))])


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are similar enough.  A text stored many times under one id counts once."""
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    once = texts.join(ids, "doc_id").withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
    sets = cut_lineage(once.select("doc_id", "text").mapInArrow(_sets, "doc_id long, shingles array<long>"))
    one = sweep(sets).select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    two = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    both = pairs.join(one, "u").join(two, "v").withColumn("common", F.size(F.array_intersect("a", "b")))
    alike = 100 * F.col("common") >= percent * (F.size("a") + F.size("b") - F.col("common"))
    return cut_lineage(both.where(alike).select("u", "v"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity_percent: int = 85) -> DataFrame:
    """Group documents whose word-shingle sets have a similarity of ``similarity_percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id that a chain
    of such links reaches) and kept (whether the row's id is that one).  Texts that are null or
    hold no word have no shingles and link with nothing, not even with each other.  A row without
    an id takes the component of its text if another row has the same set, else null, and is never
    kept.  Repeated rows give repeated results.  Other columns are ignored.
    """
    limit = limits(similarity_percent)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_signed(limit), "doc_id long, n_shingles long, set_key string, bands array<long>, bits array<long>")
    )
    classes = (
        signed.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "bits")).alias("first"))
        .select("set_key", "first.*")
    )
    classes = cut_lineage(classes)
    members = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("center"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(members.join(shared, "band"))
    near = members.where("doc_id <> center").select(F.col("doc_id").alias("u"), F.col("center").alias("v")).distinct()
    near = near.join(_named(classes, "u"), "u").join(_named(classes, "v"), "v").where(_alike(limit)).select("u", "v")
    links = _confirmed(near, texts, similarity_percent)

    # A member that is linked with its bucket's center, if only through others, needs no more checks there.
    grouped = connected_components(links)
    placed = members.where("n > 2").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "center", F.coalesce("component", "doc_id").alias("component")
    )
    main = placed.where("doc_id = center").select("band", F.col("component").alias("main"))
    placed = cut_lineage(placed.where("doc_id <> center").join(main, "band"))
    apart = placed.where("component <> main").select("band", F.col("doc_id").alias("u"), F.col("component").alias("u_component"))
    rest = placed.select("band", F.col("doc_id").alias("v"), "component", "main").join(apart.select("band").distinct(), "band", "left_semi")
    apart, rest = apart.join(_named(classes, "u"), "u"), rest.join(_named(classes, "v"), "v")
    other = (F.col("component") != F.col("u_component")) & ((F.col("component") == F.col("main")) | (F.col("u") < F.col("v")))
    more = cut_lineage(apart.join(rest, "band").where(other & _alike(limit)).select("u", "v").distinct())
    if not sweep(more).isEmpty():
        grouped = connected_components(links.union(_confirmed(more, texts, similarity_percent)))

    place = classes.select("set_key", F.col("doc_id").alias("node")).join(grouped, "node", "left")
    place = place.select("set_key", F.coalesce("component", "node").alias("component"))
    found = signed.join(place, "set_key", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
