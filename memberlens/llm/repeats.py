"""Search for passages that occur more than once in a corpus, shared by the span deduplicators.

A *window* is a fixed number of consecutive units (bytes or words) of one text.  Every window
picks one of its short grams, the one with the smallest hash, as its anchor.  Equal windows pick
the same anchor, so only texts that share an anchor need to be compared.  The windows that follow
one another and pick the same anchor form a *block*.

A block is kept as ``place``, one long that packs the block's first unit, a tag of its text
and its number of windows.  Places of one text sort by their first unit.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.textscan import SLICE_BYTES, Rolling, Slice, sliding_argmin, slices, window_owner
from memberlens.sources.sinks import cut_lineage

TAG_BITS, COUNT_BITS = 24, 7
START_SHIFT = TAG_BITS + COUNT_BITS
BLOCK = ["anchor", "block", "doc_id", "place"]
#: Blocks are dealt out in this many buckets at least, and handled about so many at a time.
LEAST_BUCKETS, PACKED_BLOCKS = 1024, 250_000
#: The hashes of so much text stay in a core's cache.
CACHED_BYTES = 1 << 16
#: A task holds at most about this many blocks of one bucket.
HELD_BLOCKS = 2_000_000


@dataclass(frozen=True)
class Units:
    """What a window counts: ``window`` words or bytes, with anchors of ``gram`` of them."""

    words: bool
    window: int
    gram: int

    def of(self, part: Slice) -> tuple[Rolling, np.ndarray, tuple | None]:
        """Rolling hashes over the units, where each text's units begin, and the words' bytes."""
        if not self.words:
            return part.rolling(), part.bounds, None
        start, end, first = part.words()
        return Rolling(part.rolling().ranges(start, end)), first, (start, end)


def sweep(df: DataFrame) -> DataFrame:
    """Let Spark delete the shuffle files that only finished steps needed; returns ``df``, a stored result.

    They go when the driver's JVM collects the plans that refer to them, which it would do late by
    itself.  Call this once no variable holds such a plan.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df


def tagged(docs: DataFrame, id_col: str, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, tag, text, carried): the tag tells apart different texts under one id."""
    text = F.col(text_col)
    tag = F.coalesce(F.xxhash64(text), F.lit(0)).bitwiseAND((1 << TAG_BITS) - 1)
    return docs.select(F.col(id_col).alias("doc_id"), tag.alias("tag"), text.alias("text"), carried(carry))


def carried(columns: Sequence[str]) -> Column:
    """Other columns of the input in one struct, so that no name can clash with a result's."""
    return F.struct(*[F.col(c) for c in columns] or [F.lit(None).cast("int").alias("nothing")]).alias("carried")


def tag_of(place: str) -> Column:
    return F.shiftright(F.col(place), COUNT_BITS).bitwiseAND((1 << TAG_BITS) - 1)


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First unit and number of windows of packed places."""
    return places >> START_SHIFT, (places & ((1 << COUNT_BITS) - 1)) + 1


def pack(start: np.ndarray, tag: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << START_SHIFT) | (tag << COUNT_BITS) | (count - 1)


def _blocks(units: Units, slice_bytes: int = SLICE_BYTES) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in slices(batch.column(2), slice_bytes):
                hashes, bounds, _ = units.of(part)
                starts, owner = window_owner(bounds, units.window)
                if not len(starts):
                    continue
                grams = hashes.windows(units.gram)
                at = sliding_argmin(grams, units.window - units.gram + 1)[starts]
                first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])])
                last = np.r_[first[1:], len(at)] - 1
                low, row = starts[first], part.first + owner[first]
                place = pack(low - bounds[owner[first]], tags[row], last - first + 1)
                block = hashes.ranges(low, starts[last] + units.window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (grams[at[first]].view(np.int64), block.view(np.int64), ids[row], place)],
                    BLOCK,
                )

    return run


def block_rows(texts: DataFrame, units: Units) -> DataFrame:
    """The blocks of all texts with an id, as (anchor hash, block hash, doc_id, place)."""
    return texts.where("doc_id is not null and text is not null").drop("carried").mapInArrow(
        _blocks(units), "anchor long, block long, doc_id long, place long"
    )


def _packed(units: Units, buckets: int) -> Callable:
    """Blocks as few large rows: those of one bucket of anchors lie together, as arrays of 64-bit numbers."""

    def pack_up(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [c.to_numpy().astype(np.int64, copy=False) for c in pa.Table.from_batches(held).columns]
        bucket = (columns[0].view(np.uint64) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        bounds = pa.py_buffer((8 * np.r_[first, len(order)]).astype(np.int32))
        arrays = [pa.Array.from_buffers(pa.binary(), len(first), [None, bounds, pa.py_buffer(c[order])]) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int64)), *arrays], ["bucket", *BLOCK])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for found in _blocks(units, CACHED_BYTES)(batches):
            held.append(found)
            n += len(found)
            if n >= PACKED_BLOCKS:
                yield pack_up(held)
                held, n = [], 0
        if held:
            yield pack_up(held)

    return run


def _compared(held: list[list[np.ndarray]], whole: bool) -> pa.RecordBatch:
    """Tell which of the blocks an earlier document has too; of ``whole`` buckets, leave out anchors that occur once."""
    anchor, block, ids, place = (np.concatenate(c) for c in zip(*held, strict=True))
    at = np.arange(len(anchor))
    if whole:
        at = np.argsort(anchor)
        same = anchor[at[1:]] == anchor[at[:-1]]
        at = at[np.r_[False, same] | np.r_[same, False]]
    at = at[np.lexsort((ids[at], block[at]))]
    block, ids = block[at], ids[at]
    head = np.r_[True, block[1:] != block[:-1]][: len(at)]
    first = np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[at], ids, place[at], ids > ids[first])], ["anchor", "doc_id", "place", "later"])


def _compared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the blocks of a partition that is ordered by bucket, some whole buckets at a time.

    A bucket of over ``HELD_BLOCKS`` blocks is compared in parts.  Then some copies are not told from first
    blocks, and anchors that occur once stay; both only leave more blocks to look at.
    """
    held, n, last, whole = [], 0, None, True
    for batch in batches:
        for i, bucket in enumerate(batch.column(0).to_pylist()):
            ended = bucket != last
            if held and (ended and (n >= PACKED_BLOCKS or not whole) or n >= HELD_BLOCKS):
                whole = whole and ended
                yield _compared(held, whole)
                held, n, whole = [], 0, ended
            last = bucket
            held.append([np.frombuffer(c[i].as_buffer(), np.int64).copy() for c in batch.columns[1:]])
            n += len(held[-1][0])
    if held:
        yield _compared(held, whole)


def repeated_blocks(texts: DataFrame, units: Units) -> tuple[DataFrame, DataFrame]:
    """Blocks that repeat an earlier document's, and blocks whose windows still need a look.

    ``texts`` is the result of :func:`tagged`.  Both frames have (anchor, doc_id, place).  All windows of the
    first one's blocks occur in a document with a smaller id.  The second has the first document with each
    such block, and blocks whose anchor occurs elsewhere in other surroundings.

    Equal blocks have equal anchors, so one pass over the texts deals all blocks out by anchor, and the
    task that gets an anchor has all it needs.
    """
    buckets = max(LEAST_BUCKETS, 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = texts.where("doc_id is not null and text is not null").drop("carried").mapInArrow(
        _packed(units, buckets), "bucket long, anchor binary, block binary, doc_id binary, place binary"
    )
    dealt = packed.repartition("bucket").sortWithinPartitions("bucket")
    status = cut_lineage(dealt.mapInArrow(_compared_buckets, "anchor long, doc_id long, place long, later boolean"))
    del packed, dealt
    sweep(status)
    return status.where("later").drop("later"), status.where("not later").drop("later")


def with_places(texts: DataFrame, places: DataFrame, how: str, *also: str) -> DataFrame:
    """Each text beside the list of its places (and other columns of ``places``, as parallel lists)."""
    entry = F.struct("place", *also)
    lists = places.withColumn("tag", tag_of("place")).groupBy("doc_id", "tag").agg(F.collect_list(entry).alias("found"))
    lists = lists.select("doc_id", "tag", *[F.col(f"found.{c}").alias(c) for c in ("place", *also)])
    return texts.join(lists, ["doc_id", "tag"], how).select("doc_id", "tag", "text", "place", *also, "carried")


def repeated_windows(windows: DataFrame, within: bool) -> DataFrame:
    """The (doc_id, place) of ``windows`` (window, doc_id, place) that occur earlier among them.

    Earlier means in a document with a smaller id, or, if ``within``, also before in the same one.
    """
    order = F.struct("doc_id", "place") if within else F.col("doc_id")
    first = windows.groupBy("window").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    return windows.join(first, "window").where(order > F.col("first")).select("doc_id", "place")


def _window_hashes(units: Units) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for part in slices(batch.column(2)):
                hashes, bounds, _ = units.of(part)
                here = lists.slice(part.first, part.n)
                row = np.repeat(np.arange(part.n), here.value_lengths().to_numpy())
                start, count = unpack(here.flatten().to_numpy())
                each = np.repeat(np.arange(len(row)), count)
                at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                row = row[each]
                window = hashes.ranges(bounds[row] + at, bounds[row] + at + units.window)
                row += part.first
                place = pack(at, tags[row], np.ones(len(at), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(ids[row]), pa.array(place)], ["window", "doc_id", "place"]
                )

    return run


def windows_of(texts: DataFrame, places: DataFrame, units: Units) -> DataFrame:
    """Every single window of the blocks ``places``, as (window hash, doc_id, place)."""
    listed = with_places(texts, places, "inner")
    return listed.mapInArrow(_window_hashes(units), "window long, doc_id long, place long")


def covered(places: np.ndarray, n: int, window: int) -> np.ndarray:
    """Which of a text's ``n`` units lie in a window of the given places."""
    start, count = unpack(places)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, np.minimum(start + count - 1 + window, n), -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray) -> int:
    """Number of maximal runs of true values."""
    return int(np.count_nonzero(mask[1:] & ~mask[:-1]) + (len(mask) > 0 and mask[0]))
