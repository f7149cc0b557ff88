"""Removal of byte strings that occur earlier in the corpus, with suffixes sorted deep-shallow.

Blocks that share an anchor (see :mod:`memberlens.llm.repeats`) come together in one task.  There the
suffixes that start their windows are sorted: first by a multikey quicksort on a few leading
characters of eight bytes, then, where suffixes still agree, by blind tries.  Such a trie keeps
only the depth at which its members part, found by comparison with one of them, and looks at no byte
between.  Suffixes that share a leaf at the full window length are copies of one string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.repeats import (
    Units,
    covered,
    pack,
    repeated_blocks,
    repeated_windows,
    runs,
    sweep,
    tagged,
    unpack,
    windows_of,
    with_places,
)
from memberlens.llm.textscan import sliding_argmin, slices
from memberlens.sources.sinks import cut_lineage

WINDOW_BYTES = 100
UNITS = Units(words=False, window=WINDOW_BYTES, gram=28)
SHALLOW = 2
BATCH_BLOCKS = 5_000
COMMON_ANCHOR = 20_000


def _starts(order_keys: list[np.ndarray]) -> np.ndarray:
    """Where a new run of equal rows begins in sorted key columns."""
    new = np.ones(len(order_keys[0]), bool)
    if len(new):
        new[1:] = False
        for k in order_keys:
            new[1:] |= k[1:] != k[:-1]
    return new


def equal_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` that start at ``at`` by their first ``length`` bytes.

    Returns the order (positions in ``at``; equal suffixes keep theirs) and, for each place of that
    order, whether its suffix differs from the one before.
    """
    padded = np.r_[data, np.zeros(length + 8, np.uint8)]
    chars = np.lib.stride_tricks.sliding_window_view(padded, 8)

    def char(rows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Eight bytes of each suffix from ``depth`` on, as one number; bytes past ``length`` count as zero."""
        c = np.ascontiguousarray(chars[at[rows] + depth]).view(">u8").ravel().astype(np.uint64)
        over = np.clip(np.asarray(depth) + 8 - length, 0, 8).astype(np.uint64) * np.uint64(8)
        return np.where(over < 64, (c >> np.minimum(over, np.uint64(63))) << np.minimum(over, np.uint64(63)), np.uint64(0))

    # Shallow: each round sorts the runs that are still tied by their next character.
    order = np.arange(len(at))
    new = np.zeros(len(at), bool)
    new[:1] = True
    for depth in range(0, 8 * SHALLOW, 8):
        group, key = np.cumsum(new), char(order, depth)
        inner = np.lexsort((key, group))
        order, key = order[inner], key[inner]
        new |= _starts([group, key])

    # Deep: a level of all tries at once.  Each group is split where its members first leave its leader.
    first = np.flatnonzero(new)
    size = np.diff(np.r_[first, len(order)])
    live = np.repeat(size > 1, size)
    while live.any():
        place = np.flatnonzero(live)
        lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))[place]
        depth = np.full(len(place), length)
        open_ = np.arange(len(place))
        for d in range(8 * SHALLOW, length, 8):
            same = char(order[place[open_]], d) == char(order[lead[open_]], d)
            depth[open_[~same]] = d
            open_ = open_[same]
        group = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
        parts = np.minimum.reduceat(depth, group)
        size = np.diff(np.r_[group, len(place)])
        split = np.repeat(parts, size)
        done = split >= length  # one leaf: every member equals its leader
        live[place[done]] = False
        place, split, lead = place[~done], split[~done], lead[~done]
        if not len(place):
            break
        key = char(order[place], split)
        inner = np.lexsort((key, lead))
        order[place] = order[place[inner]]
        new[place] |= _starts([lead, key[inner]])
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(order)])
        live &= np.repeat(size > 1, size)
    return order, new


def _block_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed blocks out of their texts; their anchor brings equal windows together."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(3)
        for part in slices(batch.column(2)):
            here = lists.slice(part.first, part.n)
            row = np.repeat(np.arange(part.n), here.value_lengths().to_numpy())
            places = here.flatten().to_numpy()
            start, count = unpack(places)
            low = part.bounds[row] + start
            grams = part.rolling().windows(UNITS.gram)
            width = WINDOW_BYTES - UNITS.gram + 1
            anchor = grams[sliding_argmin(grams, width)[low]] if len(low) else np.empty(0, np.uint64)
            data = part.data.tobytes()
            blocks = [data[a:b] for a, b in zip(low.tolist(), (low + count - 1 + WINDOW_BYTES).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(ids[part.first + row]), pa.array(places), pa.array(blocks, pa.binary())],
                ["anchor", "doc_id", "place", "block"],
            )


def _later_copies(table: pa.Table) -> pa.RecordBatch:
    """The windows of whole anchor groups that equal an earlier one, as (doc_id, place)."""
    ids, places = table.column("doc_id").to_numpy(), table.column("place").to_numpy()
    order = np.lexsort((places, ids))
    order = order[_starts([ids[order], places[order]])]  # a repeated row is no copy of itself
    ids, places = ids[order], places[order]
    blocks = table.column("block").combine_chunks().take(pa.array(order))
    low = np.frombuffer(blocks.buffers()[1], np.int32)[blocks.offset : blocks.offset + len(blocks)].astype(np.int64)
    data = np.frombuffer(blocks.buffers()[2], np.uint8)
    start, count = unpack(places)
    each = np.repeat(np.arange(len(ids)), count)
    step = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    by, new = equal_suffixes(data, low[each] + step, WINDOW_BYTES)
    again = np.sort(by[~new])  # equal suffixes keep their order, which is by document and place
    tag = (places[each[again]] >> 7) & ((1 << 24) - 1)
    # Neighbouring windows of a block go on as one place.
    head = np.r_[True, (np.diff(again) != 1) | (np.diff(each[again]) != 0)] if len(again) else np.empty(0, bool)
    first = np.flatnonzero(head)
    length = np.diff(np.r_[first, len(again)])
    again, tag = again[first], tag[first]
    place = pack(start[each[again]] + step[again], tag, length)
    return pa.RecordBatch.from_arrays([pa.array(ids[each[again]]), pa.array(place)], ["doc_id", "place"])


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a partition that is ordered by anchor, some whole groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(i, BATCH_BLOCKS) for b in batches for i in range(0, len(b), BATCH_BLOCKS)):
        anchors = batch.column(0).to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
        ended = cut > 0 or (len(held) > 0 and held[-1].column(0)[-1].as_py() != anchors[0])
        if ended and sum(len(b) for b in held) + cut >= BATCH_BLOCKS:
            yield _later_copies(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield _later_copies(pa.Table.from_batches(held))


def _without_copies(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"]
    for batch in batches:
        lists, rows = batch.column(3), []
        for part in slices(batch.column(2)):
            for i in range(part.n):
                text, found = part.data[part.bounds[i] : part.bounds[i + 1]], lists[part.first + i].values
                if found is None:
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                gone = covered(found.to_numpy(), len(text), WINDOW_BYTES)
                kept = text[~gone].tobytes()
                kept = kept.decode("utf-8", "ignore").encode() if whole_characters else kept
                rows.append((len(text), int(gone.sum()), runs(gone), kept))
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        arrays = [pa.array(x, pa.int64()) for x in columns[:3]] + [pa.array(columns[3], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, batch.column(4)], names)


def remove_repeated_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte inside a string of 100 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one; occurrences may
    overlap.  Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed stretches)
    and kept (the bytes left, as binary, because a cut may fall inside a
    character; ``whole_characters`` drops what is left of such a character).  All strings are
    judged on the input.  A null text counts as empty.  A row without an id is neither searched nor a
    source.  Rows that share an id count as one document, and repeated rows leave each other alone.
    Only the columns named in ``carry`` are kept, unchanged, in the struct ``carried``.

    An anchor that occurs over ``COMMON_ANCHOR`` times could overfill a task.  The windows of
    its blocks are dealt out by their own content instead, and the first of each is found by aggregation.
    """
    texts = tagged(docs, id_col, text_col, carry)
    inside, rest = repeated_blocks(texts, UNITS)
    common = F.broadcast(cut_lineage(rest.groupBy("anchor").count().where(F.col("count") > COMMON_ANCHOR).select("anchor")))
    blocks = with_places(texts, rest.join(common, "anchor", "left_anti"), "inner").mapInArrow(
        _block_bytes, "anchor long, doc_id long, place long, block binary"
    )
    few = blocks.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_groups, "doc_id long, place long")
    many = repeated_windows(windows_of(texts, rest.join(common, "anchor", "left_semi"), UNITS), within=True)
    spans = cut_lineage(inside.select("doc_id", "place").union(few).union(many))
    kind = texts.schema["carried"].dataType.simpleString()
    found = with_places(texts, sweep(spans), "left").mapInArrow(
        partial(_without_copies, whole_characters=whole_characters),
        f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, carried {kind}",
    )
    return found if carry else found.drop("carried")
