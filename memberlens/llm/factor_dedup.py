"""Removal of passages that an earlier document has, by a relative Lempel-Ziv parse.

All documents are cut into blocks at content-defined anchors.  The index names, for each block, the first document that has it and
where.  Blocks at the edge of a copied passage differ from the original's, so of those whose anchor occurs in other documents each
window of ``WINDOW_WORDS`` words is indexed too.

Every document is then parsed from left to right.  A factor starts where the last one ended and goes on as long as the index leads
through one earlier document word after word.  Words that no indexed passage covers form literal factors.  Where one copy follows
another, the windows across their border are in the index themselves, so a short factor counts only as part of a whole
window that an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.repeats import Units, block_rows, runs, sweep, tagged, unpack, windows_of, with_places
from memberlens.llm.textscan import slices
from memberlens.sources.sinks import cut_lineage

WINDOW_WORDS = 50
UNITS = Units(words=True, window=WINDOW_WORDS, gram=12)
FACTOR = "struct<start:long,length:long,source_id:long,source_start:long>"


def _first_places(rows: DataFrame, key: str) -> DataFrame:
    """Where each value of ``key`` that several documents have occurs first: ``key, source_id, source_place``."""
    first = rows.groupBy(key).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    first = first.where("first.doc_id < last")
    return cut_lineage(first.select(key, F.col("first.doc_id").alias("source_id"), F.col("first.place").alias("source_place")))


def _blocks_looked_up(texts: DataFrame) -> DataFrame:
    """The blocks whose anchor several documents have, each with the first place of its whole text if that is repeated.

    The index is stored before it is joined, so that Spark can split the rows of a very common block.
    """
    blocks = block_rows(texts, UNITS)
    anchors = blocks.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = cut_lineage(blocks.join(sweep(cut_lineage(anchors.select("anchor"))), "anchor").select("block", "doc_id", "place"))
    index = _first_places(sweep(shared), "block")
    return cut_lineage(shared.join(sweep(index), "block", "left").select("doc_id", "place", "source_id", "source_place"))


def indexed_matches(texts: DataFrame) -> DataFrame:
    """(doc_id, place, source_id, source_place): the blocks and windows of each document that an earlier one has."""
    blocks = sweep(_blocks_looked_up(texts))
    copied = F.col("source_id") < F.col("doc_id")
    windows = windows_of(texts, blocks.where(~F.coalesce(copied, F.lit(False))).select("doc_id", "place"), UNITS)
    edges = windows.join(sweep(_first_places(windows, "window")), "window").where(copied)
    return blocks.where(copied).union(cut_lineage(edges.select(*blocks.columns)))


def parse(n: int, place: np.ndarray, source: np.ndarray, source_place: np.ndarray) -> np.ndarray:
    """The factors of a text of ``n`` words, as rows of start, length, source and start there (-1 for literals)."""
    place, once = np.unique(place, return_index=True)
    source, (start, count), (there, _) = source[once], unpack(place), unpack(source_place[once])
    follows = (source[1:] == source[:-1]) & (np.diff(there) == np.diff(start)) & (start[1:] == (start + count)[:-1])
    head = np.flatnonzero(np.r_[True, ~follows])
    end = (start + count)[np.r_[head[1:], len(start)] - 1] - 1 + WINDOW_WORDS
    behind = np.r_[0, end[:-1]]
    begin = np.maximum(start[head], behind)
    copies = np.column_stack([begin, end - begin, source[head], there[head] + begin - start[head]])
    gaps = np.flatnonzero(begin > behind)
    literals = np.column_stack([behind[gaps], (begin - behind)[gaps], *np.full((2, len(gaps)), -1)])
    tail = [[end[-1], n - end[-1], -1, -1]] if end[-1] < n else np.empty((0, 4), np.int64)
    factors = np.concatenate([copies, literals, tail])
    return factors[np.argsort(factors[:, 0])]


def _factored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "n_removed", "n_spans", "text", "factors"]
    for batch in batches:
        lists, rows, factors = batch.columns[3:6], [], [np.empty((0, 4), np.int64)]
        for part in slices(batch.column(2)):
            start, end, first = part.words()
            for i in range(part.n):
                a, n = first[i], int(first[i + 1] - first[i])
                found = [c[part.first + i].values for c in lists]
                text = part.text(i)
                if found[0] is None:
                    rows.append((n, 0, 0, b" ".join(text.split())))
                    factors.append(np.array([[0, n, -1, -1]][: n > 0], np.int64).reshape(-1, 4))
                    continue
                factors.append(parse(n, *(f.to_numpy() for f in found)))
                _, length, source, _ = factors[-1].T
                gone = np.repeat(source != -1, length)
                base, keep = part.bounds[i], np.flatnonzero(~gone)
                words = [text[s:e] for s, e in zip((start[a + keep] - base).tolist(), (end[a + keep] - base).tolist(), strict=True)]
                rows.append((n, int(gone.sum()), runs(gone), b" ".join(words)))
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        arrays = [pa.array(x, pa.int64()) for x in columns[:3]] + [pa.array(columns[3], pa.binary()).cast(pa.string())]
        bounds, flat = np.cumsum([len(f) for f in factors]), np.concatenate(factors)
        literal = flat[:, 2] == -1
        fields = [pa.array(flat[:, k], mask=literal if k > 1 else None) for k in range(4)]
        fields = pa.StructArray.from_arrays(fields, ["start", "length", "source_id", "source_start"])
        arrays.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields))
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of 50 words that also starts in a document with a smaller id.

    Returns one row per input row: doc_id, n_words, n_removed, n_spans (removed stretches), text
    (the words left, joined by one space) and factors.  These join up to the whole text; each has its start and length in
    words and, if it is a copy, the earlier document and the start there (else null).
    All runs are judged on the input, not on what is left.
    A null or empty text has no words and gives an empty text.  A row without an id is neither
    searched nor a source.  Rows that share an id count as one document, so repeated rows leave each
    other alone.  Other columns are ignored.
    """
    texts = tagged(docs, id_col, text_col)
    matches = indexed_matches(texts)
    listed = with_places(texts, sweep(matches), "left", "source_id", "source_place")
    return listed.mapInArrow(
        _factored, f"doc_id long, n_words long, n_removed long, n_spans long, text string, factors array<{FACTOR}>"
    )
