"""Quality rules: fixed limits first, then boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.boosting import Trees, fit_trees
from memberlens.llm.textscan import Rolling, Slice, mix, slices
from memberlens.sources.sinks import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The score may not rise with symbols, repeated lines or repeated words.
DIRECTIONS = [0, 0, -1, -1, -1]
COUNTED = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS, "text_key"])
LABELLED_ROWS = 20_000
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
KEEP_SCORE = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _again(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order items by text and hash, and tell which equal the one before."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.r_[False, keys[1:] == keys[:-1]] if len(keys) else np.empty(0, bool)


def text_counts(part: Slice) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    start, end, first = part.words()
    rolling, bounds = part.rolling(), part.bounds
    blank = np.isin(part.data, [32, 9, 10, 11, 12, 13])

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    low, high, owner = part.lines()
    filled = np.append(0, np.cumsum(~blank))
    filled = filled[high] > filled[low]
    low, high, owner = low[filled], high[filled], owner[filled]
    order, same = _again(owner, rolling.ranges(low, high))
    n_dup_lines = np.bincount(owner[order[same]], minlength=part.n)

    triples = Rolling(rolling.ranges(start, end)).windows(3)
    count = np.diff(first)
    of_word = np.repeat(np.arange(part.n), count)
    at = np.flatnonzero(of_word[2:] == of_word[:-2]) if len(start) > 2 else np.empty(0, np.int64)
    order, same = _again(of_word[at], triples[at])
    twice = np.zeros(len(start) + 2, bool)
    hit = at[order[same | np.append(same[1:], False)]]
    for k in range(3):
        twice[hit + k] = True
    n_repeat_words = np.bincount(of_word[twice[: len(start)]], minlength=part.n)
    chars = per_text(~blank & (part.data & 0xC0 != 0x80))
    return np.column_stack([count, chars, per_text(_SYMBOL[part.data]), n_dup_lines, n_repeat_words])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            columns = [pa.array(c.astype(np.int64)) for c in text_counts(part).T]
            own = [batch.column(i).slice(part.first, part.n) for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([own[0], *columns, own[1]], ["doc_id", *COUNTS, "text_key"])


def features(counts: np.ndarray) -> np.ndarray:
    """Length of the text, and the other counts per word."""
    words = np.maximum(counts[:, :1], 1)
    return np.column_stack([np.log1p(counts[:, 0]), counts[:, 1:] / words])


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the ``COUNTS`` of every whole text, and text_key (its hash); a null text has no words."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    return texts.mapInArrow(_counted, COUNTED)


def fit_quality(counts: DataFrame, labels: DataFrame, sample: int = LABELLED_ROWS) -> Trees | None:
    """Fit the trees on at most ``sample`` labelled documents, or return None if only one class is labelled."""
    rows = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    table = counts.join(F.broadcast(rows), "doc_id").select(*COUNTS, "quality").toPandas().to_numpy(np.float64)
    if len(np.unique(table[:, -1] > 0)) < 2:
        return None
    return fit_trees(features(table[:, :-1]), (table[:, -1] > 0).astype(float), DIRECTIONS)


def _judged(trees: Trees | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(i).to_numpy() for i in range(1, 6)])
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            score = trees.score(features(counts)) if trees else np.ones(len(counts))
            extra = [pa.array(failed), pa.array(~failed & (score >= KEEP_SCORE)), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "base_failed", "kept", "score"])

    return run


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document whether it is worth keeping.

    ``labels`` has doc_id and quality (0 or 1) for some documents.  Returns one row per input row:
    doc_id, the ``COUNTS``, text_key (the text's hash), base_failed (under 50 words, or over half of them in repeated three-word
    windows), kept and score.  A document is kept if it passes those limits and the trees give good
    quality a probability of at least one half.  Without labels of both kinds, the limits alone
    decide.  A null or empty text has no words and fails.  Rows without an id and repeated rows are
    judged like any other.  Other columns are ignored.
    """
    counts = cut_lineage(document_counts(docs, id_col, text_col))
    schema = f"{COUNTED}, base_failed boolean, kept boolean, score double"
    return counts.mapInArrow(_judged(fit_quality(counts, labels)), schema)
