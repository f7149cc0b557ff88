"""Language identification word by word, with a linear-chain conditional random field.

A word's features are its first and last bytes, its byte trigrams and its entry in a lexicon of
frequent words.  The transitions between the languages of neighbouring words are learned with them,
so code-switched text is labelled in stretches.  Forward-backward gives every word's probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.textscan import BLANKS, WORD_SLICE_BYTES, Rolling, Slice, slices

UNKNOWN = "und"
SAMPLE_ROWS, SAMPLE_BYTES = 250, 20_000
CHAIN_WORDS = 256
LEXICON = 4_000
GRAM_BITS, EDGE_BITS = 15, 14

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class Words:
    """The words of a slice: their text, their features (indices into the weight tables) and their chains."""

    owner: np.ndarray
    grams: np.ndarray
    gram_start: np.ndarray
    gram_end: np.ndarray
    edges: np.ndarray
    hashes: np.ndarray
    lettered: np.ndarray
    chain: np.ndarray


def _bucket(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - bits)


def read_words(part: Slice) -> Words:
    start, end, first = part.words()
    owner = np.repeat(np.arange(part.n), np.diff(first))
    # Two spaces around every text stand for its borders.
    shift = 2 * owner + 2
    data = np.full(len(part.data) + 2 * part.n + 2, 32, np.uint8)
    data[np.arange(len(part.data)) + 2 * np.repeat(np.arange(part.n), np.diff(part.bounds)) + 2] = part.data
    low, high = start + shift, end + shift
    folded = _FOLD[data]
    triples = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    size = high - low
    head = triples[low] & np.where(size > 2, 0xFFFFFF, np.where(size > 1, 0xFFFF, 0xFF)).astype(np.uint32)
    tail = triples[np.maximum(high - 3, low - 1)]
    edges = np.column_stack([_bucket(head, EDGE_BITS), _bucket(tail | np.uint32(1 << 24), EDGE_BITS)])
    letters = np.append(0, np.cumsum(_ASCII_LETTER[data] | (data >= 128)))
    breaks = np.append(0, np.cumsum(data == 10))[low]
    place = np.arange(len(start)) - first[owner]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (breaks[1:] != breaks[:-1]) | (place[1:] % CHAIN_WORDS == 0)]
    hashes = Rolling(folded.astype(np.uint64) + np.uint64(1)).ranges(low, high)
    return Words(owner, _bucket(triples, GRAM_BITS), low - 1, high - 1, edges, hashes, letters[high] > letters[low], np.flatnonzero(new[: len(start)]))


@dataclass
class LanguageModel:
    """Weights per feature and language, and the scores of going from one word's language to the next's."""

    names: list[str]
    grams: np.ndarray
    edges: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray
    moves: np.ndarray

    def entry(self, words: Words) -> np.ndarray:
        """Each word's row in the lexicon's weights; the last row is for all other words."""
        at = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.hashes, at, len(self.lexicon))

    def scores(self, words: Words) -> np.ndarray:
        total = np.zeros((len(words.grams) + 1, len(self.names)), np.float64)
        np.cumsum(self.grams[words.grams], axis=0, out=total[1:])
        own = total[words.gram_end] - total[words.gram_start]
        return own + self.edges[words.edges].sum(axis=1) + self.entries[self.entry(words)]

    def marginals(self, scores: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all chains at once, longest first.

        Returns every word's probability of each language, and the expected number of each move.
        """
        moves = np.exp(self.moves)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        length = np.diff(np.append(chain, len(scores)))
        order = np.argsort(-length, kind="stable")
        first, length = chain[order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        forward, backward = local.copy(), np.ones_like(local)
        for t, n in enumerate(alive):
            at = first[:n] + t
            if t:
                forward[at] *= forward[at - 1] @ moves
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        pairs = np.zeros_like(moves)
        for t in range(len(alive) - 1, 0, -1):
            at = first[: alive[t]] + t
            after = local[at] * backward[at]
            before = after @ moves.T
            scale = (forward[at - 1] * before).sum(axis=1, keepdims=True)
            pairs += moves * (forward[at - 1].T @ (after / scale))
            backward[at - 1] = before / before.sum(axis=1, keepdims=True)
        found = forward * backward
        return found / found.sum(axis=1, keepdims=True), pairs


def fit_language_model(texts: list[str], languages: list[str], rounds: int = 4, seed: int = 1) -> LanguageModel:
    """Fit on texts of known language.

    The texts are cut into stretches of 3 to 60 words and strung together in random order, so the
    training chains switch languages and the transitions can be learned.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, name in zip(texts, languages, strict=True):
        words, at = text.split(), 0
        while at < len(words):
            size = int(rng.integers(3, 60))
            pieces.append((" ".join(words[at : at + size]), names.index(name), len(words[at : at + size])))
            at += size
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    batches = [pieces[i : i + 400] for i in range(0, len(pieces), 400)]
    read = []
    for batch in batches:
        part = next(slices(pa.array([" ".join(p[0] for p in batch)]), 1 << 40))
        truth = np.repeat([p[1] for p in batch], [len(p[0].encode().split()) for p in batch])
        read.append((read_words(part), truth))
    hashes, counts = np.unique(np.concatenate([w.hashes for w, _ in read]), return_counts=True)
    lexicon = np.sort(hashes[np.argsort(-counts, kind="stable")[:LEXICON]])
    k = len(names)
    model = LanguageModel(names, np.zeros((1 << GRAM_BITS, k)), np.zeros((1 << EDGE_BITS, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    seen = [np.full(w.shape, 1e-2) for w in (model.grams, model.edges, model.entries, model.moves)]

    def step(weights: np.ndarray, past: np.ndarray, gradient: np.ndarray) -> None:
        past += gradient**2
        weights += 0.2 * gradient / np.sqrt(past) - 1e-5 * weights

    def gathered(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.column_stack([np.bincount(index, v, size) for v in values.T])

    for _ in range(rounds):
        for i in rng.permutation(len(read)):
            words, truth = read[i]
            found, pairs = model.marginals(model.scores(words), words.chain)
            error = np.eye(k)[truth] - found
            size = words.gram_end - words.gram_start
            at = np.repeat(words.gram_start - np.cumsum(size) + size, size) + np.arange(size.sum())
            grams = gathered(words.grams[at], np.repeat(error, size, axis=0), 1 << GRAM_BITS)
            edges = gathered(words.edges.ravel(), np.repeat(error, 2, axis=0), 1 << EDGE_BITS)
            entries = gathered(model.entry(words), error, len(lexicon) + 1)
            inside = np.setdiff1d(np.arange(1, len(truth)), words.chain)
            moves = np.zeros((k, k))
            np.add.at(moves, (truth[inside - 1], truth[inside]), 1)
            for weights, past, gradient in zip(
                (model.grams, model.edges, model.entries, model.moves), seen, (grams, edges, entries, moves - pairs), strict=True
            ):
                step(weights, past, gradient)
    return model


def _labelled(model: LanguageModel | None) -> Callable:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    names = pa.array([*(model.names if model else []), UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), WORD_SLICE_BYTES):
                words = read_words(part)
                k, n = len(names) - 1, len(words.owner)
                best, score, offsets = np.full(part.n, k), np.zeros(part.n), np.zeros(part.n + 1, np.int32)
                lists = pa.array([[]] * part.n, kind)
                if n and model:
                    found, _ = model.marginals(model.scores(words), words.chain)
                    told = np.column_stack([np.bincount(words.owner, p * words.lettered, part.n) for p in found.T])
                    total = np.bincount(words.owner, words.lettered, part.n)
                    best = np.where(total > 0, told.argmax(axis=1), k)
                    score = told.max(axis=1) / np.maximum(total, 1)
                    plain = np.bincount(part.owner(np.flatnonzero(_ASCII_LETTER[part.data])), minlength=part.n)
                    for i in np.flatnonzero((plain == 0) & (total > 0)):  # bytes of letters, or of symbols only?
                        if not any(map(str.isalpha, part.text(i).decode("utf-8", "replace"))):
                            best[i], score[i] = k, 0.0
                    label = np.where(best[words.owner] == k, k, found.argmax(axis=1))
                    first = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (words.owner[1:] != words.owner[:-1])])
                    base = np.searchsorted(words.owner, words.owner[first])
                    stretches = pa.StructArray.from_arrays(
                        [
                            pa.array((first - base).astype(np.int32)),
                            pa.array((np.append(first[1:], n) - base).astype(np.int32)),
                            names.take(pa.array(label[first])),
                        ],
                        fields=list(kind.value_type),
                    )
                    offsets[1:] = np.cumsum(np.bincount(words.owner[first], minlength=part.n))
                    lists = pa.ListArray.from_arrays(pa.array(offsets), stretches).cast(kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n), names.take(pa.array(best)), pa.array(np.clip(score, 0, 1)), lists],
                    ["doc_id", "lang_pred", "score", "stretches"],
                )

    return run


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Label every word of every document with a language, after learning from ``labelled``.

    The model is fitted on at most ``SAMPLE_ROWS`` different texts of each language, of at most
    ``SAMPLE_BYTES`` bytes, taken in the order of a hash.  Returns one row per input row: doc_id, lang_pred (the language with
    the largest share of the words), score (that share, 0 to 1) and stretches (first word, end and
    language of each run of words).  The language is ``und`` for a null text, a text without letters, or
    if nothing was labelled.  Rows without an id and repeated rows are labelled like any other.  Other
    columns are ignored.
    """
    sample = labelled.where((F.octet_length(text_col) <= SAMPLE_BYTES) & F.col(lang_col).isNotNull() & (F.btrim(text_col, F.lit(BLANKS)) != ""))
    sample = sample.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = sample.select("lang", "h").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_ROWS).drop("place")
    rows = sample.join(F.broadcast(chosen), ["lang", "h"]).groupBy("h", "lang").agg(F.min("text").alias("text")).orderBy("h", "lang").collect()
    model = fit_language_model([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _labelled(model), "doc_id long, lang_pred string, score double, stretches array<struct<first:int,end:int,lang:string>>"
    )
