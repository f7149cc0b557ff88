"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

Both token sequences of a text cover the same bytes.  Where a token of each ends at the same byte, the text is
cut; the tokens between two cuts are a group, and all its pairs are links.  A worker aligns all documents
of a batch in lockstep: one NumPy vector per side holds the documents' current tokens, each step advances the side that
is behind, and documents that are finished leave the vectors.  Documents are cut into lanes at the ends of words,
so a very long one takes no more steps than many short ones.

How many documents link a pair of token ids is then counted over the corpus.  Documents are dealt with in blocks
of about two megabytes, so that counts are looked up once for each pair of a block, not once for each link.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.textscan import WORD_SLICE_BYTES, slices
from memberlens.llm.units import BYTE_LETTERS, parts
from memberlens.sources.sinks import cut_lineage

LANE_BYTES = 2048
_SIDE_BITS = 24  # a pair of token ids is one number: a << 24 | b
_MARK = "▁"
#: How byte-level tokenizers split texts into words.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TwoTokenizers:
    """Encodes lanes of text with a byte-level tokenizer (a) and with a piece model (b)."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tiktoken import Encoding

        spec = json.loads(byte_level)
        byte_of, special = {letter: b for b, letter in BYTE_LETTERS.items()}, {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [bytes(map(byte_of.get, "".join(m) if isinstance(m, list) else m.replace(" ", ""))) for m in spec["model"]["merges"]]
        if spec["normalizer"] or spec["pre_tokenizer"].get("add_prefix_space") or any(ranks[t] != 256 + i for i, t in enumerate(merged)):
            raise ValueError("the byte-level tokenizer must take texts as they are and number its tokens in the order of merges")
        self.a = Encoding("a", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        proto = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("the piece model must take texts as they are and have a piece for every byte")
        if any(_MARK in p.piece.lstrip(_MARK) for p in proto.pieces):
            raise ValueError("pieces must keep to white-space boundaries")
        spec.add_dummy_prefix = False  # lanes bring their own space
        self.b = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(_MARK, " ").encode()) for p in proto.pieces])

    def encode(self, lanes: list[bytes]) -> list[tuple[bytes, bytes] | None]:
        """Both sides' ids of each lane.  None for a lane with a mark in it, which side b would give back as a space."""
        texts = [lane.decode("utf-8", "replace") for lane in lanes]
        sides = zip(texts, map(self.a.encode_ordinary, texts), self.b.encode(texts, num_threads=1), strict=True)
        return [None if _MARK in text else (array("i", a).tobytes(), array("i", b).tobytes()) for text, a, b in sides]


@lru_cache(maxsize=1)
def two_tokenizers(byte_level: str, pieces: bytes) -> TwoTokenizers:
    """The worker's own pair of tokenizers."""
    return TwoTokenizers(byte_level, pieces)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align all lanes at once; lane i has the tokens a_bounds[i]:a_bounds[i+1] and b_bounds[i]:b_bounds[i+1].

    ``a_ends`` and ``b_ends`` are the tokens' last bytes, counted over all lanes.  Returns the groups of tokens between cuts, in
    order, as first and end token of side a and of side b.  All pairs of a group are links.
    """
    a, b, last = a_bounds[:-1].copy(), b_bounds[:-1].copy(), a_bounds[1:]
    running = a < last
    a, b, last = a[running], b[running], last[running]
    a_from, b_from, emitted = a.copy(), b.copy(), []
    while len(a):
        behind = a_ends[a] - b_ends[b]
        cut = behind == 0
        a, b = a + (behind <= 0), b + (behind >= 0)
        emitted.append(np.stack([a_from[cut], a[cut], b_from[cut], b[cut]]))
        a_from, b_from = np.where(cut, a, a_from), np.where(cut, b, b_from)
        running = a < last
        if not running.all():
            a, b, last, a_from, b_from = (x[running] for x in (a, b, last, a_from, b_from))
    groups = np.concatenate(emitted, axis=1) if emitted else np.zeros((4, 0), np.int64)
    return tuple(groups[:, np.argsort(groups[0], kind="stable")])


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] numbers), then those of start[1], and so on."""
    return np.arange(count.sum()) + np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, with the sum of their ``times``."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def _side(ids: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, how often each occurs, and where each group's ids begin."""
    group = np.repeat(np.arange(len(start)), count)
    keys, times = _summed(group << _SIDE_BITS | ids[_ranges(start, count)], np.ones(len(group), np.int64))
    return keys & (1 << _SIDE_BITS) - 1, times, np.searchsorted(keys >> _SIDE_BITS, np.arange(len(start) + 1))


def linked_pairs(a_ids, b_ids, groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of ``groups`` as (group, pair of ids, times); equal ids of a group are taken together."""
    a_from, a_to, b_from, b_to = groups
    n_a, n_b = a_to - a_from, b_to - b_from
    one = (n_a == 1) & (n_b == 1)
    single = a_ids[a_from[one]] << _SIDE_BITS | b_ids[b_from[one]]
    many = np.flatnonzero(~one)
    a, a_times, a_at = _side(a_ids, a_from[many], n_a[many])
    b, b_times, b_at = _side(b_ids, b_from[many], n_b[many])
    row = np.repeat(np.arange(len(many)), np.diff(a_at))  # the group of each distinct id of side a
    width = np.diff(b_at)[row]
    left, right = np.repeat(np.arange(len(a)), width), _ranges(b_at[:-1][row], width)
    owner = np.r_[np.flatnonzero(one), many[row[left]]]
    return owner, np.r_[single, a[left] << _SIDE_BITS | b[right]], np.r_[np.ones(len(single), np.int64), a_times[left] * b_times[right]]


@lru_cache(maxsize=1)
def _decimals(n: int) -> np.ndarray:
    """The digits of the numbers below ``n``, after as many zero bytes as needed."""
    width = len(str(n - 1))
    return np.frombuffer(b"".join(str(i).encode().rjust(width, b"\0") for i in range(n)), np.uint8).reshape(n, width)


def _rendered(a_ids, b_ids, groups) -> tuple[bytes, np.ndarray]:
    """Every group as ``a1,a2|b1,b2;`` in decimal ids, and where each group's text ends."""
    a_from, a_to, b_from, b_to = groups
    ids, mark = np.zeros(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[_ranges(a_from + b_from, a_to - a_from)] = a_ids
    ids[_ranges(a_to + b_from, b_to - b_from)] = b_ids
    mark[a_to + b_from - 1], mark[a_to + b_to - 1] = ord("|"), ord(";")
    decimals = _decimals(max(int(ids.max(initial=0)) + 1, 1 << 16))
    digits = np.concatenate([decimals[ids], mark[:, None]], axis=1)
    shown = digits > 0
    return digits[shown].tobytes(), np.cumsum(shown.sum(axis=1))[a_to + b_to - 1]


class Aligned:
    """What is known of one document so far."""

    def __init__(self):
        self.whole, self.counts, self.text = True, np.zeros(4, np.int64), sha256()
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, counts: list[int], text: bytes, pairs: np.ndarray, times: np.ndarray) -> None:
        if counts[2]:
            self.text.update(b";" * bool(self.counts[2]) + text[:-1])
            self.counts += counts
            self.pairs, self.times = _summed(np.r_[self.pairs, pairs], np.r_[self.times, times]) if len(self.pairs) else (pairs, times)

    def row(self) -> tuple:
        if not self.whole or not self.counts[2]:
            return 0, 0, 0, 0, "", [], []
        return *self.counts.tolist(), self.text.hexdigest(), self.pairs, self.times


def _align(own: TwoTokenizers, docs: list[Aligned], texts: list[bytes]) -> None:
    """Align a part of each document and add the result to it."""
    lanes = [(i, lane) for i, text in enumerate(texts) if text for lane in parts(text, LANE_BYTES)]
    tokens = own.encode([lane for _, lane in lanes])
    for (i, _), found in zip(lanes, tokens, strict=True):
        docs[i].whole &= found is not None
    kept = [(i, found) for (i, _), found in zip(lanes, tokens, strict=True) if docs[i].whole]
    owner = np.array([i for i, _ in kept], np.int64)
    ids, ends, bounds = [], [], []
    for side, sizes in enumerate((own.a_sizes, own.b_sizes)):
        ids.append(np.frombuffer(b"".join([found[side] for _, found in kept]), "i4").astype(np.int64))
        ends.append(np.cumsum(sizes[ids[side]]))
        bounds.append(np.cumsum([0, *[len(found[side]) // 4 for _, found in kept]]))
    groups = lockstep(*ends, *bounds)
    rendered, text_ends = _rendered(*ids, groups)
    group_doc = owner[np.searchsorted(bounds[0], groups[0], side="right") - 1]
    group, pair, times = linked_pairs(*ids, groups)
    # Links of one document and pair are taken together; pairs of all documents are sorted at once.
    order = np.lexsort((pair, group_doc[group]))
    doc, pair, times = group_doc[group][order], pair[order], times[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])][: len(doc)])
    doc, pair, times = doc[first], pair[first], np.add.reduceat(times, first) if len(first) else times
    at, links = np.searchsorted(group_doc, np.arange(len(docs) + 1)), np.searchsorted(doc, np.arange(len(docs) + 1))
    for i in np.unique(owner):
        lo, hi = at[i], at[i + 1]
        span = slice(links[i], links[i + 1])
        n_a, n_b = groups[1][hi - 1] - groups[0][lo], groups[3][hi - 1] - groups[2][lo]
        counts = [int(n_a), int(n_b), int(hi - lo), int(times[span].sum())]
        docs[i].add(counts, rendered[text_ends[lo - 1] if lo else 0 : text_ends[hi - 1]], pair[span], times[span])


_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times", "block"]
_TYPES = [pa.int64(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]


def _aligned(byte_level: str, pieces: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = two_tokenizers(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column(1), WORD_SLICE_BYTES):
                docs = [Aligned() for _ in range(part.n)]
                texts = [b" " + t if (t := part.text(i)) else b"" for i in range(part.n)]
                if part.n == 1:  # it may be very long
                    for text in parts(texts[0], WORD_SLICE_BYTES):
                        _align(own, docs, [text])
                else:
                    _align(own, docs, texts)
                rows = zip(*[d.row() for d in docs], strict=True)
                columns = [pa.array(list(c), t) for c, t in zip(rows, _TYPES[1:-1], strict=True)]
                ids = batch.column(0).slice(part.first, part.n)
                yield pa.RecordBatch.from_arrays([ids, *columns, pa.array([block] * part.n)], _NAMES)
                block += 1

    return run


def _looked_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the links of each document of a block."""
    pair, n, best = (counts.column(c).to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pair)
    pair, n, best = pair[order], n[order], best[order]
    held, times = docs.column("pairs").combine_chunks(), docs.column("times").combine_chunks()
    bounds = np.r_[0, np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    at, times = np.searchsorted(pair, held.flatten().to_numpy()), times.flatten().to_numpy()
    sums = [np.r_[0, np.cumsum(x)] for x in ((times * best[at], times * n[at]) if len(pair) else (times, times))]
    found = docs.select(_NAMES[:5])
    for name, total in zip(("n_best", "count_sum"), sums, strict=True):
        found = found.append_column(name, pa.array(total[bounds[1:]] - total[bounds[:-1]], pa.int64()))
    return found.append_column("groups_sha256", docs.column("groups_sha256"))


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (a) with a piece model (b), which puts a space before each text.

    Returns two tables.  The first has a row per row of ``docs``: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best
    (links whose pair is the most common one of its a, ties included), count_sum (of the links' pairs) and groups_sha256, the hash
    of the groups as decimal ids (``a1,a2|b1;a3|b2,b3``).  The second is the dictionary between the vocabularies: a, b, n (documents
    that link them) and best.  Null and empty texts, and those that a side's tokens do not give back, have zeros and an
    empty hash.  Ids may repeat or be null.  A long text is handled in parts.  Other columns are ignored.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        run = _aligned(f.read(), g.read())
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>, block long"
    aligned = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema))
    held = cut_lineage(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")))
    side = F.shiftright("pair", _SIDE_BITS)
    most = Window.partitionBy("a")
    pairs = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", side)
    pairs = cut_lineage(pairs.withColumn("best", F.col("n") == F.max("n").over(most)))
    counts = held.select("block", "pair").join(pairs, "pair").select(F.col("block").alias("of"), "pair", "n", F.col("best").cast("long").alias("best"))
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    found = aligned.groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_looked_up, result)
    return found, pairs.select("a", F.col("pair").bitwiseAND((1 << _SIDE_BITS) - 1).alias("b"), "n", "best")
