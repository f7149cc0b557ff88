"""Packing of tokenized documents into training sequences of a fixed length, by best fit decreasing.

Where a piece goes depends only on its length.  So the plan is made from the number of pieces of each
length, which is a table of at most ``capacity`` rows however large the corpus is.  The longest come
first, and each takes the tightest open sequence, which a segment tree over the remaining capacities
finds in logarithmic time.  Pieces of one length that meet equal sequences are placed by one step.
The pieces then look up their places by length and rank.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.textscan import WORD_SLICE_BYTES, slices
from memberlens.sources.sinks import cut_lineage

CAPACITY = 2048
END_ID = 0
#: A worker keeps the words of up to two spans of its texts, each with about this many entries.
CACHED_WORDS = 300_000
RANKED_ROWS = 100_000


#: The byte-level alphabet of BPE vocabularies: printable bytes stand for themselves, the rest for 256 and up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512), strict=False))
#: Letters whose lower case depends on the library or on their neighbours.
_BY_CONTEXT = {"İ", "Σ"}
#: A tokenizer with these parts lower-cases words and encodes every run of letters by itself.
_LETTER_RUNS = ["NFC", "Replace", "Lowercase"], r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokens(dict):
    """The token ids (little-endian, 32 bits) of words; each worker encodes a word once while it stays in use.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those
    of its words in turn.  When the table is full a new one begins, which takes over the words it meets again.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.runs, spec = Tokenizer.from_str(model), {}, json.loads(model)
        self.model, self.older, self.older_runs = self.tokenizer.model, {}, {}
        parts = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.by_letters = (parts, split) == _LETTER_RUNS and not spec["model"].get("continuing_subword_prefix")

    def _marks(self, marks: str) -> bytes:
        if marks not in self.runs:
            ids = self.tokenizer.encode(marks, add_special_tokens=False).ids
            self.runs[marks] = array("I", ids).tobytes()
        return self.runs[marks]

    def _letters(self, run: str) -> bytes:
        """Tokens of a run of lower-case letters, straight from the merge table: much faster than a whole encoding."""
        ids = self.runs.get(run) or self.older_runs.get(run)
        if ids is None:
            symbols = run if run.isascii() else run.encode().decode("latin-1").translate(_ALPHABET)
            ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        self.runs[run] = ids
        return ids

    def learn(self, words: set[bytes]) -> None:
        """Encode those of ``words`` that are not known yet."""
        if len(self) + len(self.runs) > CACHED_WORDS:
            self.older, self.older_runs, self.runs = dict(self), self.runs, {}
            self.clear()
        new, rest = words.difference(self), []
        again = new.intersection(self.older)
        self.update((w, self.older[w]) for w in again)
        for word in new - again:
            text = word.decode("utf-8", "replace")
            run = text.rstrip(punctuation)
            plain = self.by_letters and run.isalpha()
            if plain and (text.isascii() or not _BY_CONTEXT & set(text) and is_normalized("NFC", text)):
                ids = self._letters(run.lower())
                self[word] = ids + self._marks(text[len(run) :]) if len(run) < len(text) else ids
            else:
                rest.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in rest], add_special_tokens=False)
        self.update((w, array("I", e.ids).tobytes()) for w, e in zip(rest, found, strict=True))


@lru_cache(maxsize=2)
def word_tokens(model: str) -> WordTokens:
    """The worker's own word table for a tokenizer."""
    return WordTokens(model)


def _pieces(model: str, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        known = word_tokens(model)
        for batch in batches:
            for part in slices(batch.column(1), WORD_SLICE_BYTES):
                texts = [part.text(i).split() for i in range(part.n)]
                known.learn(set().union(*texts))
                rows = []
                for i, words in enumerate(texts):
                    ids = b"".join([known[w] for w in words]) + END_ID.to_bytes(4, "little")
                    for k in range(0, len(ids), 4 * capacity):
                        piece = ids[k : k + 4 * capacity]
                        rows.append((part.first + i, k // 4 // capacity, k // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                columns[0] = batch.column(0).take(columns[0])
                columns[1] = columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


class OpenSequences:
    """A segment tree that counts the open sequences under each remaining capacity."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)

    def add(self, room: int, n: int) -> None:
        at = room + self.size
        while at:
            self.tree[at] += n
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of an open sequence that holds ``length``."""
        at = length + self.size
        while not self.tree[at]:
            while at & 1:  # a right child: everything above to the right starts at an uncle
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.tree[2 * at] else 2 * at + 1
        return at - self.size


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit decreasing for ``counts[length]`` pieces of each length.

    Returns steps (length, rank, n, sequence, each, offset): pieces number rank to rank + n - 1 of that
    length fill the sequences from ``sequence`` on, ``each`` pieces apiece, starting at ``offset``.  The
    number of steps depends on the capacity, not on the number of pieces.
    """
    tree, bins, used, steps = OpenSequences(capacity), defaultdict(list), 0, []

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            bins[room].append((first, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:  # nothing open fits: open as many as these pieces fill
                room, each = capacity, capacity // length
                first, n = used, -(-left // each)
                used += n
            else:
                each = room // length
                first, n = bins[room].pop()
                tree.add(room, -n)
            take = min(left, n * each)
            full, rest = divmod(take, each)
            steps.append((length, rank, take, first, each, capacity - room))
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + take, left - take
    return steps


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most ``capacity`` tokens.

    Each document ends with token 0.  Only a longer document is cut, into pieces of ``capacity``
    tokens and a last one that may be shorter.  Returns one row per piece: doc_id, piece (from 0), start
    (tokens of the document before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there).  Null and empty texts are a piece with the end token.
    Rows without an id and repeated rows are packed like any other.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    pieces = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            _pieces(model, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"
        )
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    steps = docs.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity), "length long, first long, n long, sequence long, each long, base long"
    )
    # Ranks within a length: parts of about RANKED_ROWS rows are numbered apart and follow one another.
    parts = max(counts.values(), default=0) // RANKED_ROWS + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count()
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    at = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(steps), "length").where((at >= 0) & (at < F.col("n")))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("base") + at % F.col("each") * F.col("length")).alias("offset"),
    )
