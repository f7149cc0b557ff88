"""Token counts by byte-pair merging on a heap and a linked list, without making any token ids.

The symbols of a word start as its bytes.  A heap holds the adjacent pairs that the vocabulary merges; the
pair of lowest rank is merged first, its neighbours in the linked list form new pairs, and each merge leaves one
symbol fewer.  The count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.textscan import slices
from memberlens.llm.units import BYTE_LETTERS, parts, units

CACHED = 400_000
#: Longer words and units are counted each time they occur.
CACHED_LENGTH = 100
#: How byte-level tokenizers split texts into words, for ASCII.
_ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII
)


def merged_length(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left of ``symbols`` after all merges that ``ranks`` allows, lowest rank first."""
    held: list[str | None] = list(symbols)
    end = len(held)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    rank_of = ranks.get
    pairs = enumerate(zip(symbols, symbols[1:], strict=False))
    heap = [(rank, i) for i, pair in pairs if (rank := rank_of(pair)) is not None]
    heapify(heap)
    left = end
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if held[i] is None or j == end or rank_of((held[i], held[j])) != rank:
            continue  # one of the two has been merged with another neighbour since
        held[i], held[j] = held[i] + held[j], None
        after[i] = k = after[j]
        left -= 1
        if k < end:
            before[k] = i
            if (new := rank_of((held[i], held[k]))) is not None:
                heappush(heap, (new, i))
        if (h := before[i]) >= 0 and (new := rank_of((held[h], held[i]))) is not None:
            heappush(heap, (new, h))
    return left


class Remembered(dict):
    """The results of a function of short texts, kept until they become too many."""

    def __init__(self, function: Callable[[str], int]):
        self.function = function

    def __missing__(self, text: str) -> int:
        n = self.function(text)
        if len(text) <= CACHED_LENGTH:
            if len(self) >= CACHED:
                self.clear()
            self[text] = n
        return n


class TokenCounter:
    """Counts the tokens of texts."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        spec = json.loads(model)
        split = spec["pre_tokenizer"] or {}
        other = ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        stripping = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        if spec["normalizer"] or not plain or stripping or any(spec["model"].get(k) for k in other):
            raise ValueError("only byte-level BPE models without normalisation are supported")
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self.split = Tokenizer.from_str(model).pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.words, self.units = Remembered(self._word), Remembered(self._unit)

    def _word(self, word: str) -> int:
        return merged_length(word.translate(BYTE_LETTERS) if word.isascii() else word, self.ranks)

    def _unit(self, unit: str) -> int:
        words = _ASCII_WORDS.findall(unit) if unit.isascii() else [w for w, _ in self.split(unit)]
        return sum(map(self.words.__getitem__, words))

    def _between(self, text: str) -> int:
        if text.isascii():
            return sum(map(self.words.__getitem__, _ASCII_WORDS.findall(text)))
        return sum(map(self.units.__getitem__, units(text)))

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special string in it is one token."""
        between = self.special.split(text)
        return len(between) - 1 + sum(map(self._between, between))


@lru_cache(maxsize=2)
def token_counter(model: str) -> TokenCounter:
    """The worker's own counter for a tokenizer."""
    return TokenCounter(model)


def _counted(model: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in batches:
            sizes, counts = [], []
            for part in slices(batch.column(1)):
                for i in range(part.n):
                    text = part.text(i)
                    sizes.append(len(text))
                    counts.append(sum(counter.count(p.decode("utf-8", "replace")) for p in parts(text)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The length of every text: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer_file`` describes a byte-level BPE tokenizer; its special strings count as one token wherever
    they stand.  One row per input row, whatever its id; null and empty texts have no tokens.  Long
    texts are read in parts, so memory is bounded by the longest word.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _counted(model), "doc_id long, n_bytes long, n_tokens long"
    )
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
