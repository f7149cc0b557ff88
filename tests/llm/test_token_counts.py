"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest

from memberlens.llm.token_counts import TokenCounter, count_tokens, merged_length
from memberlens.llm.units import parts, units
from tests.llm.corpora import corpus, frame

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
PIECES = ["a", "the", " ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "'s", "'", "ll", "12", "½", "É", "é", "😀", "中文", "!", "-", "​", "ǅ"]


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n: int, extra: str = "<|endoftext|>") -> list[str]:
    """Made-up texts of white space, digits and letters in unusual orders."""
    rng = random.Random(3)
    return ["".join(rng.choices([*PIECES, extra], k=rng.randrange(16))) for _ in range(n)]


def test_lowest_rank_is_merged_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("x", "x"): 3}
    assert merged_length("abc", ranks) == 1
    assert merged_length("abab", ranks) == 2
    assert merged_length("xxxxx", ranks) == 3
    assert merged_length("", ranks) == 0


def test_cuts_lose_nothing():
    for text in odd_texts(500):
        assert "".join(units(text)) == text
        assert b"".join(parts(text.encode(), 6)) == text.encode()
    assert max(map(len, parts(b"word " * 1000, 64))) <= 64


def test_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    rows = [*corpus(), *((10_000 + i, t) for i, t in enumerate(odd_texts(3000)))]
    rows += [(20_000, "long word " * 400_000), (20_001, "ab" * 50_000), (None, "no id"), (20_001, "repeated id")]
    library = Tokenizer.from_file(model_file())
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    found = count_tokens(frame(spark, rows), model_file()).collect()
    assert sorted([tuple(r)[:3] for r in found], key=repr) == sorted(want, key=repr)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_other_models_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            TokenCounter(f.read())
