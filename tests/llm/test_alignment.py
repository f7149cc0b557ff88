"""The alignment of two tokenizers against a plain version of it."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from memberlens.llm.alignment import align_tokenizers, linked_pairs, lockstep
from tests.llm.corpora import corpus, frame
from tests.llm.test_token_counts import odd_texts

NEEDS_FILES = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(a: list[bytes], b: list[bytes]) -> list[tuple[range, range]]:
    ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, side)))} for side in (a, b)]
    groups, last = [], (0, 0)
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        now = tuple(e[cut] for e in ends)
        groups.append((range(last[0], now[0]), range(last[1], now[1])))
        last = now
    return groups


def test_lanes_advance_together():
    lanes = [([2, 3, 5], [5, 5]), ([], []), ([4], [1, 1, 2]), ([1, 2, 3, 1], [2, 2, 2, 1])]
    sides = [np.cumsum(sum((lane[s] for lane in lanes), [])) for s in (0, 1)]
    bounds = [np.cumsum([0, *[len(lane[s]) for lane in lanes]]) for s in (0, 1)]
    groups = np.stack(lockstep(*sides, *bounds)).T.tolist()
    assert groups == [[0, 2, 0, 1], [2, 3, 1, 2], [3, 4, 2, 5], [4, 7, 5, 8], [7, 8, 8, 9]]


def test_links_of_large_groups_are_taken_together():
    a, b = np.array([1, 1, 2]), np.array([5, 6, 6, 7])
    _, pair, times = linked_pairs(a, b, tuple(np.array([[0, 2], [2, 3], [0, 3], [3, 4]])))
    assert {(int(p) >> 24, int(p) & 0xFFFFFF): int(t) for p, t in zip(pair, times, strict=True)} == {(1, 5): 2, (1, 6): 4, (2, 7): 1}


@NEEDS_FILES
def test_alignment_equals_a_plain_version(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_file, piece_file = files()
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    from memberlens.llm.units import BYTE_LETTERS

    back = {letter: b for b, letter in BYTE_LETTERS.items()}
    rows = [*corpus(), *((10_000 + i, t) for i, t in enumerate(odd_texts(1500)))]
    rows += [(20_000, "▁ marked"), (20_001, "<s> <0x41> </s>"), (20_002, "ab cd\r\n;\r " * 20_000), (20_002, "ab"), (None, "x\x00y"), (20_003, "=" * 9000)]

    def piece(i: int) -> bytes:
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    want, pairs_of = [], []
    for _, text in rows:
        whole = " " + (text or "")
        a, b = first.encode(whole, add_special_tokens=False), second.encode(text or "")
        a_ids, a_bytes, b_bytes = a.ids, [bytes(map(back.get, t)) for t in a.tokens], [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == whole.encode():
            want.append([0, 0, 0, 0, ""])
            pairs_of.append(Counter())
            continue
        groups = plain_groups(a_bytes, b_bytes)
        shown = ";".join(",".join(str(a_ids[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        pairs_of.append(Counter((a_ids[i], b[j]) for x, y in groups for i in x for j in y))
        want.append([len(a_ids), len(b), len(groups), pairs_of[-1].total(), sha256(shown.encode()).hexdigest()])
    count = Counter(p for pairs in pairs_of for p in pairs)
    best: dict[int, int] = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    for row, pairs in zip(want, pairs_of, strict=True):
        row[4:4] = [sum(t for p, t in pairs.items() if count[p] == best[p[0]]), sum(t * count[p] for p, t in pairs.items())]

    found, dictionary = align_tokenizers(frame(spark, rows), byte_file, piece_file)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(i, *w) for (i, _), w in zip(rows, want, strict=True)], key=repr)
    assert {(r.a, r.b): (r.n, r.best) for r in dictionary.collect()} == {p: (n, n == best[p[0]]) for p, n in count.items()}


@NEEDS_FILES
def test_empty_table(spark):
    assert [t.count() for t in align_tokenizers(frame(spark, []), *files())] == [0, 0]
