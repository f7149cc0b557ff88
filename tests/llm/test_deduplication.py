"""Deduplication against plain searches over all documents."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from memberlens.llm import repeats, suffix_dedup
from memberlens.llm.components import connected_components
from memberlens.llm.factor_dedup import remove_repeated_passages
from memberlens.llm.near_duplicates import MISSED, ROWS, _confirmed, limits, near_duplicates
from memberlens.llm.suffix_dedup import equal_suffixes, remove_repeated_strings
from tests.llm.corpora import corpus, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split(text):
    return WORD.findall(text or "")


def shingles(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in split(text)]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("seed", [5, 6])
def test_near_duplicates_equal_a_search_over_all_pairs(spark, seed):
    rows = corpus(seed)
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == expected_groups(rows)


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_near_duplicate_limits_lose_almost_no_pair(percent):
    found, s = limits(percent), percent / 100
    n, odds = found.bands * ROWS, (1 - s) / 2
    assert (1 - s**ROWS) ** found.bands <= MISSED
    assert sum(comb(n, k) * odds**k * (1 - odds) ** (n - k) for k in range(found.most_bits + 1, n + 1)) <= MISSED


def test_near_duplicates_at_a_lower_similarity(spark):
    w = [f"w{i}" for i in range(104)]
    near = [*w[:50], "changed", *w[51:70], "changed", *w[71:]]  # 90 of 110 shingles in common
    far = [f"v{i}" for i in range(104)]
    docs = frame(spark, [(1, " ".join(w)), (2, " ".join(near)), (3, " ".join(far))])
    for percent, kept in ((85, {1, 2, 3}), (80, {1, 3})):
        assert {r.doc_id for r in near_duplicates(docs, similarity_percent=percent).collect() if r.kept} == kept


def test_near_duplicates_of_rows_without_ids_and_repeated_rows(spark):
    text = "a b c d e f g"
    found = near_duplicates(frame(spark, [(4, text), (4, text), (None, text), (None, "alone"), (9, text)])).collect()
    assert sorted(map(str, found)) == sorted(
        [
            "Row(doc_id=4, n_shingles=3, component_id=4, kept=True)",
            "Row(doc_id=4, n_shingles=3, component_id=4, kept=True)",
            "Row(doc_id=None, n_shingles=3, component_id=4, kept=False)",
            "Row(doc_id=None, n_shingles=1, component_id=None, kept=False)",
            "Row(doc_id=9, n_shingles=3, component_id=4, kept=False)",
        ]
    )


def test_repeated_rows_give_one_link(spark):
    words = [f"w{i}" for i in range(300)]
    docs = frame(spark, [(1, " ".join(words)), (2, " ".join([*words, "more"]))] * 400)
    assert _confirmed(spark.createDataFrame([(2, 1)], "u long, v long"), docs, 85).count() == 1
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1)}


def test_components_of_a_long_path_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def expected_passages(rows):
    first, out = {}, {}
    for i, t in rows:
        w = split(t)
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, i), i)
    for i, t in rows:
        w = split(t)
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = True
        out[i] = (len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_repeated_passages_equal_a_search_over_all_windows(spark, seed):
    rows = corpus(seed)
    parsed = remove_repeated_passages(frame(spark, rows)).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in parsed}
    assert found == expected_passages(rows)
    assert sum(n for _, n, _ in found.values()) > 1000
    words = {i: split(t) for i, t in rows}
    for r in parsed:
        at = 0
        for f in r.factors:  # they join up to the text, and copies are copies
            assert f.start == at and f.length > 0
            at += f.length
            if f.source_id is not None:
                assert f.source_id < r.doc_id
                assert words[f.source_id][f.source_start : f.source_start + f.length] == words[r.doc_id][f.start : at]
        assert at == r.n_words


def test_a_copied_passage_is_one_factor(spark):
    a, b, c = ([f"{x}{i}" for i in range(300)] for x in "abc")
    rows = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join([*c[:7], *a[20:220], *b[100:180], *c[7:9]]))]
    found = {r.doc_id: [tuple(f) for f in r.factors] for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert found[2] == [(0, 300, None, None)]
    assert found[3] == [(0, 7, None, None), (7, 200, 1, 20), (207, 80, 2, 100), (287, 2, None, None)]


def expected_strings(rows):
    seen, out = set(), {}
    for i, t in sorted(rows):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if b[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(b[k : k + 100])
        edges = np.diff(np.r_[0, gone.astype(int), 0])
        out[i] = (len(b), int(gone.sum()), int((edges == 1).sum()), bytes(np.frombuffer(b, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize(("seed", "common"), [(5, 20_000), (6, 20_000), (5, 6)])
def test_repeated_strings_equal_a_search_over_all_strings(spark, monkeypatch, seed, common):
    monkeypatch.setattr(suffix_dedup, "COMMON_ANCHOR", common)
    rows = corpus(seed)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(frame(spark, rows)).collect()}
    assert found == expected_strings(rows)


def test_one_search_for_repeated_blocks_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = frame(spark, corpus(5))
    texts = repeats.tagged(docs.mapInArrow(counted, docs.schema), "doc_id", "text")
    repeats.repeated_blocks(texts, suffix_dedup.UNITS)
    assert read.value == docs.count()


@pytest.mark.parametrize("held", [2_000_000, 50])
def test_blocks_compared_in_parts_lose_no_copy(monkeypatch, held):
    monkeypatch.setattr(repeats, "PACKED_BLOCKS", 40)
    monkeypatch.setattr(repeats, "HELD_BLOCKS", held)
    rows = [(i, t) for i, t in corpus(5) if t]
    texts = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows], "tag": [0] * len(rows), "text": [t for _, t in rows]})
    blocks = pa.Table.from_batches(repeats._blocks(suffix_dedup.UNITS)([texts])).to_pylist()
    packed = pa.Table.from_batches(repeats._packed(suffix_dedup.UNITS, 3)([texts])).sort_by("bucket").to_batches(max_chunksize=7)
    found = {(r["doc_id"], r["place"]): r["later"] for r in pa.Table.from_batches(repeats._compared_buckets(packed)).to_pylist()}
    anchors, first = Counter(b["anchor"] for b in blocks), {}
    for b in blocks:
        first[b["block"]] = min(b["doc_id"], first.get(b["block"], b["doc_id"]))
    for b in blocks:
        later, got = b["doc_id"] > first[b["block"]], found.get((b["doc_id"], b["place"]))
        if held > len(blocks):
            assert got == (later if anchors[b["anchor"]] > 1 else None)
        else:
            assert got is not None or anchors[b["anchor"]] == 1
            assert later or not got


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(3)
    data = np.r_[rng.integers(97, 99, 3000), np.full(500, 97), np.tile(rng.integers(97, 123, 60), 20)].astype(np.uint8)
    at = np.arange(len(data) - 100)
    order, new = equal_suffixes(data, at, 100)
    strings = [data[i : i + 100].tobytes() for i in at]
    expected = sorted(range(len(at)), key=lambda i: strings[i])
    assert order.tolist() == expected
    assert new.tolist() == [k == 0 or strings[expected[k]] != strings[expected[k - 1]] for k in range(len(at))]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, near_duplicates])
def test_deduplication_of_empty_tables_and_rows_without_ids(spark, operator):
    assert operator(frame(spark, [])).collect() == []
    text = " ".join(f"w{i}" for i in range(80))
    rows = operator(frame(spark, [(None, text), (3, text), (3, text), (None, None)])).collect()
    assert len(rows) == 4
    assert all(r[2] == 0 for r in rows) or operator is near_duplicates
