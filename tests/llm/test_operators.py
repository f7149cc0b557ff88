"""Filters, labels, tokens, packing and vector search against plain versions or held-out truth."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from memberlens.llm import packing
from memberlens.llm.boosting import fit_trees
from memberlens.llm.language import identify_languages
from memberlens.llm.licences import find_licences
from memberlens.llm.line_dedup import remove_boilerplate_lines
from memberlens.llm.neighbours import nearest_neighbours
from memberlens.llm.packing import best_fit_plan, pack_documents
from memberlens.llm.pieces import Encoder, encode_documents, encoding_digests
from memberlens.llm.quality import COUNTS, judge_quality
from memberlens.llm.queries import document_languages, tokenizer_file
from tests.llm.corpora import corpus, frame
from tests.llm.test_deduplication import split

WORDS = tokenizer_file("word_bpe_49k.json")
PIECES = tokenizer_file("piece_bpe_32k.model")
ODD = ["It's A'LL re'd", "x\x1cz\x85q", "i̇ ́a á ΑΣ İ", "a<|endoftext|>b", "▁▁ a▁b", "  two  spaces ", "😀👍🏽 12 3a4", "a,b.c ###"]


def test_lines_on_many_sites_are_removed(spark):
    rows = [(i, f"own {i}\n Shared line \nrare\n\nend", f"site{i % 12}") for i in range(40)]
    rows = [(i, t if i % 12 < 9 else t.replace("rare", "other"), s) for i, t, s in rows] + [(90, None, "site1"), (None, "Shared line", None)]
    found = {r.doc_id: r for r in remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(found) == len(rows)
    assert found[0].text == "own 0\nrare\n"  # "rare" is on nine sites only; "end" and the shared line on twelve
    assert found[0].n_removed == 2 and found[0].n_lines == 5
    assert found[90].text == "" and found[None].text == ""


def test_every_token_is_packed_once_and_gapless(spark):
    from tokenizers import Tokenizer

    rows = [*corpus(), *((10_000 + i, t) for i, t in enumerate(ODD)), (20_000, "word " * 5000)]
    tokenizer = Tokenizer.from_file(WORDS)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    pieces = pack_documents(frame(spark, rows), WORDS).collect()
    assert Counter(p.doc_id for p in pieces) == {i: -(-len(x) // 2048) for i, x in ids.items()}
    filled = defaultdict(list)
    for p in pieces:
        assert p.start == 2048 * p.piece
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        filled[p.sequence_id].append((p.offset, p.length))
    for parts in filled.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= 2048
    assert len(filled) <= -(-sum(map(len, ids.values())) // 2048) + 1


def test_plan_equals_best_fit_one_piece_at_a_time():
    rng = random.Random(4)
    for _ in range(30):
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, 65), 20)}
        rooms: list[int] = []
        for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 64) - n)
        left = Counter()
        for length, _, n, first, each, _ in best_fit_plan(counts, 64):
            for k in range(n):
                left[first + k // each] += length
        assert sorted(64 - x for x in left.values()) == sorted(rooms)


def test_pieces_equal_the_library_and_span_the_source(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    rows = [*corpus(), *((10_000 + i, t) for i, t in enumerate(ODD))]
    texts = dict(rows)
    for r in encode_documents(frame(spark, rows), PIECES).collect():
        source = (texts[r.doc_id] or "").encode()
        assert r.ids == library.encode(source.decode())
        assert b"".join(source[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == source
    assert {r.n_bytes for r in encoding_digests(frame(spark, rows), PIECES).collect()} == {len((t or "").encode()) for t in texts.values()}


@pytest.mark.parametrize("squeeze", [True, False])
def test_compiled_character_map_equals_the_library(squeeze):
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    with open(PIECES, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    own = Encoder(model.SerializeToString())
    for text in [*ODD, "ｆｕｌｌ　ｗｉｄｔｈ ① ﬁ x² ½", "한국어 ｶﾞ ​ a", "", " "]:
        ((ids, _, _),) = own.encode([text.encode()])
        assert ids.tolist() == own.library.encode(text)


def test_quality_counts_and_verdicts(spark):
    rows = [*corpus(), (7_000, "a b c a b c"), (7_001, "x\nx\n \n \nx y"), (7_002, "é#*$ %&|<>")]
    labels = spark.createDataFrame([(i, int((t or "").count("changed") == 0)) for i, t in rows], "doc_id long, quality int")
    found = {r.doc_id: r for r in judge_quality(frame(spark, rows), labels).collect()}
    for i, text in rows:
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        triples = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        often = Counter(triples)
        again = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected = [len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again)]
        assert [found[i][c] for c in COUNTS] == expected
        assert found[i].base_failed == (len(w) < 50 or 2 * len(again) > len(w))
        assert not (found[i].base_failed and found[i].kept)


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) - x[:, 1] + rng.normal(0, 0.2, 3000) > 0).astype(float)
    trees = fit_trees(x, y, [1, -1, 0])
    assert ((trees.score(x) > 0.5) == y).mean() > 0.85
    for feature, way in ((0, 1), (1, -1)):
        line = np.repeat(x[:50], 60, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 60), 50)
        assert (way * np.diff(trees.score(line).reshape(50, 60)) >= -1e-9).all()


def test_languages_of_held_out_documents(spark, small_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, small_dir).collect() if r.held_out]
    assert len(held) > 20
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.95


def test_code_switched_text_is_labelled_in_stretches(spark):
    rng = random.Random(1)
    word = {"aa": lambda: "".join(rng.choices("abcde", k=5)), "zz": lambda: "".join(rng.choices("vwxyz", k=5))}
    known = [(i, " ".join(word[n]() for _ in range(80)), n) for i, n in enumerate(["aa", "zz"] * 20)]
    mixed = " ".join([word["aa"]() for _ in range(30)] + [word["zz"]() for _ in range(20)])
    texts = [(1, mixed), (2, "12 34 😀"), (3, None), (None, "abcab")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(docs, spark.createDataFrame(known, "doc_id long, text string, lang string")).collect()}
    assert [tuple(s) for s in found[1].stretches] == [(0, 30, "aa"), (30, 50, "zz")]
    assert [found[i].lang_pred for i in (1, 2, 3, None)] == ["aa", "und", "und", "aa"]


def test_rare_language_is_learned_beside_many_copies(spark):
    rng = random.Random(3)
    text = {n: [" ".join("".join(rng.choices(a, k=5)) for _ in range(60)) for _ in range(8)] for n, a in (("aa", "abcde"), ("zz", "vwxyz"))}
    known = [(i, text["aa"][i % 8], "aa") for i in range(6000)] + [(9000 + i, t, "zz") for i, t in enumerate(text["zz"][:2])]
    docs = spark.createDataFrame([(1, text["zz"][7]), (2, text["aa"][7])], "doc_id long, text string")
    found = identify_languages(docs, spark.createDataFrame(known, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "zz", 2: "aa"}


def test_licence_notices_are_named(spark):
    plain = "\n".join("some plain words of an ordinary text stand here".split()[k % 5 :][0] * 3 + " and more" for k in range(30))
    notices = {
        1: ("Released under the MIT License.", "mit"),
        2: ("Licensed under the Apache License, Version 2.0.", "apache"),
        3: ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        4: ("This file is distributed under a custom license of the Foo company, see the terms of use.", "unknown"),
        5: ("nothing of that kind", None),
        6: (None, None),
    }
    rows = [(i, t and f"{plain}\n{t}") for i, (t, _) in notices.items()]
    found = {r.doc_id: r for r in find_licences(frame(spark, rows)).collect()}
    assert {i: r.licence for i, r in found.items()} == {i: n for i, (_, n) in notices.items()}
    assert found[1].notices[0].line == 30


def test_licence_notices_inside_long_paragraphs(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("ro", "ta", "mi", "ke", "su", "lan") for b in ("ver", "dor", "nim", "pel", "the", "s", "of")] + ["the", "of", "and", "to"]
    notices = [("Released under the MIT License.", "mit"), ("Licensed under CC BY-SA 4.0.", "cc-by-sa"), ("All rights reserved.", "reserved")]
    rows, truth = [], {}
    for before in (0, 5, 20, 40, 150):
        for after in (0, 3, 60):
            for notice, name in notices:
                truth[len(rows)] = [name]
                rows.append((len(rows), " ".join([*rng.choices(vocabulary, k=before), notice, *rng.choices(vocabulary, k=after)])))
    truth[len(rows)] = ["cc-by-sa", "mit"]
    rows.append((len(rows), " ".join([notices[0][0], *rng.choices(vocabulary, k=50), notices[1][0]])))
    for _ in range(40):
        truth[len(rows)] = []
        rows.append((len(rows), " ".join(rng.choices(vocabulary, k=200))))
    found = {r.doc_id: sorted(n.licence for n in r.notices) for r in find_licences(frame(spark, rows)).collect()}
    assert found == truth


def test_words_in_use_stay_known_when_the_table_is_full(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    with open(WORDS, encoding="utf-8") as f:
        table = packing.WordTokens(f.read())
    table.learn({b"river", b"stone"})
    known = dict(table)
    monkeypatch.setattr(table, "_letters", None)  # nothing is left to encode
    table.learn({b"river", b"stone"})
    assert len(known) == 2 and dict(table) == known


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 24))
    x[1000:1400] = x[7]  # many copies of one vector
    bad = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, x[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + bad
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(df, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(found[q]))
    assert hits / (150 * 20) >= 0.9
    assert found[1000][:3] == [7, 1001, 1002]
    few = nearest_neighbours(df.where("vec_id < 3"), "vec_id = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_neighbours_of_uneven_lengths_and_in_tight_groups_are_all_found(spark):
    rng = np.random.default_rng(11)
    uneven = rng.normal(size=(2000, 24)) * rng.lognormal(0, 1, size=(2000, 1))
    groups = rng.normal(size=(4, 160))[rng.integers(0, 4, 2000)] + 0.01 * rng.normal(size=(2000, 160))
    for x in (uneven, groups):  # fewer components than pivots, and more
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        found = defaultdict(list)
        for r in nearest_neighbours(df, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
            found[r.query_id].append(r.vec_id)
        for q in range(0, len(x), 20):
            score = (x * x[q]).sum(axis=1)
            score[q] = -np.inf
            assert found[q] == np.lexsort((np.arange(len(x)), -score))[:20].tolist()


def test_operators_on_empty_tables(spark):
    none = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        remove_boilerplate_lines(none), pack_documents(none, WORDS), encode_documents(none, PIECES), judge_quality(none, labels),
        identify_languages(none, none), find_licences(none), nearest_neighbours(vectors, "vec_id = 1"),
    ):
        assert result.collect() == []


def test_pipeline_keeps_clean_documents_and_passes_its_columns_on(spark, small_dir):
    rng = random.Random(9)
    clean = [(i, " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(9999)}" for _ in range(90)), "en", f"s{i % 3}", 0) for i in range(20)]
    odd = [clean[3], (50, clean[3][1], "en", None, None), (None, clean[4][1] + " tail", None, None, None), (51, None, None, None, None), (52, "", "en", "s", 0)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    rows = docs.collect()
    assert {r.doc_id for r in rows} - {None} == {i for i, *_ in clean} - ({4} if None in {r.doc_id for r in rows} else set())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).select(F.sum("length")).first()[0] > 20 * 90


def test_pipeline_keeps_one_of_two_documents_that_share_four_fifths(spark, small_dir):
    w = [f"w{i}" for i in range(104)]
    near = [*w[:50], "changed", *w[51:70], "changed", *w[71:]]  # 90 of 110 shingles in common
    docs = frame(spark, [(1, " ".join(w)), (2, " ".join(near))])
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, small_dir).collect()] == [1]


def test_pipeline_tells_texts_under_one_id_apart(spark, small_dir):
    copied, alone = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    docs = frame(spark, [(1, copied), (5, f"{copied} tail"), (5, alone)])
    found = corpus_pipeline.without_near_duplicates(spark, docs, small_dir).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, copied), (5, alone)]


def test_tokenizer_folder_comes_from_the_environment():
    assert WORDS == os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
