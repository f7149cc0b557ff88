"""White space other than spaces: blank lines stay, and texts without words teach nothing."""

from __future__ import annotations

from memberlens.llm.language import identify_languages
from memberlens.llm.line_dedup import remove_boilerplate_lines


def test_blank_lines_with_other_line_ends_stay(spark):
    rows = [(i, f"own {i}\r\n\r\n\t\nShared line\r\nend {i}", f"site{i}") for i in range(20)]
    found = remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: f"own {i}\r\n\r\n\t\nend {i}" for i, *_ in rows}


def test_labelled_texts_without_words(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    labelled = spark.createDataFrame([(3, "\n\t", "en"), (4, " \r\n", "de"), (5, "", "fr")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify_languages(docs, labelled).collect()} == {"und"}
