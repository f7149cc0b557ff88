"""The hash tree of a dataset against a plain version of it."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from memberlens.llm.manifest import build_manifest, folded, row_hash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, node int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, *_ = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes``, and each one's siblings level by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for j in run:
                for i in owners[j]:
                    paths[i].append(("".join(nodes[run.start : j]), "".join(nodes[j + 1 : run.stop])))
        owners = [sum((owners[j] for j in run), []) for run in runs]
        nodes = [digest(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], paths


def plain_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([h for *_, h in sorted(groups[g])], fanout) for g in names]
    root, above = plain_tree([t for t, _ in trees], fanout)
    return [
        (i if has_id else None, h, subroot, root, digest(*[a + b for a, b in path + rest]))
        for g, (subroot, paths), rest in zip(names, trees, above, strict=True)
        for (has_id, i, h), path in zip(sorted(groups[g]), paths, strict=True)
    ]


def documents(n: int) -> list[tuple]:
    """Made-up documents, most of them in one language, with odd ids, texts and languages."""
    rng = random.Random(n)
    langs = ["en"] * 12 + ["de", "é", "", None, "zh"]
    rows = [(rng.randrange(10**12), f"text {i} é" * (i % 3), rng.choice(langs), None if i % 5 else "s", i, "x", 1) for i in range(n)]
    odd = [(None, None, None, None, None, None, None), (7, "x" * 300_000, "fr", "s", 1, "x", 1)]
    return rows + rows[:3] + rows[:1] * 2 + odd


@pytest.mark.parametrize("n, fanout", [(2500, 2), (40, 3)])
def test_manifest_equals_a_plain_tree(spark, n, fanout):
    rows = documents(n)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    found = build_manifest(docs, row_hash(*fields), carry=("n_chars",), fanout=fanout)
    found = found.withColumn("back", folded(F.col("leaf"), F.col("path"))).withColumn("other", folded(F.lit("0"), F.col("path"))).collect()
    key = repr
    assert sorted([tuple(r)[:4] + (r.proof_sha256,) for r in found], key=key) == sorted(plain_manifest(rows, fanout), key=key)
    assert all(r.back == r.root != r.other for r in found)
    assert sorted(r.n_chars for r in found if r.doc_id is not None) == sorted(r[4] for r in rows if r[0] is not None)


def test_single_row_and_empty_table(spark):
    row = documents(1)[:1]
    alone = build_manifest(spark.createDataFrame(row, SCHEMA), row_hash(F.col("text"))).collect()
    assert [(r.leaf == r.subroot == r.root, r.path, r.proof_sha256) for r in alone] == [(True, [], sha256().hexdigest())]
    assert build_manifest(spark.createDataFrame([], SCHEMA), row_hash(F.col("text"))).count() == 0


def test_changed_documents_are_not_verified(spark, small_dir):
    from memberlens.llm.queries import dataset_manifest

    found = dataset_manifest(spark, small_dir).collect()
    assert len(found) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 > 0) for r in found)
