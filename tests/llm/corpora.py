"""Small made-up corpora with exact copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, place int"


def words(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"{rng.choice('abcdefghé')}{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus(seed: int = 5, n: int = 60) -> list[tuple]:
    """(doc_id, text) rows; the ids are not in the order of the rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(words(rng, rng.choice([3, 40, 49, 50, 51, 120, 400]))) for _ in range(n)]
    passage = words(rng, 70)
    for i in range(0, n, 4):  # a passage that many documents share, in different surroundings
        w = (texts[i] or "").split()
        at = rng.randrange(len(w) + 1)
        texts[i] = " ".join(w[:at] + passage + w[at:])
    for _ in range(n // 3):  # near copies with a few words changed, of ever more of their kind
        w = (rng.choice(texts) or "").split()
        for _ in range(rng.choice([0, 1, 2, 5])):
            if w:
                w[rng.randrange(len(w))] = "changed"
        texts.append("\n ".join(w))
    line = " ".join(words(rng, 30))
    texts += [None, "", " \t\n", "one", "one", "ONE", f"{line}\n" * 9, "ab" * 400, "x" * 99, "y" * 350, "é" * 130, "é" * 130]
    ids = rng.sample(range(10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def frame(spark, rows: list[tuple], partitions: int = 3):
    """The rows with the other columns of a document table, two of them named like results."""
    return spark.createDataFrame([(i, t, None, "s", "x", 1) for i, t in rows], SCHEMA).repartition(partitions)
