"""People behind accounts, against a plain union of accounts."""

from __future__ import annotations

import random
import re
from collections import Counter

from memberlens.operators.identities import resolve_identities
from memberlens.plans import jobs

SCHEMA = "id long, phone string, mp_open_id string"


def plain(rows: list[tuple]) -> list[tuple]:
    parent = {i: i for i, *_ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    owner: dict = {}
    for i, phone, open_id in rows:
        digits = re.sub("[^0-9]", "", re.sub(r"^\+86", "", (phone or "").strip()))
        for key in [("p", digits)] * bool(digits) + [("o", open_id)] * (open_id not in (None, "", "null")):
            a, b = top(i), top(owner.setdefault(key, i))
            parent[max(a, b)] = min(a, b)
    people = [(i, top(i)) for i, *_ in rows]
    size = Counter(p for _, p in people)
    return sorted((i, p, size[p]) for i, p in people)


def test_chains_crowds_and_odd_phones(spark):
    """Made-up accounts: a chain of 40, a phone shared by 3000, formatted phones and missing values."""
    rng = random.Random(2)
    ids = rng.sample(range(-(10**9), 10**12), 3400)
    rows = [(ids[k], f"9{k // 2:05}", f"w{(k + 1) // 2}") for k in range(40)]
    rows += [(i, "13800000000", "null") for i in ids[40:3040]]
    odd = [" +86 10012345678", "100-1234-5678", "+8610012345678\t", "8610012345678", "null", None, "", "---", "１２"]
    rows += [(i, rng.choice(odd), rng.choice([None, "", "null", "NULL", "a", "A", "b "])) for i in ids[3040:3060]]
    rows += [(i, f"7{rng.randrange(300):09}", f"x{rng.randrange(600)}") for i in ids[3060:]]
    rng.shuffle(rows)
    found = resolve_identities(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert sorted(map(tuple, found.collect())) == plain(rows)
    assert resolve_identities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_source_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/members.parquet").select("id", "phone", "mp_open_id").collect()]
        assert sorted(map(tuple, jobs.resolve_member_identities(spark, folder).collect())) == plain(rows)
