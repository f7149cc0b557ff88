"""Approximate queries stay within their stated error of exact answers computed here."""

from __future__ import annotations

import os

import pytest

from memberlens.operators.profiles import PROFILES_SQL
from memberlens.plans import jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_daily_active_members(spark, folder):
    exact = dict(
        duck(folder).execute(
            "SELECT CAST(ts AS DATE), count(DISTINCT member_id) FROM behavior WHERE ts IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.active_members for r in jobs.approx_daily_active_members(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_hot_terms_estimates(spark, folder):
    con = duck(folder)
    counts = dict(
        con.execute(
            "SELECT f[3], count(*) FROM (SELECT string_split(value, chr(9)) f FROM search_log) "
            "WHERE len(f) >= 3 AND f[3] <> '' GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    got = jobs.approx_hot_terms(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    listed = {r.term for r in got}
    for r in got:
        assert abs(r.hits - counts[r.term]) <= 0.001 * n
        assert counts[r.term] >= tenth - 0.002 * n
    for term, hits in counts.items():
        if hits > tenth + 0.002 * n:
            assert term in listed


def test_spend_quantiles(spark, folder):
    con = duck(folder)
    rows = con.execute(f"SELECT channel, order_money FROM ({PROFILES_SQL}) WHERE order_money IS NOT NULL").fetchall()
    groups = {}
    for ch, v in rows:
        groups.setdefault(ch, []).append(v)
    got = jobs.approx_spend_quantiles(spark, folder).collect()
    assert {(r.channel, r.q) for r in got} == {(ch, q) for ch in groups for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = groups[r.channel]
        assert r.order_money in values
        at_most = sum(v <= r.order_money for v in values) / len(values)
        below = sum(v < r.order_money for v in values) / len(values)
        assert at_most >= r.q - 0.01 and below <= r.q + 0.01
