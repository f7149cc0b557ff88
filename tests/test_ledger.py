"""The coupon ledger against a settlement of one use after the other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from memberlens.operators.ledger import coupon_ledger
from memberlens.plans import jobs
from memberlens.sources.tables import SCHEMAS, load_tables

TABLES = ("coupon_grants", "coupon_uses", "member_orders")


def settled(grants, uses, orders, as_of=dt.date(2019, 11, 30)):
    placed = {o.order_id: (o.create_time, o.member_id) for o in orders}
    lines = [[g.member_id, g.coupon_id, g.create_time, None] for g in grants if g.member_id is not None and g.coupon_id is not None]
    lines.sort(key=lambda g: g[2])
    by_pair = {}
    for g in lines:
        by_pair.setdefault((g[0], g[1]), []).append(g)
    pairs = {(u.order_id, u.coupon_id) for u in uses if u.coupon_id is not None and u.order_id in placed}
    for (order, coupon), (at, member) in sorted(((p, placed[p[0]]) for p in pairs), key=lambda x: (x[1][0], x[0])):
        for g in by_pair.get((member, coupon), []):
            if g[3] is None and g[2] <= at and at.date() < g[2].date() + dt.timedelta(8):
                g[3] = order
                break
    end = [g[2].date() + dt.timedelta(8) for g in lines]
    return sorted(map(str, ((m, c, t, "used" if o is not None else "open" if e > as_of else "expired", o) for (m, c, t, o), e in zip(lines, end, strict=True))))


def found(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ledger_of_the_tables(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = [t.collect() for t in load_tables(spark, source, TABLES).values()]
    assert found(jobs.coupon_ledger(spark, source)) == settled(*rows)


@pytest.mark.parametrize("seed", range(3))
def test_ledger_of_busy_members(spark, seed):
    """Made-up grants and uses of few members and coupons, so that days run short, carry over and expire."""
    rng = random.Random(seed)

    def moment():
        return dt.datetime(2019, 11, 1) + dt.timedelta(days=rng.randrange(28), hours=rng.choice((0, 0, 9, 12, 23)))

    blank = {n: dict.fromkeys(SCHEMAS[n].names) for n in TABLES}
    data = {
        "coupon_grants": [{"member_id": rng.choice((1, 2, 3, None)), "coupon_id": rng.choice((5, 6, None)), "create_time": moment()} for _ in range(300)],
        "member_orders": [{"order_id": i, "member_id": rng.choice((1, 2, 3, 4, None)), "create_time": moment()} for i in rng.sample(range(900), 400)],
        "coupon_uses": [{"order_id": rng.randrange(900), "coupon_id": rng.choice((5, 6, 7, None))} for _ in range(900)],
    }
    tables = [spark.createDataFrame([tuple((blank[n] | r).values()) for r in data[n]], SCHEMAS[n]) for n in TABLES]
    lines = found(coupon_ledger(*tables))
    assert lines == settled(*(t.collect() for t in tables))
    assert {state for state in ("used", "open", "expired") if any(state in x for x in lines)} == {"used", "open", "expired"}
