"""Expected results on the hand-sized shop of tests/golden.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from memberlens.functions.tags import Tag
from memberlens.operators import funnel, members, profiles, segments, series
from tests.golden import golden_tables

AS_OF = "2019-11-30"


def nov(day: int) -> dt.date:
    return dt.date(2019, 11, day)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def profile_rows(tables):
    return {r["member_id"]: r for r in profiles.build_profiles(tables).collect()}


def test_profiles(profile_rows):
    assert sorted(profile_rows) == [1, 2, 3, 4, 6]
    p1 = profile_rows[1]
    assert (p1.order_count, p1.order_time, p1.order_money, p1.fav_goods) == (2, nov(20), Decimal("45"), [1, 2])
    assert (p1.free_coupon_time, p1.coupon_times, p1.charge_money) == (nov(21), [nov(23), nov(23)], Decimal("62.5"))
    assert (p1.over_time, p1.feedback) == (900, 2)
    p2 = profile_rows[2]
    assert (p2.order_count, p2.order_time, p2.order_money, p2.fav_goods) == (1, nov(30), Decimal("50"), [])
    assert (p2.free_coupon_time, p2.coupon_times, p2.charge_money, p2.over_time) == (None, [nov(29)], None, None)
    p3 = profile_rows[3]
    assert (p3.order_count, p3.order_time, p3.fav_goods, p3.free_coupon_time) == (2, nov(25), [5], nov(23))
    assert (p3.coupon_times, p3.over_time, p3.feedback) == (None, 3600, 1)
    for m in (4, 6):
        assert all(profile_rows[m][c] is None for c in profiles.PROFILE_COLUMNS[7:])


def test_line_grain(tables):
    row = {r.member_id: r for r in profiles.order_features(tables["member_orders"], tables["order_items"], "line").collect()}
    assert (row[1].order_count, row[1].order_money) == (3, Decimal("70"))


SEGMENTS = [
    ([], [1, 2, 3, 4, 6]),
    ([("sex", "1", "match"), ("channel", "5", "match")], [1, 3, 6]),
    ([("subOpenId", "null", "notMatch")], [1, 3, 4]),
    ([("sex", "1", "match"), ("feedBack", "1", "notMatch")], [1]),
    ([("favGoods", "2", "match")], [1]),
    ([("favGoods", "", "exists")], [1, 3]),
    ([("orderMoney", "10-50", "rangeBoth")], [1, 2, 3]),
    ([("orderMoney", "50-100", "rangeBoth")], [2]),
    ([("overTime", "1800", "rangeGte")], [3]),
    ([("regTime", "2019-11-16", "rangeLte")], [1, 2]),
    ([("orderMoney", "100-50", "rangeBoth")], []),
]


@pytest.mark.parametrize("spec,expected", SEGMENTS)
def test_segment(tables, spec, expected):
    tags = [Tag.parse(n, v, t) for n, v, t in spec]
    got = sorted(r.member_id for r in segments.segment(profiles.build_profiles(tables), tags).collect())
    assert got == expected


def test_audience_ranks_by_matched_tags(tables):
    tags = [Tag.parse("sex", "1", "match"), Tag.parse("orderCount", "2", "rangeGte")]
    got = [r.member_id for r in segments.audience(profiles.build_profiles(tables), tags).collect()]
    assert got == [1, 3]
    assert [r.member_id for r in segments.audience(profiles.build_profiles(tables), [], limit=2).collect()] == [1, 2]


def test_member_reports(tables):
    m, o, g = tables["members"], tables["member_orders"], tables["coupon_grants"]
    assert sorted((r.sex, r.member_count) for r in members.sex_distribution(m).collect()) == [(-1, 1), (1, 2), (2, 2)]
    heat = members.member_heat(m, o, g).first()
    assert (heat.reg, heat.complete, heat.order_once, heat.order_again, heat.coupon) == (1, 3, 1, 2, 3)
    subs = members.subscription_counts(m).first()
    assert (subs.subscribed, subs.unsubscribed) == (2, 2)


def test_series(tables):
    m, o, g = tables["members"], tables["member_orders"], tables["coupon_grants"]
    regs = {r.day.day: r.reg_count for r in series.daily_registrations(m, AS_OF).collect()}
    assert regs == {16: 1, 22: 1, 23: 1}
    ords = {r.day.day: r.order_count for r in series.daily_orders(o, AS_OF).collect()}
    assert ords == {20: 1, 22: 1, 25: 1}
    assert {r.day.day: r.free_count for r in series.free_coupon_reminders(g, AS_OF).collect()} == {23: 1, 27: 1}
    assert {r.day.day: r.coupon_count for r in series.coupon_reminders(g, AS_OF).collect()} == {23: 2, 29: 1}
    assert series.opening_gmv(o, AS_OF).first().gmv == Decimal("50")
    growth = [
        (r.day.day, r.reg_count, r.member_count, r.order_count, r.gmv)
        for r in series.growth_series(m, o, AS_OF).orderBy("day").collect()
    ]
    assert growth == [
        (22, 1, 3, 3, Decimal("90")),
        (23, 1, 4, 3, Decimal("90")),
        (25, 0, 4, 4, Decimal("100")),
        (30, 1, 5, 5, Decimal("160")),
    ]


def test_funnel_sets(tables):
    o, g = tables["member_orders"], tables["coupon_grants"]

    def ids(df):
        return sorted(r.member_id for r in df.collect())

    assert ids(funnel.buyers(o)) == [1, 2, 3]
    assert ids(funnel.repeat_buyers(o)) == [1]
    assert ids(funnel.topup_members(g)) == [1, 2]
    assert ids(funnel.repeat_topup_members(o, g)) == [1]


def test_segment_takes_request_body(tables):
    body = '{"selectedTags": [{"name": "orderMoney", "value": "10-50", "type": "rangeBoth"}]}'
    got = sorted(r.member_id for r in segments.segment(profiles.build_profiles(tables), body).collect())
    assert got == [1, 2, 3]
    with pytest.raises(ValueError):
        segments.segment(profiles.build_profiles(tables), '{"selectedTags": [{"name": "shoe"}]}')


def test_legacy_growth_totals(tables):
    m, o = tables["members"], tables["member_orders"]
    got = {r.day.day: r.member_count for r in series.member_growth(m, AS_OF, totals="max_id").collect()}
    assert got == {22: 3, 23: 4, 30: 6}
    got = {r.day.day: r.order_count for r in series.order_growth(o, AS_OF, totals="max_id").collect()}
    assert got == {22: 3, 25: 4, 30: 5}


def test_funnel_without_behavior(tables):
    got = [(r.step, r.members) for r in funnel.conversion_funnel(None, tables["member_orders"], tables["coupon_grants"]).orderBy("step").collect()]
    assert got == [(4, 3), (5, 1), (6, 1)]
