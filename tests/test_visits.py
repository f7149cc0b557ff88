"""App visits: orders around midnight, repeated events, unknown times, and one pass over the events."""

from __future__ import annotations

import datetime
import re

import pytest

from memberlens.operators import timeline
from memberlens.plans import jobs
from memberlens.sources.tables import SCHEMAS


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(f"2024-05-{text}")


def visits(spark, events, orders, **kwargs):
    behavior = spark.createDataFrame(events, SCHEMAS["behavior"])
    rows = [(i, member, status, None, None, time) for i, (member, status, time) in enumerate(orders)]
    return timeline.app_visits(behavior, spark.createDataFrame(rows, SCHEMAS["member_orders"]), **kwargs)


EVENTS = [
    (1, 1, " Click ", at("01 23:40")), (2, 1, None, at("02 00:05")), (3, 1, "add_cart", at("02 00:35")),
    (3, 1, "add_cart", at("02 00:35")), (4, 1, "present", at("02 01:06")), (5, 2, "click", at("01 23:50")),
    (6, 3, "click", None), (7, 3, "present", None), (8, None, "click", at("01 10:00")), (9, 4, "", at("03 10:00")),
]


@pytest.mark.parametrize(
    "order,buyers",
    [
        ((1, 2, at("01 23:40")), {at("01 23:40")}),  # as the visit begins
        ((1, 2, at("01 23:39")), set()),
        ((1, 2, at("02 00:20")), {at("01 23:40")}),
        ((1, 2, at("02 01:05")), {at("01 23:40")}),  # a whole gap after its end
        ((1, 2, at("02 01:36")), {at("02 01:06")}),
        ((1, 2, at("02 01:37")), set()),
        ((2, 2, at("02 00:20")), {at("01 23:50")}),  # beyond midnight, on a day without events
        ((2, 2, at("02 00:21")), set()),
        ((2, 1, at("02 00:00")), set()),  # not completed
        ((None, 2, at("01 10:00")), set()),
    ],
)
def test_orders_of_visits(spark, order, buyers):
    got = visits(spark, EVENTS, [order, order]).collect()
    assert {r.visit_start for r in got if r.ordered} == buyers
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted([
        (1, at("01 23:40"), at("02 00:35"), 3, True, True), (1, at("02 01:06"), at("02 01:06"), 1, False, False),
        (2, at("01 23:50"), at("01 23:50"), 1, True, False), (3, None, None, 1, True, False), (3, None, None, 1, False, False),
        (4, at("03 10:00"), at("03 10:00"), 1, False, False),
    ], key=repr)


def test_gap_of_several_days(spark):
    got = visits(spark, EVENTS, [(4, 2, at("05 10:00")), (2, 2, at("04 00:00"))], gap_minutes=2 * 24 * 60).collect()
    assert {(r.member_id, r.ordered) for r in got} == {(1, False), (2, False), (3, False), (4, True)}


def test_events_are_read_once_and_shuffled_by_id_day_and_member(spark, small_dir):
    plan = jobs.app_visits(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("FileScan", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\((?:event_id#\w+|member_id#\w+, day#\w+|member_id#\w+), \d+\)", plan)) == 3
    assert len(re.findall("Exchange", plan)) == 3
    assert len(re.findall(r"\bSort \[", plan)) == 2  # by day and by member
