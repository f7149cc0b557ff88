"""A hand-sized shop: five members whose rows sit on the boundaries of the jobs' rules.

All rows are made up for the tests.  ``as_of`` is 2019-11-30.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from memberlens.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


D = Decimal

ROWS = {
    "members": [
        (1, "5550001", 1, 1, "wx1", 10, ts("2019-11-10 09:00:00")),
        (2, "null", 2, 2, "null", -1, ts("2019-11-16 00:00:00")),
        (3, "5550003", 1, 3, "wx3", 11, ts("2019-11-22 00:00:00")),
        (4, None, -1, 3, None, -1, ts("2019-11-23 12:00:00")),
        (6, "5550006", 2, 5, "null", 12, ts("2019-11-30 00:00:00")),
    ],
    "member_orders": [
        (1, 1, 2, D("30"), D("25"), ts("2019-11-12 10:00:00")),
        (2, 1, 2, D("20"), D("20"), ts("2019-11-20 10:00:00")),
        (3, 3, 2, D("40"), D("35"), ts("2019-11-22 08:00:00")),
        (4, 3, 1, D("10"), D("10"), ts("2019-11-25 08:00:00")),
        (5, 2, 2, D("60"), D("50"), ts("2019-11-30 09:00:00")),
    ],
    "order_items": [(1, 1), (1, 2), (2, 1), (3, 5), (4, 5)],
    "coupons": [(1, "free", D("30"), ts("2019-01-01 00:00:00")), (2, "c2", D("100"), ts("2019-01-01 00:00:00")),
                (3, "c3", D("25"), ts("2019-01-01 00:00:00"))],
    "coupon_grants": [
        (1, 1, 2, ts("2019-11-21 10:00:00")),
        (1, 2, 1, ts("2019-11-23 00:00:00")),
        (1, 3, 1, ts("2019-11-23 18:00:00")),
        (3, 1, 2, ts("2019-11-23 09:00:00")),
        (3, 1, 2, ts("2019-11-27 09:00:00")),
        (2, 9, 1, ts("2019-11-29 09:00:00")),
    ],
    "deliveries": [
        (1, ts("2019-11-12 10:10:00"), ts("2019-11-12 10:40:00")),
        (1, ts("2019-11-20 10:10:00"), ts("2019-11-20 10:25:00")),
        (3, ts("2019-11-22 08:10:00"), ts("2019-11-22 09:10:00")),
        (3, ts("2019-11-25 08:10:00"), None),
    ],
    "feedback": [
        (1, 1, 4, "late", ts("2019-11-12 11:00:00")),
        (2, 1, 2, "missing", ts("2019-11-20 11:00:00")),
        (3, 3, 1, "spilled", ts("2019-11-22 10:00:00")),
    ],
}


def golden_tables(spark) -> dict:
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
