"""Member profiles: one row per member, built from seven source tables.

Each feature is aggregated per ``member_id`` on its own and then left-joined to the
member attributes.  Every feature side is already hash-partitioned by ``member_id`` after
its aggregation, so the chain of joins adds only the shuffle of the members table.
Aggregations run partially on the map side first, so a very active member (the shop's
kiosk account holds a large share of some tables) is combined within each task before
anything is shuffled, and no list is built from raw rows of one member:

* goods are collected as sets, first per order and then per member, so a list is bounded
  by the product range;
* coupon days are reduced to ``(member_id, day, grants)`` before collecting, so the
  collected list is bounded by the number of distinct days, and repeats are restored
  with ``array_repeat`` afterwards.

A member with no activity of a kind gets NULL for that feature, not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens import config
from memberlens.functions.frames import day_start, seconds_between

PROFILE_COLUMNS = (
    "member_id",
    "phone",
    "sex",
    "channel",
    "sub_open_id",
    "address",
    "reg_time",
    "order_count",
    "order_time",
    "order_money",
    "fav_goods",
    "free_coupon_time",
    "coupon_times",
    "charge_money",
    "over_time",
    "feedback",
)

MONEY_SUM = T.DecimalType(28, 2)
TOPUP_SUM = T.DecimalType(28, 3)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``; rows sharing an order id are copies, so any one is kept."""
    return orders.dropDuplicates(["order_id"])


def member_attributes(members: DataFrame) -> DataFrame:
    """Profile attributes copied from the members table; ``reg_time`` is the day of registration."""
    return members.select(
        F.col("id").alias("member_id"),
        "phone",
        "sex",
        F.col("member_channel").alias("channel"),
        F.col("mp_open_id").alias("sub_open_id"),
        F.col("address_default_id").alias("address"),
        F.to_date("create_time").alias("reg_time"),
    )


def order_features(orders: DataFrame, items: DataFrame, grain: str = "order") -> DataFrame:
    """Order count, last order day, spend (``pay_price``) and the set of goods ever bought.

    ``grain="order"`` counts each order id once.  ``grain="line"`` reproduces the legacy
    computation that joined orders to their lines before counting, so an order with k
    lines counts k times (an order with no line counts once) and every stored copy of an
    order row counts; it returns ``member_id, order_count, order_money``.
    """
    if grain == "line":
        return order_features_line_grain(orders, items)
    if grain != "order":
        raise ValueError(f"unknown grain {grain!r}")
    deduped = distinct_orders(orders.where(F.col("member_id").isNotNull()).select(
        "order_id", "member_id", "pay_price", "create_time"
    ))
    goods = items.where(F.col("commodity_id").isNotNull()).groupBy("order_id").agg(
        F.collect_set("commodity_id").alias("goods")
    )
    # One row per order and product, so both tables are scanned once; only an order's first
    # row counts for the order itself.
    lines = deduped.join(goods, "order_id", "left").select(
        "member_id", "pay_price", "create_time", F.posexplode_outer("goods").alias("at", "commodity_id")
    )
    first = F.coalesce("at", F.lit(0)) == 0
    return lines.groupBy("member_id").agg(
        F.count(F.when(first, 1)).alias("order_count"),
        F.max(F.to_date("create_time")).alias("order_time"),
        F.sum(F.when(first, F.col("pay_price"))).cast(MONEY_SUM).alias("order_money"),
        F.sort_array(F.collect_set("commodity_id")).alias("fav_goods"),
    )


def order_features_line_grain(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Legacy per-member order count and spend: one unit per (order row, order line) pair.

    Lines are first counted per order, so the join multiplies nothing: each order row
    carries a weight of ``max(lines, 1)``.
    """
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    weighted = (
        orders.where(F.col("member_id").isNotNull())
        .select("order_id", "member_id", "pay_price")
        .join(lines, "order_id", "left")
        .withColumn("weight", F.coalesce("lines", F.lit(1)))
    )
    return weighted.groupBy("member_id").agg(
        F.sum("weight").cast("bigint").alias("order_count"),
        F.sum(F.col("pay_price") * F.col("weight")).cast(MONEY_SUM).alias("order_money"),
    )


def delivery_duration(deliveries: DataFrame) -> DataFrame:
    """Seconds from the latest pick-up to the latest arrival, over deliveries with both times.

    The two maxima may come from different deliveries, and a clock error can make the
    result negative; both are kept as the shop's reports define them.
    """
    return (
        deliveries.where(
            F.col("member_id").isNotNull() & F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull()
        )
        .groupBy("member_id")
        .agg(F.max("pick_time").alias("last_pick"), F.max("arrive_time").alias("last_arrive"))
        .select(
            "member_id",
            seconds_between("last_pick", "last_arrive").alias("over_time"),
        )
    )


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Feedback type of each member's latest feedback (highest id)."""
    return (
        feedback.where(F.col("member_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("member_id")
        .agg(F.max_by("feedback_type", "id").alias("feedback"))
    )


def grant_features(grants: DataFrame, coupons: DataFrame) -> DataFrame:
    """``member_id, free_coupon_time, coupon_times, charge_money`` in one pass over grants.

    Grants are first reduced to ``(member, day, coupon, channel)`` counts, with the
    top-up value of the known, priced coupons summed alongside.  The coupon table is a
    small dimension, which Spark broadcasts by its own size check; the second aggregation per
    member then builds the three features.  The collected day list is bounded by the
    number of distinct grant days and coupons, not by the number of grants.
    """
    prices = coupons.where(F.col("id").isNotNull() & F.col("coupon_price").isNotNull()).select(
        F.col("id").alias("coupon_id"),
        (F.col("coupon_price") * F.lit(0.5)).cast(T.DecimalType(18, 3)).alias("half_price"),
    )
    per_day = (
        grants.where(F.col("member_id").isNotNull())
        .select("member_id", "coupon_id", "coupon_channel", F.to_date("create_time").alias("day"))
        .join(prices, "coupon_id", "left")
        .groupBy("member_id", "day", "coupon_id", "coupon_channel")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("coupon_channel") == config.GRANT_TOPUP, F.col("half_price"))).alias("topup"),
        )
    )
    other = F.col("coupon_id").isNotNull() & (F.col("coupon_id") != config.FREE_COUPON_ID)
    days = F.sort_array(F.collect_list(F.when(other, F.struct("day", "n"))))
    return per_day.groupBy("member_id").agg(
        F.min(F.when(F.col("coupon_id") == config.FREE_COUPON_ID, F.col("day"))).alias("free_coupon_time"),
        F.when(
            F.size(days) > 0, F.flatten(F.transform(days, lambda x: F.array_repeat(x["day"], x["n"].cast("int"))))
        ).alias("coupon_times"),
        F.sum("topup").cast(TOPUP_SUM).alias("charge_money"),
    )


def build_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per members row, with the sixteen columns of ``PROFILE_COLUMNS``.

    ``tables`` maps the seven source names to DataFrames in their declared schemas.
    Activity of ids that are not in ``members`` is dropped by the left joins.
    """
    members = tables["members"]
    orders = tables["member_orders"]
    grants = tables["coupon_grants"]
    profile = member_attributes(members)
    features = [
        order_features(orders, tables["order_items"]),
        grant_features(grants, tables["coupons"]),
        delivery_duration(tables["deliveries"]),
        latest_feedback(tables["feedback"]),
    ]
    for feature in features:
        profile = profile.join(feature, "member_id", "left")
    return profile.select(*PROFILE_COLUMNS)


def tables_at(tables: dict[str, DataFrame], day) -> dict[str, DataFrame]:
    """The profile sources as they stood at the start of ``day``.

    Rows count from the time they were made, deliveries from their arrival.  Members without a registration time
    were always there; order lines follow their orders, and coupons are definitions.
    """
    bound, made = day_start(day), F.col("create_time")
    held = dict(tables)
    held["members"] = tables["members"].where(made.isNull() | (made < bound))
    for name in ("member_orders", "coupon_grants", "feedback"):
        held[name] = tables[name].where(made < bound)
    held["deliveries"] = tables["deliveries"].where(F.col("arrive_time") < bound)
    return held


def members_never_ordered(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Members whose id appears in no order, for activation campaigns."""
    # One row per ordering member before the anti join, so a member with a very large
    # share of the orders does not load one join task.
    ordered = orders.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    return (
        members.select(F.col("id").alias("member_id"), "phone", F.to_date("create_time").alias("reg_time"))
        .join(ordered, "member_id", "left_anti")
    )


def repeat_buyers_following(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Members with two or more orders, leaving out those known not to follow the account.

    Only the literal text ``'null'`` in ``mp_open_id`` means "not following"; a SQL NULL
    or an empty id keeps the member.
    """
    repeaters = (
        distinct_orders(orders.where(F.col("member_id").isNotNull()).select("order_id", "member_id"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= 2)
        .select("member_id")
    )
    following = members.where(~F.col("mp_open_id").eqNullSafe(F.lit(config.NULL_TEXT))).select(
        F.col("id").alias("member_id"), "phone"
    )
    return following.join(repeaters, "member_id", "left_semi")


# DuckDB SQL over the source tables stating what repeat_buyers_following returns.
REPEAT_BUYERS_FOLLOWING_SQL = """
SELECT m.id AS member_id, m.phone
FROM members m
WHERE m.mp_open_id IS DISTINCT FROM 'null'
  AND m.id IN (
    SELECT member_id FROM member_orders
    WHERE member_id IS NOT NULL
    GROUP BY member_id HAVING count(DISTINCT order_id) >= 2)
"""

# DuckDB SQL over the source tables stating what build_profiles returns.
PROFILES_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, member_id, pay_price, create_time FROM member_orders),
ofe AS (
  SELECT member_id, count(*) AS order_count, max(CAST(create_time AS DATE)) AS order_time,
         sum(pay_price) AS order_money
  FROM o WHERE member_id IS NOT NULL GROUP BY member_id),
fg AS (
  SELECT o.member_id, list(DISTINCT i.commodity_id ORDER BY i.commodity_id) AS fav
  FROM o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.member_id IS NOT NULL AND i.commodity_id IS NOT NULL GROUP BY o.member_id),
fc AS (
  SELECT member_id, min(CAST(create_time AS DATE)) AS free_coupon_time
  FROM coupon_grants WHERE coupon_id = 1 AND member_id IS NOT NULL GROUP BY member_id),
ct AS (
  SELECT member_id, list(CAST(create_time AS DATE) ORDER BY CAST(create_time AS DATE)) AS coupon_times
  FROM coupon_grants WHERE coupon_id IS NOT NULL AND coupon_id <> 1 AND member_id IS NOT NULL
  GROUP BY member_id),
cm AS (
  SELECT g.member_id, sum(CAST(c.coupon_price * 0.5 AS DECIMAL(18,3))) AS charge_money
  FROM coupon_grants g JOIN coupons c ON g.coupon_id = c.id
  WHERE g.coupon_channel = 1 AND c.coupon_price IS NOT NULL AND g.member_id IS NOT NULL
  GROUP BY g.member_id),
dl AS (
  SELECT member_id, CAST(epoch(max(arrive_time)) - epoch(max(pick_time)) AS BIGINT) AS over_time
  FROM deliveries
  WHERE member_id IS NOT NULL AND pick_time IS NOT NULL AND arrive_time IS NOT NULL
  GROUP BY member_id),
fb AS (
  SELECT member_id, arg_max_null(feedback_type, id) AS feedback
  FROM feedback WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT m.id AS member_id, m.phone, m.sex, m.member_channel AS channel, m.mp_open_id AS sub_open_id,
       m.address_default_id AS address, CAST(m.create_time AS DATE) AS reg_time,
       ofe.order_count, ofe.order_time, ofe.order_money,
       CASE WHEN ofe.member_id IS NOT NULL THEN coalesce(fg.fav, []) END AS fav_goods,
       fc.free_coupon_time, ct.coupon_times, cm.charge_money, dl.over_time, fb.feedback
FROM members m
LEFT JOIN ofe ON ofe.member_id = m.id
LEFT JOIN fg ON fg.member_id = m.id
LEFT JOIN fc ON fc.member_id = m.id
LEFT JOIN ct ON ct.member_id = m.id
LEFT JOIN cm ON cm.member_id = m.id
LEFT JOIN dl ON dl.member_id = m.id
LEFT JOIN fb ON fb.member_id = m.id
"""

# DuckDB SQL: legacy order count and spend, one unit per (order row, order line) pair.
ORDER_FEATURES_LINE_GRAIN_SQL = """
SELECT o.member_id, count(*) AS order_count, sum(o.pay_price) AS order_money
FROM member_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
WHERE o.member_id IS NOT NULL
GROUP BY o.member_id
"""

# DuckDB SQL: members whose id appears in no order.
MEMBERS_NEVER_ORDERED_SQL = """
SELECT id AS member_id, phone, CAST(create_time AS DATE) AS reg_time
FROM members
WHERE id NOT IN (SELECT member_id FROM member_orders WHERE member_id IS NOT NULL)
"""

# DuckDB SQL: the order table with one row per order id.
DISTINCT_ORDERS_SQL = """
SELECT DISTINCT order_id, member_id, order_status, origin_price, pay_price, create_time
FROM member_orders
"""


def order_stats(orders: DataFrame) -> DataFrame:
    """``member_id, order_count, order_time, order_money`` over distinct orders, any member id."""
    return (
        distinct_orders(orders.where(F.col("member_id").isNotNull()))
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.max(F.to_date("create_time")).alias("order_time"),
            F.sum("pay_price").cast(MONEY_SUM).alias("order_money"),
        )
    )


def churn_risk_members(members: DataFrame, orders: DataFrame, as_of, ratio: float = 2.0) -> DataFrame:
    """Repeat buyers overdue for their next order, for win-back audiences.

    ``member_id, phone, orders, last_order_day, mean_gap_days, days_since_last, risk``
    for members with two or more distinct orders before ``as_of`` whose days since the
    last order exceed ``ratio`` times their mean gap between orders.  The mean gap is
    (last order day - first order day) / (orders - 1), so it comes from one partial
    aggregation per member, with no ordering of a member's orders.
    """
    day = F.lit(as_of).cast("date")
    per_member = (
        distinct_orders(
            orders.where(F.col("member_id").isNotNull() & (F.col("create_time") < F.lit(as_of).cast("timestamp_ntz")))
            .select("order_id", "member_id", "create_time")
        )
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min(F.to_date("create_time")).alias("first_day"),
            F.max(F.to_date("create_time")).alias("last_order_day"),
        )
        .where(F.col("orders") >= 2)
        .select(
            "member_id",
            "orders",
            "last_order_day",
            (F.datediff("last_order_day", "first_day") / (F.col("orders") - 1)).alias("mean_gap_days"),
            F.datediff(day, "last_order_day").alias("days_since_last"),
        )
        .withColumn("risk", F.try_divide(F.col("days_since_last").cast("double"), F.col("mean_gap_days")))
        .where(F.col("mean_gap_days") > 0)
        .where(F.col("risk") > ratio)
    )
    return per_member.join(
        members.select(F.col("id").alias("member_id"), "phone"), "member_id"
    ).select("member_id", "phone", "orders", "last_order_day", "mean_gap_days", "days_since_last", "risk")


# DuckDB SQL: repeat buyers overdue by more than twice their mean order gap on 2019-11-30.
CHURN_RISK_SQL = """
WITH o AS (SELECT DISTINCT order_id, member_id, create_time FROM member_orders
           WHERE member_id IS NOT NULL AND create_time < TIMESTAMP '2019-11-30 00:00:00'),
     g AS (SELECT member_id, count(*) AS orders, min(CAST(create_time AS DATE)) AS first_day,
                  max(CAST(create_time AS DATE)) AS last_order_day FROM o GROUP BY member_id HAVING count(*) >= 2),
     r AS (SELECT member_id, orders, last_order_day,
                  date_diff('day', first_day, last_order_day) / (orders - 1) AS mean_gap_days,
                  date_diff('day', last_order_day, DATE '2019-11-30') AS days_since_last FROM g)
SELECT r.member_id, m.phone, r.orders, r.last_order_day, r.mean_gap_days, r.days_since_last,
       r.days_since_last / r.mean_gap_days AS risk
FROM r JOIN members m ON m.id = r.member_id
WHERE r.mean_gap_days > 0 AND r.days_since_last / r.mean_gap_days > 2
"""
