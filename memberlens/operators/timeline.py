"""Joins on time: app visits, searches and coupons with the orders that follow them.

What follows a row is found by sorting both tables into one stream per key and day, never by pairing
the rows of a key.  A very active member's rows are thus spread over as many tasks as there are days.  What lies beyond
midnight comes from a summary with one row per key and day or, if only a limited time ahead counts, from the
few rows that stand in both days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.frames import trimmed_lower
from memberlens.sources.sinks import cut_lineage

VISIT_GAP_MINUTES = 30
CONVERSION_HOURS = 24


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def _all_known(columns: list[str]) -> Column:
    known = F.lit(True)
    for c in columns:
        known = known & F.col(c).isNotNull()
    return known


def _with_next_within(rows: DataFrame, marks: DataFrame, keys: list[str], time: str, found: str, within: Column) -> DataFrame:
    # A mark stands in each day from which it can be reached, so every day is settled by itself.
    days = F.sequence(F.to_date(F.col(time) - within), F.to_date(time))
    marks = marks.where(_all_known([*keys, time])).select(*keys, time, F.explode(days).alias("day"), F.col(time).alias("_mark"))
    joined = rows.withColumn("day", F.to_date(time)).unionByName(marks, allowMissingColumns=True)
    # Backwards in time, with marks before rows of the same time: the last mark so far is the next one.
    back = Window.partitionBy(*keys, "day").orderBy(F.desc(time), F.desc_nulls_last("_mark"))
    following = F.last("_mark", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    result = joined.withColumn(found, following).where("_mark IS NULL").drop("_mark")
    return result.withColumn(found, F.when(F.col(found) <= F.col(time) + within, F.col(found)))


def with_next(
    rows: DataFrame, marks: DataFrame, keys: list[str], time: str, found: str, within: Column | None = None
) -> DataFrame:
    """``rows`` with ``found``: the first time in ``marks`` at or after the row's, with the same keys.

    Both tables have the columns ``keys`` and ``time``.  It is null if nothing follows, or if the row lacks a
    key or its time.

    With an interval ``within``, only marks at most that much later count.  This reads and shuffles ``rows`` once.
    The result then also has ``day``, the date of ``time``; its rows are grouped by
    the keys and that day, latest first.
    """
    if within is not None:
        return _with_next_within(rows, marks, keys, time, found, within)
    day, own = F.to_date(time).alias("_day"), F.struct(*rows.columns)
    known = _all_known([*keys, time])
    left = rows.where(known).select(*keys, day, F.col(time).alias("_at"), own.alias("_row"), F.lit(None).cast("timestamp_ntz").alias("_mark"))
    right = marks.where(known).select(*keys, day, F.col(time).alias("_at")).distinct()
    right = right.select(*keys, "_day", "_at", F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), F.col("_at").alias("_mark"))
    # The first mark of any later day, for each day that has rows.
    days = left.select(*keys, "_day", "_mark").union(right.select(*keys, "_day", "_mark"))
    days = days.groupBy(*keys, "_day").agg(F.min("_mark").alias("_mark"))
    later_days = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    later = days.withColumn("_mark", F.last("_mark", ignorenulls=True).over(later_days)).where("_mark IS NOT NULL")
    later = later.select(*keys, "_day", F.col("_mark").alias("_at"), F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), "_mark")
    # Backwards in time, with marks before rows of the same time: the last mark so far is the next one.
    back = Window.partitionBy(*keys, "_day").orderBy(F.desc("_at"), F.col("_row").isNotNull())
    back = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = left.union(right).union(later).withColumn(found, F.last("_mark", ignorenulls=True).over(back))
    result = joined.where("_row IS NOT NULL").select("_row.*", found)
    return result.unionByName(rows.where(~known), allowMissingColumns=True)


def completed_orders(orders: DataFrame) -> DataFrame:
    """``member_id, create_time`` of completed orders."""
    return orders.where(F.col("order_status") == config.ORDER_COMPLETED).select("member_id", "create_time")


def app_visits(behavior: DataFrame, orders: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """One row per visit: ``member_id, visit_start, visit_end, events, clicked, added_to_cart, ordered``.

    A visit ends when the member's next event comes more than ``gap_minutes`` later.  A repeated event counts once, wherever it
    arrives.  ``ordered`` tells whether a completed order was placed from the start to ``gap_minutes`` after the end.
    """
    gap, action = _minutes(gap_minutes), trimmed_lower("action")
    events = behavior.where(F.col("member_id").isNotNull()).select(
        "event_id", "member_id", "ts",
        F.coalesce(action == "click", F.lit(False)).alias("clicked"),
        F.coalesce(action == "add_cart", F.lit(False)).alias("added_to_cart"),
    ).dropDuplicates(["event_id"]).drop("event_id")
    # An order belongs to a visit if it follows one of its events by at most the gap.
    marks = completed_orders(orders).withColumnRenamed("create_time", "ts")
    events = with_next(events, marks, ["member_id"], "ts", "order_time", within=gap)
    events = events.withColumn("ordered", F.col("order_time").isNotNull()).drop("order_time")
    # Backwards in time, as the events are sorted already.
    in_day = Window.partitionBy("member_id", "day").orderBy(F.desc("ts"))
    pause = events.withColumn("fresh", F.coalesce(F.lag("ts").over(in_day) - F.col("ts") > gap, F.lit(True)).cast("int"))
    pieces = (
        pause.withColumn("piece", F.sum("fresh").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("member_id", "day", "piece")
        .agg(
            F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("events"),
            *[F.max(c).alias(c) for c in ("clicked", "added_to_cart", "ordered")],
        )
    )
    # A visit may go on past midnight.  A member has few pieces a day, however many events.
    in_order = Window.partitionBy("member_id").orderBy("visit_start")
    fresh = F.coalesce(F.col("visit_start") - F.lag("visit_end").over(in_order) > gap, F.lit(True)).cast("int")
    return (
        pieces.withColumn("fresh", fresh)
        .withColumn("visit", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("member_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"),
            *[F.max(c).alias(c) for c in ("clicked", "added_to_cart", "ordered")],
        )
        .drop("visit")
    )


def search_conversion(searches: DataFrame, orders: DataFrame, within_hours: int = CONVERSION_HOURS) -> DataFrame:
    """``term, searches, converted, conversion_rate``: how often the searching member orders soon after.

    ``searches`` are parsed log lines; those without a term, a time or a member are left out.  A search converts if
    its member has a completed order at or after it and at most ``within_hours`` later.
    """
    asked = searches.where((F.col("term") != "") & _all_known(["search_time", "member_id"]))
    asked = cut_lineage(asked.select("term", "member_id", "search_time"))  # so that lines are parsed once
    marks = completed_orders(orders).withColumnRenamed("create_time", "search_time")
    found = with_next(asked, marks, ["member_id"], "search_time", "order_time")
    in_time = F.col("order_time") <= F.col("search_time") + _minutes(60 * within_hours)
    counts = found.groupBy("term").agg(F.count("*").alias("searches"), F.count_if(in_time).alias("converted"))
    return counts.withColumn("conversion_rate", 100 * F.col("converted") / F.col("searches"))


def coupon_redemption(
    grants: DataFrame, uses: DataFrame, orders: DataFrame, coupons: DataFrame, lifetime_days: int = config.COUPON_LIFETIME_DAYS
) -> DataFrame:
    """``coupon_id, coupon_name, granted, redeemed, redemption_rate`` of every coupon that was granted.

    A grant is redeemed if its member used the coupon on an order placed at or after the grant and before the end
    of its life, ``lifetime_days`` after the start of the grant's day.  One use redeems every grant alive at that time.
    """
    placed = orders.select("order_id", "member_id", "create_time").dropDuplicates(["order_id"])
    used = uses.where(F.col("coupon_id").isNotNull()).distinct().join(placed, "order_id").select("member_id", "coupon_id", "create_time")
    given = grants.where(F.col("coupon_id").isNotNull()).select("member_id", "coupon_id", "create_time")
    found = with_next(given, used, ["member_id", "coupon_id"], "create_time", "use_time")
    end = F.date_add(F.to_date("create_time"), lifetime_days).cast("timestamp_ntz")
    counts = found.groupBy("coupon_id").agg(F.count("*").alias("granted"), F.count_if(F.col("use_time") < end).alias("redeemed"))
    names = coupons.select(F.col("id").alias("coupon_id"), "coupon_name").dropDuplicates(["coupon_id"])
    rate = 100 * F.col("redeemed") / F.col("granted")
    return counts.join(names, "coupon_id", "left").select("coupon_id", "coupon_name", "granted", "redeemed", rate.alias("redemption_rate"))


# What the functions above return, as DuckDB statements over the source tables.

APP_VISITS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (event_id) event_id, member_id, ts,
                  lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action
           FROM behavior WHERE member_id IS NOT NULL),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY member_id ORDER BY ts, event_id) <= INTERVAL 30 MINUTE
                THEN 0 ELSE 1 END AS fresh FROM e),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY member_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM f),
v AS (SELECT member_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
             coalesce(bool_or(action = 'click'), false) AS clicked,
             coalesce(bool_or(action = 'add_cart'), false) AS added_to_cart
      FROM n GROUP BY member_id, visit),
o AS (SELECT DISTINCT member_id, visit_start FROM v JOIN member_orders USING (member_id)
      WHERE order_status = 2 AND create_time BETWEEN visit_start AND visit_end + INTERVAL 30 MINUTE)
SELECT v.*, o.member_id IS NOT NULL AS ordered FROM v LEFT JOIN o USING (member_id, visit_start)
"""

SEARCH_CONVERSION_SQL = r"""
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM search_log),
s AS (SELECT row_number() OVER () AS line, f[3] AS term, TRY_CAST(f[2] AS BIGINT) AS member_id,
             TRY_CAST(f[1] AS TIMESTAMP) AS asked
      FROM f WHERE len(f) >= 3 AND f[3] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+')
        AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
k AS (SELECT * FROM s WHERE member_id IS NOT NULL AND asked IS NOT NULL),
c AS (SELECT DISTINCT line FROM k JOIN member_orders o USING (member_id)
      WHERE order_status = 2 AND create_time BETWEEN asked AND asked + INTERVAL 24 HOUR)
SELECT term, count(*) AS searches, count(c.line) AS converted, 100.0::DOUBLE * count(c.line) / count(*) AS conversion_rate
FROM k LEFT JOIN c USING (line) GROUP BY term
"""

COUPON_REDEMPTION_SQL = r"""
WITH g AS (SELECT row_number() OVER () AS line, * FROM coupon_grants WHERE coupon_id IS NOT NULL),
u AS (SELECT DISTINCT member_id, coupon_id, create_time AS used FROM coupon_uses JOIN member_orders USING (order_id)),
r AS (SELECT DISTINCT line FROM g JOIN u USING (member_id, coupon_id)
      WHERE used >= create_time AND used < date_trunc('day', create_time) + INTERVAL 8 DAY)
SELECT g.coupon_id, coupon_name, count(*) AS granted, count(r.line) AS redeemed,
       100.0::DOUBLE * count(r.line) / count(*) AS redemption_rate
FROM g LEFT JOIN r USING (line) LEFT JOIN coupons c ON c.id = g.coupon_id GROUP BY g.coupon_id, coupon_name
"""
