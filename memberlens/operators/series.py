"""Daily series: week-on-week counts, coupon reminders, expiry buckets and growth.

Every series takes the shop day ``as_of`` as an argument; nothing reads the clock.
Time bounds are typed literals on the raw time columns, so they reach the Parquet scan.
Running totals fold all history before the chart's first day into one opening row and
then run one window over the *daily aggregate*, which has one row per day: the window
is unpartitioned, but its input is bounded by the number of days, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens import config
from memberlens.functions.frames import date_lit, day_start, seconds_between, week_start
from memberlens.operators.profiles import MONEY_SUM, distinct_orders



def _day():
    """Day of ``create_time``."""
    return F.to_date("create_time")


def daily_registrations(members: DataFrame, as_of, days: int = 14) -> DataFrame:
    """``day, reg_count``: sign-ups per day in ``[as_of - days, as_of)``; empty days have no row."""
    return (
        members.where((F.col("create_time") >= day_start(as_of, days)) & (F.col("create_time") < day_start(as_of)))
        .groupBy(_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("reg_count"))
    )


def daily_orders(orders: DataFrame, as_of, days: int = 14) -> DataFrame:
    """``day, order_count``: distinct orders per day in ``[as_of - days, as_of)``, any status."""
    window = orders.where(
        (F.col("create_time") >= day_start(as_of, days)) & (F.col("create_time") < day_start(as_of))
    ).select("order_id", "create_time")
    return (
        distinct_orders(window)
        .groupBy(_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def week_on_week_counts(members: DataFrame, orders: DataFrame, as_of, days: int = 14) -> DataFrame:
    """``day, reg_count, order_count`` for days of the window with any sign-up or order."""
    return (
        daily_registrations(members, as_of, days)
        .join(daily_orders(orders, as_of, days), "day", "full")
        .select(
            "day",
            F.coalesce("reg_count", F.lit(0)).alias("reg_count"),
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
        )
    )


def _week_pairs(df: DataFrame, metric: str, as_of) -> DataFrame:
    """Counts of days ``as_of - 1 .. as_of - 14`` in one aggregate, reshaped to 7 rows."""
    counts = df.agg(*[F.count_if(_day() == date_lit(as_of, k)).alias(f"d{k}") for k in range(1, 15)])
    pieces = ", ".join(f"{n}, d{n}, d{n + 7}" for n in range(1, 8))
    return counts.selectExpr(
        f"'{metric}' as metric", f"stack(7, {pieces}) as (days_ago, this_week, last_week)"
    ).select("metric", F.col("days_ago").cast("int"), "this_week", "last_week")


def week_over_week(members: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """``metric, days_ago, this_week, last_week``: day ``as_of - n`` beside ``as_of - n - 7``.

    Exactly 14 rows (registrations and orders, n = 1..7); missing days count 0.
    """
    lo, hi = day_start(as_of, 14), day_start(as_of)
    regs = members.where((F.col("create_time") >= lo) & (F.col("create_time") < hi)).select("create_time")
    ords = distinct_orders(
        orders.where((F.col("create_time") >= lo) & (F.col("create_time") < hi)).select("order_id", "create_time")
    )
    return _week_pairs(regs, "registrations", as_of).unionByName(_week_pairs(ords, "orders", as_of))


def _reminder_kind() -> F.Column:
    return F.when(
        (F.col("coupon_id") == config.FREE_COUPON_ID) & (F.col("coupon_channel") == config.GRANT_GIVEN), "free"
    ).when(F.col("coupon_id").isNotNull() & (F.col("coupon_id") != config.FREE_COUPON_ID), "coupon")


def recent_grants(grants: DataFrame, as_of) -> DataFrame:
    """Grants issued on or after ``as_of - 7`` (no upper bound) with their reminder ``kind``."""
    days = config.COUPON_LIFETIME_DAYS - 1
    return (
        grants.where(F.col("create_time") >= day_start(as_of, days))
        .select("member_id", _day().alias("day"), _reminder_kind().alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def coupon_expiry_reminders(grants: DataFrame, as_of) -> DataFrame:
    """``kind, day, grant_count``: recent grants per issue day, free coupons and others apart.

    Every grant row counts, repeats and several grants to one member included.
    """
    return recent_grants(grants, as_of).groupBy("kind", "day").agg(F.count(F.lit(1)).alias("grant_count"))


def free_coupon_reminders(grants: DataFrame, as_of) -> DataFrame:
    """``day, free_count``: recent first-order-free grants (channel 2) per issue day."""
    return (
        coupon_expiry_reminders(grants, as_of)
        .where(F.col("kind") == "free")
        .select("day", F.col("grant_count").alias("free_count"))
    )


def coupon_reminders(grants: DataFrame, as_of) -> DataFrame:
    """``day, coupon_count``: recent grants of other coupons, any channel, per issue day."""
    return (
        coupon_expiry_reminders(grants, as_of)
        .where(F.col("kind") == "coupon")
        .select("day", F.col("grant_count").alias("coupon_count"))
    )


# Days-left buckets shown on the reminder charts, per kind.
EXPIRY_BUCKETS = (("free", (1, 2, 3, 4, 5, 6, 7)), ("coupon", (1, 3, 5, 7)))


def _days_left(as_of) -> F.Column:
    return F.datediff(F.date_add("day", config.COUPON_LIFETIME_DAYS), date_lit(as_of))


def expiry_buckets(grants: DataFrame, as_of) -> DataFrame:
    """``kind, days_left, grant_count``: always 11 rows (free 1..7, coupon 1, 3, 5, 7)."""
    recent = recent_grants(grants, as_of).select("kind", _days_left(as_of).alias("days_left"))
    cells = [(kind, d) for kind, ds in EXPIRY_BUCKETS for d in ds]
    counts = recent.agg(
        *[
            F.count_if((F.col("kind") == kind) & (F.col("days_left") == d)).alias(f"{kind}_{d}")
            for kind, d in cells
        ]
    )
    pieces = ", ".join(f"'{kind}', {d}, {kind}_{d}" for kind, d in cells)
    return counts.selectExpr(f"stack({len(cells)}, {pieces}) as (kind, days_left, grant_count)").select(
        "kind", F.col("days_left").cast("int"), "grant_count"
    )


def expiring_coupon_audience(members: DataFrame, grants: DataFrame, as_of) -> DataFrame:
    """``member_id, phone, kind, days_left, grants``: members to remind, per coupon kind and days left."""
    per_member = (
        recent_grants(grants, as_of)
        .where(F.col("member_id").isNotNull())
        .select("member_id", "kind", _days_left(as_of).alias("days_left"))
        .where(F.col("days_left").between(1, 7))
        .groupBy("member_id", "kind", "days_left")
        .agg(F.count(F.lit(1)).alias("grants"))
    )
    return per_member.join(members.select(F.col("id").alias("member_id"), "phone"), "member_id").select(
        "member_id", "phone", "kind", F.col("days_left").cast("int"), "grants"
    )


# ---------------------------------------------------------------- growth


def _growth_days(members: DataFrame, orders: DataFrame | None, as_of, since_days: int) -> DataFrame:
    """Per-day ``reg_count, order_count, gmv_day`` from ``as_of - since_days`` on, plus an
    opening row (``opening = true``) that folds all earlier history."""
    start = day_start(as_of, since_days)
    opening_day = date_lit(as_of, since_days + 1)
    parts = []
    if members is not None:
        m = members.where(F.col("create_time").isNotNull()).select(
            F.when(F.col("create_time") >= start, _day()).otherwise(opening_day).alias("day"),
            F.lit(1).alias("reg"),
            F.lit(0).alias("ord"),
            F.lit(None).cast(T.DecimalType(18, 2)).alias("price"),
        )
        parts.append(m)
    if orders is not None:
        o = distinct_orders(
            orders.where(F.col("create_time").isNotNull()).select("order_id", "create_time", "origin_price")
        ).select(
            F.when(F.col("create_time") >= start, _day()).otherwise(opening_day).alias("day"),
            F.lit(0).alias("reg"),
            F.lit(1).alias("ord"),
            F.col("origin_price").alias("price"),
        )
        parts.append(o)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("day").agg(
        F.sum("reg").cast("bigint").alias("reg_count"),
        F.sum("ord").cast("bigint").alias("order_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("gmv_day"),
    ).withColumn("opening", F.col("day") == opening_day)


def _running():
    """Frame from the first day up to the current one."""
    return Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _max_id_per_day(df: DataFrame, id_col: str, as_of, since_days: int, name: str) -> DataFrame:
    return (
        df.where(F.col("create_time") >= day_start(as_of, since_days))
        .groupBy(_day().alias("day"))
        .agg(F.max(id_col).alias(name))
    )


def member_growth(members: DataFrame, as_of, since_days: int = 8, totals: str = "count") -> DataFrame:
    """``day, reg_count, member_count``: new members and members to date, from ``as_of - 8`` on.

    ``totals="max_id"`` gives the legacy total, each day's highest member id, which equals
    the count only for gapless ids that start at 1 and rise with time.
    """
    days = _growth_days(members, None, as_of, since_days)
    out = (
        days.withColumn("member_count", F.sum("reg_count").over(_running()))
        .where(~F.col("opening") & (F.col("reg_count") > 0))
        .select("day", "reg_count", "member_count")
    )
    if totals == "max_id":
        ids = _max_id_per_day(members, "id", as_of, since_days, "member_count")
        return out.drop("member_count").join(ids, "day")
    if totals != "count":
        raise ValueError(f"unknown totals {totals!r}")
    return out


def order_growth(orders: DataFrame, as_of, since_days: int = 8, totals: str = "count") -> DataFrame:
    """``day, order_count, daily_gmv``: orders to date and that day's GMV (``origin_price``).

    ``totals="max_id"`` gives the legacy total, each day's highest order id.
    """
    if totals == "max_id":
        out = order_growth(orders, as_of, since_days)
        ids = _max_id_per_day(orders, "order_id", as_of, since_days, "order_count")
        return out.drop("order_count").join(ids, "day").select("day", "order_count", "daily_gmv")
    if totals != "count":
        raise ValueError(f"unknown totals {totals!r}")
    days = _growth_days(None, orders, as_of, since_days)
    return (
        days.withColumn("total_orders", F.sum("order_count").over(_running()))
        .where(~F.col("opening") & (F.col("order_count") > 0))
        .select("day", F.col("total_orders").alias("order_count"), F.col("gmv_day").alias("daily_gmv"))
    )


def opening_gmv(orders: DataFrame, as_of, since_days: int = 8) -> DataFrame:
    """``gmv``: GMV of distinct orders created before ``as_of - 8``, 0 if there are none."""
    before = distinct_orders(
        orders.where(F.col("create_time") < day_start(as_of, since_days)).select("order_id", "origin_price")
    )
    return before.agg(F.coalesce(F.sum("origin_price"), F.lit(0)).cast(MONEY_SUM).alias("gmv"))


def growth_series(members: DataFrame, orders: DataFrame, as_of, how: str = "full", since_days: int = 8) -> DataFrame:
    """``day, reg_count, member_count, order_count, gmv`` from ``as_of - 8`` on, no upper bound.

    ``how="full"`` keeps every day with a sign-up or an order; totals run over the whole
    history.  ``how="inner"`` keeps only days with both (the legacy chart): member and
    order totals still cover all days, but the GMV total adds only the kept days' values
    to the opening GMV, so the value of dropped days is lost.
    """
    if how not in ("full", "inner"):
        raise ValueError(f"unknown join {how!r}")
    days = _growth_days(members, orders, as_of, since_days)
    totals = (
        days.withColumn("member_count", F.sum("reg_count").over(_running()))
        .withColumn("total_orders", F.sum("order_count").over(_running()))
    )
    if how == "full":
        kept = totals.withColumn("gmv", F.sum("gmv_day").over(_running())).where(
            ~F.col("opening") & ((F.col("reg_count") > 0) | (F.col("order_count") > 0))
        )
    else:
        kept = totals.where(F.col("opening") | ((F.col("reg_count") > 0) & (F.col("order_count") > 0)))
        kept = kept.withColumn("gmv", F.sum("gmv_day").over(_running())).where(~F.col("opening"))
    return kept.select(
        "day",
        "reg_count",
        F.col("member_count").cast("bigint").alias("member_count"),
        F.col("total_orders").cast("bigint").alias("order_count"),
        F.col("gmv").cast(MONEY_SUM).alias("gmv"),
    )


# DuckDB SQL below states the series for as_of 2019-11-30.

# Daily registrations and orders in [as_of - 14, as_of).
WEEK_ON_WEEK_COUNTS_SQL = """
WITH r AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS reg_count FROM members
           WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
           GROUP BY 1),
     o AS (SELECT CAST(create_time AS DATE) AS day, count(DISTINCT order_id) AS order_count FROM member_orders
           WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
           GROUP BY 1)
SELECT coalesce(r.day, o.day) AS day, coalesce(r.reg_count, 0) AS reg_count, coalesce(o.order_count, 0) AS order_count
FROM r FULL JOIN o ON r.day = o.day
"""

# Each of the last seven days beside the same weekday a week earlier.
WEEK_OVER_WEEK_SQL = """
WITH n AS (SELECT range AS n FROM range(1, 8)),
     r AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS c FROM members
           WHERE create_time IS NOT NULL GROUP BY 1),
     o AS (SELECT CAST(create_time AS DATE) AS day, count(DISTINCT order_id) AS c FROM member_orders
           WHERE create_time IS NOT NULL GROUP BY 1)
SELECT 'registrations' AS metric, CAST(n.n AS INTEGER) AS days_ago,
       coalesce((SELECT c FROM r WHERE day = DATE '2019-11-30' - CAST(n.n AS INTEGER)), 0) AS this_week,
       coalesce((SELECT c FROM r WHERE day = DATE '2019-11-30' - CAST(n.n + 7 AS INTEGER)), 0) AS last_week
FROM n
UNION ALL
SELECT 'orders', CAST(n.n AS INTEGER),
       coalesce((SELECT c FROM o WHERE day = DATE '2019-11-30' - CAST(n.n AS INTEGER)), 0),
       coalesce((SELECT c FROM o WHERE day = DATE '2019-11-30' - CAST(n.n + 7 AS INTEGER)), 0)
FROM n
"""

_RECENT_GRANTS_SQL = """
  SELECT member_id, CAST(create_time AS DATE) AS day,
         CASE WHEN coupon_id = 1 AND coupon_channel = 2 THEN 'free'
              WHEN coupon_id IS NOT NULL AND coupon_id <> 1 THEN 'coupon' END AS kind,
         date_diff('day', DATE '2019-11-30', CAST(create_time AS DATE) + 8) AS days_left
  FROM coupon_grants WHERE create_time >= TIMESTAMP '2019-11-23 00:00:00'
"""

# Recent grants per kind and issue day.
COUPON_EXPIRY_REMINDERS_SQL = (
    "WITH g AS (" + _RECENT_GRANTS_SQL + """)
SELECT kind, day, count(*) AS grant_count FROM g WHERE kind IS NOT NULL GROUP BY kind, day"""
)

# Recent grants per kind and days left, 11 fixed buckets.
EXPIRY_BUCKETS_SQL = (
    "WITH g AS (" + _RECENT_GRANTS_SQL + """),
b AS (SELECT * FROM (VALUES ('free', 1), ('free', 2), ('free', 3), ('free', 4), ('free', 5), ('free', 6),
      ('free', 7), ('coupon', 1), ('coupon', 3), ('coupon', 5), ('coupon', 7)) v(kind, days_left))
SELECT b.kind, b.days_left,
       (SELECT count(*) FROM g WHERE g.kind = b.kind AND g.days_left = b.days_left) AS grant_count
FROM b"""
)

# Members to remind, per kind and days left.
EXPIRING_COUPON_AUDIENCE_SQL = (
    "WITH g AS (" + _RECENT_GRANTS_SQL + """)
SELECT m.id AS member_id, m.phone, g.kind, CAST(g.days_left AS INTEGER) AS days_left, count(*) AS grants
FROM g JOIN members m ON m.id = g.member_id
WHERE g.kind IS NOT NULL AND g.days_left BETWEEN 1 AND 7
GROUP BY m.id, m.phone, g.kind, g.days_left"""
)

_GROWTH_CTES = """
WITH o AS (SELECT DISTINCT order_id, create_time, origin_price FROM member_orders WHERE create_time IS NOT NULL),
     r AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS reg_count FROM members
           WHERE create_time IS NOT NULL GROUP BY 1),
     d AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS orders, sum(origin_price) AS gmv_day
           FROM o GROUP BY 1)
"""

# Growth chart: every day from as_of - 8 on with a sign-up or an order.
GROWTH_SERIES_SQL = (
    _GROWTH_CTES
    + """, days AS (SELECT day FROM r UNION SELECT day FROM d)
SELECT days.day, coalesce(r.reg_count, 0) AS reg_count,
       (SELECT count(*) FROM members m WHERE CAST(m.create_time AS DATE) <= days.day) AS member_count,
       (SELECT count(*) FROM o WHERE CAST(o.create_time AS DATE) <= days.day) AS order_count,
       (SELECT coalesce(sum(origin_price), 0) FROM o WHERE CAST(o.create_time AS DATE) <= days.day) AS gmv
FROM days LEFT JOIN r ON r.day = days.day
WHERE days.day >= DATE '2019-11-22'"""
)

# Legacy growth chart: only days with both a sign-up and an order.
GROWTH_SERIES_INNER_SQL = (
    _GROWTH_CTES
    + """, kept AS (SELECT r.day FROM r JOIN d ON d.day = r.day WHERE r.day >= DATE '2019-11-22')
SELECT k.day, r.reg_count,
       (SELECT count(*) FROM members m WHERE CAST(m.create_time AS DATE) <= k.day) AS member_count,
       (SELECT count(*) FROM o WHERE CAST(o.create_time AS DATE) <= k.day) AS order_count,
       (SELECT coalesce(sum(origin_price), 0) FROM o WHERE o.create_time < TIMESTAMP '2019-11-22 00:00:00')
       + (SELECT coalesce(sum(d2.gmv_day), 0) FROM kept k2 JOIN d d2 ON d2.day = k2.day WHERE k2.day <= k.day)
       AS gmv
FROM kept k JOIN r ON r.day = k.day"""
)

# Orders to date and each day's GMV from as_of - 8 on.
ORDER_GROWTH_SQL = (
    _GROWTH_CTES
    + """SELECT d.day, (SELECT count(*) FROM o WHERE CAST(o.create_time AS DATE) <= d.day) AS order_count,
       coalesce(d.gmv_day, 0) AS daily_gmv
FROM d WHERE d.day >= DATE '2019-11-22'"""
)


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """``day, order_count, gmv, paid`` per day of distinct orders; sums skip NULLs, 0 if none."""
    return (
        distinct_orders(orders.where(F.col("create_time").isNotNull()))
        .groupBy(_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("origin_price"), F.lit(0)).cast(MONEY_SUM).alias("gmv"),
            F.coalesce(F.sum("pay_price"), F.lit(0)).cast(MONEY_SUM).alias("paid"),
        )
    )


def daily_gmv_by_channel(members: DataFrame, orders: DataFrame) -> DataFrame:
    """``day, channel, order_count, gmv, paid`` by the ordering member's sign-up channel.

    Orders are deduplicated, then summed per (day, member) before the join to members,
    so a member with a very large share of the orders contributes one row per day to
    the join; an order of an unknown member (or with no member) has a NULL channel.
    """
    per_member_day = (
        distinct_orders(orders.where(F.col("create_time").isNotNull()))
        .groupBy(_day().alias("day"), "member_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("origin_price").alias("gmv"),
            F.sum("pay_price").alias("paid"),
        )
    )
    channels = members.select(F.col("id").alias("member_id"), F.col("member_channel").alias("channel"))
    return (
        per_member_day.join(channels, "member_id", "left")
        .groupBy("day", "channel")
        .agg(
            F.sum("n").cast("bigint").alias("order_count"),
            F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY_SUM).alias("gmv"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("paid"),
        )
    )


def registration_cohort_orders(members: DataFrame, orders: DataFrame) -> DataFrame:
    """``cohort_week, week_offset, cohort_size, active_members`` of weekly sign-up cohorts.

    Weeks start on Monday.  ``week_offset`` is the number of weeks from the cohort week to
    the week of an order (negative for orders before registration).
    """
    cohort = members.where(F.col("create_time").isNotNull()).select(
        F.col("id").alias("member_id"), week_start(F.col("create_time")).alias("cohort_week")
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    order_weeks = (
        orders.where(F.col("member_id").isNotNull() & F.col("create_time").isNotNull())
        .select("member_id", week_start(F.col("create_time")).alias("order_week"))
        .distinct()
    )
    active = (
        order_weeks.join(cohort, "member_id")
        .select(
            "cohort_week",
            (F.datediff("order_week", "cohort_week") / 7).cast("int").alias("week_offset"),
            "member_id",
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_members")

# DuckDB SQL: daily orders, GMV and paid amount by the ordering member's channel.
DAILY_GMV_BY_CHANNEL_SQL = """
WITH o AS (SELECT DISTINCT order_id, member_id, origin_price, pay_price, create_time FROM member_orders
           WHERE create_time IS NOT NULL)
SELECT CAST(o.create_time AS DATE) AS day, m.member_channel AS channel, count(*) AS order_count,
       coalesce(sum(o.origin_price), 0) AS gmv, coalesce(sum(o.pay_price), 0) AS paid
FROM o LEFT JOIN members m ON m.id = o.member_id
GROUP BY 1, 2
"""

# DuckDB SQL: weekly sign-up cohorts and their ordering members per week offset.
REGISTRATION_COHORT_ORDERS_SQL = """
WITH c AS (SELECT id AS member_id, CAST(date_trunc('week', create_time) AS DATE) AS cohort_week FROM members
           WHERE create_time IS NOT NULL),
     s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
     o AS (SELECT DISTINCT member_id, CAST(date_trunc('week', create_time) AS DATE) AS order_week FROM member_orders
           WHERE member_id IS NOT NULL AND create_time IS NOT NULL)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, o.order_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(DISTINCT c.member_id) AS active_members
FROM c JOIN o ON o.member_id = c.member_id JOIN s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 3
"""


def delivery_time_report(deliveries: DataFrame) -> DataFrame:
    """Per day of pick-up: ``deliveries, completed, avg_minutes, over_30, over_45, over_60, clock_errors``.

    ``completed`` counts deliveries with both times; durations are arrival minus pick-up
    per delivery; ``clock_errors`` counts arrivals recorded before the pick-up (left out
    of the average and the over-threshold counts).  One partial aggregation per day.
    """
    secs = seconds_between("pick_time", "arrive_time")
    ok = F.col("arrive_time").isNotNull() & (F.col("arrive_time") >= F.col("pick_time"))
    return (
        deliveries.where(F.col("pick_time").isNotNull())
        .select(F.to_date("pick_time").alias("day"), "pick_time", "arrive_time", secs.alias("secs"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("arrive_time").isNotNull()).alias("completed"),
            (F.avg(F.when(ok, F.col("secs"))) / 60.0).alias("avg_minutes"),
            F.count_if(ok & (F.col("secs") > 1800)).alias("over_30"),
            F.count_if(ok & (F.col("secs") > 2700)).alias("over_45"),
            F.count_if(ok & (F.col("secs") > 3600)).alias("over_60"),
            F.count_if(F.col("arrive_time") < F.col("pick_time")).alias("clock_errors"),
        )
    )


# DuckDB SQL: per pick-up day delivery counts, average minutes and slow deliveries.
DELIVERY_TIME_REPORT_SQL = """
WITH d AS (SELECT CAST(pick_time AS DATE) AS day, pick_time, arrive_time,
                  date_diff('second', pick_time, arrive_time) AS secs,
                  arrive_time IS NOT NULL AND arrive_time >= pick_time AS ok
           FROM deliveries WHERE pick_time IS NOT NULL)
SELECT day, count(*) AS deliveries, count(arrive_time) AS completed,
       avg(CASE WHEN ok THEN secs END) / 60.0 AS avg_minutes,
       count(*) FILTER (WHERE ok AND secs > 1800) AS over_30,
       count(*) FILTER (WHERE ok AND secs > 2700) AS over_45,
       count(*) FILTER (WHERE ok AND secs > 3600) AS over_60,
       count(*) FILTER (WHERE arrive_time < pick_time) AS clock_errors
FROM d GROUP BY day
"""
