"""Conversion funnel: from seeing the app to repeat orders with a top-up.

Stages 1-3 come from app behavior (``present``, ``click``, ``add_cart``; the action text
is trimmed and compared ignoring case).  Stages 4-6 come from orders and grants: members
with a completed order, with two or more completed orders, and those repeat buyers who
also topped up (in any order of events).

Per-member flags are computed with one aggregation over the union of the order and grant
rows, so orders and grants are shuffled once, by member; map-side partial aggregation
keeps a very active member from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.frames import hour_start, one_row, trimmed_lower

STAGES = (
    (1, "present"),
    (2, "click"),
    (3, "add_cart"),
    (4, "order"),
    (5, "order_again"),
    (6, "order_again_topup"),
)


def behavior_stages(behavior: DataFrame) -> DataFrame:
    """Distinct ``member_id, stage`` pairs of the three behavior stages."""
    return (
        behavior.where(F.col("member_id").isNotNull())
        .select("member_id", trimmed_lower("action").alias("stage"))
        .where(F.col("stage").isin(*config.BEHAVIOR_STAGES))
        .distinct()
    )


def buyers(orders: DataFrame) -> DataFrame:
    """``member_id`` of members with a completed order."""
    return (
        orders.where((F.col("order_status") == config.ORDER_COMPLETED) & F.col("member_id").isNotNull())
        .select("member_id")
        .distinct()
    )


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """``member_id`` of members with two or more distinct completed orders."""
    return (
        orders.where((F.col("order_status") == config.ORDER_COMPLETED) & F.col("member_id").isNotNull())
        .select("member_id", "order_id")
        .distinct()
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("member_id")
    )


def topup_members(grants: DataFrame) -> DataFrame:
    """``member_id`` of members with a top-up grant."""
    return (
        grants.where((F.col("coupon_channel") == config.GRANT_TOPUP) & F.col("member_id").isNotNull())
        .select("member_id")
        .distinct()
    )


def repeat_topup_members(orders: DataFrame, grants: DataFrame) -> DataFrame:
    """``member_id`` of repeat buyers who also topped up, whatever the order of events."""
    return repeat_buyers(orders).join(topup_members(grants), "member_id", "left_semi")


def funnel_member_flags(orders: DataFrame, grants: DataFrame) -> DataFrame:
    """``member_id, is_buyer, is_repeat_buyer, is_topup, is_repeat_topup``.

    One row per member id with a completed order or a top-up grant.
    """
    completed = (
        orders.where((F.col("order_status") == config.ORDER_COMPLETED) & F.col("member_id").isNotNull())
        .select("member_id", "order_id", F.lit(False).alias("topup"))
    )
    topups = grants.where(
        (F.col("coupon_channel") == config.GRANT_TOPUP) & F.col("member_id").isNotNull()
    ).select("member_id", F.lit(None).cast("bigint").alias("order_id"), F.lit(True).alias("topup"))
    per_member = (
        completed.unionByName(topups)
        .groupBy("member_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.max("topup").alias("is_topup"))
    )
    return per_member.select(
        "member_id",
        (F.col("orders") >= 1).alias("is_buyer"),
        (F.col("orders") >= 2).alias("is_repeat_buyer"),
        "is_topup",
        ((F.col("orders") >= 2) & F.col("is_topup")).alias("is_repeat_topup"),
    )


def _stack_stages(df: DataFrame, keys: list[str]) -> DataFrame:
    pieces = ", ".join(f"{step}, '{stage}', s{step}" for step, stage in STAGES)
    return df.selectExpr(*keys, f"stack({len(STAGES)}, {pieces}) as (step, stage, members)").withColumn(
        "step", F.col("step").cast("int")
    )


def conversion_funnel(behavior: DataFrame | None, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """``step, stage, members``: distinct members in each of the six stages.

    Without ``behavior`` the three app stages are left out and steps 4-6 are returned.
    """
    flags = funnel_member_flags(orders, grants).agg(
        F.count_if("is_buyer").alias("s4"),
        F.count_if("is_repeat_buyer").alias("s5"),
        F.count_if("is_repeat_topup").alias("s6"),
    )
    if behavior is None:
        pieces = ", ".join(f"{step}, '{stage}', s{step}" for step, stage in STAGES[3:])
        return flags.selectExpr(f"stack(3, {pieces}) as (step, stage, members)").withColumn(
            "step", F.col("step").cast("int")
        )
    seen = behavior_stages(behavior).agg(
        *[F.count_if(F.col("stage") == stage).alias(f"s{step}") for step, stage in STAGES[:3]]
    )
    return _stack_stages(one_row(seen, flags), [])


def funnel_rates(funnel: DataFrame) -> DataFrame:
    """Adds ``pct_of_top``: each stage as a percentage of step 1 (NULL when step 1 is 0).

    The window runs over the six funnel rows only.
    """
    top = F.first("members").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return funnel.withColumn("pct_of_top", F.try_divide(F.col("members") * F.lit(100.0), top).cast("double"))


def member_stage_flags(behavior: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """``member_id, s1..s6``: whether each member id reached each stage."""
    seen = behavior_stages(behavior).groupBy("member_id").agg(
        *[F.max(F.col("stage") == stage).alias(f"s{step}") for step, stage in STAGES[:3]]
    )
    flags = funnel_member_flags(orders, grants).select(
        "member_id",
        F.col("is_buyer").alias("s4"),
        F.col("is_repeat_buyer").alias("s5"),
        F.col("is_repeat_topup").alias("s6"),
    )
    return seen.join(flags, "member_id", "full")


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """``step, stage, members`` counted over per-member stage flags ``s1..s6``."""
    counts = flags.agg(
        *[F.count_if(F.coalesce(F.col(f"s{step}"), F.lit(False))).alias(f"s{step}") for step, _ in STAGES]
    )
    return _stack_stages(counts, [])


def hourly_activity(behavior: DataFrame) -> DataFrame:
    """``hour_start, events, active_members, add_cart_members`` per clock hour of ``ts``.

    Repeated events count once; a late event counts in the hour of its own time.

    Members are counted by way of one row per member and hour, which takes less memory than distinct counts.
    """
    events = (
        behavior.where(F.col("ts").isNotNull())
        .select(
            "event_id",
            hour_start(F.col("ts")).alias("hour_start"),
            "member_id",
            (trimmed_lower("action") == "add_cart").alias("is_cart"),
        )
        .dropDuplicates(["event_id"])
    )
    members = events.groupBy("hour_start", "member_id").agg(
        F.count("event_id").alias("events"), F.max("is_cart").alias("is_cart")
    )
    return members.groupBy("hour_start").agg(
        F.sum("events").alias("events"),
        F.count("member_id").alias("active_members"),
        F.count_if(F.col("is_cart") & F.col("member_id").isNotNull()).alias("add_cart_members"),
    )


def funnel_by_channel(members: DataFrame, behavior: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """``channel, step, stage, members`` for every sign-up channel in ``members``, zeros included.

    Only ids present in ``members`` count.
    """
    flags = member_stage_flags(behavior, orders, grants)
    joined = members.select(F.col("id").alias("member_id"), F.col("member_channel").alias("channel")).join(
        flags, "member_id", "left"
    )
    counts = joined.groupBy("channel").agg(
        *[F.count_if(F.coalesce(F.col(f"s{step}"), F.lit(False))).alias(f"s{step}") for step, _ in STAGES]
    )
    return _stack_stages(counts, ["channel"])


def daily_funnel(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """``day, step, stage, members`` for the first four stages, per day of the event.

    A late event counts on the day of its own time.  Rows exist only where a stage had
    members that day.
    """
    names = F.create_map(*[x for step, stage in STAGES[:4] for x in (F.lit(step), F.lit(stage))])
    seen = (
        behavior.where(F.col("member_id").isNotNull())
        .select(F.to_date("ts").alias("day"), "member_id", trimmed_lower("action").alias("stage"))
        .where(F.col("stage").isin(*config.BEHAVIOR_STAGES) & F.col("day").isNotNull())
        .select(
            "day",
            F.when(F.col("stage") == "present", 1).when(F.col("stage") == "click", 2).otherwise(3).alias("step"),
            "member_id",
        )
    )
    ordered = orders.where(
        (F.col("order_status") == config.ORDER_COMPLETED)
        & F.col("member_id").isNotNull()
        & F.col("create_time").isNotNull()
    ).select(F.to_date("create_time").alias("day"), F.lit(4).alias("step"), "member_id")
    return (
        seen.unionByName(ordered)
        .distinct()
        .groupBy("day", "step")
        .agg(F.count(F.lit(1)).alias("members"))
        .select("day", F.col("step").cast("int"), names[F.col("step")].alias("stage"), "members")
    )


_FUNNEL_CTES = """
WITH b AS (SELECT DISTINCT member_id, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS stage
           FROM behavior WHERE member_id IS NOT NULL),
     s AS (SELECT member_id, count(DISTINCT order_id) AS n FROM member_orders
           WHERE order_status = 2 AND member_id IS NOT NULL GROUP BY member_id),
     t AS (SELECT DISTINCT member_id, true AS topup FROM coupon_grants
           WHERE coupon_channel = 1 AND member_id IS NOT NULL),
     mem AS (SELECT member_id, CASE stage WHEN 'present' THEN 1 WHEN 'click' THEN 2 ELSE 3 END AS step
             FROM b WHERE stage IN ('present', 'click', 'add_cart')
             UNION ALL SELECT member_id, 4 FROM s
             UNION ALL SELECT member_id, 5 FROM s WHERE n >= 2
             UNION ALL SELECT member_id, 6 FROM s JOIN t USING (member_id) WHERE n >= 2),
     st AS (SELECT * FROM (VALUES (1, 'present'), (2, 'click'), (3, 'add_cart'), (4, 'order'),
            (5, 'order_again'), (6, 'order_again_topup')) v(step, stage))
"""

# DuckDB SQL: the six-stage funnel.
CONVERSION_FUNNEL_SQL = (
    _FUNNEL_CTES
    + """SELECT st.step, st.stage, (SELECT count(DISTINCT member_id) FROM mem WHERE mem.step = st.step) AS members
FROM st"""
)

# DuckDB SQL: the funnel with each stage as a percentage of the first.
FUNNEL_RATES_SQL = (
    _FUNNEL_CTES
    + """, f AS (SELECT st.step, st.stage, (SELECT count(DISTINCT member_id) FROM mem WHERE mem.step = st.step) AS members
      FROM st)
SELECT step, stage, members,
       CASE WHEN (SELECT members FROM f WHERE step = 1) = 0 THEN NULL
            ELSE 100.0 * members / (SELECT members FROM f WHERE step = 1) END AS pct_of_top
FROM f"""
)

# DuckDB SQL: per-member order funnel flags.
FUNNEL_MEMBER_FLAGS_SQL = (
    _FUNNEL_CTES
    + """SELECT member_id, coalesce(s.n, 0) >= 1 AS is_buyer, coalesce(s.n, 0) >= 2 AS is_repeat_buyer,
       coalesce(t.topup, false) AS is_topup, coalesce(s.n, 0) >= 2 AND coalesce(t.topup, false) AS is_repeat_topup
FROM s FULL JOIN t USING (member_id)"""
)

# DuckDB SQL: the funnel per sign-up channel of members table ids, zeros included.
FUNNEL_BY_CHANNEL_SQL = (
    _FUNNEL_CTES
    + """, ch AS (SELECT DISTINCT member_channel AS channel FROM members),
     cm AS (SELECT m.member_channel AS channel, mem.step, count(DISTINCT m.id) AS n
            FROM members m JOIN mem ON mem.member_id = m.id GROUP BY 1, 2)
SELECT ch.channel, st.step, st.stage, coalesce(cm.n, 0) AS members
FROM ch CROSS JOIN st LEFT JOIN cm ON cm.step = st.step AND cm.channel IS NOT DISTINCT FROM ch.channel"""
)

# DuckDB SQL: daily members of the first four stages.
DAILY_FUNNEL_SQL = """
WITH e AS (
  SELECT CAST(ts AS DATE) AS day, member_id,
         lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS stage
  FROM behavior WHERE member_id IS NOT NULL AND ts IS NOT NULL),
x AS (
  SELECT day, CASE stage WHEN 'present' THEN 1 WHEN 'click' THEN 2 ELSE 3 END AS step, member_id
  FROM e WHERE stage IN ('present', 'click', 'add_cart')
  UNION ALL
  SELECT CAST(create_time AS DATE), 4, member_id FROM member_orders
  WHERE order_status = 2 AND member_id IS NOT NULL AND create_time IS NOT NULL)
SELECT day, step, CASE step WHEN 1 THEN 'present' WHEN 2 THEN 'click' WHEN 3 THEN 'add_cart' ELSE 'order' END AS stage,
       count(DISTINCT member_id) AS members
FROM x GROUP BY day, step
"""


def approx_daily_active_members(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, active_members``: estimated distinct members with an event per day of ``ts``.

    HyperLogLog++ sketches are built per task and merged, so memory per day is fixed
    whatever the number of members; ``rsd`` is the relative standard deviation.
    """
    return (
        behavior.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.approx_count_distinct("member_id", rsd).alias("active_members"))
    )
