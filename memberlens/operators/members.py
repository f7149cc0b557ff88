"""Member reports: mix by sex and channel, following, engagement counts and shares.

Each report is a single aggregate over its source table; conditional counts share one
scan.  Results are a handful of rows, so windows over them (shares) run on aggregated
data only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.frames import one_row
from memberlens.operators.profiles import distinct_orders

_NULL = config.NULL_TEXT


def sex_distribution(members: DataFrame) -> DataFrame:
    """``sex, member_count``; a NULL sex is a group of its own."""
    return members.groupBy("sex").agg(F.count(F.lit(1)).alias("member_count"))


def channel_distribution(members: DataFrame) -> DataFrame:
    """``channel, member_count`` per sign-up channel; NULL is a group of its own."""
    return members.groupBy(F.col("member_channel").alias("channel")).agg(F.count(F.lit(1)).alias("member_count"))


def subscription_counts(members: DataFrame) -> DataFrame:
    """``subscribed, unsubscribed``: open id present vs the text ``'null'``; SQL NULL is in neither."""
    return members.agg(
        F.count_if(F.col("mp_open_id").isNotNull() & (F.col("mp_open_id") != _NULL)).alias("subscribed"),
        F.count_if(F.col("mp_open_id") == _NULL).alias("unsubscribed"),
    )


def completion_counts(members: DataFrame) -> DataFrame:
    """``reg`` (phone is the text ``'null'``) and ``complete`` (phone present)."""
    return members.agg(
        F.count_if(F.col("phone") == _NULL).alias("reg"),
        F.count_if(F.col("phone").isNotNull() & (F.col("phone") != _NULL)).alias("complete"),
    )


def orders_per_member(orders: DataFrame) -> DataFrame:
    """``member_id, orders``: distinct order ids per non-null member id, any status."""
    return (
        distinct_orders(orders.where(F.col("member_id").isNotNull()).select("order_id", "member_id"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_frequency(orders: DataFrame) -> DataFrame:
    """``order_once, order_again``: members with exactly one order and with two or more."""
    return orders_per_member(orders).agg(
        F.count_if(F.col("orders") == 1).alias("order_once"),
        F.count_if(F.col("orders") >= 2).alias("order_again"),
    )


def coupon_holders(grants: DataFrame) -> DataFrame:
    """``coupon``: exact number of members who got any coupon."""
    return grants.where(F.col("member_id").isNotNull()).select("member_id").distinct().agg(
        F.count(F.lit(1)).alias("coupon")
    )


def member_heat(members: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """The five engagement counts in one row: ``reg, complete, order_once, order_again, coupon``.

    Order and coupon counts cover every member id in those tables, whether or not it is
    in ``members``.  The groups overlap.
    """
    return one_row(completion_counts(members), order_frequency(orders), coupon_holders(grants))


def _sorted_counts(key: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col(key), F.col("member_count"))))


def member_overview(members: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """One nested row: ``sexes, channels, subs, heat``.

    ``sexes`` and ``channels`` are arrays of ``(code, member_count)`` sorted by code with
    NULL first; ``subs`` and ``heat`` are structs of counts.
    """
    sexes = sex_distribution(members).agg(_sorted_counts("sex").alias("sexes"))
    channels = channel_distribution(members).agg(_sorted_counts("channel").alias("channels"))
    subs = subscription_counts(members).select(F.struct("subscribed", "unsubscribed").alias("subs"))
    heat = member_heat(members, orders, grants).select(
        F.struct("reg", "complete", "order_once", "order_again", "coupon").alias("heat")
    )
    return one_row(sexes, channels, subs, heat)


def with_share(df: DataFrame, count_col: str = "member_count", by: list[str] | None = None) -> DataFrame:
    """Add ``share``: each row's percentage of its group's total (``by``), as a double."""
    w = Window.partitionBy(*(by or []))
    return df.withColumn(
        "share", F.try_divide(F.col(count_col) * F.lit(100.0), F.sum(count_col).over(w)).cast("double")
    )


def distribution_shares(members: DataFrame) -> DataFrame:
    """``dimension, code, member_count, share`` for sex and sign-up channel."""
    counts = members.select(
        F.explode(
            F.array(
                F.struct(F.lit("sex").alias("dimension"), F.col("sex").alias("code")),
                F.struct(F.lit("channel").alias("dimension"), F.col("member_channel").alias("code")),
            )
        ).alias("d")
    ).groupBy("d.dimension", "d.code").agg(F.count(F.lit(1)).alias("member_count"))
    return with_share(counts, "member_count", ["dimension"])


def approx_spend_quantiles(
    profiles: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``channel, q, order_money``: approximate spend quantiles of profiles per channel.

    ``percentile_approx`` keeps a bounded summary per task; each returned value is one of
    the group's values and its rank is within 1/``accuracy`` of the requested one.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_channel = (
        profiles.where(F.col("order_money").isNotNull())
        .groupBy("channel")
        .agg(F.percentile_approx("order_money", qs, accuracy).alias("v"))
    )
    return per_channel.select(
        "channel",
        F.posexplode("v").alias("i", "order_money"),
    ).select("channel", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("order_money").cast("decimal(28,2)"))


def member_heat_by_channel(members: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """Engagement counts per sign-up channel, over ids present in ``members`` only."""
    per_member_orders = orders_per_member(orders)
    holders = grants.where(F.col("member_id").isNotNull()).select("member_id").distinct().withColumn(
        "has_coupon", F.lit(True)
    )
    joined = (
        members.select(F.col("id").alias("member_id"), F.col("member_channel").alias("channel"), "phone")
        .join(per_member_orders, "member_id", "left")
        .join(holders, "member_id", "left")
    )
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.count_if(F.col("phone") == _NULL).alias("reg"),
        F.count_if(F.col("phone").isNotNull() & (F.col("phone") != _NULL)).alias("complete"),
        F.count_if(F.col("orders") == 1).alias("order_once"),
        F.count_if(F.col("orders") >= 2).alias("order_again"),
        F.count_if(F.col("has_coupon")).alias("coupon"),
    )


# DuckDB SQL: the member overview record.
MEMBER_OVERVIEW_SQL = """
SELECT
  (SELECT list({'sex': sex, 'member_count': n} ORDER BY sex NULLS FIRST)
     FROM (SELECT sex, count(*) AS n FROM members GROUP BY sex)) AS sexes,
  (SELECT list({'channel': member_channel, 'member_count': n} ORDER BY member_channel NULLS FIRST)
     FROM (SELECT member_channel, count(*) AS n FROM members GROUP BY member_channel)) AS channels,
  (SELECT {'subscribed': count(*) FILTER (WHERE mp_open_id IS NOT NULL AND mp_open_id <> 'null'),
           'unsubscribed': count(*) FILTER (WHERE mp_open_id = 'null')} FROM members) AS subs,
  {'reg': (SELECT count(*) FROM members WHERE phone = 'null'),
   'complete': (SELECT count(*) FROM members WHERE phone IS NOT NULL AND phone <> 'null'),
   'order_once': (SELECT count(*) FROM (SELECT member_id FROM member_orders WHERE member_id IS NOT NULL
                  GROUP BY member_id HAVING count(DISTINCT order_id) = 1)),
   'order_again': (SELECT count(*) FROM (SELECT member_id FROM member_orders WHERE member_id IS NOT NULL
                  GROUP BY member_id HAVING count(DISTINCT order_id) >= 2)),
   'coupon': (SELECT count(DISTINCT member_id) FROM coupon_grants)} AS heat
"""

# DuckDB SQL: member counts and shares by sex and by sign-up channel.
DISTRIBUTION_SHARES_SQL = """
WITH c AS (
  SELECT 'sex' AS dimension, sex AS code, count(*) AS member_count FROM members GROUP BY sex
  UNION ALL
  SELECT 'channel', member_channel, count(*) FROM members GROUP BY member_channel)
SELECT dimension, code, member_count,
       100.0 * member_count / (SELECT count(*) FROM members) AS share
FROM c
"""

# DuckDB SQL: the engagement counts per sign-up channel, members table ids only.
MEMBER_HEAT_BY_CHANNEL_SQL = """
WITH oc AS (SELECT member_id, count(DISTINCT order_id) AS n FROM member_orders
            WHERE member_id IS NOT NULL GROUP BY member_id),
     ch AS (SELECT DISTINCT member_id FROM coupon_grants WHERE member_id IS NOT NULL)
SELECT m.member_channel AS channel, count(*) AS member_count,
       count(*) FILTER (WHERE m.phone = 'null') AS reg,
       count(*) FILTER (WHERE m.phone IS NOT NULL AND m.phone <> 'null') AS complete,
       count(*) FILTER (WHERE oc.n = 1) AS order_once,
       count(*) FILTER (WHERE oc.n >= 2) AS order_again,
       count(ch.member_id) AS coupon
FROM members m LEFT JOIN oc ON oc.member_id = m.id LEFT JOIN ch ON ch.member_id = m.id
GROUP BY m.member_channel
"""
