"""Settlement of coupon grants: which grant each use of a coupon spends.

Grants of one member and coupon are numbered by time.  They are spent from the earliest on and grants of one day expire
together, so one number tells where a pair stands: that of the first grant neither spent nor expired.  What happens within a day is
worked out for each pair and day on its own; only a row per day with uses is then gone through in order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens import config
from memberlens.sources.sinks import cut_lineage

PAIR = ("member_id", "coupon_id")

#: The first live grant's number at the start of each day, over a pair's days with uses.  ``short`` is how many grants of earlier
#: days all uses of a day would need.
_FIRST_LIVE = """
aggregate(
  array_sort(days),
  struct(0L AS next, CAST(array() AS array<struct<day:date,first:bigint>>) AS found),
  (s, d) -> struct(
    least(greatest(s.next, d.expired) + d.uses, d.before + d.uses - d.short) AS next,
    concat(s.found, array(struct(d.day AS day, greatest(s.next, d.expired) AS first))) AS found),
  s -> s.found)
"""


def _events(grants: DataFrame, uses: DataFrame, orders: DataFrame) -> DataFrame:
    """Grants and uses in one table, each with the day's grants, uses and shortfall up to it."""
    given = grants.where("member_id IS NOT NULL AND coupon_id IS NOT NULL")
    given = given.select(*PAIR, F.col("create_time").alias("at"), F.lit(None).cast("bigint").alias("order_id"))
    placed = orders.where("member_id IS NOT NULL").select("order_id", "member_id", "create_time").dropDuplicates(["order_id"])
    used = uses.where("coupon_id IS NOT NULL").select("order_id", "coupon_id").distinct().join(placed, "order_id")
    both = given.union(used.select(*PAIR, "create_time", "order_id")).withColumn("day", F.to_date("at"))
    # A null order sorts first, so a use may spend a grant of the same moment.
    so_far = Window.partitionBy(*PAIR, "day").orderBy("at", F.col("order_id").asc_nulls_first())
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = both.withColumn("grants", F.count_if(F.col("order_id").isNull()).over(so_far)).withColumn("uses", F.count("order_id").over(so_far))
    missing = F.col("uses") - F.col("grants")
    counted = counted.withColumn("was_short", F.greatest(F.lit(0), F.max(missing).over(before)))
    return counted.withColumn("short", F.greatest("was_short", missing))


def _days(events: DataFrame, lifetime_days: int) -> DataFrame:
    """Per pair and day: ``before``, the grants of earlier days, and ``first``, the first live grant's number (null without uses)."""
    days = events.groupBy(*PAIR, "day").agg(*[F.max(c).alias(c) for c in ("grants", "uses", "short")])
    in_order = Window.partitionBy(*PAIR).orderBy(F.unix_date("day"))
    earlier, dead = (in_order.rangeBetween(Window.unboundedPreceding, -n) for n in (1, lifetime_days))
    days = days.withColumn("before", F.coalesce(F.sum("grants").over(earlier), F.lit(0)))
    days = cut_lineage(days.withColumn("expired", F.coalesce(F.sum("grants").over(dead), F.lit(0))))
    listed = F.collect_list(F.struct("day", "uses", "short", "before", "expired")).alias("days")
    first = days.where("uses > 0").groupBy(*PAIR).agg(listed).select(*PAIR, F.inline(F.expr(_FIRST_LIVE)))
    return days.select(*PAIR, "day", "before").join(first, [*PAIR, "day"], "left")


def coupon_ledger(
    grants: DataFrame, uses: DataFrame, orders: DataFrame, as_of: str | date = config.SHOP_DAY, lifetime_days: int = config.COUPON_LIFETIME_DAYS
) -> DataFrame:
    """``member_id, coupon_id, granted_at, state, order_id`` of every grant with a member and a coupon, repeats included.

    A grant lives from its time to the end of ``lifetime_days`` days, its own included.  Each use of a coupon on an order, taken by
    time and then by order, spends the member's earliest grant that is alive and unspent, or nothing if there is none.  ``state``
    is ``used``, with the order that spent the grant, or else ``open`` or ``expired`` on the day ``as_of``.
    """
    events = cut_lineage(_events(grants, uses, orders))
    placed = events.join(_days(events, lifetime_days), [*PAIR, "day"])
    given = placed.where("order_id IS NULL").select(*PAIR, "day", F.col("at").alias("granted_at"), (F.col("before") + F.col("grants")).alias("number"))
    # A use that raises the shortfall above what earlier days have left spends nothing.
    left = F.col("before") - F.col("first")
    failed = F.greatest(F.lit(0), F.col("short") - left)
    spends = F.col("order_id").isNotNull() & ((F.col("short") == F.col("was_short")) | (F.col("short") <= left))
    spent = placed.where(spends).select(*PAIR, "order_id", (F.col("first") + F.col("uses") - failed).alias("number"))
    lives = F.date_add("day", lifetime_days) > F.lit(str(as_of)).cast("date")
    state = F.when(F.col("order_id").isNotNull(), "used").when(lives, "open").otherwise("expired")
    return given.join(spent, [*PAIR, "number"], "left").select(*PAIR, "granted_at", state.alias("state"), "order_id")
