"""The figures behind the charts of the dashboard, gathered from the reports into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.operators.profiles import MONEY_SUM


def _label(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("null"))


def _figures(report: DataFrame, chart: Column, label: Column, series: dict[str, Column]) -> DataFrame:
    """One row per row of ``report`` and named series."""
    values = [F.struct(F.lit(name).alias("series"), value.cast(MONEY_SUM).alias("value")) for name, value in series.items()]
    rows = report.select(chart.alias("chart"), _label(label).alias("label"), F.explode(F.array(*values)).alias("s"))
    return rows.select("chart", "s.series", "label", "s.value")


def dashboard_figures(
    growth: DataFrame, shares: DataFrame, overview: DataFrame, weeks: DataFrame, expiry: DataFrame, funnel: DataFrame, tags: DataFrame
) -> DataFrame:
    """``chart, series, label, value`` for every point of every chart; labels are text, a missing code is ``null``.

    The arguments are the reports that the charts show: growth series, distribution shares, member overview, week over
    week, expiry buckets, conversion funnel and tag counts.
    """

    def count(column: str) -> dict[str, Column]:
        return {"count": F.col(column)}

    parts = [
        _figures(growth, F.lit("growth"), F.col("day"), {c: F.col(c) for c in ("reg_count", "member_count", "order_count", "gmv")}),
        _figures(shares, F.col("dimension"), F.col("code"), count("member_count")),
        _figures(weeks, F.col("metric"), F.col("days_ago"), {c: F.col(c) for c in ("this_week", "last_week")}),
        _figures(expiry, F.when(F.col("kind") == "free", "free_coupon").otherwise("coupon"), F.col("days_left"), count("grant_count")),
        _figures(funnel, F.lit("funnel"), F.col("stage"), count("members")),
        _figures(tags, F.lit("tags"), F.col("tag"), count("member_count")),
    ]
    for chart, column in (("subscription", "subs"), ("heat", "heat")):
        points = [F.struct(F.lit(f).alias("label"), F.col(f"{column}.{f}").alias("n")) for f in overview.schema[column].dataType.names]
        parts.append(_figures(overview.select(F.explode(F.array(*points)).alias("p")), F.lit(chart), F.col("p.label"), count("p.n")))
    return reduce(DataFrame.unionByName, parts)
