"""Relations between results that must hold on any input, and properties of the plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from memberlens.functions.tags import Tag
from memberlens.operators import catalog, funnel, profiles, segments, series
from memberlens.plans import jobs
from memberlens.sources.tables import PROFILE_SOURCES, load_table, load_tables
from tests.compare import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def ids(df):
    return {r.member_id for r in df.collect()}


def test_funnel_sets_nest(spark, folder):
    orders, grants = load_table(spark, "member_orders", folder), load_table(spark, "coupon_grants", folder)
    f1, f2, f4 = ids(funnel.buyers(orders)), ids(funnel.repeat_buyers(orders)), ids(funnel.repeat_topup_members(orders, grants))
    assert f4 <= f2 <= f1


def test_match_and_not_match_split_members(spark, folder):
    prof = jobs.profiles_from(spark, folder)
    everyone = ids(prof)
    for name, value in [("sex", "1"), ("subOpenId", "null"), ("favGoods", "3"), ("feedBack", "2")]:
        yes = ids(segments.segment(prof, [Tag.parse(name, value, "match")]))
        no = ids(segments.segment(prof, [Tag.parse(name, value, "notMatch")]))
        assert yes | no == everyone and not yes & no


def test_last_gmv_is_total(spark, folder):
    orders = load_table(spark, "member_orders", folder)
    chart = series.growth_series(load_table(spark, "members", folder), orders, "2019-11-30")
    last = chart.orderBy(F.desc("day")).first()
    total = profiles.distinct_orders(orders.where(F.col("create_time").isNotNull())).agg(
        F.coalesce(F.sum("origin_price"), F.lit(0))
    ).first()[0]
    assert last.gmv == total


def test_tag_counts_agree_with_segments(spark, folder):
    prof = jobs.profiles_from(spark, folder).cache()
    cat = catalog.default_catalog("2019-11-30")
    counts = {r.tag: r.member_count for r in catalog.tag_counts(prof, cat).collect()}
    for c in cat[::7]:
        assert counts[c.text] == prof.where(c.tag.holds()).count()


def test_one_profile_per_member_and_spend_adds_up(spark, folder):
    prof = jobs.profiles_from(spark, folder)
    members = load_table(spark, "members", folder)
    assert prof.count() == members.count() == prof.select("member_id").distinct().count()
    known = profiles.distinct_orders(load_table(spark, "member_orders", folder)).join(
        members.select(F.col("id").alias("member_id")), "member_id", "left_semi"
    )
    assert prof.agg(F.sum("order_money")).first()[0] == known.agg(F.sum("pay_price")).first()[0]


def test_repartitioned_input_changes_nothing(spark, folder):
    tables = load_tables(spark, folder, PROFILE_SOURCES)
    shuffled = {n: df.repartition(5, F.rand(3)) for n, df in tables.items()}
    assert spark_rows(profiles.build_profiles(tables)) == spark_rows(profiles.build_profiles(shuffled))


def test_plans_stay_in_the_jvm_and_push_filters(spark, small_dir, scratch):
    plan = jobs.tag_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    stored = os.path.join(scratch, "profiles")
    jobs.build_member_profiles(spark, small_dir, target=stored)
    seg = segments.segment(
        jobs.profiles_from(spark, small_dir, stored),
        [Tag.parse("sex", "1", "match"), Tag.parse("subOpenId", "null", "notMatch")],
    )
    scan = seg._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "sex" in scan.split("PushedFilters")[1][:300]


@pytest.mark.parametrize(
    "job",
    [
        jobs.week_over_week,
        jobs.growth_line_chart,
        jobs.registration_cohort_orders,
        jobs.normalize_dates,
        jobs.parse_search_log,
        jobs.calendar_features,
        jobs.shift_dates,
        jobs.daily_funnel,
    ],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir, scratch, job):
    kwargs = {"target": scratch} if "target" in job.__code__.co_varnames else {}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        zoned = job(spark, small_dir, **kwargs)
        zoned_rows, zoned_schema = spark_rows(zoned), zoned.schema
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        plain = job(spark, small_dir, **kwargs)
        assert spark_rows(plain) == zoned_rows and plain.schema == zoned_schema
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_start_is_wall_clock(spark, small_dir):
    hourly = funnel.hourly_activity(load_table(spark, "behavior", small_dir))
    assert hourly.schema["hour_start"].dataType.simpleString() == "timestamp_ntz"


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    from memberlens.operators import terms

    log = spark.read.parquet(os.path.join(small_dir, "search_log.parquet"))
    plan = terms.hot_terms_by_day(log)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_times_inside_a_clock_change_keep_their_wall_clock(spark):
    from memberlens.operators import dates, profiles, series

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, "2019-03-10 02:30:00", "2019-03-10 03:30:00")]
        trips = spark.createDataFrame(rows, "member_id long, p string, a string").selectExpr(
            "member_id", "cast(p as timestamp_ntz) pick_time", "cast(a as timestamp_ntz) arrive_time"
        )
        assert profiles.delivery_duration(trips).first().over_time == 3600
        assert series.delivery_time_report(trips).first().avg_minutes == 60
        raw = spark.createDataFrame([(1, "2019-03-10 02:30:00")], "id long, raw string")
        assert dates.normalize_dates(raw, "raw").first().text == "2019-03-10 02:30:00"
        assert dates.calendar_features(trips, "pick_time", key="member_id").first().time_text == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
