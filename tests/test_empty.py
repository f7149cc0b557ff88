"""Jobs on empty tables return their fixed shapes with zeros instead of failing."""

from __future__ import annotations

import os

import pytest

from memberlens.plans import jobs
from memberlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_fixed_shapes(spark, empty_dir):
    assert jobs.profiles_from(spark, empty_dir).count() == 0
    counts = jobs.tag_counts(spark, empty_dir).collect()
    assert len(counts) == 77 and all(r.member_count == 0 for r in counts)
    wow = jobs.week_over_week(spark, empty_dir).collect()
    assert len(wow) == 14 and all(r.this_week == 0 and r.last_week == 0 for r in wow)
    buckets = jobs.expiry_buckets(spark, empty_dir).collect()
    assert len(buckets) == 11 and all(r.grant_count == 0 for r in buckets)
    funnel = jobs.funnel_rates(spark, empty_dir).collect()
    assert [r.members for r in sorted(funnel)] == [0] * 6 and all(r.pct_of_top is None for r in funnel)
    overview = jobs.member_overview_report(spark, empty_dir, target=os.path.join(empty_dir, "out")).first()
    assert overview.sexes == [] and overview.channels == []
    assert tuple(overview.heat) == (0, 0, 0, 0, 0) and tuple(overview.subs) == (0, 0)
    pairs = jobs.tag_cooccurrence(spark, empty_dir).collect()
    assert len(pairs) == 2926 and all(r.both == 0 for r in pairs)


@pytest.mark.parametrize(
    "job",
    [
        jobs.growth_line_chart,
        jobs.order_growth,
        jobs.week_on_week_counts,
        jobs.coupon_expiry_reminders,
        jobs.hot_search_terms,
        jobs.hot_terms_by_day,
        jobs.normalize_dates,
        jobs.segment_all_members,
        jobs.audience_overlap,
        jobs.daily_funnel,
        jobs.source_row_audit,
        jobs.registration_cohort_orders,
        jobs.churn_risk_members,
        jobs.rfm_segments,
        jobs.member_clusters,
        jobs.repeat_purchase_propensity,
        jobs.resolve_member_identities,
        jobs.app_visits,
        jobs.search_conversion,
        jobs.coupon_redemption_rate,
        jobs.coupon_ledger,
        jobs.recommend_goods,
        jobs.tag_changes,
        jobs.contact_plan,
        jobs.publish_search_index,
    ],
    ids=lambda f: f.__name__,
)
def test_runs_on_empty_tables(spark, empty_dir, job):
    kwargs = {"target": os.path.join(empty_dir, "out_" + job.__name__)} if "target" in job.__code__.co_varnames else {}
    rows = job(spark, empty_dir, **kwargs).collect()
    if job is jobs.source_row_audit:
        assert len(rows) == 7 and all(r.row_count == 0 for r in rows)
    else:
        assert rows == []


@pytest.mark.parametrize(
    "job",
    ["stream_daily_orders", "stream_behavior_dedupe", "stream_hourly_activity", "stream_order_features", "stream_member_profiles"],
)
def test_streams_without_any_row(spark, empty_dir, scratch, job):
    from memberlens.streaming import jobs as streams

    found = getattr(streams, job)(spark, empty_dir, target=scratch)
    assert found.count() == 0 and "void" not in found.schema.simpleString()


def test_profiles_stream_before_the_first_order(spark, empty_dir, small_dir, scratch):
    from memberlens.sources.tables import load_table
    from memberlens.streaming import jobs as streams

    source = os.path.join(scratch, "source")
    for name, schema in SCHEMAS.items():
        rows = load_table(spark, name, small_dir) if name in ("members", "feedback") else spark.createDataFrame([], schema)
        rows.write.parquet(os.path.join(source, f"{name}.parquet"))
    found = streams.stream_member_profiles(spark, source, target=os.path.join(scratch, "out"))
    assert found.count() == jobs.profiles_from(spark, source).count() > 0
