"""Every job with a SQL statement of its result returns exactly the rows DuckDB gives."""

from __future__ import annotations

import pytest

from memberlens.operators import audit, catalog, dates, funnel, members, profiles, series, terms, timeline
from memberlens.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.repeat_buyers_following_account, profiles.REPEAT_BUYERS_FOLLOWING_SQL),
    (jobs.build_member_profiles, profiles.PROFILES_SQL),
    (jobs.order_features_line_grain, profiles.ORDER_FEATURES_LINE_GRAIN_SQL),
    (jobs.members_never_ordered, profiles.MEMBERS_NEVER_ORDERED_SQL),
    (jobs.churn_risk_members, profiles.CHURN_RISK_SQL),
    (jobs.clean_member_orders, profiles.DISTINCT_ORDERS_SQL),
    (jobs.assign_catalog_tags, catalog.ASSIGN_TAGS_SQL),
    (jobs.tag_counts, catalog.TAG_COUNTS_SQL),
    (jobs.tag_counts_by_channel, catalog.TAG_COUNTS_BY_CHANNEL_SQL),
    (jobs.tag_cooccurrence, catalog.TAG_COOCCURRENCE_SQL),
    (jobs.member_overview_report, members.MEMBER_OVERVIEW_SQL),
    (jobs.distribution_shares, members.DISTRIBUTION_SHARES_SQL),
    (jobs.member_heat_by_channel, members.MEMBER_HEAT_BY_CHANNEL_SQL),
    (jobs.week_on_week_counts, series.WEEK_ON_WEEK_COUNTS_SQL),
    (jobs.week_over_week, series.WEEK_OVER_WEEK_SQL),
    (jobs.coupon_expiry_reminders, series.COUPON_EXPIRY_REMINDERS_SQL),
    (jobs.expiry_buckets, series.EXPIRY_BUCKETS_SQL),
    (jobs.expiring_coupon_audience, series.EXPIRING_COUPON_AUDIENCE_SQL),
    (jobs.growth_line_chart, series.GROWTH_SERIES_SQL),
    (jobs.growth_series_inner_join, series.GROWTH_SERIES_INNER_SQL),
    (jobs.order_growth, series.ORDER_GROWTH_SQL),
    (jobs.daily_gmv_by_channel, series.DAILY_GMV_BY_CHANNEL_SQL),
    (jobs.registration_cohort_orders, series.REGISTRATION_COHORT_ORDERS_SQL),
    (jobs.delivery_time_report, series.DELIVERY_TIME_REPORT_SQL),
    (jobs.conversion_funnel, funnel.CONVERSION_FUNNEL_SQL),
    (jobs.funnel_rates, funnel.FUNNEL_RATES_SQL),
    (jobs.funnel_member_flags, funnel.FUNNEL_MEMBER_FLAGS_SQL),
    (jobs.funnel_by_channel, funnel.FUNNEL_BY_CHANNEL_SQL),
    (jobs.daily_funnel, funnel.DAILY_FUNNEL_SQL),
    (jobs.search_term_counts, terms.TERM_COUNTS_SQL),
    (jobs.hot_search_terms, terms.HOT_TERMS_SQL),
    (jobs.parse_search_log, terms.PARSE_SEARCH_LOG_SQL),
    (jobs.hot_terms_by_day, terms.HOT_TERMS_BY_DAY_SQL),
    (jobs.normalize_dates, dates.NORMALIZE_DATES_SQL),
    (jobs.raw_date_style_counts, dates.DATE_STYLE_COUNTS_SQL),
    (jobs.calendar_features, dates.CALENDAR_FEATURES_SQL),
    (jobs.shift_dates, dates.SHIFT_ONE_MONTH_SQL),
    (jobs.app_visits, timeline.APP_VISITS_SQL),
    (jobs.search_conversion, timeline.SEARCH_CONVERSION_SQL),
    (jobs.coupon_redemption_rate, timeline.COUPON_REDEMPTION_SQL),
    (jobs.source_row_audit, audit.SOURCE_ROW_AUDIT_SQL),
]


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, scratch):
    folder = request.getfixturevalue(dataset)
    kwargs = {"target": scratch} if "target" in job.__code__.co_varnames else {}
    assert_same(job(spark, folder, **kwargs), duck(folder), sql)
