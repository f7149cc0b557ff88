"""Standalone jobs: read the source tables from a folder, run an operator, return or store it.

Every job takes ``(spark, source)`` first, where ``source`` is a folder holding one
``<table>.parquet`` per source table (or ``catalog:<database>``), followed by its own
parameters with defaults.  Jobs that store a result write it under ``target`` (default:
a folder named after the job inside the cluster's shared ``spark.checkpoint.dir``),
replacing the previous run, and return the stored table.

Run one from the command line with ``python -m memberlens.plans.cli``.
"""

from __future__ import annotations

import hashlib
import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.frames import as_date
from memberlens.operators import audit as A
from memberlens.operators import catalog as C
from memberlens.operators import dashboard
from memberlens.operators import dates as D
from memberlens.operators import funnel as FN
from memberlens.operators import identities
from memberlens.operators import ledger
from memberlens.operators import members as M
from memberlens.operators import models
from memberlens.operators import profiles as P
from memberlens.operators import recommend
from memberlens.operators import search_index
from memberlens.operators import segments as S
from memberlens.operators import series as T
from memberlens.operators import terms as H
from memberlens.operators import timeline
from memberlens.plans import profile_store as store
from memberlens.sources import sinks
from memberlens.streaming.incremental import overwrite_partitions
from memberlens.sources.tables import PROFILE_SOURCES, load_table, load_tables, read_search_log, table_path

AS_OF = config.SHOP_DAY


def _target(spark: SparkSession, target: str | None, name: str, source: str) -> str:
    """``target``, or a default folder of the job's own for each source."""
    return target or sinks.shared_dir(spark, name, hashlib.sha1(source.encode()).hexdigest()[:12])


def profiles_from(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Member profiles: read from the stored profile table ``profiles`` when given (built
    once by ``build_member_profiles`` and queried often), else built from the seven
    source tables under ``source``."""
    if profiles:
        return store.read_stored(spark, profiles)
    return P.build_profiles(load_tables(spark, source, PROFILE_SOURCES))


# ---------------------------------------------------------------- profiles


def repeat_buyers_following_account(spark: SparkSession, source: str) -> DataFrame:
    """Members who ordered at least twice, leaving out those known not to follow the account."""
    return P.repeat_buyers_following(load_table(spark, "members", source), load_table(spark, "member_orders", source))


def build_member_profiles(spark: SparkSession, source: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build one profile per member and store it keyed by member id, replacing earlier runs."""
    path = _target(spark, target, "profiles", source)
    store.store_profiles(load_tables(spark, source, PROFILE_SOURCES), path, fmt)
    return store.read_stored(spark, path, fmt)


def refresh_member_profiles(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Bring a stored profile table up to date, rewriting only member buckets that changed."""
    tables = load_tables(spark, source, PROFILE_SOURCES)
    return store.refresh_profiles(spark, tables, _target(spark, target, "profiles", source))


def order_features_line_grain(spark: SparkSession, source: str) -> DataFrame:
    """Per-member order count and spend counted once per (order row, order line) pair."""
    return P.order_features(
        load_table(spark, "member_orders", source), load_table(spark, "order_items", source), grain="line"
    )


def members_never_ordered(spark: SparkSession, source: str) -> DataFrame:
    """Registered members with no order at all, for activation campaigns."""
    return P.members_never_ordered(load_table(spark, "members", source), load_table(spark, "member_orders", source))


def churn_risk_members(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Repeat buyers whose time since the last order exceeds twice their mean order gap."""
    return P.churn_risk_members(load_table(spark, "members", source), load_table(spark, "member_orders", source), as_of)


def clean_member_orders(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the order table with one row per order id, replacing the previous run."""
    path = _target(spark, target, "member_orders_clean", source)
    sinks.write_table(P.distinct_orders(load_table(spark, "member_orders", source)), path, sort_by=["order_id"])
    return sinks.read_table(spark, path)


def profile_search_documents(
    spark: SparkSession, source: str, target: str | None = None, profiles: str | None = None
) -> DataFrame:
    """Each profile as a search-index JSON document with camelCase keys, keyed by member id."""
    docs = search_index.search_documents(profiles_from(spark, source, profiles))
    path = _target(spark, target, "profile_documents", source)
    sinks.write_table(docs, path, sort_by=["doc_id"])
    return sinks.read_table(spark, path)


def publish_search_index(
    spark: SparkSession, source: str, as_of=AS_OF, target: str | None = None, whole: bool = False
) -> DataFrame:
    """Documents that are new or changed since the day before ``as_of``, also written as load files.

    The files lie under ``<target>/<as_of>/load``.  With ``whole``, for an empty index, every document is written.
    """
    tables, day = load_tables(spark, source, PROFILE_SOURCES), as_date(as_of)
    before, after = (search_index.search_documents(P.build_profiles(P.tables_at(tables, d))) for d in (day - timedelta(days=1), day))
    path = os.path.join(_target(spark, target, "search_index", source), str(day))
    changed = search_index.changed_documents(before.limit(0) if whole else before, after)
    sinks.write_table(changed, os.path.join(path, "changes"))
    stored = sinks.read_table(spark, os.path.join(path, "changes"))
    search_index.load_lines(stored).write.mode("overwrite").text(os.path.join(path, "load"))
    return stored


# ---------------------------------------------------------------- catalog and segments


def assign_catalog_tags(
    spark: SparkSession, source: str, as_of=AS_OF, profiles: str | None = None
) -> DataFrame:
    """Every member's catalog tags: ``member_id, tag_group, tag``."""
    return C.assign_tags(profiles_from(spark, source, profiles), C.default_catalog(as_of))


def tag_counts(spark: SparkSession, source: str, as_of=AS_OF, profiles: str | None = None) -> DataFrame:
    """Members per catalog tag, zeros included, for the tag cloud."""
    return C.tag_counts(profiles_from(spark, source, profiles), C.default_catalog(as_of))


def tag_counts_by_channel(
    spark: SparkSession, source: str, as_of=AS_OF, profiles: str | None = None
) -> DataFrame:
    """Reach of every catalog tag within each sign-up channel."""
    return C.tag_counts_by_channel(profiles_from(spark, source, profiles), C.default_catalog(as_of))


def tag_cooccurrence(spark: SparkSession, source: str, as_of=AS_OF, profiles: str | None = None) -> DataFrame:
    """Members carrying each pair of catalog tags."""
    return C.tag_cooccurrence(profiles_from(spark, source, profiles), C.default_catalog(as_of))


def tag_changes(spark: SparkSession, source: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Catalog tags that each member gained or lost within the last ``days`` days."""
    tables, earlier = load_tables(spark, source, PROFILE_SOURCES), as_date(as_of) - timedelta(days=days)
    before, after = (P.build_profiles(P.tables_at(tables, day)) for day in (earlier, as_of))
    return C.tag_changes(before, after, C.default_catalog(earlier), C.default_catalog(as_of))


def _requests(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, "audience_requests", source)


def segment_all_members(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Full audience of every valid saved request, with no export limit."""
    return S.segment_all_members(profiles_from(spark, source, profiles), _requests(spark, source))


def audience_request_validation(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Validity, tag count and audience size of every saved request."""
    return S.request_validation(profiles_from(spark, source, profiles), _requests(spark, source))


def approx_audience_sizes(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Audience size of every valid request, for previews on the tag page.

    All requests are counted in one aggregate over one scan of the profiles, which is
    cheap enough to give exact sizes.
    """
    profiles = profiles_from(spark, source, profiles)
    compiled = S.compiled_requests(S.validate_requests(_requests(spark, source)))
    return S.audience_sizes(profiles, compiled)


def audience_overlap(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Shared members of every pair of valid saved requests."""
    return S.audience_overlap(profiles_from(spark, source, profiles), _requests(spark, source))


def segment_breakdown(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Sex and sign-up channel mix of each saved audience."""
    return S.segment_breakdown(profiles_from(spark, source, profiles), _requests(spark, source))


def _write_request_files(requests: DataFrame, lines: DataFrame, files: str) -> None:
    """One download file per valid request, an empty one if it has no ``lines``."""
    sinks.write_audience_files(lines, files)
    valid = S.validate_requests(requests).where("valid").select("request_id").distinct()
    nobody = valid.join(lines.select("request_id"), "request_id", "left_anti").collect()
    sinks.write_empty_files(requests.sparkSession, [f"{files}/request_id={r.request_id}/part-empty.txt" for r in nobody])


def contact_plan(spark: SparkSession, source: str, target: str | None = None, profiles: str | None = None) -> DataFrame:
    """One campaign over all saved audiences, with at most one message for each person.

    Stores the plan under ``<target>/plan`` and one download file per valid request under ``<target>/files``.
    """
    requests, base = _requests(spark, source), _target(spark, target, "contact_plan", source)
    compiled = S.compiled_requests(S.validate_requests(requests))
    matches = S.match_requests(profiles_from(spark, source, profiles), compiled, extra=["phone"])
    sinks.write_table(identities.contact_plan(matches, resolve_member_identities(spark, source)), os.path.join(base, "plan"))
    plan = sinks.read_table(spark, os.path.join(base, "plan"))
    line = F.concat(F.lit("["), F.col("member_id").cast("string"), F.lit(","), "phone", F.lit("]"))
    _write_request_files(requests, plan.select("request_id", F.col("person_id").alias("rank"), line.alias("line")), os.path.join(base, "files"))
    return plan


def export_audience(
    spark: SparkSession, source: str, target: str | None = None, profiles: str | None = None
) -> DataFrame:
    """Export the best 1,000 members of every valid request as download files.

    Stores the ranked rows under ``<target>/ranked``, one CRLF text file per request under
    ``<target>/files/request_id=<id>/`` (an empty one if nobody matches) and the rejected requests with their reason under
    ``<target>/rejected``; returns the ranked rows.
    """
    base = _target(spark, target, "audience_export", source)
    requests = _requests(spark, source)
    ranked = S.export_audience(profiles_from(spark, source, profiles), requests)
    sinks.write_table(ranked, os.path.join(base, "ranked"))
    stored = sinks.read_table(spark, os.path.join(base, "ranked"))
    _write_request_files(requests, stored, os.path.join(base, "files"))
    sinks.write_table(S.rejected_requests(requests), os.path.join(base, "rejected"))
    return stored


def repeat_purchase_propensity(
    spark: SparkSession, source: str, as_of=AS_OF, horizon_days: int = 30
) -> DataFrame:
    """Every member's chance of ordering within 30 days, from a model trained on history."""
    return models.repeat_purchase_propensity(load_tables(spark, source, PROFILE_SOURCES), as_of, horizon_days)


def recommend_goods(spark: SparkSession, source: str) -> DataFrame:
    """The five goods that each buyer has not bought yet and is most likely to want."""
    return recommend.recommend_goods(*load_tables(spark, source, ("members", "member_orders", "order_items")).values())


def rfm_segments(spark: SparkSession, source: str, as_of=AS_OF, profiles: str | None = None) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every member who ordered."""
    return models.rfm_segments(profiles_from(spark, source, profiles), as_of)


def member_clusters(
    spark: SparkSession, source: str, as_of=AS_OF, k: int = 6, profiles: str | None = None
) -> DataFrame:
    """Behavioural member segments from k-means on standardized profile features."""
    return models.member_clusters(profiles_from(spark, source, profiles), as_of, k)


def resolve_member_identities(spark: SparkSession, source: str) -> DataFrame:
    """The person behind every member account, found through shared phones and open ids."""
    return identities.resolve_identities(load_table(spark, "members", source))


# ---------------------------------------------------------------- what follows in time


def app_visits(spark: SparkSession, source: str, gap_minutes: int = timeline.VISIT_GAP_MINUTES) -> DataFrame:
    """App events split into visits, and whether each led to a click, a filled cart or an order."""
    return timeline.app_visits(load_table(spark, "behavior", source), load_table(spark, "member_orders", source), gap_minutes)


def search_conversion(spark: SparkSession, source: str) -> DataFrame:
    """How often members order within a day of searching for each term."""
    return timeline.search_conversion(H.parse_search_log(_log(spark, source)), load_table(spark, "member_orders", source))


def coupon_redemption_rate(spark: SparkSession, source: str) -> DataFrame:
    """Share of each coupon's grants that were used within the coupon's life."""
    names = ("coupon_grants", "coupon_uses", "member_orders", "coupons")
    return timeline.coupon_redemption(*load_tables(spark, source, names).values())


def coupon_ledger(spark: SparkSession, source: str, as_of: str = AS_OF) -> DataFrame:
    """Every coupon grant as used (and by which order), open or expired on the day ``as_of``."""
    return ledger.coupon_ledger(*load_tables(spark, source, ("coupon_grants", "coupon_uses", "member_orders")).values(), as_of)


# ---------------------------------------------------------------- member reports


def member_overview_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Member mix, following and engagement counts as one nested record, stored as JSON."""
    report = M.member_overview(
        load_table(spark, "members", source),
        load_table(spark, "member_orders", source),
        load_table(spark, "coupon_grants", source),
    )
    path = _target(spark, target, "member_overview", source)
    sinks.write_json_records(report.coalesce(1), path)
    return report


def dashboard_feed(spark: SparkSession, source: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """The figures behind every chart of the dashboard, stored by ``as_of``; a rerun replaces that day only."""
    tables = load_tables(spark, source, (*PROFILE_SOURCES, "behavior"))
    members, orders, grants = tables["members"], tables["member_orders"], tables["coupon_grants"]
    figures = dashboard.dashboard_figures(
        growth=T.growth_series(members, orders, as_of),
        shares=M.distribution_shares(members),
        overview=M.member_overview(members, orders, grants),
        weeks=T.week_over_week(members, orders, as_of),
        expiry=T.expiry_buckets(grants, as_of),
        funnel=FN.conversion_funnel(tables["behavior"], orders, grants),
        tags=C.tag_counts(P.build_profiles(tables), C.default_catalog(as_of)),
    )
    path, day = _target(spark, target, "dashboard", source), as_date(as_of)
    overwrite_partitions(figures.coalesce(1).withColumn("as_of", F.lit(day)), path, ["as_of"])
    return sinks.read_table(spark, path).where(F.col("as_of") == F.lit(day)).drop("as_of")


def distribution_shares(spark: SparkSession, source: str) -> DataFrame:
    """Member counts and percentage shares by sex and by sign-up channel."""
    return M.distribution_shares(load_table(spark, "members", source))


def approx_spend_quantiles(spark: SparkSession, source: str, profiles: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of member spend per sign-up channel."""
    return M.approx_spend_quantiles(profiles_from(spark, source, profiles))


def member_heat_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """The five engagement counts per sign-up channel."""
    return M.member_heat_by_channel(
        load_table(spark, "members", source),
        load_table(spark, "member_orders", source),
        load_table(spark, "coupon_grants", source),
    )


# ---------------------------------------------------------------- daily series


def week_on_week_counts(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Daily registrations and orders over the fourteen days before ``as_of``."""
    return T.week_on_week_counts(
        load_table(spark, "members", source), load_table(spark, "member_orders", source), as_of
    )


def week_over_week(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Each of the last seven days beside the same weekday a week earlier."""
    return T.week_over_week(load_table(spark, "members", source), load_table(spark, "member_orders", source), as_of)


def coupon_expiry_reminders(
    spark: SparkSession, source: str, as_of=AS_OF, target: str | None = None
) -> DataFrame:
    """Recent grants per issue day, free coupons and others apart; stored as JSON per kind."""
    reminders = T.coupon_expiry_reminders(load_table(spark, "coupon_grants", source), as_of)
    path = _target(spark, target, "coupon_reminders", source)
    reminders.write.mode("overwrite").partitionBy("kind").json(path)
    return reminders


def expiry_buckets(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Recent grants by days left before expiry, for the reminder pie charts."""
    return T.expiry_buckets(load_table(spark, "coupon_grants", source), as_of)


def expiring_coupon_audience(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Members to remind about coupons expiring within seven days."""
    return T.expiring_coupon_audience(
        load_table(spark, "members", source), load_table(spark, "coupon_grants", source), as_of
    )


def growth_line_chart(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """New members, members, orders and GMV to date, from eight days before ``as_of``."""
    return T.growth_series(load_table(spark, "members", source), load_table(spark, "member_orders", source), as_of)


def growth_series_inner_join(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """The growth series as the legacy chart computed it (days with both a sign-up and an order)."""
    return T.growth_series(
        load_table(spark, "members", source), load_table(spark, "member_orders", source), as_of, how="inner"
    )


def order_growth(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Orders to date and each day's GMV, from eight days before ``as_of``."""
    return T.order_growth(load_table(spark, "member_orders", source), as_of)


def daily_gmv_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Daily orders, GMV and paid amount by the ordering member's sign-up channel."""
    return T.daily_gmv_by_channel(load_table(spark, "members", source), load_table(spark, "member_orders", source))


def registration_cohort_orders(spark: SparkSession, source: str) -> DataFrame:
    """Weekly sign-up cohorts and their ordering members per week since registration."""
    members, orders = load_table(spark, "members", source), load_table(spark, "member_orders", source)
    return T.registration_cohort_orders(members, orders)


def delivery_time_report(spark: SparkSession, source: str) -> DataFrame:
    """Daily delivery counts, average minutes, slow deliveries and clock errors."""
    return T.delivery_time_report(load_table(spark, "deliveries", source))


# ---------------------------------------------------------------- funnel


def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """The six-stage member funnel."""
    return FN.conversion_funnel(
        load_table(spark, "behavior", source),
        load_table(spark, "member_orders", source),
        load_table(spark, "coupon_grants", source),
    )


def funnel_rates(spark: SparkSession, source: str) -> DataFrame:
    """Funnel stages as percentages of the first stage."""
    return FN.funnel_rates(conversion_funnel(spark, source))


def funnel_member_flags(spark: SparkSession, source: str) -> DataFrame:
    """Per-member membership of the order funnel stages."""
    orders, grants = load_table(spark, "member_orders", source), load_table(spark, "coupon_grants", source)
    return FN.funnel_member_flags(orders, grants)


def funnel_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """The six-stage funnel per sign-up channel."""
    return FN.funnel_by_channel(
        load_table(spark, "members", source),
        load_table(spark, "behavior", source),
        load_table(spark, "member_orders", source),
        load_table(spark, "coupon_grants", source),
    )


def approx_daily_active_members(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct active members per day of app events."""
    return FN.approx_daily_active_members(load_table(spark, "behavior", source))


def daily_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Daily members at the first four funnel stages."""
    return FN.daily_funnel(load_table(spark, "behavior", source), load_table(spark, "member_orders", source))


# ---------------------------------------------------------------- search terms


def _log(spark: SparkSession, source: str) -> DataFrame:
    """The search log under ``source``: ``search_log.parquet`` there, else text files."""
    path = table_path(source, "search_log")
    return read_search_log(spark, path if sinks.path_exists(spark, path) else source)


def hot_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """The ten most searched terms of the raw search log."""
    return H.hot_terms(_log(spark, source), 10)


def search_term_counts(spark: SparkSession, source: str) -> DataFrame:
    """Searches per term in the raw search log."""
    return H.term_counts(_log(spark, source))


def hot_terms_by_day(spark: SparkSession, source: str) -> DataFrame:
    """The ten most searched terms of each day."""
    return H.hot_terms_by_day(_log(spark, source), 10)


def approx_hot_terms(spark: SparkSession, source: str) -> DataFrame:
    """The ten most searched terms, estimated in one pass with bounded memory per task."""
    return H.approx_hot_terms(_log(spark, source), 10)


def parse_search_log(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Typed search-log rows; lines too short to carry a term go to ``<target>/quarantine``."""
    log = _log(spark, source)
    sinks.write_table(H.short_lines(log), os.path.join(_target(spark, target, "search_log", source), "quarantine"))
    return H.parse_search_log(log)


# ---------------------------------------------------------------- dates


def normalize_dates(spark: SparkSession, source: str) -> DataFrame:
    """Style, validity, value and standard text of every raw date string."""
    return D.normalize_dates(load_table(spark, "raw_dates", source), "raw")


def raw_date_style_counts(spark: SparkSession, source: str) -> DataFrame:
    """Raw date strings per style, and how many of them are valid."""
    return D.date_style_counts(normalize_dates(spark, source))


def calendar_features(spark: SparkSession, source: str, since=AS_OF) -> DataFrame:
    """Calendar parts and weekday names of every member's registration time."""
    return D.calendar_features(load_table(spark, "members", source), "create_time", since=since)


def shift_dates(spark: SparkSession, source: str, unit: str = "months", amount: int = 1) -> DataFrame:
    """Every member's registration time moved by ``amount`` ``unit``s."""
    return D.shift_dates(load_table(spark, "members", source).select("id", "create_time"), "create_time", unit, amount)


# ---------------------------------------------------------------- audit


def source_row_audit(spark: SparkSession, source: str) -> DataFrame:
    """Row counts, exact repeats, missing references and orphans of the profile sources."""
    return A.source_row_audit(load_tables(spark, source, PROFILE_SOURCES))
