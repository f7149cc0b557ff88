"""Stream jobs end equal to their batch counterparts, in any batch split and across restarts."""

from __future__ import annotations

import datetime
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from memberlens.plans import jobs
from memberlens.sources.tables import PROFILE_SOURCES, SCHEMAS, load_table
from memberlens.streaming import incremental
from memberlens.streaming import jobs as streams
from tests.compare import spark_rows

SPLIT_TABLES = (*PROFILE_SOURCES, "behavior", "search_log")


@pytest.fixture(scope="module")
def split_source(spark, odd_dir, tmp_path_factory):
    """The odd table set re-stored as folders of 4 files each, plus a copy of each folder's
    rows held back to arrive after a restart."""
    root = str(tmp_path_factory.mktemp("split"))
    first, later = os.path.join(root, "first"), os.path.join(root, "later")
    for name in SPLIT_TABLES:
        df = load_table(spark, name, odd_dir) if name != "search_log" else spark.read.parquet(
            os.path.join(odd_dir, "search_log.parquet")
        )
        parts = df.randomSplit([0.35, 0.35, 0.3], seed=7)
        parts[0].unionByName(parts[1]).repartition(4).write.parquet(os.path.join(first, f"{name}.parquet"))
        parts[2].repartition(2).write.parquet(os.path.join(later, f"{name}.parquet"))
    return root


def _grow(root: str) -> None:
    """Copy the held-back files into the watched folders (new files arriving)."""
    for name in SPLIT_TABLES:
        src = os.path.join(root, "later", f"{name}.parquet")
        dst = os.path.join(root, "first", f"{name}.parquet")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(src, f), os.path.join(dst, "late-" + f))


CASES = [
    (streams.stream_daily_orders, lambda s, d: jobs.T.daily_order_totals(load_table(s, "member_orders", d))),
    (streams.stream_order_features, lambda s, d: jobs.P.order_stats(load_table(s, "member_orders", d))),
    (streams.stream_behavior_dedupe, lambda s, d: load_table(s, "behavior", d).dropDuplicates(["event_id"])),
    (streams.stream_hourly_activity, lambda s, d: jobs.FN.hourly_activity(load_table(s, "behavior", d))),
    (streams.stream_hot_terms, jobs.hot_search_terms),
    (streams.stream_coupon_reminders, jobs.coupon_expiry_reminders),
    (streams.stream_conversion_funnel, jobs.conversion_funnel),
    (streams.stream_member_profiles, jobs.profiles_from),
]


@pytest.mark.parametrize("stream_job,batch_job", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_small(spark, small_dir, scratch, stream_job, batch_job):
    kwargs = {"target": scratch} if "target" in batch_job.__code__.co_varnames else {}
    got = stream_job(spark, small_dir, target=os.path.join(scratch, "stream"))
    assert spark_rows(got) == spark_rows(batch_job(spark, small_dir, **kwargs))


def test_streams_resume_after_restart(spark, split_source, scratch):
    """Run every stream job one file per batch, add files, run again: results equal batch."""
    source = os.path.join(split_source, "first")
    targets = {s.__name__: os.path.join(scratch, s.__name__) for s, _ in CASES}
    for stream_job, _ in CASES:
        stream_job(spark, source, target=targets[stream_job.__name__], files_per_batch=1)
    _grow(split_source)
    for stream_job, batch_job in CASES:
        got = stream_job(spark, source, target=targets[stream_job.__name__], files_per_batch=1)
        kwargs = {"target": os.path.join(scratch, "b")} if "target" in batch_job.__code__.co_varnames else {}
        assert spark_rows(got) == spark_rows(batch_job(spark, source, **kwargs)), stream_job.__name__
        again = stream_job(spark, source, target=targets[stream_job.__name__], files_per_batch=1)
        assert spark_rows(again) == spark_rows(got)


def test_large_batches_land_and_count_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_TASK", 100, raising=False)
    source, target = os.path.join(scratch, "src"), os.path.join(scratch, "hourly")
    events = spark.range(1000, numPartitions=1).selectExpr(
        "id + 1 as event_id", "if(id % 10 = 0, null, id % 7) as member_id", "if(id % 7 < 3, ' Add_Cart', 'click') as action",
        "timestamp_ntz'2024-05-01 08:00:00' + make_dt_interval(0, id % 2) as ts",
    )
    events.unionByName(events.limit(50)).coalesce(1).write.parquet(os.path.join(source, "behavior.parquet"))
    got = streams.stream_hourly_activity(spark, source, target=target)
    assert sorted((r.hour_start.hour, *r[1:]) for r in got.collect()) == [(8, 500, 7, 3), (9, 500, 7, 3)]
    landed = spark.read.parquet(os.path.join(target, "landed", "behavior"))
    assert landed.count() == 1050
    assert max(r["count"] for r in landed.groupBy("_metadata.file_path").count().collect()) <= 300


def test_stream_keeps_running_with_an_interval(spark, small_dir, scratch):
    """With an interval the job catches up, keeps running, and picks up new files."""
    source = os.path.join(scratch, "src")
    orders = load_table(spark, "member_orders", small_dir)
    first, later = orders.randomSplit([0.6, 0.4], seed=3)
    first.repartition(2).write.parquet(os.path.join(source, "member_orders.parquet"))
    target = os.path.join(scratch, "daily")
    got = streams.stream_daily_orders(spark, source, target=target, interval="1 second")
    running = [q for q in spark.streams.active if q.isActive]
    try:
        assert len(running) == 1
        assert spark_rows(got) == spark_rows(jobs.T.daily_order_totals(first))
        later.repartition(1).write.mode("append").parquet(os.path.join(source, "member_orders.parquet"))
        running[0].processAllAvailable()
        assert spark_rows(spark.read.parquet(os.path.join(target, "daily")).select(
            "day", "order_count", "gmv", "paid"
        )) == spark_rows(jobs.T.daily_order_totals(orders))
    finally:
        for q in running:
            q.stop()


def _append(spark, source: str, name: str, rows: list[tuple]) -> None:
    """A new file of table ``name``; given values fill the first columns, the others are null."""
    schema = SCHEMAS[name]
    full = [r + (None,) * (len(schema) - len(r)) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))


def test_profile_stream_reads_landed_rows_once(spark, scratch, monkeypatch):
    """A table's landed rows are read once per batch at most, also by batches that touch few members."""
    reads = []
    for reader in ("landed", "landed_for"):
        def counted(*args, read=getattr(incremental, reader)):
            if args[-1]:  # else no key is asked for
                reads.append(args[2])
            return read(*args)

        monkeypatch.setattr(incremental, reader, counted)
    source, target = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    day = datetime.datetime(2024, 5, 1, 8)
    orders = [(i, i % 700 or None, 2, None, Decimal(i), day) for i in range(1, 900)]
    _append(spark, source, "members", [(i, f"phone {i}") for i in range(1, 600)])
    _append(spark, source, "member_orders", orders + orders[:50])  # some rows arrive twice
    _append(spark, source, "order_items", [(i, i % 5 or None) for i in range(1, 900, 2)])
    _append(spark, source, "coupon_grants", [(i, 7 if i == 9 else 2, 1, day) for i in range(1, 300)] + [(None, 7, 1, day)])
    _append(spark, source, "coupons", [(2, "two", Decimal(4))])
    _append(spark, source, "deliveries", [(5, day, day + datetime.timedelta(minutes=9)), (None, day, day), (6, None, day)])
    _append(spark, source, "feedback", [(1, 5, 3), (2, None, 4)])
    got = streams.stream_member_profiles(spark, source, target=target)
    assert spark_rows(got) == spark_rows(jobs.profiles_from(spark, source))
    assert sorted(reads) == sorted(PROFILE_SOURCES)

    _append(spark, source, "order_items", [(4, 77), (4, 77), (5000, 1)])  # lines of one known and one unknown order
    _append(spark, source, "coupons", [(7, "seven", Decimal(10))])
    _append(spark, source, "feedback", [(3, None, 1)])
    _append(spark, source, "coupon_grants", [(9, 7, 1, day)])
    with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):  # stopped after the rows have landed
        broken.setattr(streams.P, "build_profiles", None)
        streams.stream_member_profiles(spark, source, target=target)
    got = streams.stream_member_profiles(spark, source, target=target)
    assert spark_rows(got) == spark_rows(jobs.profiles_from(spark, source))
    changed = {r.member_id: r for r in got.where("member_id in (4, 9)").collect()}
    assert changed[4].fav_goods == [77] and changed[9].charge_money == 10
