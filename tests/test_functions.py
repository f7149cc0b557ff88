"""Column builders and sinks on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberlens.functions.tags import Tag, parse_request
from memberlens.operators import dates, terms
from memberlens.plans import jobs
from memberlens.sources import sinks


@pytest.mark.parametrize(
    "body,valid,count",
    [
        ('{"selectedTags": []}', True, 0),
        ('{"selectedTags": [{"name": "sex", "value": "1", "type": "match"}], "effect": "x"}', True, 1),
        ('{"selectedTags": [{"name": "sex", "value": "1", "type": "match"}', False, None),
        ("", False, None),
        ("[1, 2]", False, None),
        ('{"selectedTags": "sex"}', False, None),
        ('{"selectedTags": [{"name": " sex ", "value": "1", "type": "match"}]}', False, 1),
        ('{"selectedTags": [{"name": "member_channel", "value": "1", "type": "match"}]}', False, 1),
        ('{"selectedTags": [{"name": "order_count", "value": "3", "type": "rangeGte"}]}', True, 1),
        ('{"selectedTags": [{"name": "sex", "value": "1", "type": "fuzzy"}]}', False, 1),
        ('{"selectedTags": [{"name": "orderMoney", "value": "abc", "type": "rangeGte"}]}', False, 1),
        ('{"selectedTags": [{"name": "orderMoney", "value": "100-50", "type": "rangeBoth"}]}', True, 1),
        ('{"selectedTags": [{"name": "regTime", "value": "2019-11-01-2019-11-15", "type": "rangeBoth"}]}', True, 1),
        ('{"selectedTags": [{"name": "overTime", "value": "-5--1", "type": "rangeBoth"}]}', True, 1),
        ('{"selectedTags": [{"name": "favGoods", "type": "exists"}]}', True, 1),
        ('{"selectedTags": [{"name": "sex", "value": "99999999999", "type": "match"}]}', False, 1),
        ('{"selectedTags": [3]}', False, 1),
    ],
)
def test_parse_request(body, valid, count):
    chk = parse_request(body)
    assert (chk.valid, chk.tag_count) == (valid, count)
    if valid is False:
        assert chk.reason


def test_range_split():
    assert Tag.parse("regTime", "2019-11-01-2019-11-15", "rangeBoth").value == (
        dt.date(2019, 11, 1),
        dt.date(2019, 11, 15),
    )
    assert Tag.parse("overTime", "-5--1", "rangeBoth").value == (-5, -1)
    assert Tag.parse("chargeMoney", "10-50.5", "rangeBoth").value == (Decimal("10"), Decimal("50.5"))


def test_normalize_dates_edges(spark):
    rows = [
        (1, "2019-1-5 3:04:05"),
        (2, "  2019/05 "),
        (3, "2019-02-30"),
        (4, "12:00:60"),
        (5, "02-29"),
        (6, "2019年10月05日 06:24"),
        (7, "2019-11-30T08:15:00Z"),
        (8, None),
        (9, "24:00"),
        (10, "10月05日"),
    ]
    df = spark.createDataFrame(rows, "id bigint, raw string")
    got = {r.id: (r.style, r.is_date, r.text) for r in dates.normalize_dates(df, "raw").collect()}
    assert got[1] == ("yyyy-MM-dd HH:mm:ss", True, "2019-01-05 03:04:05")
    assert got[2] == ("yyyy/MM", True, "2019-05-01 00:00:00")
    assert got[3] == ("yyyy-MM-dd", False, None)
    assert got[4] == ("HH:mm:ss", False, None)
    assert got[5] == ("MM-dd", False, None)
    assert got[6] == ("yyyy年MM月dd日 HH:mm", True, "2019-10-05 06:24:00")
    assert got[7] == (None, False, None)
    assert got[8] == (None, False, None)
    assert got[9] == ("HH:mm", False, None)
    assert got[10] == ("MM月dd日", True, "1970-10-05 00:00:00")


def test_shift_dates_clamps_and_keeps_style(spark):
    rows = [(1, dt.datetime(2019, 1, 31, 10, 0), "2019/01/31 10:00"), (2, dt.datetime(2020, 2, 29, 1, 0), "02-28"),
            (3, None, None)]
    df = spark.createDataFrame(rows, "id bigint, t timestamp_ntz, s string")
    months = {r.id: r.shifted for r in dates.shift_dates(df.select("id", "t"), "t", "months", 1).collect()}
    assert months == {1: dt.datetime(2019, 2, 28, 10, 0), 2: dt.datetime(2020, 3, 29, 1, 0), 3: None}
    years = {r.id: r.shifted for r in dates.shift_dates(df.select("id", "t"), "t", "years", 1).collect()}
    assert years[2] == dt.datetime(2021, 2, 28, 1, 0)
    text = {r.id: r.s for r in dates.shift_dates(df.select("id", "s"), ["s"], "days", 1).collect()}
    assert text == {1: "2019/02/01 10:00", 2: "03-01", 3: None}
    with pytest.raises(ValueError):
        dates.shift_dates(df, "t", "weeks", 1)


def test_calendar_features(spark):
    df = spark.createDataFrame([(1, dt.datetime(2019, 11, 24, 7, 8, 9)), (2, None)], "id bigint, t timestamp_ntz")
    got = {r.id: r for r in dates.calendar_features(df, "t", since="2019-11-30").collect()}
    r = got[1]
    assert (r.year, r.month, r.day, r.hour, r.minute, r.second) == (2019, 11, 24, 7, 8, 9)
    assert (r.weekday, r.weekday_cn, r.weekday_en, r.weekday_short, r.interval_days) == (7, "星期日", "Sunday", "Sun.", 6)
    assert all(v is None for k, v in got[2].asDict().items() if k != "id")


def test_log_parsing(spark):
    # Log lines made up for the test: short lines, a junk time, an anonymous member.
    lines = ["2019-11-01 10:00:00\t12\tLatte\tios", "2019-11-01 10:00:00\t-\tlatte ", "no tabs", "a\tb",
             "bad time\tx1\t\t", "2019-11-02 11:00:00\t7\tLatte"]
    log = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = terms.parse_search_log(log).collect()
    assert len(parsed) == 4
    assert parsed[0].search_time == dt.datetime(2019, 11, 1, 10, 0) and parsed[0].client == "ios"
    assert parsed[1].member_id is None and parsed[1].term == "latte "
    assert parsed[2].search_time is None and parsed[2].member_id is None and parsed[2].term == ""
    assert sorted(r.value for r in terms.short_lines(log).collect()) == ["a\tb", "no tabs"]
    hot = [(r.rank, r.term, r.hits) for r in terms.hot_terms(log).collect()]
    assert hot == [(1, "Latte", 2), (2, "latte ", 1)]
    by_day = {(r.day.day, r.rank): r.term for r in terms.hot_terms_by_day(log).collect()}
    assert by_day == {(1, 1): "Latte", (1, 2): "latte ", (2, 1): "Latte"}


def test_search_documents_round_trip(spark, small_dir, scratch):
    docs = {r.doc_id: json.loads(r.doc) for r in jobs.profile_search_documents(spark, small_dir, target=scratch).collect()}
    profiles = {r.member_id: r for r in jobs.profiles_from(spark, small_dir).collect()}
    assert set(docs) == set(profiles)
    camel = {"member_id": "memberId", "sub_open_id": "subOpenId", "reg_time": "regTime", "order_count": "orderCount",
             "order_time": "orderTime", "order_money": "orderMoney", "fav_goods": "favGoods",
             "free_coupon_time": "freeCouponTime", "coupon_times": "couponTimes", "charge_money": "chargeMoney",
             "over_time": "overTime", "feedback": "feedBack"}
    for mid, p in profiles.items():
        for col, value in p.asDict().items():
            key = camel.get(col, col)
            if value is None:
                assert key not in docs[mid]
            elif isinstance(value, dt.date):
                assert docs[mid][key] == value.isoformat()
            elif isinstance(value, list):
                assert docs[mid][key] == [v.isoformat() if isinstance(v, dt.date) else v for v in value]
            elif isinstance(value, Decimal):
                assert Decimal(str(docs[mid][key])) == value
            else:
                assert docs[mid][key] == value


def test_report_sinks(spark, small_dir, scratch):
    jobs.member_overview_report(spark, small_dir, target=os.path.join(scratch, "overview"))
    files = [f for f in os.listdir(os.path.join(scratch, "overview")) if f.endswith(".json")]
    lines = [ln for f in files for ln in open(os.path.join(scratch, "overview", f), encoding="utf-8") if ln.strip()]
    assert len(lines) == 1 and set(json.loads(lines[0])) == {"sexes", "channels", "subs", "heat"}
    jobs.coupon_expiry_reminders(spark, small_dir, target=os.path.join(scratch, "reminders"))
    assert {d for d in os.listdir(os.path.join(scratch, "reminders")) if d.startswith("kind=")} == {
        "kind=free",
        "kind=coupon",
    }
    jobs.parse_search_log(spark, small_dir, target=os.path.join(scratch, "log"))
    quarantined = spark.read.parquet(os.path.join(scratch, "log", "quarantine"))
    assert quarantined.where(F.size(F.split("value", "\t")) >= 3).count() == 0
    first = jobs.clean_member_orders(spark, small_dir, target=os.path.join(scratch, "orders")).count()
    again = jobs.clean_member_orders(spark, small_dir, target=os.path.join(scratch, "orders"))
    assert first == again.count() == again.select("order_id").distinct().count()
    assert sinks.to_json_records(spark.createDataFrame([(1, None)], "a int, b string")).first().json == '{"a":1}'


def test_date_text_does_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2019-03-10 01:30:00",), ("2019/3/10 01:30",), ("3月10日 01:30",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where 02:30 does not exist on that day
    try:
        moved = {r.s for r in dates.shift_dates(df, ["s"], "hours", 1).collect()}
        written = dates.normalize_dates(df.withColumn("id", F.lit(1)).limit(1), "s", out_style="yyyy年MM月dd日 HH:mm").first().text
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert moved == {"2019-03-10 02:30:00", "2019/03/10 02:30", "03月10日 02:30"}
    assert written == "2019年03月10日 01:30"
