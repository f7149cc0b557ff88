"""Recommendations, tag changes and dashboard figures against plain versions."""

from __future__ import annotations

import datetime as dt
import glob
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from memberlens.operators import recommend
from memberlens.operators.catalog import ASSIGN_TAGS_SQL
from memberlens.plans import jobs
from memberlens.sources.tables import load_tables
from tests.compare import duck, duck_rows, norm, spark_rows

SHOP = ("members", "member_orders", "order_items")


def hits(lists: dict, wanted: dict) -> int:
    return sum(bool(set(lists[m]) & goods) for m, goods in wanted.items())


def test_recommendations_keep_up_with_the_most_bought_goods(spark, small_dir):
    members, orders, items = load_tables(spark, small_dir.replace("sf0.001", "sf0.01"), SHOP).values()
    cut = F.lit("2019-11-01").cast("timestamp_ntz")
    earlier = orders.where(F.col("create_time") < cut)
    had = {r.member_id: set(r.goods) for r in recommend.baskets(members, earlier, items).collect()}
    later = {r.member_id: set(r.goods) for r in recommend.baskets(members, orders.where(F.col("create_time") >= cut), items).collect()}
    wanted = {m: goods - had[m] for m, goods in later.items() if m in had and goods - had[m]}
    bought = [g for g, _ in Counter(g for goods in had.values() for g in goods).most_common()]
    popular = {m: [g for g in bought if g not in had[m]][:5] for m in wanted}
    learned = defaultdict(list)
    for r in recommend.recommend_goods(members, earlier, items).orderBy("rank").collect():
        learned[r.member_id].append(r.commodity_id)
    assert hits(learned, wanted) >= 0.9 * hits(popular, wanted)


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_every_buyer_gets_goods_new_to_them(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    members, orders, items = load_tables(spark, folder, SHOP).values()
    had = {r.member_id: set(r.goods) for r in recommend.baskets(members, orders, items).collect()}
    known, found = set().union(*had.values()), defaultdict(list)
    for r in jobs.recommend_goods(spark, folder).collect():
        found[r.member_id].append((r.rank, r.commodity_id, r.score))
    for member, goods in had.items():
        rows = sorted(found.pop(member, []))
        assert [rank for rank, *_ in rows] == list(range(1, min(5, len(known - goods)) + 1))
        assert len({g for _, g, _ in rows}) == len(rows) and {g for _, g, _ in rows} <= known - goods
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:], strict=False))
    assert not found


def test_a_buyer_of_everything_gets_nothing(spark):
    tables = [
        spark.createDataFrame([(1,), (2,)], "id long"),
        spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, None)], "order_id long, member_id long"),
        spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 7), (4, 8), (1, None)], "order_id long, commodity_id long"),
    ]
    assert [tuple(r)[:3] for r in recommend.recommend_goods(*tables).collect()] == [(2, 1, 6)]
    assert recommend.recommend_goods(*[t.where("false") for t in tables]).count() == 0


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_tag_changes(spark, request, dataset):
    folder, held = request.getfixturevalue(dataset), []
    for day in (dt.date(2019, 11, 23), dt.date(2019, 11, 30)):
        con = duck(folder)
        for table, time in {"members": "create_time", "member_orders": "create_time", "coupon_grants": "create_time", "feedback": "create_time", "deliveries": "arrive_time"}.items():
            always = " OR create_time IS NULL" if table == "members" else ""
            con.execute(f"CREATE TABLE kept AS SELECT * FROM {table} WHERE {time} < '{day}'{always}")
            con.execute(f"DROP VIEW {table}")
            con.execute(f"ALTER TABLE kept RENAME TO {table}")
        held.append(set(duck_rows(con, ASSIGN_TAGS_SQL.replace("2019-11-30", str(day)))))
    want = [(*t, "gained") for t in held[1] - held[0]] + [(*t, "lost") for t in held[0] - held[1]]
    assert len(want) > 50
    assert spark_rows(jobs.tag_changes(spark, folder)) == sorted(want, key=repr)


def test_dashboard_figures_equal_their_reports(spark, odd_dir, scratch):
    want = []
    for r in jobs.growth_line_chart(spark, odd_dir).collect():
        want += [("growth", c, str(r.day), r[c]) for c in ("reg_count", "member_count", "order_count", "gmv")]
    for r in jobs.distribution_shares(spark, odd_dir).collect():
        want.append((r.dimension, "count", "null" if r.code is None else str(r.code), r.member_count))
    overview = jobs.member_overview_report(spark, odd_dir).first()
    for chart, point in (("subscription", overview.subs), ("heat", overview.heat)):
        want += [(chart, "count", name, n) for name, n in point.asDict().items()]
    for r in jobs.week_over_week(spark, odd_dir).collect():
        want += [(r.metric, c, str(r.days_ago), r[c]) for c in ("this_week", "last_week")]
    for r in jobs.expiry_buckets(spark, odd_dir).collect():
        want.append(({"free": "free_coupon", "coupon": "coupon"}[r.kind], "count", str(r.days_left), r.grant_count))
    want += [("funnel", "count", r.stage, r.members) for r in jobs.conversion_funnel(spark, odd_dir).collect()]
    want += [("tags", "count", r.tag, r.member_count) for r in jobs.tag_counts(spark, odd_dir).collect()]
    want = sorted((tuple(map(norm, r)) for r in want), key=repr)

    other_day = spark_rows(jobs.dashboard_feed(spark, odd_dir, "2019-11-20", scratch))
    for _ in range(2):  # a rerun replaces its day
        assert spark_rows(jobs.dashboard_feed(spark, odd_dir, target=scratch)) == want
    stored = spark.read.parquet(scratch)
    assert stored.count() == len(want) + len(other_day)
    assert spark_rows(stored.where("as_of = '2019-11-20'").drop("as_of")) == other_day != want


def digits(phone: str | None) -> str:
    return re.sub("[^0-9]", "", re.sub(r"^\+86", "", (phone or "").strip()))


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_every_person_gets_one_message(spark, request, dataset, scratch):
    folder = request.getfixturevalue(dataset)
    person = {r.member_id: r.person_id for r in jobs.resolve_member_identities(spark, folder).collect()}
    phone = {r.id: r.phone for r in spark.read.parquet(f"{folder}/members.parquet").select("id", "phone").collect()}
    best: dict = {}
    for r in jobs.segment_all_members(spark, folder).collect():
        if digits(phone[r.member_id]):
            choice = (-r.matched_tags, r.request_id, r.member_id)
            best[person[r.member_id]] = min(choice, best.get(person[r.member_id], choice))
    plan = jobs.contact_plan(spark, folder, scratch).collect()
    assert sorted(map(tuple, plan)) == sorted((p, request_id, m, phone[m]) for p, (_, request_id, m) in best.items())
    assert len({digits(r.phone) for r in plan}) == len(plan)
    written = defaultdict(list)
    for path in glob.glob(f"{scratch}/files/request_id=*/*.txt"):
        with open(path, encoding="utf-8", newline="") as f:
            written[int(path.split("request_id=")[1].split("/")[0])] += f.read().split("\r\n")[:-1]
    assert sorted(line for lines in written.values() for line in lines) == sorted(f"[{r.member_id},{r.phone}]" for r in plan)
    valid = {r.request_id for r in jobs.audience_request_validation(spark, folder).where("valid").collect()}
    assert set(written) == valid and all(f"[{r.member_id},{r.phone}]" in written[r.request_id] for r in plan)


def test_published_documents_bring_the_index_up_to_date(spark, odd_dir, scratch):
    def index(as_of: str) -> dict:
        """All documents of a day, read back from the load files."""
        jobs.publish_search_index(spark, odd_dir, as_of, f"{scratch}/{as_of}", whole=True)
        return loaded(f"{scratch}/{as_of}/{as_of}")

    def loaded(folder: str) -> dict:
        docs = {}
        for path in glob.glob(f"{folder}/load/*.txt"):
            with open(path, encoding="utf-8", newline="\n") as f:
                lines = f.read().split("\n")[:-1]
            for head, doc in zip(lines[::2], lines[1::2], strict=True):
                docs[int(json.loads(head)["index"]["_id"])] = json.loads(doc)
        return docs

    before, after = index("2019-11-29"), index("2019-11-30")
    changes = {r.doc_id: r for r in jobs.publish_search_index(spark, odd_dir, target=f"{scratch}/changes").collect()}
    assert 0 < len(changes) < len(after)
    assert {i: r.action for i, r in changes.items()} == {i: "update" if i in before else "create" for i, d in after.items() if before.get(i) != d}
    assert before | {i: json.loads(r.doc) for i, r in changes.items()} == after
    assert loaded(f"{scratch}/changes/2019-11-30") == {i: after[i] for i in changes}
