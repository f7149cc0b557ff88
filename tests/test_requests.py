"""Saved audience requests against a brute-force evaluation written here in plain Python.

Profiles come from DuckDB (the statement in memberlens.operators.profiles), and every
request body is checked and evaluated row by row, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
from decimal import Decimal

import pytest

from memberlens.operators.profiles import PROFILES_SQL
from memberlens.plans import jobs
from tests.compare import duck

CAMEL = {
    "memberId": "member_id", "subOpenId": "sub_open_id", "regTime": "reg_time", "orderCount": "order_count",
    "orderTime": "order_time", "orderMoney": "order_money", "favGoods": "fav_goods",
    "freeCouponTime": "free_coupon_time", "couponTimes": "coupon_times", "chargeMoney": "charge_money",
    "overTime": "over_time", "feedBack": "feedback",
}
KIND = {
    "member_id": int, "phone": str, "sex": int, "channel": int, "sub_open_id": str, "address": int,
    "reg_time": dt.date, "order_count": int, "order_time": dt.date, "order_money": Decimal, "fav_goods": int,
    "free_coupon_time": dt.date, "coupon_times": dt.date, "charge_money": Decimal, "over_time": int, "feedback": int,
}
ARRAYS = {"fav_goods", "coupon_times"}


def convert(kind, text):
    if not isinstance(text, str):
        raise ValueError
    if kind is int:
        if not re.fullmatch(r"-?[0-9]+", text):
            raise ValueError
        return int(text)
    if kind is Decimal:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            raise ValueError
        return Decimal(text)
    if kind is dt.date:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            raise ValueError
        return dt.date.fromisoformat(text)
    return text


def check(body):
    """(valid, tag_count, tags) of one request body."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return False, None, []
    if not isinstance(doc, dict) or not isinstance(doc.get("selectedTags"), list):
        return False, None, []
    entries = doc["selectedTags"]
    tags = []
    for e in entries:
        if not isinstance(e, dict):
            return False, len(entries), []
        name, typ, value = e.get("name"), e.get("type"), e.get("value")
        field = CAMEL.get(name, name)
        if field not in KIND or typ not in ("match", "notMatch", "rangeGte", "rangeLte", "rangeBoth", "exists"):
            return False, len(entries), []
        kind = KIND[field]
        try:
            if typ == "exists":
                v = None
            elif typ == "rangeBoth":
                v = None
                for i in [i for i, ch in enumerate(value) if ch == "-"]:
                    try:
                        v = (convert(kind, value[:i]), convert(kind, value[i + 1 :]))
                        break
                    except ValueError:
                        continue
                if v is None:
                    raise ValueError
            else:
                v = convert(kind, value)
        except (ValueError, TypeError):
            return False, len(entries), []
        tags.append((field, typ, v))
    return True, len(entries), tags


def holds_test(profile, tag):
    field, typ, v = tag
    values = profile[field]
    if values is None:
        return False
    values = list(values) if field in ARRAYS else [values]
    for x in values:
        if x is None:
            continue
        if typ in ("match", "notMatch") and x == v:
            return True
        if typ == "rangeGte" and x >= v:
            return True
        if typ == "rangeLte" and x <= v:
            return True
        if typ == "rangeBoth" and v[0] <= x <= v[1]:
            return True
        if typ == "exists":
            return True
    return False


def evaluate(profiles, tags):
    positives = list(dict.fromkeys(t for t in tags if t[1] != "notMatch"))
    negatives = [t for t in tags if t[1] == "notMatch"]
    out = {}
    for p in profiles:
        held = sum(holds_test(p, t) for t in positives)
        if (held or not positives) and not any(holds_test(p, t) for t in negatives):
            out[p["member_id"]] = held
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duck(folder)
    cur = con.execute(PROFILES_SQL)
    cols = [d[0] for d in cur.description]
    profiles = [dict(zip(cols, r)) for r in cur.fetchall()]
    requests = con.execute("SELECT request_id, body FROM audience_requests").fetchall()
    expected = {}
    for rid, body in requests:
        valid, count, tags = check(body)
        expected[rid] = (valid, count, evaluate(profiles, tags) if valid else None)
    return folder, expected, profiles


def test_validation(spark, world):
    folder, expected, _ = world
    got = {r.request_id: (r.valid, r.tag_count, r.audience) for r in jobs.audience_request_validation(spark, folder).collect()}
    want = {rid: (v, c, len(m) if v else None) for rid, (v, c, m) in expected.items()}
    assert got == want


def test_full_audiences(spark, world):
    folder, expected, _ = world
    got = {(r.request_id, r.member_id): r.matched_tags for r in jobs.segment_all_members(spark, folder).collect()}
    want = {(rid, mid): n for rid, (v, _, m) in expected.items() if v for mid, n in m.items()}
    assert got == want


def test_export_ranks_and_lines(spark, world, scratch):
    folder, expected, profiles = world
    phones = {p["member_id"]: p["phone"] for p in profiles}
    rows = jobs.export_audience(spark, folder, target=scratch).collect()
    got = {}
    for r in rows:
        got.setdefault(r.request_id, []).append((r.rank, r.member_id, r.line))
    for rid, (valid, _, matches) in expected.items():
        if not valid:
            assert rid not in got
            continue
        order = sorted(matches, key=lambda mid: (-matches[mid], mid))[:1000]
        want = [(i + 1, mid, f"[{mid},{phones[mid] if phones[mid] is not None else 'null'}]") for i, mid in enumerate(order)]
        assert sorted(got.get(rid, [])) == want
    # One CRLF file per request, lines in rank order.
    files = os.path.join(scratch, "files")
    for rid, lines in got.items():
        folder_r = os.path.join(files, f"request_id={rid}")
        parts = [f for f in os.listdir(folder_r) if f.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(folder_r, parts[0]), "rb") as fh:
            data = fh.read().decode("utf-8")
        assert data == "".join(line + "\r\n" for _, _, line in sorted(lines))


def test_overlap_and_breakdown(spark, world):
    folder, expected, profiles = world
    valid = {rid: set(m) for rid, (v, _, m) in expected.items() if v}
    got = {(r.request_a, r.request_b): (r.size_a, r.size_b, r.shared) for r in jobs.audience_overlap(spark, folder).collect()}
    want = {
        (a, b): (len(valid[a]), len(valid[b]), len(valid[a] & valid[b])) for a in valid for b in valid if a < b
    }
    assert got == want
    by_id = {p["member_id"]: p for p in profiles}
    want_mix = {}
    for rid, mids in valid.items():
        for mid in mids:
            for dim in ("sex", "channel"):
                key = (rid, dim, by_id[mid][dim])
                want_mix[key] = want_mix.get(key, 0) + 1
    got_mix = {(r.request_id, r.dimension, r.code): r.member_count for r in jobs.segment_breakdown(spark, folder).collect()}
    assert got_mix == want_mix
    sizes = {r.request_id: r.audience for r in jobs.approx_audience_sizes(spark, folder).collect()}
    assert sizes == {rid: len(m) for rid, m in valid.items()}


def test_stored_profiles_give_same_audiences(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = os.path.join(scratch, "profiles")
    jobs.build_member_profiles(spark, folder, target=stored)
    got = jobs.segment_all_members(spark, folder, profiles=stored)
    want = jobs.segment_all_members(spark, folder)
    assert sorted(got.collect()) == sorted(want.collect())


def test_overlap_over_many_requests(spark):
    """More saved requests than one scan block holds (requests made up for the test)."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    prof = jobs.profiles_from(spark, folder).cache()
    specs = [("sex", str(v), "match") for v in (1, 2, -1)] + [("favGoods", str(g), "match") for g in range(1, 20)]
    specs += [("channel", str(c), t) for c in range(1, 6) for t in ("match", "notMatch")]
    specs += [("orderCount", str(n), "rangeGte") for n in range(1, 40)]
    bodies = [
        (1000 + i, json.dumps({"selectedTags": [{"name": n, "value": v, "type": t}]})) for i, (n, v, t) in enumerate(specs)
    ]
    assert len(bodies) > 64
    requests = spark.createDataFrame(bodies, "request_id bigint, body string")
    from memberlens.operators import segments

    got = {(r.request_a, r.request_b): (r.size_a, r.size_b, r.shared) for r in segments.audience_overlap(prof, requests).collect()}
    members = {
        rid: {r.member_id for r in segments.segment(prof, body).collect()} for rid, body in bodies
    }
    want = {
        (a, b): (len(members[a]), len(members[b]), len(members[a] & members[b]))
        for a in members for b in members if a < b
    }
    assert got == want


def test_hostile_request_bodies_are_rejected_with_a_reason(spark):
    """The bodies are made up for the test."""
    from memberlens.functions.tags import parse_request, segment_condition

    def tag(name, value):
        return '{"selectedTags": [{"name": "%s", "value": %s, "type": "match"}]}' % (name, value)

    bodies = ["[" * 100_000, '{"selectedTags": ' + "9" * 5000 + "}", tag("orderMoney", '"' + "9" * 40 + '"'), tag("phone", '"${spark.app.id}"')]
    checks = [parse_request(b) for b in bodies]
    assert [c.valid for c in checks] == [False, False, False, True]
    assert all(c.reason for c in checks[:3])
    people = spark.createDataFrame([("${spark.app.id}",), (spark.conf.get("spark.app.id"),)], "phone string")
    assert [r.phone for r in people.where(segment_condition(checks[3].tags)).collect()] == ["${spark.app.id}"]


def test_accepted_values_survive_storage_and_run(spark):
    """Made-up values, valid and not: whatever is accepted can be stored, read back and run."""
    from memberlens.functions.tags import FIELDS, TAG_TYPES
    from memberlens.operators.segments import segment_all_members, validate_requests

    rng = random.Random(4)
    values = ["0.0000001", "-0.0000000001", "1e-7", "\ud800", "a\udc00b", "😀", "${x}", "'", "\\", "", "2019-02-30", "2019-11-01", 1e-7, 1e400, 0.1]
    values += [7, -1, 2**63, True, None, "9" * 26, "9" * 27, "0.1-0.2", "2019-11-01-2019-11-30", "5-1", [1], {"a": 1}, "NaN", "\x00"]
    bodies = ['{"selectedTags": [], "x": NaN}', '{"selectedTags": [{"name": "orderMoney", "type": "match", "value": Infinity}]}']
    for field, (camel, _) in FIELDS.items():
        for value in values:
            tag = {"name": rng.choice([field, camel]), "value": value, "type": rng.choice(TAG_TYPES)}
            bodies.append(json.dumps({"selectedTags": [tag]}))
    bodies.append(json.dumps({"selectedTags": [{"name": "chargeMoney", "value": "0.0000001", "type": "rangeGte"}]}))
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    valid = {r.request_id for r in validate_requests(requests).where("valid").collect()}
    assert not {0, 1} & valid and len(bodies) - 1 in valid
    profiles = jobs.profiles_from(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).limit(50)
    assert {r.request_id for r in segment_all_members(profiles, requests).collect()} <= valid
