"""The stored profile table: a refresh equals a full build and writes only changed members."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from memberlens.operators.profiles import build_profiles
from memberlens.plans import profile_store
from memberlens.sources.tables import SCHEMAS
from tests.compare import spark_rows
from tests.golden import ROWS, golden_tables


def _files(target):
    out = {}
    for root, _, files in os.walk(target):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getmtime(p)
    return out


def test_refresh_matches_full_build(spark, scratch):
    target = os.path.join(scratch, "profiles")
    old = golden_tables(spark)
    profile_store.store_profiles(old, target)
    # A new order for member 6 and member 4 removed (made-up changes for the test).
    new_rows = dict(ROWS)
    new_rows["members"] = [r for r in ROWS["members"] if r[0] != 4]
    new_rows["member_orders"] = ROWS["member_orders"] + [
        (7, 6, 2, Decimal("15"), Decimal("15"), dt.datetime(2019, 11, 30, 12, 0))
    ]
    current = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in new_rows.items()}
    before = _files(target)
    got = profile_store.refresh_profiles(spark, current, target)
    assert spark_rows(got) == spark_rows(build_profiles(current))
    after = _files(target)
    assert set(before) < set(after), "the files of the full build stay"
    written = spark.read.parquet(*sorted({os.path.dirname(f) for f in set(after) - set(before)}))
    assert sorted((r.member_id, r.gone) for r in written.collect()) == [(4, True), (6, False)]
    again = profile_store.refresh_profiles(spark, current, target)
    assert _files(target) == after
    assert spark_rows(again) == spark_rows(got)


def test_read_profiles_returns_profile_fields(spark, small_dir, scratch):
    from memberlens.operators.profiles import PROFILE_COLUMNS
    from memberlens.plans import jobs

    target = os.path.join(scratch, "stored")
    jobs.build_member_profiles(spark, small_dir, target=target)
    assert tuple(profile_store.read_stored(spark, target).columns) == PROFILE_COLUMNS
    assert profile_store.read_stored(spark, target, fields=["member_id", "phone"]).columns == ["member_id", "phone"]


def test_profiles_in_another_format(spark, scratch):
    tables, target = golden_tables(spark), os.path.join(scratch, "orc")
    profile_store.store_profiles(tables, target, fmt="orc")
    assert spark_rows(profile_store.read_stored(spark, target, fmt="orc")) == spark_rows(build_profiles(tables))


def test_many_refreshes_and_a_stopped_one(spark, scratch, monkeypatch):
    """Made-up address changes, a member who leaves and comes back, and a refresh that left no complete folder."""
    monkeypatch.setattr(profile_store, "MOST_CHANGE_SETS", 3)
    target = os.path.join(scratch, "profiles")
    tables = golden_tables(spark)
    members = ROWS["members"]
    address = SCHEMAS["members"].names.index("address_default_id")
    moved = [(*members[0][:address], 77, *members[0][address + 1 :]), *members[1:]]
    sets = []
    for rows in (members, moved, moved[1:], members, moved, moved):
        tables["members"] = spark.createDataFrame(rows, SCHEMAS["members"])
        got = profile_store.refresh_profiles(spark, tables, target)
        assert spark_rows(got) == spark_rows(build_profiles(tables))
        sets.append(len(profile_store._change_sets(spark, target)))
        if len(sets) == 2:
            os.makedirs(os.path.join(target, "_changes", "refresh=000000000009-stopped"))
    assert sets == [0, 1, 2, 3, 0, 0]
