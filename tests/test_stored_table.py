"""Stored tables: compaction beside readers and streams, restarts and replays."""

from __future__ import annotations

import os

import pytest

from memberlens.sources.tables import SCHEMAS
from memberlens.streaming import stored_table as store

SCHEMA = SCHEMAS["order_items"]


def rows(spark, start: int, n: int = 5):
    return spark.createDataFrame([(start + i // 2, None if i % 3 else 1) for i in range(n)], SCHEMA)


def held(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_survive_compaction_replay_and_restart(spark, scratch, monkeypatch):
    for batch in range(10):
        store.land_batch(rows(spark, 10 * batch), batch, scratch)
    old_reader = store.read_stored_table(spark, scratch, SCHEMA)
    before = held(old_reader)
    assert len(before) == 50

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:  # stopped after the files are written, before they count
        broken.setattr(store, "_publish", stop)
        with pytest.raises(InterruptedError):
            store.compact_table(spark, scratch, SCHEMA)
    assert held(store.read_stored_table(spark, scratch, SCHEMA)) == before

    assert store.compact_table(spark, scratch, SCHEMA)
    new_reader = store.read_stored_table(spark, scratch, SCHEMA)
    assert len(new_reader.inputFiles()) == 1
    assert held(new_reader) == held(old_reader) == before  # the reader that began earlier still finds its files
    assert not store.compact_table(spark, scratch, SCHEMA)

    store.land_batch(rows(spark, 90), 9, scratch)  # a replay of a batch that has been merged
    store.land_batch(rows(spark, 100), 10, scratch)
    after = held(store.read_stored_table(spark, scratch, SCHEMA))
    assert after == sorted(before + held(rows(spark, 100)), key=repr)
    assert store.compact_table(spark, scratch, SCHEMA)
    assert held(store.read_stored_table(spark, scratch, SCHEMA)) == after


def test_two_compactions_cannot_publish_the_same_version(spark, scratch):
    store.land_batch(rows(spark, 0), 0, scratch)
    store._publish(spark, scratch, 1, {"through": -1, "folders": []})
    with pytest.raises(Exception, match="exist"):
        store._publish(spark, scratch, 1, {"through": 0, "folders": []})
    assert len(held(store.read_stored_table(spark, scratch, SCHEMA))) == 5


def test_full_files_are_kept_and_streams_go_on(spark, scratch):
    source, table = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    rows(spark, 0, 400).repartition(4).write.parquet(source)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    store.land_stream(stream, table).awaitTermination()
    assert store.compact_table(spark, table, SCHEMA)
    merged = store.read_stored_table(spark, table, SCHEMA).inputFiles()
    rows(spark, 500, 400).repartition(3).write.mode("append").parquet(source)
    store.land_stream(stream, table).awaitTermination()
    large = 2 * os.path.getsize(merged[0].removeprefix("file://"))  # so the first file counts as full
    assert store.compact_table(spark, table, SCHEMA, file_bytes=large)
    assert set(merged) <= set(store.read_stored_table(spark, table, SCHEMA).inputFiles())
    assert held(store.read_stored_table(spark, table, SCHEMA)) == held(rows(spark, 0, 400).union(rows(spark, 500, 400)))


def test_empty_table(spark, scratch):
    report = store.compact_tables(spark, {"order_items": scratch}, SCHEMAS).collect()
    assert [tuple(r) for r in report] == [("order_items", 0, 0, 0, 0)]
