"""Replacing days of a store: all at once for readers, nothing lost in a crash, superseded versions deleted."""

from __future__ import annotations

import datetime as dt

import pytest

from plumeline.sources import store

SCHEMA = "sn string, timestamp timestamp, pm25 double"
FIRST, SECOND = dt.datetime(2025, 5, 1, 6), dt.datetime(2025, 5, 2, 6)


def _values(df):
    return sorted((r.sn, r.timestamp.day, r.pm25) for r in df.collect())


def test_a_crash_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    before = spark.createDataFrame([("a", FIRST, 1.0), ("b", FIRST, 2.0), ("a", SECOND, 3.0)], SCHEMA)
    store.write_days(before, path)
    merged = spark.createDataFrame([("a", FIRST, 9.0), ("b", FIRST, 2.0)], SCHEMA)

    def crash(*args):
        raise RuntimeError("made up: stopped before publishing")

    with monkeypatch.context() as m:
        m.setattr(store, "_publish", crash)
        with pytest.raises(RuntimeError):
            store.replace_days(spark, merged, path)
    assert _values(store.read_store(spark, path, before.schema)) == [("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 2.0)]
    assert _values(store.replace_days(spark, merged, path)) == [("a", 1, 9.0), ("b", 1, 2.0)]
    assert _values(store.read_store(spark, path, before.schema)) == [("a", 1, 9.0), ("a", 2, 3.0), ("b", 1, 2.0)]
    assert _values(store.read_store(spark, path, before.schema, [SECOND.date()])) == [("a", 2, 3.0)]


def test_readers_keep_the_days_they_opened(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = lambda value: spark.createDataFrame([("a", FIRST, value), ("a", SECOND, value)], SCHEMA)
    store.replace_days(spark, rows(1.0), path, note={"made from": 1})
    opened = store.read_store(spark, path, rows(0.0).schema)
    store.replace_days(spark, rows(2.0).where("day(timestamp) = 1"), path)
    assert _values(opened) == [("a", 1, 1.0), ("a", 2, 1.0)]
    assert store.current_commit(spark, path).note == {"made from": 1}
    store.replace_days(spark, rows(3.0).where("day(timestamp) = 1"), path, whole=True)
    assert _values(store.read_store(spark, path, opened.schema)) == [("a", 1, 3.0)]
    assert len(list(tmp_path.glob("store/_versions/*/day=2025-05-01"))) == 2  # the one in force and the one before it


def test_two_writers_cannot_both_publish(spark, tmp_path):
    path = str(tmp_path / "store")
    store._publish(spark, path, store.Commit(1))
    with pytest.raises(RuntimeError, match="another writer"):
        store._publish(spark, path, store.Commit(1))


def test_files_follow_the_data_not_the_tasks(spark, tmp_path):
    path = str(tmp_path / "store")
    many = spark.range(0, 4000, 1, 16).selectExpr("string(id % 50) sn", "timestamp_seconds(1746057600 + id * 60) timestamp", "1d pm25")
    store.replace_days(spark, many, path)
    assert len(list(tmp_path.glob("store/_versions/*/day=*/*.parquet"))) <= 2 * 4
    assert store.read_store(spark, path, many.schema).count() == 4000
