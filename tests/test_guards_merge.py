"""Guards null values and keep rows; the versioned merge keeps the upsert and restore rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plumeline.operators.guards import guard_pm, guard_wind
from plumeline.operators.merge import restore, upsert_readings
from plumeline.schemas import MINUTE_COLUMNS, MINUTE_SCHEMA
from tests.conftest import ts

AS_OF = ts("2024-01-31 00:00:00")


def test_guard_pm_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (-0.25, 0.0, 1000.0, 1000.25, None)], "pm25 double").withColumns(
        {"pm1": F.col("pm25"), "pm10": F.lit(5.0)})
    got = [r["pm25"] for r in guard_pm(df).collect()]
    assert got == [None, 0.0, 1000.0, None, None]
    assert [r["pm10"] for r in guard_pm(df).collect()] == [5.0] * 5


def test_guard_wind_bounds(spark):
    df = spark.createDataFrame([(50.0, 360.0), (50.25, 361.0), (0.0, -0.1)], "ws double, wd double")
    assert [(r.ws, r.wd) for r in guard_wind(df).collect()] == [(50.0, 360.0), (None, None), (0.0, None)]


def minute(sn, t, pm25=None, lat=None, ingested="2024-01-01 00:00:00"):
    row = {c: None for c in MINUTE_COLUMNS}
    row.update(sn=sn, timestamp=ts(t), pm25=pm25, geo_lat=lat, ingested_at=ts(ingested))
    return tuple(row[c] for c in MINUTE_COLUMNS)


def batch_rows(spark, rows):
    cols = "pull_id long, pos int, sn string, timestamp timestamp, pm25 double, geo_lat double"
    return spark.createDataFrame([(p, q, s, ts(t), v, lat) for p, q, s, t, v, lat in rows], cols)


def test_upsert_null_overwrites_and_coordinates_stay(spark):
    store = spark.createDataFrame([minute("S01", "2024-01-10 00:00:00", 5.0, 32.0),
                                   minute("S02", "2024-01-10 00:00:00", 7.0, 30.0)], MINUTE_SCHEMA)
    batch = batch_rows(spark, [(1, 0, "S01", "2024-01-10 00:00:00", 9.0, 35.0),
                               (2, 0, "S01", "2024-01-10 00:00:00", None, 33.0),
                               (2, 1, "S03", "2024-01-10 00:01:00", 4.0, None),
                               (3, 0, "S03", "2024-01-10 00:01:00", 6.0, 31.0)])
    got = {r["sn"]: r for r in upsert_readings(store, batch, AS_OF).collect()}
    assert got["S01"]["pm25"] is None and got["S01"]["geo_lat"] == 32.0
    assert got["S01"]["ingested_at"] == AS_OF.replace(tzinfo=None)
    assert got["S02"]["pm25"] == 7.0 and got["S02"]["ingested_at"] == dt.datetime(2024, 1, 1)
    assert got["S03"]["pm25"] == 6.0 and got["S03"]["geo_lat"] is None


def _key(r):
    return (r["sn"], r["timestamp"])


def test_upsert_is_idempotent(spark):
    store = spark.createDataFrame([minute("S01", "2024-01-10 00:00:00", 5.0, 32.0)], MINUTE_SCHEMA)
    rows = [(i, j, "S01", f"2024-01-10 00:0{j}:00", float(i * 10 + j), float(i)) for i in range(1, 4) for j in range(3)]
    b = batch_rows(spark, rows)
    once = upsert_readings(store, b, AS_OF)
    twice = upsert_readings(once, b, AS_OF)
    assert sorted(once.collect(), key=_key) == sorted(twice.collect(), key=_key)
    merged = {r["timestamp"].minute: (r["pm25"], r["geo_lat"]) for r in once.collect()}
    assert merged == {0: (30.0, 32.0), 1: (31.0, 1.0), 2: (32.0, 1.0)}


def test_restore_keeps_stored_rows(spark):
    store = spark.createDataFrame([minute("S01", "2024-01-10 00:00:00", 5.0)], MINUTE_SCHEMA)
    archive = spark.createDataFrame([minute("S01", "2024-01-10 00:00:00", 9.0),
                                     minute("S01", "2024-01-10 00:01:00", 8.0)], MINUTE_SCHEMA)
    once = restore(store, archive, AS_OF)
    got = {r["timestamp"].minute: (r["pm25"], r["ingested_at"]) for r in once.collect()}
    assert got == {0: (5.0, dt.datetime(2024, 1, 1)), 1: (8.0, AS_OF.replace(tzinfo=None))}
    assert restore(once, archive, AS_OF).count() == 2
