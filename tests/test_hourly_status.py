"""Hourly labels, completeness, current status and the newest reading, on rows built here."""

from __future__ import annotations

import datetime as dt

from plumeline.config import RunConfig
from plumeline.operators.hourly import hourly_qc
from plumeline.operators.status import latest_per_sensor, sensor_status, status_timeline
from plumeline.schemas import MINUTE_COLUMNS, MINUTE_SCHEMA
from tests.conftest import ts

UTC = dt.timezone.utc


def rows(spark, items):
    out = []
    for sn, t, pm25, temp in items:
        r = {c: None for c in MINUTE_COLUMNS}
        r.update(sn=sn, timestamp=ts(t) if isinstance(t, str) else t, pm25=pm25, temp=temp,
                 ingested_at=ts("2024-01-01 00:00:00"))
        out.append(tuple(r[c] for c in MINUTE_COLUMNS))
    return spark.createDataFrame(out, MINUTE_SCHEMA)


def labels(df):
    return {(r["sn"], r["hour_utc"].hour, r["hour_utc"].day): (r["pm_status"], r["hour_complete"])
            for r in hourly_qc(df).collect()}


def test_completeness_counts_rows_not_pm(spark):
    start = dt.datetime(2024, 1, 10, 5, tzinfo=UTC)
    a = [("A", start + dt.timedelta(minutes=i), None, 20.0) for i in range(44)]
    b = [("B", start + dt.timedelta(minutes=i), None, 20.0) for i in range(45)]
    got = labels(rows(spark, a + b + [("A", "2024-01-10 09:00:00", 1.0, 20.0), ("B", "2024-01-10 09:00:00", 1.0, 20.0)]))
    assert got[("A", 5, 10)] == ("no_pm", False)
    assert got[("B", 5, 10)] == ("no_pm", True)


def test_status_rule_branches(spark):
    df = rows(spark, [
        ("HOT", "2024-01-10 01:00:00", None, 55.0), ("HOT", "2024-01-10 02:00:00", 3.0, 55.0),
        ("DOWN", "2024-01-10 01:00:00", None, 55.0),
        ("T", "2024-01-10 03:00:00", 1.0, 20.0), ("T", "2024-01-10 04:00:00", None, 47.5),
        ("T", "2024-01-10 05:00:00", None, 47.25), ("T", "2024-01-10 06:00:00", None, None),
        ("MID", "2024-01-10 23:59:00", 2.0, 20.0), ("MID", "2024-01-11 00:30:00", None, 20.0),
    ])
    got = labels(df)
    assert got[("HOT", 1, 10)][0] == "thermal_cutoff" and got[("HOT", 2, 10)][0] == "ok"
    assert got[("DOWN", 1, 10)][0] == "opc_down"
    assert [got[("T", h, 10)][0] for h in (3, 4, 5, 6)] == ["ok", "thermal_cutoff", "no_pm", "no_pm"]
    assert got[("MID", 0, 11)][0] == "opc_down"


def test_current_status_boundaries(spark):
    as_of = ts("2024-01-31 00:00:00")
    cfg = RunConfig(as_of=as_of)
    df = rows(spark, [
        ("EDGE", "2024-01-30 21:00:00", 1.0, 20.0),
        ("OLD", "2024-01-30 20:59:59", 1.0, 20.0),
        ("HOT", "2024-01-30 17:00:00", 1.0, 20.0), ("HOT", "2024-01-30 23:00:00", None, 48.0),
        ("COOL", "2024-01-30 17:00:00", 1.0, 20.0), ("COOL", "2024-01-30 23:00:00", None, 30.0),
        ("DOWN", "2024-01-29 23:00:00", 1.0, 20.0), ("DOWN", "2024-01-30 23:00:00", None, 20.0),
        ("GONE", "2024-01-29 23:00:00", 1.0, 20.0),
    ])
    got = {r["sn"]: (r["status"], r["pm_24h"]) for r in sensor_status(df, cfg).collect()}
    assert got["EDGE"][0] == "ok" and got["OLD"][0] == "offline"
    assert got["HOT"][0] == "thermal_cutoff" and got["COOL"][0] == "no_pm"
    assert got["DOWN"] == ("opc_down", 0)
    assert got["GONE"] == ("offline", None)


def test_latest_row_even_without_pm(spark):
    cfg = RunConfig(as_of=ts("2024-01-31 00:00:00"))
    df = rows(spark, [("A", "2024-01-30 20:00:00", 3.0, 20.0), ("A", "2024-01-30 22:00:00", None, 21.0),
                      ("B", "2024-01-30 11:00:00", 3.0, 20.0)])
    got = latest_per_sensor(df, cfg).collect()
    assert [(r["sn"], r["timestamp"].hour, r["pm25"]) for r in got] == [("A", 22, None)]


def test_timeline_matches_status_at_each_hour(spark):
    df = rows(spark, [
        ("A", "2024-01-30 10:00:00", 1.0, 20.0), ("A", "2024-01-30 12:00:00", None, 49.0),
        ("A", "2024-01-30 18:00:00", None, 20.0), ("A", "2024-01-30 20:00:00", None, 20.0),
        ("B", "2024-01-30 16:00:00", None, 20.0), ("B", "2024-01-30 23:30:00", 2.0, 20.0),
    ])
    start, end = ts("2024-01-30 11:00:00"), ts("2024-01-31 00:00:00")
    line = {(r["sn"], r["t"]): (r["status"], r["pm_24h"], r["last_seen"])
            for r in status_timeline(df, start, end).collect()}
    t = start
    while t <= end:
        cfg = RunConfig(as_of=t)
        past = df.where(df.timestamp <= t.replace(tzinfo=None))
        for r in sensor_status(past, cfg).collect():
            assert line[(r["sn"], t.replace(tzinfo=None))] == (r["status"], r["pm_24h"], r["last_seen"])
        t += dt.timedelta(hours=1)
