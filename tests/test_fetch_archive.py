"""Run health, fetch outcomes after retries, and the daily archive decision and round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.operators.archive import archive_plan, day_inventory
from plumeline.operators.fetch import fetch_outcomes, rate_health
from plumeline.operators.merge import restore
from plumeline.schemas import ATTEMPT_SCHEMA, MINUTE_COLUMNS, MINUTE_SCHEMA
from plumeline.sources.store import read_store, write_days
from tests.conftest import ts


def test_health_boundaries(spark):
    df = spark.createDataFrame([(0, 1, 60), (0, 0, 60), (5, 30, 60), (5, 31, 60)], "rows long, failures long, g long")
    got = [r[0] for r in df.select(rate_health(F.col("rows"), F.col("failures"), F.col("g"))).collect()]
    assert got == ["failed", "ok", "ok", "degraded"]


def test_fetch_outcomes_groups_retries(spark):
    d = dt.date(2025, 5, 1)
    at = ts("2025-05-01 01:00:00")
    rows = [(1, "A", d, "processed", 1, at, False, "timeout", None), (2, "A", d, "processed", 2, at, False, "503", None),
            (3, "A", d, "processed", 3, at, True, None, 0), (4, "A", d, "processed", 1, at, False, "e1", None),
            (5, "A", d, "processed", 2, at, False, "e2", None), (6, "A", d, "processed", 3, at, False, "e3", None),
            (7, "A", d, "raw", 1, at, True, None, 12)]
    got = {r["first_pull_id"]: (r["attempts"], r["ok"], r["n_records"], r["last_error"])
           for r in fetch_outcomes(spark.createDataFrame(rows, ATTEMPT_SCHEMA)).collect()}
    assert got == {1: (3, True, 0, "503"), 4: (3, False, None, "e3"), 7: (1, True, 12, None)}


def minutes(spark, day, n, last):
    base = dt.datetime.combine(day, dt.time(0, 0), tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        t = base + dt.timedelta(minutes=i) if i < n - 1 else base.replace(hour=last[0], minute=last[1], second=last[2])
        r = {c: None for c in MINUTE_COLUMNS}
        r.update(sn="A", timestamp=t, pm25=float(i), ingested_at=base)
        out.append(tuple(r[c] for c in MINUTE_COLUMNS))
    return out


def test_archive_actions(spark):
    days = [dt.date(2025, 5, d) for d in range(1, 8)]
    rows = minutes(spark, days[0], 10, (22, 59, 59)) + minutes(spark, days[1], 10, (23, 0, 0))
    for d in days[2:6]:
        rows += minutes(spark, d, 10, (23, 30, 0))
    rows += minutes(spark, days[6], 10, (23, 30, 0))
    store = spark.createDataFrame(rows, MINUTE_SCHEMA)
    archived = spark.createDataFrame(
        [(days[2], True, 9), (days[3], True, 10), (days[4], True, 11), (days[5], False, None)],
        "day date, readable boolean, n_archive long")
    plan = archive_plan(day_inventory(store), archived, RunConfig(as_of=ts("2025-05-07 06:00:00")))
    got = [r["action"] for r in plan.collect()]
    assert got == ["skip_incomplete", "write", "replace", "skip_current", "skip_current", "replace", "skip_open"]


def test_archive_round_trip(spark):
    rows = minutes(spark, dt.date(2025, 5, 1), 5, (23, 10, 0)) + minutes(spark, dt.date(2025, 5, 2), 5, (23, 0, 0))
    store = spark.createDataFrame(rows, MINUTE_SCHEMA)
    root = os.path.join(tempfile.mkdtemp(prefix="plumeline-test-"), "archive")
    write_days(store, root, files_per_day=1)
    files = [f for d in os.listdir(root) if d.startswith("day=")
             for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet")]
    assert len(files) == 2
    back = read_store(spark, root, MINUTE_SCHEMA)
    assert sorted(back.collect()) == sorted(store.collect())
    empty = spark.createDataFrame([], MINUTE_SCHEMA)
    restored = restore(empty, back, ts("2025-06-01 00:00:00"))
    assert restored.count() == 10
    assert read_store(spark, os.path.join(root, "missing"), MINUTE_SCHEMA).count() == 0
