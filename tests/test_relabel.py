"""Relabelling touched sensor-days rewrites only their day partitions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from plumeline.config import RunConfig
from plumeline.operators.hourly import hourly_qc
from plumeline.plans.ingest import relabel
from plumeline.schemas import MINUTE_COLUMNS, MINUTE_SCHEMA
from plumeline.sources.store import read_store, write_days
from tests.conftest import ts


def minutes(spark, items):
    out = []
    for sn, t, pm25 in items:
        r = {c: None for c in MINUTE_COLUMNS}
        r.update(sn=sn, timestamp=ts(t), pm25=pm25, temp=20.0, ingested_at=ts("2025-05-01 00:00:00"))
        out.append(tuple(r[c] for c in MINUTE_COLUMNS))
    return spark.createDataFrame(out, MINUTE_SCHEMA)


def test_only_touched_days_are_rewritten(spark):
    before = minutes(spark, [("A", "2025-05-01 10:00:00", None), ("A", "2025-05-02 10:00:00", None)])
    path = os.path.join(tempfile.mkdtemp(prefix="plumeline-relabel-"), "hourly")
    write_days(hourly_qc(before), path, time_col="hour_utc", sort=("sn", "hour_utc"))
    untouched = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "day=2025-05-01", "*.parquet"))}
    after = minutes(spark, [("A", "2025-05-01 10:00:00", None), ("A", "2025-05-02 10:00:00", None),
                            ("A", "2025-05-02 18:00:00", 4.0)])
    pairs = spark.createDataFrame([("A", dt.date(2025, 5, 2))], "sn string, day date")
    relabel(spark, after, path, pairs, RunConfig())
    assert {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "day=2025-05-01", "*.parquet"))} == untouched
    got = {(r.hour_utc.day, r.hour_utc.hour): r.pm_status
           for r in read_store(spark, path, hourly_qc(before).schema).collect()}
    assert got == {(1, 10): "opc_down", (2, 10): "no_pm", (2, 18): "ok"}
