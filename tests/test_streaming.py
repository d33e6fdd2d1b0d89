"""Streaming refresh: results independent of increments, arrival order and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.operators.hourly import hourly_qc
from plumeline.plans.fleet import refreshed_minutes, refreshed_wind
from plumeline.plans.streams import stream_wind_refresh
from plumeline.schemas import LABELLED_HOURLY_COLUMNS, MINUTE_COLUMNS, MINUTE_SCHEMA, PULL_SCHEMA
from plumeline.sources.store import read_store
from plumeline.sources.tables import FleetTables
from plumeline.streaming.refresh import StreamPaths, _MinuteIncrement, stream_readings, stream_wind

CFG = RunConfig()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _approx(rows):
    """Rows with floats rounded to 9 significant digits: means may differ in the last bit with summation order."""
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows]


def _land(pulls, landing, chunks):
    """Append each chunk as its own file, in the given order (later files arrive later)."""
    for lo, hi in chunks:
        pulls.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i").coalesce(1).write.mode("append").parquet(landing)


def _numbered(pulls):
    return pulls.withColumn("_i", F.ntile(6).over(Window.orderBy("pull_id", "pos")))


def test_increments_and_arrival_order_do_not_matter(spark, sf0001):
    t = FleetTables(spark, sf0001)
    expected = _rows(refreshed_minutes(t, CFG), MINUTE_COLUMNS)
    pulls = _numbered(t.reading_pulls)
    for chunks, per_trigger in (([(1, 7)], 1), ([(4, 7), (1, 4)], 1), ([(6, 7), (5, 6), (1, 5)], 2)):
        root = tempfile.mkdtemp(prefix="plumeline-stream-")
        paths = StreamPaths.under(root, os.path.join(root, "landing"))
        _land(pulls, paths.landing, chunks)
        got = stream_readings(spark, t.minutes, paths, CFG, max_files=per_trigger)
        assert _rows(got, MINUTE_COLUMNS) == expected
        hourly = read_store(spark, paths.hourly, hourly_qc(t.minutes).schema)
        assert _approx(_rows(hourly, LABELLED_HOURLY_COLUMNS)) == _approx(_rows(hourly_qc(got), LABELLED_HOURLY_COLUMNS))
        assert spark.read.parquet(paths.quarantine).count() > 0


def test_resume_after_stop_and_replayed_batch(spark, sf0001):
    t = FleetTables(spark, sf0001)
    expected = _rows(refreshed_minutes(t, CFG), MINUTE_COLUMNS)
    pulls = _numbered(t.reading_pulls)
    root = tempfile.mkdtemp(prefix="plumeline-resume-")
    paths = StreamPaths.under(root, os.path.join(root, "landing"))
    _land(pulls, paths.landing, [(1, 3)])
    stream_readings(spark, t.minutes, paths, CFG)
    _land(pulls, paths.landing, [(3, 7)])
    got = stream_readings(spark, None, paths, CFG)
    assert _rows(got, MINUTE_COLUMNS) == expected
    replay = _MinuteIncrement(spark, paths, CFG)
    replay(spark.read.parquet(paths.landing), 99)
    again = read_store(spark, paths.store, got.schema)
    assert _rows(again, MINUTE_COLUMNS) == expected


def test_wind_stream_equals_full_merge(spark, sf0001):
    t = FleetTables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="plumeline-wind-")
    paths = StreamPaths.under(root, os.path.join(root, "landing"), with_hourly=False)
    _land(_numbered(t.wind_pulls), paths.landing, [(3, 7), (1, 3)])
    got = stream_wind(spark, t.wind, paths, CFG)
    cols = ["sn", "timestamp", "ws", "wd", "ingested_at"]
    assert _rows(got, cols) == _rows(refreshed_wind(t, CFG), cols)


def test_late_pm_relabels_an_opc_down_day(spark):
    base = dt.datetime(2025, 5, 20, 10, tzinfo=dt.timezone.utc)
    stored = []
    for i in range(120):
        r = {c: None for c in MINUTE_COLUMNS}
        r.update(sn="S01", timestamp=base + dt.timedelta(minutes=i), temp=30.0 if i < 60 else 50.0,
                 ingested_at=base)
        stored.append(tuple(r[c] for c in MINUTE_COLUMNS))
    store = spark.createDataFrame(stored, MINUTE_SCHEMA)
    before = {r.hour_utc.hour: r.pm_status for r in hourly_qc(store).collect()}
    assert set(before.values()) == {"opc_down"}
    # A made-up late record for the test: one PM value at 18:00 the same UTC day.
    late = json.dumps({"sn": "S01", "timestamp": "2025-05-20T18:00:00Z", "pm25": 4.0, "met": {"temp": 20}})
    pulls = spark.createDataFrame([(1, 0, "S01", dt.date(2025, 5, 20), base + dt.timedelta(days=4), late)], PULL_SCHEMA)
    root = tempfile.mkdtemp(prefix="plumeline-late-")
    paths = StreamPaths.under(root, os.path.join(root, "landing"))
    pulls.write.parquet(paths.landing)
    got = stream_readings(spark, store, paths, CFG)
    hourly = read_store(spark, paths.hourly, hourly_qc(store).schema)
    after = {r.hour_utc.hour: r.pm_status for r in hourly.collect()}
    assert after == {10: "no_pm", 11: "thermal_cutoff", 18: "ok"}
    assert _rows(hourly, LABELLED_HOURLY_COLUMNS) == _rows(hourly_qc(got), LABELLED_HOURLY_COLUMNS)


def test_landing_log_may_be_a_file_or_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="plumeline-parts-")
    for name in ("wind_minutes", "wind_pulls"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    cols = ["sn", "timestamp", "ws", "wd", "ingested_at"]
    assert _rows(stream_wind_refresh(spark, folder), cols) == _rows(stream_wind_refresh(spark, sf0001), cols)
