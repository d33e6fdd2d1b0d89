"""What the jobs leave behind: the hourly table, its calibration, rejected records, fetched data, the status table."""

from __future__ import annotations

import json
import tempfile

import pytest

from plumeline.config import RunConfig
from plumeline.operators.calibration import CurveSheetError, load_curves
from plumeline.plans.calibration import calibrate_table
from plumeline.plans.hourly import build_hourly_table
from plumeline.plans.ingest import IngestFailed, fetch_and_ingest, rejected_path
from plumeline.schemas import MINUTE_COLUMNS, MINUTE_SCHEMA
from plumeline.sources.store import latest_version, read_store, write_version
from plumeline.sources.tables import read_curve_sheet
from tests.conftest import ts

CFG = RunConfig()
ROSTER = "sn string, retired_at timestamp"


def minute(sn, when, **values):
    row = {c: None for c in MINUTE_COLUMNS} | {"sn": sn, "timestamp": ts(when), "ingested_at": ts(when)} | values
    return tuple(row[c] for c in MINUTE_COLUMNS)


def sheet_file(text: str) -> str:
    path = f"{tempfile.mkdtemp(prefix='plumeline-sheet-')}/curves.csv"
    with open(path, "w") as f:
        f.write(text)
    return path


def test_sheet_keeps_quoted_text_and_file_order(spark):
    rows = read_curve_sheet(spark, sheet_file(  # a made-up sheet
        'sensor_id,pollutant,b_intercept,b_pm25_raw,site,notes\n'
        'S02,PM2.5,1.5,0.5,,"weak, see ""notes"""\nS01,O3,-0.25,NA,Roof,\nS01,O3,2,,NA,"two\nlines"\n')).orderBy("line_no").collect()
    assert [(r.line_no, r.sensor_id, r.b_intercept, r.b_pm25_raw, r.site, r.notes) for r in rows] == [
        (1, "S02", 1.5, 0.5, "", 'weak, see "notes"'), (2, "S01", -0.25, None, "Roof", ""), (3, "S01", 2.0, None, None, "two\nlines")]
    with pytest.raises(CurveSheetError):
        read_curve_sheet(spark, sheet_file("sensor_id,pollutant\nS01,O3\n"))


def test_hourly_table_is_replaced_then_calibrated(spark):
    path = f"{tempfile.mkdtemp(prefix='plumeline-hourly-')}/sensor_hourly"
    old = spark.createDataFrame([minute("S09", "2025-05-01 10:00:00", pm25=1.0)], MINUTE_SCHEMA)
    new = spark.createDataFrame([minute("S01", "2025-05-02 10:00:00", o3=40.0), minute("S01", "2025-05-03 10:01:00", o3=20.0)], MINUTE_SCHEMA)
    build_hourly_table(spark, old, path)
    assert {(r.sn, r.pm_status) for r in build_hourly_table(spark, new, path).collect()} == {("S01", "opc_down")}
    sheet = spark.createDataFrame([(1, "S01", "O3", 0.5, 2.0)], "line_no long, sensor_id string, pollutant string, b_intercept double, b_o3_ppm double")
    got = calibrate_table(spark, path, load_curves(sheet)).orderBy("hour_utc").collect()
    assert [(r.sn, r.o3, r.pm25_cal) for r in got] == [("S01", 40.0, None), ("S01", 20.0, None)]
    assert [r.o3_cal for r in got] == pytest.approx([0.58, 0.54])


def vendor(sn, day, endpoint):
    """A made-up vendor: one sensor answers, the others are unreachable."""
    if sn != "S01":
        raise ConnectionError("unreachable")
    return json.dumps([{"sn": sn, "timestamp": f"{day}T00:00:00Z", "pm25": 2.0}, {"sn": sn, "timestamp": "soon"}])


def test_fetched_days_reach_the_store(spark):
    root = tempfile.mkdtemp(prefix="plumeline-fetched-")
    store, quick = f"{root}/sensor_data", {"wait_s": 0.0, "attempts": 1, "concurrency": 2}
    roster = spark.createDataFrame([("S01", None), ("S02", None), ("S03", None)], ROSTER)
    with pytest.warns(UserWarning, match="degraded"):
        result = fetch_and_ingest(spark, roster, vendor, f"{root}/landing", store, CFG, **quick)
    days = CFG.window_days()
    assert result.touched_days and set(result.touched_days) == set(days)
    assert (result.health["rows"], result.health["failures"], result.health["health"]) == (len(days), 2 * len(days), "degraded")
    assert {(r.sn, r.timestamp.date(), r.pm25) for r in read_store(spark, store, MINUTE_SCHEMA).collect()} == {("S01", d, 2.0) for d in days}
    account = {(r.sn, r.attempts, r.ok, r.n_records, r.n_rows, r.n_new, r.n_known) for r in result.requests.collect()}
    assert account == {("S01", 1, True, 2, 1, 1, 0), ("S02", 1, False, None, 0, 0, 0), ("S03", 1, False, None, 0, 0, 0)}
    rejected = spark.read.parquet(rejected_path(store)).collect()
    assert len(rejected) == len(days) and {(r.reason, r.raw_timestamp) for r in rejected} == {("invalid", "soon")}
    with pytest.raises(IngestFailed):
        fetch_and_ingest(spark, roster.where("sn != 'S01'"), vendor, f"{root}/landing", store, CFG, **quick)
    assert read_store(spark, store, MINUTE_SCHEMA).count() == len(days)


def test_an_unfinished_version_is_not_read(spark):
    path = f"{tempfile.mkdtemp(prefix='plumeline-version-')}/status"
    assert latest_version(spark, path) is None
    write_version(spark, spark.range(1), path)
    write_version(spark, spark.range(2), path)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/000000002-crashed")
    assert spark.read.parquet(latest_version(spark, path)).count() == 2
