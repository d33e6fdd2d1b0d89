"""Extract files, the manifest, the archive layout, and rerunning a whole scheduled run."""

from __future__ import annotations

import glob
import gzip
import json
import os
import tempfile

from plumeline.config import RunConfig
from plumeline.operators import archive as A
from plumeline.operators.calibration import calibrate_hourly, load_curves
from plumeline.operators.hourly import hourly_qc
from plumeline.plans.archive import archive_listing, readable_archive
from plumeline.plans.exports import publish
from plumeline.plans.ingest import seed_store
from plumeline.plans.refresh import RunPaths, refresh, restore_if_empty
from plumeline.schemas import MINUTE_SCHEMA, WIND_SCHEMA
from plumeline.sources.sinks import write_csv
from plumeline.sources.store import read_store, write_days
from plumeline.sources.tables import FleetTables
from tests.conftest import ts


def _single(path, pattern):
    files = glob.glob(os.path.join(path, pattern))
    assert len(files) == 1, files
    return files[0]


def test_csv_keeps_midnight_and_writes_na(spark):
    df = spark.createDataFrame([("S01", ts("2024-01-10 00:00:00"), None), ("S00", ts("2024-01-10 12:30:00"), 1.5)],
                               "sn string, timestamp timestamp, pm25 double")
    out = os.path.join(tempfile.mkdtemp(prefix="plumeline-csv-"), "latest.csv")
    assert write_csv(df, out, ["sn"]) == 2
    lines = open(_single(out, "part-*.csv")).read().splitlines()
    assert lines == ["sn,timestamp,pm25", "S00,2024-01-10 12:30:00,1.5", "S01,2024-01-10 00:00:00,NA"]


def test_publish_writes_every_artifact_and_the_manifest_last(spark, sf0001):
    t = FleetTables(spark, sf0001)
    cfg = RunConfig()
    out = tempfile.mkdtemp(prefix="plumeline-pub-")
    hourly = calibrate_hourly(hourly_qc(t.minutes), load_curves(t.curve_rows), cfg)
    pub = publish(spark, t.minutes, hourly, t.wind, out, cfg)
    for name in cfg.artifacts:
        assert os.path.isdir(os.path.join(out, name)), name
    manifest_file = _single(os.path.join(out, "manifest.json"), "part-*")
    objs = [json.loads(x) for x in open(manifest_file).read().splitlines() if x.strip()]
    assert len(objs) == 1 and objs[0]["artifacts"] == list(cfg.artifacts)
    assert objs[0]["feed_rows"] == pub.counts["app_feed"]
    newest_other = max(os.path.getmtime(f) for n in cfg.artifacts for f in glob.glob(os.path.join(out, n, "part-*")))
    assert os.path.getmtime(manifest_file) >= newest_other
    with gzip.open(glob.glob(os.path.join(out, "app_feed.csv.gz", "part-*"))[0], "rt") as fh:
        assert fh.readline().startswith("sn,timestamp,geo_lat,geo_lon,co,no,no2,o3,pm1,pm10,pm25,rh,temp")


def test_archive_day_files_are_single_and_sorted(spark, sf0001):
    t = FleetTables(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(prefix="plumeline-arch-"), "archive")
    write_days(t.minutes, root, files_per_day=1)
    for day_dir in glob.glob(os.path.join(root, "day=*")):
        f = _single(day_dir, "*.parquet")
        rows = [(r.sn, r.timestamp) for r in spark.read.parquet(f).select("sn", "timestamp").collect()]
        assert rows == sorted(rows)


def test_rerun_changes_nothing_but_ingested_at(spark, sf0001):
    t = FleetTables(spark, sf0001)
    cfg = RunConfig()
    paths = RunPaths.under(tempfile.mkdtemp(prefix="plumeline-run-"))
    seed_store(t.minutes, paths.store)
    seed_store(t.wind, paths.wind)
    write_days(readable_archive(t), paths.archive, files_per_day=1)
    listing = A.archived_counts(t.archive_files, readable_archive(t))
    first = refresh(spark, t, paths, listing, cfg)
    cols = [c for c in MINUTE_SCHEMA.fieldNames() if c != "ingested_at"]
    store1 = sorted(read_store(spark, paths.store, MINUTE_SCHEMA).select(*cols).collect())
    second = refresh(spark, t, paths, None, cfg)
    store2 = sorted(read_store(spark, paths.store, MINUTE_SCHEMA).select(*cols).collect())
    assert store1 == store2
    assert {k: v for k, v in first.items() if not k.startswith('days_')} == {
        k: v for k, v in second.items() if not k.startswith('days_')}
    assert second['days_written'] == 0 and second['days_replaced'] == 0
    wind = read_store(spark, paths.wind, WIND_SCHEMA)
    assert wind.count() == wind.select("sn", "timestamp").distinct().count()


def test_archive_listing_marks_unreadable_days(spark, sf0001):
    t = FleetTables(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(prefix="plumeline-list-"), "archive")
    write_days(t.minutes, root, files_per_day=1)
    days = sorted(os.listdir(root))
    days = [d for d in days if d.startswith("day=")]
    victim = os.path.join(root, days[0])
    for f in glob.glob(os.path.join(victim, "*.parquet")):
        with open(f, "wb") as fh:
            fh.write(b"this is not parquet")  # a corrupted day file, made up for the test
    got = {r.day.isoformat(): (r.readable, r.n_archive) for r in archive_listing(spark, root).collect()}
    assert got[days[0][4:]] == (False, None)
    assert all(v[0] and v[1] > 0 for k, v in got.items() if k != days[0][4:])
    assert archive_listing(spark, os.path.join(root, "none")).count() == 0


def test_restore_into_empty_store(spark, sf0001):
    t = FleetTables(spark, sf0001)
    paths = RunPaths.under(tempfile.mkdtemp(prefix="plumeline-restore-"))
    write_days(readable_archive(t), paths.archive, files_per_day=1)
    n = restore_if_empty(spark, paths)
    assert n == readable_archive(t).count()
    assert restore_if_empty(spark, paths) == 0
