"""One whole scheduled run, in order: restore if empty, ingest, gate, wind, hourly, calibrate, archive, publish.

Every step takes the same ``as_of`` and re-pull window. The stores live in
day-partitioned folders (``RunPaths``); a rerun with the same inputs changes
nothing but ``ingested_at``.
"""

from __future__ import annotations

import datetime as dt
import os
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.operators import archive as A
from plumeline.operators.calibration import calibrate_hourly, load_curves
from plumeline.operators.hourly import hourly_qc
from plumeline.operators.merge import restore
from plumeline.plans.archive import archive_listing, readable_archive, run_archive
from plumeline.plans.calibration import report_coverage
from plumeline.plans.exports import publish
from plumeline.plans.fleet import DEFAULT, tables
from plumeline.plans.hourly import report_statuses
from plumeline.plans.ingest import run_ingest, run_ingest_wind, seed_store
from plumeline.schemas import CALIBRATED_HOURLY_COLUMNS, CALIBRATED_HOURLY_SCHEMA, MINUTE_SCHEMA, WIND_SCHEMA
from plumeline.session import run_folder
from plumeline.sources.store import current_commit, day_versions, read_store, replace_days, write_days
from plumeline.sources.tables import FleetTables

SUMMARY = "health string, rows long, failures long, n_hours long, n_pm25_cal long, n_o3_cal long, " \
          "days_written long, days_replaced long, days_skipped long, feed_rows long"


@dataclass(frozen=True)
class RunPaths:
    """Folders of a deployment: minute store, wind store, hourly table, archive, published extracts."""

    store: str
    wind: str
    hourly: str
    archive: str
    out: str

    @classmethod
    def under(cls, root: str) -> "RunPaths":
        names = ("sensor_data", "sensor_wind", "sensor_hourly", "archive", "out")
        return cls(*(os.path.join(root, n) for n in names))


def restore_if_empty(spark: SparkSession, paths: RunPaths, cfg: RunConfig = DEFAULT) -> int:
    """Rebuild a missing or empty store from the archive before any ingest; returns rows inserted."""
    store = read_store(spark, paths.store, MINUTE_SCHEMA)
    if store.limit(1).count() > 0:
        return 0
    archive = read_store(spark, paths.archive, MINUTE_SCHEMA, skip_unreadable=True)
    return replace_days(spark, restore(store, archive, cfg.as_of), paths.store).count()


def update_hourly(spark: SparkSession, curve_sheet: DataFrame, paths: RunPaths, cfg: RunConfig = DEFAULT) -> list[dt.date]:
    """Label and calibrate the days whose minutes changed since the hourly table was last written; returns these days.

    The table's commit notes which version of each day's minutes it was made from, with a digest of the curve sheet and the
    rules applied. So a run that was cut off is made up for by the next, and a new sheet or rule rebuilds the whole table.
    An hour's label and values depend on no other day, so the result equals a full rebuild.
    """
    minutes = day_versions(spark, paths.store)
    sheet = curve_sheet.agg(F.sum(F.xxhash64(*curve_sheet.columns).cast("decimal(38,0)"))).first()[0]
    rules = f"{sheet} {cfg.thermal_c} {cfg.min_obs} {cfg.excluded} {cfg.force_pool} {cfg.pool_id}"
    before = current_commit(spark, paths.hourly).note
    whole = before.get("rules") != rules
    known = {} if whole else before["minutes"]
    changed = sorted(dt.date.fromisoformat(d) for d, v in minutes.items() if known.get(d) != v)
    if changed or whole:
        rows = calibrate_hourly(hourly_qc(read_store(spark, paths.store, MINUTE_SCHEMA, changed), cfg), curve_sheet, cfg)
        replace_days(spark, rows, paths.hourly, time_col="hour_utc", whole=whole, note={"rules": rules, "minutes": minutes})
    return changed


def refresh(spark: SparkSession, t: FleetTables, paths: RunPaths, archived: DataFrame | None = None,
            cfg: RunConfig = DEFAULT) -> dict:
    """Run every stage against the stores in ``paths``; returns the run summary.

    ``archived`` lists the archive's day files (day, readable, n_archive);
    by default the archive folder is listed. A failed ingest stops the run
    after the gate with no further output.
    """
    restored = restore_if_empty(spark, paths, cfg)
    if restored:
        warnings.warn(f"store was empty; restored {restored} rows from the archive", stacklevel=2)
    result = run_ingest(spark, t, paths.store, cfg, on_failed="skip")
    health = result.health
    summary = {"health": health["health"], "rows": health["rows"], "failures": health["failures"]}
    if health["health"] == "failed":
        warnings.warn("ingest failed; the run stops after the gate", stacklevel=2)
        return {**summary, **{k: None for k in ("n_hours", "n_pm25_cal", "n_o3_cal", "days_written",
                                                "days_replaced", "days_skipped", "feed_rows")}}
    run_ingest_wind(spark, t, paths.wind, cfg)
    readings = read_store(spark, paths.store, MINUTE_SCHEMA)
    update_hourly(spark, load_curves(t.curve_rows), paths, cfg)
    hourly = read_store(spark, paths.hourly, CALIBRATED_HOURLY_SCHEMA).select(*CALIBRATED_HOURLY_COLUMNS)
    report_statuses(hourly)
    cov = report_coverage(hourly)
    if archived is None:
        archived = archive_listing(spark, paths.archive)
    plan = run_archive(spark, readings, paths.archive, archived, cfg,
                       read_days=lambda days: read_store(spark, paths.store, MINUTE_SCHEMA, days))
    acts = A.action_counts(plan).first()
    pub = publish(spark, readings, hourly, read_store(spark, paths.wind, WIND_SCHEMA), paths.out, cfg)
    return {**summary, "n_hours": cov["n_hours"], "n_pm25_cal": cov["n_pm25_cal"], "n_o3_cal": cov["n_o3_cal"],
            "days_written": acts["days_written"], "days_replaced": acts["days_replaced"],
            "days_skipped": acts["days_skipped"], "feed_rows": pub.counts["app_feed"]}


def refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over the folder's tables, summarised in one row."""
    t = tables(spark, folder)
    paths = RunPaths.under(run_folder(spark, "refresh"))
    seed_store(t.minutes, paths.store)
    seed_store(t.wind, paths.wind)
    write_days(readable_archive(t), paths.archive, files_per_day=1)
    archived = A.archived_counts(t.archive_files, readable_archive(t))
    s = refresh(spark, t, paths, archived, DEFAULT)
    cols = [c.split()[0] for c in SUMMARY.split(", ")]
    return spark.createDataFrame([tuple(s[c] for c in cols)], SUMMARY)

