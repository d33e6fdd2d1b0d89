"""Ingest jobs: parsing the landing, fetch outcomes, run health, and merging into the stores.

``run_ingest`` is the scheduled job: it rates the run, stops on a failed run,
warns on a degraded one, and merges the window's batch into the
day-partitioned store, replacing only the days the batch touches.
"""

from __future__ import annotations

import datetime as dt
import os
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import as_of_lit, utc_day
from plumeline.operators import fetch as FE
from plumeline.operators import landing_audit as LA
from plumeline.operators.guards import guard_pm as guard_pm_op
from plumeline.operators.guards import guard_wind as guard_wind_op
from plumeline.operators.hourly import hourly_qc as build_hourly
from plumeline.operators.merge import upsert_readings, upsert_wind
from plumeline.plans.fleet import DEFAULT, guarded_readings, guarded_wind, in_window, tables
from plumeline.schemas import LABELLED_HOURLY_COLUMNS, MINUTE_COLUMNS, MINUTE_SCHEMA, WIND_SCHEMA
from plumeline.session import checkpoint_root, run_folder
from plumeline.sources import landing as LD
from plumeline.sources.fetch import FetchFn, fetch_sensor_days, land_fetches
from plumeline.sources.store import days_of, read_store, replace_days, write_days
from plumeline.sources.tables import FleetTables

# The landing's span, for the backlog of sensor-days never fetched.
SPAN_FIRST_DAY = dt.date(2025, 5, 1)
SPAN_LAST_DAY = dt.date(2025, 5, 31)


class IngestFailed(RuntimeError):
    """A run submitted no rows and had failed fetches; it must stop."""


@dataclass(frozen=True)
class Fetched:
    """What one round of fetching gives an ingest."""

    roster: DataFrame
    attempts: DataFrame
    reading_pulls: DataFrame


@dataclass
class IngestResult:
    health: Row
    touched_days: list[dt.date]
    #: Distinct ``sn`` and ``day`` of the merged rows; None if nothing was merged.
    sensor_days: DataFrame | None = None
    #: Per requested sensor-day, rows merged and keys that the store lacked or had (:func:`request_account`).
    requests: DataFrame | None = None


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed minute rows from the processed endpoint's landing log."""
    return LD.parse_readings(tables(spark, folder).reading_pulls)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records dropped for an absent or invalid timestamp, with the reason."""
    return LD.rejected_records(tables(spark, folder).reading_pulls)


def guard_pm(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings with implausible PM values nulled."""
    return guard_pm_op(LD.parse_readings(tables(spark, folder).reading_pulls), DEFAULT.pm_max)


def parse_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Typed wind rows from the raw endpoint's landing log."""
    return LD.parse_wind(tables(spark, folder).wind_pulls)


def guard_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed wind rows with implausible speed and direction nulled."""
    return guard_wind_op(LD.parse_wind(tables(spark, folder).wind_pulls), DEFAULT.ws_max, DEFAULT.wd_max)


def sensor_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every active sensor times every date of the re-pull window."""
    return FE.sensor_day_grid(tables(spark, folder).roster, DEFAULT)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each fetch after its retries."""
    return FE.fetch_outcomes(tables(spark, folder).attempts)


def health_of(t: FleetTables, cfg: RunConfig, endpoint: str = "processed") -> DataFrame:
    landed = guarded_readings(t, cfg) if endpoint == "processed" else guarded_wind(t, cfg)
    return FE.ingest_health(in_window(landed, cfg), FE.fetch_outcomes(t.attempts),
                            FE.sensor_day_grid(t.roster, cfg), endpoint, cfg)


def ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Rate the default run failed, degraded or ok."""
    return health_of(tables(spark, folder), DEFAULT).select("rows", "failures", "grid_pairs", "health")


def wind_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and failed fetches of the wind ingest; a report that never gates the run."""
    t = tables(spark, folder)
    days = DEFAULT.window_days()
    rows = in_window(guarded_wind(t, DEFAULT), DEFAULT).agg(F.count(F.lit(1)).alias("rows"))
    fails = FE.fetch_outcomes(t.attempts).where(
        (F.col("endpoint") == "raw") & F.col("day").between(F.lit(days[0]), F.lit(days[-1])) & ~F.col("ok"))
    f = fails.agg(F.count(F.lit(1)).alias("failures"),
                  F.array_sort(F.collect_set("sn")).alias("failed_sensors"))
    return rows.unionByName(f, allowMissingColumns=True).agg(
        F.max("rows").alias("rows"), F.max("failures").alias("failures"),
        F.max("failed_sensors").alias("failed_sensors"))


def rejected_path(store_path: str) -> str:
    """Where the ingest keeps the records it rejected."""
    return f"{store_path.rstrip('/')}.rejected"


def request_account(batch: DataFrame, store: DataFrame) -> DataFrame:
    """What each requested sensor-day brought: ``n_rows``, and its distinct keys by whether ``store`` has them.

    Columns ``sn`` and ``day`` are those asked for; records can name another sensor or day.
    """
    request = [F.col("requested_sn").alias("sn"), F.col("requested_day").alias("day")]
    keys = batch.groupBy("requested_sn", "requested_day", F.col("sn").alias("_sn"), "timestamp").agg(F.count_distinct("pull_id", "pos").alias("n"))
    known = store.select(F.col("sn").alias("_sn"), "timestamp", F.lit(1).alias("known"))
    return keys.join(known, ["_sn", "timestamp"], "left").groupBy(*request).agg(
        F.sum("n").alias("n_rows"), F.count_if(F.col("known").isNull()).alias("n_new"), F.count("known").alias("n_known"))


def run_ingest(spark: SparkSession, t: FleetTables | Fetched, store_path: str, cfg: RunConfig = DEFAULT,
               on_failed: str = "raise", with_requests: bool = False) -> IngestResult:
    """The scheduled ingest into the day-partitioned store at ``store_path``.

    The window's records are decoded once (a reliable checkpoint in the shared
    folder), then counted, rated and merged from there. Records without a valid
    timestamp are added, with the run's time, to ``<store_path>.rejected``. A failed
    run raises :class:`IngestFailed` (or, with ``on_failed="skip"``, leaves
    the store unchanged); a degraded run warns. Only the touched days of the
    store are read and rewritten. ``with_requests`` adds the account of each requested sensor-day.
    """
    checkpoint_root(spark)
    decoded = in_window(LD.decode_readings(t.reading_pulls), cfg).checkpoint(eager=True)
    rejects = LD.rejects_of(decoded).distinct().withColumn("as_of", as_of_lit(cfg.as_of))
    rejects.write.mode("append").parquet(rejected_path(store_path))
    batch = guard_pm_op(decoded.where(F.col("timestamp").isNotNull()), cfg.pm_max)
    submitted = batch.select("pull_id", "pos").distinct()
    health = FE.ingest_health(submitted, FE.fetch_outcomes(t.attempts), FE.sensor_day_grid(t.roster, cfg),
                              "processed", cfg).first()
    if health["health"] == "failed":
        if on_failed == "raise":
            raise IngestFailed(f"ingest failed: {health['failures']} failed fetches, no rows")
        return IngestResult(health, [])
    if health["health"] == "degraded":
        warnings.warn(f"ingest degraded: {health['failures']} of {health['grid_pairs']} sensor-days failed",
                      stacklevel=2)
    touched = days_of(batch)
    old = read_store(spark, store_path, MINUTE_SCHEMA, touched)
    requests = request_account(batch, old).checkpoint(eager=True) if with_requests else None
    replace_days(spark, upsert_readings(old, batch, cfg.as_of), store_path)
    return IngestResult(health, touched, batch.select("sn", utc_day("timestamp").alias("day")).distinct(), requests)


def fetch_and_ingest(spark: SparkSession, roster: DataFrame, fetch: FetchFn, landing: str, store_path: str,
                     cfg: RunConfig = DEFAULT, requests: DataFrame | None = None, **fetching) -> IngestResult:
    """Fetch every active sensor-day of the re-pull window, land the answers under ``landing`` and ingest them.

    ``fetch(sn, day, endpoint)`` returns a payload as JSON text; ``fetching`` passes retries, waits and concurrency
    to :func:`plumeline.sources.fetch.fetch_sensor_days`. ``requests`` can replace the window's grid by one with further
    columns for ``fetch``. A run without any rows but with failures raises :class:`IngestFailed`.

    The result's ``requests`` have one row per sensor-day: ``attempts``, ``ok``, ``last_error``, ``n_records`` received, ``n_rows`` with a valid
    time, and how many of their distinct keys were new to the store (``n_new``) or known (``n_known``).
    """
    grid = FE.sensor_day_grid(roster, cfg) if requests is None else requests
    attempts, pulls = land_fetches(spark, fetch_sensor_days(grid, fetch, **fetching), landing)
    result = run_ingest(spark, Fetched(roster, attempts, pulls), store_path, cfg, with_requests=True)
    counts = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_rows", "n_new", "n_known")]
    result.requests = FE.fetch_outcomes(attempts).join(result.requests, ["sn", "day"], "left").select(
        "sn", "day", "attempts", "ok", "last_error", "n_records", *counts)
    return result


def run_ingest_wind(spark: SparkSession, t: FleetTables, store_path: str, cfg: RunConfig = DEFAULT) -> Row:
    """Wind ingest into the day-partitioned wind store; failures are reported and never stop the run."""
    checkpoint_root(spark)
    batch = in_window(guarded_wind(t, cfg, dedupe=False), cfg).checkpoint(eager=True)
    submitted = batch.select("pull_id", "pos").distinct()
    health = FE.ingest_health(submitted, FE.fetch_outcomes(t.attempts), FE.sensor_day_grid(t.roster, cfg),
                              "raw", cfg).first()
    if health["failures"]:
        warnings.warn(f"wind ingest: {health['failures']} failed fetches", stacklevel=2)
    touched = days_of(batch)
    old = read_store(spark, store_path, WIND_SCHEMA, touched)
    replace_days(spark, upsert_wind(old, batch, cfg.as_of), store_path)
    return health


def seed_store(df: DataFrame, path: str) -> None:
    """Write a minute or wind table as a day-partitioned store."""
    write_days(df, path)


def _ingested_store(spark: SparkSession, folder: str, cfg: RunConfig) -> DataFrame:
    t = tables(spark, folder)
    store = os.path.join(run_folder(spark, "ingest"), "sensor_data")
    seed_store(t.minutes, store)
    run_ingest(spark, t, store, cfg)
    return read_store(spark, store, MINUTE_SCHEMA).select(*MINUTE_COLUMNS)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The default run's merged minute store (re-pull window of 3 days)."""
    return _ingested_store(spark, folder, DEFAULT)


def repair_gap(spark: SparkSession, folder: str) -> DataFrame:
    """A widened run of 14 days that repairs the store after an outage."""
    return _ingested_store(spark, folder, DEFAULT.with_(days=14))


def ingest_wind(spark: SparkSession, folder: str) -> DataFrame:
    """The default run's merged wind store."""
    t = tables(spark, folder)
    store = os.path.join(run_folder(spark, "ingest-wind"), "sensor_wind")
    seed_store(t.wind, store)
    run_ingest_wind(spark, t, store, DEFAULT)
    return read_store(spark, store, WIND_SCHEMA)


def relabel(spark: SparkSession, store: DataFrame, hourly_path: str, pairs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Relabel the touched sensor-days and replace those days of the hourly table.

    Labels depend only on their own sensor-day, so recomputing whole touched
    sensor-days equals a full rebuild there. Rows of untouched sensors on a
    touched day are recomputed too, since the day partition is rewritten whole.
    """
    days = sorted({r["day"] for r in pairs.select("day").distinct().collect()})
    rows = store.where(utc_day("timestamp").isin(days)) if days else store.where(F.lit(False))
    fresh = build_hourly(rows, cfg)
    replace_days(spark, fresh, hourly_path, time_col="hour_utc", emptied=days)
    return fresh.join(pairs, [fresh.sn == pairs.sn, utc_day(fresh.hour_utc) == pairs.day],
                      "left_semi")


def relabel_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows of the sensor-days the default ingest touched, relabelled after the merge."""
    t = tables(spark, folder)
    run = run_folder(spark, "relabel")
    store, hourly = os.path.join(run, "sensor_data"), os.path.join(run, "sensor_hourly")
    seed_store(t.minutes, store)
    write_days(build_hourly(t.minutes, DEFAULT), hourly, time_col="hour_utc", sort=("sn", "hour_utc"))
    result = run_ingest(spark, t, store, DEFAULT)
    touched, pairs = result.touched_days, result.sensor_days
    merged = read_store(spark, store, MINUTE_SCHEMA, touched)
    relabel(spark, merged, hourly, pairs, DEFAULT)
    h = read_store(spark, hourly, build_hourly(t.minutes, DEFAULT).schema, touched)
    return h.join(pairs, [h.sn == pairs.sn, utc_day(h.hour_utc) == pairs.day], "left_semi").select(
        *LABELLED_HOURLY_COLUMNS)


def pull_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often fetching fails, per sensor and endpoint."""
    a = tables(spark, folder).attempts
    return FE.pull_reliability(a, FE.fetch_outcomes(a))


def fetch_window_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Active sensor-days of the span never fetched successfully."""
    t = tables(spark, folder)
    return FE.fetch_window_backlog(t.roster, FE.fetch_outcomes(t.attempts), SPAN_FIRST_DAY, SPAN_LAST_DAY)


def repull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What re-pulling changes, per sensor-day."""
    return LA.repull_changes(guarded_readings(tables(spark, folder), DEFAULT, dedupe=False))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Readings first landed after the re-pull window had passed."""
    return LA.late_arrivals(guarded_readings(tables(spark, folder), DEFAULT, dedupe=False), DEFAULT.days)


def pm_guard_report(spark: SparkSession, folder: str) -> DataFrame:
    """PM values the plausibility guard removes, per sensor-day and channel."""
    return LA.pm_guard_report(LD.parse_readings(tables(spark, folder).reading_pulls), DEFAULT.pm_max)

