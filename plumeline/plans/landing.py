"""Upkeep of the landing log and the stores built from it: withdrawing bad pulls, compacting, and first publications."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import utc_day
from plumeline.operators import corrections as C
from plumeline.operators.guards import guard_pm
from plumeline.operators.hourly import hourly_qc
from plumeline.operators.publication import first_published_hours as first_published
from plumeline.plans.fleet import DEFAULT, guarded_readings, refreshed_minutes, tables
from plumeline.plans.ingest import relabel
from plumeline.schemas import KEY, MINUTE_COLUMNS, MINUTE_SCHEMA
from plumeline.session import checkpoint_root, run_folder
from plumeline.sources.landing import LANDING_KEY, decode_readings, parse_readings
from plumeline.sources.store import days_of, path_exists, read_store, replace_days, write_days

#: The day whose pulls the vendor reported as faulty.
FAULTY_DAY = dt.date(2025, 5, 29)


def withdrawn_path(store_path: str) -> str:
    """Where the records taken out of a store are kept."""
    return f"{store_path.rstrip('/')}.withdrawn"


def _quarantine(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Add landed records to those at ``path``, each once."""
    new = records.dropDuplicates(list(LANDING_KEY))
    if path_exists(spark, path):
        new = new.join(spark.read.schema(records.schema).parquet(path).select(*LANDING_KEY), list(LANDING_KEY), "left_anti")
    new.write.mode("append").parquet(path)


def withdraw_pulls(spark: SparkSession, store_path: str, hourly_path: str, base: DataFrame, pulls: DataFrame, bad: Column,
                   cfg: RunConfig = DEFAULT) -> DataFrame:
    """Take the landed records that ``bad`` picks out of the minute store and relabel the sensor-days they touched.

    ``bad`` is a condition over ``pull_id``, ``pos``, ``requested_sn``, ``requested_day`` and ``pulled_at``; ``base`` is the store before any
    landed record. A minute falls back to its other landed records, else to ``base``, else it goes. The withdrawn records are
    kept in ``<store_path>.withdrawn``. All other minutes keep their rows, and withdrawing again changes nothing.

    Returns, per sensor-day, the minutes that withdrawn records named and what became of them.
    """
    checkpoint_root(spark)
    bad = F.coalesce(bad, F.lit(False))
    _quarantine(spark, pulls.where(bad), withdrawn_path(store_path))
    keys = parse_readings(pulls.where(bad), dedupe=False).select(*KEY).distinct().checkpoint()
    others = guard_pm(parse_readings(pulls.where(~bad), dedupe=False), cfg.pm_max)
    corrected = C.without_withdrawn(keys, base, others, cfg.as_of).checkpoint()
    days = days_of(keys)
    before = read_store(spark, store_path, MINUTE_SCHEMA, days)
    account = C.withdrawal_account(keys, before, corrected).checkpoint()
    rest = before.join(keys, list(KEY), "left_anti")
    replace_days(spark, rest.unionByName(corrected), store_path, emptied=days)
    pairs = keys.select("sn", utc_day("timestamp").alias("day")).distinct()
    relabel(spark, read_store(spark, store_path, MINUTE_SCHEMA, days), hourly_path, pairs, cfg)
    return account


def withdraw_bad_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """What withdrawing the faulty day's pulls does to the refreshed minute store, per sensor-day."""
    t, run = tables(spark, folder), run_folder(spark, "withdraw")
    store, hourly = os.path.join(run, "sensor_data"), os.path.join(run, "sensor_hourly")
    write_days(refreshed_minutes(t, DEFAULT), store)
    write_days(hourly_qc(read_store(spark, store, MINUTE_SCHEMA), DEFAULT), hourly, time_col="hour_utc", sort=("sn", "hour_utc"))
    faulty = utc_day("pulled_at") == F.lit(FAULTY_DAY)
    return withdraw_pulls(spark, store, hourly, t.minutes.select(*MINUTE_COLUMNS), t.reading_pulls, faulty, DEFAULT)


def compact_log(spark: SparkSession, pulls: DataFrame, path: str, quarantine: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the part of a landing log that a rebuild of the minute store needs to ``path``, and records without a valid time to ``quarantine``.

    The minute store built from the compacted log equals that of the whole log. Returns the account per day of the pull.
    """
    checkpoint_root(spark)
    decoded = decode_readings(pulls).select(*LANDING_KEY, "sn", "timestamp").checkpoint()
    C.needed_records(pulls, decoded.where("timestamp is not null")).write.option("compression", "zstd").parquet(path)
    invalid = decoded.where("timestamp is null").select(*LANDING_KEY)
    pulls.join(invalid, list(LANDING_KEY), "left_semi").dropDuplicates(list(LANDING_KEY)).write.parquet(quarantine)
    kept, rejected = (spark.read.schema(pulls.schema).parquet(p) for p in (path, quarantine))
    return C.compaction_account(pulls, rejected, kept)


def compact_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how far the landing log shrinks to what a rebuild of the minute store needs."""
    run = run_folder(spark, "compact")
    return compact_log(spark, tables(spark, folder).reading_pulls, os.path.join(run, "reading_pulls"), os.path.join(run, "rejected"))


def first_published_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor-hour as the dashboard first had it, against its final value and status."""
    t = tables(spark, folder)
    checkpoint_root(spark)
    readings = guarded_readings(t, DEFAULT, dedupe=False).select("sn", "timestamp", "pm25", "temp", "pulled_at", *LANDING_KEY)
    return first_published(readings.checkpoint(), t.reading_pulls, thermal_c=DEFAULT.thermal_c)
