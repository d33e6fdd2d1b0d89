"""Current-state jobs over the refreshed minute store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plumeline.config import UTC
from pyspark.sql import functions as F

from plumeline.functions import as_of_lit, ts_text
from plumeline.operators import status as S
from plumeline.operators.merge import MV, as_state, landed_state
from plumeline.plans.fleet import DEFAULT, guarded_readings, refreshed_minutes, tables
from plumeline.schemas import MINUTE_COLUMNS

# Hour ends replayed by the status timeline: the whole span of the landing.
TIMELINE_START = dt.datetime(2025, 5, 1, 1, tzinfo=UTC)
TIMELINE_END = dt.datetime(2025, 6, 1, 0, tzinfo=UTC)


def status_of_refreshed(t, cfg=DEFAULT) -> DataFrame:
    """Current status over the refreshed store, from one pass over stored and landed rows.

    Only minutes that the trailing windows reach are merged one by one. All older
    rows of a sensor fall into one group, of which just the newest time counts.
    """
    since = as_of_lit(cfg.as_of) - F.expr(f"INTERVAL {max(cfg.day_h, cfg.recent_h, cfg.stale_h)} HOURS")
    landed = landed_state(guarded_readings(t, cfg, dedupe=False), cfg.as_of, MINUTE_COLUMNS)
    rows = as_state(t.minutes, MINUTE_COLUMNS).unionByName(landed)
    merged = rows.groupBy("sn", F.when(F.col("timestamp") >= since, F.col("timestamp")).alias("_minute")).agg(
        F.max("timestamp").alias("timestamp"), *[F.max_by(c, MV).alias(c) for c in ("pm25", "temp")])
    return S.sensor_status(merged, cfg)


def sensor_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each reporting sensor's health at the run time."""
    return status_of_refreshed(tables(spark, folder), DEFAULT)


def latest_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The newest whole reading per sensor in the last 12 hours, time as text."""
    latest = S.latest_per_sensor(refreshed_minutes(tables(spark, folder), DEFAULT), DEFAULT)
    return latest.withColumn("timestamp", ts_text("timestamp"))


def store_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading, rows and sensors of the refreshed store."""
    return S.store_span(refreshed_minutes(tables(spark, folder), DEFAULT))


def status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The status rule replayed at every hour end of the span."""
    readings = refreshed_minutes(tables(spark, folder), DEFAULT)
    return S.status_timeline(readings, TIMELINE_START, TIMELINE_END, DEFAULT)


def service_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Active sensors that need a site visit, a service call or an investigation."""
    t = tables(spark, folder)
    return S.service_worklist(t.roster, refreshed_minutes(t, DEFAULT), DEFAULT)


def fleet_roster_check(spark: SparkSession, folder: str) -> DataFrame:
    """Roster against readings: silent, retired and unknown serials."""
    t = tables(spark, folder)
    return S.fleet_roster_check(t.roster, refreshed_minutes(t, DEFAULT))
