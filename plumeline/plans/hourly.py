"""Hourly jobs over the stored minute table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from plumeline.config import UTC, RunConfig
from plumeline.operators import hourly as H
from plumeline.operators.fetch import active_sensors
from plumeline.plans.fleet import DEFAULT, tables
from plumeline.session import run_folder
from plumeline.sources.store import read_store, replace_days

log = logging.getLogger(__name__)

# The stored minute table's span: 2025-05-01 through 2025-05-25, hour starts.
GRID_START = dt.datetime(2025, 5, 1, 0, tzinfo=UTC)
GRID_END = dt.datetime(2025, 5, 25, 23, tzinfo=UTC)


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-hours of the stored minutes: counts, means, hottest minute, coordinates."""
    return H.hourly_rollup(tables(spark, folder).minutes)


def day_pm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 values per sensor and UTC day."""
    return H.day_pm_counts(tables(spark, folder).minutes)


def report_statuses(hourly: DataFrame) -> None:
    """Log the hours per PM status."""
    log.info("hours per status: %s", {r.pm_status: r.hours for r in H.status_histogram(hourly).collect()})


def build_hourly_table(spark: SparkSession, readings: DataFrame, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Replace the hourly table at ``path``, partitioned by UTC day, report its statuses and return what was written."""
    rows = H.hourly_qc(readings, cfg)
    replace_days(spark, rows, path, time_col="hour_utc", whole=True)
    written = read_store(spark, path, rows.schema)
    report_statuses(written)
    return written


def hourly_qc(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled hourly table, written and read back: each sensor-hour's PM2.5 and why it is missing."""
    return build_hourly_table(spark, tables(spark, folder).minutes, f"{run_folder(spark, 'hourly')}/sensor_hourly")


def status_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per hourly PM status, largest first."""
    return H.status_histogram(H.hourly_qc(tables(spark, folder).minutes, DEFAULT))


def gap_filled(spark: SparkSession, folder: str, start: dt.datetime = GRID_START,
               end: dt.datetime = GRID_END) -> DataFrame:
    t = tables(spark, folder)
    sensors = active_sensors(t.roster).unionByName(t.minutes.select("sn"))
    return H.hourly_gap_fill(H.hourly_qc(t.minutes, DEFAULT), sensors, start, end)


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor times every hour of the store's span, with 'offline' for empty hours."""
    return gap_filled(spark, folder)


def sensor_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness per sensor-day."""
    t = tables(spark, folder)
    return H.sensor_day_coverage(H.hourly_qc(t.minutes, DEFAULT))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive non-ok hours with one reason, over the gap-filled grid."""
    return H.outage_episodes(gap_filled(spark, folder))


def pm_availability_by_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Share of minutes with PM2.5 per degree of enclosure temperature."""
    return H.pm_availability_by_temp(tables(spark, folder).minutes)


def channel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sensor's stored minutes with a value, channel by channel."""
    return H.channel_coverage(tables(spark, folder).minutes)
