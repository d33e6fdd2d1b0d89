"""Daily health values, fleet drift and pollution events over the refreshed minute store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import health as H
from plumeline.operators.calibration import calibrate_hourly, load_curves
from plumeline.operators.events import pollution_events as find_events
from plumeline.operators.hourly import hourly_qc
from plumeline.plans.fleet import DEFAULT, refreshed_minutes, tables
from plumeline.session import checkpoint_root

#: The network's local time, all year.
UTC_OFFSET_H = -7


def daily_health_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM2.5 and the highest 8-hour mean ozone per sensor and local day."""
    t = tables(spark, folder)
    hours = calibrate_hourly(hourly_qc(refreshed_minutes(t, DEFAULT), DEFAULT), load_curves(t.curve_rows), DEFAULT)
    return H.daily_health_values(hours.select("sn", "hour_utc", "pm25_cal", "o3_cal").checkpoint(), UTC_OFFSET_H)


def fleet_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's hourly values against the fleet's median, per day and channel."""
    return H.fleet_drift(refreshed_minutes(tables(spark, folder), DEFAULT))


def pollution_events(spark: SparkSession, folder: str) -> DataFrame:
    """The network's pollution events, joined through neighbouring sensors and hours."""
    t = tables(spark, folder)
    checkpoint_root(spark)
    hours = calibrate_hourly(hourly_qc(refreshed_minutes(t, DEFAULT), DEFAULT), load_curves(t.curve_rows), DEFAULT)
    return find_events(hours, t.roster)
