"""The published measurement record: every sensor-hour ever held, with what was measured beside it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import utc_day
from plumeline.operators.calibration import PM25, calibrate_hourly, effective_curves, load_curves
from plumeline.operators.colocation import monitor_current
from plumeline.operators.hourly import hourly_qc
from plumeline.operators.merge import restore, upsert_readings
from plumeline.operators.wind import wind_hourly_circular
from plumeline.plans.archive import readable_archive
from plumeline.plans.fleet import DEFAULT, guarded_readings, refreshed_wind, tables
from plumeline.schemas import MINUTE_COLUMNS
from plumeline.session import checkpoint_root, run_folder

COLUMNS = ("sn", "site", "district", "hour_utc", "n_obs", "hour_complete", "pm_status", "pm25", "pm25_cal", "pm25_curve", "o3_cal", "rh", "temp",
           "ws_mean", "wd_mean", "ref_pm25", "ref_o3")


def described_hours(hours: DataFrame, curves: DataFrame, roster: DataFrame, wind: DataFrame, monitor: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Labelled sensor-hours with calibrated values, the PM2.5 curve's source, the place, hourly wind and the site's valid monitor values.

    ``wind`` and ``monitor`` are the minute wind store and the monitor's reports. Whatever has no match is NULL; every hour
    stays exactly once. A sensor listed more than once has the place of its latest deployment.
    """
    source = effective_curves(hours.select("sn"), curves, cfg).where(F.col("pollutant") == PM25).select("sn", F.col("source").alias("pm25_curve"))
    place = roster.groupBy("sn").agg(F.max(F.struct("deployed_at", "site", "district")).alias("p")).select("sn", "p.site", "p.district")
    reference = monitor_current(monitor).where("valid").select("site", "hour_utc", F.col("pm25").alias("ref_pm25"), F.col("o3").alias("ref_o3"))
    hourly_wind = wind_hourly_circular(wind).select("sn", "hour_utc", "ws_mean", "wd_mean")
    return (calibrate_hourly(hours, curves, cfg).join(hourly_wind, ["sn", "hour_utc"], "left").join(source, "sn", "left").join(place, "sn", "left")
            .join(reference, ["site", "hour_utc"], "left").select(*COLUMNS))


def publish_hours(spark: SparkSession, hours: DataFrame, path: str) -> DataFrame:
    """Write sensor-hours to a new dataset at ``path``, partitioned by UTC month and sorted by sensor and hour, and read it back."""
    by_month = hours.withColumn("month", F.date_format(utc_day("hour_utc"), "yyyy-MM")).hint("rebalance", "month")
    by_month.sortWithinPartitions("month", "sn", "hour_utc").write.option("compression", "zstd").partitionBy("month").parquet(path)
    return spark.read.schema(by_month.schema).parquet(path).select(*hours.columns)


def research_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor-hour of the store, the archive and the landing log, published as one dataset."""
    t = tables(spark, folder)
    checkpoint_root(spark)
    held = restore(t.minutes.select(*MINUTE_COLUMNS), readable_archive(t), DEFAULT.as_of)
    minutes = upsert_readings(held, guarded_readings(t, DEFAULT, dedupe=False), DEFAULT.as_of)
    hours = hourly_qc(minutes, DEFAULT).checkpoint()
    described = described_hours(hours, load_curves(t.curve_rows), t.roster, refreshed_wind(t, DEFAULT), t.monitor)
    return publish_hours(spark, described, os.path.join(run_folder(spark, "research"), "sensor_hours"))
