"""Hourly rollup and the reason for missing particulate readings.

The rollup aggregates on ``(sn, hour)`` with map-side combining; the day
context is a window over the (small) hourly rows, partitioned by sensor-day,
so a label depends only on its own sensor-day and touched days can be
relabelled on their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import utc_day, utc_hour
from plumeline.schemas import HOURLY_COLUMNS, LABELLED_HOURLY_COLUMNS

MEAN_COLUMNS = ("pm25", "pm10", "pm1", "o3", "co", "no2", "rh", "temp")
PM_STATUSES = ("ok", "opc_down", "thermal_cutoff", "no_pm")


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """One row per sensor-hour with rows: counts, NULL-skipping means, hottest minute, coordinates.

    Each coordinate is the value at the earliest minute of the hour where that
    coordinate is known, chosen separately. ``no`` is not rolled up.
    """
    ts = F.col("timestamp")
    aggs = [F.count(F.lit(1)).alias("n_obs"), F.count("pm25").alias("n_pm25")]
    aggs += [F.avg(c).alias(c) for c in MEAN_COLUMNS]
    aggs += [F.max("temp").alias("temp_max")]
    aggs += [F.min_by(c, F.when(F.col(c).isNotNull(), ts)).alias(c) for c in ("geo_lat", "geo_lon")]
    return (
        readings.select("sn", "timestamp", "geo_lat", "geo_lon", *MEAN_COLUMNS)
        .groupBy("sn", utc_hour(ts).alias("hour_utc"))
        .agg(*aggs)
        .select(*HOURLY_COLUMNS)
    )


def day_pm_counts(readings: DataFrame) -> DataFrame:
    """PM2.5 values per sensor and UTC day (0 when every value is NULL)."""
    return readings.groupBy("sn", utc_day("timestamp").alias("day")).agg(F.count("pm25").alias("n_pm25_day"))


def pm_status(n_pm25: Column, day_has_pm: Column, temp_max: Column, thermal_c: float = RunConfig.thermal_c) -> Column:
    """Why an hour has or lacks PM2.5, the first match of: ok, opc_down, thermal_cutoff, no_pm."""
    return (
        F.when(n_pm25 > 0, "ok")
        .when(~day_has_pm, "opc_down")
        .when(temp_max >= F.lit(thermal_c), "thermal_cutoff")
        .otherwise("no_pm")
    )


def label_hours(hourly: DataFrame, thermal_c: float = RunConfig.thermal_c, min_obs: int = RunConfig.min_obs) -> DataFrame:
    """Add ``pm_status`` (first match wins) and ``hour_complete`` to rolled-up hours.

    ok: the hour has a PM2.5 value; opc_down: the sensor has none all UTC day,
    however hot; thermal_cutoff: hottest minute >= thermal_c; otherwise no_pm.
    ``hour_complete`` counts rows, not PM values, and never filters.
    """
    day = Window.partitionBy("sn", "_day")
    status = pm_status(F.col("n_pm25"), F.sum("n_pm25").over(day) > 0, F.col("temp_max"), thermal_c)
    return (
        hourly.withColumn("_day", utc_day("hour_utc"))
        .withColumn("pm_status", status)
        .withColumn("hour_complete", F.col("n_obs") >= F.lit(min_obs))
        .select(*LABELLED_HOURLY_COLUMNS)
    )


def hourly_qc(readings: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The labelled hourly table of a minute table."""
    return label_hours(hourly_rollup(readings), cfg.thermal_c, cfg.min_obs)


def status_histogram(hourly: DataFrame) -> DataFrame:
    """Hours per ``pm_status``, largest first, ties by status."""
    return (
        hourly.groupBy("pm_status").agg(F.count(F.lit(1)).alias("hours"))
        .orderBy(F.desc("hours"), F.asc("pm_status"))
    )


def hour_span(start: dt.datetime, end: dt.datetime):
    """Every UTC hour start from ``start`` through ``end`` inclusive, as an array column."""
    return F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))


def hourly_gap_fill(hourly: DataFrame, sensors: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Complete sensor-hour grid over ``[start, end]``; hours without rows are ``offline``.

    Each sensor row expands into its own hours (a generator, not a join), and
    the hourly table joins to the grid on the key.
    """
    grid = sensors.select("sn").distinct().select("sn", F.explode(hour_span(start, end)).alias("hour_utc"))
    h = hourly.select("sn", "hour_utc", "n_obs", "n_pm25", "pm25", "rh", "temp_max", "pm_status", "hour_complete")
    j = grid.join(h, ["sn", "hour_utc"], "left")
    have = F.col("pm_status").isNotNull()
    return j.select(
        "sn", "hour_utc",
        F.when(have, F.col("n_obs")).otherwise(F.lit(0).cast("long")).alias("n_obs"),
        F.when(have, F.col("n_pm25")).otherwise(F.lit(0).cast("long")).alias("n_pm25"),
        "pm25", "rh", "temp_max",
        F.when(have, F.col("pm_status")).otherwise(F.lit("offline")).alias("pm_status"),
        F.when(have, F.col("hour_complete")).otherwise(F.lit(False)).alias("hour_complete"),
    )


def sensor_day_coverage(hourly: DataFrame) -> DataFrame:
    """Completeness per sensor-day of a labelled hourly table: rows, PM values, hours reporting,
    complete and ok hours.

    Rows and PM values come from the hourly counts (n_obs and n_pm25 sum to the
    day's rows and PM values), so the minute table is scanned once.
    """
    return (
        hourly.groupBy("sn", utc_day("hour_utc").alias("day"))
        .agg(
            F.sum("n_obs").alias("n_rows"),
            F.sum("n_pm25").alias("n_pm25"),
            F.count(F.lit(1)).alias("n_hours"),
            F.count_if(F.col("hour_complete")).alias("complete_hours"),
            F.count_if(F.col("pm_status") == "ok").alias("ok_hours"),
        )
        .withColumn("pm_share", F.col("n_pm25") / F.col("n_rows"))
        .select("sn", "day", "n_rows", "n_pm25", "pm_share", "n_hours", "complete_hours", "ok_hours")
    )


def outage_episodes(filled: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours of one sensor sharing a non-ok status.

    Gaps and islands: an island's rows share ``hour index - rank within status``.
    Each sensor's window holds its hourly grid rows, bounded by the span's
    hour count whatever the sensor's reporting rate.
    """
    bad = filled.where(F.col("pm_status") != "ok").select("sn", "hour_utc", "pm_status")
    idx = F.floor(F.unix_seconds("hour_utc") / 3600)
    rank = F.row_number().over(Window.partitionBy("sn", "pm_status").orderBy("hour_utc"))
    islands = bad.withColumn("_grp", idx - rank)
    return (
        islands.groupBy("sn", "pm_status", "_grp")
        .agg(F.min("hour_utc").alias("start_hour"), F.max("hour_utc").alias("end_hour"),
             F.count(F.lit(1)).alias("n_hours"))
        .select("sn", F.col("pm_status").alias("status"), "start_hour", "end_hour", "n_hours")
    )


def pm_availability_by_temp(readings: DataFrame) -> DataFrame:
    """Share of minutes with a PM2.5 value per whole degree of enclosure temperature."""
    return (
        readings.where(F.col("temp").isNotNull())
        .groupBy(F.floor("temp").cast("long").alias("temp_bin"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("pm25").alias("n_pm25"))
        .withColumn("availability", F.col("n_pm25") / F.col("n_rows"))
        .orderBy("temp_bin")
    )


COVERAGE_CHANNELS = ("pm25", "pm10", "pm1", "o3", "co", "no2", "no", "rh", "temp")


def channel_coverage(readings: DataFrame) -> DataFrame:
    """Per sensor: minutes, and the share of minutes with a value for each channel.

    The gas board and the optical counter fail independently, so their
    coverage is compared channel by channel.
    """
    n = F.count(F.lit(1))
    return readings.groupBy("sn").agg(
        n.alias("n_rows"), *[(F.count(c) / n).alias(f"{c}_share") for c in COVERAGE_CHANNELS])
