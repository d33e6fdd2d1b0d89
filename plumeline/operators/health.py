"""Daily values as health standards use them, and channels that drift from the rest of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions import utc_day, utc_hour

#: Hours in an ozone period, and how many of them need a value.
PERIOD_HOURS, PERIOD_MINIMUM = 8, 6
DRIFT_CHANNELS = ("pm25", "o3", "no2", "co")


def daily_health_values(calibrated: DataFrame, utc_offset_h: int = 0) -> DataFrame:
    """Mean PM2.5 and the highest 8-hour mean ozone per sensor and local day.

    ``calibrated`` has one row per sensor-hour. Days are those of the hour's start at a fixed offset from UTC, and only days
    with an hour have a row. An ozone period is any eight consecutive clock hours that start in the day, so late ones reach
    into the next, and one may start at an hour without a row. It counts with six values or more.

    Every hour is added to the eight periods that hold it. Periods are then sums over a few rows each, which needs no
    sorted window over a sensor's whole history.
    """
    local_day = lambda hour: utc_day(F.timestamp_seconds(F.unix_seconds(hour) + utc_offset_h * 3600))
    days = calibrated.groupBy("sn", local_day(F.col("hour_utc")).alias("day")).agg(
        F.count("pm25_cal").alias("n_pm25"), F.avg("pm25_cal").alias("pm25_mean"))
    start = F.explode(F.sequence(F.lit(1 - PERIOD_HOURS), F.lit(0)))
    periods = (
        calibrated.where(F.col("o3_cal").isNotNull()).select("sn", "hour_utc", "o3_cal", start.alias("_back"))
        .groupBy("sn", F.timestamp_seconds(F.unix_seconds("hour_utc") + F.col("_back") * 3600).alias("start"))
        .agg(F.count("*").alias("n"), F.avg("o3_cal").alias("o3"))
        .where(F.col("n") >= PERIOD_MINIMUM)
        .groupBy("sn", local_day(F.col("start")).alias("day")).agg(F.count("*").alias("n_o3_periods"), F.max("o3").alias("o3_8h_max"))
    )
    return days.join(periods, ["sn", "day"], "left").select(
        "sn", "day", "n_pm25", "pm25_mean", F.coalesce("n_o3_periods", F.lit(0).cast("long")).alias("n_o3_periods"), "o3_8h_max")


def fleet_drift(readings: DataFrame, least_sensors: int = 3) -> DataFrame:
    """Each sensor's distance from the fleet per UTC day and channel, where no monitor tells what is right.

    The fleet's value of an hour is the median of all sensors' hourly means, if ``least_sensors`` have one. Per sensor, day
    and channel: ``n_hours`` compared, ``median_diff`` (the median of sensor less fleet) and ``minute_range`` (largest
    less smallest minute value in those hours; 0 is a stuck channel). A constant added to all sensors changes neither.

    Minutes are read once; medians are taken over hourly values only, of one hour's fleet and of one sensor's day.
    """
    aggs = [f(c).alias(f"{c}_{name}") for c in DRIFT_CHANNELS for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]
    hours = readings.groupBy("sn", utc_hour("timestamp").alias("hour_utc")).agg(*aggs)
    channels = F.explode(F.array(*(
        F.struct(F.lit(c).alias("channel"), *(F.col(f"{c}_{x}").alias(x) for x in ("mean", "low", "high"))) for c in DRIFT_CHANNELS)))
    values = hours.select("sn", "hour_utc", channels.alias("v")).select("sn", "hour_utc", "v.*").where(F.col("mean").isNotNull())
    fleet = (values.groupBy("hour_utc", "channel").agg(F.median("mean").alias("fleet"), F.count("*").alias("n"))
             .where(F.col("n") >= least_sensors).drop("n"))
    return values.join(fleet, ["hour_utc", "channel"]).groupBy("sn", utc_day("hour_utc").alias("day"), "channel").agg(
        F.count("*").alias("n_hours"), F.median(F.col("mean") - F.col("fleet")).alias("median_diff"),
        (F.max("high") - F.min("low")).alias("minute_range"))
