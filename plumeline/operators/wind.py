"""Wind at its native one-minute grain: circular hourly means and roses.

Directions are circular, so they are averaged as unit vectors, never as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions import sector16, speed_class, utc_hour

TINY = 1e-12


def complete_wind(wind: DataFrame) -> DataFrame:
    """Rows with both speed and direction."""
    return wind.where(F.col("ws").isNotNull() & F.col("wd").isNotNull())


def wind_hourly_circular(wind: DataFrame) -> DataFrame:
    """Per sensor-hour: rows, mean speed, circular mean direction in [0, 360) and resultant length."""
    rad = F.radians("wd")
    g = complete_wind(wind).groupBy("sn", utc_hour("timestamp").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("ws").alias("ws_mean"),
        F.avg(F.sin(rad)).alias("_s"), F.avg(F.cos(rad)).alias("_c"),
    )
    s, c = F.col("_s"), F.col("_c")
    deg = F.pmod(F.degrees(F.atan2(s, c)), F.lit(360.0))
    deg = F.when(deg >= 360.0, deg - 360.0).otherwise(deg)
    wd_mean = F.when((F.abs(s) <= TINY) & (F.abs(c) <= TINY), F.lit(None).cast("double")).otherwise(deg)
    resultant = F.least(F.sqrt(s * s + c * c), F.lit(1.0))
    return g.select("sn", "hour_utc", "n", "ws_mean", wd_mean.alias("wd_mean"), resultant.alias("resultant"))


def wind_rose(wind: DataFrame) -> DataFrame:
    """Share of each sensor's minutes by direction sector and speed class."""
    g = complete_wind(wind).groupBy("sn", sector16("wd").alias("sector"), speed_class("ws").alias("speed_class")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("sn"))
    return g.withColumn("share", F.col("n") / total).select("sn", "sector", "speed_class", "n", "share")


def pollution_rose(readings: DataFrame, wind: DataFrame) -> DataFrame:
    """PM2.5 by wind sector per sensor, pairing minutes on equal (sn, timestamp)."""
    r = readings.where(F.col("pm25").isNotNull()).select("sn", "timestamp", "pm25")
    w = complete_wind(wind).select("sn", "timestamp", "ws", "wd")
    return (
        r.join(w, ["sn", "timestamp"])
        .groupBy("sn", sector16("wd").alias("sector"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("pm25").alias("pm25_mean"), F.max("pm25").alias("pm25_max"),
             F.avg("ws").alias("ws_mean"))
    )
