"""Pollution events: hours of bad air joined through neighbouring sensors and hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions import utc_day
from plumeline.operators.groups import linked_groups

EARTH_KM = 6371.0
HOUR = "INTERVAL 1 HOUR"


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    h = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def neighbours(roster: DataFrame, km: float) -> DataFrame:
    """Pairs of different sensors at most ``km`` apart, in both directions: ``sn``, ``near_sn``.

    Places are sorted into cubes of that size around the globe, so a sensor meets only those of the 27 cubes about it.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(EARTH_KM * x / km).alias(c) for c, x in zip("xyz", axes)]
    places = roster.where("lat is not null and lon is not null").select("sn", "lat", "lon", *cube)
    around = places
    for c in "xyz":
        around = around.withColumn(c, F.explode(F.array(*(F.col(c) + i for i in (-1, 0, 1)))))
    near = around.withColumnsRenamed({"sn": "near_sn", "lat": "near_lat", "lon": "near_lon"})
    close = distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")) <= km
    return places.join(near, list("xyz")).where((F.col("sn") != F.col("near_sn")) & close).select("sn", "near_sn").distinct()


def high_episodes(hours: DataFrame, above: float) -> DataFrame:
    """Runs of consecutive hours in which a sensor's calibrated PM2.5 is above a limit, with their length and peak."""
    high = hours.where((F.col("pm25_cal") > above) & ~F.isnan("pm25_cal")).select("sn", "hour_utc", "pm25_cal")
    place = F.unix_seconds("hour_utc") / 3600 - F.row_number().over(Window.partitionBy("sn").orderBy("hour_utc"))
    return high.withColumn("run", place).groupBy("sn", "run").agg(
        F.min("hour_utc").alias("start_hour"), F.max("hour_utc").alias("end_hour"), F.count(F.lit(1)).alias("n_hours"), F.max("pm25_cal").alias("peak")).drop("run")


def pollution_events(hours: DataFrame, roster: DataFrame, above: float = 9.0, km: float = 20.0) -> DataFrame:
    """One row per event: high hours of one sensor, or of sensors at most ``km`` apart, that lie at most an hour apart, and all linked to them.

    Sensors without both coordinates link only with themselves. Episodes meet by sensor and day, so a long history is
    never compared with itself as a whole. Needs a checkpoint folder.
    """
    episodes = high_episodes(hours, above).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    reach = F.col("end_hour") + F.expr(HOUR)
    by_day = episodes.select("id", "sn", "start_hour", reach.alias("reach"), F.explode(F.sequence(utc_day("start_hour"), utc_day(reach))).alias("day"))
    near = by_day.select(F.col("id").alias("near_id"), F.col("sn").alias("near_sn"), F.col("start_hour").alias("near_start"), F.col("reach").alias("near_reach"), "day")
    met = by_day.join(neighbours(roster, km), "sn").join(near, ["near_sn", "day"]).where("start_hour <= near_reach and near_start <= reach")
    groups = linked_groups(episodes, met.select(F.col("id").alias("a"), F.col("near_id").alias("b")))
    return episodes.join(groups, "id").groupBy("group").agg(
        F.min(F.struct("start_hour", "sn")).alias("first"), F.max("end_hour").alias("end_hour"), F.count_distinct("sn").alias("n_sensors"),
        F.sum("n_hours").alias("n_hours"), F.max("peak").alias("peak"),
    ).select("first.start_hour", F.col("first.sn").alias("first_sn"), "end_hour", "n_sensors", "n_hours", "peak")
