"""Wind analysis jobs over the refreshed wind store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import wind as W
from plumeline.plans.exports import wind_extract
from plumeline.plans.fleet import DEFAULT, refreshed_minutes, refreshed_wind, tables


def wind_hourly_circular(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean speed and circular mean direction per sensor."""
    return W.wind_hourly_circular(refreshed_wind(tables(spark, folder), DEFAULT))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Share of minutes by direction sector and speed class over the wind extract's 30 days."""
    return W.wind_rose(wind_extract(refreshed_wind(tables(spark, folder), DEFAULT), DEFAULT))


def pollution_rose(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 by wind direction sector per sensor."""
    t = tables(spark, folder)
    return W.pollution_rose(refreshed_minutes(t, DEFAULT), refreshed_wind(t, DEFAULT))
