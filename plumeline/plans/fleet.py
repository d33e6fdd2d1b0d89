"""Derived tables that many jobs share: guarded landed rows and the refreshed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.operators.guards import guard_pm, guard_wind
from plumeline.operators.merge import upsert_readings, upsert_wind
from plumeline.sources.landing import parse_readings, parse_wind
from plumeline.sources.tables import FleetTables

DEFAULT = RunConfig()


def tables(spark: SparkSession, folder: str) -> FleetTables:
    return FleetTables(spark, folder)


def guarded_readings(t: FleetTables, cfg: RunConfig = DEFAULT, dedupe: bool = True) -> DataFrame:
    """Parsed, PM-guarded landed readings, with their request's sensor and day."""
    return guard_pm(parse_readings(t.reading_pulls, keep_request=True, dedupe=dedupe), cfg.pm_max)


def guarded_wind(t: FleetTables, cfg: RunConfig = DEFAULT, dedupe: bool = True) -> DataFrame:
    """Parsed, guarded landed wind rows, with their request's sensor and day."""
    return guard_wind(parse_wind(t.wind_pulls, keep_request=True, dedupe=dedupe), cfg.ws_max, cfg.wd_max)


def in_window(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows whose requested day lies in the run's re-pull window."""
    days = cfg.window_days()
    return df.where(F.col("requested_day").between(F.lit(days[0]), F.lit(days[-1])))


def refreshed_minutes(t: FleetTables, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The minute store merged with every landed record (the state a full stream reaches)."""
    return upsert_readings(t.minutes, guarded_readings(t, cfg, dedupe=False), cfg.as_of)


def refreshed_wind(t: FleetTables, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The wind store merged with every landed wind record."""
    return upsert_wind(t.wind, guarded_wind(t, cfg, dedupe=False), cfg.as_of)
