"""Plausibility guards: implausible values become NULL; rows are never removed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumeline.config import RunConfig
from plumeline.functions import in_range
from plumeline.schemas import PM_CHANNELS


def guard_pm(df: DataFrame, pm_max: float = RunConfig.pm_max) -> DataFrame:
    """NULL each of pm1, pm25 and pm10 outside [0, pm_max], each on its own.

    Gases, weather and coordinates are left as they are, however implausible.
    """
    return df.withColumns({c: in_range(c, 0.0, pm_max) for c in PM_CHANNELS})


def guard_wind(df: DataFrame, ws_max: float = RunConfig.ws_max, wd_max: float = RunConfig.wd_max) -> DataFrame:
    """NULL wind speed outside [0, ws_max] and direction outside [0, wd_max], independently."""
    return df.withColumns({"ws": in_range("ws", 0.0, ws_max), "wd": in_range("wd", 0.0, wd_max)})
