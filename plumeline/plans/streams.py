"""Streaming jobs over a folder of fleet tables; the landing logs are streamed where they lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.fleet import DEFAULT, tables
from plumeline.session import run_folder
from plumeline.sources.store import is_folder
from plumeline.streaming.refresh import StreamPaths, current_status, stream_readings, stream_wind

#: Files of a landing log that one increment takes, at most.
FILES_TOGETHER = 1000


def _paths(spark: SparkSession, folder: str, table: str, label: str, **kw) -> StreamPaths:
    """Folders of one run. A landing log is a folder of part files, or a single file picked out of ``folder`` by name."""
    name = f"{table}.parquet"
    if is_folder(spark, f"{folder}/{name}"):
        return StreamPaths.under(run_folder(spark, label), f"{folder}/{name}", **kw)
    return StreamPaths.under(run_folder(spark, label), folder, landing_file=name, **kw)


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The minute store after streaming every landed record into it."""
    t = tables(spark, folder)
    paths = _paths(spark, folder, "reading_pulls", "stream")
    return stream_readings(spark, t.minutes, paths, DEFAULT, FILES_TOGETHER)


def stream_wind_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The wind store after streaming every landed wind record into it."""
    t = tables(spark, folder)
    paths = _paths(spark, folder, "wind_pulls", "stream-wind", with_hourly=False)
    return stream_wind(spark, t.wind, paths, DEFAULT, FILES_TOGETHER)


def stream_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status table kept current increment by increment; its final state."""
    t = tables(spark, folder)
    paths = _paths(spark, folder, "reading_pulls", "stream-status", with_hourly=False, with_status=True)
    stream_readings(spark, t.minutes, paths, DEFAULT, FILES_TOGETHER)
    return current_status(spark, paths).orderBy("sn")
