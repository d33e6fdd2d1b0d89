"""Dashboard extracts, the app feed, the wind extract and the manifest.

``publish`` writes every artifact of a run into one output folder and the
manifest last, because readers use the manifest to detect stale data.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.config import RunConfig
from plumeline.functions import as_of_lit, ts_text
from plumeline.operators import status as S
from plumeline.operators.calibration import calibrate_hourly, load_curves
from plumeline.operators.hourly import hourly_qc as build_hourly
from plumeline.operators.wind import complete_wind
from plumeline.plans.fleet import DEFAULT, refreshed_minutes, refreshed_wind, tables
from plumeline.schemas import FEED_COLUMNS, HOURLY_EXTRACT_COLUMNS, WIND_EXTRACT_COLUMNS
from plumeline.session import checkpoint_root, run_folder
from plumeline.sources.sinks import write_csv, write_json_object, write_parquet

MANIFEST_SCHEMA = T.StructType([
    T.StructField("generated_utc", T.StringType()), T.StructField("n_records", T.LongType()),
    T.StructField("n_sensors", T.LongType()), T.StructField("first_obs", T.StringType()),
    T.StructField("last_obs", T.StringType()), T.StructField("calibration", T.StringType()),
    T.StructField("feed_rows", T.LongType()), T.StructField("artifacts", T.ArrayType(T.StringType())),
])


def trailing(df: DataFrame, col: str, as_of, days: int) -> DataFrame:
    """Rows with ``col >= as_of - days``: inclusive, no upper bound."""
    return df.where(F.col(col) >= as_of_lit(as_of) - F.make_dt_interval(days=F.lit(days)))


def hourly_extract(calibrated: DataFrame, cfg: RunConfig) -> DataFrame:
    """Last ``hourly_days`` days of calibrated hours, extract columns, hour as text."""
    h = trailing(calibrated, "hour_utc", cfg.as_of, cfg.hourly_days).select(*HOURLY_EXTRACT_COLUMNS)
    return h.withColumn("hour_utc", ts_text("hour_utc"))


def feed(readings: DataFrame, cfg: RunConfig) -> DataFrame:
    """Last ``feed_days`` days of minute rows, thirteen columns, uncalibrated."""
    return trailing(readings, "timestamp", cfg.as_of, cfg.feed_days).select(*FEED_COLUMNS)


def wind_extract(wind: DataFrame, cfg: RunConfig) -> DataFrame:
    """Last ``wind_days`` days of complete one-minute wind rows."""
    return complete_wind(trailing(wind, "timestamp", cfg.as_of, cfg.wind_days)).select(*WIND_EXTRACT_COLUMNS)


@dataclass
class Published:
    counts: dict
    out: str


def write_dashboard(readings: DataFrame, calibrated: DataFrame, out: str, cfg: RunConfig) -> dict:
    """latest.csv, status.csv and hourly_30d.csv in their stated row order.

    The first two have a row per sensor and are one file each. The hourly extract is stored first and then written as files
    that follow each other in order, so no task holds all of it.
    """
    latest = S.latest_per_sensor(readings, cfg)
    status = S.sensor_status(readings, cfg)
    return {
        "latest": write_csv(latest, os.path.join(out, "latest.csv"), ["sn"]),
        "status": write_csv(status, os.path.join(out, "status.csv"), ["sn"]),
        "hourly_30d": write_csv(materialised(readings.sparkSession, hourly_extract(calibrated, cfg)), os.path.join(out, "hourly_30d.csv"),
                                ["sn", "hour_utc"], single_file=False),
    }


def write_feed(readings: DataFrame, out: str, cfg: RunConfig) -> int:
    """app_feed.parquet (ZSTD, sorted, timestamps typed) and app_feed.csv.gz; returns rows."""
    path = os.path.join(out, "app_feed.parquet")
    n = write_parquet(feed(readings, cfg), path, ["sn", "timestamp"])
    written = readings.sparkSession.read.parquet(path)
    write_csv(written, os.path.join(out, "app_feed.csv.gz"), ["sn", "timestamp"], single_file=False, gzip=True)
    return n


def write_wind(wind: DataFrame, out: str, cfg: RunConfig) -> int:
    return write_parquet(wind_extract(wind, cfg), os.path.join(out, "wind_30d.parquet"), ["sn", "timestamp"])


def manifest(spark: SparkSession, readings: DataFrame, feed_rows: int, cfg: RunConfig) -> DataFrame:
    """The one-row manifest: generation time, store span and size, calibration label, feed rows, artifacts."""
    span = S.store_span(readings)
    return span.select(
        F.lit(cfg.as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("generated_utc"),
        "n_records", "n_sensors",
        ts_text("first_obs").alias("first_obs"), ts_text("last_obs").alias("last_obs"),
        F.lit(cfg.calibration_label).alias("calibration"),
        F.lit(feed_rows).cast("long").alias("feed_rows"),
        F.array(*[F.lit(a) for a in cfg.artifacts]).alias("artifacts"),
    )


def publish(spark: SparkSession, readings: DataFrame, calibrated: DataFrame, wind: DataFrame, out: str,
            cfg: RunConfig = DEFAULT) -> Published:
    """Write every extract, then the manifest last."""
    counts = write_dashboard(readings, calibrated, out, cfg)
    counts["app_feed"] = write_feed(readings, out, cfg)
    counts["wind_30d"] = write_wind(wind, out, cfg)
    write_json_object(manifest(spark, readings, counts["app_feed"], cfg), os.path.join(out, "manifest.json"))
    return Published(counts, out)


def materialised(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, for jobs that write several extracts of it."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _calibrated(t, readings: DataFrame, cfg: RunConfig) -> DataFrame:
    return calibrate_hourly(build_hourly(readings, cfg), load_curves(t.curve_rows), cfg)


def from_day_of(readings: DataFrame, as_of, days: int) -> DataFrame:
    """Rows from the start of the UTC day holding ``as_of - days``: whole days, so day-context labels stay exact."""
    cut = (as_of - dt.timedelta(days=days)).astimezone(dt.timezone.utc)
    start = dt.datetime.combine(cut.date(), dt.time(0), tzinfo=dt.timezone.utc)
    return readings.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))


def hourly_30d_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's hourly view: last 30 days of labelled, calibrated hours.

    Only whole UTC days reaching the window are merged and rolled up.
    """
    t = tables(spark, folder)
    readings = from_day_of(refreshed_minutes(t, DEFAULT), DEFAULT.as_of, DEFAULT.hourly_days)
    return hourly_extract(_calibrated(t, readings, DEFAULT), DEFAULT).orderBy("sn", "hour_utc")


def export_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write latest, status and hourly_30d; one row per artifact with the rows written."""
    t = tables(spark, folder)
    readings = materialised(spark, refreshed_minutes(t, DEFAULT))
    out = run_folder(spark, "dashboard")
    counts = write_dashboard(readings, _calibrated(t, readings, DEFAULT), out, DEFAULT)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "artifact string, n_rows long")


def export_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish eight days of minute rows; returns the rows read back from the Parquet feed."""
    t = tables(spark, folder)
    out = run_folder(spark, "feed")
    write_feed(refreshed_minutes(t, DEFAULT), out, DEFAULT)
    return spark.read.parquet(os.path.join(out, "app_feed.parquet")).orderBy("sn", "timestamp")


def export_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Publish thirty days of complete wind rows; returns the rows read back."""
    t = tables(spark, folder)
    out = run_folder(spark, "wind")
    write_wind(refreshed_wind(t, DEFAULT), out, DEFAULT)
    return spark.read.parquet(os.path.join(out, "wind_30d.parquet")).orderBy("sn", "timestamp")


def write_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every artifact and the manifest last; returns the manifest read back."""
    t = tables(spark, folder)
    readings = materialised(spark, refreshed_minutes(t, DEFAULT))
    out = run_folder(spark, "publish")
    publish(spark, readings, _calibrated(t, readings, DEFAULT), refreshed_wind(t, DEFAULT), out, DEFAULT)
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(out, "manifest.json"))
