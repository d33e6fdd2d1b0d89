"""Streaming refresh of the minute and wind stores from their landing folders.

The landing folder is read with ``readStream`` and a fixed schema; each
micro-batch is applied in ``foreachBatch``:

1. parse and guard the increment (records without a valid timestamp are
   quarantined under the batch id, so a replayed batch rewrites, not appends);
2. merge it into the touched day partitions of the store with the versioned
   merge of :mod:`plumeline.operators.merge`, which is commutative and
   idempotent, so the final store does not depend on increment boundaries,
   arrival order, or a batch replayed after a restart;
3. relabel the touched days of the hourly table (minute store only);
4. optionally publish the status table recomputed for the touched sensors.

There is no watermark and no ``dropDuplicates``: a late repair must still win,
and the newest version of a record, not the first, is kept. Progress lives in
the checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.config import RunConfig
from plumeline.operators import status as S
from plumeline.operators.guards import guard_pm, guard_wind
from plumeline.operators.hourly import hourly_qc
from plumeline.operators.merge import GV, MV, as_state, landed_state, merge_states
from plumeline.schemas import (
    COORDINATES, MEASUREMENTS, MINUTE_COLUMNS, MINUTE_SCHEMA, PULL_SCHEMA, STATUS_COLUMNS, WIND_COLUMNS, WIND_SCHEMA,
)
from plumeline.sources.landing import decode_readings, parse_wind, rejects_of
from plumeline.session import checkpoint_root
from plumeline.sources.store import (
    days_of, latest_version, read_store, replace_days, write_days, write_version,
)

VERSION = T.DecimalType(38, 0)


def state_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(MV, VERSION), T.StructField(GV, VERSION)])


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming refresh: landing, store state, hourly table, quarantine, status, checkpoint.

    With ``landing_file``, only files of that name in the landing folder are read.
    """

    landing: str
    store: str
    checkpoint: str
    hourly: str | None = None
    quarantine: str | None = None
    status: str | None = None
    landing_file: str | None = None

    @classmethod
    def under(cls, root: str, landing: str, with_hourly: bool = True, with_status: bool = False,
              landing_file: str | None = None) -> "StreamPaths":
        return cls(
            landing=landing, landing_file=landing_file, store=os.path.join(root, "store"), checkpoint=os.path.join(root, "checkpoint"),
            hourly=os.path.join(root, "hourly") if with_hourly else None,
            quarantine=os.path.join(root, "quarantine") if with_hourly else None,
            status=os.path.join(root, "status") if with_status else None,
        )


def seed_state(store: DataFrame, path: str, columns) -> None:
    """Write the initial store as versioned state: stored rows carry version -1."""
    write_days(as_state(store, columns), path)


def read_state(spark: SparkSession, path: str, schema: T.StructType, days=None) -> DataFrame:
    return read_store(spark, path, state_schema(schema), days)


def current_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The store as users see it: the state without its version columns."""
    return read_state(spark, path, schema).select(*schema.fieldNames())


class _MinuteIncrement:
    """Applies one micro-batch of processed-endpoint records."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, cfg: RunConfig):
        self.spark, self.paths, self.cfg = spark, paths, cfg

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, paths, cfg = self.spark, self.paths, self.cfg
        checkpoint_root(spark)
        decoded = decode_readings(batch).checkpoint(eager=True)
        if paths.quarantine:
            rejects_of(decoded).write.mode("overwrite").parquet(os.path.join(paths.quarantine, f"batch={epoch_id}"))
        rows = guard_pm(decoded.where(F.col("timestamp").isNotNull()), cfg.pm_max)
        touched = days_of(rows)
        if not touched:
            return
        landed = landed_state(rows, cfg.as_of, MINUTE_COLUMNS)
        old = read_state(spark, paths.store, MINUTE_SCHEMA, touched)
        merged = merge_states(old.unionByName(landed), MEASUREMENTS, COORDINATES, MINUTE_COLUMNS, keep_versions=True)
        day_rows = replace_days(spark, merged, paths.store).select(*MINUTE_COLUMNS)
        if paths.hourly:
            replace_days(spark, hourly_qc(day_rows, cfg), paths.hourly, time_col="hour_utc")
        if paths.status:
            publish_status(spark, paths, rows.select("sn", "timestamp"), cfg)


class _WindIncrement:
    """Applies one micro-batch of raw-endpoint wind records."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, cfg: RunConfig):
        self.spark, self.paths, self.cfg = spark, paths, cfg

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, paths, cfg = self.spark, self.paths, self.cfg
        rows = guard_wind(parse_wind(batch, dedupe=False), cfg.ws_max, cfg.wd_max)
        touched = days_of(rows)
        if not touched:
            return
        landed = landed_state(rows, cfg.as_of, WIND_COLUMNS)
        old = read_state(spark, paths.store, WIND_SCHEMA, touched)
        merged = merge_states(old.unionByName(landed), ("ws", "wd"), (), WIND_COLUMNS, keep_versions=True)
        replace_days(spark, merged, paths.store)


def status_of_recent(spark: SparkSession, store_path: str, sensors: DataFrame, cfg: RunConfig) -> DataFrame:
    """Status inputs of ``sensors`` from the store days that the trailing windows can reach.

    ``last_seen`` here covers only those days; callers combine it with the
    previous status, since timestamps are never removed from the store.
    """
    first_day = (cfg.as_of - dt.timedelta(hours=max(cfg.day_h, cfg.recent_h, cfg.stale_h))).date()
    state = read_store(spark, store_path, state_schema(MINUTE_SCHEMA), since=first_day)
    recent = state.join(sensors, "sn", "left_semi")
    return S.status_inputs(recent, cfg)


def current_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The status table as last published."""
    return spark.read.parquet(latest_version(spark, paths.status))


def publish_status(spark: SparkSession, paths: StreamPaths, increment: DataFrame, cfg: RunConfig) -> None:
    """Recompute the status of the sensors an increment touched and publish the next version of the status table."""
    touched = increment.groupBy("sn").agg(F.max("timestamp").alias("_inc_last"))
    old = current_status(spark, paths)
    fresh = status_of_recent(spark, paths.store, touched.select("sn"), cfg)
    parts = (
        touched.join(fresh, "sn", "left")
        .join(old.select("sn", F.col("last_seen").alias("_old_last")), "sn", "left")
        .withColumn("last_seen", F.greatest("last_seen", "_inc_last", "_old_last"))
    )
    new = S.finish_status(parts, cfg)
    table = old.join(touched.select("sn"), "sn", "left_anti").unionByName(new.select(*STATUS_COLUMNS))
    write_version(spark, table, paths.status)


def run_stream(spark: SparkSession, paths: StreamPaths, handler, max_files: int = 1):
    """Consume every landed file available now, ``max_files`` per increment, then stop."""
    src = (spark.readStream.schema(PULL_SCHEMA).option("maxFilesPerTrigger", max_files)
           .option("pathGlobFilter", paths.landing_file or "*").parquet(paths.landing))
    q = (src.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def stream_readings(spark: SparkSession, store: DataFrame | None, paths: StreamPaths,
                    cfg: RunConfig = RunConfig(), max_files: int = 1) -> DataFrame:
    """Refresh the minute store from its landing folder; returns the store when the landing is consumed.

    ``store`` seeds the state on the first run; pass ``None`` to resume an
    existing state and checkpoint.
    """
    if store is not None:
        seed_state(store, paths.store, MINUTE_COLUMNS)
        if paths.hourly:
            write_days(hourly_qc(store, cfg), paths.hourly, time_col="hour_utc", sort=("sn", "hour_utc"))
        if paths.status:
            write_version(spark, S.sensor_status(store, cfg), paths.status)
    run_stream(spark, paths, _MinuteIncrement(spark, paths, cfg), max_files)
    return current_store(spark, paths.store, MINUTE_SCHEMA)


def stream_wind(spark: SparkSession, store: DataFrame | None, paths: StreamPaths,
                cfg: RunConfig = RunConfig(), max_files: int = 1) -> DataFrame:
    """Refresh the wind store from its landing folder; returns the store when the landing is consumed."""
    if store is not None:
        seed_state(store, paths.store, WIND_COLUMNS)
    run_stream(spark, paths, _WindIncrement(spark, paths, cfg), max_files)
    return current_store(spark, paths.store, WIND_SCHEMA)

