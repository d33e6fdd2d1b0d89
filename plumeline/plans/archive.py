"""Archive jobs: the day inventory, the self-correcting daily archive, restore and comparison.

The archive folder holds one ``day=YYYY-MM-DD`` partition per archived day.
Readability of a day's file is known from the listing the archive keeps
(``archive_files``: day, path, readable); unreadable days contribute no rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import utc_day
from plumeline.operators import archive as A
from plumeline.operators.merge import GV, MV, as_state, landed_state, merge_states, restore
from plumeline.plans.fleet import DEFAULT, guarded_readings, tables
from plumeline.schemas import COORDINATES, MEASUREMENTS, MINUTE_COLUMNS, MINUTE_SCHEMA, WIND_COLUMNS
from plumeline.session import checkpoint_root, run_folder
from plumeline.sources.store import days_of, path_exists, read_store, replace_days, write_days
from plumeline.sources.tables import FleetTables
from plumeline.streaming.refresh import state_schema

log = logging.getLogger(__name__)


def readable_archive(t: FleetTables) -> DataFrame:
    """Archived rows of days whose file is listed readable."""
    ok = t.archive_files.where(F.col("readable")).select(F.col("archive_day").alias("_d"))
    a = t.archived.select(*MINUTE_COLUMNS)
    return a.join(ok, utc_day("timestamp") == F.col("_d"), "left_semi")


def archive_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per day file of the archive folder: ``day``, ``readable`` and ``n_archive``.

    Days come from a path-only listing (file contents are not read); rows from
    a scan that skips corrupt files, so a day whose file cannot be read is
    listed with ``readable`` false rather than missing.
    """
    empty = spark.createDataFrame([], "day date, readable boolean, n_archive long")
    if not path_exists(spark, root):
        return empty
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
              .select(F.regexp_extract("path", "/day=([0-9-]+)/", 1).cast("date").alias("day")).distinct())
    counts = (spark.read.option("ignoreCorruptFiles", "true").schema(MINUTE_SCHEMA).parquet(root)
              .groupBy(utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("_n")))
    return listed.join(counts, "day", "left").select(
        "day", F.col("_n").isNotNull().alias("readable"), F.col("_n").alias("n_archive"))


def day_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and last reading per UTC day of the stored minutes."""
    return A.day_inventory(tables(spark, folder).minutes)


def run_archive(spark: SparkSession, store: DataFrame, archive_root: str, archived: DataFrame | None,
                cfg: RunConfig = DEFAULT, columns=MINUTE_COLUMNS,
                read_days: Callable[[list[dt.date]], DataFrame] | None = None) -> DataFrame:
    """Decide every stored day's action and write the write/replace days, one sorted file each.

    ``read_days`` reads given days of a partitioned store, which spares scanning the others for the write.
    Returns the plan table (materialised once, so the decision and the write agree).
    """
    checkpoint_root(spark)
    plan = A.archive_plan(A.day_inventory(store), archived, cfg).checkpoint(eager=True)
    chosen = [r["day"] for r in plan.where(F.col("action").isin("write", "replace")).select("day").collect()]
    if chosen:
        rows = read_days(chosen) if read_days else store.where(utc_day("timestamp").isin(chosen))
        write_days(rows.select(*columns), archive_root, files_per_day=cfg.archive_files_per_day)
    log.info("archive: %s", A.action_counts(plan).first().asDict())
    return plan


def archive_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily archive decision for every stored day, with the chosen days written."""
    t = tables(spark, folder)
    root = os.path.join(run_folder(spark, "archive"), "archive")
    write_days(readable_archive(t), root, files_per_day=1)
    archived = A.archived_counts(t.archive_files, readable_archive(t))
    return run_archive(spark, t.minutes, root, archived, DEFAULT)


def archive_wind_days(spark: SparkSession, folder: str) -> DataFrame:
    """The same daily archive decision for the wind store, with an empty wind archive."""
    t = tables(spark, folder)
    root = os.path.join(run_folder(spark, "archive-wind"), "wind_archive")
    plan = run_archive(spark, t.wind, root, None, DEFAULT, WIND_COLUMNS)
    return plan.select("day", "n_store", "last_ts", "action")


def restore_store(spark: SparkSession, folder: str) -> DataFrame:
    """The minute store topped up from the readable archive; stored rows win."""
    t = tables(spark, folder)
    run = run_folder(spark, "restore")
    root, store = os.path.join(run, "archive"), os.path.join(run, "sensor_data")
    write_days(readable_archive(t), root, files_per_day=1)
    restored = restore(t.minutes.select(*MINUTE_COLUMNS), read_store(spark, root, MINUTE_SCHEMA), DEFAULT.as_of)
    write_days(restored, store)
    whole = read_store(spark, store, MINUTE_SCHEMA)
    log.info("restore: %d rows inserted", whole.count() - t.minutes.count())
    return whole


def recover_store(spark: SparkSession, archive: DataFrame, readings: DataFrame, store_path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Refill the lost minute store at ``store_path``: first from the archive, then from landed ``readings``.

    Returns the recovered rows; ``restored`` says whether the key came from the archive (or was still in the store), even if
    a landed row then changed its values. Recovering again adds no rows.
    """
    schema = state_schema(MINUTE_SCHEMA)
    left = read_store(spark, store_path, MINUTE_SCHEMA)
    replace_days(spark, as_state(restore(left, archive, cfg.as_of), MINUTE_COLUMNS), store_path)
    days = days_of(readings)
    rows = read_store(spark, store_path, schema, days).unionByName(landed_state(readings, cfg.as_of, MINUTE_COLUMNS))
    if days:
        replace_days(spark, merge_states(rows, MEASUREMENTS, COORDINATES, MINUTE_COLUMNS, keep_versions=True), store_path)
    return read_store(spark, store_path, schema).withColumn("restored", F.col(GV) == -1).drop(MV, GV)


def recover_lost_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, what a recovery from the archive and the landed records brings back of the minute store."""
    t = tables(spark, folder)
    archived_days = t.archive_files.where("readable").select(F.col("archive_day").alias("requested_day"))
    readings = guarded_readings(t, DEFAULT, dedupe=False).join(archived_days, "requested_day", "left_anti")
    checkpoint_root(spark)
    store = os.path.join(run_folder(spark, "recover"), "sensor_data")
    return A.recovery_account(t.minutes, recover_store(spark, readable_archive(t), readings.checkpoint(), store))


def archive_restore_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the store, restore an empty store from the files, and compare both per day."""
    t, run = tables(spark, folder), run_folder(spark, "roundtrip")
    root, store = os.path.join(run, "archive"), os.path.join(run, "sensor_data")
    minutes = t.minutes.select(*MINUTE_COLUMNS)
    plan = run_archive(spark, minutes, root, None, DEFAULT)
    restored = restore(read_store(spark, store, MINUTE_SCHEMA), read_store(spark, root, MINUTE_SCHEMA), DEFAULT.as_of)
    return A.roundtrip_account(plan, minutes, replace_days(spark, restored, store))


def compare_store_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Row-for-row comparison of the store and the archive per day."""
    t = tables(spark, folder)
    return A.compare_store_archive(t.minutes, t.archived, (*MEASUREMENTS, *COORDINATES))

