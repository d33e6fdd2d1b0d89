"""Replaying the scheduled runs recorded in the pull log, in order.

A run is a burst of fetch attempts; runs are separated by more than
``RUN_GAP_MINUTES`` without an attempt. The replay starts from the readable
archive (a restore), then applies each run's landed records and the archive
decision at that run's start time. A failed run stops before it archives anything.

Nothing is looped on the driver. The merge keeps, per key, the highest
version for measurements and the lowest for coordinates, so the store after
run ``r`` is the merge of everything landed up to ``r``: per-run figures are
running sums over runs. Store rows per day only grow, so once a day is
complete and closed the archive follows the store, and each run's action per
day follows from the day's counts at that run and at the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions import utc_day
from plumeline.operators.archive import archived_counts
from plumeline.operators.fetch import fetch_outcomes, rate_health
from plumeline.plans.archive import readable_archive
from plumeline.plans.fleet import DEFAULT, guarded_readings, tables
from plumeline.session import checkpoint_root

RUN_GAP_MINUTES = 10


def run_numbers(attempts: DataFrame, gap_minutes: int = RUN_GAP_MINUTES) -> DataFrame:
    """``pull_id``, ``run_no`` (from 1) and ``run_start`` of every attempt.

    Sessions are found over the distinct attempt minutes, a set bounded by
    the span's length in minutes whatever the fleet size, so the ordered
    window over them stays small.
    """
    minute = F.date_trunc("minute", "requested_at")
    mins = attempts.select(minute.alias("m")).distinct()
    w = Window.orderBy("m")
    gap = F.col("m") - F.lag("m").over(w) > F.make_dt_interval(mins=F.lit(gap_minutes))
    runs = mins.withColumn("_new", F.when(gap | F.lag("m").over(w).isNull(), 1).otherwise(0)).withColumn(
        "run_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    tagged = attempts.withColumn("m", minute).join(runs.select("m", "run_no"), "m")
    start = tagged.groupBy("run_no").agg(F.min("requested_at").alias("run_start"))
    return tagged.select("pull_id", "run_no", "sn", "requested_day", "endpoint").join(start, "run_no")


def replay(t, cfg=DEFAULT) -> DataFrame:
    """One row per run: fetches, rows, failures, health, keys added and updated, store rows, archive actions."""
    runs = run_numbers(t.attempts)
    run_info = runs.groupBy("run_no").agg(F.first("run_start").alias("run_start"))
    n_runs = run_info.agg(F.max("run_no")).first()[0] or 0

    processed = runs.where(F.col("endpoint") == "processed")
    grid = processed.groupBy("run_no").agg(F.count_distinct("sn", "requested_day").alias("grid_pairs"))
    outcomes = fetch_outcomes(t.attempts).where(F.col("endpoint") == "processed").join(
        runs.select(F.col("pull_id").alias("first_pull_id"), "run_no"), "first_pull_id")
    fails = outcomes.groupBy("run_no").agg(F.count_if(~F.col("ok")).alias("failures"))

    checkpoint_root(t.spark)
    landed = guarded_readings(t, cfg).select("pull_id", "sn", "timestamp").join(
        runs.select("pull_id", "run_no"), "pull_id").checkpoint()
    rows = landed.groupBy("run_no").agg(F.count(F.lit(1)).alias("rows"))
    zero = F.lit(0).cast("long")
    rated = (
        run_info.join(grid, "run_no", "left").join(rows, "run_no", "left").join(fails, "run_no", "left")
        .na.fill(0, ["grid_pairs", "rows", "failures"])
        .withColumn("health", rate_health(F.col("rows"), F.col("failures"), F.col("grid_pairs")))
        .checkpoint()
    )

    init = readable_archive(t).select("sn", "timestamp").distinct().withColumn("run_no", F.lit(0).cast("long"))
    seen = landed.select("sn", "timestamp", F.col("run_no").cast("long")).unionByName(init)
    per_key_run = seen.distinct()
    first = per_key_run.groupBy("sn", "timestamp").agg(F.min("run_no").alias("first_run"))
    touched = per_key_run.join(first, ["sn", "timestamp"]).where(F.col("run_no") > 0)
    key_counts = touched.groupBy("run_no").agg(
        F.count_if(F.col("run_no") == F.col("first_run")).alias("keys_added"),
        F.count_if(F.col("run_no") > F.col("first_run")).alias("keys_updated"))
    n_init = init.count()

    day_first = first.groupBy(utc_day("timestamp").alias("day"), F.col("first_run").alias("run_no")).agg(
        F.count(F.lit(1)).alias("adds"), F.max("timestamp").alias("last"))
    days = day_first.select("day").distinct()
    day_runs = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(n_runs))).alias("_r")).select(
        "day", F.col("_r").cast("long").alias("run_no"))
    wd = Window.partitionBy("day").orderBy("run_no")
    upto = wd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listing = archived_counts(t.archive_files, readable_archive(t))
    dr = (
        day_runs.join(day_first, ["day", "run_no"], "left")
        .withColumn("n_store", F.sum(F.coalesce("adds", F.lit(0))).over(upto))
        .withColumn("last_ts", F.max("last").over(upto))
        .withColumn("prev_store", F.lag("n_store").over(wd))
        .join(rated.select("run_no", "run_start", (F.col("health") == "failed").alias("_failed")), "run_no")
        .join(listing, "day", "left")
    )
    eligible = ~F.col("_failed") & (F.col("n_store") > 0) & (F.col("day") < F.to_date("run_start")) & (F.hour("last_ts") >= 23)
    dr = dr.withColumn("_elig", eligible).withColumn(
        "_first_elig", F.min(F.when(F.col("_elig"), F.col("run_no"))).over(Window.partitionBy("day")))
    archived_n = F.when(F.col("readable"), F.col("n_archive"))
    first_action = (
        F.when(F.col("readable") & (archived_n >= F.col("n_store")), "skip_current")
        .when(F.col("readable").isNotNull(), "replace").otherwise("write")
    )
    later_action = F.when(
        F.col("n_store") > F.greatest(F.coalesce(archived_n, F.lit(-1)), F.col("prev_store")), "replace"
    ).otherwise("skip_current")
    action = (
        F.when(F.col("day") >= F.to_date("run_start"), "skip_open")
        .when(~F.col("_elig"), "skip_incomplete")
        .when(F.col("run_no") == F.col("_first_elig"), first_action)
        .otherwise(later_action)
    )
    acts = dr.where((F.col("run_no") > 0) & (F.col("n_store") > 0) & ~F.col("_failed")).withColumn("action", action).groupBy(
        "run_no").agg(
        F.count_if(F.col("action") == "write").alias("days_written"),
        F.count_if(F.col("action") == "replace").alias("days_replaced"),
        F.count_if(F.col("action").startswith("skip_")).alias("days_skipped"))

    counts = ("keys_added", "keys_updated", "days_written", "days_replaced", "days_skipped")
    out = (
        rated.join(key_counts, "run_no", "left").join(acts, "run_no", "left")
        .select(*rated.columns, *[F.coalesce(F.col(c), zero).alias(c) for c in counts])
    )
    cum = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        out.withColumn("store_rows", F.lit(n_init) + F.sum("keys_added").over(cum))
        .select("run_no", "run_start", "grid_pairs", "rows", "failures", "health", "keys_added", "keys_updated",
                "store_rows", "days_written", "days_replaced", "days_skipped")
        .orderBy("run_no")
    )


def replay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled runs of the pull log replayed in order from the readable archive."""
    return replay(tables(spark, folder), DEFAULT)
