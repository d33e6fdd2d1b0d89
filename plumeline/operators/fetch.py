"""Fetch bookkeeping: the sensor-day grid, fetch outcomes after retries, run health, reliability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import as_of_lit


def active_sensors(roster: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Roster serials not retired (or retired only after ``as_of``), exactly as written."""
    active = F.col("retired_at").isNull()
    if as_of is not None:
        active = active | (F.col("retired_at") > as_of_lit(as_of))
    return roster.where(active).select("sn")


def date_span(first: dt.date, last: dt.date):
    """Every date from ``first`` through ``last`` as an array column."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))


def sensor_day_grid(roster: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every active sensor times every date of the re-pull window (a per-sensor generator, not a join)."""
    days = cfg.window_days()
    return active_sensors(roster, cfg.as_of).select("sn", F.explode(date_span(days[0], days[-1])).alias("day"))


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per fetch: an attempt 1 and the attempts after it, in pull order, before the next attempt 1.

    The fetch id is a running maximum of attempt-1 pull ids within a sensor,
    day and endpoint, whose attempts number a few per run.
    """
    w = (Window.partitionBy("sn", "requested_day", "endpoint").orderBy("pull_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = attempts.withColumn("first_pull_id", F.max(F.when(F.col("attempt") == 1, F.col("pull_id"))).over(w))
    ok_order = F.when(F.col("ok"), F.col("pull_id"))
    fail_order = F.when(~F.col("ok"), F.col("pull_id"))
    return (
        tagged.groupBy("first_pull_id", "sn", "requested_day", "endpoint")
        .agg(
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.bool_or("ok").alias("ok"),
            F.max_by("n_records", ok_order).alias("n_records"),
            F.max_by("error", fail_order).alias("last_error"),
        )
        .select("first_pull_id", "sn", F.col("requested_day").alias("day"), "endpoint", "attempts", "ok",
                "n_records", "last_error")
    )


def rate_health(rows, failures, grid_pairs):
    """failed: no rows and a failure; degraded: failures over half the grid; else ok."""
    return (
        F.when((rows == 0) & (failures >= 1), "failed")
        .when(failures > grid_pairs / F.lit(2.0), "degraded")
        .otherwise("ok")
    )


def ingest_health(batch_rows: DataFrame, outcomes: DataFrame, grid: DataFrame, endpoint: str = "processed",
                  cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row rating a run from rows submitted and failed fetches of its window.

    The three counts come from one aggregation over a tagged union, so no
    join is needed to put them side by side.
    """
    days = cfg.window_days()
    in_window = F.col("day").between(F.lit(days[0]), F.lit(days[-1]))
    fails = outcomes.where((F.col("endpoint") == endpoint) & in_window & ~F.col("ok"))
    kind = F.col("_kind")
    tagged = (
        batch_rows.select(F.lit("row").alias("_kind"))
        .unionByName(fails.select(F.lit("fail").alias("_kind")))
        .unionByName(grid.select(F.lit("pair").alias("_kind")))
    )
    one = tagged.agg(
        F.count_if(kind == "row").alias("rows"),
        F.count_if(kind == "fail").alias("failures"),
        F.count_if(kind == "pair").alias("grid_pairs"),
    )
    return one.withColumn("health", rate_health(F.col("rows"), F.col("failures"), F.col("grid_pairs")))


def pull_reliability(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per sensor and endpoint: attempts, failures, fetches, retries, failed and empty fetches."""
    a = attempts.groupBy("sn", "endpoint").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failed_attempts"))
    f = outcomes.groupBy("sn", "endpoint").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(~F.col("ok")).alias("failed_fetches"),
        F.count_if(F.col("ok") & (F.col("n_records") == 0)).alias("empty_fetches"),
    )
    return a.join(f, ["sn", "endpoint"], "full").select(
        "sn", "endpoint",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("attempts", "failed_attempts", "fetches", "retried", "failed_fetches", "empty_fetches")],
        F.when(F.col("fetches") > 0, F.col("failed_fetches") / F.col("fetches")).alias("fail_rate"),
    )


def fetch_window_backlog(roster: DataFrame, outcomes: DataFrame, first: dt.date, last: dt.date,
                         endpoint: str = "processed") -> DataFrame:
    """Active sensor-days in ``[first, last]`` with no successful fetch, with failures and the last error."""
    grid = active_sensors(roster).select("sn", F.explode(date_span(first, last)).alias("day"))
    o = outcomes.where(F.col("endpoint") == endpoint)
    per_day = o.groupBy("sn", "day").agg(
        F.bool_or("ok").alias("_any_ok"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.max_by("last_error", F.when(~F.col("ok"), F.col("first_pull_id"))).alias("last_error"),
    )
    j = grid.join(per_day, ["sn", "day"], "left").where(~F.coalesce(F.col("_any_ok"), F.lit(False)))
    return j.select("sn", "day", F.coalesce(F.col("n_failed"), F.lit(0).cast("long")).alias("n_failed"), "last_error")
