"""Current state of the fleet: per-sensor health, the newest reading, store span, roster checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import as_of_lit
from plumeline.schemas import LATEST_COLUMNS, STATUS_COLUMNS
from plumeline.session import checkpoint_root


def status_rule(last_seen, last_pm25, pm_24h, temp_recent, as_of, cfg: RunConfig):
    """Five-way status, first match wins; a comparison with NULL does not match."""
    return (
        F.when(last_seen < as_of - F.expr(f"INTERVAL {cfg.stale_h} HOURS"), "offline")
        .when(last_pm25.isNotNull(), "ok")
        .when(pm_24h == 0, "opc_down")
        .when(temp_recent >= F.lit(cfg.thermal_c), "thermal_cutoff")
        .otherwise("no_pm")
    )


def status_inputs(readings: DataFrame, cfg: RunConfig = RunConfig(), *more: Column) -> DataFrame:
    """Per sensor: last seen, last PM time and hottest minute of the recent window, 24 h PM count.

    One conditional aggregation replaces three scans; it combines map-side,
    so a sensor holding most rows costs one small partial buffer per task.
    Windows are inclusive with no upper bound; ``pm_24h`` is NULL, not 0,
    for a sensor with no row in its window. ``more`` aggregates are added.
    """
    as_of = as_of_lit(cfg.as_of)
    ts = F.col("timestamp")
    recent = ts >= as_of - F.expr(f"INTERVAL {cfg.recent_h} HOURS")
    day = ts >= as_of - F.expr(f"INTERVAL {cfg.day_h} HOURS")
    return readings.groupBy("sn").agg(
        F.max(ts).alias("last_seen"),
        F.max(F.when(recent & F.col("pm25").isNotNull(), ts)).alias("last_pm25"),
        F.max(F.when(recent, F.col("temp"))).alias("temp_recent"),
        F.sum(F.when(day, F.col("pm25").isNotNull().cast("long"))).alias("pm_24h"),
        *more,
    )


def finish_status(parts: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Apply the five-way rule to status inputs."""
    status = status_rule(F.col("last_seen"), F.col("last_pm25"), F.col("pm_24h"), F.col("temp_recent"),
                         as_of_lit(cfg.as_of), cfg)
    return parts.withColumn("status", status).select(*STATUS_COLUMNS)


def sensor_status(readings: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row per reporting sensor: last seen, last PM time, recent heat, 24 h PM count, status; by sn."""
    return finish_status(status_inputs(readings, cfg), cfg).orderBy("sn")


#: What a status asks of the operator. A hot sensor comes back by itself.
ACTIONS = {"offline": "site visit", "opc_down": "service call", "no_pm": "investigate"}


def service_worklist(roster: DataFrame, readings: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Active sensors that need someone, those longest without PM2.5 first.

    A sensor that never reported is offline. ``last_seen`` and ``last_pm`` reach over all history, NULL if there is none.
    """
    as_of = as_of_lit(cfg.as_of)
    active = roster.where(F.col("retired_at").isNull() | (F.col("retired_at") > as_of)).select("sn", "site", "district")
    last_pm = F.max(F.when(F.col("pm25").isNotNull(), F.col("timestamp"))).alias("last_pm")
    seen = status_inputs(readings, cfg, last_pm)
    rule = status_rule(F.col("last_seen"), F.col("last_pm25"), F.col("pm_24h"), F.col("temp_recent"), as_of, cfg)
    status = F.when(F.col("last_seen").isNull(), "offline").otherwise(rule)
    action = F.coalesce(*(F.when(F.col("status") == s, a) for s, a in ACTIONS.items()))
    return (
        active.join(seen, "sn", "left").withColumn("status", status).withColumn("action", action).where(F.col("action").isNotNull())
        .select("sn", "site", "district", "status", "action", "last_seen", "last_pm").orderBy(F.col("last_pm").asc_nulls_first(), "sn")
    )


def latest_per_sensor(readings: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The newest whole row of each sensor within ``latest_h`` hours, even if its PM is NULL.

    ``row_number() == 1`` plans as a WindowGroupLimit, which keeps one row per
    sensor in each task before the shuffle.
    """
    as_of = as_of_lit(cfg.as_of)
    w = Window.partitionBy("sn").orderBy(F.desc("timestamp"))
    return (
        readings.where(F.col("timestamp") >= as_of - F.expr(f"INTERVAL {cfg.latest_h} HOURS"))
        .select(*LATEST_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
        .orderBy("sn")
    )


def store_span(readings: DataFrame) -> DataFrame:
    """First and last reading, rows, and the exact number of serials (compared as text)."""
    return readings.agg(
        F.min("timestamp").alias("first_obs"),
        F.max("timestamp").alias("last_obs"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("sn").alias("n_sensors"),
    )


def status_timeline(readings: DataFrame, start: dt.datetime, end: dt.datetime, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The status rule replayed at every hour end ``t`` in ``[start, end]`` over readings at or before ``t``.

    Minutes are rolled up once per sensor and hour end ``B`` (readings in
    ``(B - 1h, B]``, with the ones exactly at ``B`` counted apart, since the
    trailing windows are closed at both ends) and stored, as three steps use them. Each summary then feeds the
    ``day_h + 1`` hour ends whose windows reach it, a bounded expansion, and
    ``last_seen`` is a running maximum over the sensor's hour ends, bounded by
    the span's hour count rather than by how often the sensor reports.
    """
    checkpoint_root(readings.sparkSession)
    hour = 3600
    ts = F.col("timestamp")
    start_l, end_l = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    b_end = F.timestamp_seconds(F.ceil(F.unix_seconds(ts) / hour) * hour)
    at_b = ts == F.col("_b")
    per_hour = (
        readings.where(ts <= end_l)
        .select("sn", "timestamp", "pm25", "temp", b_end.alias("_b"))
        .groupBy("sn", "_b")
        .agg(
            F.max(ts).alias("last"),
            F.count(F.lit(1)).alias("rows"),
            F.count("pm25").alias("pm"),
            F.max("temp").alias("tmax"),
            F.count_if(at_b).alias("x_rows"),
            F.count_if(at_b & F.col("pm25").isNotNull()).alias("x_pm"),
            F.max(F.when(at_b, F.col("temp"))).alias("x_tmax"),
        )
        .checkpoint()
    )
    k = F.col("_k")
    r6, r24 = cfg.recent_h, cfg.day_h
    reach = (
        per_hour.select("*", F.explode(F.sequence(F.lit(0), F.lit(r24))).alias("_k"))
        .withColumn("t", F.col("_b") + F.make_dt_interval(hours=k))
        .where((F.col("t") >= start_l) & (F.col("t") <= end_l))
        .groupBy("sn", "t")
        .agg(
            F.sum(F.when(k < r24, F.col("rows")).when(k == r24, F.col("x_rows"))).alias("rows24"),
            F.sum(F.when(k < r24, F.col("pm")).when(k == r24, F.col("x_pm"))).alias("pm24"),
            F.sum(F.when(k < r6, F.col("pm")).when(k == r6, F.col("x_pm"))).alias("pm6"),
            F.max(F.when(k < r6, F.col("tmax")).when(k == r6, F.col("x_tmax"))).alias("tmax6"),
        )
    )
    seen = (
        per_hour.groupBy("sn", F.greatest(F.col("_b"), start_l).alias("t")).agg(F.max("last").alias("h_last"))
    )
    first = seen.groupBy("sn").agg(F.min("t").alias("_first"))
    grid = first.select("sn", F.explode(F.sequence(F.col("_first"), end_l, F.expr("INTERVAL 1 HOUR"))).alias("t"))
    w = Window.partitionBy("sn").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = (
        grid.join(seen, ["sn", "t"], "left")
        .withColumn("last_seen", F.max("h_last").over(w))
        .join(reach, ["sn", "t"], "left")
    )
    pm_24h = F.when(F.col("rows24") > 0, F.coalesce(F.col("pm24"), F.lit(0)))
    last_pm = F.when(F.col("pm6") > 0, F.col("t"))
    status = status_rule(F.col("last_seen"), last_pm, pm_24h, F.col("tmax6"), F.col("t"), cfg)
    return line.select("sn", "t", "last_seen", pm_24h.cast("long").alias("pm_24h"), status.alias("status"))


def fleet_roster_check(roster: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile roster and readings by serial, compared exactly as text.

    finding, first match: unknown_serial, retired_reporting, never_reported, retired, ok.
    """
    r = roster.select("sn", F.lit(True).alias("in_roster"), F.col("retired_at").isNull().alias("active"))
    seen = readings.groupBy("sn").agg(F.count(F.lit(1)).alias("n_rows"), F.max("timestamp").alias("last_seen"))
    j = r.join(seen, "sn", "full")
    in_roster = F.coalesce(F.col("in_roster"), F.lit(False))
    active = F.coalesce(F.col("active"), F.lit(False))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0).cast("long"))
    finding = (
        F.when(~in_roster, "unknown_serial")
        .when(~active & (n_rows > 0), "retired_reporting")
        .when(active & (n_rows == 0), "never_reported")
        .when(~active, "retired")
        .otherwise("ok")
    )
    return j.select("sn", in_roster.alias("in_roster"), active.alias("active"), n_rows.alias("n_rows"),
                    "last_seen", finding.alias("finding"))
