"""What readers were first shown: each sensor-hour as first published against its final value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import utc_day, utc_hour, version_order
from plumeline.operators.hourly import pm_status


def run_slot(c: str, minutes: int) -> Column:
    """Start of the run slot of ``minutes`` that holds the instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / (60 * minutes)) * (60 * minutes))


def _in_force(readings: DataFrame, minutes: int) -> DataFrame:
    """Each landed version of a minute with the first run that had it (``since``) and the run that replaced it (``until``).

    Versions that no run saw in force are left out; the final one has no ``until``. Rows are dealt by sensor-day once,
    which serves every later step: a sensor-day has a bounded number of minutes and of pulls.
    """
    versions = readings.select(
        "sn", "timestamp", "pm25", "temp", utc_day("timestamp").alias("day"), utc_hour("timestamp").alias("hour_utc"),
        run_slot("pulled_at", minutes).alias("since"), version_order().alias("version")).repartition("sn", "day")
    newer = (Window.partitionBy("sn", "day", "hour_utc", "timestamp").orderBy(F.desc("version"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return versions.withColumn("until", F.min("since").over(newer)).where("until is null or since < until")


def _next_runs(hour_ends: DataFrame, runs: DataFrame) -> DataFrame:
    """The first run at or after each ``hour_end``, if there is one.

    The ordered window holds one row per calendar hour and per run slot of the log, whatever the size of the fleet.
    """
    later = Window.orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    points = hour_ends.select(F.col("hour_end").alias("at"), F.lit(None).cast("timestamp").alias("run"), "hour_end").unionByName(
        runs.select(F.col("run").alias("at"), "run"), allowMissingColumns=True)
    found = points.select("hour_end", F.min("run").over(later).alias("next_run"))
    return found.where("hour_end is not null and next_run is not null")


def first_published_hours(readings: DataFrame, pulls: DataFrame, minutes: int = 20, thermal_c: float = RunConfig.thermal_c) -> DataFrame:
    """Each sensor-hour as the first run after its end published it, beside its final state.

    A run is a slot of ``minutes`` in which anything was pulled; it knows all that landed before the slot's end. Hours
    that no run could publish are left out. The status looks at the sensor's whole UTC day as the run knew it.
    """
    rows = _in_force(readings, minutes).withColumn("hour_end", F.col("hour_utc") + F.expr("INTERVAL 1 HOUR"))
    runs = pulls.select(run_slot("pulled_at", minutes).alias("run")).distinct()
    next_runs = _next_runs(readings.select((utc_hour("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("hour_end")).distinct(), runs)
    hour, day = Window.partitionBy("sn", "day", "hour_utc"), Window.partitionBy("sn", "day")
    # An hour's rows can land later than the next run; the run that brought the first of them then is the first.
    first_run = F.when(F.col("next_run").isNotNull(), F.greatest("next_run", F.min("since").over(hour)))
    # Broadcast: 24 rows per calendar day at most.
    rows = rows.join(F.broadcast(next_runs), "hour_end", "left").withColumn("first_run", first_run)

    def known(since: Column, until: Column) -> Column:
        return (since <= F.col("first_run")) & (until.isNull() | (F.col("first_run") < until))

    first, final = known(F.col("since"), F.col("until")), F.col("until").isNull()
    aggs = [F.collect_set(F.when(F.col("pm25").isNotNull(), F.struct("since", "until"))).alias("pm_spans")]
    for name, seen in (("first", first), ("final", final)):
        aggs += [F.count_if(seen).alias(f"n_obs_{name}"), F.avg(F.when(seen, F.col("pm25"))).alias(f"pm25_{name}"),
                 F.count(F.when(seen, F.col("pm25"))).alias(f"_n_{name}"), F.max(F.when(seen, F.col("temp"))).alias(f"_temp_{name}")]
    hours = rows.groupBy("sn", "day", "hour_utc", "first_run").agg(*aggs).withColumn("pm_spans", F.flatten(F.collect_list("pm_spans").over(day)))
    day_has_pm = {"first": F.exists("pm_spans", lambda s: known(s["since"], s["until"])), "final": F.exists("pm_spans", lambda s: s["until"].isNull())}
    status = {f"status_{n}": pm_status(F.col(f"_n_{n}"), has, F.col(f"_temp_{n}"), thermal_c) for n, has in day_has_pm.items()}
    return hours.where(F.col("first_run").isNotNull()).withColumns(status).select(
        "sn", "hour_utc", "first_run", "n_obs_first", "n_obs_final", "pm25_first", "pm25_final", "status_first", "status_final")
