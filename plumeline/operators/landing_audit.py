"""What the landing log says about the vendor: re-pull changes, late arrivals, guard removals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions import utc_day, version_order
from plumeline.schemas import MEASUREMENTS, PM_CHANNELS


def repull_changes(guarded: DataFrame) -> DataFrame:
    """Per sensor-day: keys, keys seen in several pulls, keys whose values changed, PM filled in late.

    A key's versions are its rows in distinct pulls (the highest position
    within a pull). Null-safe equality is an equivalence, so some pair of
    consecutive versions differs exactly when not all versions are equal;
    per column that is a mix of NULL and value or ``min != max``, which a
    hash aggregation finds without ordering the versions.
    """
    per_pull = guarded.groupBy("sn", "timestamp", "pull_id").agg(
        *[F.max_by(c, F.col("pos")).alias(c) for c in MEASUREMENTS])
    n = F.count(F.lit(1))
    aggs = [n.alias("_n"),
            F.min_by(F.col("pm25").isNull(), F.col("pull_id")).alias("_first_null"),
            F.max_by(F.col("pm25").isNotNull(), F.col("pull_id")).alias("_last_value")]
    for c in MEASUREMENTS:
        aggs += [F.count(c).alias(f"_c_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    per_key = per_pull.groupBy("sn", "timestamp").agg(*aggs)
    changed = F.lit(False)
    for c in MEASUREMENTS:
        cnt = F.col(f"_c_{c}")
        changed = changed | ((cnt > 0) & (cnt < F.col("_n"))) | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
    return per_key.groupBy("sn", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_n") >= 2).alias("multi_pull"),
        F.count_if(changed).alias("changed"),
        F.count_if(F.col("_first_null") & F.col("_last_value")).alias("pm_filled"),
    )


def late_arrivals(guarded: DataFrame, repull_days: int = 3) -> DataFrame:
    """Per sensor-day: keys, keys first landed after the re-pull window, largest landing delay in hours.

    A key is late when its first landing is on or after the start of the UTC
    day ``repull_days`` after the key's own date.
    """
    first = guarded.groupBy("sn", "timestamp").agg(F.min_by("pulled_at", version_order()).alias("first_pulled"))
    day = utc_day("timestamp")
    cutoff = F.date_add(day, repull_days).cast("timestamp")
    delay_h = (F.unix_micros("first_pulled") - F.unix_micros("timestamp")) / F.lit(3.6e9)
    return first.groupBy("sn", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("first_pulled") >= cutoff).alias("n_late"),
        F.max(delay_h).alias("max_delay_h"),
    )


def pm_guard_report(parsed: DataFrame, pm_max: float = 1000.0) -> DataFrame:
    """Per sensor-day of parsed rows: rows, and values below 0 or above ``pm_max`` per PM channel."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in PM_CHANNELS:
        aggs += [F.count_if(F.col(c) < 0).alias(f"{c}_below_zero"),
                 F.count_if(F.col(c) > F.lit(pm_max)).alias(f"{c}_above_max")]
    return parsed.groupBy("sn", utc_day("timestamp").alias("day")).agg(*aggs)
