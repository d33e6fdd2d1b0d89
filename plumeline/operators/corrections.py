"""Taking landed records back out of the minute store, and finding those that a rebuild still needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions import differs, utc_day, version_order
from plumeline.operators.merge import as_state, landed_state, merge_states
from plumeline.schemas import COORDINATES, KEY, MEASUREMENTS, MINUTE_COLUMNS


def without_withdrawn(keys: DataFrame, base: DataFrame, others: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The minutes of ``keys`` as merging ``others`` into ``base`` gives them.

    ``base`` is the store before any landed record and ``others`` are the guarded readings that stay. Keys that neither
    has are absent.
    """
    left = [df.join(keys, list(KEY), "left_semi") for df in (base, others)]
    rows = as_state(left[0], MINUTE_COLUMNS).unionByName(landed_state(left[1], as_of, MINUTE_COLUMNS))
    return merge_states(rows, MEASUREMENTS, COORDINATES, MINUTE_COLUMNS)


def withdrawal_account(keys: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per sensor and UTC day of ``keys``: how many the withdrawal removed, changed in any value, or left as they were."""
    values = F.struct(*MEASUREMENTS, *COORDINATES)
    old, new = (df.select(*KEY, values.alias(name)) for df, name in ((before, "old"), (after, "new")))
    state = keys.join(old, list(KEY), "left").join(new, list(KEY), "left")
    removed = F.col("old").isNotNull() & F.col("new").isNull()
    changed = F.col("new").isNotNull() & differs(F.col("old"), F.col("new"))
    return state.groupBy("sn", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(removed).alias("n_removed"), F.count_if(changed).alias("n_changed"),
        F.count_if(~removed & ~changed).alias("n_unchanged"))


def needed_records(pulls: DataFrame, readings: DataFrame) -> DataFrame:
    """The landing log without the records that no rebuild of the minute store needs, each record once.

    Of each minute, the newest record gives the measurements and the oldest the coordinates; those between are never used.
    """
    version = version_order()
    ends = readings.groupBy(*KEY).agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
    needed = ends.select(F.explode(F.array("oldest", "newest")).alias("_version"))
    return (pulls.withColumn("_version", version).join(needed, "_version", "left_semi")
            .dropDuplicates(["_version"]).drop("_version"))


def compaction_account(pulls: DataFrame, rejected: DataFrame, kept: DataFrame) -> DataFrame:
    """Per UTC day of the pull: records landed, and how many of them were repeated, rejected, superseded or kept.

    ``rejected`` are the log's rows without a valid time, each once.
    """
    day = utc_day("pulled_at").alias("day")
    landed = pulls.groupBy("pull_id", "pos", day).agg(F.count(F.lit(1)).alias("n")).groupBy("day").agg(
        F.sum("n").alias("n_landed"), F.count(F.lit(1)).alias("n_distinct"))
    count = lambda df, name: df.groupBy(day).agg(F.count(F.lit(1)).alias(name))
    n = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("n_rejected", "n_kept")}
    days = landed.join(count(rejected, "n_rejected"), "day", "left").join(count(kept, "n_kept"), "day", "left")
    return days.select(
        "day", "n_landed", (F.col("n_landed") - F.col("n_distinct")).alias("n_repeated"), n["n_rejected"].alias("n_rejected"),
        (F.col("n_distinct") - n["n_rejected"] - n["n_kept"]).alias("n_superseded"), n["n_kept"].alias("n_kept"))
