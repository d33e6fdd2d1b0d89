"""The self-correcting daily archive of a keyed minute table.

The archive is the durable copy and the store a cache. Days are decided in
one plan table (write, replace or skip) and written in one partitioned write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.functions import utc_day

ACTIONS = ("skip_open", "skip_incomplete", "skip_current", "replace", "write")


def day_inventory(readings: DataFrame) -> DataFrame:
    """Rows and last reading per UTC day across the fleet, by day."""
    return (
        readings.groupBy(utc_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("timestamp").alias("last_ts"))
        .withColumn("last_hour", F.hour("last_ts"))
        .orderBy("day")
    )


def archive_plan(inventory: DataFrame, archived: DataFrame | None, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Decide each stored day's action, first match wins.

    ``archived`` holds one row per listed file: ``day``, ``readable`` and
    ``n_archive`` (rows, NULL when unreadable). Days only in the archive get no row.
    """
    inv = inventory.select("day", F.col("n_rows").alias("n_store"), "last_ts")
    if archived is None:
        j = inv.withColumns({"readable": F.lit(None).cast("boolean"), "n_archive": F.lit(None).cast("long")})
    else:
        j = inv.join(archived.select("day", "readable", "n_archive"), "day", "left")
    listed = F.col("readable").isNotNull()
    readable = F.coalesce(F.col("readable"), F.lit(False))
    n_archive = F.when(readable, F.col("n_archive"))
    open_day = F.col("day") >= F.lit(cfg.as_of_date)
    action = F.when(open_day & F.lit(not cfg.rewrite_today), "skip_open")
    action = action.when(F.hour("last_ts") < F.lit(cfg.complete_day_hour), "skip_incomplete")
    action = action.when(readable & (n_archive >= F.col("n_store")), "skip_current")
    action = action.when(listed, "replace").otherwise("write")
    return j.select("day", "n_store", "last_ts", n_archive.alias("n_archive"), action.alias("action")).orderBy("day")


def archived_counts(files: DataFrame, archived_rows: DataFrame) -> DataFrame:
    """One row per listed archive file: day, readability and the rows of readable files."""
    counts = archived_rows.groupBy(utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    f = files.select(F.col("archive_day").alias("day"), "readable")
    return f.join(counts, "day", "left").select(
        "day", "readable", F.when(F.col("readable"), F.coalesce(F.col("_n"), F.lit(0).cast("long"))).alias("n_archive"))


def recovery_account(lost: DataFrame, recovered: DataFrame) -> DataFrame:
    """Rows per UTC day before a loss and after the recovery.

    ``recovered`` says of each row whether it is ``restored`` from the archive. ``n_missing`` keys were lost for good.
    """
    flag = lambda c: c.cast("int")
    before = lost.select("sn", "timestamp", F.lit(1).alias("before"), F.lit(0).alias("restored"), F.lit(0).alias("ingested"))
    after = recovered.select("sn", "timestamp", F.lit(0).alias("before"), flag(F.col("restored")).alias("restored"), flag(~F.col("restored")).alias("ingested"))
    keys = before.unionByName(after).groupBy("sn", "timestamp").agg(*(F.max(c).alias(c) for c in ("before", "restored", "ingested")))
    return keys.groupBy(utc_day("timestamp").alias("day")).agg(
        F.sum("before").alias("n_before"), F.sum("restored").alias("n_restored"), F.sum("ingested").alias("n_ingested"),
        F.count_if(F.col("restored") + F.col("ingested") == 0).alias("n_missing"))


def roundtrip_account(plan: DataFrame, store: DataFrame, restored: DataFrame, key: Sequence[str] = ("sn", "timestamp")) -> DataFrame:
    """Per stored day: its archive action, its rows, and how many came back and came back equal (but for ``ingested_at``)."""
    compared = [c for c in store.columns if c not in (*key, "ingested_at")]
    back = restored.select(*key, F.struct(*compared).alias("_back"))
    same = F.struct(*compared).eqNullSafe(F.col("_back"))
    days = store.join(back, list(key), "full").groupBy(utc_day("timestamp").alias("day")).agg(
        F.count("_back").alias("n_restored"), F.count_if(F.col("_back").isNotNull() & same).alias("n_identical"))
    return plan.join(days, "day", "left").select("day", "action", "n_store", "n_restored", "n_identical")


def action_counts(plan: DataFrame) -> DataFrame:
    """Days written, replaced and skipped (any skip action)."""
    a = F.col("action")
    return plan.agg(
        F.count_if(a == "write").alias("days_written"),
        F.count_if(a == "replace").alias("days_replaced"),
        F.count_if(a.startswith("skip_")).alias("days_skipped"),
    )


def compare_store_archive(store: DataFrame, archive: DataFrame, value_cols) -> DataFrame:
    """Per UTC day: keys on one side only, on both, differing keys, NULL mismatches, largest difference."""
    s = store.select("sn", "timestamp", *value_cols).withColumn("_s", F.lit(True))
    a = archive.select("sn", "timestamp", *[F.col(c).alias(f"a_{c}") for c in value_cols]).withColumn("_a", F.lit(True))
    j = s.join(a, ["sn", "timestamp"], "full")
    both = F.col("_s").isNotNull() & F.col("_a").isNotNull()
    diff_any = F.lit(False)
    null_mm = F.lit(0)
    abs_diffs = []
    for c in value_cols:
        x, y = F.col(c), F.col(f"a_{c}")
        diff_any = diff_any | ~x.eqNullSafe(y)
        null_mm = null_mm + (x.isNull() != y.isNull()).cast("int")
        abs_diffs.append(F.abs(x - y))
    return (
        j.groupBy(utc_day("timestamp").alias("day"))
        .agg(
            F.count_if(F.col("_a").isNull()).alias("only_store"),
            F.count_if(F.col("_s").isNull()).alias("only_archive"),
            F.count_if(both).alias("both"),
            F.count_if(both & diff_any).alias("n_diff"),
            F.sum(F.when(both, null_mm)).cast("long").alias("null_mismatch"),
            F.max(F.when(both, F.greatest(*abs_diffs))).alias("max_abs_diff"),
        )
        .withColumn("null_mismatch", F.coalesce(F.col("null_mismatch"), F.lit(0).cast("long")))
    )
