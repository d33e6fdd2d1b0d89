"""Damaged archives, hold-out sizes, near-collinear fits and request numbers, on made-up rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from plumeline.operators.fitting import ols_fit
from plumeline.plans.archive import archive_listing
from plumeline.plans.calibration import chronological_split
from plumeline.plans.refresh import RunPaths, restore_if_empty
from plumeline.schemas import MINUTE_SCHEMA
from plumeline.sources.fetch import fetch_sensor_days
from plumeline.sources.store import write_days
from tests.conftest import ts


def test_restore_skips_an_unreadable_day(spark, tmp_path):
    paths = RunPaths.under(str(tmp_path))
    names = MINUTE_SCHEMA.fieldNames()
    rows = [tuple({"sn": "AQS-1", "timestamp": ts(f"2025-05-0{d} 01:00:00")}.get(c) for c in names) for d in (1, 2, 3)]
    write_days(spark.createDataFrame(rows, MINUTE_SCHEMA), paths.archive, files_per_day=1)
    folder = os.path.join(paths.archive, "day=2025-05-02")
    for name in os.listdir(folder):  # made-up damage
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"not a table")
    assert restore_if_empty(spark, paths) == 2
    listed = {str(r.day): r.readable for r in archive_listing(spark, paths.archive).collect()}
    assert listed == {"2025-05-01": True, "2025-05-02": False, "2025-05-03": True}


def test_archive_folder_without_files(spark, tmp_path):
    assert archive_listing(spark, str(tmp_path)).count() == 0


def test_seven_tenths_of_ninety_hours_train(spark):
    rows = spark.range(90).select(F.lit("a").alias("sn"), F.timestamp_seconds(F.col("id") * 3600).alias("hour_utc"))
    assert chronological_split(rows, ["sn"]).where("_train").count() == 63


def test_request_numbers_stay_unique(spark):
    grid = spark.range(3000).select(F.col("id").cast("string").alias("sn"), F.to_date(F.lit("2025-05-01")).alias("day"))
    got = fetch_sensor_days(grid, lambda sn, day, endpoint: "[]", concurrency=1200)
    assert got.select("pull_id").distinct().count() == 3000


def test_nearly_collinear_inputs_get_a_fit(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(10, 3, 400)
    b = a + rng.normal(0, 1e-4, 400)
    rows = [("s", float(x), float(y), float(1 + 2 * x - y)) for x, y in zip(a, b)]
    got = ols_fit(spark.createDataFrame(rows, "sn string, x1 double, x2 double, y double"), ["sn"], "y", ["x1", "x2"]).collect()
    assert len(got) == 1
