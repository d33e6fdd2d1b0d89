"""Calibration jobs: the curve sheet, calibrated hours, co-location, curve fitting and scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.operators import calibration as C
from plumeline.operators import colocation as M
from plumeline.operators.fitting import ols_fit, r_squared
from plumeline.operators.hourly import hourly_qc as build_hourly
from plumeline.plans.fleet import DEFAULT, tables
from plumeline.plans.hourly import build_hourly_table
from plumeline.schemas import LABELLED_HOURLY_SCHEMA
from plumeline.session import checkpoint_root, run_folder
from plumeline.sources.store import read_store, replace_days
from plumeline.sources.tables import read_curve_sheet, write_curve_sheet

log = logging.getLogger(__name__)

PM_INPUTS = ("pm25", "pm1", "pm10", "rh", "temp")
PM_COEFS = ("b_pm25_raw", "b_pm1_raw", "b_pm10_raw", "b_met_rh", "b_met_temp")
PREDICTOR_SETS = {
    "met": ("pm25", "rh", "temp"),
    "met_pm10": ("pm25", "pm10", "rh", "temp"),
    "size_bins": PM_INPUTS,
}
#: Tenths of a sensor's hours that train in a hold-out.
TRAIN_TENTHS = 7


def curves(spark: SparkSession, folder: str) -> DataFrame:
    return C.load_curves(tables(spark, folder).curve_rows)


def load_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The validated, typed calibration sheet, one row per line."""
    return curves(spark, folder)


def duplicate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration pairs on several lines and the line that wins."""
    return C.duplicate_curves(curves(spark, folder))


def effective_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Which line each reporting sensor uses per pollutant."""
    t = tables(spark, folder)
    return C.effective_curves(t.minutes.select("sn"), C.load_curves(t.curve_rows), DEFAULT)


def calibrated(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.calibrate_hourly(build_hourly(t.minutes, DEFAULT), C.load_curves(t.curve_rows), DEFAULT)


def calibrate_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated PM2.5 per sensor-hour, floored at zero."""
    return calibrated(spark, folder).select("sn", "hour_utc", "pm25_cal")


def calibrate_o3(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated ozone in ppm per sensor-hour."""
    return calibrated(spark, folder).select("sn", "hour_utc", "o3_cal")


def report_coverage(hourly: DataFrame) -> Row:
    """Log and return how many hours are calibrated per pollutant."""
    coverage = C.calibration_coverage(hourly).first()
    log.info("calibration coverage: %s", coverage.asDict())
    return coverage


def calibrate_table(spark: SparkSession, path: str, curve_sheet: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write calibrated PM2.5 and ozone back into the hourly table at ``path`` and report the coverage."""
    labelled = read_store(spark, path, LABELLED_HOURLY_SCHEMA)
    rows = C.calibrate_hourly(labelled, curve_sheet, cfg)
    replace_days(spark, rows, path, time_col="hour_utc")
    written = read_store(spark, path, rows.schema)
    report_coverage(written)
    return written


def calibrate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled hourly table with calibrated PM2.5 and ozone written back into it."""
    t, path = tables(spark, folder), f"{run_folder(spark, 'calibrate')}/sensor_hourly"
    build_hourly_table(spark, t.minutes, path)
    return calibrate_table(spark, path, C.load_curves(t.curve_rows))


def calibration_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hours calibrated per pollutant."""
    return C.calibration_coverage(calibrated(spark, folder))


def calibration_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: curve sources and calibrated hours."""
    t = tables(spark, folder)
    return C.calibration_by_sensor(build_hourly(t.minutes, DEFAULT), C.load_curves(t.curve_rows), DEFAULT)


def monitor_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of each monitor hour."""
    return M.monitor_current(tables(spark, folder).monitor)


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return M.colocation_pairs(build_hourly(t.minutes, DEFAULT), t.roster, t.monitor)


def training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Co-location pairs computed once into the shared checkpoint folder; the fits pass over them several times."""
    checkpoint_root(spark)
    return pairs(spark, folder).checkpoint(eager=True)


def colocation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Co-located sensor-hours paired with the monitor's valid value."""
    return pairs(spark, folder)


def o3_training(p: DataFrame) -> DataFrame:
    return p.where(F.col("o3").isNotNull() & F.col("ref_o3").isNotNull()).withColumn(
        "x_o3", F.col("o3") / F.lit(1000.0))


def pm_training(p: DataFrame) -> DataFrame:
    cond = F.col("ref_pm25").isNotNull()
    for c in PM_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return p.where(cond)


def _fit_table(rows: DataFrame, group, y, xs, names) -> DataFrame:
    fit = ols_fit(rows, group, y, xs)
    r2 = r_squared(rows, fit, group, y, xs)
    return fit.join(r2, list(group)).select(
        *group, F.col("_b0").alias("b_intercept"),
        *[F.col(f"_b{i + 1}").alias(n) for i, n in enumerate(names)],
        F.col("n").alias("n_hours"), "r2")


def _o3_fits(p: DataFrame) -> DataFrame:
    f = _fit_table(o3_training(p), ["sn"], "ref_o3", ["x_o3"], ["b_o3_ppm"])
    return f.select("sn", F.lit("O3").alias("pollutant"), "b_intercept", "b_o3_ppm", "n_hours", "r2")


def _pm25_fits(p: DataFrame) -> DataFrame:
    f = _fit_table(pm_training(p), ["sn"], "ref_pm25", list(PM_INPUTS), list(PM_COEFS))
    return f.select("sn", F.lit("PM2.5").alias("pollutant"), "b_intercept", *PM_COEFS, "n_hours", "r2")


def _pooled_pm25_fit(p: DataFrame) -> DataFrame:
    # Taking the key from a column keeps its joins equi-joins; a constant key would make them cross products.
    rows = pm_training(p).withColumn("sensor_id", F.concat(F.lit(DEFAULT.pool_id), F.substring("sn", 1, 0)))
    f = _fit_table(rows, ["sensor_id"], "ref_pm25", list(PM_INPUTS), list(PM_COEFS))
    return f.select("sensor_id", F.lit("PM2.5").alias("pollutant"), "b_intercept", *PM_COEFS, "n_hours", "r2")


def fit_o3_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Each co-located sensor's ozone line: monitor ppm against sensor ppm."""
    return _o3_fits(training_pairs(spark, folder))


def fit_pm25_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Each co-located sensor's size-bin PM2.5 curve by least squares."""
    return _pm25_fits(training_pairs(spark, folder))


def fit_pooled_pm25_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One PM2.5 size-bin curve over all co-located sensors together."""
    return _pooled_pm25_fit(training_pairs(spark, folder))


def revise_curve_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Refit all curves, publish the revised calibration sheet as CSV, and return it as read back."""
    p, path = training_pairs(spark, folder), f"{run_folder(spark, 'curves')}/calibration_curves.csv"
    own = _pm25_fits(p).unionByName(_o3_fits(p), allowMissingColumns=True).withColumnRenamed("sn", "sensor_id")
    fits = own.unionByName(_pooled_pm25_fit(p), allowMissingColumns=True)
    write_curve_sheet(C.revised_curves(C.load_curves(tables(spark, folder).curve_rows), fits), path)
    return read_curve_sheet(spark, path)


def curve_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly history under the current and under the revised calibration sheet, compared per sensor."""
    t = tables(spark, folder)
    return C.revision_impact(build_hourly(t.minutes, DEFAULT), C.load_curves(t.curve_rows), revise_curve_sheet(spark, folder), DEFAULT)


def chronological_split(rows: DataFrame, group, tenths: int = TRAIN_TENTHS) -> DataFrame:
    """Mark the first ``floor(tenths / 10 * n)`` rows of each group by hour as training rows.

    The window holds one group's co-location hours, bounded by the span's hour
    count whatever the sensor's reporting rate.
    """
    w = Window.partitionBy(*group).orderBy("hour_utc")
    n = F.count(F.lit(1)).over(Window.partitionBy(*group))
    return rows.withColumn("_i", F.row_number().over(w)).withColumn(
        "_train", F.col("_i") * 10 <= n * tenths)


def holdout_scores(rows: DataFrame, group, y, xs) -> DataFrame:
    """Fit on each group's training rows, score on its test rows: n_train, n_test, r2_test."""
    s = chronological_split(rows, group)
    train, test = s.where(F.col("_train")), s.where(~F.col("_train"))
    fit = ols_fit(train, group, y, xs)
    score = r_squared(test, fit, group, y, xs)
    return (
        fit.select(*group, F.col("n").alias("n_train"))
        .join(score, list(group))
        .where(F.col("n_rows") >= 2)
        .select(*group, "n_train", F.col("n_rows").alias("n_test"), F.col("r2").alias("r2_test"))
    )


def holdout_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's curves scored on a chronological 70/30 hold-out."""
    p = training_pairs(spark, folder)
    pm = holdout_scores(pm_training(p), ["sn"], "ref_pm25", list(PM_INPUTS)).withColumn("pollutant", F.lit("PM2.5"))
    o3 = holdout_scores(o3_training(p), ["sn"], "ref_o3", ["x_o3"]).withColumn("pollutant", F.lit("O3"))
    return pm.unionByName(o3).select("sn", "pollutant", "n_train", "n_test", "r2_test")


def compare_predictor_sets(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 predictor sets on the same hold-out, per sensor and averaged over sensors ('ALL')."""
    rows = pm_training(training_pairs(spark, folder))
    per = None
    for name, xs in PREDICTOR_SETS.items():
        s = holdout_scores(rows, ["sn"], "ref_pm25", list(xs)).select(
            "sn", F.lit(name).alias("predictor_set"), "n_test", "r2_test")
        per = s if per is None else per.unionByName(s)
    overall = per.groupBy("predictor_set").agg(
        F.sum("n_test").alias("n_test"), F.avg("r2_test").alias("r2_test")).withColumn("sn", F.lit("ALL"))
    return per.unionByName(overall.select("sn", "predictor_set", "n_test", "r2_test"))


def monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated PM2.5 against the monitor per co-located sensor and month."""
    t = tables(spark, folder)
    hourly = build_hourly(t.minutes, DEFAULT)
    p = M.colocation_pairs(hourly, t.roster, t.monitor)
    cal = C.calibrate(hourly, C.load_curves(t.curve_rows), DEFAULT)
    return M.monthly_drift(p, cal)


def raw_o3_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor ozone against the monitor per co-located sensor and month."""
    return M.raw_o3_drift(pairs(spark, folder))


def calibrated_error_by_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated PM2.5 error against the monitor by 5-degree enclosure-temperature bin."""
    t = tables(spark, folder)
    hourly = build_hourly(t.minutes, DEFAULT)
    p = M.colocation_pairs(hourly, t.roster, t.monitor)
    return M.error_by_temp(p, C.calibrate(hourly, C.load_curves(t.curve_rows), DEFAULT))
