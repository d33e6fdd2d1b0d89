"""Per-sensor calibration of hourly means with the curve sheet.

The sheet is a small dimension: one line per sensor and pollutant after
taking the lowest line of repeated pairs. PM2.5 falls back to the pooled
curve as a whole curve (never mixing coefficients of two lines); ozone has no
fallback and no floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.config import RunConfig
from plumeline.schemas import CALIBRATED_HOURLY_COLUMNS, CURVE_REQUIRED, CURVE_SCHEMA, PM_COEFFICIENTS

PM25, O3 = "PM2.5", "O3"


class CurveSheetError(ValueError):
    """The calibration sheet lacks a column the calibration needs."""


def load_curves(sheet: DataFrame) -> DataFrame:
    """Validate and type the calibration sheet, one row per line, in file order.

    Fails unless ``sensor_id``, ``pollutant`` and ``b_intercept`` exist. Text is
    kept exactly; repeated pairs are all kept.
    """
    lower = {c.lower(): c for c in sheet.columns}
    missing = [c for c in CURVE_REQUIRED if c not in sheet.columns]
    if missing:
        raise CurveSheetError(f"calibration sheet lacks column(s): {', '.join(missing)}")
    cols = []
    for f in CURVE_SCHEMA.fields:
        src = f.name if f.name in sheet.columns else lower.get(f.name.lower())
        c = F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return sheet.select(*cols)


def revised_curves(curves: DataFrame, fits: DataFrame) -> DataFrame:
    """A calibration sheet with new fits put in.

    ``fits`` has one row per ``sensor_id`` and ``pollutant`` with coefficients, ``n_hours`` and ``r2``. The first line of the
    pair takes them; coefficients that the fit lacks stay, as do later lines of the pair, which are not in force. A fit
    without a line adds one at the end, by sensor and pollutant.
    """
    pair = ["sensor_id", "pollutant"]
    new = {"n_coloc_hours": F.col("n_hours").cast("int"), "insample_r2": F.col("r2")}
    new |= {c: F.col(f"_{c}") for c in fits.columns if c.startswith("b_")}
    fits = fits.withColumnsRenamed({c: f"_{c}" for c in fits.columns if c.startswith("b_")})
    first = curves.groupBy(*pair).agg(F.min("line_no").alias("line_no"))
    placed = first.join(fits, pair).drop(*pair)
    kept = curves.join(placed, "line_no", "left").select(*(
        F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in curves.columns))
    last = curves.agg(F.coalesce(F.max("line_no"), F.lit(0))).first()[0]
    place = F.row_number().over(Window.orderBy(*pair)) + F.lit(last)  # a few lines per sensor
    added = fits.join(first, pair, "left_anti").withColumn("line_no", place.cast("long")).select(*(
        (new[c] if c in new else F.col(c) if c in (*pair, "line_no") else F.lit(None)).cast(t).alias(c) for c, t in curves.dtypes))
    return kept.unionByName(added)


def curve_lines(curves: DataFrame, pollutant: str) -> DataFrame:
    """Lines whose pollutant is exactly ``pollutant``; for a repeated pair the lowest line wins."""
    w = Window.partitionBy("sensor_id").orderBy("line_no")
    return (
        curves.where(F.col("pollutant") == pollutant)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def duplicate_curves(curves: DataFrame) -> DataFrame:
    """Pairs defined on two or more lines, the winning (lowest) line and the others, ascending."""
    return (
        curves.groupBy("sensor_id", "pollutant")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("winning_line"),
             F.array_sort(F.collect_list("line_no")).alias("_lines"))
        .where(F.col("n_lines") >= 2)
        .select("sensor_id", "pollutant", "n_lines", "winning_line",
                F.slice("_lines", 2, F.col("n_lines") - 1).alias("other_lines"))
    )


def _prefixed(lines: DataFrame, prefix: str, cols) -> DataFrame:
    return lines.select(F.col("sensor_id").alias(f"{prefix}sensor_id"), F.col("line_no").alias(f"{prefix}line_no"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in cols])


def pooled_line(curves: DataFrame, cfg: RunConfig = RunConfig()) -> dict | None:
    """The pooled PM2.5 line (lowest line of the pool id) as a dict, or None when the sheet has none.

    One row of coefficients is a bounded summary, so it is read once and the
    calibration applies it as literals instead of joining every hour to it.
    """
    row = (curve_lines(curves, PM25).where(F.col("sensor_id") == cfg.pool_id)
           .select("line_no", *PM_COEFFICIENTS).first())
    return row.asDict() if row is not None else None


def attach_curves(df: DataFrame, curves: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Add each sensor's own PM2.5 and ozone lines (``own_`` and ``o3_`` columns) and the pooled line (``pool_``).

    Own lines come from broadcast joins of the size-checked sheet; the pooled
    line's coefficients are literals (NULL when the sheet has no pooled line).
    """
    pm = _prefixed(curve_lines(curves, PM25), "own_", PM_COEFFICIENTS)
    o3 = _prefixed(curve_lines(curves, O3), "o3_", ("b_intercept", "b_o3_ppm"))
    pool = pooled_line(curves, cfg) or {}
    pool_cols = {f"pool_{c}": F.lit(pool.get(c)).cast("double") for c in PM_COEFFICIENTS}
    pool_cols["pool_line_no"] = F.lit(pool.get("line_no")).cast("long")
    return (
        df.join(pm, F.col("sn") == F.col("own_sensor_id"), "left")
        .join(o3, F.col("sn") == F.col("o3_sensor_id"), "left")
        .withColumns(pool_cols)
    )


def _sources(cfg: RunConfig):
    excluded = F.col("sn").isin(list(cfg.excluded)) if cfg.excluded else F.lit(False)
    forced = F.col("sn").isin(list(cfg.force_pool)) if cfg.force_pool else F.lit(False)
    own_pm = F.col("own_line_no").isNotNull()
    pm_source = (
        F.when(excluded, "excluded")
        .when(forced | ~own_pm, F.when(F.col("pool_line_no").isNotNull(), "pool").otherwise("none"))
        .otherwise("own")
    )
    o3_source = (
        F.when(excluded, "excluded")
        .when(forced | F.col("o3_line_no").isNull(), "none")
        .otherwise("own")
    )
    return pm_source, o3_source


def effective_curves(sensors: DataFrame, curves: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Two rows per sensor: the PM2.5 and O3 line it uses and why (own, pool, none, excluded)."""
    s = attach_curves(sensors.select("sn").distinct(), curves, cfg)
    pm_source, o3_source = _sources(cfg)
    s = s.withColumns({"_pm_source": pm_source, "_o3_source": o3_source})
    pm_line = F.when(F.col("_pm_source") == "own", F.col("own_line_no")).when(
        F.col("_pm_source") == "pool", F.col("pool_line_no"))
    o3_line = F.when(F.col("_o3_source") == "own", F.col("o3_line_no"))
    pm_rows = s.select("sn", F.lit(PM25).alias("pollutant"), F.col("_pm_source").alias("source"),
                       pm_line.alias("line_no"))
    o3_rows = s.select("sn", F.lit(O3).alias("pollutant"), F.col("_o3_source").alias("source"),
                       o3_line.alias("line_no"))
    return pm_rows.unionByName(o3_rows)


def _pm_formula(prefix: str):
    def b(c: str):
        return F.col(f"{prefix}{c}")

    return (
        b("b_intercept") + b("b_pm25_raw") * F.col("pm25") + b("b_pm1_raw") * F.col("pm1")
        + b("b_pm10_raw") * F.col("pm10") + b("b_met_rh") * F.col("rh") + b("b_met_temp") * F.col("temp")
    )


def calibrate(hourly: DataFrame, curves: DataFrame, cfg: RunConfig = RunConfig(), keep_unfloored: bool = False) -> DataFrame:
    """Add ``pm25_cal`` (floored at 0) and ``o3_cal`` (ppm, not floored) to hourly rows.

    Any NULL input or coefficient gives NULL. Hourly columns are unchanged and
    the two columns always exist.
    """
    h = attach_curves(hourly, curves, cfg)
    pm_source, o3_source = _sources(cfg)
    raw_pm = (
        F.when(pm_source == "own", _pm_formula("own_"))
        .when(pm_source == "pool", _pm_formula("pool_"))
        .cast("double")
    )
    o3_cal = F.when(o3_source == "own", F.col("o3_b_intercept") + F.col("o3_b_o3_ppm") * (F.col("o3") / F.lit(1000.0)))
    h = h.withColumn("_pm_raw", raw_pm).withColumns({
        "pm25_cal": F.when(F.col("_pm_raw") < 0, F.lit(0.0)).otherwise(F.col("_pm_raw")),
        "o3_cal": o3_cal.cast("double"),
    })
    cols = list(hourly.columns) + [c for c in ("pm25_cal", "o3_cal") if c not in hourly.columns]
    if keep_unfloored:
        cols.append("_pm_raw")
    return h.select(*cols)


def calibrate_hourly(hourly: DataFrame, curves: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The labelled hourly table with both calibrated columns, in table order."""
    return calibrate(hourly, curves, cfg).select(*CALIBRATED_HOURLY_COLUMNS)


def revision_impact(hourly: DataFrame, old: DataFrame, new: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """What a revised curve sheet changes, per sensor and pollutant, over the same hours.

    ``n_both`` hours have a value under both sheets; ``mean_old``, ``mean_new`` and ``max_abs_diff`` are taken over them.
    ``only_old`` and ``only_new`` hours have one under that sheet alone.
    """
    before = calibrate(hourly, old, cfg).withColumnsRenamed({"pm25_cal": "_pm25_old", "o3_cal": "_o3_old"})
    sides = F.explode(F.array(*(
        F.struct(F.lit(name).alias("pollutant"), F.col(a).alias("old"), F.col(b).alias("new"))
        for name, a, b in ((PM25, "_pm25_old", "pm25_cal"), (O3, "_o3_old", "o3_cal")))))
    hours = calibrate(before, new, cfg).select("sn", sides.alias("v")).select("sn", "v.*")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return hours.groupBy("sn", "pollutant").agg(
        F.count_if(both).alias("n_both"), F.count_if(F.col("old").isNotNull() & ~both).alias("only_old"),
        F.count_if(F.col("new").isNotNull() & ~both).alias("only_new"), F.avg(F.when(both, F.col("old"))).alias("mean_old"),
        F.avg(F.when(both, F.col("new"))).alias("mean_new"), F.max(F.abs(F.col("old") - F.col("new"))).alias("max_abs_diff"))


def calibration_coverage(calibrated: DataFrame) -> DataFrame:
    """Hours, and hours calibrated per pollutant as counts and percentages (divisor at least 1)."""
    n = F.count(F.lit(1))
    return calibrated.agg(
        n.alias("n_hours"),
        F.count("pm25_cal").alias("n_pm25_cal"),
        (F.lit(100.0) * F.count("pm25_cal") / F.greatest(n, F.lit(1))).alias("pct_pm25"),
        F.count("o3_cal").alias("n_o3_cal"),
        (F.lit(100.0) * F.count("o3_cal") / F.greatest(n, F.lit(1))).alias("pct_o3"),
    )


def calibration_by_sensor(hourly: DataFrame, curves: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Per sensor: curve sources and hours calibrated per pollutant, and hours floored to 0."""
    cal = calibrate(hourly, curves, cfg, keep_unfloored=True)
    counts = cal.groupBy("sn").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count("pm25_cal").alias("n_pm25_cal"),
        F.count("o3_cal").alias("n_o3_cal"),
        F.count_if(F.col("_pm_raw") < 0).alias("zero_floored"),
    )
    src = effective_curves(counts.select("sn"), curves, cfg)
    piv = src.groupBy("sn").agg(
        F.max(F.when(F.col("pollutant") == PM25, F.col("source"))).alias("pm25_source"),
        F.max(F.when(F.col("pollutant") == O3, F.col("source"))).alias("o3_source"),
    )
    return counts.join(piv, "sn", "left").select(
        "sn", "pm25_source", "o3_source", "n_hours", "n_pm25_cal", "n_o3_cal", "zero_floored")
