"""Calibration with published coefficients, the whole-curve fallback, exclusion and the floor."""

from __future__ import annotations

import math

import pytest

from plumeline.config import RunConfig
from plumeline.operators.calibration import CurveSheetError, calibrate, duplicate_curves, load_curves
from plumeline.schemas import CURVE_SCHEMA

CFG = RunConfig(excluded=("EXCL",), force_pool=("FORCED",))


def curve(line_no, sensor, pollutant, **coef):
    row = {f.name: None for f in CURVE_SCHEMA.fields}
    row.update(line_no=line_no, sensor_id=sensor, pollutant=pollutant, **coef)
    return tuple(row[f.name] for f in CURVE_SCHEMA.fields)


# Three published curve lines: a sensor's ozone and size-bin PM2.5 curves, and the pooled PM2.5 curve.
OWN_O3 = dict(b_intercept=-0.011475, b_o3_ppm=0.9706)
OWN_PM = dict(b_intercept=5.7749, b_pm25_raw=1.7689, b_pm1_raw=-1.0864, b_pm10_raw=-0.0289,
              b_met_rh=-0.0249, b_met_temp=-0.1257)
POOL_PM = dict(b_intercept=4.97, b_pm25_raw=2.1, b_pm1_raw=-1.43, b_pm10_raw=-0.027, b_met_rh=-0.013,
               b_met_temp=-0.082)


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [curve(2, "OWN", "O3", **OWN_O3), curve(3, "OWN", "PM2.5", **OWN_PM), curve(4, "NETWORK_POOL", "PM2.5", **POOL_PM),
            curve(5, "FORCED", "PM2.5", **OWN_PM), curve(6, "FORCED", "O3", **OWN_O3),
            curve(7, "EXCL", "PM2.5", **OWN_PM), curve(8, "OWN", "PM2.5", b_intercept=99.0),
            curve(9, "HOLE", "PM2.5", **{**OWN_PM, "b_met_rh": None}), curve(10, "OWN", "pm2.5", b_intercept=50.0)]
    return spark.createDataFrame(rows, CURVE_SCHEMA)


def hours(spark, items):
    cols = "sn string, hour_utc timestamp, pm25 double, pm1 double, pm10 double, rh double, temp double, o3 double"
    return spark.createDataFrame([(s, None, *v) for s, v in items], cols)


BASE = (10.0, 6.0, 20.0, 30.0, 25.0, 40.0)


def test_published_cases(spark, sheet):
    h = hours(spark, [("OWN", BASE), ("FORCED", BASE), ("UNKNOWN", BASE), ("EXCL", BASE), ("HOLE", BASE),
                      ("OWN", (10.0, 6.0, 20.0, None, 25.0, 40.0)), ("OWN", (0.0, 0.0, 0.0, 30.0, 45.0, 5.0))])
    got = [(r["sn"], r["pm25_cal"], r["o3_cal"]) for r in calibrate(h, sheet, CFG).collect()]
    by = {}
    for sn, pm, o3 in got:
        by.setdefault(sn, []).append((pm, o3))
    own = sorted(by["OWN"], key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0))
    assert math.isclose(own[1][0], 12.478, abs_tol=1e-9) and math.isclose(own[1][1], 0.027349, abs_tol=1e-9)
    assert own[0][0] == 0.0 and math.isclose(own[0][1], -0.006622, abs_tol=1e-9)
    assert own[2][0] is None and math.isclose(own[2][1], 0.027349, abs_tol=1e-9)
    for sn in ("FORCED", "UNKNOWN"):
        assert math.isclose(by[sn][0][0], 14.41, abs_tol=1e-9) and by[sn][0][1] is None
    assert by["EXCL"] == [(None, None)]
    assert by["HOLE"][0][0] is None


def test_sheet_validation_and_duplicates(spark, sheet):
    with pytest.raises(CurveSheetError):
        load_curves(sheet.drop("b_intercept"))
    assert load_curves(sheet).count() == sheet.count()
    dup = duplicate_curves(load_curves(sheet)).collect()
    assert [(r["sensor_id"], r["pollutant"], r["n_lines"], r["winning_line"], r["other_lines"]) for r in dup] == [
        ("OWN", "PM2.5", 2, 3, [8])]
