"""Least squares per group against numpy, and the curve-fitting jobs against a brute-force fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plumeline.operators.fitting import ols_fit, r_squared
from plumeline.plans import calibration as CP


def test_ols_matches_numpy_and_drops_rank_deficient(spark):
    rng = np.random.default_rng(7)
    frames = []
    for g, n in (("big", 3000), ("small", 12), ("flat", 20), ("collinear", 30), ("tiny", 2)):
        x1 = rng.normal(10, 3, n)
        x2 = rng.normal(30, 5, n) if g != "flat" else np.full(n, 4.0)
        if g == "collinear":
            x2 = 2 * x1 + 1
        y = 1.5 + 0.8 * x1 - 0.2 * x2 + rng.normal(0, 0.5, n)
        frames.append(pd.DataFrame({"g": g, "x1": x1, "x2": x2, "y": y}))
    pdf = pd.concat(frames, ignore_index=True)
    df = spark.createDataFrame(pdf)
    fit = ols_fit(df, ["g"], "y", ["x1", "x2"])
    got = {r["g"]: r for r in fit.collect()}
    assert set(got) == {"big", "small"}
    r2 = {r["g"]: r["r2"] for r in r_squared(df, fit, ["g"], "y", ["x1", "x2"]).collect()}
    for g in ("big", "small"):
        part = pdf[pdf.g == g]
        X = np.column_stack([np.ones(len(part)), part.x1, part.x2])
        beta, *_ = np.linalg.lstsq(X, part.y.to_numpy(), rcond=None)
        assert np.allclose([got[g]["_b0"], got[g]["_b1"], got[g]["_b2"]], beta, rtol=1e-7, atol=1e-9)
        res = part.y - X @ beta
        expect = 1 - (res ** 2).sum() / ((part.y - part.y.mean()) ** 2).sum()
        assert r2[g] == pytest.approx(expect, rel=1e-9)
        assert got[g]["n"] == len(part)


def _brute(pairs: pd.DataFrame, xs, y):
    out = {}
    for sn, part in pairs.groupby("sn"):
        X = np.column_stack([np.ones(len(part))] + [part[x].to_numpy() for x in xs])
        if len(part) < len(xs) + 1 or np.linalg.matrix_rank(X) < X.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(X, part[y].to_numpy(), rcond=None)
        out[sn] = (beta, len(part))
    return out


def test_fit_jobs_match_brute_force(spark, sf001):
    pairs = CP.colocation_pairs(spark, sf001).toPandas()
    pm = pairs.dropna(subset=["ref_pm25", "pm25", "pm1", "pm10", "rh", "temp"])
    brute = _brute(pm, ["pm25", "pm1", "pm10", "rh", "temp"], "ref_pm25")
    got = CP.fit_pm25_curves(spark, sf001).toPandas().set_index("sn")
    assert set(got.index) == set(brute)
    for sn, (beta, n) in brute.items():
        row = got.loc[sn]
        coef = [row.b_intercept, row.b_pm25_raw, row.b_pm1_raw, row.b_pm10_raw, row.b_met_rh, row.b_met_temp]
        part = pm[pm.sn == sn]
        X = np.column_stack([np.ones(len(part))] + [part[c] for c in ("pm25", "pm1", "pm10", "rh", "temp")])
        assert np.allclose(X @ np.array(coef), X @ beta, rtol=1e-6, atol=1e-6)
        assert row.n_hours == n
    o3 = pairs.dropna(subset=["o3", "ref_o3"]).assign(x=lambda d: d.o3 / 1000.0)
    ob = _brute(o3, ["x"], "ref_o3")
    og = CP.fit_o3_curves(spark, sf001).toPandas().set_index("sn")
    for sn, (beta, n) in ob.items():
        assert og.loc[sn].b_o3_ppm == pytest.approx(beta[1], rel=1e-7)
        assert og.loc[sn].b_intercept == pytest.approx(beta[0], rel=1e-7, abs=1e-12)
    pooled = CP.fit_pooled_pm25_curve(spark, sf001).first()
    pb = _brute(pm.assign(sn="ALL"), ["pm25", "pm1", "pm10", "rh", "temp"], "ref_pm25")["ALL"][0]
    assert pooled["b_pm25_raw"] == pytest.approx(pb[1], rel=1e-6)


def test_holdout_is_chronological(spark, sf001):
    pairs = CP.colocation_pairs(spark, sf001).toPandas()
    pm = pairs.dropna(subset=["ref_pm25", "pm25", "pm1", "pm10", "rh", "temp"]).sort_values(["sn", "hour_utc"])
    got = CP.holdout_r2(spark, sf001).toPandas()
    got = got[got.pollutant == "PM2.5"].set_index("sn")
    xs = ["pm25", "pm1", "pm10", "rh", "temp"]
    for sn, part in pm.groupby("sn"):
        k = int(np.floor(0.7 * len(part)))
        train, test = part.iloc[:k], part.iloc[k:]
        X = np.column_stack([np.ones(len(train))] + [train[x] for x in xs])
        if len(test) < 2 or np.linalg.matrix_rank(X) < X.shape[1]:
            assert sn not in got.index
            continue
        beta, *_ = np.linalg.lstsq(X, train.ref_pm25.to_numpy(), rcond=None)
        Xt = np.column_stack([np.ones(len(test))] + [test[x] for x in xs])
        res = test.ref_pm25 - Xt @ beta
        r2 = 1 - (res ** 2).sum() / ((test.ref_pm25 - test.ref_pm25.mean()) ** 2).sum()
        assert got.loc[sn].n_train == k and got.loc[sn].n_test == len(test)
        assert got.loc[sn].r2_test == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_predictor_sets_match_brute_force(spark, sf001):
    pairs = CP.colocation_pairs(spark, sf001).toPandas()
    pm = pairs.dropna(subset=["ref_pm25", "pm25", "pm1", "pm10", "rh", "temp"]).sort_values(["sn", "hour_utc"])
    got = CP.compare_predictor_sets(spark, sf001).toPandas().set_index(["sn", "predictor_set"])
    per_set = {}
    for name, xs in CP.PREDICTOR_SETS.items():
        for sn, part in pm.groupby("sn"):
            k = int(np.floor(0.7 * len(part)))
            train, test = part.iloc[:k], part.iloc[k:]
            X = np.column_stack([np.ones(len(train))] + [train[x] for x in xs])
            if len(test) < 2 or np.linalg.matrix_rank(X) < X.shape[1]:
                assert (sn, name) not in got.index
                continue
            beta, *_ = np.linalg.lstsq(X, train.ref_pm25.to_numpy(), rcond=None)
            Xt = np.column_stack([np.ones(len(test))] + [test[x] for x in xs])
            res = test.ref_pm25 - Xt @ beta
            r2 = 1 - (res ** 2).sum() / ((test.ref_pm25 - test.ref_pm25.mean()) ** 2).sum()
            assert got.loc[(sn, name)].r2_test == pytest.approx(r2, rel=1e-6, abs=1e-9)
            per_set.setdefault(name, []).append(r2)
    for name, values in per_set.items():
        assert got.loc[("ALL", name)].r2_test == pytest.approx(float(np.mean(values)), rel=1e-6)
