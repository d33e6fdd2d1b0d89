"""Ordinary least squares per group, for fitting and scoring calibration curves.

Spark does the row work: group means, then centred cross-product sums, both
hash aggregations that combine map-side, so a group with a third of all rows
costs no more than any other. Only the small p x p system of each group is
solved, in an Arrow batch with numpy. Residual sums are a second pass over
the rows with the coefficients joined back, so R^2 is computed from the
residuals themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Smallest share of the largest eigenvalue that double precision tells from zero.
RANK_TOL = 8 * np.finfo(float).eps


def _pairs(p: int):
    return [(i, j) for i in range(p) for j in range(i, p)]


def _solve_batches(xs: Sequence[str], keep: Sequence[str]):
    p = len(xs)
    pairs = _pairs(p)

    def solve(batches):
        for b in batches:
            out = {k: b[k].to_numpy() for k in keep}
            coef = np.full((len(b), p), np.nan)
            icpt = np.full(len(b), np.nan)
            ok = np.zeros(len(b), dtype=bool)
            for r in range(len(b)):
                n = b["_n"].iat[r]
                if n < p + 1:
                    continue
                sxx = np.zeros((p, p))
                for (i, j) in pairs:
                    sxx[i, j] = sxx[j, i] = b[f"_s{i}_{j}"].iat[r]
                sxy = np.array([b[f"_sy{i}"].iat[r] for i in range(p)])
                d = np.sqrt(np.diag(sxx))
                mx = np.array([b[f"_mx{i}"].iat[r] for i in range(p)])
                spread = d / np.sqrt(n)
                if np.any(~np.isfinite(d)) or np.any(spread <= 1e-12 * np.maximum(1.0, np.abs(mx))):
                    continue
                scaled = sxx / np.outer(d, d)
                eig = np.linalg.eigvalsh(scaled)
                if eig.min() <= RANK_TOL * max(eig.max(), 1.0):
                    continue
                beta = np.linalg.solve(scaled, sxy / d) / d
                coef[r] = beta
                icpt[r] = b["_my"].iat[r] - float(np.dot(beta, mx))
                ok[r] = True
            out["_b0"] = icpt
            for i in range(p):
                out[f"_b{i + 1}"] = coef[:, i]
            out["_ok"] = ok
            yield pd.DataFrame(out)

    return solve


def ols_fit(rows: DataFrame, group: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """Per group: intercept ``b0`` and slopes ``b1..bp`` of ``y ~ 1 + xs``, with ``n``.

    Groups whose design with intercept lacks full column rank have no row.
    """
    group = list(group)
    p = len(xs)
    means = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_my"), *[F.avg(x).alias(f"_mx{i}") for i, x in enumerate(xs)]
    )
    c = rows.join(means, group)
    cx = [F.col(x) - F.col(f"_mx{i}") for i, x in enumerate(xs)]
    cy = F.col(y) - F.col("_my")
    sums = c.groupBy(*group).agg(
        F.first("_n").alias("_n"), F.first("_my").alias("_my"),
        *[F.first(f"_mx{i}").alias(f"_mx{i}") for i in range(p)],
        *[F.sum(cx[i] * cx[j]).alias(f"_s{i}_{j}") for (i, j) in _pairs(p)],
        *[F.sum(cx[i] * cy).alias(f"_sy{i}") for i in range(p)],
    )
    keep = [*group, "_n"]
    fields = [sums.schema[c] for c in keep] + [T.StructField(f"_b{i}", T.DoubleType()) for i in range(p + 1)]
    fields.append(T.StructField("_ok", T.BooleanType()))
    solved = sums.mapInPandas(_solve_batches(xs, keep), T.StructType(fields))
    return solved.where(F.col("_ok")).select(*group, *[f"_b{i}" for i in range(p + 1)], F.col("_n").alias("n"))


def predict(rows: DataFrame, fit: DataFrame, xs: Sequence[str]) -> F.Column:
    """Prediction expression for rows joined with their group's fit."""
    e = F.col("_b0")
    for i, x in enumerate(xs):
        e = e + F.col(f"_b{i + 1}") * F.col(x)
    return e


def r_squared(rows: DataFrame, fit: DataFrame, group: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """Per group of ``rows``: 1 - SSE / SST with SST about the rows' own mean, using ``fit``.

    Returns ``group``, ``n_rows`` and ``r2``; groups without a fit have no row.
    """
    group = list(group)
    j = rows.join(fit.select(*group, *[f"_b{i}" for i in range(len(xs) + 1)]), group)
    res = F.col(y) - predict(j, fit, xs)
    g = j.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(res * res).alias("_sse"),
                              (F.var_pop(y) * F.count(y)).alias("_sst"))
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return g.select(*group, "n_rows", r2.alias("r2"))
