"""Null-safe Pearson and grouped least squares against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlink.functions.stats import pearson_aggs, with_pearson
from meterlink.operators import regress as R


def _corr(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double, y double")
    out = with_pearson(df.groupBy("g").agg(*pearson_aggs("x", "y")))
    return {r["g"]: (r["n"], r["corr"]) for r in out.collect()}


def test_pearson_edge_cases(spark):
    rows = [
        (1, 1.0, 2.0), (1, 2.0, 4.0), (1, 3.0, 6.5),   # ordinary
        (2, 5.0, 1.0),                                  # one point
        (3, 2.0, 1.0), (3, 2.0, 3.0), (3, 2.0, 5.0),   # constant x
        (4, 1.0, 3.0), (4, 2.0, 2.0), (4, 3.0, 1.0),   # perfect negative
    ]
    got = _corr(spark, rows)
    want = np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1]
    assert got[1][0] == 3 and math.isclose(got[1][1], want, rel_tol=1e-12)
    assert got[2] == (1, None)
    assert got[3] == (3, None)
    assert math.isclose(got[4][1], -1.0, rel_tol=1e-12)


def _features(rng, n, collinear=False):
    u1 = 230 + rng.normal(0, 1.5, n)
    ir1, ix1, ir2, ix2 = (rng.uniform(0, 5, n) for _ in range(4))
    if collinear:
        ix2 = 2.0 * ir2
    u2 = 0.3 + 0.98 * u1 + 0.05 * ir1 + 0.02 * ix1 + 0.07 * ir2 + 0.01 * ix2 + rng.normal(0, 0.01, n)
    return np.column_stack([u1, ir1, ix1, ir2, ix2]), u2


def _lstsq(x, y):
    a = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    resid = y - a @ beta
    sst = ((y - y.mean()) ** 2).sum()
    return beta, (1 - (resid ** 2).sum() / sst) if sst > 0 else None


@pytest.mark.parametrize("case", ["full", "collinear", "few_rows", "constant_target"])
def test_grouped_least_squares_matches_lstsq(spark, case):
    rng = np.random.default_rng(7)
    n = {"full": 300, "collinear": 200, "few_rows": 4, "constant_target": 20}[case]
    x, y = _features(rng, n, collinear=(case == "collinear"))
    if case == "constant_target":
        y = np.full(n, 231.5)
    rows = [(1, 2, "A", *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "node1 long, node2 long, l1 string, u1 double, ir1 double, ix1 double, ir2 double, ix2 double, u2 double")
    fit = R.fit(df).collect()[0]
    beta, r2 = _lstsq(x, y)
    if r2 is None:
        assert fit["rsquare"] is None
        return
    assert math.isclose(fit["rsquare"], min(r2, 1.0), rel_tol=1e-8, abs_tol=1e-8)
    if case == "full":
        got = [fit[c] for c in ("b0", "b1", "r1", "x1", "r2", "x2")]
        np.testing.assert_allclose(got, beta, rtol=1e-6, atol=1e-6)
    else:
        # Coefficients are not unique; the fitted values are.
        got = np.array([fit[c] for c in ("b1", "r1", "x1", "r2", "x2")])
        fitted = fit["b0"] + x @ got
        a = np.column_stack([np.ones(n), x])
        np.testing.assert_allclose(fitted, a @ beta, rtol=1e-7, atol=1e-6)


def test_regress_all_pairs_matches_brute_force(spark):
    from helpers import data_dir
    from meterlink.operators.pairs import area_points
    from meterlink.sources import tables as T

    base = data_dir("sf0.001")
    pts = area_points(T.meter_readings(spark, base), T.meters(spark, base))
    fits = {(r["area_id"], r["node1"], r["node2"], r["phase"]): r for r in R.regress_all_pairs(pts).collect()}
    feats = R.all_pair_features(pts).toPandas()
    assert len(fits) == feats.groupby(["area_id", "node1", "node2", "l1"]).ngroups
    for key, g in feats.groupby(["area_id", "node1", "node2", "l1"]):
        x = g[["u1", "ir1", "ix1", "ir2", "ix2"]].to_numpy()
        beta, r2 = _lstsq(x, g["u2"].to_numpy())
        got = fits[key]
        if r2 is None:
            assert got["rsquare"] is None
            continue
        assert math.isclose(got["rsquare"], min(r2, 1.0), rel_tol=1e-7, abs_tol=1e-7)
        if len(g) >= 30:
            np.testing.assert_allclose(
                [got[c] for c in ("b0", "b1", "r1", "x1", "r2", "x2")], beta, rtol=1e-5, atol=1e-5
            )


def test_impedance_summary_median_is_lower_median(spark):
    rows = [(1, 1, 2, "A", 0.9, 0.0, 1.0, 3.0, 4.0, 0.1, 0.1), (1, 1, 3, "A", 0.8, 0.0, 1.0, 0.6, 0.8, -0.1, 0.1),
            (1, 2, 3, "B", None, 0.0, 1.0, 6.0, 8.0, 0.1, 0.1), (1, 2, 4, "C", 0.5, 0.0, 1.0, 1.2, 1.6, 0.1, 0.1)]
    df = spark.createDataFrame(rows, "area_id long, node1 long, node2 long, phase string, rsquare double, b0 double, b1 double, r1 double, x1 double, r2 double, x2 double")
    out = R.meter_impedance_summary(df).collect()[0]
    # z1 values 5, 1, 10, 2: lower median of four is the second smallest.
    assert out["n_fits"] == 4 and out["n_negative_r"] == 1
    assert math.isclose(out["median_z1"], 2.0)
    assert math.isclose(out["max_rsquare"], 0.9)


def test_constant_series_have_no_correlation_and_no_fit(spark):
    from pyspark.sql import functions as F

    from meterlink.functions import stats

    # Values without an exact binary form, spread over partitions, so that variances are merged.
    rows = [(k, 230.1 + k / 7, float(i % 11)) for k in range(40) for i in range(50)]
    df = spark.createDataFrame(rows, "k int, c double, v double").repartition(13)
    found = stats.with_pearson(df.groupBy("k").agg(*stats.pearson_aggs("c", "v"))).where(F.col("corr").isNotNull())
    assert found.count() == 0
    fits = df.select("k", F.col("c").alias("u2"), F.col("v").alias("f"), F.col("c").alias("g"))
    solved = stats.ols_solve(fits.groupBy("k").agg(*stats.ols_aggs("u2", ("f", "g"))), ("b1", "b2"), 2).collect()
    assert all(r["rsquare"] is None and r["b2"] == 0 for r in solved)
