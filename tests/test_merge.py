"""One merge step against a brute-force computation in numpy.

The first merge of every area is recomputed from the usable points without
Spark: the best-correlated pair by ``numpy.corrcoef``, its per-phase fit by
``numpy.linalg.lstsq`` and the two edge rows from the phase means.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from helpers import data_dir
from meterlink.operators import merge as M
from meterlink.operators import pairs as P
from meterlink.plans import jobs
from meterlink.sources import tables as T


def _points(spark, base):
    pts = P.area_points(T.meter_readings(spark, base), T.meters(spark, base)).toPandas()
    return pts


def _corr(a, b):
    if len(a) < 2 or np.var(a) <= 0 or np.var(b) <= 0:
        return None
    return float(np.clip(np.corrcoef(a, b)[0, 1], -1.0, 1.0))


def _best_pairs(pts):
    best = {}
    for area, g in pts.groupby("area_id"):
        by_node = {n: s.set_index(["l1", "data_time"])["u"] for n, s in g.groupby("node")}
        cand = []
        for x, y in itertools.combinations(sorted(by_node), 2):
            shared = by_node[x].to_frame("ux").join(by_node[y].to_frame("uy"), how="inner")
            c = _corr(shared["ux"].to_numpy(), shared["uy"].to_numpy())
            if c is not None:
                cand.append((-c, x, y, c))
        if cand:
            _, x, y, c = min(cand)
            best[area] = (x, y, c)
    return best


def _fits(pts, area, x, y):
    g = pts[pts["area_id"] == area]
    a = g[g["node"] == x].set_index(["l1", "data_time"])[["u", "ir", "ix"]]
    b = g[g["node"] == y].set_index(["l1", "data_time"])[["u", "ir", "ix"]]
    j = a.join(b, lsuffix="1", rsuffix="2", how="inner").dropna()
    out = {}
    for phase, f in j.groupby(level="l1"):
        X = np.column_stack([np.ones(len(f)), f["u1"], f["ir1"], f["ix1"], -f["ir2"], -f["ix2"]])
        yv = f["u2"].to_numpy()
        beta = np.linalg.lstsq(X, yv, rcond=None)[0]
        ss_tot = float(((yv - yv.mean()) ** 2).sum())
        ss_res = float(((yv - X @ beta) ** 2).sum())
        rsq = None if ss_tot == 0 else 1 - ss_res / ss_tot
        out[phase] = (np.linalg.matrix_rank(X) == 6, rsq, beta)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_first_merge_round_matches_brute_force(spark, scale):
    base = data_dir(scale)
    pts = _points(spark, base)
    best = _best_pairs(pts)
    got = {(r["area_id"], r["node_id"]): r for r in jobs.first_merge_round(spark, base).collect()}
    assert {a for a, _ in got} == set(best)
    meter_ids = set(pts["node"])
    compared = 0
    for area, (x, y, corr) in best.items():
        fits = _fits(pts, area, x, y)
        assert fits, area
        unique = all(full for full, _, _ in fits.values())
        compared += unique
        rsq = np.mean([r for _, r, _ in fits.values()])
        mean = np.mean([b for _, _, b in fits.values()], axis=0)
        rx, ry = got[(area, x)], got[(area, y)]
        assert rx["parent_node_id"] == ry["parent_node_id"]
        assert rx["parent_node_id"] not in meter_ids
        # Coefficient order: b0, b1, r1, x1, r2, x2.
        for row, r, xx in ((rx, mean[2], mean[3]), (ry, mean[4], mean[5])):
            assert row["corr"] == pytest.approx(corr, rel=1e-9, abs=1e-12)
            assert row["rsquared"] == pytest.approx(rsq, rel=1e-7, abs=1e-9)
            if unique:
                assert row["r"] == pytest.approx(r, rel=1e-6, abs=1e-8)
                assert row["x"] == pytest.approx(xx, rel=1e-6, abs=1e-8)
                assert row["z"] == pytest.approx(math.hypot(r, xx), rel=1e-6, abs=1e-8)
                assert row["b0"] == pytest.approx(mean[0], rel=1e-6, abs=1e-6)
                assert row["b1"] == pytest.approx(mean[1], rel=1e-6, abs=1e-8)
    assert compared > 0


def test_parent_readings_and_replacement(spark):
    # Two children on two shared points and one unrelated meter; the fit is given.
    rows = [
        # node1, node2, data_time (hour), l1, u1, ir1, ix1, u2, ir2, ix2 (ir2, ix2 already negated)
        (1, 2, 0, "A", 230.0, 2.0, 1.0, 229.0, -1.0, -0.5),
        (1, 2, 1, "A", 231.0, 4.0, 0.0, 228.0, -3.0, -1.0),
    ]
    pwp = spark.createDataFrame(
        [r + (0.9, 1.0, 0.5, 0.1, 0.2, 0.3, 0.05) for r in rows],
        "node1 bigint, node2 bigint, data_time int, l1 string, u1 double, ir1 double, ix1 double, "
        "u2 double, ir2 double, ix2 double, rsquare double, b0 double, b1 double, r1 double, x1 double, "
        "r2 double, x2 double",
    )
    parent = M.parent_readings(pwp, pwp["node1"] * 0 - 7, pwp["node1"] * 0 + 2)
    got = sorted(tuple(r) for r in parent.collect())
    want = []
    for _, _, t, ph, u1, ir1, ix1, u2, ir2, ix2 in rows:
        u = (u1 + u2 + ir1 * 0.1 + ix1 * 0.2 + ir2 * 0.3 + ix2 * 0.05) / 2
        want.append((2, -7, ph, t, u, ir1 + ir2, ix1 + ix2))
    assert [g[:4] for g in got] == [w[:4] for w in sorted(want)]
    for g, w in zip(got, sorted(want)):
        assert g[4:] == pytest.approx(w[4:], rel=1e-12)

    readings = spark.createDataFrame(
        [(1, "A", 0, 1.0), (2, "A", 0, 2.0), (3, "A", 0, 3.0), (3, "B", 1, 4.0)],
        "node bigint, l1 string, data_time int, u double",
    )
    new = spark.createDataFrame([(-7, "A", 0, 9.0)], "node bigint, l1 string, data_time int, u double")
    merges = spark.createDataFrame([(1, 2)], "node_x bigint, node_y bigint")
    after = sorted(tuple(r) for r in M.replace_children(readings, new, merges, keys=()).collect())
    assert after == [(-7, "A", 0, 9.0), (3, "A", 0, 3.0), (3, "B", 1, 4.0)]


def test_primary_and_secondary_rows(spark):
    fits = spark.createDataFrame(
        [
            (1, 2, "A", 0.9, 10.0, 0.95, 0.1, 0.2, 0.3, 0.4),
            (1, 2, "C", 0.7, 12.0, 0.85, 0.3, 0.0, 0.1, -0.2),
        ],
        "node1 bigint, node2 bigint, phase string, rsquare double, b0 double, b1 double, "
        "r1 double, x1 double, r2 double, x2 double",
    )
    merges = spark.createDataFrame([(1, 2, 1, 2, -1)], "node1 bigint, node2 bigint, node_x bigint, node_y bigint, parent_id bigint")
    prim = {r["node_id"]: r for r in M.primary_rows(fits, merges).collect()}
    assert set(prim) == {1, 2}
    assert prim[1]["parent_node_id"] == prim[2]["parent_node_id"] == -1
    assert prim[1]["rsquared"] == pytest.approx(0.8)
    assert (prim[1]["r"], prim[1]["x"]) == pytest.approx((0.2, 0.1))
    assert (prim[2]["r"], prim[2]["x"]) == pytest.approx((0.2, 0.1))
    assert prim[2]["z"] == pytest.approx(math.hypot(0.2, 0.1))
    assert (prim[1]["b0"], prim[1]["b1"]) == pytest.approx((11.0, 0.9))

    sec = M.number_secondary(M.secondary_rows(fits, merges)).orderBy("DATA_ID").collect()
    assert [(r["DATA_ID"], r["PHASE"], r["RESULT_DATA_ID"]) for r in sec] == [
        (0, "A", 0), (1, "C", 0), (2, "A", 1), (3, "C", 1)
    ]
    assert [(r["R"], r["X"]) for r in sec] == [(0.1, 0.2), (0.3, 0.0), (0.3, 0.4), (0.1, -0.2)]
    assert sec[3]["Z"] == pytest.approx(math.hypot(0.1, -0.2))
