"""Moments of meter pairs against numpy, and that the points of pairs never become rows."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from meterlink.operators import gap_fill as GF
from meterlink.operators import link_tree as LT
from meterlink.operators import pair_moments as PM
from meterlink.operators import pairs as P
from meterlink.operators import regress as R

POINTS = "area_id bigint, node bigint, l1 string, data_time timestamp, u double, ir double, ix double"


@pytest.fixture(scope="module")
def rows():
    # Made-up meters: gaps, a spike, a constant voltage, a copy of another meter, and one without shared times.
    rng, found = np.random.default_rng(5), []
    for node in range(1, 10):
        for h, l1 in itertools.product(range(30), "AB"):
            u = 230 + h % 7 + rng.normal()
            u = {3: 230.1, 4: 1e7 if h == 4 else u}.get(node, u)
            if node == 6:
                u = next(r[4] for r in found if r[:4] == (1, 5, l1, dt.datetime(2026, 3, 2, h % 24, h // 24)))
            if node in (5, 6) or rng.random() < 0.8:
                minute = h // 24 + (30 if node == 7 else 0)
                found.append((1, node, l1, dt.datetime(2026, 3, 2, h % 24, minute), u, rng.random(), rng.random()))
    return [*found, (2, 20, "A", dt.datetime(2026, 3, 2), 230.0, 1.0, 1.0)]


@pytest.mark.parametrize("block", [256, 4])
def test_moments_equal_those_of_each_pair(spark, rows, monkeypatch, block):
    monkeypatch.setattr(PM, "BLOCK_METERS", block)
    points = spark.createDataFrame(rows, POINTS)
    got = {(r["node_x"], r["node_y"], r["l1"]): r for r in PM.pair_moments(points, ("u", "ir"), by_phase=True).collect()}
    assert set(got) == {(x, y, p) for x, y in itertools.combinations(range(1, 10), 2) for p in "AB"}
    for (x, y, phase), r in got.items():
        one, two = ({t: (u, ir) for _, node, l1, t, u, ir, _ in rows if (node, l1) == (n, phase)} for n in (x, y))
        both = np.array([one[t] + two[t] for t in one if t in two])
        assert r["n"] == len(both)
        if not len(both):
            continue
        np.testing.assert_allclose([r[f"mean{i}"] for i in range(4)], both.mean(axis=0), rtol=1e-12)
        want = np.cov(both.T, bias=True)
        for i, j in zip(*np.triu_indices(4), strict=True):
            np.testing.assert_allclose(r[f"cov{i}{j}"], want[i, j], rtol=1e-9, atol=1e-9 * np.sqrt(want[i, i] * want[j, j]) + 1e-20)
        assert x != 3 or r["cov00"] == 0


def test_copies_correlate_fully_and_constant_voltages_not_at_all(spark, rows):
    corr = {(r["node_x"], r["node_y"]): r["corr"] for r in P.corr_upper(spark.createDataFrame(rows, POINTS)).collect()}
    assert corr[5, 6] == 1.0
    assert all(c is None for pair, c in corr.items() if 3 in pair or 7 in pair)


OPERATORS = {
    "corr_by_phase": P.corr_by_phase,
    "regress_all_pairs": R.regress_all_pairs,
    "meter_impedance_summary": lambda points: R.meter_impedance_summary(R.regress_all_pairs(points)),
    "fill_reading_gaps": GF.donor_lines,
    "corr_full": P.corr_full,
    "top_correlated_pairs": lambda points: P.top_correlated_pairs(P.corr_upper(points)),
    "corr_upper": P.corr_upper,
    "area_corr_summary": lambda points: P.area_corr_summary(points, P.corr_upper(points)),
    "best_pair": lambda points: P.best_pair(P.corr_upper(points)),
    "strongest_link_tree": LT.strongest_link_tree,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_shared_points_never_become_rows(spark, rows, name):
    plan = OPERATORS[name](spark.createDataFrame(rows, POINTS))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "data_time" in line]


@pytest.mark.parametrize("block", [256, 3])
def test_missing_hours_take_the_closest_neighbour_without_a_row_for_each(spark, monkeypatch, block):
    monkeypatch.setattr(GF, "BLOCK_METERS", block)
    # Made-up hourly voltages: the higher the meter's id, the less it follows the others; 8 is a copy of 7.
    rng, start = np.random.default_rng(7), dt.datetime(2026, 3, 2)
    source, volts = 230 + rng.normal(0, 2, 60), {}
    for node in range(1, 9):
        u = volts[7] if node == 8 else source + rng.normal(0, 0.2 * node, 60)
        volts[node] = u.copy()
    missing = {n: {h for h in range(1, 59) if rng.random() < 0.4 and n != 4} for n in volts}
    rows = [(1, n, "A", start + dt.timedelta(hours=h), float(u[h]), 1.0, 1.0) for n, u in volts.items() for h in range(60) if h not in missing[n]]
    first = int((start - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
    estimates = GF.estimate_missing(spark.createDataFrame(rows, POINTS), (first, first + 59))
    got = {(r["node"], (r["hour"] - start).total_seconds() // 3600): r for r in estimates.collect()}
    assert set(got) == {(n, h) for n, hours in missing.items() for h in hours}
    for (node, hour), r in got.items():
        lines = []
        for donor in volts:
            both = [h for h in range(60) if h not in missing[node] | missing[donor]]
            if donor != node and hour not in missing[donor] and len(both) >= 24:
                x, y = volts[donor][both], volts[node][both]
                slope = np.cov(x, y, bias=True)[0, 1] / x.var()
                lines.append((-round(np.corrcoef(x, y)[0, 1], 12), donor, y.mean() + slope * (volts[donor][int(hour)] - x.mean())))
        corr, donor, u = min(lines)
        assert (r["donor"], r["corr"], r["u"]) == (donor, pytest.approx(-corr), pytest.approx(u))
    plan = estimates._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join Inner" in line and "data_time" in line]
