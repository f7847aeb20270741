"""Clustering on a planted wiring tree built by the test.

Area 1 has three parents with two leaf meters each; every leaf's voltage is
its parent's voltage minus the drop on its line, u = u_parent - R*ir - X*ix,
plus a little noise.  Area 2 has three meters, area 3 only two.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from meterlink.plans import cluster as CL

LINES = {1: (0.05, 0.02), 2: (0.08, 0.03), 3: (0.04, 0.01), 4: (0.06, 0.02), 5: (0.07, 0.04), 6: (0.03, 0.02)}
PARENT_OF = {1: 0, 2: 0, 3: 1, 4: 1, 5: 2, 6: 2}


def planted_points(hours=120, seed=3):
    rng = np.random.default_rng(seed)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    parents = [230 + np.cumsum(rng.normal(0, 0.8, hours * 3)) for _ in range(3)]
    for node, (r, x) in LINES.items():
        p = parents[PARENT_OF[node]]
        for k in range(hours * 3):
            ir, ix = rng.uniform(0.5, 6.0), rng.uniform(0.1, 2.0)
            u = p[k] - r * ir - x * ix + rng.normal(0, 1e-4)
            rows.append((1, node, "ABC"[k % 3], t0 + dt.timedelta(hours=k // 3), float(u), float(ir), float(ix)))
    # Area 2: three meters on one random voltage; area 3: two meters.
    base = 231 + np.cumsum(rng.normal(0, 0.5, hours))
    for area, nodes in ((2, (21, 22, 23)), (3, (31, 32))):
        for node in nodes:
            for k in range(hours):
                rows.append((area, node, "A", t0 + dt.timedelta(hours=k), float(base[k] + rng.normal(0, 0.05)), 1.0 + rng.uniform(), 0.5 + rng.uniform()))
    return rows


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(
        planted_points(), "area_id long, node long, l1 string, data_time timestamp, u double, ir double, ix double"
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, points):
    import tempfile

    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    return CL.cluster(spark, points, state)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) or isinstance(q, float):
                assert p is not None and q is not None and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert p == q, (x, y)


def test_rounds_and_roots(uninterrupted):
    prim = uninterrupted.primary
    counts = {r["area_id"]: r["count"] for r in prim.groupBy("area_id").count().collect()}
    # N - 2 merges per area, two edges per merge; the two-meter area merges nothing.
    assert counts == {1: 8, 2: 2}
    roots = {r["area_id"]: r["count"] for r in uninterrupted.roots.groupBy("area_id").count().collect()}
    assert roots == {1: 2, 2: 2, 3: 2}


def test_first_merges_are_siblings_with_recovered_lines(uninterrupted):
    merges = uninterrupted.merges.where("area_id = 1").orderBy("round").collect()
    first_three = {tuple(sorted((m["node_x"], m["node_y"]))) for m in merges[:3]}
    assert first_three == {(1, 2), (3, 4), (5, 6)}
    prim = uninterrupted.primary.where("area_id = 1 and DATA_ID < 6").collect()
    for row in prim:
        r, x = LINES[row["NODE_ID"]]
        assert row["RSQUARED"] > 0.9999
        assert abs(row["R"] - r) < 1e-3 and abs(row["X"] - x) < 1e-3
        assert math.isclose(row["Z"], math.hypot(row["R"], row["X"]), rel_tol=1e-12)


def test_secondary_links_to_primary(uninterrupted):
    sec = uninterrupted.secondary.where("area_id = 1")
    ids = {r["DATA_ID"] for r in uninterrupted.primary.where("area_id = 1").collect()}
    links = {r["RESULT_DATA_ID"] for r in sec.collect()}
    assert links == ids
    assert sorted(r["DATA_ID"] for r in sec.collect()) == list(range(sec.count()))


def test_full_recompute_equals_incremental(spark, points, uninterrupted, scratch):
    full = CL.cluster(spark, points, f"{scratch}/full", recompute=True)
    _same(_rows(full.primary, "area_id", "DATA_ID"), _rows(uninterrupted.primary, "area_id", "DATA_ID"))


def test_resume_after_stop_equals_uninterrupted(spark, points, uninterrupted, scratch):
    state = f"{scratch}/resume"
    CL.cluster(spark, points, state, max_rounds=2)
    resumed = CL.resume(spark, state)
    _same(_rows(resumed.primary, "area_id", "DATA_ID"), _rows(uninterrupted.primary, "area_id", "DATA_ID"))
    _same(_rows(resumed.secondary, "area_id", "DATA_ID"), _rows(uninterrupted.secondary, "area_id", "DATA_ID"))


def test_compacting_synthesized_readings_changes_nothing(spark, points, uninterrupted, scratch):
    # Compact after every second round: parents retired by then are dropped
    # from the cached readings, active ones must still be found.
    compacted = CL.cluster(spark, points, f"{scratch}/compact", compact_every=2)
    _same(_rows(compacted.primary, "area_id", "DATA_ID"), _rows(uninterrupted.primary, "area_id", "DATA_ID"))
    state = f"{scratch}/compact-resume"
    CL.cluster(spark, points, state, max_rounds=3, compact_every=2)
    resumed = CL.resume(spark, state, compact_every=2)
    _same(_rows(resumed.primary, "area_id", "DATA_ID"), _rows(uninterrupted.primary, "area_id", "DATA_ID"))
    _same(_rows(resumed.secondary, "area_id", "DATA_ID"), _rows(uninterrupted.secondary, "area_id", "DATA_ID"))


def test_tree_laws_on_tables_with_odd_rows(spark, scratch):
    from helpers import data_dir
    from meterlink.plans import jobs

    base = data_dir("odd")
    pts = jobs._points(spark, base, plausible=True)
    result = CL.cluster(spark, pts, f"{scratch}/odd")
    meters = {}
    for r in pts.select("area_id", "node").distinct().collect():
        meters.setdefault(r["area_id"], set()).add(r["node"])
    merges = {}
    for m in result.merges.collect():
        merges.setdefault(m["area_id"], []).append(m)
    roots = {}
    for r in result.roots.collect():
        roots.setdefault(r["area_id"], set()).add(r["node"])
    assert set(roots) == set(meters)
    for area, nodes in meters.items():
        done = sorted(merges.get(area, []), key=lambda m: m["round"])
        # Every merge retires two nodes and adds one: k - merges nodes remain.
        assert len(roots[area]) == len(nodes) - len(done)
        assert len(roots[area]) >= min(2, len(nodes))
        born, gone = set(), set()
        for m in done:
            for child in (m["node_x"], m["node_y"]):
                assert child in nodes or child in born
                assert child not in gone
                gone.add(child)
            assert m["parent_id"] not in nodes and m["parent_id"] not in born
            born.add(m["parent_id"])
        assert roots[area] == (nodes | born) - gone
    prim = result.primary.groupBy("area_id").count().collect()
    assert {r["area_id"]: r["count"] for r in prim} == {a: 2 * len(ms) for a, ms in merges.items() if ms}


def test_start_step_can_be_repeated_after_a_stop(spark, points, uninterrupted, scratch, monkeypatch):
    state = f"{scratch}/start"

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(CL, "oriented_edges", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            CL.cluster(spark, points, state)
    with pytest.raises(ValueError, match="no clustering to resume"):
        CL.resume(spark, state)
    CL.cluster(spark, points, state, max_rounds=1)
    again = CL.cluster(spark, points, state)
    _same(_rows(again.primary, "area_id", "DATA_ID"), _rows(uninterrupted.primary, "area_id", "DATA_ID"))


def test_merges_of_hourly_means_rest_on_many_points(spark, scratch):
    import datetime as dt
    import random

    from meterlink.operators.pairs import hourly_means

    # Made-up meters that report up to two seconds apart and miss a fifth of all hours.
    rng, rows = random.Random(1), []
    for h in range(60):
        common = rng.gauss(230, 2)
        for node in range(8):
            if rng.random() < 0.8:
                t = dt.datetime(2026, 3, 2) + dt.timedelta(hours=h, seconds=rng.choice([0, 1, 2]))
                rows.append((1, node, "A", t, common + rng.gauss(0, 1), rng.random(), rng.random()))
    points = spark.createDataFrame(rows, "area_id long, node long, l1 string, data_time timestamp, u double, ir double, ix double")
    merges = CL.cluster(spark, hourly_means(points), f"{scratch}/hours").merges.collect()
    assert len(merges) == 6 and min(m["n"] for m in merges) >= 6


def test_areas_that_fit_into_a_task_need_no_rounds(uninterrupted):
    import os

    assert not os.path.exists(f"{uninterrupted.state_dir}/rounds")
    assert uninterrupted.rounds == 4


def test_roots_are_the_same_after_rounds_and_in_tasks(spark, points, uninterrupted, scratch, monkeypatch):
    # Area 1 has six meters: two rounds, then the rest in a task.
    monkeypatch.setattr(CL, "TASK_NODES", 4)
    mixed = CL.cluster(spark, points, f"{scratch}/mixed")
    assert _rows(mixed.roots, "area_id", "slot") == _rows(uninterrupted.roots, "area_id", "slot")
    _same(_rows(mixed.secondary, "area_id", "DATA_ID"), _rows(uninterrupted.secondary, "area_id", "DATA_ID"))


def test_a_finished_clustering_is_read_and_not_repeated(spark, points, scratch, monkeypatch):
    state = f"{scratch}/finished"
    once = _rows(CL.cluster(spark, points, state).primary, "area_id", "DATA_ID")
    monkeypatch.setattr(CL, "merge_areas", None)
    assert _rows(CL.cluster(spark, points, state).primary, "area_id", "DATA_ID") == once


def test_losses_with_real_currents_are_the_same_in_rounds_and_in_tasks(spark, points, scratch, monkeypatch):
    in_tasks = CL.cluster(spark, points, f"{scratch}/tasks", real_currents=True)
    monkeypatch.setattr(CL, "TASK_NODES", 2)
    rounds = CL.cluster(spark, points, f"{scratch}/rounds", real_currents=True, compact_every=2)
    _same(_rows(in_tasks.losses, "area_id", "DATA_ID"), _rows(rounds.losses, "area_id", "DATA_ID"))
    _same(_rows(in_tasks.primary, "area_id", "DATA_ID"), _rows(rounds.primary, "area_id", "DATA_ID"))
