"""Checks of registry, wiring and exports; all readings and faults are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from meterlink.operators import follow, link_tree, match

START = dt.datetime(2026, 3, 2)
HOURLY = "node long, l1 string, data_time timestamp, u double"
METERS = "meter_id long, area_id long"


@pytest.fixture(scope="module")
def grid(spark):
    """Hourly voltages of three areas for ten days; meter 1 is registered in the wrong area, 12 has its phases B and C
    swapped, 23 moves from area 3 to the voltage of area 1 on the sixth day, and 31 is alone in its area."""
    rng = np.random.default_rng(3)
    hours = 240
    area = {(a, p): 230 + rng.normal(0, 2, hours) for a in (1, 2, 3, 4) for p in "ABC"}
    rows = []
    for node in [*range(1, 7), *range(11, 17), *range(21, 27), 31]:
        a = node // 10 + 1
        for p in "ABC":
            follows = [area[1, p] if node == 23 and h >= 120 else area[a, {"B": "C", "C": "B"}.get(p, p) if node == 12 else p] for h in range(hours)]
            for h in range(hours):
                if rng.random() > 0.05:
                    rows.append((node, p, START + dt.timedelta(hours=h), float(follows[h][h] + rng.normal(0, 0.3))))
    registry = [(n, {1: 2}.get(n, n // 10 + 1)) for n in [*range(1, 7), *range(11, 17), *range(21, 27), 31]]
    return spark.createDataFrame(rows, HOURLY), spark.createDataFrame(registry, METERS)


@pytest.mark.parametrize("values", [1_000_000, 3000])
def test_a_meter_in_the_wrong_area_is_found(spark, grid, monkeypatch, values):
    monkeypatch.setattr(follow, "BLOCK_VALUES", values)  # 3000: a few meters in each block
    areas = spark.createDataFrame([(1,), (2,), (3,), (4,)], "area_id long")
    found = {r["node"]: r for r in follow.area_assignment_check(*grid, areas).collect()}
    assert found[1]["area_id"] == 2 and found[1]["best_area_id"] == 1 and found[1]["best_corr"] > 0.9 > found[1]["own_corr"]
    assert {n for n, r in found.items() if r["best_area_id"] != r["area_id"]} - {23} == {1, 31}
    assert found[31]["own_corr"] is None


def test_swapped_phase_labels_are_found(grid):
    wrong = {(r["node"], r["l1"], r["best_phase"]) for r in follow.phase_label_check(*grid).collect() if r["best_phase"] != r["l1"] and (r["best_corr"] or 0) > 0.8}
    assert wrong == {(12, "B", "C"), (12, "C", "B")}


def test_the_day_of_a_move_is_found(grid):
    found = {(r["node"], r["l1"]): r for r in follow.rewired_meters(*grid).collect()}
    for p in "ABC":
        r = found[23, p]
        assert r["changed_on"] == dt.date(2026, 3, 7) and r["gain"] > 0.3 and r["corr_before"] > 0.9 > 0.5 > abs(r["corr_after"])
    assert max(r["gain"] for (n, _), r in found.items() if n in range(2, 7)) < 0.2
    assert not any(n == 31 for n, _ in found)


@pytest.mark.parametrize("block", [512, 3])
def test_strongest_links_equal_taking_the_best_links_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(link_tree, "TREE_BLOCK", block)
    rng = random.Random(block)
    links = [(a, x, y, 5, rng.choice([None, *[i / 5 for i in range(-5, 6)]])) for a in (1, 2) for x in range(20) for y in range(x + 1, 20) if rng.random() < 0.4]
    want, part = set(), {}
    for a, x, y, _, corr in sorted((r for r in links if r[4] is not None), key=lambda r: (-r[4], r[1], r[2])):
        one, other = part.setdefault((a, x), {(a, x)}), part.setdefault((a, y), {(a, y)})
        if one is not other:
            one |= other
            part.update(dict.fromkeys(other, one))
            want.add((a, x, y, corr))
    found = link_tree.strongest_links(spark.createDataFrame(links, "area_id long, node_x long, node_y long, n long, corr double"))
    assert {(r["area_id"], r["node_x"], r["node_y"], r["corr"]) for r in found.collect()} == want


def test_strongest_link_tree_on_hourly_voltages(grid):
    hourly, meters = grid
    placed = hourly.join(meters.withColumnRenamed("meter_id", "node"), "node")
    got = {(r["area_id"], r["node_x"], r["node_y"]): r for r in link_tree.strongest_link_tree(placed).collect()}
    assert len(got) == 4 + 6 + 5
    wide = {n: s.set_index(["l1", "data_time"])["u"] for n, s in placed.toPandas().groupby("node")}
    for (_, x, y), r in got.items():
        both = pd.concat([wide[x], wide[y]], axis=1).dropna()
        assert r["n"] == len(both)
        assert r["corr"] == pytest.approx(np.corrcoef(both.to_numpy().T)[0, 1])


def test_matches_equal_taking_the_closest_pair_again_and_again(spark, scratch):
    rng = random.Random(8)
    exports = [("f", i, 1, rng.choice([1, 2]), "A", START + dt.timedelta(seconds=rng.randint(0, 300)), 230.0 + i, None, 0.5) for i in range(120)]
    exports += [("e", 900, *exports[0][2:]), ("f", 901, 1, 1, "A", START, float("nan"), None, None), ("f", 902, 2, 1, "A", START, 230.0, None, None)]
    feed = sorted({(rng.choice([1, 2]), "A", START + dt.timedelta(seconds=rng.randint(0, 300))) for _ in range(150)})
    feed = [(*f, 229.0 + i) for i, f in enumerate(feed)]
    kept = [e for e in exports[1:121]]
    pairs = sorted(
        ((abs(e[5] - f[2]), e[0], e[1], f[2], e, f) for e in kept for f in feed if e[3] == f[0] and abs(e[5] - f[2]) <= dt.timedelta(seconds=5)),
        key=lambda p: p[:4],
    )
    want: dict = {(e[0], e[1]): None for e in kept}
    used = set()
    for *_, e, f in pairs:
        if want[e[0], e[1]] is None and f not in used:
            want[e[0], e[1]] = f[3]
            used.add(f)
    exported = spark.createDataFrame(exports, "file_name string, line_no int, lv int, node long, l1 string, data_time timestamp, u double, ir double, ix double")
    got = match.reconcile_exports(spark, exported, spark.createDataFrame(feed, HOURLY), scratch).collect()
    assert {(r["file_name"], r["line_no"]): r["feed_u"] for r in got} == want
    assert len(got) == len(want)
    assert all(r["u_diff"] == (None if r["feed_u"] is None else r["u"] - r["feed_u"]) for r in got)
