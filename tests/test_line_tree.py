"""Branch currents, line losses, supply paths and CSV exports on a planted wiring.

The readings are made up by the test: meters 1 and 2 hang on one branch, 3 and 4 on
another, and 5 on a long line of its own, all fed from one point.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from meterlink.operators.paths import paths_to_root
from meterlink.plans import jobs

# Resistance and reactance of every line, by the meters below it.
LINES = {
    (1,): (0.05, 0.02), (2,): (0.08, 0.03), (3,): (0.04, 0.01), (4,): (0.06, 0.02), (5,): (2.0, 0.5),
    (1, 2): (0.30, 0.10), (3, 4): (0.25, 0.15),
}
HOURS = 150


def _readings():
    rng = np.random.default_rng(5)
    current = {n: (rng.uniform(0.5, 6.0, HOURS), rng.uniform(0.1, 2.0, HOURS)) for n in range(1, 6)}
    feed = 230 + np.cumsum(rng.normal(0, 0.8, HOURS))
    start, rows = dt.datetime(2026, 3, 2), []
    for node, (ir, ix) in current.items():
        u = feed.copy()
        for below, (r, x) in LINES.items():
            if node in below:
                u -= r * sum(current[n][0] for n in below) + x * sum(current[n][1] for n in below)
        rows += [(1, node, "A", start + dt.timedelta(hours=h), float(u[h]), float(ir[h]), float(ix[h])) for h in range(HOURS)]
    return rows, current


def _tables(spark, folder, readings, lines):
    received = [(*r, r[3] + dt.timedelta(minutes=5)) for r in readings]
    schema = "lv int, node bigint, l1 string, data_time timestamp, u double, ir double, ix double, received_at timestamp"
    spark.createDataFrame(received, schema).write.parquet(f"{folder}/meter_readings.parquet")
    # Meter 9 has no readings; area 8 isn't among the areas.
    meters = [(n, 7, f"M{n}", "A", "house", 230.0) for n in (1, 2, 3, 4, 5, 9)]
    schema = "meter_id bigint, area_id bigint, meter_code string, phases string, meter_kind string, rated_voltage double"
    spark.createDataFrame(meters, schema).write.parquet(f"{folder}/meters.parquet")
    schema = "area_id bigint, area_code string, area_name string, feeder_code string"
    spark.createDataFrame([(7, "A7", "seven", "F1")], schema).write.parquet(f"{folder}/areas.parquet")
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{folder}/reading_csv_lines.parquet")
    return folder


def test_lines_of_all_levels_and_their_losses(spark, scratch):
    rows, current = _readings()
    lines = jobs.line_losses(spark, _tables(spark, f"{scratch}/grid", rows, []), f"{scratch}/state").collect()
    below = {n: (n,) for n in range(1, 6)}
    for line in sorted(lines, key=lambda e: e["DATA_ID"]):
        below[line["PARENT_NODE_ID"]] = tuple(sorted(below.get(line["PARENT_NODE_ID"], ()) + below[line["NODE_ID"]]))
    assert {below[e["NODE_ID"]] for e in lines} == set(LINES) - {(5,)}
    for line in lines:
        meters = below[line["NODE_ID"]]
        r, x = LINES[meters]
        assert (line["R"], line["X"]) == pytest.approx((r, x), rel=1e-4)
        ir, ix = (sum(current[n][i] for n in meters) for i in (0, 1))
        assert line["LOSS_W"] == pytest.approx(float(np.mean(r * (ir**2 + ix**2))), rel=1e-4)

    # The same state again: nothing is left to merge, and the paths follow the lines.
    paths = {p["node"]: p for p in jobs.supply_paths(spark, f"{scratch}/grid", f"{scratch}/state").collect()}
    assert set(paths) == {1, 2, 3, 4, 5}
    assert (paths[5]["root_id"], paths[5]["depth"], paths[5]["path_z"]) == (5, 0, 0.0)
    for node, branch in ((1, (1, 2)), (4, (3, 4))):
        assert paths[node]["depth"] == 2
        assert paths[node]["path_r"] == pytest.approx(LINES[(node,)][0] + LINES[branch][0], rel=1e-4)


def test_exports_fill_the_hours_that_the_feed_lacks(spark, scratch):
    rows, _ = _readings()
    late = [r for r in rows if r[3] >= dt.datetime(2026, 3, 6)]
    text = [f"{lv},{n},{p},{t:%Y-%m-%d %H:%M:%S},{u!r},{ir!r},{ix!r}" for lv, n, p, t, u, ir, ix in late]
    lines = [("good.csv", 1, "LV,NODE,L1,DATA_TIME,U,IR,IX"), *[("good.csv", i + 2, t) for i, t in enumerate(text)]]
    # Hours that the feed has too, with another voltage: they don't count.  The second file has no header.
    lines += [("good.csv", 9000, "1,1,A,2026-03-02 00:00:00,100.0,1.0,1.0"), ("bare.csv", 1, "1,1,A,2026-03-09 00:00:00,100.0,1.0,1.0")]
    whole = _tables(spark, f"{scratch}/whole", rows, [])
    split = _tables(spark, f"{scratch}/split", [r for r in rows if r not in late], lines)
    want = jobs.cluster_all_areas(spark, whole).orderBy("DATA_ID").collect()
    found = jobs.cluster_with_exports(spark, split, table_name="filled_readings")
    got = found.orderBy("DATA_ID").collect()
    assert found.columns == ["AREA_ID", "DATA_ID", "NODE_ID", "PARENT_NODE_ID", "RSQUARED", "R", "X", "Z", "B0", "B1"]
    assert spark.table("filled_readings").count() == len(rows)
    assert len(got) == len(want) == 6
    for a, b in zip(got, want, strict=True):
        assert tuple(a)[:4] == tuple(b)[:4]
        assert tuple(a)[4:] == pytest.approx(tuple(b)[4:], rel=1e-6, abs=1e-6)
    rejects = jobs.reading_csv_rejects(spark, split).collect()
    assert [(r["file_name"], r["reason"]) for r in rejects] == [("bare.csv", "no_header")]


def test_paths_against_walking_each_tree(spark, scratch):
    rng = random.Random(4)
    edges = [(1, n, n - 1, float(n), 0.5) for n in range(1, 38)]  # one long chain
    edges += [(2, n, rng.randrange(n), rng.uniform(-1, 1), rng.uniform(-1, 1)) for n in range(1, 60)]
    parent = {(a, n): (p, r, x) for a, n, p, r, x in edges}
    nodes = [(a, n) for a, top in ((1, 38), (2, 60), (3, 2)) for n in range(top)]
    found = paths_to_root(
        spark,
        spark.createDataFrame(edges, "area_id long, node long, parent long, r double, x double"),
        spark.createDataFrame(nodes, "area_id long, node long"),
        longest=60,
        folder=f"{scratch}/paths",
    )
    got = {(p["area_id"], p["node"]): p for p in found.collect()}
    assert set(got) == set(nodes)
    for area, node in nodes:
        at, depth, r, x = node, 0, 0.0, 0.0
        while (area, at) in parent:
            at, dr, dx = parent[area, at]
            depth, r, x = depth + 1, r + dr, x + dx
        row = got[area, node]
        assert (row["root_id"], row["depth"]) == (at, depth)
        assert (row["path_r"], row["path_x"], row["path_z"]) == pytest.approx((r, x, math.hypot(r, x)), abs=1e-9)
