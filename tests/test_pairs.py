"""Selecting whole meters from the salted per-meter layout of the points."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from meterlink.operators.pairs import by_node, group_pairs, rows_of_nodes

POINTS = "area_id bigint, node bigint, l1 string, data_time timestamp, u double, ir double, ix double"


def _points(spark):
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    # Meter 1 holds most rows (a high-rate meter); 2 and 3 report hourly; 4 is in another area.
    for s in range(0, 3600 * 6, 10):
        rows.append((1, 1, "ABC"[s % 3], t0 + dt.timedelta(seconds=s), 230.0 + s % 7, 1.0, 0.5))
    for h in range(6):
        for node in (2, 3):
            rows.append((1, node, "A", t0 + dt.timedelta(hours=h), 229.0 + h, None, 0.1))
        rows.append((2, 4, "B", t0 + dt.timedelta(hours=h), 231.0, 0.2, float("nan")))
    return spark.createDataFrame(rows, POINTS)


def test_salted_selection_equals_plain_semi_join(spark):
    pts = _points(spark)
    wanted = spark.createDataFrame([(1, 1), (1, 3), (2, 4), (2, 99)], "area_id bigint, node bigint")
    plain = rows_of_nodes(pts, wanted)
    salted = rows_of_nodes(by_node(pts, 4), wanted, salts=4)
    assert salted.columns == pts.columns
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
    assert salted.count() == pts.where(F.col("node") != 2).count()


def test_high_rate_meter_spreads_over_salts(spark):
    laid = by_node(_points(spark), 4).where(F.col("node") == 1)
    per_salt = {r["node_salt"]: r["count"] for r in laid.groupBy("node_salt").count().collect()}
    assert set(per_salt) == {0, 1, 2, 3}
    assert max(per_salt.values()) < 0.5 * sum(per_salt.values())


def test_blocked_pair_enumeration_is_exact(spark):
    # Area 1 has 50 meters (seven blocks of eight), area 2 three, area 3 one;
    # phase groups make a second key column.
    members = [(1, n, "A") for n in range(100, 150)] + [(2, n, "B") for n in (7, 3, 5)] + [(3, 9, "C")]
    df = spark.createDataFrame(members, "area_id bigint, node bigint, l1 string")
    got = sorted(tuple(r) for r in group_pairs(df, keys=("area_id", "l1"), block=8).collect())
    want = []
    for (a, l1), g in itertools.groupby(sorted(members), key=lambda m: (m[0], m[2])):
        nodes = sorted(n for _, n, _ in g)
        want += [(a, l1, x, y) for x, y in itertools.combinations(nodes, 2)]
    assert got == sorted(want)
    assert len(got) == 50 * 49 // 2 + 3
