"""Voltage dips that meters share; all readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from meterlink.operators import dips

START = dt.datetime(2026, 3, 2, 21)
ROWS = "area_id long, node long, l1 string, data_time timestamp, u double"


def shared(spark, rows):
    return dips.shared_dips(dips.meter_dips(dips.daily_runs(spark.createDataFrame(rows, ROWS), 0.985)))


def shared_by_brute_force(rows, level):
    """Every dip against every other, then sets by spreading from dip to dip."""
    found = []
    for node in {r[1] for r in rows}:
        mine = sorted((r[3], r[4], r[0]) for r in rows if r[1] == node)
        usual = sum(u for _, u, _ in mine) / len(mine)
        run = []
        for i, (at, u, area) in enumerate(mine):
            if u < level * usual:
                run.append((at, u / usual))
            if run and (u >= level * usual or i == len(mine) - 1):
                found.append((area, run[0][0], at, node, min(s for _, s in run)))
                run = []
    sets, left = [], set(found)
    while left:
        group, new = set(), [left.pop()]
        while new:
            one = new.pop()
            group.add(one)
            near = {d for d in left if d[0] == one[0] and min(d[2], one[2]) - max(d[1], one[1]) > dt.timedelta(seconds=60)}
            left -= near
            new += near
        sets.append(group)
    return sorted(
        (min(d[0] for d in s), min(d[1] for d in s), max(d[2] for d in s), len({d[3] for d in s}), pytest.approx(min(d[4] for d in s)))
        for s in sets if len({d[3] for d in s}) >= 2
    )


@pytest.mark.parametrize("seed", range(3))
def test_shared_dips_equal_brute_force_over_several_days(spark, seed):
    rng = random.Random(seed)
    rows = []
    for node in range(8):
        at, low = START, False
        while at < START + dt.timedelta(days=4):
            # Some dips last for days, some readings are seconds apart, and some meters pause for a day.
            low = rng.random() < (0.9 if low else 0.07)
            rows.append((node % 2, node, "A", at, 215.0 - rng.random() if low else 230.0 + rng.random()))
            at += dt.timedelta(seconds=rng.choice([20, 60, 61, 3600, 3600, 7200, 90000 if rng.random() < 0.1 else 3600]))
    got = shared(spark, rows).collect()
    want = shared_by_brute_force(rows, 0.985)
    assert want
    assert sorted((r["area_id"], r["started_at"], r["ended_at"], r["n_meters"], r["lowest"]) for r in got) == want


def test_one_meter_alone_or_a_minute_in_common_is_no_shared_dip(spark):
    at = lambda s: START + dt.timedelta(seconds=s)
    rows = [(1, n, "A", at(s), u) for n, shift in ((1, 0), (2, 540)) for s, u in ((shift, 200.0), (shift + 600, 230.0), (5000, 230.0), (6000, 230.0))]
    assert shared(spark, rows).count() == 0
    longer = [(a, n, p, t + dt.timedelta(seconds=1) if (n, t) == (1, at(600)) else t, u) for a, n, p, t, u in rows]
    assert [(r["started_at"], r["ended_at"], r["n_meters"]) for r in shared(spark, longer).collect()] == [(at(0), at(1140), 2)]
