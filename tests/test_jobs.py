"""Jobs honour the parameters they are given."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from meterlink.operators.pairs import corr_full
from meterlink.plans import jobs


@pytest.fixture(scope="module")
def pair(spark):
    """An area and two of its meters that no default would choose."""
    nodes = jobs._area_nodes(spark, data_dir("sf0.001")).groupBy("area_id").agg(F.sort_array(F.collect_set("node")).alias("n"))
    row = nodes.where(F.size("n") >= 4).orderBy(F.desc("area_id")).first()
    return row["area_id"], row["n"][-1], row["n"][-2]


def test_replace_children_merges_the_given_meters(spark, pair):
    area, x, y = pair
    base = data_dir("sf0.001")
    got = {r["node"] for r in jobs.replace_children(spark, base, node_x=x, node_y=y).select("node").distinct().collect()}
    every = {r["node"] for r in jobs._area_nodes(spark, base).where(F.col("area_id") == area).collect()}
    assert got - {80} == every - {x, y}


def test_half_a_pair_is_an_error(spark, pair):
    for job in (jobs.pair_corr, jobs.aligned_pair, jobs.replace_children, jobs.regress_pair, jobs.primary_rows):
        with pytest.raises(ValueError, match="both node_x and node_y"):
            job(spark, data_dir("sf0.001"), node_x=pair[1])


def test_primary_rows_survive_the_csv_file(spark, pair):
    _, x, y = pair
    base = data_dir("sf0.001")
    rows = jobs.primary_rows(spark, base, x, y).collect()
    back = jobs.primary_csv_roundtrip(spark, base, x, y).collect()
    assert {r["NODE_ID"] for r in back} == {r["node_id"] for r in rows} == {x, y}
    assert sorted(r["R"] for r in back) == pytest.approx(sorted(r["r"] for r in rows))


def test_pair_jobs_start_from_the_best_pair_of_the_lowest_area(spark):
    base = data_dir("sf0.001")
    best = jobs.best_pair(spark, base).orderBy("area_id").first()
    assert jobs.default_pair(spark, base) == (best["node_x"], best["node_y"])
    assert jobs.default_pair(spark, base, best["area_id"]) == (best["node_x"], best["node_y"])
    assert {r["node"] for r in jobs.parent_readings(spark, base).select("node").distinct().collect()} == {80}
    left = {r["node"] for r in jobs.replace_children(spark, base).select("node").distinct().collect()}
    assert 80 in left and not left & {best["node_x"], best["node_y"]}


def test_constant_voltages_have_no_correlation_with_themselves(spark):
    rows = [(1, n, "A", dt.datetime(2026, 3, 2, h), 230.1 + n / 7, 0.0, 0.0) for n in range(40) for h in range(24)]
    points = spark.createDataFrame(rows, "area_id long, node long, l1 string, data_time timestamp, u double, ir double, ix double")
    assert corr_full(points.repartition(7)).where("corr is not null").count() == 0
