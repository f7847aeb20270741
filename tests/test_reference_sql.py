"""Every query with reference SQL returns what its SQL states, on the tables
with nulls, repeated rows and repeated keys and on the smallest full set."""

from __future__ import annotations

import pytest

from helpers import assert_same, data_dir, duck_frame, spark_frame
from meterlink.plans import jobs
from meterlink.plans.sql import load_all

SQL = load_all()
ORDERED = {"distinct_nodes"}
KEYS = {
    "corr_upper": ["area_id", "node_x", "node_y"],
    "corr_upper_incremental": ["area_id", "node_x", "node_y"],
    "corr_full": ["area_id", "node_x", "node_y"],
    "corr_by_phase": ["area_id", "node_x", "node_y", "phase"],
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, scale):
    base = data_dir(scale)
    got = spark_frame(getattr(jobs, name)(spark, base))
    want = duck_frame(base, SQL[name])
    assert_same(got, want, ordered=name in ORDERED, key=KEYS.get(name))
