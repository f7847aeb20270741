"""CSV sink/source round trip and raw CSV line validation."""

from __future__ import annotations

import datetime as dt
import math
from meterlink.sources import csv_lines


def test_csv_lines_classification(spark):
    # Made-up export lines with every defect the ingest handles.
    bom = "﻿"
    lines = [
        ("f1", 1, bom + "lv,node,l1,data_time,u,ir,ix"),
        ("f1", 2, "1,11,A,2026-03-02 01:00:00,231.5,1.25,0.5"),
        ("f1", 3, ""),
        ("f1", 4, "LV,NODE,L1,DATA_TIME,U,IR,IX"),
        ("f1", 5, "1,11, b,2026-03-02T02:00:00,,1.0,0.5,"),
        ("f1", 6, "1,11,C,2026/3/2 3:00,NaN,1.0,0.5"),
        ("f1", 7, "1,11,C,2026/3/2 3:00,n/a,1.0,0.5"),
        ("f1", 8, "1,11,N,2026-03-02 04:00:00,230.0,1.0,0.5"),
        ("f1", 9, "1,11,A,2026-02-30 04:00:00,230.0,1.0,0.5"),
        ("f1", 10, "1,11,A,2026-03-02 04:00,230.0,1.0,0.5"),
        ("f1", 11, "1,11,A,2026-03-02 04:00:00,230.0"),
        ("f1", 12, "1,11,A,2026-03-02 04:00:00,230.0,1.0,0.5,x"),
        ("f1", 12, "1,11,A,2026-03-02 04:00:00,230.0,1.0,0.5,x"),
        ("f2", 1, "  "),
        ("f2", 2, "NODE,LV,U,IR,IX,L1,DATA_TIME"),
        ("f2", 3, "12,1,229.5,2.0,1.0,a,2026-03-02 05:00:00"),
    ]
    df = spark.createDataFrame(lines, csv_lines.LINES)
    classified = {(r["file_name"], r["line_no"]): r for r in csv_lines.classify_lines(df).collect()}
    reasons = {k: r["reason"] for k, r in classified.items()}
    assert reasons == {
        ("f1", 2): None, ("f1", 5): None, ("f1", 6): None, ("f1", 7): "bad_number",
        ("f1", 8): "bad_phase", ("f1", 9): "bad_time", ("f1", 10): "bad_time",
        ("f1", 11): "field_count", ("f1", 12): "field_count", ("f2", 3): None,
    }
    ok = classified[("f1", 5)]
    assert ok["l1"] == "B" and ok["u"] is None and ok["data_time"] == dt.datetime(2026, 3, 2, 2, 0)
    assert classified[("f1", 6)]["data_time"] == dt.datetime(2026, 3, 2, 3, 0)
    other = classified[("f2", 3)]
    assert (other["lv"], other["node"], other["u"], other["l1"]) == (1, 12, 229.5, "A")


def test_approximate_queries_within_bounds(spark):
    from helpers import data_dir
    from pyspark.sql import functions as F

    from meterlink.operators import profile as PR
    from meterlink.operators.clean import clean_readings
    from meterlink.operators.registry import meter_areas
    from meterlink.sources import tables as T

    base = data_dir("sf0.01")
    readings, meters = T.meter_readings(spark, base), T.meters(spark, base)
    approx = {(r["area_id"], r["day"]): r["approx_meters"] for r in PR.approx_meters_per_area(readings, meters).collect()}
    rows = readings.where(F.col("lv") == 1).join(meter_areas(meters), "node")
    exact = {
        (r["area_id"], r["day"]): r["n"]
        for r in rows.groupBy("area_id", PR.utc_day().alias("day")).agg(F.countDistinct("node").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 50 else 0.05 * n)

    clean = clean_readings(readings)
    q = {(r["area_id"], r["l1"]): r for r in PR.approx_voltage_quantiles(clean, meters).collect()}
    vals = clean.join(meter_areas(meters), "node").groupBy("area_id", "l1").agg(F.sort_array(F.collect_list("u")).alias("v"))
    for r in vals.collect():
        v = r["v"]
        n = len(v)
        tol = max(1, 0.01 * n)
        for col, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            got = q[(r["area_id"], r["l1"])][col]
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - p * n) for i in ranks) <= tol + 1
