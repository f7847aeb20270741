"""Cleaning of the raw readings feed: the current value per key and the
per-check accounting of every dropped row."""

from __future__ import annotations

import datetime as dt

from meterlink.operators import clean as C

FEED = (
    "lv int, node bigint, l1 string, data_time timestamp, u double, ir double, ix double, received_at timestamp"
)


def _feed(spark):
    t = dt.datetime(2026, 3, 2, 1)
    r = t + dt.timedelta(minutes=5)
    later = r + dt.timedelta(hours=3)
    rows = [
        (1, 1, "A", t, 230.0, 1.0, 0.5, r),
        (1, 1, "A", t, 230.0, 1.0, 0.5, r),  # exact re-send
        (1, 1, "A", t, 231.0, 1.0, 0.5, later),  # correction: wins
        (1, 1, " b", t, 229.0, None, 0.1, r),  # padded lower-case phase
        (1, 1, "N", t, 229.0, 1.0, 0.1, r),  # not a phase
        (1, 1, None, t, 229.0, 1.0, 0.1, r),  # no phase
        (1, 2, "C", t, float("nan"), 1.0, 0.1, r),
        (1, 2, "C", t + dt.timedelta(hours=1), None, 1.0, 0.1, r),
        (1, 2, "C", t + dt.timedelta(hours=2), 0.0, 1.0, 0.1, r),  # spike
        (1, 2, "C", t + dt.timedelta(hours=3), 9999.0, 1.0, 0.1, r),  # spike
        (3, 90, "A", t, 230.0, 1.0, 0.1, r),  # leftover synthesized node
        (1, 2, "A", t, 228.0, 0.2, 0.0, r),
        # Same arrival, different values: the larger voltage is current.
        (1, 2, "B", t, 227.0, 0.2, 0.0, r),
        (1, 2, "B", t, 227.5, 0.2, 0.0, r),
    ]
    return spark.createDataFrame(rows, FEED)


def test_clean_readings_keeps_current_plausible_values(spark):
    got = {(r["node"], r["l1"], r["data_time"]): r["u"] for r in C.clean_readings(_feed(spark)).collect()}
    t = dt.datetime(2026, 3, 2, 1)
    assert got == {(1, "A", t): 231.0, (1, "B", t): 229.0, (2, "A", t): 228.0, (2, "B", t): 227.5}


def test_drop_counts_account_for_every_row(spark):
    feed = _feed(spark)
    want = {"other_level": 1, "bad_phase": 2, "bad_u": 4, "superseded": 3, "kept": 4}
    computed = {r["check"]: r["rows"] for r in C.clean_drop_counts(feed).collect()}
    given = {r["check"]: r["rows"] for r in C.clean_drop_counts(feed, C.clean_readings(feed)).collect()}
    assert computed == want
    assert given == want
    dropped = sum(v for k, v in computed.items() if k != "kept")
    assert dropped + computed["kept"] == feed.count()
