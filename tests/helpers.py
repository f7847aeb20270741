"""Test helpers: table folders, DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("meter_readings", "meters", "areas", "reading_csv_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def duck_frame(base: str, sql: str) -> pd.DataFrame:
    cur = duck(base).execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return normalise(pd.DataFrame([list(r) for r in rows], columns=cols))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
    return normalise(pdf)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    """Plain Python values: naive UTC datetimes, ints, floats, None for missing."""
    out = pd.DataFrame({c: [_norm_value(v) for v in pdf[c].astype(object)] for c in pdf.columns})
    for c in out.columns:
        out[c] = out[c].astype(object).where(pd.notna(out[c]) | out[c].map(lambda v: isinstance(v, float)), None)
    return out


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, f"{round(v, 6):+.6e}")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (4, f"{v:+025d}")
    return (5, str(v))


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= atol + rtol * max(abs(fa), abs(fb))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        da = a.date() if isinstance(a, dt.datetime) else a
        db = b.date() if isinstance(b, dt.datetime) else b
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            return da == db
        return a == b
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False, rtol: float = 1e-9, atol: float = 1e-9,
                key: list[str] | None = None) -> None:
    """Equal as multisets (or in order), floats within tolerance.

    Rows are matched by sorting on ``key`` (default: every column); float
    key columns are compared after rounding, so use exact columns as key
    when floats may differ in late digits.
    """
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    g = [tuple(r) for r in got.itertuples(index=False)]
    w = [tuple(r) for r in want.itertuples(index=False)]
    if not ordered:
        idx = [got.columns.get_loc(c) for c in (key or got.columns)]
        g.sort(key=lambda r: [_sort_key(r[i]) for i in idx])
        w.sort(key=lambda r: [_sort_key(r[i]) for i in idx])
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got.columns, a, b):
            assert _close(x, y, rtol, atol), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\nwant {b}"
