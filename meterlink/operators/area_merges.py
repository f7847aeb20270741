"""All merges of an area in one go.

Each merge rests on the one before it, so an area's merges are a long chain of small steps.  An area whose hourly values
fit into a task's memory takes all of them there, on matrices of meters by points; Spark deals the areas over the tasks.
The model is that of :mod:`meterlink.operators.regress` and :mod:`meterlink.operators.merge`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlink.functions.stats import PIVOT_EPS, STEADY

MERGE = "area_id long, round int, node_x long, node_y long, slot_x int, slot_y int, n long, corr double, parent_id long, level int"
FIT = "phase string, rsquare double, b0 double, b1 double, r1 double, x1 double, r2 double, x2 double, i1_squared double, i2_squared double"


def line_fit(columns: np.ndarray) -> list[float]:
    """R squared, intercept and coefficients of the last column on the others, by least squares.

    A column that is constant or depends on earlier ones gets the coefficient 0.
    """
    means = columns.mean(axis=0)
    centred = np.where(np.ptp(columns, axis=0) == 0, 0.0, columns - means)
    cov = centred.T @ centred / len(columns)
    k = len(cov) - 1
    rows = cov[:k].copy()
    for j in range(k):
        if rows[j, j] > PIVOT_EPS * cov[j, j]:
            pivot = rows[j] / rows[j, j]
            rows -= np.outer(rows[:, j], pivot)
            rows[j] = pivot
        else:
            rows[j], rows[:, j] = 0.0, 0.0
    slopes = rows[:, k]
    rsquare = np.clip(slopes @ cov[:k, k] / cov[k, k], 0.0, 1.0) if cov[k, k] > 0 else np.nan
    return [rsquare, means[k] - slopes @ means[:k], *slopes]


def correlations(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared points and Pearson correlation of a series with each of ``others``; NaN where a value is missing or nothing is defined."""
    known = ~np.isnan(others)
    n = known.sum(axis=1)
    size = np.maximum(n, 1)[:, None]
    x, y = np.where(known, one, 0.0), np.where(known, others, 0.0)
    x, y = (np.where(known, v - v.sum(axis=1, keepdims=True) / size, 0.0) for v in (x, y))
    xx, yy, xy = ((a * b).sum(axis=1) for a, b in ((x, x), (y, y), (x, y)))
    defined = n >= 2
    # Equal values leave rounding noise.
    for i in np.flatnonzero(defined & (np.minimum(xx, yy) <= STEADY**2 * n)):
        defined[i] = np.ptp(one[known[i]]) > 0 and np.ptp(others[i, known[i]]) > 0
    return n, np.where(defined, np.clip(xy / np.sqrt(xx * yy), -1.0, 1.0), np.nan)


def merge_area(pairs: pd.DataFrame, points: pd.DataFrame, first_round: int, real_currents: bool) -> pd.DataFrame:
    """One area's merges until two nodes or no defined correlation are left, one row for each fitted phase."""
    sides = [pairs[[f"slot_{s}", f"node_{s}"]].set_axis(["slot", "node"], axis=1).drop_duplicates() for s in "xy"]
    nodes = pd.concat(sides).drop_duplicates().sort_values("slot")
    slot, node = nodes["slot"].to_numpy(), nodes["node"].to_numpy()
    i, j = (np.searchsorted(slot, pairs[f"slot_{s}"].to_numpy()) for s in "xy")
    # Rows and columns follow the slots, so the first of equal correlations is the one to merge.
    shared, corr = np.zeros((len(slot), len(slot)), dtype=np.int64), np.full((len(slot), len(slot)), -np.inf)
    shared[i, j], corr[i, j] = pairs["n"], pairs["corr"].fillna(-np.inf)

    at, when = np.unique(points["at"].to_numpy(), return_inverse=True)
    phase = at % 128
    values = np.full((3, len(slot), len(at)), np.nan)
    by_id = np.argsort(node)
    values[:, by_id[np.searchsorted(node, points["node"].to_numpy(), sorter=by_id)], when] = points[["u", "ir", "ix"]].to_numpy(np.float64).T

    active, found = np.ones(len(slot), dtype=bool), []
    for round_no in range(first_round, first_round + int(pairs["active"].iloc[0]) - 2):
        x, y = np.unravel_index(corr.argmax(), corr.shape)
        if corr[x, y] == -np.inf:
            break
        merge = [round_no, node[x], node[y], slot[x], slot[y], shared[x, y], corr[x, y], -(round_no + 1), round_no + 2]
        rows = np.flatnonzero(~np.isnan(values[:, [x, y]]).any(axis=(0, 1)))
        (u1, ir1, ix1), (u2, ir2, ix2) = values[:, x, rows], values[:, y, rows]
        sign = 1 if real_currents else -1
        parent = np.array([(u1 + u2) / 2, ir1 + sign * ir2, ix1 + sign * ix2])
        for p in np.unique(phase[rows]):
            of = phase[rows] == p
            fit = line_fit(np.column_stack([u1, ir1, ix1, -ir2, -ix2, u2])[of])
            r1, x1, r2, x2 = fit[3:]
            parent[0, of] += (ir1 * r1 + ix1 * x1 + sign * (ir2 * r2 + ix2 * x2))[of] / 2
            found.append([*merge, chr(p), *fit, *((ir**2 + ix**2)[of].mean() for ir, ix in ((ir1, ix1), (ir2, ix2)))])
        if not len(rows):
            found.append([*merge, None, *[np.nan] * 9])
        values[:, [x, y]] = np.nan
        values[:, x, rows] = parent
        node[x], active[y] = -(round_no + 1), False
        corr[[x, y]], corr[:, [x, y]] = -np.inf, -np.inf
        others = np.flatnonzero(active & (np.arange(len(slot)) != x))
        n, r = correlations(parent[0], values[0][np.ix_(others, rows)])
        low, high = np.minimum(x, others), np.maximum(x, others)
        shared[low, high], corr[low, high] = n, np.where(np.isnan(r), -np.inf, r)
    names = [c.split()[0] for c in f"{MERGE}, {FIT}".split(", ")]
    return pd.DataFrame(found, columns=names[1:]).assign(area_id=pairs["area_id"].iloc[0])[names]


def merge_areas(nodes: DataFrame, edges: DataFrame, readings: DataFrame, first_round: int, real_currents: bool = False) -> DataFrame:
    """Every area's merges from ``first_round`` on, with the fit and mean squared currents of each phase.

    ``nodes`` and ``edges`` are the active nodes and their pair table, ``readings`` has the nodes' values.  A merge without
    shared values has one row without a phase.
    """
    active = nodes.groupBy("area_id").agg(F.count(F.lit(1)).alias("active")).where("active > 2")
    # A phase is one letter.
    at = (F.unix_micros("data_time") * 128 + F.ascii("l1")).alias("at")
    points = readings.join(nodes, ["area_id", "node"], "left_semi").join(active, "area_id", "left_semi").select("area_id", "node", at, "u", "ir", "ix")
    pairs = edges.join(active, "area_id")

    def merged(pairs: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if pairs.empty or points.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in f"{MERGE}, {FIT}".split(", ")])
        with np.errstate(all="ignore"):
            return merge_area(pairs, points, first_round, real_currents)

    return pairs.groupBy("area_id").cogroup(points.groupBy("area_id")).applyInPandas(merged, f"{MERGE}, {FIT}")
