"""Line parameters of meter pairs by least squares.

For two meters x and y on shared points, the voltage of y is modelled as

    u2 = b0 + b1*u1 + r1*ir1 + x1*ix1 + r2*ir2 + x2*ix2

with y's currents negated (ir2 = -ir_y, ix2 = -ix_y): r1, x1 and r2, x2 are
the resistance and reactance of the lines from a common parent to x and y.
One fit per phase.  All fits of many pairs are a single grouped aggregate
(:func:`meterlink.functions.stats.ols_aggs`) followed by a closed-form solve
on the aggregated row, so the work is distributed by pair and phase and no
group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import is_number
from meterlink.functions.stats import ols_aggs, ols_solve
from meterlink.operators.pair_moments import pair_moments
from meterlink.operators.pairs import NODE_SALT, POINT_KEY, rows_of_nodes, two_meter_points

FEATURE_COLUMNS = ("node1", "node2", "data_time", "l1", "u1", "ir1", "ix1", "u2", "ir2", "ix2")
COEFFICIENTS = ("b1", "r1", "x1", "r2", "x2")


def _all_numbers(cols: tuple[str, ...]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(c)
    return cond


def features_on_points(x: DataFrame, y: DataFrame, keys: list[str]) -> DataFrame:
    """Regression rows from x-side and y-side readings joined on ``keys``.

    ``x`` carries node1, u1, ir1, ix1 and ``y`` node2, u2 and y's raw currents.
    Rows where any value is not a number are left out; y's currents are negated.
    """
    joined = x.join(y, keys, "inner")
    return joined.where(_all_numbers(("u1", "ir1", "ix1", "u2", "_ir2", "_ix2"))).select(
        *[k for k in keys if k not in ("l1", "data_time")],
        "node1",
        "node2",
        "data_time",
        "l1",
        "u1",
        "ir1",
        "ix1",
        "u2",
        (-F.col("_ir2")).alias("ir2"),
        (-F.col("_ix2")).alias("ix2"),
    )


def _x_side(points: DataFrame) -> DataFrame:
    return points.select(
        *[c for c in points.columns if c not in ("node", "u", "ir", "ix")],
        F.col("node").alias("node1"),
        F.col("u").alias("u1"),
        F.col("ir").alias("ir1"),
        F.col("ix").alias("ix1"),
    )


def _y_side(points: DataFrame) -> DataFrame:
    return points.select(
        *[c for c in points.columns if c not in ("node", "u", "ir", "ix")],
        F.col("node").alias("node2"),
        F.col("u").alias("u2"),
        F.col("ir").alias("_ir2"),
        F.col("ix").alias("_ix2"),
    )


def pair_features(readings: DataFrame, node_x: int, node_y: int) -> DataFrame:
    """Regression rows of one meter pair on shared (phase, data_time)."""
    pts = two_meter_points(readings, node_x, node_y)
    x = _x_side(pts.where(F.col("node") == node_x))
    y = _y_side(pts.where(F.col("node") == node_y))
    return features_on_points(x, y, ["l1", "data_time"]).select(*FEATURE_COLUMNS)


def all_pair_features(points: DataFrame) -> DataFrame:
    """Regression rows of every pair node1 < node2 of each area.

    Self-join of the area points on (area_id, l1, data_time), which the points
    are already partitioned by.
    """
    x = _x_side(points)
    y = _y_side(points)
    joined = x.join(y, list(POINT_KEY), "inner").where(F.col("node1") < F.col("node2"))
    return joined.where(_all_numbers(("u1", "ir1", "ix1", "u2", "_ir2", "_ix2"))).select(
        "area_id",
        *FEATURE_COLUMNS[:-2],
        (-F.col("_ir2")).alias("ir2"),
        (-F.col("_ix2")).alias("ix2"),
    )


def merge_features(
    points: DataFrame | list[DataFrame], merges: DataFrame, salts: int | None = None
) -> DataFrame:
    """Regression rows of the chosen pair of every area.

    ``merges`` has one row per area: (area_id, node_x, node_y).  Both sides
    are selected by a semi join with ``merges`` from the points - one frame
    or several parts, each selected on its own so that each keeps its
    partitioning; the two small sides are then joined on their shared points.  With
    ``salts`` the points are in the :func:`meterlink.operators.pairs.by_node`
    layout, so only the merge list moves even when it is too large to
    broadcast.
    """
    parts = points if isinstance(points, list) else [points]
    m = merges.select("area_id", "node_x", "node_y")
    cols = [c for c in parts[0].columns if c != NODE_SALT]

    def side(col: str) -> DataFrame:
        keys = m.select("area_id", F.col(col).alias("node"))
        rows = rows_of_nodes(parts[0], keys, salts).select(*cols)
        for part in parts[1:]:
            rows = rows.unionByName(rows_of_nodes(part, keys, salts).select(*cols))
        return rows

    return features_on_points(_x_side(side("node_x")), _y_side(side("node_y")), list(POINT_KEY)).select(
        "area_id", *FEATURE_COLUMNS
    )


def fit(features: DataFrame, keys: tuple[str, ...] = ("node1", "node2")) -> DataFrame:
    """Per pair and phase the least-squares line parameters.

    Columns: keys..., phase, rsquare, b0, b1, r1, x1, r2, x2.  A phase without
    rows gives no row.
    """
    stats = features.groupBy(*keys, "l1").agg(*ols_aggs())
    solved = ols_solve(stats, COEFFICIENTS)
    return solved.select(
        *keys, F.col("l1").alias("phase"), "rsquare", "b0", "b1", "r1", "x1", "r2", "x2"
    )


def regress_pair(readings: DataFrame, node_x: int, node_y: int) -> DataFrame:
    """Per phase line parameters of one meter pair."""
    return fit(pair_features(readings, node_x, node_y))


def regress_all_pairs(points: DataFrame) -> DataFrame:
    """Per area, pair node1 < node2 and phase: the line parameters.  Pairs without shared rows give none.

    Equals a :func:`fit` of :func:`all_pair_features`, whose rows are many times the points and are never made.
    """
    values = ("u", "ir", "ix")
    moments = pair_moments(points.where(_all_numbers(values)), values, by_phase=True).where("n > 0")
    # Positions of u1, ir1, ix1, ir2, ix2 among both meters' values, and of the target u2; the second meter's currents are negated.
    order, sign, target = (0, 1, 2, 4, 5), (1, 1, 1, -1, -1), 3
    k = range(len(order))
    cov = lambda i, j: F.col(f"cov{min(i, j)}{max(i, j)}")
    sums = {"ols_n": F.col("n"), "ols_my": F.col(f"mean{target}"), "ols_syy": cov(target, target)}
    sums |= {f"ols_m{i}": F.col(f"mean{order[i]}") * sign[i] for i in k}
    sums |= {f"ols_s{i}{j}": cov(order[i], order[j]) * (sign[i] * sign[j]) for i in k for j in k if i <= j}
    sums |= {f"ols_s{i}y": cov(order[i], target) * sign[i] for i in k}
    stats = moments.select(
        "area_id", F.col("node_x").alias("node1"), F.col("node_y").alias("node2"), F.col("l1").alias("phase"), *[c.alias(name) for name, c in sums.items()]
    )
    return ols_solve(stats, COEFFICIENTS).select("area_id", "node1", "node2", "phase", "rsquare", "b0", *COEFFICIENTS)


def with_params(features: DataFrame, fits: DataFrame, keys: tuple[str, ...] = ("node1", "node2")) -> DataFrame:
    """Each regression row with the fitted parameters of its pair and phase."""
    p = fits.withColumnRenamed("phase", "l1")
    return features.join(p, [*keys, "l1"], "left")


def pair_with_params(readings: DataFrame, node_x: int, node_y: int) -> DataFrame:
    """Regression rows of one pair joined with their phase's fit."""
    feats = pair_features(readings, node_x, node_y)
    return with_params(feats, fit(feats)).select(
        *FEATURE_COLUMNS, "rsquare", "b0", "b1", "r1", "x1", "r2", "x2"
    )


def meter_impedance_summary(fits: DataFrame) -> DataFrame:
    """Per area: number of fits, fits with a negative resistance, the lower
    median of the first line's impedance and the best R squared.

    The median is exact: a sort per area (spillable) picks the element at
    position ceil(n/2), so no area's values are ever held in memory at once.
    """
    z1 = F.sqrt(F.col("r1") * F.col("r1") + F.col("x1") * F.col("x1"))
    order = Window.partitionBy("area_id").orderBy(F.col("z1").asc_nulls_last())
    whole = Window.partitionBy("area_id")
    ranked = (
        fits.withColumn("z1", z1)
        .withColumn("_pos", F.row_number().over(order))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
    )
    median = ranked.where(F.col("_pos") == F.ceil(F.col("_n") / 2)).select(
        "area_id", F.col("z1").alias("median_z1")
    )
    totals = fits.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_fits"),
        F.sum(F.when((F.col("r1") < 0) | (F.col("r2") < 0), 1).otherwise(0)).cast("bigint").alias("n_negative_r"),
        F.max("rsquare").alias("max_rsquare"),
    )
    return totals.join(median, "area_id", "left").select(
        "area_id", "n_fits", "n_negative_r", "median_z1", "max_rsquare"
    )
