"""Voltage correlation between meters of the same area.

Meters on one branch of a feeder share voltage drops, so the voltages of two
meters close to each other in the wiring move together.  The pair table built
here is the distance table of the clustering: one row per unordered pair of
meters of an area, with the number of shared (phase, data_time) points and
the Pearson correlation of the two voltages over them.

The moments of all pairs come from :mod:`meterlink.operators.pair_moments`, which
shuffles readings and never the points of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import is_number, utc_hour
from meterlink.functions.stats import pearson, pearson_aggs, variance, with_pearson
from meterlink.operators.clean import clean_rows, latest_per_key, usable_rows
from meterlink.operators.pair_moments import pair_moments
from meterlink.operators.registry import meter_areas, node_slots
from meterlink.schema import PHASES

POINT_KEY = ("area_id", "l1", "data_time")

# Salt column of the per-meter layout of the points (see :func:`by_node`).
NODE_SALT = "node_salt"

# Meters per block when the pairs of a large group are enumerated (see :func:`group_pairs`).
PAIR_BLOCK = 512


def area_points(readings: DataFrame, meters: DataFrame, plausible: bool = False) -> DataFrame:
    """Current usable readings of registered meters with their area.

    Usable: level 1, phase A/B/C, voltage a number (with ``plausible`` also
    strictly inside the plausible range).  Columns: area_id, node, l1,
    data_time, u, ir, ix, hash-partitioned on (area_id, l1, data_time) so that
    joins of meters on shared points need no further shuffle.
    """
    base = clean_rows(readings) if plausible else usable_rows(readings)
    rows = base.join(meter_areas(meters), "node", "inner")
    rows = rows.repartition(*POINT_KEY)
    latest = latest_per_key(rows, key=("area_id", "l1", "data_time", "node"))
    return latest.select("area_id", "node", "l1", "data_time", "u", "ir", "ix")


def by_node(points: DataFrame, salts: int, partitions: int | None = None) -> DataFrame:
    """The points laid out for selecting whole meters.

    Hash-partitioned on (area_id, node, salt), the salt being a hash of the
    point's (l1, data_time) modulo ``salts``: a meter's rows are spread over
    ``salts`` partitions, so even a meter holding a large share of all rows
    does not land in one task.  :func:`rows_of_nodes` selects meters from
    this layout by shuffling only the (small) list of wanted meters.  A
    fixed ``partitions`` keeps several frames in this layout co-partitioned.
    """
    salt = F.pmod(F.xxhash64("l1", "data_time"), F.lit(salts)).cast("int")
    salted = points.withColumn(NODE_SALT, salt)
    if partitions:
        return salted.repartition(partitions, "area_id", "node", NODE_SALT)
    return salted.repartition("area_id", "node", NODE_SALT)


def rows_of_nodes(points: DataFrame, wanted: DataFrame, salts: int | None = None) -> DataFrame:
    """Rows of ``points`` whose (area_id, node) is in ``wanted``.

    With ``salts``, ``points`` is the :func:`by_node` layout: each wanted
    meter is repeated once per salt and the semi join runs on
    (area_id, node, salt), which the points are already partitioned by.
    """
    keys = wanted.select("area_id", "node")
    if salts is None:
        return points.join(keys, ["area_id", "node"], "left_semi")
    salted = keys.withColumn(NODE_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return points.join(salted, ["area_id", "node", NODE_SALT], "left_semi").drop(NODE_SALT)


def shared_points(points: DataFrame, by_phase: bool = False, steady: float = 0.0) -> DataFrame:
    """Voltage moments of every meter pair node_x < node_y over their shared points.

    Per pair (and phase when ``by_phase``) the count ``n``, covariance, variances and means.  Voltages
    within ``steady`` volts count as constant.  Pairs that share no point have n = 0.
    """
    moments = pair_moments(points, ("u",), by_phase=by_phase, steady=steady)
    keys = ["area_id", "node_x", "node_y"] + (["l1"] if by_phase else [])
    return moments.select(
        *keys, "n", F.col("cov01").alias("cov"), F.col("cov00").alias("vx"), F.col("cov11").alias("vy"),
        F.col("mean0").alias("mean_x"), F.col("mean1").alias("mean_y"),
    )


def group_pairs(members: DataFrame, keys: tuple[str, ...] = ("area_id",), block: int = PAIR_BLOCK) -> DataFrame:
    """Every unordered pair node_x < node_y of the meters sharing ``keys``.

    ``members`` holds distinct (keys..., node) rows.  A group of k meters is
    cut into b = ceil(k / ``block``) blocks by a hash of the meter id; each
    meter is repeated once per block of the other side, and the pairs of an
    (x block, y block) combination are made under their own join key.  A
    group with very many meters is so enumerated by b*b tasks of about
    ``block``^2 candidates each instead of one task; a group of at most
    ``block`` meters is a single block and is not repeated.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    blocks = F.ceil(size / F.lit(block)).cast("long")
    cut = members.select(*keys, "node", blocks.alias("_nb")).withColumn(
        "_b", F.pmod(F.xxhash64("node"), F.col("_nb"))
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_nb") - 1))
    x = cut.select(*keys, F.col("node").alias("node_x"), F.col("_b").alias("_bx"), every_block.alias("_by"))
    y = cut.select(*keys, F.col("node").alias("node_y"), F.col("_b").alias("_by"), every_block.alias("_bx"))
    joined = x.join(y, [*keys, "_bx", "_by"]).where(F.col("node_x") < F.col("node_y"))
    return joined.select(*keys, "node_x", "node_y")


def area_pairs(slots: DataFrame) -> DataFrame:
    """Every unordered pair of meters of each area: (area_id, node_x, node_y)."""
    return group_pairs(slots.select("area_id", "node"))


def corr_upper(points: DataFrame) -> DataFrame:
    """Per area, every pair node_x < node_y with n shared points and their
    voltage correlation (null when undefined).  Pairs without overlap have n = 0."""
    return with_pearson(shared_points(points)).select("area_id", "node_x", "node_y", "n", "corr")


def corr_full(points: DataFrame, upper: DataFrame | None = None) -> DataFrame:
    """Symmetric correlation matrix per area, both triangles and the diagonal.

    The upper triangle is computed once and mirrored; the diagonal is each
    meter's own point count with corr 1 when its voltage varies.
    """
    up = upper if upper is not None else corr_upper(points)
    mirrored = up.select(
        "area_id", F.col("node_y").alias("node_x"), F.col("node_x").alias("node_y"), "n", "corr"
    )
    diag = (
        points.groupBy("area_id", "node")
        .agg(F.count(F.lit(1)).alias("n"), variance("u").alias("v"))
        .select(
            "area_id",
            F.col("node").alias("node_x"),
            F.col("node").alias("node_y"),
            F.col("n").cast("bigint").alias("n"),
            F.when((F.col("n") >= 2) & (F.col("v") > 0), F.lit(1.0)).alias("corr"),
        )
    )
    return up.unionByName(mirrored).unionByName(diag)


def corr_by_phase(points: DataFrame) -> DataFrame:
    """Per area, pair and phase, the voltage correlation on that phase only.

    A (pair, phase) row exists when both meters have a usable reading of that
    phase, even without a shared time (n = 0).
    """
    stats = with_pearson(shared_points(points, by_phase=True))
    return stats.select("area_id", "node_x", "node_y", F.col("l1").alias("phase"), "n", "corr")


def ranked_pairs(corr: DataFrame, k: int | None = None) -> DataFrame:
    """Pairs with a defined correlation ranked per area: corr descending, then
    node_x, then node_y.  With ``k`` only the first k per area are kept."""
    w = Window.partitionBy("area_id").orderBy(F.col("corr").desc(), "node_x", "node_y")
    ranked = corr.where(F.col("corr").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def best_pair(corr: DataFrame) -> DataFrame:
    """Per area the most strongly correlated pair; areas without a defined
    correlation give no row."""
    return ranked_pairs(corr, 1).drop("rank")


def top_correlated_pairs(corr: DataFrame, k: int = 5) -> DataFrame:
    """Per area the k most strongly correlated pairs with their rank."""
    return ranked_pairs(corr, k).select("area_id", "rank", "node_x", "node_y", "n", "corr")


def area_corr_summary(points: DataFrame, corr: DataFrame) -> DataFrame:
    """Per area: meters, pairs, defined pairs and the spread of correlations."""
    meters_per_area = points.groupBy("area_id").agg(F.countDistinct("node").alias("n_meters"))
    spread = corr.groupBy("area_id").agg(
        F.count("corr").alias("n_defined"),
        F.min("corr").alias("min_corr"),
        F.avg("corr").alias("mean_corr"),
        F.max("corr").alias("max_corr"),
    )
    return meters_per_area.join(spread, "area_id", "left").select(
        "area_id",
        F.col("n_meters").cast("bigint").alias("n_meters"),
        (F.col("n_meters") * (F.col("n_meters") - 1) / 2).cast("bigint").alias("n_pairs"),
        F.coalesce("n_defined", F.lit(0)).cast("bigint").alias("n_defined"),
        "min_corr",
        "mean_corr",
        "max_corr",
    )


def hourly_means(points: DataFrame) -> DataFrame:
    """Points with the means per meter, phase and UTC hour in place of single readings.

    Meters report some seconds apart and miss readings, so exact times that a synthesized
    parent shares with its children's neighbours dwindle with every merge; hours don't.
    Hours without a current are left out: a line's parameters need them.
    """
    hour = utc_hour().alias("data_time")
    means = points.groupBy("area_id", "node", "l1", hour).agg(
        *[F.avg(F.when(is_number(c), F.col(c))).alias(c) for c in ("u", "ir", "ix")]
    )
    return means.where(F.col("ir").isNotNull() & F.col("ix").isNotNull())


def fill_gaps(points: DataFrame, more: DataFrame) -> DataFrame:
    """``points``, and of ``more`` those whose meter, phase and time ``points`` lacks.

    Both hold one row per area, meter, phase and time; one aggregate over the two
    reads each of them once.
    """
    both = points.withColumn("_source", F.lit(0)).unionByName(more.withColumn("_source", F.lit(1)))
    found = both.groupBy("area_id", "node", "l1", "data_time").agg(F.min_by(F.struct("u", "ir", "ix"), "_source").alias("_values"))
    return found.select("area_id", "node", "l1", "data_time", "_values.*")


def pair_phase_candidates(points: DataFrame) -> DataFrame:
    """Per area every unordered meter pair crossed with the three phases."""
    pairs = area_pairs(points.select("area_id", "node").distinct())
    phases = F.explode(F.array(*[F.lit(p) for p in PHASES]))
    return pairs.select(
        "area_id", F.col("node_x").alias("node1"), F.col("node_y").alias("node2"), phases.alias("phase")
    )


def two_meter_points(readings: DataFrame, node_x: int, node_y: int) -> DataFrame:
    """Current usable readings of two meters (no registry needed)."""
    rows = usable_rows(readings).where(F.col("node").isin(node_x, node_y))
    return latest_per_key(rows).select("node", "l1", "data_time", "u", "ir", "ix")


def aligned_pair(readings: DataFrame, node_x: int, node_y: int) -> DataFrame:
    """The two meters' voltages side by side on shared (phase, data_time)."""
    pts = two_meter_points(readings, node_x, node_y)
    x = pts.where(F.col("node") == node_x).select("l1", "data_time", F.col("u").alias("u1"))
    y = pts.where(F.col("node") == node_y).select("l1", "data_time", F.col("u").alias("u2"))
    return x.join(y, ["l1", "data_time"], "inner")


def pair_corr(readings: DataFrame, node_x: int, node_y: int) -> DataFrame:
    """Voltage correlation of two meters over their shared points (one row)."""
    aligned = aligned_pair(readings, node_x, node_y)
    moments = aligned.agg(*pearson_aggs("u1", "u2"))
    return moments.select(
        F.lit(node_x).cast("bigint").alias("node_x"),
        F.lit(node_y).cast("bigint").alias("node_y"),
        F.col("n").cast("bigint").alias("n"),
        pearson(F.col("n"), F.col("cov"), F.col("vx"), F.col("vy")).alias("corr"),
    )


def column_corr(leaf: DataFrame, x: str = "u", y: str = "ir") -> DataFrame:
    """Pearson correlation of two columns over rows where both are numbers."""
    rows = leaf.where(F.col(x).isNotNull() & ~F.isnan(x) & F.col(y).isNotNull() & ~F.isnan(y))
    moments = rows.agg(*pearson_aggs(x, y))
    return moments.select(
        F.col("n").cast("bigint").alias("n"),
        pearson(F.col("n"), F.col("cov"), F.col("vx"), F.col("vy")).alias("corr"),
    )


__all__ = [
    "area_points",
    "node_slots",
    "shared_points",
    "corr_upper",
    "corr_full",
    "corr_by_phase",
    "best_pair",
    "top_correlated_pairs",
    "area_corr_summary",
    "hourly_means",
    "pair_phase_candidates",
    "aligned_pair",
    "pair_corr",
    "column_corr",
]
