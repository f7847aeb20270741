"""One merge step: a synthesized parent takes the place of two meters.

The parent's readings exist on the points both children share.  Its voltage
is the mean of the two children's voltages carried up their lines,

    u = (u1 + u2 + ir1*r1 + ix1*x1 + ir2*r2 + ix2*x2) / 2,

and its current the sum ir = ir1 + ir2, ix = ix1 + ix2 of the regression
rows (where y's currents are already negated).  The merge also yields the
result rows: a primary edge per child with phase-averaged parameters and a
secondary row per child and phase.

Every function takes frames keyed by ``keys`` (one merge per key), so the
same code serves a single pair and all areas of a clustering round at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlink.schema import PHASES


def impedance(r: Column, x: Column) -> Column:
    """|Z| = sqrt(r^2 + x^2)."""
    return F.sqrt(r * r + x * x)


def parent_readings(
    pwp: DataFrame, parent: Column, level: Column, keys: tuple[str, ...] = (), real_currents: bool = False
) -> DataFrame:
    """Readings of the synthesized parent from regression rows with parameters.

    With ``real_currents`` y's currents count with their own sign, so branch
    currents add up towards the root.  Columns: keys..., lv, node, l1, data_time, u, ir, ix.
    """
    ir2, ix2 = F.col("ir2"), F.col("ix2")
    if real_currents:
        ir2, ix2 = -ir2, -ix2
    u = (
        F.col("u1")
        + F.col("u2")
        + F.col("ir1") * F.col("r1")
        + F.col("ix1") * F.col("x1")
        + ir2 * F.col("r2")
        + ix2 * F.col("x2")
    ) / F.lit(2.0)
    return pwp.select(
        *keys,
        level.cast("int").alias("lv"),
        parent.cast("bigint").alias("node"),
        "l1",
        "data_time",
        u.alias("u"),
        (F.col("ir1") + ir2).alias("ir"),
        (F.col("ix1") + ix2).alias("ix"),
    )


def replace_children(readings: DataFrame, parent: DataFrame, merges: DataFrame, keys: tuple[str, ...] = ("area_id",)) -> DataFrame:
    """Readings with both children of each merge removed and the parent's added.

    ``merges`` holds keys..., node_x, node_y; the removal is an anti join on
    (keys, node), so any number of merges is handled without a driver-side list.
    """
    gone = merges.select(*keys, F.col("node_x").alias("node")).unionByName(
        merges.select(*keys, F.col("node_y").alias("node"))
    )
    kept = readings.join(gone, [*keys, "node"], "left_anti")
    return kept.unionByName(parent.select(*kept.columns))


def phase_means(fits: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per merge the means over fitted phases of R squared and all coefficients."""
    return fits.groupBy(*keys).agg(
        *[F.avg(c).alias(c) for c in ("rsquare", "b0", "b1", "r1", "x1", "r2", "x2")]
    )


def primary_rows(fits: DataFrame, merges: DataFrame, keys: tuple[str, ...] = ("node1", "node2")) -> DataFrame:
    """Two child-to-parent edges per merge: x with the means of r1, x1 and y
    with those of r2, x2; both with the mean R squared, b0, b1 and
    z = sqrt(r^2 + x^2) of the means.

    ``fits`` is keyed by ``keys`` (+ phase); ``merges`` by the same keys plus
    node_x, node_y, parent_id (and any extra columns to carry, e.g. round).
    A merge without fitted phases gives no rows.
    """
    means = phase_means(fits, keys)
    m = merges.join(means, list(keys), "inner")
    sides = F.explode(
        F.array(
            F.struct(F.lit(0).alias("side"), F.col("node_x").alias("node_id"), F.col("r1").alias("r"), F.col("x1").alias("x")),
            F.struct(F.lit(1).alias("side"), F.col("node_y").alias("node_id"), F.col("r2").alias("r"), F.col("x2").alias("x")),
        )
    )
    extra = [c for c in merges.columns if c not in (*keys, "node_x", "node_y", "parent_id")]
    out = m.select(*keys, *extra, "parent_id", "rsquare", "b0", "b1", sides.alias("e"))
    return out.select(
        *keys,
        *extra,
        F.col("e.side").alias("side"),
        F.col("e.node_id").cast("bigint").alias("node_id"),
        F.col("parent_id").cast("bigint").alias("parent_node_id"),
        F.col("rsquare").alias("rsquared"),
        F.col("e.r").alias("r"),
        F.col("e.x").alias("x"),
        impedance(F.col("e.r"), F.col("e.x")).alias("z"),
        "b0",
        "b1",
    )


def secondary_rows(fits: DataFrame, merges: DataFrame, keys: tuple[str, ...] = ("node1", "node2")) -> DataFrame:
    """Per merge, child and fitted phase: that phase's R squared, r, x, b0, b1, z."""
    m = merges.join(fits, list(keys), "inner")
    sides = F.explode(
        F.array(
            F.struct(F.lit(0).alias("side"), F.col("node_x").alias("node"), F.col("r1").alias("r"), F.col("x1").alias("x")),
            F.struct(F.lit(1).alias("side"), F.col("node_y").alias("node"), F.col("r2").alias("r"), F.col("x2").alias("x")),
        )
    )
    extra = [c for c in merges.columns if c not in (*keys, "node_x", "node_y", "parent_id")]
    out = m.select(*keys, *extra, "phase", "rsquare", "b0", "b1", sides.alias("e"))
    return out.select(
        *keys,
        *extra,
        F.col("e.side").alias("side"),
        F.col("e.node").cast("bigint").alias("node"),
        "phase",
        F.col("rsquare").alias("rsquared"),
        F.col("e.r").alias("r"),
        F.col("e.x").alias("x"),
        "b0",
        "b1",
        impedance(F.col("e.r"), F.col("e.x")).alias("z"),
    )


def line_losses(fits: DataFrame, merges: DataFrame, keys: tuple[str, ...] = ("node1", "node2")) -> DataFrame:
    """Per merge and side the power lost on the child's line, in watts.

    Per fitted phase this is the line's resistance times the mean of the child's
    squared current (``i1_squared``, ``i2_squared`` of ``fits``); the phases are
    summed.  A negative resistance gives a negative loss.  Columns: keys..., round, side, loss_w.
    """
    per_merge = fits.groupBy(*keys).agg(
        F.sum(F.col("r1") * F.col("i1_squared")).alias("loss1"), F.sum(F.col("r2") * F.col("i2_squared")).alias("loss2")
    )
    return merges.join(per_merge, list(keys)).select(
        *keys, "round", F.posexplode(F.array("loss1", "loss2")).alias("side", "loss_w")
    )


def phase_order(col: str = "phase") -> Column:
    """Position of a phase in A, B, C order."""
    expr = F.lit(len(PHASES))
    for i, p in reversed(list(enumerate(PHASES))):
        expr = F.when(F.col(col) == p, F.lit(i)).otherwise(expr)
    return expr


def number_secondary(secondary: DataFrame, partition: tuple[str, ...] = (), order_prefix: tuple[str, ...] = ()) -> DataFrame:
    """Secondary table rows keyed and linked to the primary rows.

    DATA_ID numbers the rows 0, 1, ... within ``partition`` by
    (order_prefix..., side, phase A/B/C); RESULT_DATA_ID is the primary row id
    of the child, 2*round + side when ``round`` is present, else side.
    """
    order = [F.col(c) for c in order_prefix] + [F.col("side"), phase_order("phase")]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    primary_id = F.col("side").cast("bigint")
    if "round" in secondary.columns:
        primary_id = F.col("round").cast("bigint") * 2 + primary_id
    return secondary.select(
        *partition,
        (F.row_number().over(w) - 1).cast("bigint").alias("DATA_ID"),
        F.col("phase").alias("PHASE"),
        F.col("rsquared").alias("RSQUARED"),
        F.col("r").alias("R"),
        F.col("x").alias("X"),
        F.col("b0").alias("B0"),
        F.col("b1").alias("B1"),
        primary_id.alias("RESULT_DATA_ID"),
        F.col("z").alias("Z"),
    )


def number_primary(primary: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Primary table rows: DATA_ID = 2*round + side (side 0 for x, 1 for y)."""
    data_id = F.col("side").cast("bigint")
    if "round" in primary.columns:
        data_id = F.col("round").cast("bigint") * 2 + data_id
    return primary.select(
        *partition,
        data_id.alias("DATA_ID"),
        F.col("node_id").alias("NODE_ID"),
        F.col("parent_node_id").alias("PARENT_NODE_ID"),
        F.col("rsquared").alias("RSQUARED"),
        F.col("r").alias("R"),
        F.col("x").alias("X"),
        F.col("z").alias("Z"),
        F.col("b0").alias("B0"),
        F.col("b1").alias("B1"),
    )
