"""Missing hours of a meter's voltage, estimated from the neighbour that it follows best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import utc_hour_index
from meterlink.functions.stats import STEADY, with_pearson
from meterlink.operators.pair_moments import area_blocks, block_of, met_blocks
from meterlink.operators.pairs import shared_points

# Hours that a meter and its donor must share.
LEAST_SHARED_HOURS = 24

# An area with more meters than this is cut into blocks when donors are chosen.
BLOCK_METERS = 256


def donor_lines(points: DataFrame) -> DataFrame:
    """``area_id, node, l1, donor, corr, slope, mean_u, mean_donor``: each meter's straight line on each neighbour's voltage.

    ``points`` are hourly voltages with ``area_id``.  Every pair is compared once and read in both directions.
    """
    moments = shared_points(points, by_phase=True, steady=STEADY).where(F.col("n") >= LEAST_SHARED_HOURS)
    pairs = with_pearson(moments.withColumns({"var_x": F.col("vx"), "var_y": F.col("vy"), "both": F.col("cov")})).where("corr is not null")

    def line(meter: str, donor: str):
        return F.struct(
            F.col(f"node_{meter}").alias("node"), F.col(f"node_{donor}").alias("donor"), (F.col("both") / F.col(f"var_{donor}")).alias("slope"),
            F.col(f"mean_{meter}").alias("mean_u"), F.col(f"mean_{donor}").alias("mean_donor"),
        )

    both = F.explode(F.array(line("x", "y"), line("y", "x"))).alias("line")
    return pairs.select("area_id", "l1", "corr", both).select("line.*", "area_id", "l1", "corr")


def missing_hours(points: DataFrame, span: tuple[int, int]) -> DataFrame:
    """``area_id, node, l1, data_time`` of every hour between the first and last of ``span`` without a voltage."""
    first, last = span
    order = Window.partitionBy("area_id", "node", "l1").orderBy("h")
    # One hour after the span closes the gap behind the last voltage.
    seen = points.select("area_id", "node", "l1", utc_hour_index().alias("h"))
    after = seen.select("area_id", "node", "l1").distinct().withColumn("h", F.lit(last + 1).cast("long"))
    gaps = seen.unionByName(after).withColumn("since", F.coalesce(F.lag("h").over(order), F.lit(first - 1)) + 1)
    hours = F.explode(F.sequence(F.col("since"), F.col("h") - 1)).alias("h")
    return gaps.where(F.col("since") < F.col("h")).select("area_id", "node", "l1", hours).select(
        "area_id", "node", "l1", F.timestamp_seconds(F.col("h") * 3600).alias("data_time")
    )


def offers(points: DataFrame) -> DataFrame:
    """``node, l1, data_time, donor, corr, u``: estimates for missing hours, one from each block of neighbours with a voltage then.

    It is that of the block's closest neighbour, the lowest id among equals.  The hours of two blocks of meters meet their lines
    in one task, so a missing hour is never a row for each of its neighbours.
    """
    keys = ["area_id", "l1", "low", "high"]
    hours = met_blocks(points, BLOCK_METERS).select(*keys, "node", F.unix_micros("data_time").alias("at"), "u")
    placed = donor_lines(points).join(F.broadcast(area_blocks(points, BLOCK_METERS)), "area_id")
    one, other = block_of("node"), block_of("donor")
    # Correlations that differ by rounding only are equal.
    lines = placed.withColumns({"low": F.least(one, other), "high": F.greatest(one, other), "close": F.round("corr", 12)}).drop("_blocks")

    def choose(lines: pd.DataFrame, hours: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["node", "l1", "at", "donor", "corr", "u"])]
        nodes, row = np.unique(hours["node"].to_numpy(), return_inverse=True)
        times, column = np.unique(hours["at"].to_numpy(), return_inverse=True)
        voltage = np.full((len(nodes), len(times)), np.nan)
        voltage[row, column] = hours["u"].to_numpy()
        known = ~np.isnan(voltage)
        for node, own in lines.sort_values(["close", "donor"], ascending=[False, True]).groupby("node"):
            donors = np.searchsorted(nodes, own["donor"].to_numpy())
            missing = np.flatnonzero(~known[np.searchsorted(nodes, node)] & known[donors].any(axis=0))
            first = known[np.ix_(donors, missing)].argmax(axis=0)
            best = own.iloc[first]
            u = best["mean_u"] + best["slope"] * (voltage[donors[first], missing] - best["mean_donor"])
            found.append(best[["node", "l1", "donor", "corr"]].assign(at=times[missing], u=u))
        return pd.concat(found[1:] or found)

    met = lines.groupBy(*keys).cogroup(hours.groupBy(*keys)).applyInPandas(choose, "node long, l1 string, at long, donor long, corr double, u double")
    return met.select("node", "l1", F.timestamp_micros("at").alias("data_time"), "donor", "corr", "u")


def estimate_missing(points: DataFrame, span: tuple[int, int]) -> DataFrame:
    """Every missing hour with its ``donor``, their ``corr`` and the estimated voltage ``u``.

    The donor is the neighbour with a voltage in that hour that the meter follows most closely, the lowest id
    among equals.  Hours without a donor have nulls.  Estimates are never used for other estimates.
    """
    order = F.struct(F.round("corr", 12), -F.col("donor"))
    best = offers(points).groupBy("node", "l1", "data_time").agg(F.max_by(F.struct("donor", "corr", "u"), order).alias("best"))
    found = missing_hours(points, span).join(best, ["node", "l1", "data_time"], "left")
    return found.select("node", "l1", F.col("data_time").alias("hour"), "best.donor", "best.corr", "best.u")
