"""Which voltage a meter follows: that of its area, of another area, or of another phase.

A meter's voltage moves with that of the meters around it.  Comparing it with the mean of
other meters shows wrong entries in the registry, swapped phase labels and the day on which a
meter was moved.  The meter itself never counts in a mean that it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import utc_day, utc_hour, utc_hour_index
from meterlink.functions.stats import STEADY, correlation
from meterlink.operators.registry import with_area
from meterlink.schema import PHASES

# A matrix of voltages in one row holds about so many values.
BLOCK_VALUES = 1_000_000

# Stands for "no area": no area has this id.
NO_AREA = -(1 << 63)

# Points that a meter needs before and after a change.
LEAST_POINTS = 24


def hourly_voltage(clean: DataFrame) -> DataFrame:
    """Mean voltage ``u`` per node, phase and UTC hour (``data_time``) of validated readings."""
    return clean.groupBy("node", "l1", utc_hour().alias("data_time")).agg(F.avg("u").alias("u"))


def beside_others(hourly: DataFrame) -> DataFrame:
    """Hourly voltages with ``others``, the mean of the area's other meters on that phase and hour.

    ``hourly`` has the meters' ``area_id``.  ``others`` is null where no other meter reported.
    """
    key = ["area_id", "l1", "data_time"]
    sums = hourly.groupBy(*key).agg(F.sum("u").alias("_sum"), F.count("u").alias("_n"))
    others = F.when(F.col("_n") > 1, (F.col("_sum") - F.col("u")) / (F.col("_n") - 1))
    return hourly.join(sums, key).withColumn("others", others).drop("_sum", "_n")


def phase_label_check(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter and reported phase, the phase whose voltage in the area it follows most closely."""
    rows = with_area(hourly, meters)
    key = ["area_id", "data_time"]
    of = lambda p: F.when(F.col("l1") == p, F.col("u"))
    area = rows.groupBy(*key).agg(*[c for p in PHASES for c in (F.sum(of(p)).alias(f"sum_{p}"), F.count(of(p)).alias(f"n_{p}"))])
    own = rows.groupBy(*key, "node").agg(*[F.max(of(p)).alias(f"u_{p}") for p in PHASES]).join(area, key)

    def others(p: str) -> Column:
        mine = F.col(f"u_{p}")
        n = F.col(f"n_{p}") - mine.isNotNull().cast("int")
        return F.when(n > 0, (F.col(f"sum_{p}") - F.coalesce(mine, F.lit(0.0))) / n)

    reported = F.array(*[F.struct(F.lit(p).alias("l1"), F.col(f"u_{p}").alias("u")) for p in PHASES])
    each = own.select("area_id", "node", *[others(p).alias(p) for p in PHASES], F.explode(reported).alias("r")).where("r.u is not null")
    found = each.groupBy("area_id", "node", F.col("r.l1").alias("l1")).agg(*[correlation(F.col("r.u"), F.col(p)).alias(p) for p in PHASES])
    best = F.greatest(*PHASES)
    first = F.coalesce(*[F.when(F.col(p) == best, F.lit(p)) for p in PHASES])
    own_corr = F.coalesce(*[F.when(F.col("l1") == p, F.col(p)) for p in PHASES])
    return found.select("area_id", "node", "l1", own_corr.alias("own_corr"), first.alias("best_phase"), best.alias("best_corr"))


# -- all meters against all areas ---------------------------------------------------

def _matrices(series: DataFrame, groups: int, length: int) -> DataFrame:
    """``part, ids, own, voltages`` from rows of ``id, own, slot, u``: a dense matrix for each of ``groups`` groups of ids.

    ``own`` is one more value per id; missing voltages are NaN.
    """

    def dense(rows: pd.DataFrame) -> pd.DataFrame:
        ids, first, row = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
        out = np.full((len(ids), length), np.nan)
        out[row, rows["slot"].to_numpy()] = rows["u"].to_numpy()
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "ids": [ids], "own": [rows["own"].to_numpy()[first]], "voltages": [out.tobytes()]})

    part = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part")
    return series.select(part, "id", "own", "slot", "u").groupBy("part").applyInPandas(dense, "part int, ids array<long>, own array<long>, voltages binary")


def correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pearson correlation of each row of ``x`` with each row of ``y`` over the places where both have a value.

    NaN below two such places or at zero variance.
    """
    known_x, known_y = ~np.isnan(x), ~np.isnan(y)
    with np.errstate(all="ignore"):
        # Deviations keep the precision that sums of squares of large values would lose.
        x, y = (np.where(k, v - np.nan_to_num(np.sum(v, axis=1, where=k) / k.sum(axis=1))[:, None], 0.0) for v, k in ((x, known_x), (y, known_y)))
        known_x, known_y = known_x.astype(float), known_y.astype(float)
        n = known_x @ known_y.T
        mean_x, mean_y = x @ known_y.T / n, known_x @ y.T / n
        square_x, square_y = (x * x) @ known_y.T / n, known_x @ (y * y).T / n
        var_x, var_y = square_x - mean_x**2, square_y - mean_y**2
        corr = np.clip((x @ y.T / n - mean_x * mean_y) / np.sqrt(var_x * var_y), -1, 1)
    defined = (n >= 2) & (var_x > STEADY**2 + 1e-12 * square_x) & (var_y > STEADY**2 + 1e-12 * square_y)
    return np.where(defined, corr, np.nan)


def _best_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each meter's best area of a block of areas, its own left out."""
    for batch in batches:
        for node, own, u, area, mean in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            node, area = np.array(node), np.array(area)
            corr = correlations(np.frombuffer(u).reshape(len(node), -1), np.frombuffer(mean).reshape(len(area), -1))
            corr[np.array(own)[:, None] == area[None]] = np.nan
            some = np.flatnonzero(~np.isnan(corr).all(axis=1))
            if len(some):
                # Areas are in ascending order: of equal ones, the lowest is found.
                best = np.nanargmax(np.round(corr[some], 12), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(area[best]), pa.array(corr[some, best])], ["node", "area_id", "corr"])


def area_assignment_check(hourly: DataFrame, meters: DataFrame, areas: DataFrame) -> DataFrame:
    """Per registered meter the area that its voltage follows most closely, of all areas.

    Meters and areas are packed into matrices, and each block of meters meets each block of areas in a row of its
    own.  Only the best area of a block is kept, so no table of all meters and areas is ever made.
    """
    registered = hourly.join(meters.select(F.col("meter_id").alias("node"), "area_id"), "node")
    known = areas.select("area_id").distinct()
    placed = beside_others(registered.join(known, "area_id", "left_semi"))
    own = placed.groupBy("node", "area_id").agg(correlation(F.col("u"), F.col("others")).alias("corr"))

    hour = utc_hour_index()
    size = registered.agg(F.min(hour), F.max(hour), F.approx_count_distinct("node"), F.approx_count_distinct("area_id")).first()
    first, last, n_nodes, n_areas = (x or 0 for x in size)
    length = len(PHASES) * (last - first + 1)
    slot = (F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("l1")) - 1) * (last - first + 1) + hour - first
    node_groups, area_groups = (-(-n * length // BLOCK_VALUES) or 1 for n in (n_nodes, n_areas))
    of_nodes = registered.select(F.col("node").alias("id"), F.coalesce("area_id", F.lit(NO_AREA)).alias("own"), slot.alias("slot"), "u")
    means = placed.groupBy("area_id", "l1", "data_time").agg(F.avg("u").alias("u"))
    of_areas = means.select(F.col("area_id").alias("id"), F.lit(NO_AREA).alias("own"), slot.alias("slot"), "u")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    x = _matrices(of_nodes, node_groups, length).withColumnRenamed("part", "nodes").withColumn("areas", every(area_groups))
    y = _matrices(of_areas, area_groups, length).select(F.col("part").alias("areas"), F.col("ids").alias("area"), F.col("voltages").alias("mean"))
    met = x.join(y.withColumn("nodes", every(node_groups)), ["nodes", "areas"])
    others = met.select("ids", "own", "voltages", "area", "mean").mapInArrow(_best_areas, "node long, area_id long, corr double")

    candidates = others.unionByName(own.where("corr is not null"))
    # Correlations that differ by rounding only are equal: the lowest area counts.
    order = F.struct(F.round("corr", 12), -F.col("area_id"))
    best = candidates.groupBy("node").agg(F.max_by("area_id", order).alias("best_area_id"), F.max("corr").alias("best_corr"))
    seen = registered.select("node", "area_id").distinct()
    return (
        seen.join(own.select("node", F.col("corr").alias("own_corr")), "node", "left")
        .join(best, "node", "left")
        .select("node", "area_id", "own_corr", "best_area_id", "best_corr")
    )


# -- changes in time ----------------------------------------------------------------

def rewired_meters(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter and phase, the day from which its voltage follows its area in another way.

    Two straight lines, before and after a midnight, are fitted for every midnight at once from running sums of
    each day's moments.  ``gain`` is the share of the single line's squared error that the best two lines save.
    """
    key = ["node", "l1"]
    points = beside_others(with_area(hourly, meters)).where("others is not null")
    whole = Window.partitionBy(*key)
    # Deviations keep the precision that sums of squares of large values would lose.
    centred = points.repartition(*key).select(
        *key, utc_day().alias("day"), (F.col("u") - F.avg("u").over(whole)).alias("v"), (F.col("others") - F.avg("others").over(whole)).alias("w")
    )
    moments = {"n": F.lit(1.0), "v": F.col("v"), "w": F.col("w"), "vv": F.col("v") ** 2, "ww": F.col("w") ** 2, "vw": F.col("v") * F.col("w")}
    days = centred.groupBy(*key, "day").agg(*[F.sum(c).alias(m) for m, c in moments.items()])
    so_far = Window.partitionBy(*key).orderBy("day")
    total = {m: F.sum(m).over(whole) for m in moments}
    days = days.select(*key, "day", *[F.sum(m).over(so_far).alias(f"before_{m}") for m in moments], *[c.alias(f"all_{m}") for m, c in total.items()])
    days = days.select("*", *[(F.col(f"all_{m}") - F.col(f"before_{m}")).alias(f"after_{m}") for m in moments])

    def spread(side: str, a: str, b: str) -> Column:
        n = F.col(f"{side}_n")
        found = F.col(f"{side}_{a}{b}") - F.col(f"{side}_{a}") * F.col(f"{side}_{b}") / n
        # What is left of equal values is rounding.
        return found if a != b else F.when(found <= n * STEADY**2 + F.lit(1e-12) * F.col(f"all_{a}{b}"), 0.0).otherwise(found)

    def error(side: str) -> Column:
        vv, ww, vw = spread(side, "v", "v"), spread(side, "w", "w"), spread(side, "v", "w")
        left = F.when(ww > 0, vv - vw * vw / ww).otherwise(vv)
        return F.when(left <= F.lit(1e-12) * F.col("all_vv"), 0.0).otherwise(left)

    def corr(side: str) -> Column:
        vv, ww = spread(side, "v", "v"), spread(side, "w", "w")
        return F.when((vv > 0) & (ww > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), spread(side, "v", "w") / F.sqrt(vv * ww))))

    allowed = (F.col("before_n") >= LEAST_POINTS) & (F.col("after_n") >= LEAST_POINTS) & (error("all") > 0)
    gain = F.greatest(F.lit(0.0), 1 - (error("before") + error("after")) / error("all"))
    # A day without points changes nothing: the earliest midnight is the one after the last day before.
    split = F.when(allowed, F.struct(gain.alias("gain"), F.date_add("day", 1).alias("changed_on"), corr("before").alias("corr_before"), corr("after").alias("corr_after")))
    best = days.select(*key, "day", split.alias("split"))
    order = F.when(F.col("split").isNotNull(), F.struct(F.round("split.gain", 12), -F.unix_date("day")))
    return best.groupBy(*key).agg(F.max_by("split", order).alias("s")).select(*key, "s.changed_on", "s.gain", "s.corr_before", "s.corr_after")
