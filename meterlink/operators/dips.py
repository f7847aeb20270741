"""Voltage dips that several meters of an area had together.

A dip of one meter may come from its own load; a dip that its neighbours share comes from the network.  Runs of
readings and overlaps in time are both found day by day, and only what crosses midnight is put together
afterwards, so neither a meter that reports every few seconds nor a very busy area is one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import utc_day

# Dips belong together if they have more than this many seconds in common.
LEAST_SHARED = 60


def daily_runs(rows: DataFrame, level: float) -> DataFrame:
    """Unbroken runs of a day's readings below ``level`` times the usual voltage, the meter's mean on that phase.

    ``rows`` are validated readings with ``area_id``.  A run lasts from ``started`` until the meter's next reading on that
    phase, or else its last one (``ended``).  ``lowest`` is the smallest share of the usual voltage, and ``opens_day``
    and ``closes_day`` mark runs that hold a day's first or last reading.
    """
    meter, day = ["area_id", "node", "l1"], utc_day().alias("day")
    rows = rows.select(*meter, "data_time", "u", day)
    days = rows.groupBy(*meter, "day").agg(F.sum("u").alias("_sum"), F.count("u").alias("_n"), F.min("data_time").alias("first"))
    whole, in_order = Window.partitionBy(*meter), Window.partitionBy(*meter).orderBy("day")
    days = days.select(
        *meter, "day", "first", F.lead("first").over(in_order).alias("next_day"), (F.sum("_sum").over(whole) / F.sum("_n").over(whole)).alias("usual")
    )

    reading = Window.partitionBy(*meter, "day").orderBy("data_time")
    low = F.col("u") < level * F.col("usual")
    marked = rows.join(days, [*meter, "day"]).withColumn("low", low).withColumn("next", F.lead("data_time").over(reading))
    starts = F.col("low") & ~F.coalesce(F.lag("low").over(reading), F.lit(False))
    return marked.withColumn("run", F.count_if(starts).over(reading)).where("low").groupBy(*meter, "day", "run").agg(
        F.min("data_time").alias("started"),
        F.max(F.coalesce("next", "next_day", "data_time")).alias("ended"),
        F.min(F.col("u") / F.col("usual")).alias("lowest"),
        F.max(F.col("data_time") == F.col("first")).alias("opens_day"),
        F.max(F.col("next").isNull()).alias("closes_day"),
    )


def meter_dips(runs: DataFrame) -> DataFrame:
    """``area_id, node, l1, started, ended, lowest``: the runs of :func:`daily_runs`, put together across midnights."""
    meter = ["area_id", "node", "l1"]
    at_midnight = F.col("opens_day") | F.col("closes_day")
    by_start = Window.partitionBy(*meter).orderBy("started")
    goes_on = F.col("opens_day") & F.coalesce(F.lag("ended").over(by_start) == F.col("started"), F.lit(False))
    crossing = runs.where(at_midnight).withColumn("dip", F.count_if(~goes_on).over(by_start))
    joined = crossing.groupBy(*meter, "dip").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.min("lowest").alias("lowest"))
    return runs.where(~at_midnight).select(*meter, "started", "ended", "lowest").unionByName(joined.drop("dip"))


def _latest_so_far(rows: DataFrame, keys: list[str], value: Column, name: str, with_own: bool) -> DataFrame:
    """``rows`` with the largest ``value`` of the rows that started before (and, ``with_own``, of the row itself).

    The order is that of ``started`` within ``keys``; ``rows`` carry its ``day``.
    """
    rows = rows.withColumn("_value", value)
    days = rows.groupBy(*keys, "day").agg(F.max("_value").alias("_day"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*keys, "day", F.max("_day").over(earlier).alias("_before"))
    today = Window.partitionBy(*keys, "day").orderBy("started", "node").rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    latest = F.greatest("_before", F.max("_value").over(today))
    return rows.join(before, [*keys, "day"]).withColumn(name, latest).drop("_value", "_before")


def shared_dips(dips: DataFrame) -> DataFrame:
    """Per area and phase those of :func:`meter_dips` that at least two meters share, directly or through other dips.

    Columns: area_id, l1, started_at, ended_at, n_meters, lowest.  A dip has no longest duration, and a missing hour
    doesn't end it.
    """
    key = ["area_id", "l1"]
    # More than a minute in common: the same as any time in common once each dip ends a minute earlier.
    until = F.timestamp_micros(F.unix_micros("ended") - LEAST_SHARED * 1_000_000)
    dips = dips.where(until > F.col("started")).withColumn("day", utc_day("started"))
    dips = _latest_so_far(dips, key, until, "busy_until", with_own=False)
    opens = F.when(F.col("busy_until").isNull() | (F.col("busy_until") <= F.col("started")), F.col("started"))
    grouped = _latest_so_far(dips, key, opens, "started_at", with_own=True)
    found = grouped.groupBy(*key, "started_at").agg(
        F.max("ended").alias("ended_at"), F.countDistinct("node").alias("n_meters"), F.min("lowest").alias("lowest")
    )
    return found.where("n_meters >= 2").select(*key, "started_at", "ended_at", "n_meters", "lowest")
