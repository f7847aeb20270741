"""One-to-one matches of readings that two sources took within seconds of each other."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import is_number


def distinct_exports(exported: DataFrame) -> DataFrame:
    """Level-1 exported readings with a plausible voltage; of equal rows, the first by file and line."""
    ok = (F.col("lv") == 1) & is_number("u") & (F.col("u") > 0) & (F.col("u") < 1000)
    values = [c for c in exported.columns if c not in ("file_name", "line_no")]
    first = exported.where(ok).groupBy(*values).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    return first.select("_first.*", *values)


def candidates(exported: DataFrame, feed: DataFrame, max_seconds: int) -> DataFrame:
    """``export, feed, by``: exported and feed readings of a meter and phase at most ``max_seconds`` apart.

    ``by`` orders them: the time between them, then file, line and feed time.  Readings meet in
    slots of time, so a busy meter is dealt over as many keys as it has slots.
    """
    width = max(1, max_seconds) * 1_000_000
    micros = F.unix_micros("data_time")
    slot = F.floor(micros / width)
    x = exported.select("file_name", "line_no", "node", "l1", micros.alias("at"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    y = feed.select("node", "l1", micros.alias("feed_at"), slot.alias("slot"), "data_time", "u")
    apart = F.abs(F.col("at") - F.col("feed_at"))
    return x.join(y, ["node", "l1", "slot"]).where(apart <= max_seconds * 1_000_000).select(
        F.struct("file_name", "line_no").alias("export"),
        F.struct("node", "l1", "data_time").alias("feed"),
        F.struct(apart.alias("apart"), "file_name", "line_no", "feed_at").alias("by"),
        F.col("data_time").alias("feed_time"),
        F.col("u").alias("feed_u"),
    )


def one_to_one(spark: SparkSession, found: DataFrame, folder: str) -> DataFrame:
    """The rows of ``export, feed, by, ...`` that remain if the first by ``by`` is taken, then the next of what is free.

    A candidate that comes first for both its readings is certain.  All of these are taken at once, and
    what they use up goes, until none is left.  Each step is written below ``folder``.
    """
    first_of = lambda side: F.min("by").over(Window.partitionBy(side))
    taken = None
    for step in count():
        chosen = (F.col("by") == F.col("_export")) & (F.col("by") == F.col("_feed"))
        marked = found.withColumn("_export", first_of("export")).withColumn("_feed", first_of("feed")).withColumn("taken", chosen)
        gone = lambda side: F.max("taken").over(Window.partitionBy(side))
        marked = marked.withColumn("_f", gone("feed")).withColumn("_e", gone("export"))
        left = marked.where(F.col("taken") | ~(F.col("_e") | F.col("_f"))).drop("_export", "_feed", "_e", "_f")
        seen = Observation()
        left.observe(seen, F.count_if(~F.col("taken")).alias("open")).write.parquet(f"{folder}/step-{step}")
        rows = spark.read.parquet(f"{folder}/step-{step}")
        now = rows.where("taken").drop("taken")
        taken = now if taken is None else taken.unionByName(now)
        if not seen.get["open"]:
            return taken
        found = rows.where("not taken").drop("taken")
    raise AssertionError("unreachable")


def reconcile_exports(spark: SparkSession, exported: DataFrame, feed: DataFrame, folder: str, max_seconds: int = 5) -> DataFrame:
    """Every exported reading beside the one feed reading taken within ``max_seconds`` of it, or nulls."""
    rows = distinct_exports(exported)
    matches = one_to_one(spark, candidates(rows, feed, max_seconds), folder).select("export.*", "feed_time", "feed_u")
    return rows.join(matches, ["file_name", "line_no"], "left").select(
        "file_name", "line_no", "node", "l1", "data_time", "u", "feed_time", "feed_u", (F.col("u") - F.col("feed_u")).alias("u_diff")
    )
