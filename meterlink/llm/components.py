"""Connected components of a large table of links, by alternating star contraction.

Each step is two grouped minima and two joins; no node's links ever meet in one
row, so a node with a very large number of links is dealt out like any other.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _lowest(pairs: DataFrame) -> DataFrame:
    """Per ``a``, the lowest of itself and its ``b``."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node that ``links`` (``a, b``, longs) mentions.

    A component is named by its lowest node.  Steps are written below
    ``folder``, a new folder in shared storage, so a lost executor costs one step.
    Links of a node with itself are ignored; no links give no rows.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in count():
        seen = Observation()
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("total")
        edges.observe(seen, F.count(F.lit(1)).alias("n"), total).write.parquet(f"{folder}/step-{step}")
        edges, state = spark.read.parquet(f"{folder}/step-{step}"), seen.get
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        # Large star: every higher neighbour of a node moves to the node's lowest one.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.distinct()
        # Small star: a node and its lower neighbours move to the lowest of them.
        low = _lowest(moved)
        edges = (
            moved.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionAll(low.select("a", F.col("low").alias("b"))).distinct()
        )
    raise AssertionError("unreachable")
