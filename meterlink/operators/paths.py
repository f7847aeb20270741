"""Paths from meters to the root of their area's wiring tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def paths_to_root(spark: SparkSession, edges: DataFrame, nodes: DataFrame, longest: int, folder: str) -> DataFrame:
    """Per node of ``nodes`` (area_id, node) its root and the line parameters on the way there.

    ``edges`` holds area_id, node, parent, r, x; no path has more than ``longest``
    edges.  Every step doubles the length of all known paths by joining each with
    the one that starts where it ends, so a chain of a thousand lines takes ten
    steps.  Steps are written below ``folder``, a new folder in shared storage.  A
    node without a parent is its own root at depth 0.
    Columns: area_id, node, root_id, depth, path_r, path_x, path_z.
    """
    paths = edges.select("area_id", "node", F.col("parent").alias("top"), F.lit(1).alias("depth"), "r", "x")
    covered, step = 1, 0
    while True:
        paths.write.parquet(f"{folder}/paths-{step}")
        paths = spark.read.parquet(f"{folder}/paths-{step}")
        if covered >= longest:
            break
        onward = paths.select(
            "area_id", F.col("node").alias("top"), F.col("top").alias("_top"),
            F.col("depth").alias("_depth"), F.col("r").alias("_r"), F.col("x").alias("_x"),
        )
        more = F.col("_top").isNotNull()
        paths = paths.join(onward, ["area_id", "top"], "left").select(
            "area_id",
            "node",
            F.coalesce("_top", "top").alias("top"),
            *[F.when(more, F.col(c) + F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("depth", "r", "x")],
        )
        covered, step = 2 * covered, step + 1
    merged = F.col("top").isNotNull()
    found = nodes.select("area_id", "node").join(paths, ["area_id", "node"], "left").select(
        "area_id",
        "node",
        F.coalesce("top", "node").alias("root_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.when(merged, F.col("r")).otherwise(0.0).alias("path_r"),
        F.when(merged, F.col("x")).otherwise(0.0).alias("path_x"),
    )
    return found.withColumn("path_z", F.sqrt(F.col("path_r") * F.col("path_r") + F.col("path_x") * F.col("path_x")))
