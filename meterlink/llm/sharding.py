"""Shard assignment by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  A region weighs as much as its racks, a rack as
much as its shards.  A key descends it: at each level every child makes a draw from the
hash of the key and its own name, and the child with the lowest draw divided by its
weight wins, so children win in proportion to their weights.  A child's draw depends on
nothing else.  If weights change in one subtree, keys move only into or out of it, and
among its own shards; a new region takes keys for itself and moves none among the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlink.session import run_dir

#: Region, rack, shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``, from the key and the child's name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) of a key column; a null key is a key like any other.

    Children of weight 0 win nothing.
    """

    def descend(node: dict | float, path: str) -> Column:
        children = [(name, child) for name, child in node.items() if _weight(child) > 0]
        if not children:
            raise ValueError(f"no weight below {path or 'the tree'}")
        leaf = not isinstance(children[0][1], dict)
        results = [F.lit(int(n)) if leaf else descend(c, f"{path}/{n}") for n, c in children]
        if len(children) == 1:
            return results[0]
        draws = [_draw(key, f"{path}/{n}", _weight(c)) for n, c in children]
        best = F.array_position(F.array(*draws), F.array_min(F.array(*draws)))
        return reduce(lambda rest, i: F.when(best == i + 1, results[i]).otherwise(rest), range(len(results) - 1), results[-1])

    return descend(tree, "")


def number_slots(spark: SparkSession, rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard.

    Rows are written first and numbered within the part they were written in, then moved up
    by the shard's rows in earlier parts, so no task sorts a whole shard.  A column
    called ``slot`` is replaced.
    """
    path = run_dir(spark, "slots")
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != slot])
    numbered = rows.select(whole.alias("row"), F.col(shard).alias("shard"), F.monotonically_increasing_id().alias("at"))
    numbered.write.parquet(path)
    numbered = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = numbered.groupBy("shard", "part").agg(F.count("*").alias("n"))
    parts = parts.withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    numbered = numbered.withColumn("within", within).join(parts.select("shard", "part", "before"), ["shard", "part"])
    return numbered.select("row.*", (F.col("before") + F.col("within")).alias(slot))
