"""An area's wiring as the tree of its strongest voltage links.

The tree is the maximum spanning tree of the pair correlations.  A link that is not in the tree of some part
of the links is not in the tree of all of them either.  So the links of a large area are cut into parts, each part
keeps its own tree, and only what is left moves on to the next step.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlink.functions.stats import STEADY, with_pearson
from meterlink.operators.pairs import shared_points

# Meters of an area whose links with as many others are reduced in one task.
TREE_BLOCK = 512


def spanning_tree(links: pd.DataFrame) -> pd.DataFrame:
    """The links (``node_x, node_y, corr``) that join what no better links join.

    Better means a higher ``corr``, then the lower ``node_x``, then the lower ``node_y``.
    """
    links = links.sort_values(["corr", "node_x", "node_y"], ascending=[False, True, True])
    top: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := top.setdefault(node, node)) != node:
            top[node] = node = top[up]
        return node

    kept = []
    for x, y in zip(links["node_x"].tolist(), links["node_y"].tolist(), strict=True):
        a, b = root(x), root(y)
        kept.append(a != b)
        top[a] = b
    return links[kept]


def strongest_links(links: DataFrame) -> DataFrame:
    """Each area's spanning tree, from ``area_id, node_x, node_y, n, corr``; an undefined correlation is no link.

    Links are reduced by blocks of meters on both sides, then by blocks on one side, then by area: the last step
    gets at most one link per meter and block.
    """
    links = links.where("corr is not null")
    size = links.groupBy("area_id").agg(F.approx_count_distinct("node_x").alias("_k"))
    block = lambda node: F.pmod(F.xxhash64(node), F.ceil(F.col("_k") / TREE_BLOCK)).cast("int")
    found = links.join(size, "area_id").select(*links.columns, block("node_x").alias("_x"), block("node_y").alias("_y"))
    for keys in (["area_id", "_x", "_y"], ["area_id", "_x"], ["area_id"]):
        found = found.groupBy(*keys).applyInPandas(spanning_tree, found.schema)
    return found.select(*links.columns)


def strongest_link_tree(hourly: DataFrame) -> DataFrame:
    """Per area the links of its tree: ``area_id, node_x, node_y, n, corr``, from hourly voltages with ``area_id``."""
    moments = shared_points(hourly, steady=STEADY)
    pairs = with_pearson(moments)
    return strongest_links(pairs.select("area_id", "node_x", "node_y", F.col("n").cast("long").alias("n"), "corr"))
