"""Clusters around centroids, found with the Shallot search.

Each vector remembers its nearest and its second-nearest centroid, with an upper bound on the distance to the
first and a lower bound on that to all others.  Centroids move less and less, and the bounds are widened by
how far they moved: while the bounds stay apart, the vector needs no search.

Otherwise both remembered centroids are measured, and the search starts from the closer one.  Its neighbours
are sorted by distance, so only those in a ball around it can matter; the ball shrinks with each better
second-nearest centroid found.  Bounds are real numbers with a margin for rounding; the centroids that are left are
compared in exact integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.llm.vector_rounds import first_vectors, fit_entries, squared, vector_blocks
from meterlink.session import run_dir

#: More than what rounding can add up to in all rounds.
_MARGIN = 1 + 1e-9
_STATE = np.dtype([("near", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8")])


def shallot_search(values: np.ndarray, known: bytes | None, centroids: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, bytes]:
    """The nearest centroid of each vector, ties to the lower number; ``known`` is what the last round remembered."""
    values, centroids = values[:, 0], centroids[0]
    n, k = len(values), len(centroids)
    apart = np.sqrt(squared(centroids[:, None], centroids[None]))
    order = np.argsort(apart - np.eye(k), axis=1, kind="stable")[:, 1:]  # without itself
    half = apart[np.arange(k), order[:, 0]] / 2 if k > 1 else np.full(k, np.inf)

    if known is None:
        state = np.zeros(n, _STATE)
        state["second"], state["upper"], state["lower"] = min(1, k - 1), np.inf, 0
    else:
        state = np.frombuffer(known, _STATE).copy()
        moved = np.sqrt(squared(centroids, before[0])) * _MARGIN
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(k)])
        state["upper"] = (state["upper"] + moved[state["near"]]) * _MARGIN
        state["lower"] = (state["lower"] - others[state["near"]]) / _MARGIN
    near, second, upper, lower = (state[f] for f in _STATE.names)

    todo = np.flatnonzero(upper * _MARGIN >= np.maximum(lower, half[near]))
    upper[todo] = np.sqrt(squared(values[todo], centroids[near[todo]])) * _MARGIN
    todo = todo[upper[todo] * _MARGIN >= np.maximum(lower[todo], half[near[todo]])]

    x = values[todo]
    best, other = near[todo].astype(np.int64), second[todo].astype(np.int64)
    least, next_least = squared(x, centroids[best]), squared(x, centroids[other])
    swap = (next_least < least) | ((next_least == least) & (other < best))
    best, other = np.where(swap, other, best), np.where(swap, best, other)
    least, next_least = np.where(swap, next_least, least), np.where(swap, least, next_least)
    start, reach, going = best.copy(), np.sqrt(least), np.arange(len(todo))
    for place in range(k - 1):
        at = order[start[going], place]
        inside = apart[start[going], at] <= (reach[going] + np.sqrt(next_least[going])) * _MARGIN
        going, at = going[inside], at[inside]
        if not len(going):
            break
        distance = squared(x[going], centroids[at])
        nearest = (distance < least[going]) | ((distance == least[going]) & (at < best[going]))
        i = going[nearest]
        other[i], next_least[i] = best[i], least[i]
        best[i], least[i] = at[nearest], distance[nearest]
        runner_up = ~nearest & (at != best[going]) & (distance < next_least[going])
        i = going[runner_up]
        other[i], next_least[i] = at[runner_up], distance[runner_up]
    near[todo], second[todo] = best, other
    upper[todo] = np.sqrt(least) * _MARGIN
    lower[todo] = np.sqrt(next_least) / _MARGIN if k > 1 else np.inf
    return near.astype(np.int64)[:, None], state.tobytes()


def cluster_vectors(
    spark: SparkSession,
    rows: DataFrame,
    *,
    vector: str = "embedding",
    key: str = "vec_id",
    dimension: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: str = "3",
) -> tuple[DataFrame, np.ndarray]:
    """``row, cluster, distance`` for every usable vector, and the centroids (clusters, dimension).

    ``row`` holds the other columns and ``distance`` the squared distance to the cluster's centroid, on components as
    integers floor(scale * x).  Centroids start as the vectors whose ``key`` has the lowest keyed hash;
    with fewer vectors than ``clusters`` there are fewer centroids.  Rows are left out if their vector is null,
    has another dimension, or holds a null or a component that isn't finite.  Repeated rows count each; an empty
    table gives no rows and no centroids.
    """
    folder = run_dir(spark, "vector-clusters")
    blocks = vector_blocks(spark, rows, vector, scale, dimension, f"{folder}/blocks")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"row.`{key}`").cast("string")), 256)
    first = first_vectors(blocks, [drawn.asc_nulls_last()], clusters, dimension)
    found, centroids = fit_entries(spark, blocks, first[None], shallot_search, rounds, folder)
    return found.select("row", F.get("codes", F.lit(0)).alias("cluster"), F.get("distances", F.lit(0)).alias("distance")), centroids[0]


def centroid_checksums(centroids: np.ndarray) -> list[str]:
    """SHA-256 of each centroid's components as decimal integers."""
    return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
