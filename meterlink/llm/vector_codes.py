"""Compression of vectors to short codes, with Orchard's search for the nearest entries.

A vector is cut into equal parts, and each part is stored as the number of the nearest
entry in a codebook for that position.  Codebooks are fitted in rounds of assigning and averaging.

Every entry has a list of the others, sorted by distance.  A part starts at the entry it had in the
round before and walks down that entry's list.  A nearer entry is jumped to, and its list goes
on from there; entries already measured are marked.  The walk ends at the first entry that is more than
twice as far from the current one as the part is: no later one can be nearer.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.llm.vector_rounds import first_vectors, fit_entries, squared, vector_blocks
from meterlink.session import run_dir


def orchard_search(values: np.ndarray, known: bytes | None, books: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, bytes]:
    """The nearest entry of each part's codebook, ties to the lower number; ``known`` are the last round's codes."""
    n, parts, width = values.shape
    size = books.shape[1]
    apart = squared(books[:, :, None], books[:, None])
    apart[:, range(size), range(size)] = -1  # itself first, whatever equals it
    lists = np.argsort(apart, axis=2, kind="stable")[:, :, 1:]
    quarter = (np.take_along_axis(apart, lists, axis=2) + 3) // 4  # above a squared distance: more than twice as far

    values, part = values.reshape(-1, width), np.tile(np.arange(parts), n)
    best = np.zeros(n * parts, np.int64) if known is None else np.frombuffer(known, np.uint8).astype(np.int64)
    least = squared(values, books[part, best])
    seen = np.zeros((n * parts, size), bool)
    seen[np.arange(n * parts), best] = True
    at, going = np.zeros(n * parts, np.int64), np.arange(n * parts)
    while len(going := going[at[going] < size - 1]):
        here = part[going], best[going], at[going]
        near = quarter[here] <= least[going]
        going, other = going[near], lists[here][near]
        at[going] += 1
        new = ~seen[going, other]
        i, other = going[new], other[new]
        seen[i, other] = True
        distance = squared(values[i], books[part[i], other])
        nearer = (distance < least[i]) | ((distance == least[i]) & (other < best[i]))
        i = i[nearer]
        best[i], least[i], at[i] = other[nearer], distance[nearer], 0
    return best.reshape(n, parts), best.astype(np.uint8).tobytes()


def compress_vectors(
    spark: SparkSession,
    rows: DataFrame,
    *,
    vector: str = "embedding",
    key: str = "vec_id",
    dimension: int = 64,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``row, codes, distances`` for every usable vector, and the codebooks (parts, entries, width).

    ``row`` holds the other columns, ``codes`` one entry number per part and ``distances`` the squared
    distances to them, on components as integers floor(scale * x).  Codebooks start as the parts of the
    vectors with the lowest ``key``; with fewer vectors than ``entries`` (256 at most) they are shorter.
    Rows are left out if their vector is null, has another dimension, or holds a null or a component that
    isn't finite.  Repeated rows count each; an empty table gives no rows and empty codebooks.
    """
    folder = run_dir(spark, "vector-codes")
    blocks = vector_blocks(spark, rows, vector, scale, dimension, f"{folder}/blocks")
    first = first_vectors(blocks, [F.col(f"row.`{key}`").asc_nulls_last()], entries, dimension)
    books = first.reshape(-1, parts, dimension // parts).transpose(1, 0, 2)
    return fit_entries(spark, blocks, books, orchard_search, rounds, folder)


def books_checksum(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal integers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
