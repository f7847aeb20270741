"""Bottom-k document fingerprints.

A text is the set of its runs of ``WIDTH`` code points (a shorter text has one run,
itself; an empty one has none).  Its fingerprint keeps the ``K`` lowest hashes of
the set.  The lowest hashes of a union are among those of its parts, so the
fingerprints of parts merge into that of the whole, and two fingerprints estimate
resemblance, containment and how many distinct runs there are.

As a string, a fingerprint is the base64 form of its hashes in ascending order, five
bytes each, highest byte first.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from meterlink.llm.text import chunks, mix

WIDTH = 12
K = 128
_BITS = 40


def _lowest(hashes: np.ndarray, k: int) -> np.ndarray:
    """The k lowest distinct values, ascending."""
    limit = 4 * k
    while len(hashes) > limit:
        # Nearly always enough; values that repeat a lot need another try.
        found = np.unique(np.partition(hashes, limit)[:limit])
        if len(found) > k:
            return found[:k]
        limit *= 8
    return np.unique(hashes)[:k]


def sketches(texts: list[str | None], k: int = K, width: int = WIDTH) -> list[np.ndarray]:
    """The lowest hashes of each text."""
    out: list[np.ndarray] = []
    base = np.uint64(0x9E3779B97F4A7C15)
    for a, b in chunks(texts, 500_000):
        part = [t or "" for t in texts[a:b]]
        points = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        runs = np.zeros(max(0, len(points) - width + 1), np.uint64)
        for j in range(width if len(runs) else 0):
            runs = runs * base + points[j : j + len(runs)]
        runs = mix(runs) >> np.uint64(64 - _BITS)
        at = 0
        for text in part:
            n = len(text)
            if n >= width:
                out.append(_lowest(runs[at : at + n - width + 1], k))
            else:
                whole = np.zeros(min(n, 1), np.uint64)
                for p in points[at : at + n]:
                    whole = whole * base + p
                out.append(mix(whole) >> np.uint64(64 - _BITS))
            at += n
    return out


def to_text(sketch: np.ndarray) -> str:
    """The fingerprint as a string."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint string."""
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 5)
    return np.hstack([np.zeros((len(raw), 3), np.uint8), raw]).view(">u8").astype(np.uint64).ravel()


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of two texts' runs together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of all distinct runs that both have; 1 for two empty texts."""
    union = merge(a, b, k)
    return float(len(np.intersect1d(union, np.intersect1d(a, b))) / len(union)) if len(union) else 1.0


def distinct_runs(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct runs; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**_BITS / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's distinct runs that b has too; 1 for an empty a."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_runs(merge(a, b, k), k) / distinct_runs(a, k))


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text column; a null text counts as empty, whose fingerprint is ''."""
    return pd.Series([to_text(s) for s in sketches(text.tolist())], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated resemblance of two fingerprint columns; null where one is null."""
    return pd.Series(
        [None if x is None or y is None else 1.0 if x == y else resemblance(from_text(x), from_text(y)) for x, y in zip(a, b, strict=True)],
        dtype="float64",
    )
