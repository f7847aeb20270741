"""Quality scores by a factorisation machine.

A text's features are its hashed words, statistics of its structure and its length class.
Besides a weight, each feature has a short vector; the product of two features' vectors weighs
their pair.  The sum over all pairs is half the difference between the squared sum and the sum of
squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.llm.samples import labelled_sample
from meterlink.llm.text import chunks, word_shingles

WORD_SLOTS = 4096
LENGTH_CLASSES = 12
#: Length of a text's word features as a vector; small, as words are many and labelled texts few.
WORD_SCALE = 0.1
#: Structure statistics, as shares of a text's characters, lines or words.
STATISTICS = ("capitals", "digits", "symbols", "exclamations", "punctuation", "line_ends", "repeated_lines", "distinct_words", "word_length", "short")
SIZE = WORD_SLOTS + len(STATISTICS) + LENGTH_CLASSES


def _statistics(text: str, n_words: int, distinct: int) -> list[float]:
    n = max(1, len(text))
    data = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    count = lambda chars: int(data[list(chars.encode())].sum())
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / n,
        count("0123456789") / n,
        min(1.0, 5 * count("#*$%&|<>{}[]\\^~") / n),
        min(1.0, 5 * count("!?") / n),
        min(1.0, 5 * count(".,;:") / n),
        min(1.0, 5 * count("\n") / n),
        1 - len(set(lines)) / max(1, len(lines)),
        distinct / max(1, n_words),
        min(1.0, n / max(1, n_words) / 20),
        1 / (1 + n_words / 20),
    ]


def sparse_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, feature and value, in order of owner; every text has features."""
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in chunks(texts):
        part = [t or "" for t in texts[a:b]]
        hashes, owner = word_shingles(part, 1)
        slots, times = np.unique(owner * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), return_counts=True)
        who = slots // WORD_SLOTS
        value = np.log1p(times)
        value *= WORD_SCALE / np.sqrt(np.bincount(who, value**2, minlength=len(part)))[who]
        n_words, distinct = np.bincount(owner, minlength=len(part)), np.bincount(who, minlength=len(part))
        stats = np.array([_statistics(t, int(n), int(d)) for t, n, d in zip(part, n_words, distinct, strict=True)])
        length = np.minimum(np.log2(n_words + 1).astype(np.int64), LENGTH_CLASSES - 1) + WORD_SLOTS + len(STATISTICS)
        every = np.arange(len(part))
        owner = np.concatenate((who, np.repeat(every, len(STATISTICS)), every))
        feature = np.concatenate((slots % WORD_SLOTS, np.tile(np.arange(len(STATISTICS)) + WORD_SLOTS, len(part)), length))
        order = np.lexsort((feature, owner))
        parts.append((owner[order] + a, feature[order], np.concatenate((value, stats.ravel(), np.ones(len(part))))[order]))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


class FactorisationMachine:
    """Weights of a fitted machine."""

    def __init__(self, intercept: float, linear: np.ndarray, factors: np.ndarray) -> None:
        self.intercept, self.linear, self.factors = intercept, linear, factors

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if not texts:
            return np.empty(0)
        owner, feature, value = sparse_features(texts)
        first = np.searchsorted(owner, np.arange(len(texts)))
        total = self.intercept + np.add.reduceat(self.linear[feature] * value, first)
        for k in range(self.factors.shape[1]):
            x = self.factors[feature, k] * value
            total += (np.add.reduceat(x, first) ** 2 - np.add.reduceat(x * x, first)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (the document with all its columns) and ``score``, from 0 to 1; a null text counts as empty."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def scored(text: pd.Series) -> pd.Series:
            return pd.Series(shared.value.probabilities(text.tolist()))

        return docs.select(F.struct("*").alias("row")).withColumn("score", scored("row.text"))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, rank: int = 4) -> FactorisationMachine:
    """Fit on a bounded sample of the documents that ``labels`` (``doc_id, quality``) covers.

    With labels of one kind or none, the machine gives every text the share of label 1.
    """
    sample = labelled_sample(spark, docs, labels, "quality")
    n = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        rate = 1.0 if n.get(1.0) else 0.0 if n else 0.5
        return FactorisationMachine(np.log((rate + 1e-6) / (1 - rate + 1e-6)), np.zeros(SIZE), np.zeros((SIZE, 1)))

    def vector(text: str) -> SparseVector:
        _, feature, value = sparse_features([text])
        return SparseVector(SIZE, feature[value != 0].tolist(), value[value != 0].tolist())

    rows = sample.select("y", F.udf(vector, VectorUDT(), useArrow=False)("text").alias("features")).coalesce(4).persist()
    machine = FMClassifier(labelCol="y", factorSize=rank, stepSize=0.1, maxIter=120, regParam=1e-4, initStd=0.05, seed=1).fit(rows)
    rows.unpersist()
    return FactorisationMachine(machine.intercept, machine.linear.toArray(), machine.factors.toArray())
