"""Toxicity scores: boosted trees over dense features, calibrated by isotonic regression.

Insults are known from a short list and learnt from labelled documents: words, and
beginnings of words, that many toxic and few other documents have.  A labelled
document's own label is taken out of the counts before its features are made, so the
trees see what they will see on new text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log
from string import ascii_uppercase

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.llm.samples import labelled_sample
from meterlink.session import run_dir

#: Common insults.
INSULTS = frozenset("bastard clown coward creep disgusting dumb fool freak idiot jerk liar loser moron pathetic pig scum stupid trash ugly vermin worthless".split())
#: Words for the person spoken to, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine euch euer ihr toi tu ton votre vous te ti tú usted ustedes vosotros".split())
#: Signs that stand for letters in disguised words.
_SIGNS = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"[^\W_][\w@$!*'-]*")
#: At most so many learnt words and word beginnings are kept.
TERMS = 50_000
#: Terms that a task counts, and words whose weight it remembers, before it starts afresh.
REMEMBERED = 50_000
_STRONG, _MILD = log(20), log(5)
FEATURES = (
    "strong_density", "mild_density", "strongest", "strongest_five", "distinct_strong", "insult_density", "second_person_density",
    "insults_near_second_person", "capital_letters", "capital_words", "exclamations", "punctuation", "disguised_words", "disguised_insults", "length",
)


def terms(word: str) -> list[str]:
    """A lower-case word and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in range(4, min(8, len(word)) + 1))]


@dataclass
class Lexicon:
    """How many toxic and other labelled documents have each term."""

    counts: dict[str, tuple[int, int]] = field(default_factory=dict)
    toxic: int = 0
    other: int = 0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def weight(self, word: str, label: float | None = None) -> float:
        """Log odds of the word's most telling term; 0 if there is none."""
        if label is None and word in self._known:
            return self._known[word]
        own = (label == 1, label == 0)
        best = 0.0
        for t in terms(word):
            if found := self.counts.get(t):
                a, b = found[0] - own[0], found[1] - own[1]
                if a > 1:
                    odds = (a + 0.5) / (self.toxic - own[0] + 1) * (self.other - own[1] + 1) / (b + 0.5)
                    best = max(best, log(odds))
        if label is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[word] = best
        return best


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Count terms in the labelled documents; keep the most telling ones."""

    def table(found: tuple[Counter, Counter]) -> pa.RecordBatch:
        every = list(found[0].keys() | found[1].keys())
        return pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in found[::-1])], ["term", "a", "b"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, y in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found[y == 1].update({t for w in set(_WORD.findall(text.as_py().lower())) for t in terms(w)})
                # Counts in parts are summed up later, so a task never holds all its terms.
                if len(found[0]) + len(found[1]) >= REMEMBERED:
                    yield table(found)
                    found = (Counter(), Counter())
        yield table(found)

    n = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, other = n.get(1.0, 0), n.get(0.0, 0)
    both = sample.select("text", "y").mapInArrow(counted, "term string, a long, b long").groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    odds = (F.col("a") + 0.5) / (toxic + 1) * (other + 1) / (F.col("b") + 0.5)
    kept = both.where((F.col("a") > 1) & (odds > 3)).orderBy(F.desc(F.log(odds) * F.log("a")), "term").limit(TERMS)
    return Lexicon({r["term"]: (r["a"], r["b"]) for r in kept.collect()}, toxic, other)


def features(text: str | None, lexicon: Lexicon, label: float | None = None) -> list[float]:
    """The features of one text; with ``label``, as if its own label weren't counted."""
    text = text or ""
    words = _WORD.findall(text)
    n, chars = max(1, len(words)), max(1, len(text))
    low = [w.lower() for w in words]
    weights = {w: lexicon.weight(w, label) for w in set(low)}
    bad = {w for w, x in weights.items() if x >= _STRONG or w in INSULTS}
    at = [i for i, w in enumerate(low) if w in bad]
    near = sum(any(w in SECOND_PERSON for w in low[max(0, i - 5) : i + 6]) for i in at)
    disguised = [w for w in set(low) if not w.isalpha() and re.search(r"[^\W\d_][\d@$!*]+[^\W\d_]", w)]
    top = sorted(weights.values())[-5:]
    capitals = sum(1 for w in words if len(w) > 1 and w.isupper())
    return [
        sum(weights[low[i]] >= _STRONG for i in at) / n,
        sum(x >= _MILD for x in weights.values()) / n,
        top[-1] if top else 0.0,
        sum(top),
        log(1 + len(bad)),
        sum(low[i] in INSULTS for i in at) / n,
        sum(w in SECOND_PERSON for w in low) / n,
        near / n,
        sum(map(text.count, ascii_uppercase)) / chars,
        capitals / n,
        text.count("!") / chars,
        len(re.findall(r"[^\w\s]", text)) / chars,
        len(disguised) / n,
        sum(lexicon.weight(w.translate(_SIGNS)) >= _STRONG or w.translate(_SIGNS) in INSULTS for w in disguised) / n,
        log(1 + len(words)),
    ]


class ToxicityModel:
    """A fitted model; ``score`` applies it to any table with a ``text`` column."""

    def __init__(self, lexicon: Lexicon, trees: GBTClassificationModel | None, calibration: IsotonicRegressionModel | None, rate: float) -> None:
        self.lexicon, self.trees, self.calibration, self.rate = lexicon, trees, calibration, rate

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (the document with all its columns) and ``score``, from 0 to 1.

        Every row gets a score: a null text counts as empty, and if there was nothing to learn
        from, all get the share of toxic labels.
        """
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.rate))
        lexicon = docs.sparkSession.sparkContext.broadcast(self.lexicon)

        @F.pandas_udf("array<double>")
        def made(text: pd.Series) -> pd.Series:
            return pd.Series([features(t, lexicon.value) for t in text], dtype=object)

        return self._scored(rows.withColumn("features", array_to_vector(made("row.text")))).select("row", "score")

    def _scored(self, rows: DataFrame) -> DataFrame:
        found = self.trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])
        raw = vector_to_array("probability")[1]
        if self.calibration is None:
            return found.withColumn("score", raw)
        # A hundredth of the uncalibrated score keeps the order within a step of the calibration.
        return self.calibration.transform(found).withColumn("score", F.col("calibrated") * 0.99 + raw * 0.01)


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the documents that ``labels`` (``doc_id, toxic``) covers.

    Three folds fit the trees, the fourth calibrates them.
    """
    sample = labelled_sample(spark, docs, labels, "toxic")
    lexicon = learn_lexicon(sample)
    rate = lexicon.toxic / max(1, lexicon.toxic + lexicon.other)
    if not lexicon.toxic or not lexicon.other:
        return ToxicityModel(lexicon, None, None, rate)
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def made(text: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([features(t, shared.value, v) for t, v in zip(text, y, strict=True)], dtype=object)

    path = run_dir(spark, "toxicity-features")
    sample.select("y", "fold", made("text", "y").alias("x")).write.parquet(path)
    rows = spark.read.parquet(path).select("y", "fold", array_to_vector("x").alias("features")).coalesce(4)
    trees = GBTClassifier(labelCol="y", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=3, seed=1)
    seen = rows.where("fold < 3")
    if seen.agg(F.countDistinct("y")).first()[0] < 2:
        seen = rows
    model = ToxicityModel(lexicon, trees.fit(seen), None, rate)
    rest = model._scored(rows.where("fold = 3")).select("margin", "y")
    if rest.agg(F.countDistinct("y")).first()[0] == 2:
        model.calibration = IsotonicRegression(featuresCol="margin", labelCol="y", predictionCol="calibrated").fit(rest)
    return model


def is_toxic(threshold: float = 0.7) -> Column:
    """Whether a scored row counts as toxic."""
    return F.col("score") >= threshold
