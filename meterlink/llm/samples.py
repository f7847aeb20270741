"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.session import run_dir

#: About so many labelled documents are used to fit a model.
FIT_ROWS = 12_000


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> DataFrame:
    """``text, y, fold`` of labelled documents, at most about ``rows``, chosen by a hash of their id.

    Rows of ``labels`` without a label or an id are left out, and a document labelled twice counts
    once, with its higher label.  ``fold`` is 0 to 3.  The sample is written to shared storage.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("double")).alias("y"))
    share = min(1.0, rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)).cast("int")
    # Bounded by ``rows``, so it can go to every task.
    known = F.broadcast(known.where(drawn < share * 1_000_000).withColumn("fold", fold))
    path = run_dir(spark, "labelled")
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id").select("text", "y", "fold").write.parquet(path)
    return spark.read.parquet(path).repartition(spark.sparkContext.defaultParallelism)


def learnable(labels: DataFrame) -> DataFrame:
    """Labels that models may learn from: crc32 of the id's digits, modulo 3, is not 1."""
    return labels.where(~held_out())


def held_out() -> Column:
    """Whether a document is kept for measuring models."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))
