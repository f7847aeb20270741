"""From raw documents to packed training sequences.

Five stages, each reading what the one before it has written: toxic documents go, one
document of each near-duplicate class stays, personal data gives way to surrogates,
sources are mixed by temperature, and the rest is packed into sequences of token ids.

    from corpus_pipeline import run
    sequences = run(spark, "hdfs:///data/corpus")  # the folder of documents.parquet and labels.parquet
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.llm import jobs, mixing, near_dedup, packing, pii, toxicity
from meterlink.llm.samples import learnable
from meterlink.session import run_dir
from meterlink.sources.tables import table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, doesn't reject."""
    model = toxicity.fit(spark, docs, learnable(table(spark, sf_dir, "labels")))
    return model.score(docs).where(~toxicity.is_toxic()).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_dedup.one_of_each(spark, docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return pii.replace_personal_data(spark, docs, jobs.surrogate_key()).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of smaller sources in part repeated, in the order of the mix."""
    mixed = mixing.mix_sources(spark, docs, with_text=True)
    return mixed.repartition("block").sortWithinPartitions("block", "place").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 token ids."""
    return packing.sequences(packing.pack_documents(spark, docs, jobs.tokenizer_path(), end_id=0, with_ids=True, remember=200_000))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read again."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
