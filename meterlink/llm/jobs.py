"""The text operators applied to a folder of tables, one job per function.

Each takes the Spark session and the folder that holds ``documents.parquet`` (and
``labels.parquet`` where a model is fitted) and returns a DataFrame.  Tokenizer files are
taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.llm import bitpack, mixing, near_dedup, packing, pii, quality_fm, rule_ledger, sharding, simhash, toxicity, vector_clusters, vector_codes
from meterlink.llm.samples import held_out, learnable
from meterlink.session import run_dir
from meterlink.sources.tables import table

TOKENIZER = "byte_bpe_50k.json"

#: Eight shards in two regions of two racks; another one opens a region of its own.
SHARDS: sharding.Tree = {
    "region-0": {"rack-0": {0: 1, 1: 1}, "rack-1": {2: 1, 3: 1}},
    "region-1": {"rack-2": {4: 1, 5: 1}, "rack-3": {6: 1, 7: 1}},
}
MORE_SHARDS: sharding.Tree = SHARDS | {"region-2": {"rack-4": {8: 1}}}


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, class_id``: near-duplicate class of every document, named by the lowest id in it."""
    found = near_dedup.near_duplicates(spark, table(spark, tables, "documents"))
    lowest = found.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(lowest, "class_key").select("doc_id", "class_id", "class_size")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard once there is one more."""
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    rows = table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, SHARDS).alias("shard"),
        sharding.shard_of(key, MORE_SHARDS).alias("grown_shard"),
    )
    rows = sharding.number_slots(spark, rows)
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    ledger = rule_ledger.measure(table(spark, tables, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(
        "doc_id", *measures, (~rule_ledger.passes("base-1")).alias("base_failed"), rule_ledger.passes("prose-1").alias("kept"), "failed"
    )


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Documents read back from bit-packed token files: where their ids start, how many, and their checksum."""
    folder = run_dir(spark, "tokens")
    bitpack.write_tokens(spark, table(spark, tables, "documents"), folder, tokenizer_path(), end_id=2)
    found = bitpack.read_tokens(spark, folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Every use of a document in a mix of sources by temperature, by block and place."""
    found = mixing.mix_sources(spark, table(spark, tables, "documents"))
    return found.select("row.doc_id", "source", "tokens", "copy", "block", "place")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of a document in training sequences of 2048 ids."""
    return packing.pack_documents(spark, table(spark, tables, "documents"), tokenizer_path(), end_id=0)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, by a model that learns from two thirds of the labels."""
    docs = table(spark, tables, "documents")
    model = toxicity.fit(spark, docs, learnable(table(spark, tables, "labels")))
    scored = model.score(docs.select("doc_id", "text")).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", toxicity.is_toxic().cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model that learns from two thirds of the labels."""
    docs = table(spark, tables, "documents")
    model = quality_fm.fit(spark, docs, learnable(table(spark, tables, "labels")))
    scored = model.score(docs.select("doc_id", "text")).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def surrogate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = table(spark, tables, "documents")
    return pii.replace_personal_data(spark, docs, surrogate_key()).select("doc_id", "text")


def surrogate_key() -> str:
    """The secret for surrogates: the environment variable SURROGATE_KEY, or a fixed word for trial runs."""
    return os.environ.get("SURROGATE_KEY", "trial")


def vector_codes_and_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every vector, its squared error and that of its label; sums beyond 64 bits are null."""
    found, books = vector_codes.compress_vectors(spark, table(spark, tables, "embeddings"))
    rows = found.select(
        "row.vec_id",
        "row.label",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"),
    )
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    rows = rows.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.books_checksum(books)).alias("codebooks_sha256"))


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the lowest id among all documents linked with it."""
    found = simhash.linked_documents(spark, table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector with squared distances, also summed up; sums beyond 64 bits are null."""
    found, centroids = vector_clusters.cluster_vectors(spark, table(spark, tables, "embeddings"))
    rows = found.select("row.vec_id", "cluster", "distance")
    sums = rows.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = rows.agg(F.try_sum("distance")).first()[0]
    named = spark.createDataFrame(list(enumerate(vector_clusters.centroid_checksums(centroids))), "cluster int, centroid_sha256 string")
    rows = rows.join(sums, "cluster").join(named, "cluster")
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256")
