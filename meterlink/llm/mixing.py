"""Mixing sources by temperature.

A source's weight is its share of all tokens to the power of an exponent, normalised: 1 keeps the
shares, 0 makes all sources equal.  The exponent is found by bisection, as the flattest mix
that repeats no source more often than allowed, or as the one with a given entropy.

The mix is realised over whole documents.  The token budget is the least with which the source
that is repeated least is used once in full, so no document is lost.  Each source's documents
are put in a keyed order, again for every repetition, and dealt into blocks that each take
the source's share of the block's tokens; within a block, documents of all sources are permuted.

A document's place in the keyed order is a hash, and its distance from the start follows from a table of the tokens
in 1,024 equal ranges of hashes.  It is exact to a document or a thousandth of the source, whatever the source's
size, and no source's documents ever have to come together.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlink.session import run_dir

#: A source is repeated at most so often.
MAX_REPEATS = 1.5
BLOCK_TOKENS = 1_000_000
#: The keyed order is cut into 2 to this power ranges.
_RANGE_BITS = 10


def weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights of the sources that have tokens."""
    top = max(tokens.values(), default=1)
    raw = {s: (n / top) ** exponent for s, n in tokens.items() if n}
    return {s: w / sum(raw.values()) for s, w in raw.items()}


def repeats(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """How often each source is used if the least repeated one is used once."""
    each = {s: w / tokens[s] for s, w in weights(tokens, exponent).items()}
    return {s: e / min(each.values()) for s, e in each.items()}


def entropy(shares: dict[str, float]) -> float:
    return -sum(w * log(w) for w in shares.values() if w)


def find_exponent(tokens: dict[str, int], max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The lowest exponent in 0 to 1 that keeps to ``max_repeats`` and, if given, doesn't exceed the entropy."""

    def fits(x: float) -> bool:
        used = max(repeats(tokens, x).values(), default=1.0) <= max_repeats
        return used and (target_entropy is None or entropy(weights(tokens, x)) <= target_entropy)

    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as a quarter of its UTF-8 bytes, and at least one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    *,
    key: str = "mix",
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    with_text: bool = False,
    tokens: Column | None = None,
) -> DataFrame:
    """``row, source, tokens, copy, block, place`` for each use of a document.

    ``row`` is the document with all its columns, the text only if asked for; ``copy`` counts its uses from 0,
    ``block`` orders the blocks and ``place`` the documents within one.  A null source is a source of its
    own.  Every row is used at least once, repeated rows each; rows that repeat both id and text share a place in the
    order.  An empty table gives no rows.
    ``tokens`` counts a document's tokens, as :func:`token_count` does by default.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text" or with_text])
    # All of this follows from the row alone, so it can be computed again at any time.
    found = docs.select(
        kept.alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
        (token_count(F.col("text")) if tokens is None else tokens).alias("tokens"),
        F.xxhash64(F.lit(key), "doc_id", F.xxhash64("text")).alias("order"),
    )

    # One row per source.
    totals = found.groupBy("source").agg(F.sum("tokens").alias("total"))
    known = {r["source"]: r["total"] for r in totals.collect()}
    exponent = find_exponent(known, max_repeats, target_entropy)
    top = max(known.values(), default=1)
    scale = sum((n / top) ** exponent for n in known.values()) or 1.0
    raw = F.pow(F.col("total") / F.lit(top), F.lit(exponent))
    plan = totals.select("source", "total", (raw * top).alias("budget"), (raw / scale * block_tokens).alias("per_block"))

    # Tokens before each range of the keyed order.  Written, so that Spark knows how small the table is.
    width = 1 << (64 - _RANGE_BITS)
    part = F.shiftright("order", 64 - _RANGE_BITS).alias("part")
    parts = found.groupBy("source", part).agg(F.sum("tokens").alias("n"))
    parts = parts.withColumn("earlier", F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n"))
    path = run_dir(spark, "mixing")
    parts.join(plan, "source").write.parquet(path)
    rows = found.select("*", part).join(spark.read.parquet(path), ["source", "part"])
    within = (F.col("order") - F.col("part") * F.lit(width)) / width
    rows = rows.withColumn("at", F.col("earlier") + F.floor(within * F.col("n")))
    copies = F.greatest(F.ceil((F.col("budget") - F.col("at")) / F.col("total")).cast("int"), F.lit(1))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    block = F.floor((F.col("at") + F.col("copy") * F.col("total")) / F.col("per_block")).cast("long")
    return rows.select(
        "row",
        F.when(F.col("source") != "", F.expr("substring(source, 2)")).alias("source"),
        "tokens",
        "copy",
        block.alias("block"),
        F.xxhash64(F.lit(key), "order", "copy").alias("place"),
    )
