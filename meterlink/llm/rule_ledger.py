"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document: its measurement is kept, and its failure sets
one bit.  A policy is a named, versioned set of rules, that is a bit mask; applying it to
the ledger, trying another one, or asking which documents only a single rule rejects
needs no text and no new measurement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; words are runs of other characters.
_SPACE = " \t\n\x0b\f\r"

#: Rules in bit order, each with the condition on the measurements under which it fails.
#: A rule keeps its bit for good; new rules are added at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "exclamations": "10 * n_exclamations > n_words",
}

#: Policies by name and version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The failure bits that a policy rejects on."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _less(text: Column, chars: str) -> Column:
    """How many of ``chars`` the text has."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours; the positions of the
    repeated ones, back in order, each cover up to three more words.
    """

    def covered(words: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i"))
        in_order = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
        twice = F.transform(
            F.array(in_order), lambda w: F.filter(w, lambda x, k: (x.h == F.get(w, k - 1).h) | (x.h == F.get(w, k + 1).h))
        )[0]
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x.i)),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda a, i: F.struct((a.n + F.least(F.lit(3), i - a.last)).alias("n"), i.alias("last")),
            lambda a: a.n,
        )

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(covered(words))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of each whole text, and ``failed``, its failure bits.

    A null text has no words, and fails as an empty one does.  Rows that repeat are measured
    each.  Other columns of ``docs`` are left out.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _SPACE, "")) > 0)
    rows = rows.withColumns({"words": F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), ""), "lines": lines})
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, _SPACE, "")).cast("long").alias("word_chars"),
        _less(text, "#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _less(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _less(text, "!").alias("n_exclamations"),
    )
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return rows.withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a policy keeps a document of the ledger."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it rejects, and those that only it rejects.

    The ledger is first counted by its failure bits, of which there are few combinations.
    """
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]])
    counted = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count("*").alias("n"))
    each = counted.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
    )
