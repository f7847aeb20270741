"""Near-duplicate classes by improved consistent weighted sampling.

A document is the weighted set of its word shingles: occurrences times inverse
document frequency.  Document frequencies are counted over all distinct texts in a
fixed number of buckets, so the table that tasks need has the same size for any
corpus; a passage that many documents share stands out from its bucket's usual
count and weighs less.

Consistent weighted sampling draws from each shingle's hash a number that
depends on its weight only; two documents keep the same shingle for a draw with
a probability equal to their weighted Jaccard similarity.  The shingles are dealt
into one cell per draw, so each is looked at once however many draws there are;
an empty cell takes over the draw of another cell, in an order fixed for all.
Draws are grouped into bands.  Documents that agree in a band are candidates,
and every link is verified on the whole shingle sets: the weighted or the plain Jaccard
similarity has to be high enough.

Documents of one band are not all paired: each is compared with up to 128 leaders
of the band, which covers a band of up to 128 documents in full.  Larger bands get
other leaders, each from another class, until no band yields a new link.  That joins
large groups at little cost; an exact search then finds every link that is left between
documents of large bands.  Two similar sets share one of their rarest shingles, so only
documents that do are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlink.llm.components import components
from meterlink.llm.text import chunks, mix, small_batches, uniform, word_shingles
from meterlink.session import run_dir

WIDTH = 5
SIMILARITY = 0.8
#: Enough for pairs whose weighted similarity is about 0.7 while the plain one is 0.8.
BANDS, ROWS = 24, 4
#: Document frequencies are kept for 2 to this power buckets of shingles.
BUCKET_BITS = 17
#: Documents of a band that all others are compared with at a time.
LEADERS = 128
#: Documents of a band that one task compares with its leaders.
BAND_BLOCK = 4000
#: Documents with the same rare shingle that one task pairs with as many others.
PAIR_BLOCK = 1000
#: Keys that the rows of one class are dealt over.
CLASS_SALTS = 16
_KEY = np.uint64(16)


def _sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (48-bit hashes) of each text: owner, shingle, occurrences."""
    hashes, owner = word_shingles(texts, width)
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> _KEY))
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), times


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48 - BUCKET_BITS)).astype(np.int64)


def rarity(spark: SparkSession, docs: DataFrame, width: int, folder: str) -> np.ndarray:
    """Inverse document frequency of each bucket of shingles, over all distinct texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in chunks(texts):
                total += np.bincount(_bucket(_sets(texts[a:b], width)[1]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << BUCKET_BITS)
    n[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    # Every row was counted: further copies of a text are taken off again.
    copied = docs.groupBy(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")).agg((F.count("*") - 1).alias("times")).where("times > 0")
    copied = _written(spark, copied, f"{folder}/copied")
    n = np.maximum(n - _bucket_counts(_shingle_sets(spark, docs, copied, width, f"{folder}/copied-sets")), 1)
    return np.log1p(n.sum() / n)


def _schedule(cells: int) -> np.ndarray:
    """For each cell, all others in the order in which it asks them for a draw."""
    rng = np.random.default_rng(7)
    return np.stack([rng.permutation(cells) for _ in range(cells)]).T


def band_keys(texts: list[str | None], idf: np.ndarray, width: int = WIDTH, bands: int = BANDS, rows: int = ROWS) -> list[np.ndarray | None]:
    """One 64-bit key per band for each text; none for a text without words."""
    cells = bands * rows
    owner, shingle, times = _sets(texts, width)
    weight = times * idf[_bucket(shingle)]
    gamma = -np.log(uniform(shingle, 1) * uniform(shingle, 2))
    shift = uniform(shingle, 3)
    level = np.floor(np.log(weight) / gamma + shift)
    rank = np.log(-np.log(uniform(shingle, 4) * uniform(shingle, 5))) - gamma * (level - shift) - gamma
    cell = owner * cells + (mix(shingle ^ np.uint64(0xC0FFEE)) % np.uint64(cells)).astype(np.int64)
    order = np.lexsort((rank, cell))
    first = order[np.concatenate(([True], np.diff(cell[order]) != 0))] if len(order) else order
    drawn = np.zeros((len(texts), cells), np.uint64)
    filled = np.zeros((len(texts), cells), bool)
    drawn.ravel()[cell[first]] = mix(shingle[first] ^ mix(level[first].astype(np.int64).astype(np.uint64)))
    filled.ravel()[cell[first]] = True
    some, original = filled.any(axis=1), filled.copy()
    for ask in _schedule(cells):
        if filled[some].all():
            break
        take = ~filled & original[:, ask]
        drawn = np.where(take, drawn[:, ask], drawn)
        filled |= take
    keys = np.zeros((len(texts), bands), np.uint64)
    for j in range(rows):
        keys = mix(keys * np.uint64(31) + drawn[:, j::rows] + np.arange(bands, dtype=np.uint64))
    return [k if s else None for k, s in zip(keys.view(np.int64), some, strict=True)]


_SET = np.dtype([("s", "<u8"), ("n", "<u4")])


class Leaders:
    """Weighted shingle sets to compare others with, all at once."""

    def __init__(self, sets: list[np.ndarray], idf: np.ndarray) -> None:
        self.idf = idf
        shingles, times = np.concatenate([x["s"] for x in sets]), np.concatenate([x["n"] for x in sets])
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        self.sizes = np.array([len(x) for x in sets])
        self.weights = np.bincount(owner, times * idf[_bucket(shingles)], len(sets))
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.times, self.owner = shingles[order], times[order], owner[order]

    def similarity(self, one: np.ndarray) -> np.ndarray:
        """Jaccard similarity of a set of (shingle, occurrences) to each leader's: the higher of weighted and plain."""
        shingles, times = np.ascontiguousarray(one["s"]), np.ascontiguousarray(one["n"])
        weight = self.idf[_bucket(shingles)]
        start = np.searchsorted(self.shingles, shingles)
        found = np.searchsorted(self.shingles, shingles, side="right") - start
        mine = np.repeat(np.arange(len(one)), found)
        theirs = np.arange(len(mine)) + np.repeat(start - np.cumsum(found) + found, found)
        both = np.bincount(self.owner[theirs], np.minimum(times[mine], self.times[theirs]) * weight[mine], len(self.weights))
        common = np.bincount(self.owner[theirs], minlength=len(self.sizes))
        return np.maximum(both / ((times * weight).sum() + self.weights - both), common / (len(one) + self.sizes - common))


def _links(rows: Iterator[tuple], idf: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between classes, from rows of ``key, block, follows, class, shingles`` in this order.

    Leaders come first in their block.  Classes already joined through a leader are
    not linked with each other again.
    """
    for (_, _, follows), part in groupby(rows, key=itemgetter(0, 1, 2)):
        if not follows:
            part = list(part)
            leaders = Leaders([np.frombuffer(r[4], _SET) for r in part], idf)
            classes = np.array([r[3] for r in part])
        for *_, own, shingles in part:
            alike = leaders.similarity(np.frombuffer(shingles, _SET)) >= similarity
            joined = {own, *classes[alike].tolist()}
            if len(joined) > 1:
                low = min(joined)
                yield from ((other, low) for other in joined if other != low)
                classes[np.isin(classes, list(joined))] = low


def _bucket_counts(sets: DataFrame) -> np.ndarray:
    """Documents with a shingle in each bucket, each set of ``shingles, times`` counted ``times`` times."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for shingles, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                np.add.at(total, _bucket(np.frombuffer(shingles, _SET)["s"]), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = sets.select("shingles", F.col("times").cast("long")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << BUCKET_BITS, np.int64)
    n[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return n


#: A set's weight from one of its shingles on, in the order of rarity, and in all; the same for its size.
_MEASURES = ["rest", "whole", "rest_size", "size"]


def rarest(one: np.ndarray, idf: np.ndarray, common: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of a set, each with the ``_MEASURES``.

    The order is the same for all sets.  What follows the rarest shingles weighs too little
    for a similar set to share nothing else.
    """
    one = one[np.lexsort((one["s"], common[_bucket(one["s"])]))]
    rest = np.cumsum((one["n"] * idf[_bucket(one["s"])])[::-1])[::-1]
    size = np.arange(len(one), 0, -1, dtype=np.float64)
    keep = (rest >= similarity * rest[:1] * (1 - 1e-9)) | (size >= similarity * len(one) * (1 - 1e-9))
    whole = [np.repeat(x[:1], keep.sum()) for x in (rest, size)]
    return one["s"][keep].astype(np.int64), rest[keep], whole[0], size[keep], whole[1]


def _may_be_alike(x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets whose first common shingle has these measures can be similar."""
    least = similarity / (1 + similarity) * (1 - 1e-9)
    return (np.minimum(x[0], y[0]) >= least * (x[1] + y[1])) | (np.minimum(x[2], y[2]) >= least * (x[3] + y[3]))


def _remaining_links(spark: SparkSession, in_bands: DataFrame, sets: DataFrame, idf: Broadcast, similarity: float, folder: str) -> DataFrame:
    """``a, b``: classes with similar documents, among all documents of bands with more than ``LEADERS``."""
    large = in_bands.where(F.col("n") > LEADERS)
    split = large.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
    crowd = _written(spark, large.join(split, "key").select("node", "class").distinct().join(sets, "node"), f"{folder}/crowd")
    common = spark.sparkContext.broadcast(_bucket_counts(crowd.withColumn("times", F.lit(1))))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [rarest(np.frombuffer(x, _SET), idf.value, common.value, similarity) for x in batch.column(2).to_pylist()]
            if found:
                owner = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), *columns], ["node", "class", "shingle", *_MEASURES])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in small_batches(batches))
        for (_, low, high), part in groupby(rows, key=itemgetter(0, 1, 2)):
            own, node, classes, *measures = (np.array(c) for c in list(zip(*part, strict=True))[3:])
            measures = np.stack(measures)
            for i in np.flatnonzero(own == low):
                other = (own == high) & (classes != classes[i]) & ((node > node[i]) | (low != high))
                other &= _may_be_alike(measures[:, i], measures, similarity)
                if other.any():
                    b = node[other]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(b, node[i])), pa.array(np.maximum(b, node[i]))], ["x", "y"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            one, other = ([np.frombuffer(x, _SET) for x in batch.column(i).to_pylist()] for i in (2, 3))
            alike = pa.array([bool(Leaders([x], idf.value).similarity(y)[0] >= similarity) for x, y in zip(one, other, strict=True)], pa.bool_())
            yield batch.select([0, 1]).filter(alike)

    rare = _written(spark, crowd.select("node", "class", "shingles").mapInArrow(marked, "node long, class long, shingle long, rest double, whole double, rest_size double, size double"), f"{folder}/rare")
    shared = rare.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    # Documents with one shingle are dealt over blocks; each two blocks meet in one task.
    last = F.floor((F.col("n") - 1) / PAIR_BLOCK)
    met = rare.join(shared.select("shingle", "n"), "shingle").withColumn("own", F.pmod(F.xxhash64("node"), last + 1))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    met = met.select("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "class", *_MEASURES)
    met = met.repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
    pairs = met.mapInArrow(paired, "x long, y long").distinct()
    side = lambda node, name: crowd.select(F.col("node").alias(node), F.col("class").alias(name), F.col("shingles").alias(f"{name}_set"))
    pairs = pairs.join(side("x", "a"), "x").join(side("y", "b"), "y").select("a", "b", "a_set", "b_set")
    links = _written(spark, pairs.mapInArrow(verified, "a long, b long").distinct(), f"{folder}/links")
    common.destroy()
    return links


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    *,
    similarity: float = SIMILARITY,
    width: int = WIDTH,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """``doc_id, text_key, class_key``: the class of every row of ``docs``.

    ``text_key`` is the MD5 of the text; rows of equal text are one node, so
    a large group of exact copies costs no more than one document.  ``class_key``
    names the class: the text key of one of its texts.  A null text counts as
    empty; texts without words are alike only if they are equal.  Rows that share an
    id, or have none, are kept apart by their text.  An empty table gives no rows.
    """
    folder = run_dir(spark, "near-duplicates")
    idf = spark.sparkContext.broadcast(rarity(spark, docs, width, folder))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, keys = batch.column(2).to_pylist(), []
            for a, b in chunks(texts):
                keys += band_keys(texts[a:b], idf.value, width, bands, rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_key", "bands"])

    text = F.coalesce("text", F.lit(""))
    all_rows = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5(text)).alias("text_key"), text.alias("text"))
    all_rows = all_rows.mapInArrow(signed, "doc_id long, text_key binary, bands array<long>")
    # Numbered and written: from here on a number means the same row in every task.
    all_rows = _written(spark, all_rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    texts = _written(spark, all_rows.groupBy("text_key").agg(F.min("row").alias("node")), f"{folder}/texts")
    in_bands = (
        all_rows.join(texts.select(F.col("node").alias("row")), "row", "left_semi")
        .select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "key"))
        .select("node", F.xxhash64("band", "key").alias("key"))
    )
    shared = in_bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # A node's class is itself until a link is found.
    in_bands = _written(spark, in_bands.join(shared, "key").withColumn("class", F.col("node")), f"{folder}/bands")

    sets = _shingle_sets(spark, docs, texts.join(in_bands.select("node").distinct(), "node"), width, f"{folder}/sets")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in small_batches(batches))
        found = _links(rows, idf.value, similarity)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some, strict=True)], ["a", "b"])

    for step in count():
        # A band without other documents than its leaders is compared in full by the first round.
        now = in_bands.where(F.col("n") > LEADERS) if step else in_bands
        heads = now.groupBy("key", "class").agg(F.min(F.struct(F.xxhash64("node", F.lit(step)).alias("h"), "node")).alias("head"))
        place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("class", F.lit(step)), "class"))
        heads = heads.withColumn("place", place).where(F.col("place") <= LEADERS)
        unsettled = heads.groupBy("key").agg(F.collect_list("head.node").alias("leaders")).where(F.size("leaders") > 1)
        # A large band is dealt over blocks, each with all its leaders.
        last = F.floor((F.col("n") - 1) / BAND_BLOCK)
        block = F.when(F.col("follows"), F.array(F.pmod(F.xxhash64("node"), last + 1))).otherwise(F.sequence(F.lit(0).cast("long"), last))
        new = (
            now.join(unsettled, "key")
            .select("node", "key", "class", "n", (~F.array_contains("leaders", F.col("node"))).alias("follows"))
            .join(sets, "node")
            .select("key", F.explode(block).alias("block"), "follows", "class", "shingles")
            .repartition("key", "block")
            .sortWithinPartitions("key", "block", "follows")
            .mapInArrow(compared, "a long, b long")
        )
        new = _written(spark, new, f"{folder}/links-{step}")
        if settled := new.isEmpty():
            new = _remaining_links(spark, in_bands, sets, idf, similarity, f"{folder}/remaining")
            if new.isEmpty():
                break
        # Links join whole classes.  One class may hold many rows, so they are dealt over several keys.
        merged = components(spark, new, f"{folder}/classes-{step}").select(
            F.col("node").alias("class"), "component", F.explode(F.sequence(F.lit(0), F.lit(CLASS_SALTS - 1))).alias("salt")
        )
        moved = in_bands.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(CLASS_SALTS)).cast("int")).join(merged, ["class", "salt"], "left")
        moved = moved.select("key", "node", "n", F.coalesce("component", "class").alias("class"))
        in_bands = _written(spark, moved, f"{folder}/bands-{step}")
        if settled:
            break
    idf.destroy()  # all that needed it is written

    classes = in_bands.select("node", "class").distinct()
    named = texts.join(classes, "node", "left").select("text_key", "node", F.coalesce("class", "node").alias("component"))
    lead = texts.select(F.col("node").alias("component"), F.col("text_key").alias("class_key"))
    named = _written(spark, named.join(lead, "component").select("text_key", "class_key"), f"{folder}/named")
    return all_rows.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "text_key", "class_key")


def _shingle_sets(spark: SparkSession, docs: DataFrame, wanted: DataFrame, width: int, path: str) -> DataFrame:
    """``wanted`` with ``shingles``, the set of the text that each ``text_key`` stands for.

    A bitmap of fixed size over the texts' hashes, sent to all tasks, lets
    nearly all other texts go before anything is shuffled; the join that
    follows is exact.
    """
    bits = 1 << 22
    marks = np.zeros(bits, bool)
    slots = wanted.select(F.pmod(F.crc32("text_key"), F.lit(bits)).alias("slot")).distinct()
    marks[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    marked = spark.sparkContext.broadcast(np.packbits(marks))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        bitmap = np.unpackbits(marked.value).astype(bool)
        for batch in small_batches(batches):
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            at = [i for i, k in enumerate(keys) if bitmap[zlib.crc32(k) % bits] and not (k in seen or seen.add(k))]
            some = texts.take(pa.array(at, pa.int64())).to_pylist()
            out: list[bytes] = []
            for a, b in chunks(some):
                owner, shingle, times = _sets(some[a:b], width)
                both = np.empty(len(shingle), _SET)
                both["s"], both["n"] = shingle, times
                out += [x.tobytes() for x in np.split(both, np.searchsorted(owner, np.arange(1, b - a)))]
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in at], pa.binary()), pa.array(out, pa.binary())], ["text_key", "shingles"])

    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.unhex(F.md5(text)).alias("text_key"), text.alias("text")).mapInArrow(kept, "text_key binary, shingles binary")
    return _written(spark, found.join(wanted, "text_key").dropDuplicates(["text_key"]).drop("text_key"), path)


def one_of_each(spark: SparkSession, docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, all columns unchanged.

    The row with the lowest id stays (no id counts as the lowest); of rows that repeat
    both id and text, any one.
    """
    found = near_duplicates(spark, docs, **options)
    best = found.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("best"))
    best = best.select(F.coalesce(F.col("best.doc_id").cast("string"), F.lit("")).alias("id"), F.hex("best.text_key").alias("text"))
    best = best.select(F.md5(F.concat_ws(" ", "id", "text")).alias("key"))
    text = F.upper(F.md5(F.coalesce("text", F.lit(""))))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text)).alias("key"),
    )
    return rows.join(best, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
