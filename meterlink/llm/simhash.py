"""Near duplicates by SimHash, joined over the anchors of a covering code.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles.  Texts
are linked if their fingerprints differ in few bits, and a component holds all texts linked directly or through others.

To find all links without comparing everything, the bits are cut into three segments.  Of a few differing
bits, at most two thirds fall into some two of the segments.  On these two, the code words of a
Hamming code (with the bits left over free) serve as anchors: every bit pattern is within one bit of an anchor.  The
pattern halfway between two linked fingerprints therefore has an anchor within reach of both, the
covering radius plus each side's half of the threshold, and each fingerprint is copied to all anchors within that reach.
Only fingerprints that meet at an anchor are compared, on all 64 bits.

Equal fingerprints count once.  Anchors with very many fingerprints are cut into blocks, and each two
blocks are compared in a task of their own.  A task passes on only links that join what isn't joined yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlink.llm.components import components
from meterlink.llm.text import chunks, small_batches
from meterlink.session import run_dir

WIDTH = 4
DISTANCE = 4
HASH_SEED = 42
#: First bits of the three segments, and the end.
_SEGMENTS = (0, 21, 42, 64)
#: Bits that the Hamming code covers; their numbers from 1 on make up the syndrome.
_CODED = 31
#: Fingerprints of one anchor that one task compares with each other.
ANCHOR_BLOCK = 4096


def simhash(texts: list[str | None], width: int = WIDTH) -> np.ndarray:
    """The fingerprint of each text, unsigned.

    Words are separated by ASCII white space, and A to Z are lowered.  A text with fewer words than ``width`` has one
    shingle, all of its words; one without words has fingerprint zero.  Repeated shingles vote each time.
    """
    out = np.zeros(len(texts), np.uint64)
    for a, b in chunks(texts):
        votes, owners = [], []
        for i, text in enumerate(texts[a:b]):
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            last = min(width, len(words)) - 1
            spans = map(slice, starts[: len(words) - last].tolist(), ends[last:].tolist())
            votes.append(np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64))
            owners.append(a + i)
        if votes:
            sizes = np.array([len(v) for v in votes])
            bits = np.unpackbits(np.concatenate(votes).view(np.uint8)).reshape(-1, 64)
            ones = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int64)
            out[owners] = np.packbits(2 * ones > sizes[:, None], axis=1).view(np.uint64).ravel()
    return out


@cache
def _anchors(distance: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each two segments: their bits, the coded bits, and what to flip to reach an anchor, by syndrome."""
    reach = 1 + -(-(distance * 2 // 3) // 2)
    out = []
    for two in combinations(range(3), 2):
        places = [b for s in two for b in range(_SEGMENTS[s], _SEGMENTS[s + 1])]
        flips: list[list[int]] = [[] for _ in range(_CODED + 1)]
        for n in range(reach + 1):
            for some in combinations(range(len(places)), n):
                syndrome = 0
                for i in some:
                    syndrome ^= i + 1 if i < _CODED else 0
                flips[syndrome].append(sum(1 << places[i] for i in some))
        out.append((sum(1 << p for p in places), np.array(places[:_CODED], np.uint64), [np.array(f, np.uint64) for f in flips]))
    return out


def anchored(prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """The anchors in reach of each fingerprint, and the fingerprint's place for each of them."""
    keys, owners = [], []
    for number, (mask, coded, flips) in enumerate(_anchors(distance)):
        word = prints & np.uint64(mask)
        syndrome = np.zeros(len(prints), np.int64)
        for i, place in enumerate(coded):
            syndrome ^= ((word >> place) & np.uint64(1)).astype(np.int64) * (i + 1)
        # The third segment is free to hold the number of the two others.
        mark = np.uint64((number + 1) << _SEGMENTS[2 - number])
        for s, flip in enumerate(flips):
            mine = np.flatnonzero(syndrome == s)
            keys.append((word[mine, None] ^ flip | mark).ravel())
            owners.append(np.repeat(mine, len(flip)))
    return np.concatenate(keys), np.concatenate(owners)


def joining_links(groups: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints within the distance in each group, as many as needed to join all that are linked.

    ``groups`` is sorted.  Each fingerprint is compared with the next, then the one after it, and so on.
    """
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    links: list[tuple[int, int]] = []
    here = np.arange(len(prints))
    for step in range(1, len(prints)):
        here = here[here + step < len(prints)]
        here = here[groups[here] == groups[here + step]]
        if not len(here):
            break
        alike = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= distance]
        for i in alike[root[alike] != root[alike + step]].tolist():
            a, b = sorted((top(i), top(i + step)))
            if a != b:
                root[b] = a
                links.append((i, i + step))
        if len(alike):
            while (root != (up := root[root])).any():
                root = up
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _compared(batches: Iterator[pa.RecordBatch], distance: int, most: int | None) -> Iterator[pa.RecordBatch]:
    """``a, b, anchor``: links of each anchor's fingerprints, from rows of ``anchor, fingerprint`` sorted by anchor.

    Fingerprints of anchors with more than ``most`` are passed on as ``a`` with their anchor.
    """
    columns = ["a", "b", "anchor"]

    def passed(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64()), pa.array(keys)], columns)

    def linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(start, len(keys)))
        large = np.repeat(sizes > (most or len(keys)), sizes)
        if large.any():
            yield passed(keys[large], prints[large])
        some = np.repeat(sizes > 1, sizes) & ~large
        a, b = joining_links(keys[some], prints[some].view(np.uint64), distance)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int64())], columns)

    keys, prints, large = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if large is not None and len(same := np.flatnonzero(keys == large)):
            yield passed(keys[same], prints[same])
            keys, prints = np.delete(keys, same), np.delete(prints, same)
            if not len(keys):
                continue
        # The last anchor may go on in the next batch.
        last = int(np.searchsorted(keys == keys[-1], True))
        if last:
            yield from linked(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
        if most and len(keys) > most:
            large = keys[0]
            yield passed(keys, prints)
            keys, prints = keys[:0], prints[:0]
    if len(keys):
        yield from linked(keys, prints)


def fingerprint_links(spark: SparkSession, prints: DataFrame, distance: int, folder: str) -> DataFrame:
    """``a, b``: links that join all ``fingerprint`` values (distinct) within ``distance`` bits, directly or through others."""

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 5000):
            own = batch.column(0).to_numpy()
            keys, owner = anchored(own.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own[owner])], ["anchor", "fingerprint"])

    met = prints.select("fingerprint").mapInArrow(copied, "anchor long, fingerprint long")
    met = met.repartition("anchor").sortWithinPartitions("anchor")
    met.mapInArrow(lambda b: _compared(b, distance, ANCHOR_BLOCK), "a long, b long, anchor long").write.parquet(f"{folder}/compared")
    found = spark.read.parquet(f"{folder}/compared")

    crowded = found.where("anchor is not null").select("anchor", F.col("a").alias("fingerprint"))
    last = F.floor((F.col("n") - 1) / ANCHOR_BLOCK)
    dealt = crowded.join(crowded.groupBy("anchor").agg(F.count("*").alias("n")), "anchor")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("fingerprint"), last + 1)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    cell = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    dealt = dealt.select(cell, "fingerprint").repartition("cell").sortWithinPartitions("cell")
    dealt.mapInArrow(lambda b: _compared(b, distance, None), "a long, b long, anchor long").write.parquet(f"{folder}/crowded")
    return found.where("anchor is null").unionAll(spark.read.parquet(f"{folder}/crowded")).select("a", "b").distinct()


def linked_documents(spark: SparkSession, docs: DataFrame, *, width: int = WIDTH, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: its fingerprint as a signed long, and the lowest id linked with it.

    No link is missed.  A null text counts as empty; texts without words have fingerprint zero, which is linked
    like any other.  Rows that repeat an id are kept, and rows without an id don't name a component (it is null if
    no row has one).  An empty table gives no rows.
    """
    folder = run_dir(spark, "simhash")

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(simhash(batch.column(1).to_pylist(), width).view(np.int64))], ["doc_id", "fingerprint"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(printed, "doc_id long, fingerprint long").write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")

    links = fingerprint_links(spark, prints, distance, folder)
    joined = components(spark, links, f"{folder}/components").withColumnRenamed("node", "fingerprint")
    named = prints.join(joined, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named.join(lowest, "component").select("fingerprint", "component_id").write.parquet(f"{folder}/named")
    return rows.join(spark.read.parquet(f"{folder}/named"), "fingerprint").select("doc_id", "fingerprint", "component_id")
