"""Best-fit-decreasing packing of documents into fixed-length training sequences.

Documents go into sequences by falling length, each into the open sequence with
the least room that still fits.  Lengths and remaining room are integers up to the
capacity, so the order of placing is settled by how many pieces there are of each
length: a table no longer than the capacity, whatever the size of the corpus.  A
segment tree over the remaining room finds the tightest open sequence; pieces of
one length and sequences with one remaining room are placed a run at a time.  Each
piece then looks up its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlink.llm.text import chunks, small_batches, token_ids
from meterlink.session import run_dir

CAPACITY = 2048


class _Room:
    """Runs of open sequences by remaining room, under a segment tree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node, value = self.leaves + room, bool(self.runs[room])
        while node and self.open[node] != value:
            self.open[node] = value
            node //= 2
            value = self.open[2 * node] or self.open[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least remaining room of at least ``length``."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:  # a right child: nothing more to its right below its parent
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, by length: one row for each run of ranks.

    Rank ``first + j`` of a run goes into sequence ``sequence + j // each``, at
    ``offset + (j % each) * length``.
    """
    room, rows, made = _Room(capacity), [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            found = room.tightest(length)
            if found is None:
                n = -(-left // (capacity // length))
                room.put(capacity, made, n)
                found, made = capacity, made + n
            first, n = room.take(found)
            each = found // length
            if full := min(n, left // each):
                rows.append((length, rank, first, each, capacity - found))
                room.put(found - each * length, first, full)
                left, rank, first, n = left - full * each, rank + full * each, first + full, n - full
            if n and 0 < left < each:
                rows.append((length, rank, first, each, capacity - found))
                room.put(found - left * length, first, 1)
                left, first, n = 0, first + 1, n - 1
            room.put(found, first, n)
    kinds = [(k, "<i8") for k in ("length", "first", "sequence", "each", "offset")]
    return np.array(sorted(rows), dtype=kinds)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    with_ids: bool = False,
    remember: int = 800_000,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` ids.

    Pieces of one length keep the order of ``docs`` within its partitions, so neighbouring sequences are filled from
    neighbouring documents.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id``, ``offset`` and, if asked for, ``ids``, little-endian unsigned integers of 16 bits
    if the vocabulary fits, else of 32.  Every document ends in ``end_id``.
    Only a document longer than ``capacity`` is cut; its first piece takes the remainder.
    A null text counts as empty.  An empty table gives no rows.
    ``remember``: pieces of text whose ids a worker keeps, about 250 bytes each.
    """
    folder = run_dir(spark, "packing")

    def kept(ids: bytes, small: bool) -> bytes | None:
        if not with_ids:
            return None
        return np.frombuffer(ids, "<u4").astype("<u2").tobytes() if small else ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_ids(tokenizer, remember), TaskContext.get().partitionId()
        small = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id) < 1 << 16
        end, seen = np.array([end_id], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
        for batch in small_batches(batches):
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in chunks(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[a:b], encoder.encode(texts[a:b]), strict=True):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        raw = ids[4 * x : 4 * y]
                        rows.append((doc_id, piece, x, y - x, zlib.crc32(raw), part, int(seen[y - x]), kept(raw, small)))
                        seen[y - x] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.types, strict=True)], kinds.names)

    kinds = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        + [("part", pa.int32()), ("rank", pa.int64()), ("ids", pa.binary())]
    )
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long, ids binary"
    cut_docs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)
    # A task's pieces stay together in one bucket: looking up where its ranks start moves no ids.
    name = f"pieces_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut_docs.write.bucketBy(buckets, "part").option("path", f"{folder}/pieces").option("compression", "zstd").saveAsTable(name)
    pieces = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay: the catalog entry served to write them in buckets

    # Ranks within a part become ranks over all parts; there is one row per part and length.
    parts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    parts = parts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    totals = parts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = best_fit_plan({r["length"]: r["n"] for r in totals}, capacity)
    keys = (plan["length"] << 44) + plan["first"]

    def placed(length: pd.Series, rank: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """The run of the plan that each piece falls into, and the piece's number in it."""
        length, rank = length.to_numpy(), rank.to_numpy()
        at = plan[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
        return at, rank - at["first"]

    # Two functions of the rank, so that Spark computes it once and sends nothing else to Python.
    @F.pandas_udf("long")
    def sequence(length: pd.Series, rank: pd.Series) -> pd.Series:
        at, number = placed(length, rank)
        return pd.Series(at["sequence"] + number // at["each"])

    @F.pandas_udf("long")
    def offset(length: pd.Series, rank: pd.Series) -> pd.Series:
        at, number = placed(length, rank)
        return pd.Series(at["offset"] + number % at["each"] * length.to_numpy())

    # One row per part: the ranks before it, by length.
    found = parts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    every = F.transform(F.sequence(F.lit(0), F.lit(capacity)), lambda n: F.coalesce(F.try_element_at("before", n.cast("long")), F.lit(0)))
    starts = found.select("part", every.alias("before"))
    out = pieces.join(starts.hint("shuffle_hash"), "part").withColumn("rank", F.col("rank") + F.get("before", F.col("length").cast("int")))
    wanted = ["doc_id", "piece", "start", "length", "ids_crc32", sequence("length", "rank").alias("sequence_id"), offset("length", "rank").alias("offset")]
    return out.select(*wanted, *["ids"] * with_ids)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences, from :func:`pack_documents` with ids: ``sequence_id, n_tokens, doc_ids, starts, ids``.

    ``starts`` are the places in the sequence where its pieces begin, ``ids`` the
    pieces' ids in that order.  A sequence
    has at most as many pieces as ids, so a group stays small.
    """
    piece = F.struct("offset", "doc_id", "length", "ids")
    found = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("p"))
    return found.select(
        "sequence_id",
        F.aggregate("p.length", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_tokens"),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.offset").alias("starts"),
        F.aggregate("p.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"),
    )
