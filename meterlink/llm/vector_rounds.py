"""Rounds of assigning vectors to their nearest entries and averaging, in exact integers.

Vectors are packed into blocks, one integer matrix a row, and dealt out once.  What a
search remembers about its vectors is a small table of the same blocks, written in each round:
only that table moves to the vectors, never the vectors themselves.  Each task adds up its
vectors by entry, so a round sends one row per task and entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

#: Vectors in a block, and blocks that a task works on.
BLOCK = 1024
BLOCKS_PER_TASK = 256

#: (vectors, what the last round remembered, entries, the entries before) -> (codes, what to remember).
#: Vectors are (n, parts, width), entries (parts, number, width) and codes (n, parts).
Search = Callable[[np.ndarray, bytes | None, np.ndarray, np.ndarray | None], tuple[np.ndarray, bytes]]


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis, exact."""
    gap = x.astype(np.int64) - y
    return np.einsum("...i,...i->...", gap, gap)


def _limit(dimension: int) -> int:
    """Integers up to this size keep every squared distance within 64 bits."""
    return min(isqrt((1 << 62) // dimension) // 2, (1 << 31) - 1)


def vector_blocks(spark: SparkSession, rows: DataFrame, vector: str, scale: int, dimension: int, path: str) -> DataFrame:
    """``block, rows, vectors``: the rows in blocks, each component x as the integer floor(scale * x).

    ``rows`` holds all other columns of each row, ``vectors`` 32-bit integers.  Left out are rows whose
    vector is null, has another length, or holds a null or a component that isn't finite.
    Integers too large for exact distances count as the largest possible.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector])
    found = rows.where(F.size(vector) == dimension).select(kept.alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    limit = _limit(dimension)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
            good = np.flatnonzero(np.isfinite(x).all(axis=1))
            whole = np.clip(np.floor(x[good] * scale), -limit, limit).astype("<i4")
            for i in range(0, len(good), BLOCK):
                some = batch.column(0).take(pa.array(good[i : i + BLOCK]))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some), pa.array([whole[i : i + BLOCK].tobytes()])], ["rows", "vectors"]
                )

    schema = StructType([StructField("rows", ArrayType(found.schema["row"].dataType)), StructField("vectors", BinaryType())])
    found.mapInArrow(packed, schema).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _totals(values: np.ndarray, codes: np.ndarray, number: int) -> np.ndarray:
    """Sums of the vectors by part and entry, with their count at the end."""
    out = np.zeros((values.shape[1], number, values.shape[2] + 1), np.int64)
    for part in range(values.shape[1]):
        for code in np.unique(codes[:, part]):
            mine = values[codes[:, part] == code, part]
            out[part, code] = [*mine.sum(axis=0, dtype=np.int64), len(mine)]
    return out


def fit_entries(
    spark: SparkSession, blocks: DataFrame, entries: np.ndarray, search: Search, rounds: int, folder: str
) -> tuple[DataFrame, np.ndarray]:
    """The blocks with ``codes`` and ``distances`` (one array per vector) for the final entries, and these entries.

    Each round assigns every part of every vector to an entry and replaces each entry by the componentwise
    floor(sum / count) of its parts; an entry without parts stays.  After the last round, vectors are assigned again.
    """
    parts, number, width = entries.shape
    tasks = max(spark.sparkContext.defaultParallelism, -(-blocks.count() // BLOCKS_PER_TASK))
    # Laid out once: each round's join moves only what was remembered.
    dealt = blocks.repartition(tasks, "block").persist()
    dealt.count()

    def assigner(entries: np.ndarray, before: np.ndarray | None, last: bool) -> Callable:
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, number, width + 1), np.int64)
            for batch in batches:
                for block, raw, known in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                    values = np.frombuffer(raw, "<i4").reshape(-1, parts, width)
                    codes, remembered = search(values, known, entries, before)
                    if last:
                        distances = squared(values, entries[np.arange(parts), codes])
                        yield pa.RecordBatch.from_pylist([{"block": block, "codes": codes.tolist(), "distances": distances.tolist()}], final)
                    else:
                        total += _totals(values, codes, number)
                        yield pa.RecordBatch.from_pylist([{"block": block, "remembered": remembered}], between)
            if used := np.argwhere(total[:, :, -1] > 0).tolist():
                yield pa.RecordBatch.from_pylist([{"part": p, "entry": e, "totals": total[p, e].tolist()} for p, e in used], between)

        return assigned

    between = pa.schema([("block", pa.int64()), ("remembered", pa.binary()), ("part", pa.int32()), ("entry", pa.int32()), ("totals", pa.list_(pa.int64()))])
    final = pa.schema([("block", pa.int64()), ("codes", pa.list_(pa.list_(pa.int32()))), ("distances", pa.list_(pa.list_(pa.int64())))])
    state, before = None, None
    for step in range(rounds + 1):
        vectors = dealt.select("block", "vectors")
        vectors = vectors.withColumn("remembered", F.lit(None).cast("binary")) if state is None else vectors.join(state, "block")
        if step == rounds:
            vectors.mapInArrow(assigner(entries, before, True), "block long, codes array<array<int>>, distances array<array<long>>").write.parquet(f"{folder}/assigned")
            break
        vectors.mapInArrow(assigner(entries, before, False), "block long, remembered binary, part int, entry int, totals array<long>").write.parquet(f"{folder}/round-{step}")
        found = spark.read.parquet(f"{folder}/round-{step}")
        state = found.where("block is not null").select("block", "remembered")
        each = [F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(width + 1)]
        sums = found.where("block is null").groupBy("part", "entry").agg(*each).collect()  # one row per entry
        before, entries = entries, entries.copy()
        for part, entry, *total, n in sums:
            entries[part, entry] = [int(x) // int(n) for x in total]
    out = dealt.select("block", "rows").join(spark.read.parquet(f"{folder}/assigned"), "block")
    one = out.select(F.explode(F.arrays_zip("rows", "codes", "distances")).alias("one")).select("one.*")
    one.withColumnRenamed("rows", "row").write.parquet(f"{folder}/vectors")
    dealt.unpersist()
    return spark.read.parquet(f"{folder}/vectors"), entries


def first_vectors(blocks: DataFrame, order: list[Column], n: int, dimension: int) -> np.ndarray:
    """The integer vectors of the first ``n`` rows in an order by columns of ``row``, at most ``n`` blocks being fetched."""
    each = blocks.select("block", F.posexplode("rows").alias("at", "row"))
    places = each.orderBy(*order, "block", "at").limit(n).select("block", "at").collect()
    wanted = blocks.where(F.col("block").isin([r["block"] for r in places])).select("block", "vectors").collect()
    found = {r["block"]: np.frombuffer(r["vectors"], "<i4").reshape(-1, dimension) for r in wanted}
    return np.array([found[r["block"]][r["at"]] for r in places], np.int64).reshape(-1, dimension)
