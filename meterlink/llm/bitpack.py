"""Token files with fixed-width bit packing.

Every id takes as many bits as the vocabulary needs.  A file holds, in order:

- blocks of ``BLOCK`` ids, each packed from its first byte on (the last may be shorter);
- the byte offset of each block, and of the end of the last one (unsigned 64-bit);
- per document its id (signed 64-bit), then whether it has one (byte), then where
  its ids start in the file (unsigned 64-bit), with the end of the last one;
- a trailer: magic number, version, bits per id, ids per block, ids, documents.

All numbers are little-endian.  A reader takes the trailer and the tables from the
end of the file and can then unpack any block without the ones before it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlink.llm.text import chunks, small_batches, token_ids

BLOCK = 8192
_TRAILER = struct.Struct("<4sHHIQQ")
_MAGIC = b"TIDS"
#: Documents are read back in groups of about this many ids.
_READ_IDS = 1_000_000


def _overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Of eight ids in ``bits`` bytes: id, byte, and the id's first bit relative to the byte's."""
    for i in range(8):
        for k in range(i * bits // 8, (i * bits + bits - 1) // 8 + 1):
            yield i, k, i * bits - k * 8


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids, ``bits`` bits each, lowest bit first."""
    wide = np.zeros(-(-len(ids) // 8) * 8, np.uint64 if bits > 24 else np.uint32)
    wide[: len(ids)] = ids
    wide = wide.reshape(-1, 8)
    out = np.zeros((len(wide), bits), np.uint8)
    for i, k, at in _overlaps(bits):
        out[:, k] |= ((wide[:, i] << at) if at >= 0 else (wide[:, i] >> -at)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` made ``data`` from."""
    raw = np.zeros(-(-n // 8) * bits, np.uint8)
    raw[: len(data)] = np.frombuffer(data, np.uint8)
    raw = raw.reshape(-1, bits).astype(np.uint64 if bits > 24 else np.uint32)
    out = np.zeros((len(raw), 8), raw.dtype)
    for i, k, at in _overlaps(bits):
        out[:, i] |= (raw[:, k] >> at) if at >= 0 else (raw[:, k] << -at)
    return (out & ((1 << bits) - 1)).astype("<u4").ravel()[:n]


class TokenFile:
    """Random access to one token file."""

    def __init__(self, uri: str) -> None:
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        magic, version, self.bits, self.block, self.n_ids, self.n_docs = _TRAILER.unpack(self.file.read_at(_TRAILER.size, size - _TRAILER.size))
        if (magic, version) != (_MAGIC, 1):
            raise ValueError(f"{uri} is not a token file")
        blocks = -(-self.n_ids // self.block)
        tables = self.file.read_at(n := 8 * (blocks + 1) + 17 * self.n_docs + 8, size - _TRAILER.size - n)
        self.offsets = np.frombuffer(tables, "<u8", blocks + 1)
        self.doc_ids = np.frombuffer(tables, "<i8", self.n_docs, at := 8 * (blocks + 1))
        self.has_id = np.frombuffer(tables, "?", self.n_docs, at + 8 * self.n_docs)
        self.starts = np.frombuffer(tables, "<u8", self.n_docs + 1, at + 9 * self.n_docs).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file."""
        if end <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        parts = [
            unpack(data[int(self.offsets[b] - self.offsets[first]) : int(self.offsets[b + 1] - self.offsets[first])], min(self.block, self.n_ids - b * self.block), self.bits)
            for b in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]


def _write(uri: str, documents: Iterator[tuple[int | None, bytes]], bits: int) -> tuple[int, int]:
    """Write one file; return how many ids and documents it has."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    offsets, doc_ids, starts, rest = [0], [], [0], b""
    with system.open_output_stream(path) as out:

        def put(data: bytes) -> None:
            for i in range(0, len(data), 4 * BLOCK):
                out.write(packed := pack(np.frombuffer(data[i : i + 4 * BLOCK], "<u4"), bits))
                offsets.append(offsets[-1] + len(packed))

        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            starts.append(starts[-1] + len(ids) // 4)
            rest += ids
            if len(rest) >= 16 * BLOCK:
                put(rest[: (whole := len(rest) // (4 * BLOCK) * 4 * BLOCK)])
                rest = rest[whole:]
        put(rest)
        out.write(np.array(offsets, "<u8").tobytes())
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        out.write(np.array([d is not None for d in doc_ids], bool).tobytes())
        out.write(np.array(starts, "<u8").tobytes())
        out.write(_TRAILER.pack(_MAGIC, 1, bits, BLOCK, starts[-1], len(doc_ids)))
    return starts[-1], len(doc_ids)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts, ``end_id`` after each, into token files below ``folder`` by ascending ``doc_id``.

    A null text counts as empty; documents without an id come first, rows that
    share an id in an order that their texts decide.  ``folder`` must be new and in
    storage that all tasks reach.  The table ``folder/files`` lists the files of tasks that
    ended well; what a lost or repeated task left is in no list and is never read.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        size = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)
        end = np.array([end_id], "<u4").tobytes()

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in small_batches(batches):
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for a, b in chunks(texts):
                    yield from zip(ids[a:b], (x + end for x in encoder.encode(texts[a:b])), strict=True)

        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        n_ids, n_docs = _write(f"{folder}/data/{name}", documents(), max(1, size.bit_length()))
        kinds = pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_ids", pa.int64()), ("n_docs", pa.int64())])
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_ids": n_ids, "n_docs": n_docs}], schema=kinds)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    rows.mapInArrow(written, "part int, file string, n_ids long, n_docs long").write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the token files below ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row per file: their running total is small enough for one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    files = files.repartition(max(1, spark.read.parquet(f"{folder}/files").count()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(f"{folder}/data/{name}")
                a = 0
                while a < file.n_docs:
                    b = max(a + 1, int(np.searchsorted(file.starts, file.starts[a] + _READ_IDS, side="right")) - 1)
                    cuts = file.starts[a : b + 1]
                    ids = pa.py_buffer(file.ids(int(cuts[0]), int(cuts[-1])).tobytes())
                    ends = pa.py_buffer(((cuts - cuts[0]) * 4).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.doc_ids[a:b], mask=~file.has_id[a:b]),
                            pa.array(cuts[:-1] + start),
                            pa.Array.from_buffers(pa.binary(), b - a, [None, ends, ids]),
                        ],
                        ["doc_id", "start", "ids"],
                    )
                    a = b

    return files.mapInArrow(documents, "doc_id long, start long, ids binary")
