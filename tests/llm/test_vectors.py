"""Vector codes and clusters against plain searches; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from meterlink.llm import jobs, vector_clusters, vector_codes
from meterlink.llm.vector_clusters import cluster_vectors, shallot_search
from meterlink.llm.vector_codes import compress_vectors, orchard_search

SCHEMA = "vec_id long, embedding array<float>, label int, block long, codes string"


def made_vectors(n: int, dimension: int, seed: int = 1) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (6, dimension))
    x = np.round(centres[rng.integers(0, 6, n)] + rng.normal(0, 0.1, (n, dimension)), 2).astype(np.float32)
    x[n // 2 : n // 2 + 20] = x[0]  # repeated vectors
    return x.tolist()


ODD = [None, [], [0.5], [math.nan] * 64, [math.inf] + [0.0] * 63, [None] + [0.0] * 63]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, v, [None, 1, 2][i % 3], i, "x") for i, v in enumerate(made_vectors(1500, 64))]
    rows += [(5000 + i, v, 1, None, None) for i, v in enumerate(ODD)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def nearest(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((x[:, None] - entries[None]) ** 2).sum(-1).argmin(1)


def means(x: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.array([x[codes == j].sum(0) // (codes == j).sum() if (codes == j).any() else e for j, e in enumerate(entries)])


@pytest.mark.parametrize("size", [1, 2, 5, 16])
def test_searches_find_the_nearest_entry_over_several_rounds(size):
    rng = np.random.default_rng(size)
    x = rng.integers(-20, 20, (400, 2, 3)).astype(np.int32)
    books = rng.integers(-20, 20, (2, size, 3))
    books[:, -1] = books[:, 0]  # equal entries: the lower number counts
    known = known_one = before = None
    for _ in range(6):
        codes, known = orchard_search(x, known, books, before)
        one, known_one = shallot_search(x[:, :1], known_one, books[:1], None if before is None else before[:1])
        want = np.stack([nearest(x[:, p], books[p]) for p in range(2)], axis=1)
        assert (codes == want).all()
        assert (one[:, 0] == want[:, 0]).all()
        before, books = books, np.stack([means(x[:, p], want[:, p], books[p]) for p in range(2)])


def test_vector_codes_equal_a_plain_search(vectors):
    found, books = compress_vectors(vectors.sparkSession, vectors)
    x = np.floor(np.array(made_vectors(1500, 64), np.float32).astype(float) * 4096).astype(np.int64)
    want_codes, want_books = [], []
    for p in range(8):
        part = x[:, 8 * p : 8 * p + 8]
        entries = part[:16]
        for _ in range(6):
            entries = means(part, nearest(part, entries), entries)
        codes = nearest(part, entries)
        want_codes.append(codes)
        want_books.append(entries)
    rows = {r["row"]["vec_id"]: r for r in found.collect()}
    assert (books == np.array(want_books)).all()
    assert sorted(rows) == list(range(1500))
    assert all(rows[i]["codes"] == [int(c[i]) for c in want_codes] for i in rows)
    assert rows[7]["distances"] == [int(((x[7, 8 * p : 8 * p + 8] - want_books[p][want_codes[p][7]]) ** 2).sum()) for p in range(8)]
    assert rows[7]["row"].asDict() == {"vec_id": 7, "label": 1, "block": 7, "codes": "x"}


def test_vector_clusters_equal_a_plain_search(vectors):
    found, centroids = cluster_vectors(vectors.sparkSession, vectors)
    x = np.floor(np.array(made_vectors(1500, 64), np.float32).astype(float) * 1024).astype(np.int64)
    first = sorted(range(1500), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    want = x[first]
    for _ in range(10):
        want = means(x, nearest(x, want), want)
    codes = nearest(x, want)
    assert (centroids == want).all()
    got = {r["row"]["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()}
    assert got == {i: (int(codes[i]), int(((x[i] - want[codes[i]]) ** 2).sum())) for i in range(1500)}


def test_few_and_no_vectors(spark):
    rows = [(None, [0.25] * 64, None, 1, "a"), (3, [1e30] * 64, None, 1, "b"), (3, [1e30] * 64, None, 1, "b")]
    for n in (0, 1, 3):
        few = spark.createDataFrame(rows[:n], SCHEMA)
        coded, books = compress_vectors(spark, few)
        grouped, centroids = cluster_vectors(spark, few)
        assert coded.count() == grouped.count() == n
        assert books.shape == (8, n, 8)
        assert len(centroids) == n


def test_vector_jobs_return_sums_and_checksums(spark, vectors, scratch):
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    coded = jobs.vector_codes_and_errors(spark, scratch).collect()
    found, books = compress_vectors(spark, vectors)
    labels = {r["row"]["vec_id"]: (r["row"]["label"], sum(r["distances"])) for r in found.collect()}
    for r in coded:
        label, error = labels[r["vec_id"]]
        assert r["error"] == error
        assert r["label_error"] == sum(e for other, e in labels.values() if other == label)
    text = ",".join(str(c) for part in books.tolist() for entry in part for c in entry)
    assert {r["codebooks_sha256"] for r in coded} == {hashlib.sha256(text.encode()).hexdigest()}
    assert all(len(r["code"]) == 16 for r in coded)

    grouped = jobs.clustered_vectors(spark, scratch).collect()
    assert {r["inertia"] for r in grouped} == {sum(r["distance"] for r in grouped)}
    for r in grouped:
        assert r["cluster_inertia"] == sum(x["distance"] for x in grouped if x["cluster"] == r["cluster"])
    sums = vector_clusters.centroid_checksums(cluster_vectors(spark, vectors)[1])
    assert {(r["cluster"], r["centroid_sha256"]) for r in grouped} <= set(enumerate(sums))
    assert vector_codes.books_checksum(books) == coded[0]["codebooks_sha256"]
