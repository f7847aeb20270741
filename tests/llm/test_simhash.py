"""SimHash components against a comparison of all fingerprints; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from meterlink.llm import jobs, simhash

ODD = [None, "", " \t\n", "one", "one TWO three", "one\x0btwo  three\r\nfour", "É é x y É é x y", "\x00 a b c d", "a a a a a a a", "same text of five words", "same text of five words"]


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], distance: int = 4) -> list[int]:
    part = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return part


def test_fingerprints_follow_their_definition():
    rng = random.Random(4)
    texts = [*ODD, *(" ".join(rng.choices(["a", "B", "cé", "d,", "\n"], k=rng.randint(0, 30))) for _ in range(300)), "long text " * 20_000]
    assert simhash.simhash(texts).tolist() == [plain_fingerprint(t) for t in texts]


def test_fingerprints_within_the_distance_meet_at_an_anchor():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = one.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    anchors = [[set() for _ in one] for _ in range(2)]
    for side, prints in enumerate((one, other)):
        for key, owner in zip(*simhash.anchored(prints), strict=True):
            anchors[side][owner].add(int(key))
    assert all(a & b for a, b in zip(*anchors, strict=True))


@pytest.mark.parametrize("block", [4096, 50])
def test_components_equal_a_comparison_of_all(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(simhash, "ANCHOR_BLOCK", block)
    rng = random.Random(block)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for start in rng.sample(sorted(prints), 30):  # chains
        for _ in range(5):
            for bit in rng.sample(range(64), 4):
                start ^= 1 << bit
            prints.add(start)
    middle = rng.getrandbits(64)  # one crowd
    prints |= {middle ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20, 40)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long").repartition(3)
    links = simhash.fingerprint_links(spark, rows, 4, scratch)
    got = {frozenset(x) for x in groups(len(prints), [(prints.index(r["a"] % (1 << 64)), prints.index(r["b"] % (1 << 64))) for r in links.collect()])}
    part = plain_components(prints)
    want = {frozenset(i for i, p in enumerate(part) if p == q) for q in part}
    assert got == want


def groups(n: int, links: list[tuple[int, int]]) -> list[list[int]]:
    part = list(range(n))
    for a, b in links:
        if part[a] != part[b]:
            old, new = part[a], part[b]
            part = [new if p == old else p for p in part]
    return [[i for i, p in enumerate(part) if p == q] for q in set(part)]


def test_documents_with_odd_rows(spark, scratch):
    rng = random.Random(6)
    base = [rng.choice(["red", "green", "blue", "grey", "pink"]) + str(rng.randint(0, 99)) for _ in range(400)]
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 400, 10)]
    texts = [*ODD, " ".join(base), *near, *near[:5]]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(None, "no id at all here", None, None), (0, "a repeated id here", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    prints = [plain_fingerprint(r[1]) for r in rows]
    part = plain_components(prints)
    ids = [r[0] for r in rows]
    lowest = [min((ids[j] for j, q in enumerate(part) if q == p and ids[j] is not None), default=None) for p in part]
    want = sorted(zip(map(str, ids), (f"{p:016x}" for p in prints), map(str, lowest), strict=True))
    got = jobs.simhash_components(spark, scratch).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == want
    empty = simhash.linked_documents(spark, docs.where("false"))
    assert empty.collect() == []
