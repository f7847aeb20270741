"""All stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = ["idiot", "stupid", "moron", "loser"]


def made_documents() -> tuple[list, list]:
    rng = random.Random(9)
    plain = [f"{a}{b}" for a in ("river", "stone", "market", "garden", "window") for b in range(40)]
    rows, labels = [], []
    for i in range(120):
        toxic = i % 4 == 0
        words = [rng.choice(plain) for _ in range(rng.randint(40, 120))]
        if toxic:
            words = [w for x in words for w in (x, rng.choice(["you", "YOU", *INSULTS]) + rng.choice(["", "!", "!!!"]))]
        rows.append((i, " ".join(words), "en", "ab"[i % 3 == 0], None))
        labels.append((i, 1 - toxic, int(toxic)))
    clean = rows[1][1]
    rows += [(200, clean, "en", "a", None), (201, clean.replace(clean.split()[20], "changed", 1), "en", None, None)]
    rows += [(202, None, None, None, None), (203, "", "en", "a", 0), (204, "Mr John Gray lives here: a@b.org", "en", "c", 3), (204, "word " * 5000, "en", "c", 3)]
    return rows, labels


@pytest.mark.parametrize("n", [None, 0])
def test_pipeline_from_documents_to_sequences(spark, scratch, n):
    rows, labels = made_documents()
    spark.createDataFrame(rows[:n], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels[:n], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept.append(docs)
    assert all(k.columns == [c.split()[0] for c in DOCUMENTS.split(", ")] for k in kept[:4])
    if n == 0:
        assert docs.count() == 0
        return
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept[:4]]
    toxic = {i for i in range(120) if i % 4 == 0}
    assert len(toxic - ids[0]) > 0.8 * len(toxic) and {i for i in range(120)} - toxic <= ids[0]
    assert len(ids[1] & {1, 200, 201}) == 1 and ids[1] >= ids[0] - {1, 200, 201, 203}
    assert ids[2] == ids[1] == ids[3]
    texts = {r.doc_id: r.text for r in kept[2].where("doc_id = 204 and text like 'Mr%'").collect()}
    assert "Gray" not in texts[204] and "a@b.org" not in texts[204]

    # Every token of every mixed document is in a sequence.
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    want = sum(len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in kept[3].collect())
    found = docs.collect()
    assert sum(r.n_tokens for r in found) == want and max(r.n_tokens for r in found) <= 2048
    assert all(len(np.frombuffer(r.ids, "<u2")) == r.n_tokens for r in found)
