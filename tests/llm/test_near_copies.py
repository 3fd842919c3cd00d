"""Near copies against similarities of all pairs, and the pipeline from end to end."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from legible.llm import minhash


def test_signatures_estimate_similarity():
    rng = random.Random(1)
    words = [f"w{rng.randint(0, 60)}" for _ in range(400)]
    other = words[:300] + [f"v{i}" for i in range(60)]
    rows, units = minhash.shingles([" ".join(words), " ".join(other), "", "two words"])
    one, two = (set(units[rows == i].tolist()) for i in (0, 1))
    assert len(one) == 396 and (rows == 2).sum() == 0 and (rows == 3).sum() == 1
    signed = minhash.signatures(4, rows, units, 4000)
    assert abs((signed[0] == signed[1]).mean() - len(one & two) / len(one | two)) < 0.04
    assert not signed[2].any() and signed[3].all()


def classes_of_all_pairs(texts: list) -> list[int]:
    """Classes by union of all similar pairs."""
    sets = []
    for text in texts:
        where, units = minhash.shingles([text or ""])
        sets.append(set(units.tolist()))
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    return classes


def test_classes_hold_all_similar_pairs(spark):
    rng = random.Random(2)
    run = lambda n: [f"word{rng.randint(0, 9999)}" for _ in range(n)]
    texts = [None, "", " ", "short", "Short", "a b c"]
    for size, copies in ((60, 40), (200, 12), (2000, 3)):
        base = run(size)
        texts.append(" ".join(base))
        for _ in range(copies):
            edited = list(base)
            edited[rng.randrange(size)] = "edit"
            texts.append(" ".join(edited))
    texts += [" ".join(run(50)) for _ in range(50)]
    df = spark.createDataFrame([*enumerate(texts), (None, "short")], "doc_id long, text string").repartition(4)
    rows = minhash.near_copies(df).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(texts) + 1 and found[None] is None
    assert [found[i] for i in range(len(texts))] == classes_of_all_pairs(texts)


@pytest.mark.parametrize("block_bytes", [8 << 20, 50_000])
def test_large_bands_join_texts_that_are_far_from_their_leader(spark, block_bytes):
    rng = random.Random(5)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for _ in range(300):
        edited = list(base)
        for place in rng.sample(range(200), rng.choice((3, 4))):
            edited[place] = f"edit{rng.random()}"
        texts.append(" ".join(edited))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in minhash.near_copies(df, minhash.Matching(block_bytes=block_bytes)).collect()}
    assert [found[i] for i in range(len(texts))] == classes_of_all_pairs(texts)


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline(spark, medium, scratch, rows):
    import os

    for table in ("labels", "benchmark"):
        os.symlink(f"{medium}/{table}.parquet", f"{scratch}/{table}.parquet")
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    docs.limit(0 if rows == "none" else 10**6).write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.filter("not decodes").count() == 0
    assert result.count() == 0 if rows == "none" else 0.5 * docs.count() < result.count() < docs.count()
