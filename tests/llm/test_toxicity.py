"""Toxicity: held-out accuracy on labelled documents, pairs of terms, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from legible.llm import queries, toxicity


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.predicted for r in rows) > 0.85
    assert hits / sum(r.toxic for r in rows) > 0.85


def test_pairs_of_terms_count():
    # Made-up terms: 1 and 2 are harmless alone and toxic together.
    rng = np.random.default_rng(0)
    sets = [np.unique(np.concatenate([rng.choice([1, 2], rng.integers(0, 3), replace=False), rng.integers(3, 50, 5)])) for _ in range(3000)]
    labels = np.array([float({1, 2} <= set(s.tolist())) for s in sets])
    counts, slots = np.array([len(s) for s in sets]), np.concatenate(sets).astype(np.int32)
    model = toxicity.fit(counts, slots, labels, toxicity.Training(passes=20))
    one, other, both = model.score(np.array([1, 1, 2]), np.array([1, 2, 1, 2]))
    assert both > 0.5 > max(one, other)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "a word"), (2, "a " * 100_000)], "doc_id long, text string")
    model = toxicity.train(df.withColumn("label", F.lit(None).cast("int")))
    assert all(0 <= r.s <= 1 for r in df.select(toxicity.score(F.col("text"), model).alias("s")).collect())
    assert df.limit(0).select(toxicity.score(F.col("text"), model)).count() == 0
