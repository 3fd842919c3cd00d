"""Source targets against step-by-step sharing; copies against the plain running sum."""

from __future__ import annotations

from itertools import cycle

import pytest
from pyspark.sql import functions as F

from legible.llm import queries
from legible.llm.mixing import Mixture, mix, repeat, source_targets


def shared(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Give each source its share, cut what is too much, and share that again."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle((1, 2, 3))))
    got, open_, rest = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while rest > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for source in open_:
            got[source] += rest * weights[source] / total
        rest = sum(max(0.0, got[s] - 3 * sizes[s]) for s in open_)
        open_ = {s for s in open_ if got[s] < 3 * sizes[s]}
        got = {s: min(words, 3.0 * sizes[s]) for s, words in got.items()}
    return got


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 10, "c": 10},
        {"a": 1000, "b": 1, "c": 20, "d": 400, None: 7},
        {"a": 0, "b": 5},
        {"a": 0},
        {"é": 3, "z": 900, "Z": 40, "": 12, "zz": 1},
    ],
)
def test_targets_equal_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {row.source: row.target for row in source_targets(df).collect()} == pytest.approx(shared(sizes))


def test_mix_meets_its_targets(spark, medium):
    docs = queries.documents(spark, medium)
    mixed = mix(docs).cache()
    assert mixed.count() == docs.count()
    assert mixed.filter("copies < 0 or copies > 3").count() == 0
    per_source = mixed.groupBy("source").agg(
        F.first("target").alias("target"),
        F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.max("size").alias("largest"),
        F.count("*").alias("n"),
        F.sum("copies").alias("copies"),
        F.first("source_size").alias("source_size"),
        F.sum("size").alias("words"),
    )
    for row in per_source.collect():
        assert row.source_size == row.words
        assert abs(row.copies - row.n * row.target / row.source_size) < 1
        assert abs(row.taken - row.target) <= row.largest
    assert sorted(mix(docs.repartition(7)).collect(), key=str) == sorted(mixed.collect(), key=str)


def test_odd_rows_and_repeats(spark):
    # Made-up rows: no source, no text, no id, repeated rows, and columns named like those of the result.
    rows = [(1, "a b c", None, 5), (2, None, "s", 5), (None, "a", "s", 5), (3, "a b", "s", 5), (3, "a b", "s", 5), (4, "", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix(docs, Mixture(seed=4))
    assert sorted((row.doc_id or 0, row.size) for row in mixed.collect()) == [(0, 1), (1, 3), (2, 0), (3, 2), (3, 2), (4, 0)]
    assert mix(docs.limit(0)).count() == 0
    unique = docs.filter("doc_id != 3")
    drawn = repeat(unique, mix(unique))
    assert drawn.columns == docs.columns
    assert drawn.count() == mix(unique).agg(F.sum("copies")).first()[0]
