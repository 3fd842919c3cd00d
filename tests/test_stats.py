"""Distributed statistics against direct computation on small made-up columns."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from legible.operators import copies, stats, vocabulary


def nearest_rank(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


@pytest.mark.parametrize("n", [1, 7, 100, 2500])
def test_exact_percentiles(spark, n):
    rnd = random.Random(n)
    vals = [float(rnd.randint(-50, 50)) + rnd.choice([0.0, 0.5]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    ps = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r.p: r.x for r in stats.exact_percentiles(df, "x", ps).collect()}
    assert got == {p: nearest_rank(vals, p) for p in ps}


def test_grouped_percentiles_with_null_group(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 1000))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.p): r.x for r in stats.exact_percentiles(df, "x", [0.5, 0.9], group=["g"]).collect()}
    for g in ["a", "b", None]:
        vals = [x for k, x in rows if k == g]
        for p in [0.5, 0.9]:
            assert got[(g, p)] == nearest_rank(vals, p)


def test_heavy_hitters_bounds(spark, small):
    from legible.sources import tables

    texts = tables.book_texts(spark, small)
    counts = Counter()
    for r in texts.collect():
        counts.update(t.lower() for t in r.value.split(" ") if t)
    n = sum(counts.values())
    got = {r.token: r.occurrences for r in vocabulary.approx_top_words(texts).collect()}
    for tok, c in counts.items():
        if c >= 0.001 * n:
            assert tok in got
    for tok, est in got.items():
        assert counts[tok] >= 0.0005 * n
        assert abs(counts[tok] - est) <= 0.0001 * n


def test_vocabulary_per_text_exact(spark, small):
    from legible.sources import tables

    texts = tables.book_texts(spark, small)
    want = {r.path: len({t.lower() for t in r.value.split(" ") if t}) for r in texts.collect()}
    got = {r.path: r.distinct_tokens for r in vocabulary.vocabulary_per_text(texts).collect()}
    assert got == want


def _shingles(text):
    toks = [t for t in text.lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if t]
    return {tuple(toks[i : i + 5]) for i in range(len(toks) - 4)}


def test_near_duplicates_against_all_pairs(spark, small):
    from legible.sources import tables

    texts = tables.book_texts(spark, small)
    sets = {r.path: _shingles(r.value) for r in texts.collect()}
    sets = {p: s for p, s in sets.items() if s}
    paths = sorted(sets)
    truth = {}
    for i, a in enumerate(paths):
        for b in paths[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    got = {(r.path_a, r.path_b): r.similarity for r in copies.near_duplicate_texts(texts).collect()}
    for pair, sim in got.items():
        assert sim >= 0.7
    found = [p for p in truth if p in got]
    assert len(found) >= 0.95 * len(truth)
    for p in found:
        assert got[p] == pytest.approx(truth[p])


def test_only_signatures_of_texts_are_kept(spark):
    # Made-up texts; the long ones have more shingles than one chunk holds.
    long = " ".join(f"w{i}" for i in range(3 * copies.CHUNK))
    texts = {"a": long, "b": long.upper(), "c": long + " end", "d": "too short a text", "e": "five words make one shingle"}
    df = spark.createDataFrame(list(texts.items()), "path string, value string")
    rows = {row.path: row for row in copies.signatures(df, 50).collect()}
    assert set(rows) == {"a", "b", "c", "e"}
    assert set(rows["a"].asDict()) == {"path", "set_h", "mh"} and all(len(row.mh) == 50 for row in rows.values())
    assert (rows["a"].set_h, rows["a"].mh) == (rows["b"].set_h, rows["b"].mh)
    n = 3 * copies.CHUNK - 4
    got = {(row.path_a, row.path_b): row.similarity for row in copies.near_duplicate_texts(df).collect()}
    assert got == {("a", "b"): 1.0, ("a", "c"): n / (n + 1), ("b", "c"): n / (n + 1)}


def test_global_row_number_matches_sort(spark):
    from pyspark.sql import functions as F

    rnd = random.Random(11)
    rows = [(f"k{i}", float(rnd.randint(0, 30))) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, x double")
    got = {r.id: r.n for r in stats.global_row_number(df, [F.desc("x"), F.col("id")], "n", parts=7).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_top_k_per_group_with_a_hot_group(spark):
    from pyspark.sql import functions as F

    rnd = random.Random(5)
    # One made-up group holds most rows, as a prolific author would.
    rows = [("hot" if rnd.random() < 0.8 else f"g{rnd.randint(0, 5)}", f"id{i}", float(rnd.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id string, x double")
    got = {(r.g, r.rank): r.id for r in stats.top_k_per_group(df, ["g"], [F.desc("x"), F.col("id")], 3).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        top = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for i, r in enumerate(top):
            want[(g, i + 1)] = r[1]
    assert got == want
