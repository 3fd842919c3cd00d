"""Repeated passages against a table of all strings, and suffix order against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from legible.llm import suffixes


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 30):
        data = np.tile(rng.integers(65, 65 + letters, 700).astype(np.uint8), 3)
        starts = rng.permutation(len(data) - 99)
        order, group = suffixes.sort_suffixes(data, starts, 100, 32)
        strings = [data[starts[i] : starts[i] + 100].tobytes() for i in order]
        assert strings == sorted(strings)
        assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()


def test_each_anchor_is_sent_once():
    grams, versions = np.array([5, 7, 5, 7, 5, 9]), np.array([1, 1, 1, 2, 3, 3])
    rows = suffixes._by_anchor(grams, versions).to_pylist()
    assert [(row["gram"], row["version"], row["others"]) for row in rows] == [(5, 1, [3]), (7, 1, [2]), (9, 3, None)]
    assert len(suffixes._by_anchor(grams[:0], versions[:0])) == 0


def brute(texts: list[tuple[int, str]], length: int) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                gone[start + 1 : start + 1 + length] = True
            seen.add(string)
        spans = int((np.diff(gone.astype(int)) == 1).sum())
        out[doc_id] = (int(gone.sum()), spans, bytes(b for b, g in zip(data, gone[1:]) if not g))
    return out


@pytest.mark.parametrize("common", [1000, 5])
def test_repeats_equal_brute_force(spark, common):
    rng = random.Random(common)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(3, 9)))
    run = lambda n: " ".join(word() for _ in range(n))
    shared = [run(n) for n in (12, 20, 30, 60)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, run(300)]
    for _ in range(60):
        parts = [run(rng.randint(0, 25)) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            parts.insert(rng.randint(0, 3), passage[rng.randint(0, 20) : len(passage) - rng.randint(0, 20)])
        texts.append(" ".join(parts))
    texts += texts[5:12]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, kept string").repartition(4)
    result = suffixes.remove_repeats(df, suffixes.Repeats(common=common)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in result} == brute(rows, 100)
    assert len(result) == len(rows)


def test_odd_rows(spark):
    text = "made-up words of some length " * 5
    rows = [(None, text), (None, None), (3, text), (3, text), (4, text)]
    result = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((-1 if r.doc_id is None else r.doc_id, len(r.kept)) for r in result)
    assert kept[0] == (-1, 0) and kept[1][1] > 0 and [n for i, n in kept if i >= 3] == [0, 0, 0]
    assert suffixes.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
