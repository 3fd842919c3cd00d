"""Benchmark leaks: alignment against a plain table, planted copies and edits, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from legible.llm import decontamination as d

# Made-up words; the planted passages are random runs of them.
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sol", "par", "vid", "nor") for c in ("a", "o", "us", "em")]


def test_alignment_score_equals_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, passage = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 15))
        table = np.zeros((len(item) + 1, len(passage) + 1))
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                fit = table[i - 1, j - 1] + (1 if a == b else -0.5)
                table[i, j] = max(0, fit, table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        score, first, last = d.align(item, passage, 0.5)
        assert score == table.max()
        assert 0 <= first <= last <= len(passage)


def test_words_in_order_bound_the_alignment():
    rng = np.random.default_rng(3)
    for _ in range(200):
        one, other = (" ".join(f"w{k}" for k in rng.integers(0, 6, rng.integers(3, 90))) for _ in range(2))
        items = d.Items([(1, one)])
        passage, _ = items.read(other)
        table = np.zeros((len(items.words[0]) + 1, len(passage) + 1), int)
        for i, a in enumerate(items.words[0], 1):
            for j, b in enumerate(passage, 1):
                table[i, j] = table[i - 1, j - 1] + 1 if a == b else max(table[i - 1, j], table[i, j - 1])
        assert items._in_order(0, passage) == table[-1, -1] >= d.align(items.words[0], passage, 0.5)[0]


def test_common_phrases_are_no_seeds():
    # Made up: the item's first half is a phrase of every document.
    items = d.Items([(1, "as was said before in this book " + " ".join(f"w{k}" for k in range(20)))])
    _, triples = items.read_all(["as was said before in this book " * 50, " ".join(f"w{k}" for k in range(20))])
    items.choose_seeds(np.bincount(triples[triples >= 0], minlength=items.n_triples), 8)
    assert list(items.with_seeds(["as was said before in this book", "w1 w2 w3", "w1 w2"])) == [1]


def test_planted_items_are_found(spark):
    rng = random.Random(4)
    run = lambda n: rng.choices(WORDS, k=n)
    items = [(i, " ".join(run(40))) for i in range(30)]
    rows, expected = [(1000, None), (1001, ""), (1002, " ".join(run(20_000))), (None, "\0 x")], set()
    for i, text in items:
        edited = [w if rng.random() > 0.1 else rng.choice(WORDS) for w in text.split()]
        part = text.split()[:15]  # too little of the item to count
        for k, passage in enumerate(([text.upper() + "!"], edited, part)):
            rows.append((10 * i + k, " ".join([*run(50), *passage, *run(50)])))
            expected |= {(10 * i + k, i)} if k < 2 else set()
    documents = spark.createDataFrame(rows + rows[-3:], "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*items, (98, None), (99, "two words")], "item_id long, text string")
    for how in (d.Matching(), d.Matching(block_bytes=2000)):
        found = d.find_leaks(documents, benchmark, how).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        assert len(found) == len(expected) + 2  # the last document with a leak stands twice
    assert d.find_leaks(documents, benchmark.limit(0)).count() == d.find_leaks(documents.limit(0), benchmark).count() == 0


def test_edited_copies_are_found_whatever_else_the_corpus_holds(spark):
    # Made-up items, with every sixth word replaced, or a word added after every third.
    items = [(i, " ".join(f"w{i}x{k}" for k in range(42))) for i in range(3)]
    replaced = lambda text: " ".join("new" if k % 6 == 2 else w for k, w in enumerate(text.split()))
    added = lambda text: " ".join(w + " new" * (k % 3 == 2) for k, w in enumerate(text.split()))
    rows = [(0, replaced(items[0][1])), (1, replaced(items[1][1])), (11, items[1][1]), (2, added(items[2][1]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = d.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (11, 1), (2, 2)}
    scores = {r.doc_id: (round(r.score, 2), r.n_words) for r in found}
    assert scores == {0: (0.75, 42), 1: (0.75, 42), 11: (1.0, 42), 2: (0.85, 55)}
