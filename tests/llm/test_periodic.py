"""Periodic runs against a definition that tries every start and period."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from legible.llm import queries
from legible.llm.periodic import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(24, 3 * period):
                # Multiples of a period repeat too; the smallest one counts.
                found.setdefault((start, length), period)
            start = max(stop, start + 1) if stop > start else start + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Invented texts over small vocabularies, with loops of all kinds, and odd ones."""
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "a " * 23, "a " * 24, "a b c d e f g h " * 3, "é\x1c\x85 ß " * 20, "x" * 50_000]
    for _ in range(400):
        words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            loop = [draw.choice("abcdefghij") for _ in range(draw.randint(1, 25))]
            whole = loop * draw.randint(1, 6) + loop[: draw.randint(0, len(loop))]
            words += whole + [draw.choice("abcdefghijklmnop") for _ in range(draw.randint(0, 9))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_equal_those_of_the_definition(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    rows = df.select("text", periodic_runs(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    assert sum(len(row.found.runs) for row in rows) > 300
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = all_runs(words)
        assert [tuple(run) for run in row.found.runs] == runs
        assert row.found.n_words == len(words)
        assert row.found.kept == without_repeats(words, runs)


def test_report_takes_the_most_repetitive_run(spark):
    # Made-up loops: 8 x 3, 4 x 10, and one again at the end.
    loops = " ".join(["a b c d e f g h"] * 3 + ["."] + ["i j k l"] * 10 + ["!"] + ["m n o p"] * 10)
    df = spark.createDataFrame([(1, loops, "x"), (2, None, "x")], "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in queries.word_loops(df).collect()}
    assert tuple(rows[1])[1:6] == (3, 25, 40, 4, 10_000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256
    assert queries.word_loops(df.limit(0)).count() == 0
