"""Sentence and word rules on hand-made edge cases, and their round-trip laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from legible.functions import text
from legible.operators import scoring

# (input, sentences, words)
CASES = [
    ("", 1, 1),
    ("One two. Three four.", 2, 4),
    ("One two. ", 2, 3),
    ("Stop! Go now.", 1, 3),
    ("Why? Because.", 2, 2),
    ("Mr. Smith left.", 1, 3),
    ("Mrs. Smith left.", 2, 3),
    ("See e.g. this one.", 1, 4),
    ("J. Smith left.", 2, 3),
    ("It. Is.", 1, 2),
    ("Pi is 3.1. Yes.", 1, 4),
    ('He said "go." She went.', 1, 5),
    ("Wait... what?", 2, 2),
    ("a  b", 1, 3),
    ("one\ntwo three", 1, 2),
    ("End.\r\nNext.", 2, 1),
    ("A.\x0bB", 2, 1),
    ("Él. Va.", 2, 2),
    ("U.S. troops. Went home.", 2, 3),
    ("Tab.\tafter", 2, 1),
    (" lead and trail ", 1, 5),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(f"t{i}", s) for i, (s, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "path string, value string")


def test_counts_match_rules(spark, cases):
    got = {
        r.path: (r.s, r.w)
        for r in cases.select(
            "path", text.sentence_count("value").alias("s"), text.word_count("value").alias("w")
        ).collect()
    }
    for i, (_, s, w) in enumerate(CASES):
        assert got[f"t{i}"] == (s, w), CASES[i]


def test_sentence_pieces_restore_text(spark, cases):
    pieces = scoring.split_sentences(cases).collect()
    by_path: dict[str, list] = {}
    for r in pieces:
        by_path.setdefault(r.path, []).append((r.sentence_no, r.sentence))
    for i, (value, s, _) in enumerate(CASES):
        parts = [p for _, p in sorted(by_path[f"t{i}"])]
        assert len(parts) == s
        # Each removed boundary is one whitespace character right after a piece.
        rebuilt, pos = [], 0
        for p in parts[:-1]:
            rebuilt.append(p)
            pos += len(p)
            rebuilt.append(value[pos])
            pos += 1
        rebuilt.append(parts[-1])
        assert "".join(rebuilt) == value


def test_word_tokens_restore_text(spark, cases):
    toks = scoring.word_tokens(cases).collect()
    by_path: dict[str, list] = {}
    for r in toks:
        by_path.setdefault(r.path, []).append((r.position, r.token))
    for i, (value, _, w) in enumerate(CASES):
        parts = [t for _, t in sorted(by_path[f"t{i}"])]
        assert len(parts) == w
        assert " ".join(parts) == value


def test_counting_builds_no_python(spark, cases):
    plan = cases.select(text.sentence_count("value"), text.word_count("value"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_occurrence_count(spark):
    df = spark.createDataFrame([("a\r\nb\r\n\r\n",), ("",)], "v string")
    got = [r[0] for r in df.select(text.count_occurrences(F.col("v"), "\r\n")).collect()]
    assert got == [3, 0]
