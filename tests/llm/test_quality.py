"""Quality rules against counts by plain loops, and against labelled documents."""

from __future__ import annotations

import random
import re
from pydoc_data.topics import topics

from pyspark.sql import functions as F

from legible.llm import quality, queries

# Made-up texts, odd ones included.
TEXTS = [None, "", " \n\t", "a b c a b c\n\na b c\nx # $", "one word é\x1c\x85", "w " * 200, "x\ny\nx\n \nx", "A b c d a b c"]


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    same = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), same, len(repeated)


def test_counts_equal_plain_loops(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for row in df.select("text", quality.measure(F.col("text")).alias("m")).collect():
        assert tuple(row.m)[:5] == counts(row.text or "")


def test_long_junk_is_rejected_in_part_of_a_text(spark, medium):
    prose = " ".join(r.text for r in queries.documents(spark, medium).filter("lang = 'en'").orderBy("doc_id").limit(40).collect())
    junk = prose[:40_000] + " buy now" * 5_000
    df = spark.createDataFrame([(0, prose[:80_000]), (1, junk)], "i long, text string")
    kept = {r.i: r.m.ratio_kept for r in df.select("i", quality.measure(F.col("text")).alias("m")).collect()}
    assert kept == {0: True, 1: False}


def test_manuals_are_no_repeats(spark):
    paragraphs = [" ".join(part.split()) for text in topics.values() for part in text.split("\n\n")]
    prose = list(dict.fromkeys(part for part in paragraphs if len(part) > 150 and part.endswith(".")))
    texts = ["\n".join(prose[start : start + size]) for size in (2, 10, 40, 160) for start in range(0, len(prose) - size, size)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert df.filter(~quality.measure(F.col("text")).ratio_kept).count() == 0


def test_bands_reject_repeats_and_noise(spark, medium):
    draw = random.Random(1)
    prose = [r.text for r in queries.documents(spark, medium).filter("lang = 'en' and n_chars > 3000").orderBy("doc_id").limit(30).collect()]
    # Made-up junk: a paragraph again and again with other numbers, and random letters.
    repeats = ["\n".join(f"{i}. {text[:200]}" for i in range(30)) for text in prose]
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/ ", k=len(text))) for text in prose]
    texts = [("prose", text) for text in prose] + [("repeats", text) for text in repeats] + [("noise", text) for text in noise]
    df = spark.createDataFrame(texts, "kind string, text string")
    kept = df.groupBy("kind").agg(F.avg(quality.measure(F.col("text")).ratio_kept.cast("int"))).collect()
    assert dict(kept) == {"prose": 1.0, "repeats": 0.0, "noise": 0.0}


def test_good_documents_are_kept(spark, medium):
    good = spark.read.parquet(f"{medium}/labels.parquet").filter("quality = 1")
    rows = queries.text_quality(spark, medium).join(good, "doc_id").filter("not base_failed")
    assert rows.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.99
