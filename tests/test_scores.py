"""Scores against a plain-Python statement of the rules, over real tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from legible.functions import scores
from legible.operators import hyphenation as hy
from legible.plans import texts


def _rows(path: str, sql: str):
    con = duckdb.connect()
    return con.execute(sql.replace("{t}", path)).fetchall()


@pytest.fixture(scope="module")
def liang(small):
    pats = [r[0] for r in _rows(os.path.join(small, "hyphen_patterns.parquet"), "select pattern from '{t}'")]
    exc = [r[0] for r in _rows(os.path.join(small, "hyphen_exceptions.parquet"), "select entry from '{t}'")]
    return bf.Liang(pats, exc)


def test_formula_constants(spark):
    df = spark.createDataFrame([(100, 5, 150)], "w int, s int, y long")
    r = df.select(
        scores.grade_level("w", "s", "y").alias("g"),
        scores.reading_ease("w", "s", "y").alias("e"),
        scores.reading_ease("w", "s", "y", scores.TEXTBOOK_ASL_WEIGHT).alias("t"),
    ).first()
    assert r.g == pytest.approx(9.91)
    assert r.e == pytest.approx(59.935)
    assert r.t == pytest.approx(59.635)


def test_score_texts_matches_bruteforce(spark, small, liang):
    books = _rows(os.path.join(small, "book_texts.parquet"), "select path, value from '{t}'")
    expected = {}
    for path, value in books:
        s = bf.sentence_count(value)
        ws = bf.words(value)
        y = sum(liang.syllables(t) for t in ws)
        g, e = bf.scores(len(ws), s, y)
        expected[path] = (s, len(ws), y, g, e)
    got = {
        r.path: (r.sentence_count, r.word_count, r.syllables_count, r.grade_level, r.reading_ease)
        for r in texts.score_texts(spark, small).collect()
    }
    assert got == expected


def test_textbook_law(spark, small):
    a = texts.score_texts(spark, small)
    b = texts.textbook_scores(spark, small).select("path", F.col("reading_ease").alias("tb"))
    for r in a.join(b, "path").collect():
        assert r.tb == pytest.approx(r.reading_ease - 0.015 * r.word_count / r.sentence_count, abs=1e-9)


def test_syllables_never_below_words(spark, small):
    a = texts.score_texts(spark, small)
    assert a.filter(F.col("syllables_count") < F.col("word_count")).count() == 0


def test_thesis_example(spark):
    # Liang's own example patterns: levels decide between competing votes.
    lines = ["hy3ph", "he2n", "hena4", "hen5at", "1na", "n2at", "1tio", "2io", "o2n"]
    pats = spark.createDataFrame([(p,) for p in lines], "pattern string")
    exc = spark.createDataFrame([("ta-ble",)], "entry string")
    h = hy.Hyphenator.from_raw(pats, exc)
    words = spark.createDataFrame([("hyphenation",), ("nation",), ("table",), ("idea",)], "w string")
    got = {r.w: list(r.positions) for r in h.breaks(words, with_positions=True).collect()}
    lg = bf.Liang(lines, ["ta-ble"])
    for w in ["hyphenation", "nation", "table", "idea"]:
        assert got[w] == lg.breaks(w), w
    assert got["hyphenation"] == [2, 6]
    assert got["nation"] == [2]
    assert got["table"] == [2]


def test_vocabulary_spelling(spark, small, liang):
    voc = texts.hyphenate_vocabulary(spark, small).collect()
    assert voc
    for r in voc:
        b = liang.breaks(r.word)
        assert r.pieces == len(b) + 1
        cuts = [0, *b, len(r.word)]
        assert r.hyphenated == "-".join(r.word[i:j] for i, j in zip(cuts, cuts[1:]))


def test_long_words(spark, small, liang):
    # Made up for the test: text without spaces, as in books whose script has none.
    vocabulary = [r[0] for r in _rows(os.path.join(small, "book_texts.parquet"), "select value from '{t}' limit 3")]
    run = "".join("".join(vocabulary).lower().split())
    tokens = [run[: 512 + n] for n in range(-3, 4)] + [run[:64], run[:65], run[:3000]]
    words = spark.createDataFrame([(t,) for t in tokens], "w string")
    got = {r.w: (r.breaks, list(r.positions)) for r in texts.hyphenator(spark, small).breaks(words, with_positions=True).collect()}
    assert got == {t: (len(liang.breaks(t)), liang.breaks(t)) for t in tokens}


def test_a_text_of_one_very_long_word(spark, small):
    text = "hyphenation" * 90_000
    books = spark.createDataFrame([("a.txt", text), ("b.txt", "hyphenation" * 9)], "path string, value string")
    got = {r.path: r.t.breaks for r in books.select("path", texts.hyphenator(spark, small).tally(F.col("value")).alias("t")).collect()}
    # Every repetition adds the same breaks, but for those at both ends.
    once = spark.createDataFrame([("c.txt", "hyphenation" * 10)], "path string, value string")
    more = once.select(texts.hyphenator(spark, small).tally(F.col("value")).alias("t")).first().t.breaks - got["b.txt"]
    assert more > 0
    assert got["a.txt"] == got["b.txt"] + more * (90_000 - 9)


def test_words_with_many_syllables(spark, small, liang):
    books = dict(_rows(os.path.join(small, "book_texts.parquet"), "select path, value from '{t}'"))
    read = spark.read.parquet(os.path.join(small, "book_texts.parquet"))
    counted = read.select("path", texts.hyphenator(spark, small).tally(F.col("value")).alias("t"))
    want = {path: sum(liang.syllables(word) >= 3 for word in bf.words(value)) for path, value in books.items()}
    assert {r.path: r.t.complex for r in counted.collect()} == want


def test_texts_in_parts_and_odd_rules(spark, monkeypatch):
    # Made up: edge marks beside full stops, exceptions inside longer words, a doubled break, one that is too short.
    patterns = [".a1b", "b1c.", "a2b", "1c", "b1.", ".1a", "x1y3z", "a1.", "1zz"]
    exceptions = ["ab-cab", "a-b-c-a-b-c", "abc--abcd", "x-yz", "-zzzzz"]
    text = " abcabc  ab.abc. abcab abcabcab abcabcd zzzzz xyzxyz .abcab abcabc. a xyz \n éabcabc abcab"
    for params in (hy.DEFAULT_PARAMS, hy.HyphenationParams(3, 1, 1)):
        liang = bf.Liang(patterns, exceptions, params.min_len, params.left_min, params.right_min)
        want = sum(len(liang.breaks(word)) for word in bf.words(text))
        table = lambda rows, name: spark.createDataFrame([(row,) for row in rows], f"{name} string")
        rules = hy.Hyphenator.from_raw(table(patterns, "pattern"), table(exceptions, "entry"), params)
        books = spark.createDataFrame([(text,), (None,), ("",)], "value string")
        for chunk in (1 << 20, 7):
            monkeypatch.setattr(hy, "CHUNK", chunk)
            assert sorted(row.t.breaks for row in books.select(rules.tally(F.col("value")).alias("t")).collect()) == [0, 0, want]
        words = table(set(bf.words(text)), "w")
        assert {row.w: row.positions for row in rules.breaks(words, with_positions=True).collect()} == {w: liang.breaks(w) for w in set(bf.words(text))}


def test_chosen_files_are_scored_alike_with_and_without_broadcast(spark, small):
    from legible.plans.books import score_chosen_files

    books = spark.read.parquet(os.path.join(small, "book_texts.parquet"))
    choice = books.orderBy("path").limit(7).select(F.col("path").alias("location"))
    scored = [
        sorted(map(tuple, score_chosen_files(books, choice, texts.hyphenator(spark, small), most).collect())) for most in (0, 100)
    ]
    assert len(scored[0]) == 7
    assert scored[0] == scored[1]
