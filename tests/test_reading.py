"""Passages, indices and word lists of scored books against plain loops over the same texts."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from legible.operators import reading
from legible.plans import books

SPACES = " \t\n\x0b\f\r"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def whole(spark, folder):
    return {row.id: row.value for row in books.scored_texts(spark, folder).collect()}


@pytest.fixture(scope="module")
def bodies(spark, folder):
    return {row.id: row.value for row in books.scored_texts(spark, folder, strip=True).collect()}


def test_passages_restore_each_book(spark, folder, bodies):
    passages = defaultdict(list)
    for row in sorted(books.graded_passages(spark, folder).collect(), key=lambda row: row.passage_no):
        assert row.passage_no == len(passages[row.id]) + 1
        assert row.sentence_count == bf.sentence_count(row.passage)
        passages[row.id].append(row)
    stripped = {row.id: row for row in books.score_without_boilerplate(spark, folder).collect()}
    assert set(passages) == set(bodies) == set(stripped)
    for i, body in bodies.items():
        at = 0
        for row in passages[i]:
            assert body[at : at + len(row.passage)] == row.passage
            at += len(row.passage) + 1
        assert at == len(body) + 1
        assert all(row.sentence_count == 25 for row in passages[i][:-1])
        assert sum(row.sentence_count for row in passages[i]) == stripped[i].sentence_count


def test_panel_follows_its_formulas(spark, folder, whole):
    scores = {row.id: row for row in books.reading_difficulty(spark, folder).collect()}
    panel = {row.id: row for row in books.readability_panel(spark, folder).collect()}
    assert set(panel) == set(scores)
    for i, row in panel.items():
        c, p = sum(unicodedata.category(x)[0] == "L" or unicodedata.category(x) == "Nd" for x in whole[i]), row.complex_words
        s, w = scores[i].sentence_count, scores[i].word_count
        assert row.characters == c
        assert 0 <= p <= w
        assert row.automated_readability == pytest.approx(4.71 * c / w + 0.5 * w / s - 21.43)
        assert row.coleman_liau == pytest.approx(5.88 * c / w - 29.6 * s / w - 15.8)
        assert row.gunning_fog == pytest.approx(0.4 * (w / s + 100 * p / w))
        assert row.smog == pytest.approx(1.043 * math.sqrt(30 * p / s) + 3.1291)


def false_ends(texts: dict[str, str]) -> dict[str, tuple[int, int, int]]:
    every, wrong, ids = Counter(), Counter(), defaultdict(set)
    for i, text in texts.items():
        for boundary in bf.BOUNDARY.finditer(text):
            word = text[: boundary.start()]
            word = word[max(map(word.rfind, SPACES)) + 1 :]
            rest = text[boundary.end() :].lstrip(SPACES)
            every[word] += 1
            if rest and unicodedata.category(rest[0]) == "Ll":
                wrong[word] += 1
                ids[word].add(i)
    return {word: (every[word], n, len(ids[word])) for word, n in wrong.items()}


def test_false_sentence_ends(spark, folder, whole):
    got = {row.word: tuple(row)[1:] for row in books.false_sentence_ends(spark, folder).collect()}
    assert got == false_ends(whole)


def test_false_ends_in_made_up_text(spark):
    texts = {"1": "See Mrs. smith. No. 5? no. \n", "2": "Mrs.\n\n\tx Mrs. X. é", "3": "", "4": "a. b. c.  . d"}
    df = spark.createDataFrame(list(texts.items()), "id string, value string")
    got = {row.word: tuple(row)[1:] for row in reading.false_sentence_ends(df).collect()}
    assert got == false_ends(texts)
    assert got["Mrs."] == (3, 2, 2)


def plain_words(text: str) -> list[str]:
    inside = [unicodedata.category(x)[0] in "LM" for x in text] + [False]
    words, word = [], ""
    for i, x in enumerate(text):
        joins = x in "'’" and word and inside[i - 1] and inside[i + 1]
        if inside[i] or joins:
            word += "'" if joins else x
        elif word:
            words.append(word.lower())
            word = ""
    return [*words, word.lower()] if word else words


def test_graded_vocabulary(spark, folder, bodies):
    grades = {row.id: row.grade_level for row in books.score_without_boilerplate(spark, folder).collect()}
    every, held = Counter(), defaultdict(list)
    for i, body in bodies.items():
        found = Counter(plain_words(body))
        every.update(found)
        for word in found:
            held[word].append(grades[i])
    want = {word: (every[word], len(g), sorted(g)[math.ceil(len(g) / 2) - 1]) for word, g in held.items()}
    got = {row.word: tuple(row)[1:] for row in books.graded_vocabulary(spark, folder).collect()}
    assert got == want


def test_vocabulary_sends_each_word_of_a_book_once(spark):
    # Made-up books; the grade of the last one is not known.
    texts = spark.createDataFrame([("1", "Red fox, red"), ("2", "red"), ("3", "fox RED den"), ("4", "red sea")], "id string, value string")
    scores = spark.createDataFrame([("1", 5.0), ("2", 2.0), ("3", 9.0), ("4", None)], "id string, grade_level double")
    vocabulary = reading.graded_vocabulary(texts, scores)
    assert {tuple(row) for row in vocabulary.collect()} == {("red", 5, 4, 5.0), ("fox", 2, 2, 5.0), ("den", 1, 1, 9.0)}
    plan = vocabulary._jdf.queryExecution().sparkPlan().toString() + vocabulary._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(word") == 1
