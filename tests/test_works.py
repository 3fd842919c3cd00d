"""Works, similar wording and header statements against plain loops over the same tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from legible.operators import boilerplate, headers, similar, volumes
from legible.plans import books, catalog, editions
from legible.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def words(text: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if t]


def cosines(texts: dict[str, str]) -> tuple[list[str], np.ndarray]:
    """The similarity of every pair of books, all words compared."""
    ids = sorted(texts)
    counts = [Counter(words(texts[i])) for i in ids]
    having = Counter(word for c in counts for word in c)
    column = {word: i for i, word in enumerate(having)}
    weights = np.zeros((len(ids), len(column)))
    for row, c in enumerate(counts):
        for word, n in c.items():
            weights[row, column[word]] = n * math.log(len(ids) / having[word])
    length = np.linalg.norm(weights, axis=1)
    weights /= np.where(length > 0, length, 1)[:, None]
    return ids, weights @ weights.T


def test_alternatives_are_easier_and_nearly_the_most_similar(spark, folder):
    texts = {row.id: row.value for row in books.scored_texts(spark, folder, strip=True).collect()}
    grade = {row.id: row.grade_level for row in books.reading_difficulty(spark, folder).collect()}
    ids, similarity = cosines(texts)
    found = defaultdict(dict)
    for row in editions.easier_similar_books(spark, folder).collect():
        found[row.id][row.rank] = row
    places = good = 0
    for i, book in enumerate(ids):
        rows = [found[book][rank] for rank in sorted(found[book])]
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 3
        assert len({row.similar_id for row in rows}) == len(rows)
        assert [(-row.similarity, row.similar_id) for row in rows] == sorted((-row.similarity, row.similar_id) for row in rows)
        for row in rows:
            assert row.similarity == pytest.approx(similarity[i, ids.index(row.similar_id)], rel=1e-9)
            assert grade[row.similar_id] <= grade[book] - 2.0
        best = sorted((similarity[i, j] for j, other in enumerate(ids) if grade[other] <= grade[book] - 2.0), reverse=True)[:3]
        for rank, true in enumerate((s for s in best if s > 1e-12), 1):
            places += 1
            good += rank in found[book] and found[book][rank].similarity >= 0.8 * true
    assert places > 100
    assert good >= 0.9 * places


def test_alternatives_of_few_books(spark):
    texts = {"a": "red fox red den", "b": "red fox", "c": "red fox", "d": "", "e": "blue", "f": "Blue sea"}
    grades = {"a": 9.0, "b": 7.0, "c": 6.5, "d": 1.0, "e": 7.5, "f": None}
    rows = similar.easier_similar_books(
        spark.createDataFrame(list(texts.items()), "id string, value string"),
        spark.createDataFrame(list(grades.items()), "id string, grade_level double"),
    ).collect()
    assert {(row.id, row.rank, row.similar_id) for row in rows} == {("a", 1, "b"), ("a", 2, "c")}
    ids, similarity = cosines(texts)
    assert all(row.similarity == pytest.approx(similarity[0, ids.index(row.similar_id)]) for row in rows)
    none = similar.easier_similar_books(
        spark.createDataFrame([], "id string, value string"), spark.createDataFrame([], "id string, grade_level double")
    )
    assert none.count() == 0


def test_every_easier_book_is_compared(spark, monkeypatch):
    # Invented books that share many ordinary words and no telling ones; every tenth is a copy of the one before.
    rng = np.random.default_rng(5)
    texts = {f"{i:03}": " ".join(f"w{w}" for w in rng.zipf(1.3, 400) % 500) for i in range(400)}
    texts |= {f"{i:03}": texts[f"{i - 1:03}"] for i in range(9, 400, 10)}
    grades = dict(zip(texts, rng.uniform(0, 12, 400).tolist()))
    monkeypatch.setattr(similar, "BLOCK_CHARS", sum(map(len, texts.values())) // 3, raising=False)
    found = defaultdict(list)
    for row in similar.easier_similar_books(
        spark.createDataFrame([*texts.items(), (None, "w1 w2")], "id string, value string"),
        spark.createDataFrame(list(grades.items()), "id string, grade_level double"),
    ).orderBy("id", "rank").collect():
        found[row.id].append(row.similar_id)
    ids, similarity = cosines(texts)
    for i, book in enumerate(ids):
        easier = [(-round(similarity[i, j], 9), other) for j, other in enumerate(ids) if grades[other] <= grades[book] - 2.0]
        assert found[book] == [other for _, other in sorted(easier)[:3]]


def test_ranges_cover_each_share_once(spark):
    for share in range(similar.GRADE_BINS):
        row = spark.range(similar.GRADE_BINS).select(
            "id", similar._ranges_holding(F.col("id").cast("int")).alias("holding"), similar._ranges_up_to(F.lit(share)).alias("asked")
        )
        assert all(len(set(r.holding) & set(r.asked)) == (r.id <= share) for r in row.collect())


def test_each_work_is_scored_once(spark, folder):
    raw = catalog.raw_catalog(spark, folder).collect()
    component = {row.id: row.component for row in editions.edition_components(spark, folder).collect()}
    bodies = {row.path: row.body for row in boilerplate.strip_boilerplate(tables.book_texts(spark, folder)).collect()}
    groups = defaultdict(list)
    for row in raw:
        groups[component[row.id]].append(row)
    expected = {}
    for rows in groups.values():
        english = [row for row in rows if row.language == "en" and row._url in bodies]
        if english:
            row = min(english, key=lambda row: ("/old/" in row._url, row.id, row._url))
            expected[row._url] = (row.title, row.author, len(rows), bf.sentence_count(bodies[row._url]), len(bodies[row._url].split(" ")))
    written = editions.score_works(spark, folder).collect()
    works = {row.location: (row.title, row.author, row.files, row.sentence_count, row.word_count) for row in written}
    assert len(works) == len(written)
    assert {location: works.pop(location) for location in expected} == expected

    parts = defaultdict(dict)
    for row in sorted(tables.volume_texts(spark, folder).collect(), key=lambda row: ("/old/" in row.path, row.path)):
        title = " ".join((row.title or row.path).lower().split())
        number = re.search(r"[, ]* vol(?:ume|\.)? (\d+)$", title)
        work = title[: number.start()] if number else title, row.author, row.language
        parts[work].setdefault(int(number[1]) if number else None, row)
    joined = {}
    for (_, _, language), files in parts.items():
        chosen = [files[n] for n in sorted(n for n in files if n is not None)] or [files[None]]
        if language == "en":
            joined[chosen[0].path] = len(chosen), sum(bf.sentence_count(f.value) for f in chosen), sum(len(f.value.split(" ")) for f in chosen)
    assert {location: work[2:] for location, work in works.items()} == joined


def test_volumes_of_odd_titles(spark):
    # Invented titles and texts.
    rows = [
        ("./1/1.txt", "The Sea, Volume 1", "A. B.", "en", "One two. Three"),
        ("./1/old/1.txt", "The Sea, Volume 1", "A. B.", "en", "One"),
        ("./2/2.txt", "THE  SEA\nVOL. 2", "a. b.", "en", "Four"),
        ("./3/3.txt", "The Sea", "A. B.", "en", "Everything"),
        ("./4/4.txt", "The Sea, Volume 1", None, "en", "Other"),
        ("./5/5.txt", None, None, None, ""),
        ("./6/6.txt", None, None, None, "Six"),
        ("./7/7.txt", "Revolver 7", None, "en", "Seven"),
        ("./8/8.txt", "Long, Volume " + "9" * 50, None, "en", "Eight"),
    ]
    texts = spark.createDataFrame(rows, tables.SCHEMAS["volume_texts"])
    scores = texts.selectExpr("path", "1L sentence_count", "2L word_count", "3L syllables_count")
    works = volumes.score_titled_works(volumes.titled_volumes(texts), scores).collect()
    assert {(row.first_path, row.title, row.volumes, row.word_count) for row in works} == {
        ("./1/1.txt", "The Sea", 2, 4),
        ("./4/4.txt", "The Sea", 1, 2),
        ("./5/5.txt", None, 1, 2),
        ("./6/6.txt", None, 1, 2),
        ("./7/7.txt", "Revolver 7", 1, 2),
        ("./8/8.txt", "Long", 1, 2),
    }


def test_headers_against_the_catalog(spark, folder):
    texts = {row.path: row.value for row in tables.book_texts(spark, folder).collect()}
    expected = set()
    for row in catalog.raw_catalog(spark, folder).collect():
        start = texts.get(row._url, "").find("*** START OF")
        for field in ("title", "author", "language") if start >= 0 else ():
            lines = [line for line in texts[row._url][:start].split("\n") if line.startswith(field.capitalize() + ":")]
            stated = lines[0].split(":", 1)[1].strip() if lines else ""
            known = row[field]
            if stated and (known is None or known.lower().split() != stated.lower().split()):
                expected.add((row._url, row.id, field, known, stated))
    found = [tuple(row) for row in catalog.catalog_text_check(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert expected


def test_odd_headers(spark):
    # Invented headers.
    texts = {
        "a": "Title: One\r\n Author: indented\nLanguage: \t\nLanguage: fr\n*** START OF IT\nAuthor: in the body",
        "b": "Title: no start line",
        "c": "\nTitle:  THE\tsea \nTitle: Second\nAuthor: X\n*** START OF IT",
        "d": "",
        "e": None,
    }
    stated = headers.stated_fields(spark.createDataFrame(list(texts.items()), "path string, value string"))
    assert {tuple(row) for row in stated.collect()} == {("a", "title", "One"), ("c", "title", "THE\tsea"), ("c", "author", "X")}
    raw = spark.createDataFrame(
        [("c", 3, "the\nSea", None, "en"), ("a", 1, "Two", "Y", None)], "_url string, id long, title string, author string, language string"
    )
    found = headers.header_differences(raw, spark.createDataFrame(list(texts.items()), "path string, value string"))
    assert {tuple(row) for row in found.collect()} == {("c", 3, "author", None, "X"), ("a", 1, "title", "Two", "One")}
