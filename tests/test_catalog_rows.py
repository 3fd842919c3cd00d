"""The rows of every catalog query against one plain catalog, built file by file."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from legible.plans import books, catalog
from legible.sources import tables
from test_catalog import NS, RDF_ABOUT, parse_by_hand


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plain(spark, data_dir, request):
    """Records, kept and rejected candidates as plain rows."""
    folder = os.path.join(data_dir, request.param)
    xml = {row.path: row.xml for row in tables.rdf_files(spark, folder).collect()}
    records = {path: parse_by_hand(path, text) for path, text in xml.items()}
    elements = {}
    for path, record in records.items():
        if record[1]:
            found = ET.fromstring(xml[path]).findall("shelf:ebook", NS)
            elements[path] = next(book for book in found if book.get(RDF_ABOUT) == f"ebooks/{record[0]}")
    kept, rejected, candidates = [], set(), set()
    for (url,) in tables.archive_files(spark, folder).select("path").collect():
        name = url.rsplit("/", 1)[-1]
        stem = name.split(".")[0]
        if ".txt" not in name or "-" in name or not (stem.isascii() and stem.isdigit()):
            continue
        book = int(stem)
        candidates.add(book)
        path = f"./data/catalog/cache/epub/{book}/pg{book}.rdf"
        if path not in records:
            rejected.add((url, book, "missing_metadata"))
        elif path not in elements:
            rejected.add((url, book, "malformed_metadata"))
        elif elements[path].find("dcterms:title", NS) is None:
            rejected.add((url, book, "missing_title"))
        elif any(
            creator.find(f"shelf:agent/{part}", NS) is None
            for creator in elements[path].findall("dcterms:creator", NS)
            for part in ("shelf:name", "shelf:webpage")
        ):
            rejected.add((url, book, "incomplete_creator"))
        else:
            _, _, title, language, author, wiki, _, link = records[path]
            kept.append((title, author, wiki, language, link, book, url))
    return SimpleNamespace(folder=folder, records=records, elements=elements, kept=kept, rejected=rejected, candidates=candidates)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_build_and_rejects(spark, plain):
    assert rows(catalog.build_catalog(spark, plain.folder)) == sorted(plain.kept, key=str)
    assert rows(catalog.catalog_rejects(spark, plain.folder)) == sorted(plain.rejected, key=str)
    assert len({reason for *_, reason in plain.rejected}) > 2


def test_append_keeps_every_row(spark, plain):
    nothing = lambda value: None if value == "None" else value
    before = [(*map(nothing, row), "previous") for row in tables.catalog_rows(spark, plain.folder).collect()]
    now = [(*row[:5], str(row[5]), row[6], "current") for row in plain.kept]
    assert rows(catalog.append_catalog(spark, plain.folder)) == sorted(before + now, key=str)


def test_records_without_files(spark, plain):
    want = [(path, r[0], r[1], r[2], r[3]) for path, r in plain.records.items() if r[0] not in plain.candidates]
    assert rows(catalog.records_without_files(spark, plain.folder)) == sorted(want, key=str)


def test_authors(spark, plain):
    ids, wikis, languages = defaultdict(set), defaultdict(set), defaultdict(set)
    for book, good, _, language, author, wiki, _, _ in plain.records.values():
        if good and author is not None:
            ids[author].add(book)
            wikis[author] |= {wiki} - {None}
            languages[author] |= {language} - {None}
    want = [(a, min(wikis[a], default=None), len(ids[a]), sorted(languages[a])) for a in ids]
    assert rows(catalog.author_dimension(spark, plain.folder)) == sorted(want, key=str)


def test_language_counts(spark, plain):
    files, ids = Counter(row[3] for row in plain.kept), defaultdict(set)
    for row in plain.kept:
        ids[row[3]].add(row[5])
    assert rows(catalog.catalog_language_counts(spark, plain.folder)) == sorted(((k, len(ids[k]), n) for k, n in files.items()), key=str)


def test_field_profile(spark, plain):
    good = len(plain.elements)
    count = lambda path: sum(book.find(path, NS) is None for book in plain.elements.values())
    missing = {name: sum(r[1] and r[at] is None for r in plain.records.values()) for name, at in (("title", 2), ("language", 3), ("author", 4), ("author_wiki", 5), ("weblink", 7))}
    missing |= {"issued": count("dcterms:issued"), "downloads": count("shelf:downloads")}
    want = [(name, good, n, len(plain.records) - good, n / good) for name, n in missing.items()]
    assert rows(catalog.rdf_field_profile(spark, plain.folder)) == sorted(want, key=str)


def test_records_with_several_values(spark, plain):
    found = ("dcterms:title", "dcterms:language/rdf:Description/rdf:value", "dcterms:creator")
    counts = {path: [len(book.findall(name, NS)) for name in found] for path, book in plain.elements.items()}
    want = [(path, plain.records[path][0], *n) for path, n in counts.items() if max(n) > 1]
    assert rows(catalog.rdf_multi_value_report(spark, plain.folder)) == sorted(want, key=str)


def test_subjects(spark, plain):
    scores = {row.id: row for row in books.reading_difficulty(spark, plain.folder).collect()}
    grades, eases = defaultdict(list), defaultdict(list)
    for path, book in plain.elements.items():
        score = scores.get(str(plain.records[path][0]))
        for subject in {value.text for value in book.findall("dcterms:subject/rdf:Description/rdf:value", NS)} if score else ():
            grades[subject].append(score.grade_level)
            eases[subject].append(score.reading_ease)
    got = {row.subject: row for row in books.subject_difficulty(spark, plain.folder).collect()}
    assert set(got) == set(grades)
    for subject, row in got.items():
        assert row.books == len(grades[subject])
        assert row.mean_grade_level == pytest.approx(sum(grades[subject]) / row.books)
        assert row.mean_reading_ease == pytest.approx(sum(eases[subject]) / row.books)
