"""RDF parsing, the catalog build and the catalog file, against plain-Python readings."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from legible.operators import catalog as cat
from legible.plans import catalog as plans
from legible.sources.catalog_file import read_catalog_tsv, write_catalog_tsv

NS = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "dcterms": "http://purl.org/dc/terms/",
    "shelf": "http://shelf.example.org/terms/",
}
RDF_ABOUT = "{%s}about" % NS["rdf"]
RDF_RESOURCE = "{%s}resource" % NS["rdf"]


def parse_by_hand(path: str, xml: str):
    m = re.search(r"pg([0-9]+)\.rdf$", path)
    rid = int(m.group(1)) if m else None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return (rid, False, None, None, None, None, None, None)
    book = None
    for b in root.findall("shelf:ebook", NS):
        if b.get(RDF_ABOUT) == f"ebooks/{rid}":
            book = b
            break
    if book is None:
        return (rid, False, None, None, None, None, None, None)
    titles = [t.text for t in book.findall("dcterms:title", NS)]
    langs = [v.text for v in book.findall("dcterms:language/rdf:Description/rdf:value", NS)]
    creators = book.findall("dcterms:creator", NS)
    author = wiki = None
    if creators:
        agent = creators[-1].find("shelf:agent", NS)
        if agent is not None:
            n = agent.find("shelf:name", NS)
            w = agent.find("shelf:webpage", NS)
            author = n.text if n is not None else None
            wiki = w.get(RDF_RESOURCE) if w is not None else None
    urls = [f.get(RDF_ABOUT) for f in book.findall("dcterms:hasFormat/shelf:file", NS)]
    web = next((u for u in urls if u and "http://shelf.example.org/files" in u and ".txt" in u), None)
    return (rid, True, titles[0] if titles else None, langs[-1] if langs else None, author, wiki, len(creators), web)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_records_match_hand_parsing(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    rows = duckdb.connect().execute(f"select path, xml from '{folder}/rdf_files.parquet'").fetchall()
    expected = {p: parse_by_hand(p, x) for p, x in rows}
    got = {
        r.path: (r.id, r.well_formed, r.title, r.language, r.author, r.author_wiki, r.creators, r.weblink)
        for r in plans.parse_rdf_records(spark, folder).collect()
    }
    assert got.keys() == expected.keys()
    bad = [p for p in expected if expected[p] != got[p]]
    assert not bad, [(p, expected[p], got[p]) for p in bad[:3]]


def test_rejects_and_kept_partition_candidates(spark, medium):
    checked = plans.checked_candidates(spark, medium)
    cands = plans.text_file_candidates(spark, medium).filter("is_candidate").count()
    kept = cat.kept(checked).count()
    rejected = cat.rejected(checked)
    assert kept + rejected.count() == cands
    reasons = {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= set(cat.REJECT_REASONS)
    assert cat.kept(checked).filter(F.col("title").isNull()).count() == 0


def test_catalog_file_round_trip(spark, scratch):
    # Made-up catalog rows with tabs, quotes, newlines, padding and empty values.
    rows = [
        ("A\ttab", "Quote \"me\"", None, "en", "", "1", "./data/books/1/1.txt"),
        ("Line\nbreak", " padded ", "w", "fr", "x", "2", "./data/books/2/2.txt"),
        ('He said ""hi""', "é ü ß", "w", None, None, "3", "./data/books/3/3.txt"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cat.RAW_COLUMNS))
    dest = os.path.join(scratch, "out", "catalog.csv")
    write_catalog_tsv(df, dest)
    write_catalog_tsv(df, dest)
    assert os.path.isfile(dest)
    assert [n for n in os.listdir(os.path.dirname(dest))] == ["catalog.csv"]
    with open(dest, encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == "\t".join(cat.RAW_COLUMNS)
    back = sorted(tuple(r) for r in read_catalog_tsv(spark, dest).collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert back == want


def test_first_rows_ordering(spark, medium):
    raw = plans.raw_catalog(spark, medium)
    all_rows = sorted((r.id, r._url) for r in raw.select("id", "_url").collect())
    got = [(r.id, r._url) for r in cat.first_rows(raw, 20).orderBy("id", "_url").collect()]
    assert got == all_rows[:20]


def test_diff_statuses(spark):
    cols = ", ".join(f"`{c}` string" for c in cat.RAW_COLUMNS)
    prev = spark.createDataFrame(
        [
            ("T", "A", "None", "en", "None", "1", "./a"),
            ("T", "A", "w", "en", "None", "2", "./b"),
            ("T", "A", "w", "en", "None", "3", "./gone"),
        ],
        cols,
    )
    cur = spark.createDataFrame(
        [("T", "A", None, "en", None, 1, "./a"), ("T2", "A", "w", "en", None, 2, "./b"), ("N", None, None, None, None, 4, "./new")],
        "title string, author string, author_wiki string, language string, weblink string, id bigint, _url string",
    )
    got = {r._url: (r.status, list(r.changed_fields)) for r in cat.diff(prev, cur).collect()}
    assert got == {
        "./a": ("unchanged", []),
        "./b": ("changed", ["title"]),
        "./gone": ("removed", []),
        "./new": ("added", []),
    }


def test_results_are_queryable_with_sql(spark, small, scratch):
    from legible.plans.books import run_reading_difficulty
    from legible.plans.texts import hyphenator
    from legible.sources import tables
    from legible.sources.results import register_results

    out = os.path.join(scratch, "published")
    facts = run_reading_difficulty(
        spark, tables.catalog_rows(spark, small), tables.book_texts(spark, small), hyphenator(spark, small), out,
        catalog_partition_by=["language"],
    )
    register_results(spark, out)
    joined = spark.sql(
        "SELECT r.id, c.book_title FROM reading_difficulty r JOIN catalog c ON r.id = c.book_id"
    )
    assert joined.select("id").distinct().count() == facts.count()
    assert os.path.isdir(os.path.join(out, "catalog", "language=en"))


