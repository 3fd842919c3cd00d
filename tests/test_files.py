"""File trees: listings, scoring from raw files, and results that outlast a session."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest

from legible.plans import books
from legible.plans.texts import hyphenator
from legible.sources import files, tables
from legible.sources.catalog_file import write_catalog_tsv

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def write(root: str, path: str, text: str) -> None:
    full = os.path.join(root, path[2:])
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_listing_equals_a_plain_walk(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "FOLDERS_PER_TASK", 2)
    for i in range(30):
        write(scratch, f"./a/{i % 3}/{i}/_x {i}.txt", "é" * i)
    write(scratch, "./.hidden/+%20.bin", "")
    os.makedirs(os.path.join(scratch, "empty", "folder"))
    plain = {
        (f"./{os.path.relpath(os.path.join(folder, name), scratch)}", os.path.getsize(os.path.join(folder, name)))
        for folder, _, names in os.walk(scratch)
        for name in names
    }
    for root in (scratch, f"file://{scratch}"):
        rows = files.list_tree(spark, root).collect()
        assert {(row.path, row.size_bytes) for row in rows} == plain
        assert len(rows) == 31


CATALOG = "title string, author string, author_wiki string, language string, weblink string, id string, _url string"


@pytest.fixture()
def tree(scratch):
    """Made-up books with odd names; the English ones are 1 to 5, and 6 is nowhere."""
    texts = {
        "./data/books/1/1.txt": "One. Two? Three",
        "./data/books/2/old/2 b.txt": "Only the old copy is left. ",
        "./data/books/3/3+c%20d.txt": "Percent and plus",
        "./data/books/4/ébène.txt": "",
        "./data/books/5/5.txt": "The first one. Of two",
        "./data/books/5/old/5.txt": "old",
        "./data/books/7/7.txt": "Un livre français",
        "./data/books/8/8.txt": "not in the catalog",
    }
    for path, text in texts.items():
        write(scratch, path, text)
    paths = [*texts][:7] + ["./data/books/2/2.txt", "./data/books/6/6.txt", None, "elsewhere"]
    ids = ["1", "2", "3", "4", "5", "5", "7", "2", "6", "9", "9"]
    rows = [('A "title"\twith\nbreaks', "None", None, "fr" if i == "7" else "en", None, i, path) for i, path in zip(ids, paths)]
    return scratch, texts, rows


def test_scores_from_files(spark, small, tree, scratch):
    root, texts, rows = tree
    catalog = write_catalog_tsv(spark.createDataFrame(rows, CATALOG), f"{root}/data/catalog/catalog.csv")
    # Only catalogued English files may be opened, so the others can't be read.
    for path in ("./data/books/7/7.txt", "./data/books/8/8.txt", "./data/books/5/old/5.txt"):
        os.replace(os.path.join(root, path[2:]), os.path.join(root, path[2:] + "x"))
        os.symlink("/proc/self/mem", os.path.join(root, path[2:]))
    out = os.path.join(scratch, "out")
    got = {row.id: row for row in books.score_file_tree(spark, catalog, root, hyphenator(spark, small), out).collect()}
    assert {i: row.location for i, row in got.items()} == {
        "1": "./data/books/1/1.txt",
        "2": "./data/books/2/old/2 b.txt",
        "3": "./data/books/3/3+c%20d.txt",
        "4": "./data/books/4/ébène.txt",
        "5": "./data/books/5/5.txt",
    }
    for row in got.values():
        assert row.word_count == texts[row.location].count(" ") + 1
    assert spark.read.parquet(f"{out}/reading_difficulty").count() == 5
    assert spark.read.parquet(f"{out}/catalog").filter("author is null").count() == 10


def test_files_give_the_scores_of_the_tables(spark, small, scratch):
    texts = tables.book_texts(spark, small)
    for row in texts.collect():
        write(scratch, row.path, row.value)
    catalog = write_catalog_tsv(tables.catalog_rows(spark, small), f"{scratch}/data/catalog/catalog.csv")
    scores = books.score_file_tree(spark, catalog, f"file://{scratch}", hyphenator(spark, small), os.path.join(scratch, "out"))
    assert sorted(map(tuple, scores.drop("location").collect())) == sorted(map(tuple, books.reading_difficulty(spark, small).collect()))
    read = files.read_whole_texts(spark, scratch)
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, texts.collect()))


def in_a_new_session(work: str, code: str) -> list[str]:
    """Run code where ``spark`` is a session of its own process that keeps its tables under ``work``."""
    start = f"""
    import sys
    sys.path.insert(0, {REPO!r})
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
        "spark.checkpoint.dir", {work!r}).config("spark.sql.shuffle.partitions", "4").getOrCreate()
    from legible.plans import books, workspace
    from legible.sources.results import register_results
    """
    script = textwrap.dedent(start) + textwrap.dedent(code)
    env = os.environ | {"PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-c", script], env=env, check=True, capture_output=True, text=True).stdout.splitlines()


def test_published_tables_outlast_their_session(spark, small, medium, scratch):
    publish = "print(sorted(map(tuple, books.publish_results(spark, {!r}).collect())))"
    first = in_a_new_session(scratch, publish.format(small))
    read = """
    register_results(spark, workspace.output_dir(spark, "published"))
    print(spark.sql("select count(*) from reading_difficulty r join catalog c on r.id = c.book_id").first()[0])
    """
    (joined,) = in_a_new_session(scratch, read)
    (replaced,) = in_a_new_session(scratch, publish.format(medium))
    published = {name: spark.read.parquet(f"{scratch}/tables/published/{name}").collect() for name in ("catalog", "reading_difficulty")}
    assert int(joined) > 0
    assert first != [replaced]

    ids = [row.book_id for row in published["catalog"] if row.book_id is not None]
    scored = [row.id for row in published["reading_difficulty"]]
    assert eval(replaced) == [
        ("author_missing", len(published["catalog"]), sum(row.author is None for row in published["catalog"])),
        ("book_repeated", len(set(ids)), sum(ids.count(i) > 1 for i in set(ids))),
        ("book_unscored", len(set(ids)), len(set(ids) - set(scored))),
        ("score_invalid", len(scored), 0),
        ("score_orphan", len(set(scored)), 0),
        ("score_repeated", len(set(scored)), 0),
        ("title_missing", len(published["catalog"]), sum(row.book_title is None for row in published["catalog"])),
    ]


def test_checks_find_faults(spark):
    from legible.sources.results import check_results

    # Made-up results with one fault of each kind.
    catalog = spark.createDataFrame([("T", None, "1"), (None, "A", "1"), ("T", "A", "2"), ("T", "A", None)], "book_title string, author string, book_id string")
    nan = float("nan")
    scores = [("1", 1, 1, 1, 1.0, 1.0), ("3", 0, 1, 1, 1.0, 1.0), ("3", 1, 1, 1, nan, 1.0), (None, 1, None, 1, 1.0, 1.0), ("1", 1, 1, 1, 1.0, -float("inf"))]
    schema = "id string, sentence_count int, word_count int, syllables_count long, grade_level double, reading_ease double"
    rows = lambda *tables: {tuple(row) for row in check_results(*tables).collect()}
    assert rows(catalog, spark.createDataFrame(scores, schema)) == {
        ("book_repeated", 2, 1), ("book_unscored", 2, 1), ("title_missing", 4, 1), ("author_missing", 4, 1),
        ("score_repeated", 2, 2), ("score_orphan", 2, 1), ("score_invalid", 5, 4),
    }
    empty = rows(catalog.limit(0), spark.createDataFrame([], schema))
    assert len(empty) == 7 and {row[1:] for row in empty} == {(0, 0)}
