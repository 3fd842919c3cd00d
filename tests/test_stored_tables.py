"""Tables that runs keep up to date in place, and packs of texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from legible.operators import packing
from legible.plans import catalog, manifests, texts, weekly
from legible.plans.workspace import input_key, output_dir
from legible.sources import tables
from legible.sources.keyed import KeyedTable


def test_updates_equal_a_dictionary(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k string, v int", "k", buckets=5)
    draw, want = random.Random(1), {}
    assert table.read().count() == 0
    for _ in range(6):
        changed = {f"k{draw.randint(0, 12)}": draw.randint(0, 9) for _ in range(draw.randint(0, 5))}
        removed = [f"k{draw.randint(0, 12)}" for _ in range(draw.randint(0, 6))]
        want = {k: v for k, v in want.items() if k not in removed} | changed
        gone = spark.createDataFrame([(k,) for k in removed if k not in changed], "k string")
        table.update(spark.createDataFrame(list(changed.items()), "k string, v int"), gone)
        assert sorted(map(tuple, table.read().collect())) == sorted(want.items())
    # The last row of the table goes too.
    table.update(table.read().limit(0), table.read().select("k"))
    assert table.read().count() == 0


def test_an_update_leaves_other_folders_alone(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k string, v int", "k")
    rows = spark.range(500).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1).alias("v"))
    table.become(rows)
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(f"{scratch}/t") for name in names if name.endswith(".parquet")}
    before = files()
    table.become(rows.withColumn("v", F.when(F.col("k") == "k7", 2).otherwise(1)))
    assert len(before - files()) == 1
    assert table.read().filter("v = 2").collect() == [("k7", 2)]
    again = files()
    table.become(table.read())
    assert files() == again


@pytest.fixture()
def landing(spark, small, scratch):
    """A folder of input tables that the test may replace; returns it and a function that does so."""
    for name in ("hyphen_patterns", "hyphen_exceptions", "archive_files", "book_texts"):
        tables.read_table(spark, small, name).write.parquet(f"{scratch}/{name}.parquet")

    def replace(texts: dict[str, str], fetched: dict[str, datetime | None]) -> None:
        rows = [(path, 1, datetime(2026, 1, 1), at) for path, at in fetched.items()]
        files = spark.createDataFrame(rows, tables.SCHEMAS["archive_files"])
        files.write.mode("overwrite").parquet(f"{scratch}/archive_files.parquet")
        spark.createDataFrame(list(texts.items()), tables.SCHEMAS["book_texts"]).write.mode("overwrite").parquet(f"{scratch}/book_texts.parquet")

    return scratch, replace


MONDAY, TUESDAY, LATER = datetime(2026, 10, 5), datetime(2026, 10, 6), datetime(2026, 10, 14)


def test_scores_follow_texts_that_change_within_a_week_and_go(spark, landing):
    root, replace = landing
    replace({"a": "one two.", "b": "one", "c": "two three"}, {"a": MONDAY, "b": None})
    assert weekly.incremental_scores(spark, root).count() == 3
    # Made up: "a" landed again a day later with another text, "b" has gone, "d" is new.
    replace({"a": "one two. Three four five.", "c": "two three", "d": "six"}, {"a": TUESDAY, "d": LATER})
    scores = weekly.incremental_scores(spark, root)
    want = sorted(map(tuple, texts.score_texts(spark, root).collect()))
    assert sorted(map(tuple, scores.collect())) == want
    stored = spark.read.parquet(output_dir(spark, "file_scores", input_key(root)))
    assert sorted(row.path for row in stored.collect()) == ["a", "c", "d"]


def test_dictionary_grows_by_unseen_words(spark, landing, monkeypatch):
    root, replace = landing
    replace({"a": "Reading  nation", "b": "nation station"}, {"a": LATER, "b": MONDAY})
    first = {row.word: row.first_week for row in weekly.syllable_dictionary(spark, root).collect()}
    week, later = datetime(2026, 10, 3), datetime(2026, 10, 10)
    assert first == {"reading": later, "nation": week, "station": week}
    asked = []
    monkeypatch.setattr(weekly, "spelled", lambda words, rules, f=weekly.spelled: asked.append(sorted(r.word for r in words.collect())) or f(words, rules))
    replace({"a": "Reading  nation", "b": "nation station", "c": "nation relation"}, {"a": LATER, "b": MONDAY})
    grown = weekly.syllable_dictionary(spark, root)
    assert {row.word: row.first_week for row in grown.collect()} == first | {"relation": None}
    assert asked == [["relation"]]
    assert weekly.syllable_dictionary(spark, root).count() == 4 and len(asked) == 1
    want = {tuple(row) for row in texts.hyphenate_vocabulary(spark, root).collect()}
    assert {tuple(row)[:3] for row in grown.collect()} == want
    # Other patterns start another dictionary.
    spark.createDataFrame([("1tion",)], "pattern string").write.mode("overwrite").parquet(f"{root}/hyphen_patterns.parquet")
    assert weekly.syllable_dictionary(spark, root).count() == 4
    assert asked[1:] == [["nation", "reading", "relation", "station"]]


def test_dictionary_has_the_whole_vocabulary(spark, small):
    want = sorted(tuple(row) for row in texts.hyphenate_vocabulary(spark, small).collect())
    assert sorted(tuple(row)[:3] for row in weekly.syllable_dictionary(spark, small).collect()) == want


def test_merged_catalog_is_changed_in_place(spark, small):
    merged = sorted(map(str, catalog.catalog_upsert(spark, small).collect()))
    assert merged == sorted(map(str, catalog.catalog_upsert(spark, small).collect()))
    stored = spark.read.parquet(output_dir(spark, "merged_catalog"))
    assert stored.count() == stored.select("_url").distinct().count() == len(merged)


def test_packs_restore_every_text(spark, medium):
    limit = 200_000
    manifest = manifests.pack_texts(spark, medium, limit).collect()
    held = dict(tables.book_texts(spark, medium).collect())
    wanted = {row._url for row in tables.catalog_rows(spark, medium).collect()} & set(held)
    assert sorted(row.path for row in manifest) == sorted(wanted)
    packs = defaultdict(list)
    for row in manifest:
        data = held[row.path].encode()
        assert (row.size_bytes, row.sha256) == (len(data), hashlib.sha256(data).hexdigest())
        packs[row.pack].append(row.size_bytes)
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in packs.values())
    assert len(packs) <= 1 + 3 * sum(map(sum, packs.values())) / limit
    folder = output_dir(spark, "packed_texts") + "/packs"
    read = {(row.path, row.value, row.pack) for row in spark.read.parquet(folder).collect()}
    assert read == {(row.path, held[row.path], row.pack) for row in manifest}
    assert all(len([name for name in os.listdir(f"{folder.removeprefix('file:')}/pack={pack}") if name.startswith("part")]) == 1 for pack in packs)


def test_packs_of_odd_sizes(spark):
    draw = random.Random(5)
    for sizes in ([], [0], [0, 0, 11], [10, 10, 1], [draw.choice([0, 1, 3, 5, 6, 10, 40]) for _ in range(200)]):
        rows = spark.createDataFrame([(f"p{i}", size) for i, size in enumerate(sizes)], "path string, size_bytes long")
        packs = defaultdict(list)
        for row in packing.assign_packs(rows, 10).collect():
            packs[row.pack].append(row.size_bytes)
        assert sorted(sum(packs.values(), [])) == sorted(sizes)
        assert all(sum(pack) <= 10 or len(pack) == 1 for pack in packs.values())
        assert len(packs) <= 1 + 3 * sum(sizes) / 10
