"""Queries without a fixed answer, checked by held-out accuracy, brute force or invariants."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from legible.operators import catalog as cat
from legible.operators import copies, language
from legible.operators.boilerplate import END_MARKER, START_MARKER, strip_boilerplate
from legible.plans import books, catalog, editions
from legible.sources import tables


def test_language_model_held_out_accuracy(spark, medium):
    raw = catalog.raw_catalog(spark, medium).filter(F.col("language").isNotNull())
    texts = tables.book_texts(spark, medium)
    rows = raw.select(F.col("_url").alias("path"), F.col("_url").alias("id"), "language").join(texts, "path")
    held = F.xxhash64("id") % 5 == 0
    truth = {r.id: r.language for r in rows.filter(held).select("id", "language").collect()}
    masked = rows.withColumn("language", F.when(held, F.lit(None)).otherwise(F.col("language")))
    pred = {r.id: r.predicted_language for r in language.fit_and_predict(masked.select("id", "value", "language")).collect()}
    assert pred.keys() == truth.keys()
    correct = sum(pred[k] == truth[k] for k in truth)
    assert correct >= 0.9 * len(truth)


def test_edition_components_match_union_find(spark, medium):
    raw = catalog.raw_catalog(spark, medium)
    got = {r.id: (r.component, r.size) for r in editions.edition_components(spark, medium).collect()}
    ids = {r.id for r in raw.select("id").distinct().collect()}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    con = duckdb.connect()
    values = dict(con.execute(f"select path, value from '{medium}/book_texts.parquet'").fetchall())
    by_value: dict[str, set] = {}
    for r in raw.select("id", "_url").collect():
        if r._url in values:
            by_value.setdefault(values[r._url], set()).add(r.id)
    for group in by_value.values():
        g = sorted(group)
        for other in g[1:]:
            union(g[0], other)
    for r in cat.author_title_duplicates(raw).collect():
        for other in r.ids[1:]:
            union(r.ids[0], other)
    comps: dict[int, list] = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(members), len(members)) for members in comps.values() for i in members}
    assert got == want


def test_boilerplate_body_is_inside_the_text(spark, small):
    texts = tables.book_texts(spark, small)
    values = {r.path: r.value for r in texts.collect()}
    for r in strip_boilerplate(texts).collect():
        v = values[r.path]
        assert r.body in v
        assert START_MARKER not in r.body and END_MARKER not in r.body
        assert r.removed_chars == len(v) - len(r.body)
        if r.has_header and r.body:
            assert v.index(START_MARKER) < v.index(r.body)


def test_boilerplate_made_up_text(spark):
    # A made-up text with a licence header and footer around two body lines.
    text = "Header line\r\n*** START OF THE BOOK ***\r\n\r\nBody one.\r\nBody two.\r\n\r\n*** END OF THE BOOK ***\r\nFooter\r\n"
    df = spark.createDataFrame([("p", text), ("q", "No markers here.")], "path string, value string")
    got = {r.path: r for r in strip_boilerplate(df).collect()}
    assert got["p"].body == "Body one.\r\nBody two."
    assert got["p"].has_header and got["p"].has_footer
    assert got["q"].body == "No markers here." and not got["q"].has_header


def test_volume_groups_add_up_their_files(spark, medium):
    from legible.operators import volumes
    from legible.plans.texts import score_texts

    groups = books.volume_groups(spark, medium).collect()
    members = volumes.volume_members(tables.archive_files(spark, medium))
    per_file = score_texts(spark, medium).join(members, "path")
    sums = {
        r.work_id: (r.s, r.w, r.y)
        for r in per_file.groupBy("work_id").agg(
            F.sum("sentence_count").alias("s"), F.sum("word_count").alias("w"), F.sum("syllables_count").alias("y")
        ).collect()
    }
    assert groups
    for g in groups:
        assert (g.sentence_count, g.word_count, g.syllables_count) == sums[g.work_id]
        assert g.volumes >= 1


def test_identical_groups_are_stars(spark, small):
    texts = tables.book_texts(spark, small)
    rows = copies.identical_texts(texts).collect()
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r.group_path, []).append(r)
    for gp, members in by_group.items():
        assert min(m.path for m in members) == gp
        assert all(m.group_size == len(members) for m in members)


def test_decade_difficulty_by_hand(spark, small):
    import xml.etree.ElementTree as ET

    scores = {r.id: (r.grade_level, r.reading_ease) for r in books.reading_difficulty(spark, small).collect()}
    con = duckdb.connect()
    decades: dict[int, list] = {}
    for path, xml in con.execute(f"select path, xml from '{small}/rdf_files.parquet'").fetchall():
        rid = path.rsplit("pg", 1)[1].split(".rdf")[0]
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        ns = {"shelf": "http://shelf.example.org/terms/", "dcterms": "http://purl.org/dc/terms/"}
        about = "{http://www.w3.org/1999/02/22-rdf-syntax-ns#}about"
        book = next((b for b in root.findall("shelf:ebook", ns) if b.get(about) == f"ebooks/{int(rid)}"), None)
        issued = book.find("dcterms:issued", ns) if book is not None else None
        key = str(int(rid))
        if issued is None or key not in scores:
            continue
        decades.setdefault(int(issued.text[:4]) // 10 * 10, []).append(scores[key])
    got = {r.decade: (r.books, r.mean_grade_level) for r in books.decade_difficulty(spark, small).collect()}
    want = {d: (len(v), sum(g for g, _ in v) / len(v)) for d, v in decades.items()}
    assert got.keys() == want.keys()
    for d in want:
        assert got[d][0] == want[d][0]
        assert abs(got[d][1] - want[d][1]) < 1e-9
