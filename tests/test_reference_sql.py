"""Spark jobs against the DuckDB statements in ``legible.plans.reference_sql``."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from legible.plans import books, catalog, manifests, reference_sql, streams, texts, weekly

TABLES = [
    "archive_files",
    "mirror_listing",
    "book_texts",
    "rdf_files",
    "catalog_rows",
    "published_objects",
    "hyphen_patterns",
    "hyphen_exceptions",
]

JOBS = {
    "score_texts": texts.score_texts,
    "sentence_counts": texts.sentence_counts,
    "word_counts": texts.word_counts,
    "hyphen_pattern_table": texts.hyphen_pattern_table,
    "hyphen_exception_table": texts.hyphen_exception_table,
    "syllables_per_book": texts.syllables_per_book,
    "catalog_dimension": books.catalog_dimension,
    "pick_scored_file": books.pick_scored_file,
    "reading_difficulty": books.reading_difficulty,
    "corpus_totals": books.corpus_totals,
    "grade_band_counts": books.grade_band_counts,
    "difficulty_percentiles": books.difficulty_percentiles,
    "long_sentence_books": books.long_sentence_books,
    "text_file_candidates": catalog.text_file_candidates,
    "file_type_summary": manifests.file_type_summary,
    "fetched_per_week": manifests.fetched_per_week,
    "orphan_catalog_files": catalog.orphan_catalog_files,
    "stale_published_objects": manifests.stale_published_objects,
    "republish_candidates": manifests.republish_candidates,
    "publish_upload_plan": manifests.publish_upload_plan,
    "mirror_sync_plan": manifests.mirror_sync_plan,
    "duplicate_book_files": catalog.duplicate_book_files,
    "identical_texts": texts.identical_texts,
    "books_by_difficulty": books.books_by_difficulty,
    "author_difficulty": books.author_difficulty,
    "hardest_books_per_author": books.hardest_books_per_author,
    "books_for_reading_level": books.books_for_reading_level,
    "textbook_scores": texts.textbook_scores,
    "word_tokens": texts.word_tokens,
    "word_syllables": texts.word_syllables,
    "validate_texts": texts.validate_texts,
    "validate_raw_catalog": catalog.validate_raw_catalog,
    "encoding_variant_mismatch": texts.encoding_variant_mismatch,
    "top_words": texts.top_words,
    "multilingual_scores": books.multilingual_scores,
    "language_difficulty": books.language_difficulty,
    "dev_reading_difficulty": books.dev_reading_difficulty,
    "hyphenate_vocabulary": texts.hyphenate_vocabulary,
    "approx_vocabulary_per_text": texts.approx_vocabulary_per_text,
    "score_text_stream": streams.score_text_stream,
    "incremental_scores": weekly.incremental_scores,
    "mirror_change_stream": streams.mirror_change_stream,
    "weekly_fetch_stream": streams.weekly_fetch_stream,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, sf):
    folder = os.path.join(data_dir, sf)
    if not os.path.isdir(folder):
        pytest.skip(f"{sf} not present")
    sql = reference_sql.ORACLES[name]
    got = JOBS[name](spark, folder).collect()
    want = duck(folder, sql)
    assert len(got) == len(want)
    assert _sorted(got) == _sorted(want)
