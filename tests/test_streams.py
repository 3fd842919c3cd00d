"""Streams resume from their checkpoints with nothing lost or repeated."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from legible.operators import manifests
from legible.plans.texts import hyphenator, score_texts
from legible.sources import tables
from legible.streaming import jobs


def _land(spark, rows, folder, name, part):
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"_{name}_{part}"))
    # Move the single data file up as <name>-<part>.parquet, as a new file landing.
    src_dir = os.path.join(folder, f"_{name}_{part}")
    data = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    for i, f in enumerate(data):
        os.replace(os.path.join(src_dir, f), os.path.join(folder, f"{name}-{part}-{i}.parquet"))


def test_score_stream_restarts_cleanly(spark, small, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    texts = tables.book_texts(spark, small)
    first = texts.filter(F.xxhash64("path") % 2 == 0)
    second = texts.filter(F.xxhash64("path") % 2 != 0)
    hyph = hyphenator(spark, small)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(spark, first.coalesce(1), src, "book_texts", "a")
    jobs.run_until_done(jobs.score_text_stream(spark, src, hyph, out, ck))
    after_first = jobs.read_appended(spark, out).count()
    assert after_first == first.count()
    _land(spark, second.coalesce(1), src, "book_texts", "b")
    jobs.run_until_done(jobs.score_text_stream(spark, src, hyph, out, ck))
    jobs.run_until_done(jobs.score_text_stream(spark, src, hyph, out, ck))
    got = jobs.read_appended(spark, out)
    assert got.count() == got.select("path").distinct().count()
    want = score_texts(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_weekly_counts_stream_matches_batch(spark, small, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    listing = tables.archive_files(spark, small)
    _land(spark, listing.filter(F.xxhash64("path") % 3 == 0).coalesce(1), src, "archive_files", "a")
    _land(spark, listing.filter(F.xxhash64("path") % 3 != 0).coalesce(1), src, "archive_files", "b")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_until_done(jobs.weekly_fetch_stream(spark, src, out, ck))
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, manifests.fetched_per_week(listing).collect()))
    assert got == want


def test_incremental_scores_end_equal_to_full_scoring(spark, small):
    from legible.plans.weekly import incremental_scores

    got = sorted(map(tuple, incremental_scores(spark, small).collect()))
    want = sorted(map(tuple, score_texts(spark, small).collect()))
    assert got == want
    # Running every weekly run again changes nothing.
    assert sorted(map(tuple, incremental_scores(spark, small).collect())) == want


def test_incremental_scores_score_each_landing_once(spark, small, monkeypatch):
    from legible.plans import weekly

    want = weekly.incremental_scores(spark, small).count()

    def fail(*_):
        raise AssertionError("nothing has landed since the last run")

    monkeypatch.setattr(weekly, "score_chosen_files", fail)
    assert weekly.incremental_scores(spark, small).count() == want
