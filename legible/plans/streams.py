"""Streams run to completion over the tables that have landed, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legible.plans import workspace
from legible.plans.texts import hyphenator
from legible.sources import tables
from legible.streaming import jobs


def _dirs(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    base = workspace.output_dir(spark, "streams", f"{name}-{workspace.input_key(root)}")
    return f"{base}/out", f"{base}/_checkpoint"


def score_text_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score text files as they land; returns every row written so far."""
    out, ck = _dirs(spark, "scores", root)
    jobs.run_until_done(jobs.score_text_stream(spark, root, hyphenator(spark, root), out, ck))
    return jobs.read_appended(spark, out)


def catalog_record_stream(spark: SparkSession, root: str) -> DataFrame:
    """Parse RDF records as they land (malformed ones also to a reject table)."""
    out, ck = _dirs(spark, "records", root)
    rejects = out.rsplit("/", 1)[0] + "/rejects"
    jobs.run_until_done(jobs.catalog_record_stream(spark, root, out, rejects, ck))
    return jobs.read_appended(spark, out)


def mirror_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Classify upstream listing entries against the local tree as they arrive."""
    out, ck = _dirs(spark, "mirror_changes", root)
    jobs.run_until_done(jobs.mirror_change_stream(spark, root, tables.archive_files(spark, root), out, ck))
    return jobs.read_appended(spark, out)


def weekly_fetch_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-week landing counts kept current as listing rows arrive, late files included."""
    out, ck = _dirs(spark, "weekly_fetch", root)
    jobs.run_until_done(jobs.weekly_fetch_stream(spark, root, out, ck))
    return spark.read.parquet(out)
