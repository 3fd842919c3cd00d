"""The weekly chain and the incremental per-file score table.

``weekly_refresh`` runs the whole week in order -- mirror plan, catalogue
build, upload plan, scoring -- and every step replaces its own outputs, so a
rerun, or a restart after a stop at any step, leaves the same tables.

``incremental_scores`` keeps a per-file score table current, and
``syllable_dictionary`` a table of word breaks. Both remember when each text
landed that they have read, so a run reads only texts that landed since, also
within the same week, and one that was stopped goes on with what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators import catalog as cat
from legible.functions.text import words as split_words
from legible.operators import manifests
from legible.operators.hyphenation import spelled
from legible.operators.lineage import materialize
from legible.operators.sizing import broadcast_if_small
from legible.plans import workspace
from legible.plans.books import run_reading_difficulty, score_chosen_files
from legible.plans.catalog import run_build_catalog
from legible.plans.texts import hyphenator
from legible.sources import tables
from legible.sources.keyed import KeyedTable


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The weekly chain: mirror plan, catalog build, upload plan, then scoring of this week's catalog."""
    out = workspace.output_dir(spark, "weekly")
    listing = tables.archive_files(spark, root)
    plan = manifests.sync_plan(tables.mirror_listing(spark, root), listing)
    workspace.overwrite_parquet(plan, f"{out}/mirror_sync_plan")
    kept = run_build_catalog(spark, listing, tables.rdf_files(spark, root), f"{out}/catalog_build")
    uploads = manifests.upload_plan(kept, tables.published_objects(spark, root), listing)
    workspace.overwrite_parquet(uploads, f"{out}/upload_plan")
    return run_reading_difficulty(
        spark,
        cat.id_as_text(kept),
        tables.book_texts(spark, root),
        hyphenator(spark, root),
        f"{out}/scoring",
    )


SCORES = (
    "path string, sentence_count int, word_count int, syllables_count bigint, "
    "grade_level double, reading_ease double, landed bigint"
)


def landings(spark: SparkSession, root: str) -> DataFrame:
    """Every text's ``path``, the week it landed in and the microsecond (``landed``); null and -1 if not tracked."""
    fetched = tables.archive_files(spark, root).groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
    return tables.book_texts(spark, root).select("path").distinct().join(fetched, "path", "left").select(
        "path",
        manifests.week_start(F.col("fetched_at")).alias("week"),
        F.coalesce(F.unix_micros("fetched_at"), F.lit(-1)).alias("landed"),
    )


def incremental_scores(spark: SparkSession, root: str) -> DataFrame:
    """Merge scores of texts that landed since the last run into the stored table, and take out those of texts that are gone."""
    texts = tables.book_texts(spark, root)
    table = KeyedTable(spark, workspace.output_dir(spark, "file_scores", workspace.input_key(root)), SCORES, "path")
    current = materialize(landings(spark, root).drop("week"))
    due = materialize(current.join(table.read(), ["path", "landed"], "left_anti"))
    fresh = spark.createDataFrame([], SCORES)
    if not due.isEmpty():
        scored = score_chosen_files(texts, due.select(F.col("path").alias("location")), hyphenator(spark, root))
        fresh = scored.join(due, "path")
    return table.update(fresh, table.read().join(current, "path", "left_anti")).drop("landed")


def syllable_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The stored dictionary of word breaks, after the words of newly landed texts were added.

    Only words that it lacks are hyphenated. ``first_week`` is the earliest week in which a text with the word
    landed, null for texts from before the tracking. Other patterns or exceptions start another dictionary.
    """
    rules = hyphenator(spark, root)
    folder = workspace.output_dir(spark, "syllable_dictionary", workspace.input_key(root), rules.fingerprint())
    words_schema, read_schema = "word string, hyphenated string, pieces int, first_week timestamp", "path string, landed bigint"
    for name, schema in (("words", words_schema), ("texts", read_schema)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")
    words = lambda: spark.read.schema(words_schema).parquet(f"{folder}/words")
    read = spark.read.schema(read_schema).parquet(f"{folder}/texts")
    due = materialize(landings(spark, root).join(read, ["path", "landed"], "left_anti"))
    if due.isEmpty():
        return words()
    texts = tables.book_texts(spark, root).join(broadcast_if_small(due.select("path", "week")), "path")
    first = F.min(F.struct(F.col("week").isNotNull(), F.col("week"))).alias("first")
    found = texts.select("week", F.explode(F.array_distinct(split_words(F.lower("value")))).alias("word"))
    unseen = found.filter("word != ''").groupBy("word").agg(first).join(words(), "word", "left_anti")
    spelled(unseen, rules).select("word", "hyphenated", "pieces", F.col("first.week").alias("first_week")).write.mode(
        "append"
    ).parquet(f"{folder}/words")
    # Only now do the texts count as read: a run that stops before this line adds no word twice when it is repeated.
    due.select("path", "landed").write.mode("append").parquet(f"{folder}/texts")
    return words()
