"""Scoring the catalogued books, and reports over the scores.

The scoring job takes the raw catalog, keeps the books of the chosen
languages (English by default), picks one text file per book, scores those
files and writes two Parquet tables: the ``catalog`` dimension and the
``reading_difficulty`` facts. The reports below read the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators import catalog as cat
from legible.operators import rdf, reading, reports, scoring, volumes
from legible.operators.boilerplate import strip_boilerplate
from legible.operators.stats import approx_percentiles
from legible.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from legible.plans import workspace
from legible.functions.paths import resolve_location
from legible.plans.texts import hyphenator
from legible.sources import files, tables
from legible.sources.catalog_file import read_catalog_tsv
from legible.sources.results import check_results, register_results
from legible.operators.lineage import materialize

ENGLISH = ("en",)
MULTILINGUAL = ("en", "fr", "de")


def score_chosen_files(
    texts: DataFrame,
    choice: DataFrame,
    hyph,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Scores of the files named in ``choice.location``; no other text is scored.

    The list of files goes to where the texts are read if it has at most
    ``max_broadcast_rows`` rows. A longer list and the texts meet by path.
    """
    paths = choice.select(F.col("location").alias("path")).distinct()
    chosen = texts.join(broadcast_if_small(paths, max_broadcast_rows), "path", "left_semi")
    return scoring.score_texts(scoring.spread(chosen, texts), hyph)


class BookScores:
    """The scoring plan of one run: dimension, file choice and per-book scores."""

    def __init__(
        self,
        raw: DataFrame,
        texts: DataFrame,
        hyph,
        languages: Sequence[str] = ENGLISH,
        by_language: bool = False,
        strip: bool = False,
    ):
        self.dimension = cat.dimension(raw, languages)
        # One row per book, read by the size check, the scoring and the reports.
        self.choice = materialize(cat.pick_scored_file(self.dimension, texts, by_language=by_language))
        scored_texts = texts
        if strip:
            scored_texts = strip_boilerplate(texts).select("path", F.col("body").alias("value"))
        self.file_scores = score_chosen_files(scored_texts, self.choice, hyph)
        # One small row per book: materialised once so every report over it
        # reuses the scoring instead of recomputing it.
        self.scores = materialize(cat.scored_books(self.choice, self.file_scores, by_language=by_language))


def _plan(spark: SparkSession, root: str, **kw) -> BookScores:
    return BookScores(
        tables.catalog_rows(spark, root), tables.book_texts(spark, root), hyphenator(spark, root), **kw
    )


def catalog_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The English catalog dimension, written as Parquet (replacing the last one)."""
    dim = cat.dimension(tables.catalog_rows(spark, root))
    return workspace.overwrite_parquet(dim, workspace.output_dir(spark, "catalog"))


def pick_scored_file(spark: SparkSession, root: str) -> DataFrame:
    """One text file per English catalog book."""
    dim = cat.dimension(tables.catalog_rows(spark, root))
    return cat.pick_scored_file(dim, tables.book_texts(spark, root))


def run_reading_difficulty(
    spark: SparkSession,
    raw: DataFrame,
    texts: DataFrame,
    hyph,
    out_dir: str,
    languages: Sequence[str] = ENGLISH,
    catalog_partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``catalog`` and ``reading_difficulty`` under ``out_dir``; return the facts.

    Both writes overwrite, so rerunning after a stop leaves the same tables.
    ``register_results(spark, out_dir)`` then exposes both to Spark SQL.
    """
    plan = BookScores(raw, texts, hyph, languages)
    workspace.overwrite_parquet(plan.dimension, f"{out_dir}/catalog", catalog_partition_by)
    return workspace.overwrite_parquet(plan.scores, f"{out_dir}/reading_difficulty")


def reading_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """The scoring job over the published raw catalog."""
    return run_reading_difficulty(
        spark,
        tables.catalog_rows(spark, root),
        tables.book_texts(spark, root),
        hyphenator(spark, root),
        workspace.output_dir(spark, "scoring"),
    )


def dev_raw_catalog(raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` raw catalog rows by numeric id (non-digit ids last), path and title."""
    raw = cat.none_as_null(raw, cat.RAW_COLUMNS)
    numeric = F.when(F.col("id").rlike(r"^[0-9]+\z"), (F.col("id")).try_cast("decimal(38,0)"))
    return raw.orderBy(
        numeric.asc_nulls_last(), F.col("_url").asc_nulls_first(), F.col("title").asc_nulls_first()
    ).limit(n)


def dev_reading_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Development run: the scoring job over the first 20 raw catalog rows."""
    raw = dev_raw_catalog(tables.catalog_rows(spark, root))
    return run_reading_difficulty(
        spark, raw, tables.book_texts(spark, root), hyphenator(spark, root),
        workspace.output_dir(spark, "scoring_dev"),
    )


def books_by_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Title, author, location and scores of every scored English book, for finding books by difficulty."""
    p = _plan(spark, root)
    return reports.books_by_difficulty(p.scores, p.choice, p.dimension)


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Books, sentences, words and syllables of one scoring run, with the corpus ratios."""
    return reports.corpus_totals(_plan(spark, root).scores)


def author_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Book count and mean, minimum and maximum difficulty per author (NULL author is its own group)."""
    return reports.author_difficulty(books_by_difficulty(spark, root))


def hardest_books_per_author(spark: SparkSession, root: str) -> DataFrame:
    """The three highest grade levels of every author, ties broken by numeric id."""
    return reports.hardest_per_author(books_by_difficulty(spark, root))


def grade_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of scored English books by whole grade level, with each band's share."""
    return reports.grade_bands(_plan(spark, root).scores)


def books_for_reading_level(spark: SparkSession, root: str, lo: float = 5.0, hi: float = 8.0) -> DataFrame:
    """Books with lo <= grade level < hi, numbered from the easiest (highest reading ease)."""
    return reports.for_reading_level(books_by_difficulty(spark, root), lo, hi)


def difficulty_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank percentiles (10/25/50/75/90) of grade level and reading ease."""
    return reports.difficulty_percentiles(_plan(spark, root).scores)


def approx_difficulty_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """One-pass percentiles of grade level and reading ease, rank error at most n/1000."""
    s = _plan(spark, root).scores
    g = approx_percentiles(s, "grade_level", reports.PERCENTILES)
    e = approx_percentiles(s, "reading_ease", reports.PERCENTILES)
    return g.join(e, "p").select("p", "grade_level", "reading_ease")


def subject_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Mean difficulty per metadata subject; a book counts once for each distinct subject."""
    records = rdf.parse_records(tables.rdf_files(spark, root))
    return reports.subject_difficulty(_plan(spark, root).scores, records)


def decade_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Mean difficulty of scored English books per decade of first issue."""
    records = rdf.parse_records(tables.rdf_files(spark, root))
    return reports.decade_difficulty(_plan(spark, root).scores, records)


def long_sentence_books(spark: SparkSession, root: str, limit: float = 60.0) -> DataFrame:
    """Books averaging more than ``limit`` words per sentence -- a sign of missed boundaries."""
    return reports.long_sentence_books(_plan(spark, root).scores, limit)


def multilingual_scores(spark: SparkSession, root: str, languages: Sequence[str] = MULTILINGUAL) -> DataFrame:
    """The scoring job for several languages (default en, fr, de), one row per book and language."""
    return _plan(spark, root, languages=languages, by_language=True).scores


def language_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Book count, means and nearest-rank median grade level per scored language."""
    return reports.language_difficulty(multilingual_scores(spark, root))


def score_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """English books scored on their body text, licence header and footer removed."""
    return _plan(spark, root, strip=True).scores


def scored_texts(spark: SparkSession, root: str, strip: bool = False) -> DataFrame:
    """``id`` and ``value`` of the text that each English catalog book is scored from, whole or without licence text."""
    texts = tables.book_texts(spark, root)
    choice = materialize(cat.pick_scored_file(cat.dimension(tables.catalog_rows(spark, root)), texts))
    located = broadcast_if_small(choice.select(F.col("book_id").alias("id"), F.col("location").alias("path")))
    chosen = scoring.spread(texts.join(located, "path"), texts)
    if strip:
        chosen = strip_boilerplate(chosen, keep=["id"]).withColumnRenamed("body", "value")
    return chosen.select("id", "value")


def graded_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every scored English book in passages of 25 sentences, each with its own scores."""
    return reading.graded_passages(scored_texts(spark, root, strip=True), hyphenator(spark, root))


def readability_panel(spark: SparkSession, root: str) -> DataFrame:
    """Four other readability indices of every scored English book, to check the two published scores against."""
    return reading.readability_panel(scored_texts(spark, root), hyphenator(spark, root))


def false_sentence_ends(spark: SparkSession, root: str) -> DataFrame:
    """Words after which the boundary rule wrongly ends sentences of scored English books."""
    return reading.false_sentence_ends(scored_texts(spark, root))


def graded_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """How hard the English books are that use each word."""
    return reading.graded_vocabulary(scored_texts(spark, root, strip=True), score_without_boilerplate(spark, root))


def volume_groups(spark: SparkSession, root: str) -> DataFrame:
    """Multi-volume works scored as one book from their files' summed counts."""
    texts = tables.book_texts(spark, root)
    members = volumes.volume_members(tables.archive_files(spark, root))
    file_scores = score_chosen_files(
        texts, members.select(F.col("path").alias("location")), hyphenator(spark, root)
    )
    return volumes.score_volume_groups(members, file_scores)


def score_file_tree(
    spark: SparkSession,
    catalog_file: str,
    input_root: str,
    hyph,
    out_dir: str,
    languages: Sequence[str] = ENGLISH,
) -> DataFrame:
    """The scoring job over raw files; returns the facts with the ``location`` of each scored file.

    ``catalog_file`` is a raw catalog as ``build_catalog`` writes it, or with ``None`` for missing
    values. Its locations (``./data/books/...``) are looked up under ``input_root``. Only the file
    chosen for each book of the ``languages`` is opened. A missing file is no error: the book is
    scored from its next location, or left out. Both tables under ``out_dir`` are replaced.
    """
    dimension = workspace.overwrite_parquet(cat.dimension(read_catalog_tsv(spark, catalog_file), languages), f"{out_dir}/catalog")
    _, base = files.filesystem(input_root)
    named = dimension.select(F.col("location").alias("path")).distinct()
    present = materialize(files.find_files(named.withColumn("file", resolve_location("path", f"{base}/data")), input_root))
    choice = materialize(cat.pick_scored_file(dimension, present))
    chosen = present.join(choice.select(F.col("location").alias("path")).distinct(), "path", "left_semi")
    scores = scoring.score_texts(files.read_files(chosen, input_root), hyph)
    facts = workspace.overwrite_parquet(cat.scored_books(choice, scores), f"{out_dir}/reading_difficulty")
    return facts.join(choice.select(F.col("book_id").alias("id"), "location"), "id").select(
        "id", "location", *scoring.SCORE_COLUMNS
    )


def publish_results(spark: SparkSession, root: str) -> DataFrame:
    """Score the catalogued books, publish both tables for SQL users, and check what was published."""
    out = workspace.output_dir(spark, "published")
    run_reading_difficulty(
        spark, tables.catalog_rows(spark, root), tables.book_texts(spark, root), hyphenator(spark, root), out
    )
    published = register_results(spark, out)
    return check_results(published["catalog"], published["reading_difficulty"])
