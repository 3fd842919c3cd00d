"""Reports over the scored books: lookups, summaries, rankings and histograms.

All inputs are small per-book rows (ids and scores), produced after the
texts have been reduced, so these plans shuffle little. Per-author and
per-subject groups are aggregated with partial (map-side) aggregation, and
the per-author top three uses a window whose partitions hold one author's
books.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legible.operators.stats import exact_percentiles, global_row_number, top_k_per_group, with_total

PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def books_by_difficulty(scores: DataFrame, choice: DataFrame, dim: DataFrame) -> DataFrame:
    """Title and author of each scored book, from the catalog row of its chosen file."""
    rows = dim.select("book_id", "location", "book_title", "author")
    best = (
        rows.join(choice.select("book_id", "location"), ["book_id", "location"], "left_semi")
        .groupBy("book_id", "location")
        .agg(
            F.min(
                F.struct(
                    F.col("book_title").isNotNull().alias("has"),
                    F.col("book_title"),
                    F.col("author").isNotNull().alias("has_a"),
                    F.col("author"),
                )
            ).alias("m")
        )
    )
    s = scores.select("id", "grade_level", "reading_ease")
    c = choice.select(F.col("book_id").alias("id"), "location")
    joined = s.join(c, "id", "inner").join(
        best.select(F.col("book_id").alias("id"), "location", "m"), ["id", "location"], "left"
    )
    return joined.select(
        "id",
        F.col("m.book_title").alias("book_title"),
        F.col("m.author").alias("author"),
        "location",
        "grade_level",
        "reading_ease",
    )


def corpus_totals(scores: DataFrame) -> DataFrame:
    agg = scores.agg(
        F.count("*").alias("books"),
        F.coalesce(F.sum("sentence_count"), F.lit(0)).cast("long").alias("sentences"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum("syllables_count"), F.lit(0)).cast("long").alias("syllables"),
    )
    return agg.select(
        "books",
        "sentences",
        "words",
        "syllables",
        F.try_divide(F.col("words").cast("double"), F.col("sentences").cast("double")).alias(
            "words_per_sentence"
        ),
        F.try_divide(F.col("syllables").cast("double"), F.col("words").cast("double")).alias(
            "syllables_per_word"
        ),
    )


def author_difficulty(books: DataFrame) -> DataFrame:
    return books.groupBy("author").agg(
        F.count("id").alias("books"),
        F.avg("grade_level").alias("mean_grade_level"),
        F.min("grade_level").alias("min_grade_level"),
        F.max("grade_level").alias("max_grade_level"),
        F.avg("reading_ease").alias("mean_reading_ease"),
    )


def _id_number(col: str = "id"):
    return (F.col(col)).try_cast("decimal(38,0)")


def hardest_per_author(books: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest grade levels of every author, ties by numeric id.

    Authors such as "Various" hold a large share of all books, so the ranking
    is split: salted slices of each author keep their own top ``k`` first.
    """
    order = [F.desc("grade_level"), _id_number().asc(), F.col("id").asc()]
    ranked = top_k_per_group(books, ["author"], order, k)
    return ranked.select("author", F.col("rank").cast("int").alias("rank"), "id", "book_title", "grade_level")


def grade_bands(scores: DataFrame) -> DataFrame:
    counted = scores.groupBy(F.floor("grade_level").cast("int").alias("band")).agg(
        F.count("id").alias("books")
    )
    with_all = with_total(counted, F.sum("books"), "all_books")
    return with_all.select(
        "band", "books", (F.col("books").cast("double") / F.col("all_books").cast("double")).alias("share")
    )


def for_reading_level(books: DataFrame, lo: float = 5.0, hi: float = 8.0) -> DataFrame:
    """Books with ``lo <= grade_level < hi``, easiest (highest reading ease) first.

    Positions are numbered over range partitions, never in a single task.
    """
    sel = books.filter((F.col("grade_level") >= lo) & (F.col("grade_level") < hi))
    order = [F.desc("reading_ease"), _id_number().asc(), F.col("id").asc()]
    numbered = global_row_number(sel, order, "position")
    return numbered.select(
        "position",
        "id",
        "book_title",
        "author",
        "grade_level",
        "reading_ease",
    )


def difficulty_percentiles(scores: DataFrame, ps: Sequence[float] = PERCENTILES) -> DataFrame:
    g = exact_percentiles(scores, "grade_level", ps)
    e = exact_percentiles(scores, "reading_ease", ps)
    return g.join(e, "p", "inner").select("p", "grade_level", "reading_ease")


def subject_difficulty(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Mean difficulty per metadata subject; a book counts once per distinct subject."""
    subj = (
        records.filter(F.col("well_formed"))
        .select(F.col("id").cast("string").alias("id"), F.explode(F.array_distinct("subjects")).alias("subject"))
        .distinct()
    )
    j = scores.select("id", "grade_level", "reading_ease").join(subj, "id", "inner")
    return j.groupBy("subject").agg(
        F.count("*").alias("books"),
        F.avg("grade_level").alias("mean_grade_level"),
        F.avg("reading_ease").alias("mean_reading_ease"),
    )


def long_sentence_books(scores: DataFrame, limit: float = 60.0) -> DataFrame:
    wps = F.col("word_count").cast("double") / F.col("sentence_count").cast("double")
    return scores.select("id", "sentence_count", "word_count", wps.alias("words_per_sentence")).filter(
        F.col("words_per_sentence") > limit
    )


def language_difficulty(scores: DataFrame) -> DataFrame:
    means = scores.groupBy("language").agg(
        F.count("*").alias("books"),
        F.avg("grade_level").alias("mean_grade_level"),
        F.avg("reading_ease").alias("mean_reading_ease"),
    )
    med = exact_percentiles(scores, "grade_level", [0.5], group=["language"]).select(
        F.col("language").alias("_language"), F.col("grade_level").alias("median_grade_level")
    )
    return means.join(med, F.col("language").eqNullSafe(F.col("_language")), "left").select(
        "language", "books", "mean_grade_level", "mean_reading_ease", "median_grade_level"
    )


def decade_difficulty(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Mean difficulty per decade of first issue (from the metadata's issued date)."""
    issued = records.filter(F.col("well_formed") & F.col("issued").isNotNull()).select(
        F.col("id").cast("string").alias("id"),
        (F.floor(F.year("issued") / 10) * 10).cast("int").alias("decade"),
    )
    j = scores.select("id", "grade_level", "reading_ease").join(issued, "id", "inner")
    return j.groupBy("decade").agg(
        F.count("*").alias("books"),
        F.avg("grade_level").alias("mean_grade_level"),
        F.avg("reading_ease").alias("mean_reading_ease"),
    )
