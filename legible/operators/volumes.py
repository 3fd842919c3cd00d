"""Multi-volume works scored as one book.

Some works are stored as a main file ``<id>.txt`` plus volume files named
``<id>-<part>.txt`` in the same folder (encoding variants ``-8`` and ``-0``
are copies, not volumes). A work's sentence, word and syllable counts are the
sums over its files, and its scores are computed from those totals -- the
same scores the concatenated volumes would get if each volume ended its last
sentence. Summing per-file counts means no work is ever concatenated into
one giant row, however many volumes it has.

Other works have a book id for each volume and a volume number at the end of
each title (``..., Volume 2``). These are joined by title, author and language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legible.functions import paths, scores
from legible.operators.catalog import normalised

VOLUME_NAME = r"^([0-9]+)-([^/]+)\.txt$"
MAIN_NAME = r"^([0-9]+)\.txt$"
ENCODING_SUFFIXES = ["8", "0"]
TITLE_NUMBER = r"(?i)[\s,;:.]*\s(?:volume|vol\.?)\s*([0-9]+)\s*$"
COUNTS = ["sentence_count", "word_count", "syllables_count"]


def volume_members(listing: DataFrame) -> DataFrame:
    """``work_id, path, part``: main files and volume files of works with volumes."""
    named = listing.select("path", paths.file_name("path").alias("name"), F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"))
    vols = named.filter(F.col("name").rlike(VOLUME_NAME)).select(
        "dir",
        "path",
        F.regexp_extract("name", VOLUME_NAME, 1).alias("stem"),
        F.regexp_extract("name", VOLUME_NAME, 2).alias("part"),
    ).filter(~F.col("part").isin(ENCODING_SUFFIXES))
    vols = vols.filter(F.col("dir").endswith(F.concat(F.lit("/"), F.col("stem"))))
    mains = named.filter(F.col("name").rlike(MAIN_NAME)).select(
        "dir", "path", F.regexp_extract("name", MAIN_NAME, 1).alias("stem"), F.lit("").alias("part")
    )
    works = vols.select("dir", "stem").distinct()
    members = vols.unionByName(mains.join(works, ["dir", "stem"], "left_semi"))
    return members.select(F.col("stem").try_cast("bigint").alias("work_id"), "dir", "path", "part")


def score_volume_groups(members: DataFrame, file_scores: DataFrame) -> DataFrame:
    """Totals and scores per work from the per-file scores of its members."""
    j = members.join(file_scores, "path", "inner")
    tot = j.groupBy("work_id", "dir").agg(
        F.count(F.when(F.col("part") != "", 1)).cast("int").alias("volumes"),
        F.max(F.col("part") == "").alias("has_main"),
        F.sum("sentence_count").cast("long").alias("sentence_count"),
        F.sum("word_count").cast("long").alias("word_count"),
        F.sum("syllables_count").cast("long").alias("syllables_count"),
    )
    return tot.select(
        "work_id",
        F.concat(F.col("dir"), F.lit("/")).alias("folder"),
        "volumes",
        "has_main",
        "sentence_count",
        "word_count",
        "syllables_count",
        scores.grade_level("word_count", "sentence_count", "syllables_count").alias("grade_level"),
        scores.reading_ease("word_count", "sentence_count", "syllables_count").alias("reading_ease"),
    )


def titled_volumes(books: DataFrame) -> DataFrame:
    """The file that stands for each volume: ``work, number, path, title, author, language``.

    ``work`` holds the normalised title without its volume number, the
    normalised author and the language; missing ones are alike, but a book
    without a title is a work of its own. Of several files of one volume, those outside ``/old/`` come
    first, then the smallest path. ``number`` is NULL for a title without one.
    """
    stem = F.regexp_replace("title", TITLE_NUMBER, "")
    named = books.select(
        F.struct(
            F.coalesce(normalised(stem), F.col("path")).alias("title"),
            normalised(F.col("author")).alias("author"),
            "language",
        ).alias("work"),
        F.regexp_extract("title", TITLE_NUMBER, 1).try_cast("decimal(38,0)").alias("number"),
        F.struct(F.col("path").contains("/old/").alias("old"), "path", stem.alias("title"), "author").alias("file"),
    )
    first = named.groupBy("work", "number").agg(F.min("file").alias("file"))
    return first.select("work", "number", "file.path", "file.title", "file.author", "work.language")


def score_titled_works(volumes: DataFrame, file_scores: DataFrame) -> DataFrame:
    """Totals and scores per work from the scores of its volumes.

    A work is scored from its numbered volumes if it has any; a book that holds
    the whole work is then another edition of it. ``first_path``, ``title`` and
    ``author`` are those of the lowest volume.
    """
    parts = volumes.join(file_scores, "path").groupBy("work", F.col("number").isNotNull().alias("numbered")).agg(
        F.min(F.struct("number", "path", "title", "author", "language")).alias("first"),
        F.count("*").alias("volumes"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTS],
    )
    works = parts.groupBy("work").agg(F.max_by(F.struct("first", "volumes", *COUNTS), "numbered").alias("w")).select("w.*")
    return works.select(
        F.col("first.path").alias("first_path"),
        "first.title",
        "first.author",
        "first.language",
        "volumes",
        *COUNTS,
        scores.grade_level("word_count", "sentence_count", "syllables_count").alias("grade_level"),
        scores.reading_ease("word_count", "sentence_count", "syllables_count").alias("reading_ease"),
    )
