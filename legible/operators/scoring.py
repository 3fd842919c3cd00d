"""Per-text counts and readability scores.

``score_texts`` reads each text once and scores it where it was read: one row
goes in for each text and one comes out, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legible.functions import scores, text
from legible.operators.hyphenation import Hyphenator

SCORE_COLUMNS = [
    "sentence_count",
    "word_count",
    "syllables_count",
    "grade_level",
    "reading_ease",
]


def spread(texts: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Deal out texts whose ``table`` (default: they themselves) has fewer parts than there are cores.

    A large corpus is read in many parts and is left alone; a small one would
    otherwise be scored on a handful of cores.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    if (texts if table is None else table).rdd.getNumPartitions() >= cores:
        return texts
    return texts.repartition(cores * 2)


def sentence_counts(texts: DataFrame, key: str = "path", value: str = "value") -> DataFrame:
    return texts.select(key, text.sentence_count(value).alias("sentence_count"))


def word_counts(texts: DataFrame, key: str = "path", value: str = "value") -> DataFrame:
    return texts.select(key, text.word_count(value).alias("word_count"))


def split_sentences(texts: DataFrame, key: str = "path", value: str = "value") -> DataFrame:
    """One row per sentence piece, numbered from 1 in text order."""
    return texts.select(key, F.posexplode(text.sentences(value)).alias("i", "sentence")).select(
        key, (F.col("i") + 1).cast("int").alias("sentence_no"), "sentence"
    )


def word_tokens(texts: DataFrame, key: str = "path", value: str = "value") -> DataFrame:
    """One row per word occurrence, numbered from 1 in text order."""
    return texts.select(key, F.posexplode(text.words(value)).alias("i", "token")).select(
        key, (F.col("i") + 1).cast("int").alias("position"), "token"
    )


def count_texts(texts: DataFrame, hyphenator: Hyphenator, keep: Sequence[str] = ("path",), value: str = "value") -> DataFrame:
    """The columns ``keep`` and the sentences, words, syllables and complex words (three syllables or more) of each text."""
    counted = texts.select(
        *keep,
        text.sentence_count(value).alias("sentence_count"),
        text.word_count(value).alias("word_count"),
        hyphenator.tally(F.col(value)).alias("tally"),
    )
    syllables = F.col("word_count").cast("long") + F.col("tally.breaks")
    return counted.select(
        *keep, "sentence_count", "word_count", syllables.alias("syllables_count"), F.col("tally.complex").alias("complex_words")
    )


def score_texts(
    texts: DataFrame,
    hyphenator: Hyphenator,
    keep: Sequence[str] = ("path",),
    value: str = "value",
    asl_weight: float = scores.DEFAULT_ASL_WEIGHT,
) -> DataFrame:
    """Sentence, word and syllable counts with grade level and reading ease."""
    counts = ("word_count", "sentence_count", "syllables_count")
    return count_texts(texts, hyphenator, keep, value).select(
        *keep,
        "sentence_count",
        "word_count",
        "syllables_count",
        scores.grade_level(*counts).alias("grade_level"),
        scores.reading_ease(*counts, asl_weight).alias("reading_ease"),
    )
