"""Jobs over every text file: counts, tokens, hyphenation and scores.

Each function takes a ``SparkSession`` and the folder holding the input
tables, and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.functions.scores import TEXTBOOK_ASL_WEIGHT
from legible.operators import hyphenation as hy
from legible.operators import scoring
from legible.sources import tables


def hyphenator(spark: SparkSession, root: str, params: hy.HyphenationParams = hy.DEFAULT_PARAMS):
    """Hyphenator over the pattern and exception tables found under ``root``."""
    return hy.Hyphenator.from_raw(
        tables.hyphen_patterns(spark, root), tables.hyphen_exceptions(spark, root), params
    )


def sentence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of every text file by the boundary rule of ``legible.functions.text``."""
    return scoring.sentence_counts(tables.book_texts(spark, root))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every text split into its sentence pieces, in order."""
    return scoring.split_sentences(tables.book_texts(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words of every text file: single spaces + 1."""
    return scoring.word_counts(tables.book_texts(spark, root))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence with its position."""
    return scoring.word_tokens(tables.book_texts(spark, root))


def hyphen_pattern_table(spark: SparkSession, root: str) -> DataFrame:
    """TeX pattern lines parsed into (letters, pos, level)."""
    return hy.pattern_table(tables.hyphen_patterns(spark, root))


def hyphen_exception_table(spark: SparkSession, root: str) -> DataFrame:
    """Exception entries parsed into (word, hyphenated, syllables)."""
    return hy.exception_table(tables.hyphen_exceptions(spark, root))


def word_syllables(spark: SparkSession, root: str) -> DataFrame:
    """Syllables of every distinct token of the corpus."""
    return hy.word_syllables(tables.book_texts(spark, root), hyphenator(spark, root))


def hyphenate_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Hyphenated spelling of every distinct lower-cased word of the corpus."""
    return hy.hyphenate_vocabulary(tables.book_texts(spark, root), hyphenator(spark, root))


def syllables_per_book(spark: SparkSession, root: str) -> DataFrame:
    """Syllables of every text file over all its word occurrences."""
    return scoring.count_texts(scoring.spread(tables.book_texts(spark, root)), hyphenator(spark, root)).select(
        "path", "syllables_count"
    )


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Readability of every text file, with the job's reading-ease weight of 1.0."""
    return scoring.score_texts(scoring.spread(tables.book_texts(spark, root)), hyphenator(spark, root))


def textbook_scores(spark: SparkSession, root: str) -> DataFrame:
    """Readability of every text file with Flesch's published weight of 1.015."""
    scored = scoring.score_texts(
        scoring.spread(tables.book_texts(spark, root)), hyphenator(spark, root), asl_weight=TEXTBOOK_ASL_WEIGHT
    )
    return scored.select("path", "grade_level", "reading_ease")


def validate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per-file text checks; files with an issue also go to a quarantine table."""
    from legible.operators.copies import validate_texts as checks
    from legible.plans import workspace

    out = workspace.output_dir(spark, "text_checks")
    stored = workspace.overwrite_parquet(checks(tables.book_texts(spark, root)), f"{out}/all")
    workspace.overwrite_parquet(stored.filter(F.col("issue").isNotNull()), f"{out}/quarantine")
    return stored


def identical_texts(spark: SparkSession, root: str) -> DataFrame:
    """Files whose contents are exactly equal, grouped under their smallest path."""
    from legible.operators.copies import identical_texts as groups

    return groups(tables.book_texts(spark, root))


def encoding_variant_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Main texts whose -8 encoding variant differs, with replacement characters and length change."""
    from legible.operators.copies import encoding_variant_mismatch as mismatch

    return mismatch(tables.book_texts(spark, root))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of near-copy texts (5-token shingle Jaccard >= 0.8), found with MinHash bands."""
    from legible.operators.copies import near_duplicate_texts as near

    return near(tables.book_texts(spark, root))


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every text's body with the licence header and footer removed."""
    from legible.operators.boilerplate import strip_boilerplate as strip

    return strip(tables.book_texts(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent lower-cased tokens."""
    from legible.operators.vocabulary import top_words as top

    return top(tables.book_texts(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter tokens (share >= 0.001) in one pass, counts within 0.0001 of all tokens."""
    from legible.operators.vocabulary import approx_top_words as heavy

    return heavy(tables.book_texts(spark, root))


def approx_vocabulary_per_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased tokens per text and the type-token ratio."""
    from legible.operators.vocabulary import vocabulary_per_text

    return vocabulary_per_text(tables.book_texts(spark, root))
