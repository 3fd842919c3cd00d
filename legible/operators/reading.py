"""What teachers take from scored books: passages, word lists, and checks of the scores.

All functions take ``books`` with an ``id`` and a text, ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legible.functions import text
from legible.operators import scoring
from legible.operators.hyphenation import Hyphenator
from legible.operators.sizing import broadcast_if_small

SPACE = text.BOUNDARY_WHITESPACE
# A run of letters and marks, with single apostrophes inside.
LETTERS = r"[\p{L}\p{M}]+(?:['’][\p{L}\p{M}]+)*"


def graded_passages(books: DataFrame, hyphenator: Hyphenator, sentences: int = 25) -> DataFrame:
    """Every book in passages of so many sentences, each with the counts and scores of a text of its own.

    Characters between sentences stay; only the one between two passages is left out. The last
    passage may be shorter, and an empty text is one empty passage.
    """
    pieces = books.select("id", text.sentences_with_boundaries("value").alias("pieces"))
    numbers = F.sequence(F.lit(1), F.ceil(F.size("pieces") / sentences).cast("int"))
    cut = pieces.select("id", "pieces", F.explode(numbers).alias("passage_no"))
    held = F.array_join(F.slice("pieces", (F.col("passage_no") - 1) * sentences + 1, F.lit(sentences)), "")
    passages = cut.select("id", "passage_no", F.when(F.col("passage_no") > 1, F.substring(held, 2, 1 << 30)).otherwise(held).alias("passage"))
    return scoring.score_texts(passages, hyphenator, ["id", "passage_no", "passage"], "passage")


def readability_panel(books: DataFrame, hyphenator: Hyphenator) -> DataFrame:
    """Four other readability indices of every book, in doubles.

    ``characters`` are Unicode letters and decimal digits, ``complex_words`` those of three syllables or more.
    """
    books = books.withColumn("characters", F.regexp_count("value", F.lit(r"[\p{L}\p{Nd}]")).cast("long"))
    counted = scoring.count_texts(books, hyphenator, ["id", "characters"])
    c, p, s, w = (F.col(name).cast("double") for name in ("characters", "complex_words", "sentence_count", "word_count"))
    return counted.select(
        "id",
        "characters",
        "complex_words",
        (4.71 * c / w + 0.5 * w / s - 21.43).alias("automated_readability"),
        (5.88 * c / w - 29.6 * s / w - 15.8).alias("coleman_liau"),
        (0.4 * (w / s + 100 * p / w)).alias("gunning_fog"),
        (1.043 * F.sqrt(30 * p / s) + 3.1291).alias("smog"),
    )


def false_sentence_ends(books: DataFrame) -> DataFrame:
    """Words after which a sentence ends though the text goes on in lower case, such as abbreviations.

    ``boundaries`` counts all sentence ends at the word, ``false_boundaries`` the wrong ones, ``books`` the
    ids that have a wrong one.
    """
    pieces = books.select("id", text.sentences_with_boundaries("value").alias("p"))
    ends = F.arrays_zip(F.slice("p", 1, F.size("p") - 1).alias("ended"), F.slice("p", 2, F.size("p") - 1).alias("next"))
    met = pieces.select("id", F.explode(ends).alias("end")).select(
        "id",
        F.regexp_extract("end.ended", rf"({SPACE.replace('[', '[^')}+)\z", 1).alias("word"),
        F.col("end.next").rlike(rf"^{SPACE}+\p{{Ll}}").alias("false_end"),
    )
    per_book = met.groupBy("word", "id").agg(F.count("*").alias("n"), F.count_if("false_end").alias("wrong"))
    return (
        per_book.groupBy("word")
        .agg(F.sum("n").alias("boundaries"), F.sum("wrong").alias("false_boundaries"), F.count_if(F.col("wrong") > 0).alias("books"))
        .filter("false_boundaries > 0")
    )


def graded_vocabulary(books: DataFrame, scores: DataFrame) -> DataFrame:
    """How often each word stands in the books, in how many, and the median ``grade_level`` (of ``scores``) of these.

    Words are lower-cased runs of letters and marks, single apostrophes inside included.
    """
    # Each book's words are counted where its text is, so that only one row for a word of a book travels.
    graded = books.repartition("id").join(broadcast_if_small(scores.select("id", "grade_level")), "id")
    words = F.regexp_extract_all("value", F.lit(LETTERS), F.lit(0))
    found = graded.select("id", "grade_level", F.explode(words).alias("word"))
    found = found.withColumn("word", F.lower(F.translate("word", "’", "'")))
    per_book = found.groupBy("id", "grade_level", "word").agg(F.count("*").alias("n"))
    word = Window.partitionBy("word")
    ranked = per_book.select(
        "word",
        F.sum("n").over(word).alias("occurrences"),
        F.count("*").over(word).alias("books"),
        F.col("grade_level").alias("median_grade_level"),
        F.row_number().over(word.orderBy(F.asc_nulls_last("grade_level"))).alias("place"),
        F.ceil(F.count("grade_level").over(word) / 2).alias("middle"),
    )
    return ranked.filter(F.col("place") == F.col("middle")).drop("place", "middle")
