"""Word frequencies and vocabulary sizes.

Tokens are the pieces between single spaces, lower-cased, the empty token
left out; punctuation stays attached (``end.`` and ``end`` differ).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legible.functions.text import word_count, words


def _lower_tokens(value: str = "value"):
    return F.filter(F.transform(words(F.col(value)), lambda t: F.lower(t)), lambda t: F.length(t) > 0)


def top_words(texts: DataFrame, k: int = 100, value: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens; ties by token in code-point order.

    Counting uses map-side partial aggregation, so even a token holding a
    large share of the corpus is pre-summed per task before the shuffle.
    """
    counts = (
        texts.select(F.explode(_lower_tokens(value)).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    top = counts.orderBy(F.desc("occurrences"), F.asc("token")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("token"))).cast("int").alias("rank"),
        "token",
        "occurrences",
    )


def approx_top_words(
    texts: DataFrame, support: float = 0.001, tracked: int = 100_000, value: str = "value"
) -> DataFrame:
    """Tokens whose share of all tokens is about ``support`` or more, in one pass over the texts.

    Uses Spark's frequent-items sketch. Its counts are off by less than
    ``4 / tracked`` of all tokens, so tokens down to three quarters of
    ``support`` may appear, and none at or above it is missing.
    """
    tokens = texts.select(F.explode(_lower_tokens(value)).alias("token"))
    found = tokens.agg(
        F.expr(f"approx_top_k(token, {int(2 / support)}, {tracked})").alias("top"), F.count("token").alias("n")
    )
    each = found.select(F.explode("top").alias("t"), "n").select("t.item", "t.count", "n")
    return each.filter(F.col("count") >= 0.75 * support * F.col("n")).select(
        F.col("item").alias("token"),
        F.col("count").cast("long").alias("occurrences"),
        (F.col("count") / F.col("n")).alias("share"),
    )


def vocabulary_per_text(texts: DataFrame, key: str = "path", value: str = "value") -> DataFrame:
    """Distinct lower-cased tokens of each text, counted inside its own row.

    A text's vocabulary never leaves the row that holds the text, so this
    needs no shuffle and the count is exact.
    """
    return texts.select(
        key,
        word_count(value).alias("tokens"),
        F.size(F.array_distinct(_lower_tokens(value))).cast("long").alias("distinct_tokens"),
    ).select(
        key,
        "tokens",
        "distinct_tokens",
        (F.col("distinct_tokens").cast("double") / F.col("tokens").cast("double")).alias("type_token_ratio"),
    )

