"""What a text says about itself in its licence header, against the catalog.

Headers carry lines such as ``Title: ...``. Only these short statements leave
the scan of the texts, so the join with the catalog never moves a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.operators.boilerplate import header
from legible.operators.catalog import normalised

# Catalog fields and the words that state them at the start of a header line.
LABELS = {"title": "Title:", "author": "Author:", "language": "Language:"}


def _stated(text: Column, label: str) -> Column:
    """What follows ``label`` on the first line that begins with it; NULL if that is only white space."""
    line = F.regexp_extract(text, rf"(?:^|\n){label}([^\r\n]*)", 1)
    return F.nullif(F.regexp_replace(line, r"^\s+|\s+$", ""), F.lit(""))


def stated_fields(texts: DataFrame) -> DataFrame:
    """``path, field, text_value`` for each catalog field that a text states in its header."""
    headers = texts.select("path", header("value").alias("header")).filter(F.col("header").isNotNull())
    each = [F.struct(F.lit(field).alias("field"), _stated(F.col("header"), label).alias("text_value")) for field, label in LABELS.items()]
    return headers.select("path", F.inline(F.array(*each))).filter(F.col("text_value").isNotNull())


def header_differences(raw: DataFrame, texts: DataFrame) -> DataFrame:
    """One row for each catalogued file and field where the text states another value than the catalog, or the only one.

    Letter case and white space don't count as differences.
    """
    each = [F.struct(F.lit(field).alias("field"), F.col(field).alias("catalog_value")) for field in LABELS]
    catalogued = raw.select("_url", "id", F.inline(F.array(*each)))
    stated = stated_fields(texts).withColumnRenamed("path", "_url")
    return (
        catalogued.join(stated, ["_url", "field"])
        .filter(~normalised(F.col("catalog_value")).eqNullSafe(normalised(F.col("text_value"))))
        .select("_url", "id", "field", "catalog_value", "text_value")
    )
