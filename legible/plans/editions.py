"""Jobs that relate catalogued books to each other: editions, works, similar wording and languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators import catalog as cat
from legible.operators import copies, language, similar, volumes
from legible.operators.boilerplate import strip_boilerplate
from legible.operators.lineage import materialize
from legible.operators.scoring import SCORE_COLUMNS
from legible.operators.sizing import broadcast_if_small
from legible.plans import workspace
from legible.plans.books import reading_difficulty, score_chosen_files, scored_texts
from legible.plans.catalog import raw_catalog
from legible.plans.texts import hyphenator
from legible.sources import tables


def edition_components(spark: SparkSession, root: str) -> DataFrame:
    """Book ids grouped into editions of one work (shared text, or same title and author)."""
    raw = raw_catalog(spark, root)
    dups = cat.author_title_duplicates(raw)
    return copies.edition_components(raw, tables.book_texts(spark, root), dups)


def infer_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every catalogued book file whose metadata has none.

    A naive Bayes model is trained on the catalogued files with a language.
    Returns ``id, _url, predicted_language, confidence``.
    """
    raw = raw_catalog(spark, root)
    texts = tables.book_texts(spark, root)
    books = texts.join(broadcast_if_small(raw.select(F.col("_url").alias("path"), "id", "language")), "path")
    rows = books.select(F.struct("id", "path").alias("key"), "value", "language").withColumnRenamed("key", "id")
    pred = language.fit_and_predict(rows)
    return pred.select(
        F.col("id.id").alias("id"), F.col("id.path").alias("_url"), "predicted_language", "confidence"
    )


def volume_works(spark: SparkSession, root: str) -> DataFrame:
    """Works whose volumes have book ids of their own, each scored as one book."""
    books = tables.volume_texts(spark, root)
    chosen = materialize(volumes.titled_volumes(books))
    scores = score_chosen_files(books.select("path", "value"), chosen.select(F.col("path").alias("location")), hyphenator(spark, root))
    return volumes.score_titled_works(chosen, scores)


def score_works(spark: SparkSession, root: str) -> DataFrame:
    """The English archive scored by work, written as Parquet (replacing the last table).

    Copies and editions count once, volumes are joined, and licence text is left out.
    """
    raw, texts = raw_catalog(spark, root), tables.book_texts(spark, root)
    components = copies.edition_components(raw, texts, cat.author_title_duplicates(raw))
    chosen = materialize(copies.edition_to_score(raw, components, texts))
    bodies = strip_boilerplate(texts).select("path", F.col("body").alias("value"))
    scores = score_chosen_files(bodies, chosen, hyphenator(spark, root)).withColumnRenamed("path", "location")
    columns = ["location", "title", "author", "files", *SCORE_COLUMNS]
    joined = volume_works(spark, root).filter(F.col("language") == "en")
    joined = joined.withColumnsRenamed({"first_path": "location", "volumes": "files"})
    works = chosen.join(scores, "location").select(*columns).unionByName(joined.select(*columns))
    return workspace.overwrite_parquet(works, workspace.output_dir(spark, "scored_works"))


def easier_similar_books(spark: SparkSession, root: str) -> DataFrame:
    """For every scored English book up to three easier ones with the most similar wording, to offer as an alternative."""
    texts = materialize(scored_texts(spark, root, strip=True))
    return similar.easier_similar_books(texts, reading_difficulty(spark, root))
