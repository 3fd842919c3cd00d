"""Read the published output tables back, expose them to Spark SQL and check them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_TABLES = ("catalog", "reading_difficulty")


def register_results(spark: SparkSession, out_dir: str, tables: tuple[str, ...] = OUTPUT_TABLES) -> dict[str, DataFrame]:
    """Register ``<out_dir>/<name>`` Parquet tables as temporary views named ``<name>``.

    After this, ``spark.sql("SELECT ... FROM reading_difficulty JOIN catalog ...")``
    works on the job's output.
    """
    frames = {}
    for name in tables:
        df = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def check_results(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Seven checks of the published tables: ``check_name, checked, failed``.

    Ids that are null take no part in the checks of keys and links; scores must be finite and counts at least 1.
    """

    def rows(checks: dict[str, tuple[Column, Column]]) -> Column:
        return F.inline(F.array(*(F.struct(F.lit(name), checked, failed) for name, (checked, failed) in checks.items())))

    def repeats(table: DataFrame, key: str) -> DataFrame:
        return table.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count("*").alias(f"{key}_rows"))

    both = repeats(catalog, "book_id").join(repeats(scores.withColumnRenamed("id", "score_id"), "score_id"), "id", "full")
    books, scored = F.col("book_id_rows"), F.col("score_id_rows")
    ids = both.select(books, scored).agg(
        rows(
            {
                "book_repeated": (F.count(books), F.count_if(books > 1)),
                "book_unscored": (F.count(books), F.count_if(books.isNotNull() & scored.isNull())),
                "score_repeated": (F.count(scored), F.count_if(scored > 1)),
                "score_orphan": (F.count(scored), F.count_if(scored.isNotNull() & books.isNull())),
            }
        )
    )
    named = catalog.agg(
        rows(
            {
                "title_missing": (F.count("*"), F.count_if(F.col("book_title").isNull())),
                "author_missing": (F.count("*"), F.count_if(F.col("author").isNull())),
            }
        )
    )
    sound = [F.coalesce(F.col(name) >= 1, F.lit(False)) for name in ("sentence_count", "word_count", "syllables_count")]
    sound += [F.coalesce(F.abs(F.col(name)) < float("inf"), F.lit(False)) for name in ("grade_level", "reading_ease")]
    valid = scores.agg(rows({"score_invalid": (F.count("*"), F.count_if(~reduce(Column.__and__, sound)))}))
    return ids.union(named).union(valid).toDF("check_name", "checked", "failed")
