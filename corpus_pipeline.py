"""Make a training corpus of a table of documents: clean it, then turn it into tokens.

Each stage takes what the one before kept. Stages are written as tables, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.llm import bpe, decontamination, minhash, queries, suffixes, toxicity
from legible.plans.workspace import output_dir
from legible.sources.tables import table_path


# Rows that go to a Python worker at once. Several workers share an executor's memory with its heap.
ROWS_AT_ONCE = 2_000


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage whose session hands at most ``ROWS_AT_ONCE`` rows to Python at a time, from then on."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_ONCE:
            spark.conf.set(setting, ROWS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return docs.filter(toxicity.score(F.col("text"), model) < queries.TOXIC)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies. Documents without an id stay."""
    first = minhash.near_copies(docs).filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long passages that stand in earlier ones. Characters cut in part go too."""

    @F.arrow_udf("string")
    def as_text(kept: pa.Array) -> pa.Array:
        return pa.array([data.as_py().decode(errors="ignore") for data in kept], pa.string())

    cut = suffixes.remove_repeats(docs.drop("n_chars")).withColumn("text", as_text("kept"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@in_small_batches
def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Documents without an id stay."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = bpe.rank_file()
    ids = docs.select("doc_id", "lang", "source", "text", bpe.encode(F.col("text"), ranks).alias("ids"))
    same = bpe.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return ids.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` of a folder through all stages."""
    folder = output_dir(spark, "corpus", uuid4().hex)
    docs = queries.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
