"""Jobs over the tables ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each function takes the session and the folder of the tables and returns its
result for every row of them.
"""

from __future__ import annotations

import zlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.llm import (
    bpe,
    conversations,
    decontamination,
    main_text,
    minhash,
    mixing,
    packing,
    periodic,
    quality,
    suffixes,
    toxicity,
    urls,
    wordpiece,
)
from legible.plans.workspace import output_dir
from legible.sources.tables import table_path



def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many words and greedy word pieces each document has."""
    counts = wordpiece.count_pieces(F.col("text"), bpe.rank_file())
    return documents(spark, root).select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-pair token ids and of the bytes they decode to."""
    ranks = bpe.rank_file()
    encoded = documents(spark, root).select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("data"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and repeat counts of each document, and whether it passes the quality rules.

    Short texts and texts in which more than half the words are repeated fail
    the base rules; the others are judged by how well they compress.
    """
    measured = documents(spark, root).select("doc_id", quality.measure(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("ratio_kept")).alias("kept"),
        F.try_divide("n_symbols", "n_words").alias("symbols_per_word"),
        "ratio",
        "bad_chunks",
    )


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids, then check each document's ids from the files."""
    path = output_dir(spark, "packed_tokens", uuid4().hex)
    packing.write_packed(documents(spark, root), bpe.rank_file("word_bpe_49k.json"), path)

    def checked(doc_ids: pa.Array, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> dict:
        data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(lengths)
        sums = [zlib.crc32(data[end - 4 * length : end]) for end, length in zip(ends.tolist(), lengths.tolist())]
        return {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())}

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return packing.read_packed(spark, path, schema, checked)


URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "pages"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to fetch each page's URL, by rule or by how the URL is written."""
    return urls.judge(pages(spark, root).select("page_id", "url"), URL_RULES).drop("url")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    texts = pages(spark, root).select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, texts: DataFrame, root: str) -> toxicity.Model:
    """A model from the labels of ``texts`` that are not held out."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("toxic").alias("label"))
    labels = labels.filter(~held_out(F.col("doc_id")))
    return toxicity.train(texts.select("doc_id", "text").join(labels, "doc_id"))


TOXIC = 0.3


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model trained on the labelled ones."""
    texts = documents(spark, root)
    model = toxicity_model(spark, texts, root)
    scored = texts.select("doc_id", toxicity.score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, whole or edited."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return decontamination.find_leaks(documents(spark, root), benchmark)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that stand earlier."""
    cleaned = suffixes.remove_repeats(documents(spark, root).select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return minhash.near_copies(documents(spark, root))


def word_loops(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words each text has, its most repetitive one, and digests of all runs and of what is left."""
    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    most = F.reduce(
        "runs",
        F.try_element_at("runs", F.lit(1)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.mix(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def shared_beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What storing the common beginnings of conversations once would save, at each turn where they part."""
    return conversations.prefix_tree(turns, ids).withColumnRenamed("saved_bytes", "saved_tokens")
