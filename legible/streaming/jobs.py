"""Structured Streaming versions of the incremental jobs.

Every stream reads new files of a table folder (``readStream`` with a file
name filter), keeps its progress in a checkpoint folder, and writes results
so that a restart after a stop loses and repeats nothing:

* appends go through ``foreachBatch`` into one folder per batch id, written
  with ``overwrite`` -- a batch replayed after a crash replaces its own
  output instead of adding a copy;
* keyed outputs drop keys seen in earlier batches with ``dropDuplicates``,
  whose state is kept in the checkpoint (one small row per key);
* running counts are kept as streaming aggregation state and rewritten whole
  each batch (the key space is one row per week, so the table stays small).

``run_until_done`` drives a stream with ``availableNow`` so a scheduled run
processes everything that has landed and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legible.operators import manifests, rdf, scoring
from legible.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """New files of table ``name`` in ``folder``: single files ``<name>*.parquet``, or files in folders so named.

    ``max_files`` bounds the files of one micro-batch; by default it takes all that are there.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(out: str, transform: Callable[[DataFrame], DataFrame]):
    """Write each micro-batch to its own folder; a replayed batch overwrites itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def score_text_stream(
    spark: SparkSession, folder: str, hyph, out: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Score text files as they land; each path is written once."""
    # The key state lives in the checkpoint: a path seen in any earlier batch is dropped. Only scores get that far.
    scores = scoring.score_texts(table_stream(spark, folder, "book_texts", max_files), hyph).dropDuplicates(["path"])
    return (
        scores.writeStream.foreachBatch(_write_batch(out, lambda batch: batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def catalog_record_stream(
    spark: SparkSession, folder: str, out: str, rejects: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Parse RDF records as they land; malformed ones also go to a reject table."""
    records = rdf.records_table(table_stream(spark, folder, "rdf_files", max_files)).dropDuplicates(["path"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        written = spark_.read.parquet(f"{out}/batch={batch_id}")
        written.filter(~F.col("well_formed")).select("path", "id").write.mode("overwrite").parquet(
            f"{rejects}/batch={batch_id}"
        )

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def mirror_change_stream(
    spark: SparkSession,
    folder: str,
    local: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Classify upstream entries against the (static) local listing as they arrive.

    A stream-static left join: the local listing is read fresh by each batch.
    """
    upstream = table_stream(spark, folder, "mirror_listing", max_files).dropDuplicates(["path"])

    def classify(batch: DataFrame) -> DataFrame:
        return manifests.sync_plan(batch, local, deleted=False)

    return (
        upstream.writeStream.foreachBatch(_write_batch(out, classify))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def weekly_fetch_stream(
    spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Per-week landing counts kept current as listing rows arrive.

    There is no watermark on purpose: a file that lands late still counts
    in its own week. The state holds one row per (week, late) pair.
    """
    listing = table_stream(spark, folder, "archive_files", max_files)
    counts = (
        listing.filter(F.col("fetched_at").isNotNull())
        .select(
            manifests.week_start(F.col("fetched_at")).alias("week_start"),
            manifests.is_late(F.col("fetched_at"), F.col("modified_at")).alias("late"),
            "size_bytes",
        )
        .groupBy("week_start", "late")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").cast("long").alias("bytes"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_appended(spark: SparkSession, out: str) -> DataFrame:
    """The union of all batches written by an append stream, without the batch column."""
    return spark.read.parquet(out).drop("batch")
