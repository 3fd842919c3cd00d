"""Where jobs write their tables, and how they replace them safely.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage. Nothing falls back to a
machine-local temporary folder: if the setting is missing, the job stops and
says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder; jobs refuse to run without one.

    The setting names the same folder in every session. The context's own
    folder, which ends in an id of the session, serves only where the setting
    is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder (e.g. on HDFS or S3) "
            "where jobs may write their tables and checkpoints"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's output tables under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "tables", *parts])


def input_key(root: str) -> str:
    """A short, stable name for an input folder, so stateful outputs of
    different inputs (stream checkpoints, incremental tables) never mix."""
    import hashlib

    return hashlib.sha256(root.rstrip("/").encode("utf-8")).hexdigest()[:16]


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` and return a reader of it.

    Overwrite is idempotent: a rerun after a stop rewrites the same rows.
    ``partition_by`` (e.g. ``["language"]``) lays the table out for partition
    pruning; use it only for low-cardinality columns.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
