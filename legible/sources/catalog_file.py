"""The raw catalog as one tab-separated file with a header.

Downstream tools expect exactly one file, so the write goes through one
task (``coalesce(1)``) into a fresh staging folder next to the destination,
and the single part file is then moved onto the destination, replacing the
previous file. The catalog has one row
per book file -- a few hundred bytes each -- so this is the one deliberate
single-writer step; nothing passes through the Spark driver.

Quoting survives tabs, quotes and newlines inside values: values that need
it are quoted with ``"`` and inner quotes doubled, and surrounding spaces are
kept. NULL and the empty string both read back as NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from legible.sources.tables import RAW_CATALOG_COLUMNS

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}
WRITE_ONLY = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

RAW_SCHEMA = ", ".join(f"`{c}` STRING" for c in RAW_CATALOG_COLUMNS)


def read_catalog_tsv(spark: SparkSession, path: str, schema: str = RAW_SCHEMA) -> DataFrame:
    return (
        spark.read.options(**TSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )


def write_catalog_tsv(df: DataFrame, dest_file: str) -> str:
    """Replace ``dest_file`` with a single TSV file holding ``df``."""
    import pyarrow.fs as pafs

    from legible.sources.files import filesystem

    parent, name = dest_file.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .options(**TSV_OPTIONS)
        .options(**WRITE_ONLY)
        .csv(staging)
    )
    fs, staged = filesystem(staging)
    parts = [
        i.path
        for i in fs.get_file_info(pafs.FileSelector(staged))
        if i.type == pafs.FileType.File and i.base_name.startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _, target = filesystem(dest_file)
    # Moving onto the old file replaces it; the staging folder is this run's own.
    fs.move(parts[0], target)
    fs.delete_dir(staged)
    return dest_file
