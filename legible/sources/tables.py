"""Readers for the job's input tables, each with a declared schema.

Every table is one Parquet dataset named ``<name>.parquet`` under a root folder
(a local path or any Hadoop filesystem URI). Declaring the schema means a
malformed or drifted file fails at the scan instead of deep inside a job, and
Spark never has to infer anything. Filters and projections written on top of
these readers reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables.
SCHEMAS: dict[str, str] = {
    # One row per file in the local text tree.
    "archive_files": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP, fetched_at TIMESTAMP",
    # One row per text-type file upstream, paths relative to ./data/books/.
    "mirror_listing": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    # Whole text of each local file whose name contains .txt.
    "book_texts": "path STRING, value STRING",
    # One RDF/XML metadata record per book id.
    "rdf_files": "path STRING, xml STRING",
    # Last week's published raw catalog; 'None' marks a missing value.
    "catalog_rows": (
        "title STRING, author STRING, author_wiki STRING, language STRING, "
        "weblink STRING, id STRING, _url STRING"
    ),
    # Listing of the destination object store.
    "published_objects": "object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP",
    # Whole texts of books that are volumes of larger works, with their metadata.
    "volume_texts": "path STRING, title STRING, author STRING, language STRING, value STRING",
    # TeX hyphenation pattern lines.
    "hyphen_patterns": "pattern STRING",
    # Hyphenation exceptions such as 'ta-ble'.
    "hyphen_exceptions": "entry STRING",
}

RAW_CATALOG_COLUMNS = ["title", "author", "author_wiki", "language", "weblink", "id", "_url"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_files")


def mirror_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mirror_listing")


def book_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_texts")


def rdf_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rdf_files")


def catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_rows")


def published_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_objects")


def volume_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "volume_texts")


def hyphen_patterns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hyphen_patterns")


def hyphen_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hyphen_exceptions")
