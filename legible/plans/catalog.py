"""Building and maintaining the raw catalog from the local tree and RDF records.

``run_build_catalog`` is the weekly catalogue job: it crawls the file listing,
matches every candidate book file to its RDF record, and writes the raw
catalog as one TSV file, the first 20 rows as the mini catalog and the
rejected files with their reasons as a table. A bad record never fails the
run; it becomes a reject row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators import catalog as cat
from legible.operators import headers, rdf
from legible.operators.lineage import materialize
from legible.plans import workspace
from legible.sources import tables
from legible.sources.keyed import KeyedTable
from legible.sources.catalog_file import read_catalog_tsv, write_catalog_tsv

MINI_ROWS = 20
TRIAL_ROWS = 10
CATALOG_FILE = "library-data/data/catalog/catalog.csv"
MINI_CATALOG_FILE = "library-data/data/catalog/catalog_mini.csv"


def parsed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every RDF record parsed, with the extra columns the catalog checks need."""
    return rdf.parse_records(tables.rdf_files(spark, root))


def checked_candidates(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Every candidate book file with its catalog fields and reject reason (NULL when kept).

    Stored once: filters on the fields would otherwise parse each record again,
    and a single-file write would do all parsing in its one task.
    """
    return materialize(cat.catalog_with_reasons(tables.archive_files(spark, root), parsed_records(spark, root), strict))


def raw_catalog(spark: SparkSession, root: str) -> DataFrame:
    """This week's raw catalog rows, computed (nothing written)."""
    return cat.kept(checked_candidates(spark, root))


def run_build_catalog(
    spark: SparkSession, listing: DataFrame, records: DataFrame, dest_root: str, strict: bool = True
) -> DataFrame:
    """Write catalog TSV, mini catalog TSV and rejects table under ``dest_root``.

    The checked candidates are written once as a Parquet table, and the three
    outputs are derived from that table, so the crawl and parse run once and
    a rerun rewrites the same files.
    """
    checked = cat.catalog_with_reasons(listing, rdf.parse_records(records), strict)
    stage = workspace.overwrite_parquet(checked, f"{dest_root}/_checked_candidates")
    kept = cat.kept(stage)
    write_catalog_tsv(cat.id_as_text(kept), f"{dest_root}/{CATALOG_FILE}")
    write_catalog_tsv(cat.id_as_text(cat.first_rows(kept, MINI_ROWS)), f"{dest_root}/{MINI_CATALOG_FILE}")
    workspace.overwrite_parquet(cat.rejected(stage), f"{dest_root}/catalog_rejects")
    return kept


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue job; returns the raw catalog rows it wrote."""
    dest = workspace.output_dir(spark, "catalog_build")
    return run_build_catalog(spark, tables.archive_files(spark, root), tables.rdf_files(spark, root), dest)


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Candidate book files left out of the catalog, each with the first reason that applies."""
    return cat.rejected(checked_candidates(spark, root))


def limit_catalog(spark: SparkSession, root: str, n: int | None = TRIAL_ROWS) -> DataFrame:
    """The first ``n`` raw catalog rows by id then path, for quick trial runs (None: all)."""
    return cat.first_rows(raw_catalog(spark, root), n)


def mini_catalog(spark: SparkSession, root: str) -> DataFrame:
    """First 20 raw catalog rows, also written as a TSV file."""
    rows = cat.first_rows(raw_catalog(spark, root), MINI_ROWS)
    dest = workspace.output_dir(spark, "mini_catalog", MINI_CATALOG_FILE)
    write_catalog_tsv(cat.id_as_text(rows), dest)
    return rows


def publish_catalog_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw catalog as one TSV file at the destination and read it back."""
    dest = workspace.output_dir(spark, "publish", CATALOG_FILE)
    write_catalog_tsv(cat.id_as_text(raw_catalog(spark, root)), dest)
    return read_catalog_tsv(spark, dest)


def parse_rdf_records(spark: SparkSession, root: str) -> DataFrame:
    """One flat row of catalog fields per RDF record; malformed records have well_formed false."""
    return rdf.records_table(tables.rdf_files(spark, root))


def rdf_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each catalog field is missing among the well-formed records."""
    return rdf.field_profile(parsed_records(spark, root))


def rdf_multi_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Records holding more than one title, language or creator, where first/last decides."""
    return rdf.multi_value_report(parsed_records(spark, root))


def text_file_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Local files whose name contains .txt, with the catalog id and the scorer's raw id."""
    return cat.text_file_candidates(tables.archive_files(spark, root))


def records_without_files(spark: SparkSession, root: str) -> DataFrame:
    """Metadata records whose book has no candidate text file."""
    ids = text_file_candidates(spark, root).filter("is_candidate").select("id").distinct()
    recs = parsed_records(spark, root)
    return recs.join(ids, "id", "left_anti").select("path", "id", "well_formed", "title", "language")


def duplicate_book_files(spark: SparkSession, root: str) -> DataFrame:
    """Book ids with two or more candidate text files, and their paths."""
    c = text_file_candidates(spark, root).filter("is_candidate")
    g = c.groupBy("id").agg(F.count("*").cast("int").alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
    return g.filter(F.col("files") >= 2)


def validate_raw_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalog rows with their issue; rows with one also go to a quarantine table."""
    checked = cat.validate_raw(tables.catalog_rows(spark, root))
    out = workspace.output_dir(spark, "raw_catalog_checked")
    stored = workspace.overwrite_parquet(checked, f"{out}/all")
    workspace.overwrite_parquet(stored.filter(F.col("issue").isNotNull()), f"{out}/quarantine")
    workspace.overwrite_parquet(stored.filter(F.col("issue").isNull()).drop("issue"), f"{out}/usable")
    return stored


def append_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Last week's raw catalog followed by this week's build, duplicates kept, tagged by week."""
    return cat.append(tables.catalog_rows(spark, root), raw_catalog(spark, root))


def catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog file: added, removed, changed (with the differing fields) or unchanged."""
    return cat.diff(tables.catalog_rows(spark, root), raw_catalog(spark, root))


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge this week's build into the stored catalog table, keyed by file: only rows that differ are rewritten."""
    merged = cat.upsert(tables.catalog_rows(spark, root), raw_catalog(spark, root), tables.archive_files(spark, root))
    schema = ", ".join(f"`{name}` string" for name in merged.columns)
    return KeyedTable(spark, workspace.output_dir(spark, "merged_catalog"), schema, "_url").become(merged)


def author_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Authors with their web page, book count and languages, from the metadata records."""
    recs = parsed_records(spark, root).filter(F.col("well_formed") & F.col("author").isNotNull())
    return recs.groupBy("author").agg(
        F.min("author_wiki").alias("author_wiki"),
        F.countDistinct("id").alias("books"),
        F.sort_array(F.collect_set("language")).alias("languages"),
    )


def catalog_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Books and files per language in this week's raw catalog."""
    return raw_catalog(spark, root).groupBy("language").agg(
        F.countDistinct("id").alias("books"), F.count("*").alias("files")
    )


def author_title_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised title and author pairs carried by two or more book ids."""
    return cat.author_title_duplicates(raw_catalog(spark, root))


def orphan_catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files that no longer exist in the local tree."""
    rows = tables.catalog_rows(spark, root).filter(F.col("_url").isNotNull())
    g = rows.groupBy("_url").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    return g.join(tables.archive_files(spark, root).select(F.col("path").alias("_url")), "_url", "left_anti")


def catalog_text_check(spark: SparkSession, root: str) -> DataFrame:
    """Titles, authors and languages that texts state otherwise than this week's catalog, to find wrong or missing metadata."""
    return headers.header_differences(raw_catalog(spark, root), tables.book_texts(spark, root))
