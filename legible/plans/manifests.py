"""Mirror, upload and landing plans over file listings, and packs of texts for the destination store.

The plans are tables for other tools to act on: this package copies and
uploads nothing itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators import manifests, packing
from legible.operators.lineage import materialize
from legible.operators.sizing import broadcast_if_small
from legible.plans import workspace
from legible.plans.catalog import raw_catalog
from legible.sources import tables


def mirror_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the mirror copy, written as a table."""
    plan = manifests.sync_plan(tables.mirror_listing(spark, root), tables.archive_files(spark, root))
    return workspace.overwrite_parquet(plan, workspace.output_dir(spark, "mirror_sync_plan"))


def publish_upload_plan(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files the destination store lacks, written as a table for the uploader."""
    plan = manifests.upload_plan(
        tables.catalog_rows(spark, root), tables.published_objects(spark, root), tables.archive_files(spark, root)
    )
    return workspace.overwrite_parquet(plan, workspace.output_dir(spark, "upload_plan"))


def stale_published_objects(spark: SparkSession, root: str) -> DataFrame:
    """Book objects in the destination store that no catalog file accounts for."""
    return manifests.stale_objects(tables.published_objects(spark, root), tables.catalog_rows(spark, root))


def republish_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Published objects whose local file is newer or has another size."""
    return manifests.republish(tables.published_objects(spark, root), tables.archive_files(spark, root))


def file_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and newest modification time per kind of file in the local tree."""
    return manifests.file_type_summary(tables.archive_files(spark, root))


def fetched_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes landed by each Saturday-to-Friday copy run, split by lateness."""
    return manifests.fetched_per_week(tables.archive_files(spark, root))


def this_week_upload_plan(spark: SparkSession, root: str) -> DataFrame:
    """Upload plan computed against this week's catalog build."""
    return manifests.upload_plan(
        raw_catalog(spark, root), tables.published_objects(spark, root), tables.archive_files(spark, root)
    )


PACK_BYTES = 4 << 20


def pack_texts(spark: SparkSession, root: str, limit: int = PACK_BYTES) -> DataFrame:
    """Pack the catalogued texts into large files for the destination store; returns the manifest.

    ``packs`` has a folder with one file for each pack, with the ``path`` and ``value`` of its texts. The
    ``manifest`` tells the pack, size and digest of every path. Both replace those of the last run.
    """
    named = tables.catalog_rows(spark, root).select(F.col("_url").alias("path")).distinct()
    texts = tables.book_texts(spark, root).join(broadcast_if_small(named), "path", "left_semi")
    data = F.col("value").cast("binary")
    sizes = texts.select("path", F.length(data).cast("bigint").alias("size_bytes"), F.sha2(data, 256).alias("sha256"))
    out = workspace.output_dir(spark, "packed_texts")
    manifest = workspace.overwrite_parquet(
        packing.assign_packs(materialize(sizes), limit).select("path", "pack", "size_bytes", "sha256"), f"{out}/manifest"
    )
    packed = texts.join(broadcast_if_small(manifest.select("path", "pack")), "path").repartition("pack")
    workspace.overwrite_parquet(packed.sortWithinPartitions("pack", "path"), f"{out}/packs", ["pack"])
    return manifest
