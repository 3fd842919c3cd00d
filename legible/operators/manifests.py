"""File listings compared as tables: mirror copies, uploads and landing stats.

A listing is a table of ``(path, size_bytes, modified_at)``. Comparing two
listings is a keyed join, so a plan over hundreds of millions of files is a
distributed shuffle join, not a walk of two trees on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legible.functions import paths

WEEK_SECONDS = 7 * 24 * 3600
# Seconds from the Unix epoch (a Thursday) to the first Saturday, 1970-01-03 00:00 UTC.
SATURDAY_OFFSET_SECONDS = 2 * 24 * 3600
LATE_AFTER_DAYS = 30


def sync_plan(source: DataFrame, local: DataFrame, deleted: bool = True) -> DataFrame:
    """Classify every text-type path as new, changed, deleted or unchanged.

    ``source`` is the upstream listing (relative paths); ``local`` is the local
    tree listing (``./data/books/...``), of which only names containing
    ``.txt`` take part. A copy is due when upstream is newer, or equally old
    with another size; a newer local file is left alone. Without ``deleted``,
    only paths of ``source`` are classified.
    """
    dst = local.filter(paths.is_text_name(paths.file_name("path"))).select(
        paths.relative_to_books("path").alias("path"),
        F.col("size_bytes").alias("local_size"),
        F.col("modified_at").alias("local_modified_at"),
    )
    src = source.select(
        "path",
        F.col("size_bytes").alias("source_size"),
        F.col("modified_at").alias("source_modified_at"),
        F.lit(True).alias("_in_src"),
    )
    dst = dst.withColumn("_in_dst", F.lit(True))
    j = src.join(dst, "path", "full_outer" if deleted else "left")
    status = (
        F.when(F.col("_in_dst").isNull(), F.lit("new"))
        .when(F.col("_in_src").isNull(), F.lit("deleted"))
        .when(
            (F.col("source_modified_at") > F.col("local_modified_at"))
            | (
                (F.col("source_modified_at") == F.col("local_modified_at"))
                & (F.col("source_size") != F.col("local_size"))
            ),
            F.lit("changed"),
        )
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "path",
        status.alias("status"),
        "source_size",
        "source_modified_at",
        "local_size",
        "local_modified_at",
    )


def upload_plan(
    catalog: DataFrame, published: DataFrame, local: DataFrame, prefix: str = paths.DEFAULT_PREFIX
) -> DataFrame:
    """Catalog files missing from the destination store, with their object keys.

    Existence alone decides. ``size_bytes`` is the local file's size, NULL
    when the file has gone.
    """
    urls = catalog.select("_url").filter(F.col("_url").isNotNull()).distinct()
    keyed = urls.select("_url", paths.destination_key("_url", prefix).alias("object_key"))
    missing = keyed.join(published.select("object_key"), "object_key", "left_anti")
    sizes = local.select(F.col("path").alias("_url"), "size_bytes")
    return missing.join(sizes, "_url", "left").select("_url", "object_key", "size_bytes")


def stale_objects(
    published: DataFrame, catalog: DataFrame, prefix: str = paths.DEFAULT_PREFIX
) -> DataFrame:
    """Book objects in the store that no catalog file accounts for."""
    books = published.filter(F.col("object_key").startswith(prefix + "/data/books/")).select(
        "object_key",
        paths.local_path_of_key("object_key", prefix).alias("local_path"),
        "size_bytes",
        "last_modified",
    )
    urls = catalog.select(F.col("_url").alias("local_path")).filter(F.col("local_path").isNotNull())
    return books.join(urls, "local_path", "left_anti").select(
        "object_key", "local_path", "size_bytes", "last_modified"
    )


def republish(published: DataFrame, local: DataFrame, prefix: str = paths.DEFAULT_PREFIX) -> DataFrame:
    """Published objects whose local file is newer or of another size."""
    loc = local.select(
        "path",
        paths.destination_key("path", prefix).alias("object_key"),
        F.col("size_bytes").alias("local_size"),
        F.col("modified_at").alias("local_modified_at"),
    )
    j = published.join(loc, "object_key", "inner")
    reason = F.when(F.col("local_modified_at") > F.col("last_modified"), F.lit("newer")).when(
        F.col("local_size") != F.col("size_bytes"), F.lit("size")
    )
    return j.select("object_key", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def file_kind(name_col) -> F.Column:
    """text_variant, text, or the lower-cased extension ('' when there is none)."""
    n = name_col
    ext = F.when(n.contains("."), F.lower(F.substring_index(n, ".", -1))).otherwise(F.lit(""))
    return (
        F.when(n.contains(".txt") & n.contains("-"), F.lit("text_variant"))
        .when(n.contains(".txt"), F.lit("text"))
        .otherwise(ext)
    )


def file_type_summary(local: DataFrame) -> DataFrame:
    """Files, bytes and newest modification time per kind of file."""
    return (
        local.select(file_kind(paths.file_name("path")).alias("kind"), "size_bytes", "modified_at")
        .groupBy("kind")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.max("modified_at").alias("newest"),
        )
    )


def week_start(ts) -> F.Column:
    """Start of the Saturday-to-Friday week holding ``ts``, in UTC, independent of session time zone."""
    secs = F.unix_seconds(ts)
    start = (
        F.floor((secs - F.lit(SATURDAY_OFFSET_SECONDS)) / F.lit(WEEK_SECONDS)) * F.lit(WEEK_SECONDS)
        + F.lit(SATURDAY_OFFSET_SECONDS)
    )
    return F.timestamp_seconds(start)


def is_late(fetched_at, modified_at) -> F.Column:
    """Fetched more than 30 days after the file was modified."""
    return (F.unix_micros(fetched_at) - F.unix_micros(modified_at)) > F.lit(
        LATE_AFTER_DAYS * 24 * 3600 * 1_000_000
    )


def fetched_per_week(local: DataFrame) -> DataFrame:
    """Files and bytes landed by each weekly copy run, split by lateness."""
    return (
        local.filter(F.col("fetched_at").isNotNull())
        .select(
            week_start(F.col("fetched_at")).alias("week_start"),
            is_late(F.col("fetched_at"), F.col("modified_at")).alias("late"),
            "size_bytes",
        )
        .groupBy("week_start", "late")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").cast("long").alias("bytes"))
    )
