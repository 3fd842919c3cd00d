"""Catalog relations: candidate files, rejects, the raw catalog and its dimension.

The raw catalog has one row per accepted book text file, with the book's
title, author, author web page, language and text URL taken from its RDF
record. The English *catalog dimension* is its distinct projection, and each
book id is scored from one chosen file so that copies do not multiply rows.

Everything here is keyed joins and aggregations; the only ordered operation is
the optional first-n cut, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.functions import paths

RAW_COLUMNS = ["title", "author", "author_wiki", "language", "weblink", "id", "_url"]
DIMENSION_COLUMNS = ["book_title", "author", "language", "book_id", "location"]

# The literal that marks a missing value in catalog files written the old way.
NONE_TEXT = "None"

# Reasons a candidate book file is left out of the catalog, in priority order.
REJECT_REASONS = ["missing_metadata", "malformed_metadata", "missing_title", "incomplete_creator"]


def none_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the literal ``'None'`` into NULL in the given (default: all) columns."""
    cols = columns or df.columns
    return df.select(
        *[
            F.when(F.col(c) == NONE_TEXT, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )


def text_file_candidates(listing: DataFrame) -> DataFrame:
    """Files whose name contains ``.txt``, with both ids the archive uses."""
    named = listing.select("path", paths.file_name("path").alias("file_name")).filter(
        paths.is_text_name("file_name")
    )
    return named.select(
        "path",
        "file_name",
        paths.is_candidate_name("file_name").alias("is_candidate"),
        paths.candidate_id("file_name").alias("id"),
        paths.raw_id("file_name").alias("raw_id"),
    )


def _candidates_with_records(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    cands = text_file_candidates(listing).filter("is_candidate").select(
        F.col("path").alias("_url"), "id", paths.rdf_path(F.col("id")).alias("rdf_path")
    )
    rec = parsed.select(
        F.col("path").alias("rdf_path"),
        F.lit(True).alias("has_record"),
        "well_formed",
        "title",
        "author",
        "author_wiki",
        "language",
        "weblink",
        "titles",
        "complete_creators",
    )
    return cands.join(rec, "rdf_path", "left")


def _reject_reason(strict: bool) -> Column:
    reason = (
        F.when(F.col("has_record").isNull(), F.lit("missing_metadata"))
        .when(~F.col("well_formed"), F.lit("malformed_metadata"))
        .when(F.col("titles") == 0, F.lit("missing_title"))
    )
    if strict:
        reason = reason.when(~F.col("complete_creators"), F.lit("incomplete_creator"))
    return reason


def catalog_with_reasons(listing: DataFrame, parsed: DataFrame, strict: bool = True) -> DataFrame:
    """Every candidate file with its catalog fields and ``reject_reason`` (NULL if kept)."""
    return _candidates_with_records(listing, parsed).withColumn("reject_reason", _reject_reason(strict))


def kept(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNull()).select(*RAW_COLUMNS)


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNotNull()).select("_url", "id", "reject_reason")


def first_rows(raw: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` raw catalog rows by id, then path; all rows when ``n`` is None."""
    if n is None:
        return raw
    return raw.orderBy("id", "_url").limit(n)


def validate_raw(raw: DataFrame) -> DataFrame:
    """Raw catalog rows with ``book_id`` and the first ``issue`` that makes them unusable."""
    df = none_as_null(raw, RAW_COLUMNS)
    digits = F.col("id").rlike(r"^[0-9]+\z")
    stem = paths.name_stem(paths.file_name("_url"))
    issue = (
        F.when(F.col("id").isNull() | ~digits, F.lit("bad_id"))
        .when(F.col("_url").isNull() | ~F.col("_url").startswith(paths.BOOKS_ROOT), F.lit("bad_url"))
        .when(
            ~stem.rlike(r"^[0-9]+\z")
            | ((stem).try_cast("decimal(38,0)") != (F.col("id")).try_cast("decimal(38,0)")),
            F.lit("id_mismatch"),
        )
    )
    return df.select(
        *RAW_COLUMNS,
        F.when(digits, (F.col("id")).try_cast("bigint")).alias("book_id"),
        issue.alias("issue"),
    )


def dimension(raw: DataFrame, languages: list[str] | tuple[str, ...] = ("en",)) -> DataFrame:
    """The catalog dimension: rows in the given languages, projected and distinct."""
    df = none_as_null(raw, RAW_COLUMNS)
    return (
        df.filter(F.col("language").isin(list(languages)))
        .select(
            F.col("title").alias("book_title"),
            "author",
            "language",
            F.col("id").alias("book_id"),
            F.col("_url").alias("location"),
        )
        .distinct()
    )


def pick_scored_file(dim: DataFrame, text_paths: DataFrame, by_language: bool = False) -> DataFrame:
    """One text file per book id (per language too, when asked).

    A location counts only when it is a path of the text table. Locations
    outside ``/old/`` are preferred, then the smallest path. ``files`` is
    the number of distinct locations the book has in the dimension.
    """
    keys = ["book_id", "language"] if by_language else ["book_id"]
    locs = dim.select(*keys, "location").distinct()
    files = locs.groupBy(*keys).agg(F.count("location").cast("int").alias("files"))
    present = locs.join(
        text_paths.select(F.col("path").alias("location")).distinct(), "location", "left_semi"
    )
    chosen = present.groupBy(*keys).agg(
        F.min(F.struct(F.col("location").contains("/old/").alias("old"), F.col("location"))).alias("c")
    )
    return chosen.join(files, keys, "inner").select(*keys, F.col("c.location").alias("location"), "files")


def scored_books(choice: DataFrame, file_scores: DataFrame, by_language: bool = False) -> DataFrame:
    """Attach the chosen file's scores to each book id."""
    keys = ["id", "language"] if by_language else ["id"]
    joined = choice.join(file_scores, choice["location"] == file_scores["path"], "inner")
    return joined.select(
        F.col("book_id").alias("id"),
        *(["language"] if by_language else []),
        "sentence_count",
        "word_count",
        "syllables_count",
        "grade_level",
        "reading_ease",
    ).select(*keys, "sentence_count", "word_count", "syllables_count", "grade_level", "reading_ease")


def id_as_text(raw: DataFrame) -> DataFrame:
    """Raw catalog rows with ``id`` written as plain decimal text."""
    return raw.withColumn("id", F.col("id").cast("string"))


def append(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Last week's rows followed by this week's, matched by name, duplicates kept."""
    prev = none_as_null(previous, RAW_COLUMNS).select(*RAW_COLUMNS).withColumn("week", F.lit("previous"))
    cur = id_as_text(current).select(*RAW_COLUMNS).withColumn("week", F.lit("current"))
    return prev.unionByName(cur)


_COMPARED = ["title", "author", "author_wiki", "language", "weblink", "id"]


def diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per catalog file: added, removed, changed (with the differing fields) or unchanged."""
    prev = none_as_null(previous, RAW_COLUMNS).select(*RAW_COLUMNS).distinct()
    cur = id_as_text(current).select(*RAW_COLUMNS)
    p = prev.select("_url", *[F.col(c).alias(f"p_{c}") for c in _COMPARED], F.lit(True).alias("in_p"))
    c = cur.select("_url", *[F.col(x).alias(f"c_{x}") for x in _COMPARED], F.lit(True).alias("in_c"))
    j = p.join(c, "_url", "full_outer")
    differing = F.filter(
        F.array(
            *[F.when(~F.col(f"p_{x}").eqNullSafe(F.col(f"c_{x}")), F.lit(x)) for x in _COMPARED]
        ),
        lambda v: v.isNotNull(),
    )
    per_row = j.select(
        "_url",
        F.col("in_p").isNotNull().alias("in_p"),
        F.col("in_c").isNotNull().alias("in_c"),
        F.when(F.col("in_p").isNotNull() & F.col("in_c").isNotNull(), differing)
        .otherwise(F.array().cast("array<string>"))
        .alias("d"),
    )
    grouped = per_row.groupBy("_url").agg(
        F.max("in_p").alias("in_p"),
        F.max("in_c").alias("in_c"),
        F.array_distinct(F.flatten(F.collect_list("d"))).alias("d"),
    )
    ordered = F.filter(
        F.array(*[F.when(F.array_contains("d", x), F.lit(x)) for x in _COMPARED]), lambda v: v.isNotNull()
    )
    status = (
        F.when(~F.col("in_p"), F.lit("added"))
        .when(~F.col("in_c"), F.lit("removed"))
        .when(F.size("d") > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return grouped.select(
        "_url",
        status.alias("status"),
        F.when(F.size("d") > 0, ordered).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def upsert(previous: DataFrame, current: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge this week's build into the published catalog keyed by file.

    Current rows win; previous-only rows survive while their file exists
    locally (``retained``), the greatest title of repeated rows kept.
    """
    changes = diff(previous, current).select("_url", "status")
    cur = id_as_text(current).select(*RAW_COLUMNS)
    prev = none_as_null(previous, RAW_COLUMNS).select(*RAW_COLUMNS).distinct()
    cur_rows = cur.join(changes, "_url", "left").select(
        *RAW_COLUMNS,
        F.when(F.col("status") == "added", F.lit("inserted"))
        .when(F.col("status") == "changed", F.lit("updated"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
    )
    prev_only = prev.join(cur.select("_url").distinct(), "_url", "left_anti").join(
        listing.select(F.col("path").alias("_url")).distinct(), "_url", "left_semi"
    )
    best = prev_only.groupBy("_url").agg(
        F.max_by(
            F.struct(*[c for c in RAW_COLUMNS if c != "_url"]),
            F.struct(F.col("title").isNotNull(), F.col("title"), *[F.col(c) for c in RAW_COLUMNS]),
        ).alias("r")
    )
    kept_prev = best.select(
        *[F.col(f"r.{c}").alias(c) if c != "_url" else F.col("_url") for c in RAW_COLUMNS],
        F.lit("retained").alias("change"),
    )
    return cur_rows.unionByName(kept_prev)


def normalised(c: Column) -> Column:
    """Lower-cased, whitespace runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def author_title_duplicates(raw: DataFrame) -> DataFrame:
    """Normalised (title, author) pairs carried by two or more distinct ids."""
    df = raw.filter(F.col("title").isNotNull() & F.col("author").isNotNull()).select(
        normalised(F.col("title")).alias("title_norm"),
        normalised(F.col("author")).alias("author_norm"),
        F.col("id").cast("bigint").alias("id"),
    )
    pairs = df.distinct()
    grouped = pairs.groupBy("title_norm", "author_norm").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    return grouped.filter(F.size("ids") >= 2)
