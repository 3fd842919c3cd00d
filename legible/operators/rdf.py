"""RDF/XML metadata records parsed into catalog fields with ``from_xml``.

Each record is one small XML document. ``from_xml`` parses it against a
declared schema on the executors, so parsing scales with the number of
records and a malformed document becomes a ``_corrupt_record`` instead of a
failed job. Every lookup the catalog needs is a fixed path of at most two
hops from the book element, so no triple store is involved.

Element names are matched literally with their prefixes (``dcterms:title``),
as the archive writes them: ``rdf``, ``dcterms`` and ``shelf``.

Repeated values are resolved in document order: the first title and the
first matching text URL win; the last language and the last creator win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.functions.paths import rdf_id

# URL prefix that marks a downloadable file of the archive.
DEFAULT_FILES_PREFIX = "http://shelf.example.org/files"

_VALUES = "ARRAY<STRUCT<`rdf:Description`: ARRAY<STRUCT<`rdf:value`: ARRAY<STRING>>>>>"

RECORD_SCHEMA = (
    "`shelf:ebook` ARRAY<STRUCT<"
    "`_rdf:about`: STRING, "
    "`dcterms:title`: ARRAY<STRING>, "
    "`dcterms:issued`: ARRAY<STRING>, "
    "`shelf:downloads`: ARRAY<STRING>, "
    "`dcterms:creator`: ARRAY<STRUCT<`_rdf:resource`: STRING, "
    "`shelf:agent`: ARRAY<STRUCT<`shelf:name`: ARRAY<STRING>, "
    "`shelf:webpage`: ARRAY<STRUCT<`_rdf:resource`: STRING>>>>>>, "
    f"`dcterms:language`: {_VALUES}, "
    f"`dcterms:subject`: {_VALUES}, "
    "`dcterms:hasFormat`: ARRAY<STRUCT<`shelf:file`: ARRAY<STRUCT<`_rdf:about`: STRING>>>>"
    ">>, `_corrupt_record` STRING"
)

XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}

RECORD_COLUMNS = [
    "path",
    "id",
    "well_formed",
    "title",
    "language",
    "author",
    "author_wiki",
    "creators",
    "weblink",
    "subjects",
    "issued",
    "downloads",
]


def _values(field: Column) -> Column:
    """All ``rdf:value`` texts under a list of ``rdf:Description`` holders, in order."""
    return F.flatten(
        F.transform(
            F.coalesce(field, F.array()),
            lambda holder: F.flatten(
                F.transform(
                    F.coalesce(holder["rdf:Description"], F.array()),
                    lambda d: F.coalesce(d["rdf:value"], F.array().cast("array<string>")),
                )
            ),
        )
    )


# What may hold any text, also that of tags: comments, character data and processing instructions.
FREE_TEXT = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"


def _ends_with_root(xml: Column) -> Column:
    """The first end of the root element ends the file. The parser stops there and would not see what follows."""
    tags = F.regexp_replace(xml, FREE_TEXT, "")
    return F.substring(tags, F.instr(tags, "</rdf:RDF"), F.length(tags)).rlike(r"\A</rdf:RDF\s*+>\s*+\z")


def _complete(agent: Column) -> Column:
    names = F.filter(F.coalesce(agent["shelf:name"], F.array()), lambda n: n.isNotNull())
    pages = F.filter(
        F.coalesce(agent["shelf:webpage"], F.array()), lambda p: p["_rdf:resource"].isNotNull()
    )
    return (F.size(names) > 0) & (F.size(pages) > 0)


def parse_records(
    records: DataFrame,
    path: str = "path",
    xml: str = "xml",
    files_prefix: str = DEFAULT_FILES_PREFIX,
) -> DataFrame:
    """One flat row per record, with the extra columns the catalog checks need.

    Besides ``RECORD_COLUMNS`` the result has ``titles``, ``languages`` (value
    counts) and ``complete_creators`` (every creator has a named agent with a
    web page), which are NULL when the record is not well formed.
    """
    parsed = records.select(
        F.col(path).alias("path"),
        rdf_id(F.col(path)).alias("id"),
        F.from_xml(F.col(xml), RECORD_SCHEMA, XML_OPTIONS).alias("r"),
        _ends_with_root(F.col(xml)).alias("ends"),
    )
    about = F.concat(F.lit("ebooks/"), F.col("id").cast("string"))
    book = F.try_element_at(
        F.filter(F.coalesce(F.col("r")["shelf:ebook"], F.array()), lambda b: b["_rdf:about"] == about),
        F.lit(1),
    )
    staged = parsed.select(
        "path",
        "id",
        (F.col("r")["_corrupt_record"].isNull() & book.isNotNull() & F.col("ends")).alias("ok"),
        book.alias("b"),
    )
    b = F.col("b")
    titles = F.coalesce(b["dcterms:title"], F.array().cast("array<string>"))
    languages = _values(b["dcterms:language"])
    creators = F.coalesce(b["dcterms:creator"], F.array())
    last_agent = F.try_element_at(
        F.coalesce(F.try_element_at(creators, F.lit(-1))["shelf:agent"], F.array()), F.lit(1)
    )
    urls = F.flatten(
        F.transform(
            F.coalesce(b["dcterms:hasFormat"], F.array()),
            lambda h: F.transform(
                F.coalesce(h["shelf:file"], F.array()), lambda f: f["_rdf:about"]
            ),
        )
    )
    text_urls = F.filter(urls, lambda u: u.contains(files_prefix) & u.contains(".txt"))

    def ok(c: Column) -> Column:
        return F.when(F.col("ok"), c)

    return staged.select(
        "path",
        "id",
        F.col("ok").alias("well_formed"),
        ok(F.try_element_at(titles, F.lit(1))).alias("title"),
        ok(F.try_element_at(languages, F.lit(-1))).alias("language"),
        ok(F.try_element_at(F.coalesce(last_agent["shelf:name"], F.array()), F.lit(1))).alias("author"),
        ok(
            F.try_element_at(F.coalesce(last_agent["shelf:webpage"], F.array()), F.lit(1))[
                "_rdf:resource"
            ]
        ).alias("author_wiki"),
        ok(F.size(creators)).cast("int").alias("creators"),
        ok(F.try_element_at(text_urls, F.lit(1))).alias("weblink"),
        ok(_values(b["dcterms:subject"])).alias("subjects"),
        ok(F.try_element_at(F.coalesce(b["dcterms:issued"], F.array()), F.lit(1)).try_cast("date")).alias(
            "issued"
        ),
        ok(
            F.try_element_at(F.coalesce(b["shelf:downloads"], F.array()), F.lit(1)).try_cast("bigint")
        ).alias("downloads"),
        ok(F.size(titles)).cast("int").alias("titles"),
        ok(F.size(languages)).cast("int").alias("languages"),
        ok(F.forall(creators, lambda c: F.exists(F.coalesce(c["shelf:agent"], F.array()), _complete))).alias(
            "complete_creators"
        ),
    )


def records_table(records: DataFrame, files_prefix: str = DEFAULT_FILES_PREFIX) -> DataFrame:
    """The public record columns only."""
    return parse_records(records, files_prefix=files_prefix).select(*RECORD_COLUMNS)


def field_profile(parsed: DataFrame) -> DataFrame:
    """How often each catalog field is missing among well-formed records (one pass)."""
    fields = ["title", "language", "author", "author_wiki", "weblink", "issued", "downloads"]
    good = F.col("well_formed")
    aggs = [
        F.count(F.when(good, 1)).alias("records"),
        F.count(F.when(~good, 1)).alias("malformed"),
    ] + [F.count(F.when(good & F.col(f).isNull(), 1)).alias(f"m_{f}") for f in fields]
    totals = parsed.agg(*aggs)
    stacked = totals.select(
        "records",
        "malformed",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing")) for f in fields])
        ).alias("f"),
    )
    return stacked.select(
        F.col("f.field").alias("field"),
        F.col("records").cast("long").alias("records"),
        F.col("f.missing").cast("long").alias("missing"),
        F.col("malformed").cast("long").alias("malformed"),
        F.try_divide(F.col("f.missing").cast("double"), F.col("records").cast("double")).alias(
            "missing_share"
        ),
    )


def multi_value_report(parsed: DataFrame) -> DataFrame:
    """Well-formed records holding more than one title, language or creator."""
    return parsed.filter(
        F.col("well_formed")
        & ((F.col("titles") > 1) | (F.col("languages") > 1) | (F.col("creators") > 1))
    ).select("path", "id", "titles", "languages", "creators")
