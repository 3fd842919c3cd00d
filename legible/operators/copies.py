"""Copies, variants, near copies and editions of book texts.

Exact copies are found by grouping on a content digest (SHA-256 of the text)
rather than on the text itself, so the shuffle carries 32 bytes per file
instead of the file. Groups are summarised by their smallest member, never
expanded into all pairs.

Near copies use MinHash locality-sensitive hashing over 5-token shingles:
each text is reduced on its own row to a fixed-size signature, texts meet
only when a band of their signatures agrees, and the exact Jaccard
similarity is then computed for those candidate pairs alone.

Editions are connected components of a graph of book ids, found by
turning each component into a star, with the lineage cut at every round.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legible.functions import paths
from legible.functions.text import count_occurrences
from legible.operators.lineage import materialize
from legible.operators.scoring import spread
from legible.operators.sizing import broadcast_if_small

REPLACEMENT_CHAR = "�"
BOM = "﻿"


def digest(value: str = "value") -> F.Column:
    return F.sha2(F.col(value), 256)


def identical_texts(texts: DataFrame) -> DataFrame:
    """Every path that has at least one exact copy, with its group's smallest path."""
    d = texts.select("path", digest().alias("h"))
    groups = d.groupBy("h").agg(F.min("path").alias("group_path"), F.count("*").cast("int").alias("group_size"))
    return (
        d.join(groups.filter(F.col("group_size") > 1), "h", "inner")
        .select("path", "group_path", "group_size")
    )


def validate_texts(texts: DataFrame) -> DataFrame:
    """Per-file checks that flag texts whose scores would mislead."""
    v = F.col("value")
    out = texts.select(
        "path",
        F.length(v).cast("long").alias("chars"),
        v.startswith(BOM).alias("has_bom"),
        count_occurrences(v, REPLACEMENT_CHAR).alias("replacement_chars"),
        count_occurrences(v, "\r\n").alias("crlf"),
    ).withColumn("is_empty", F.col("chars") == 0)
    issue = F.when(F.col("is_empty"), F.lit("empty")).when(F.col("replacement_chars") > 0, F.lit("bad_encoding"))
    return out.select("path", "chars", "is_empty", "has_bom", "replacement_chars", "crlf", issue.alias("issue"))


def encoding_variant_mismatch(texts: DataFrame) -> DataFrame:
    """Main text ``<n>.txt`` against its ``<n>-8.txt`` variant in the same folder."""
    named = texts.select(
        "path",
        "value",
        F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("dir"),
        paths.file_name("path").alias("name"),
    )
    main = named.filter(F.col("name").rlike(r"^[0-9]+\.txt\z")).select(
        "dir",
        F.regexp_extract("name", r"^([0-9]+)\.txt\z", 1).alias("n"),
        F.col("path").alias("main_path"),
        digest().alias("main_h"),
        F.length("value").cast("long").alias("main_len"),
    )
    variant = named.filter(F.col("name").rlike(r"^[0-9]+-8\.txt\z")).select(
        "dir",
        F.regexp_extract("name", r"^([0-9]+)-8\.txt\z", 1).alias("n"),
        F.col("path").alias("variant_path"),
        digest().alias("variant_h"),
        F.length("value").cast("long").alias("variant_len"),
        count_occurrences(F.col("value"), REPLACEMENT_CHAR).alias("replacement_chars"),
    )
    j = main.join(variant, ["dir", "n"], "inner").filter(F.col("main_h") != F.col("variant_h"))
    return j.select(
        "main_path",
        "variant_path",
        "replacement_chars",
        (F.col("variant_len") - F.col("main_len")).alias("length_diff"),
    )


# --- near copies -----------------------------------------------------------

SHINGLE_TOKENS = 5
BANDS = 10
ROWS_PER_BAND = 5
CHUNK = 1024


def shingle_tokens(value: F.Column) -> F.Column:
    """Lower-cased non-empty pieces of the text split at whitespace runs."""
    return F.filter(F.split(F.lower(value), r"[ \t\n\x0B\f\r]+", -1), lambda t: F.length(t) > 0)


def shingle_hashes(tokens: str, size: int = SHINGLE_TOKENS) -> F.Column:
    """Distinct 64-bit hashes of the runs of ``size`` tokens of an array column.

    The runs are built by zipping ``size`` shifted slices of the array, so
    no lambda refers back to the whole array (Spark would re-evaluate it for
    every element).
    """
    toks = F.col(tokens)
    n = F.size(toks)
    shifted = [F.slice(toks, k + 1, F.greatest(n - k, F.lit(1))).alias(f"t{k}") for k in range(size)]
    runs = F.slice(F.arrays_zip(*shifted), 1, F.greatest(n - size + 1, F.lit(1)))
    return F.when(
        n >= size, F.array_distinct(F.transform(runs, lambda z: F.xxhash64(z)))
    ).otherwise(F.array().cast("array<bigint>"))


def _minhash_udf(k: int, seed: int = 20240601):
    """A pandas UDF: ``array<bigint>`` shingle hashes -> ``k`` MinHash values.

    Uses multiply-add-shift hashing on 64-bit words, vectorised with numpy
    over one text's shingles at a time (the text is already one row).
    """
    import numpy as np

    rng = np.random.default_rng(seed)
    a = (rng.integers(1, 2**63 - 1, size=k, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=k, dtype=np.int64).astype(np.uint64)

    @F.pandas_udf("array<bigint>")
    def minhash(sets: pd.Series) -> pd.Series:
        import numpy as np

        out = []
        with np.errstate(over="ignore"):
            for s in sets:
                x = np.asarray(s, dtype=np.int64).astype(np.uint64)
                h = (a[:, None] * x[None, :] + b[:, None]) >> np.uint64(1)
                out.append(h.min(axis=1).astype(np.int64))
        return pd.Series(out)

    return minhash


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``path, set_h, s``: the distinct shingle hashes of every text that has any, and one hash of them all.

    Exploding an array of one element keeps Spark from computing tokens or hashes again for each use.
    """
    tok = texts.select("path", F.explode(F.array(shingle_tokens(F.col("value")))).alias("toks"))
    sets = tok.select("path", F.explode(F.array(F.sort_array(shingle_hashes("toks")))).alias("s"))
    return sets.filter(F.size("s") > 0).select("path", F.xxhash64("s").alias("set_h"), "s")


def signatures(texts: DataFrame, k: int) -> DataFrame:
    """``path, set_h, mh``: ``k`` MinHash values for every text with shingles; no set leaves its text's task.

    Sets go to Python in chunks of at most ``CHUNK`` hashes, so an Arrow batch stays small however
    long a book is; the smallest values over a text's chunks are its signature.
    """
    starts = F.sequence(F.lit(1), F.size("s"), F.lit(CHUNK))
    chunks = shingle_sets(texts).select("path", "set_h", F.explode(F.transform(starts, lambda at: F.slice("s", at, CHUNK))).alias("chunk"))
    partial = chunks.select("path", "set_h", _minhash_udf(k)(F.col("chunk")).alias("h"))
    least = partial.groupBy("path", "set_h").agg(*[F.min(F.col("h")[j]).alias(f"h{j}") for j in range(k)])
    return least.select("path", "set_h", F.array(*[f"h{j}" for j in range(k)]).alias("mh"))


def near_duplicate_texts(
    texts: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """Pairs of texts whose shingle sets have Jaccard similarity >= ``threshold``.

    With ``bands`` x ``rows`` MinHash values a pair of similarity ``s`` becomes a
    candidate with probability ``1 - (1 - s**rows)**bands``: 0.98 at 0.8 for the
    defaults. Texts with equal sets are collapsed to one representative before banding,
    so a file copied many times makes one candidate, not a clique of them; its
    copies are then reported as pairs of similarity 1.0, which the answer
    itself contains. Only the sets of candidates are built again and compared.
    """
    members = materialize(signatures(spread(texts), bands * rows))
    reps = members.groupBy("set_h").agg(F.min(F.struct("path", "mh")).alias("rep")).select("set_h", "rep.path", "rep.mh")
    keys = F.array(*[F.xxhash64(F.slice("mh", b * rows + 1, rows)) for b in range(bands)])
    banded = reps.select("set_h", "path", F.posexplode(keys).alias("band", "key"))
    a = banded.select(F.col("set_h").alias("a"), F.col("path").alias("path_a"), "band", "key")
    b = banded.select(F.col("set_h").alias("b"), F.col("path").alias("path_b"), "band", "key")
    met = a.join(b, ["band", "key"]).filter(F.col("a") < F.col("b"))
    cand = materialize(met.select("a", "b", "path_a", "path_b").distinct())
    wanted = cand.select(F.explode(F.array("path_a", "path_b")).alias("path")).distinct()
    compared = spread(texts.join(broadcast_if_small(wanted), "path", "left_semi"), texts)
    sets = shingle_sets(compared).select("set_h", "s")
    scored = (
        cand.select("a", "b")
        .join(sets.select(F.col("set_h").alias("a"), F.col("s").alias("sa")), "a")
        .join(sets.select(F.col("set_h").alias("b"), F.col("s").alias("sb")), "b")
        .select("a", "b", F.size(F.array_intersect("sa", "sb")).cast("double").alias("common"), (F.size("sa") + F.size("sb")).alias("sizes"))
        .select("a", "b", (F.col("common") / (F.col("sizes") - F.col("common"))).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    # Pairs between representatives, expanded to their member files.
    across = (
        scored.join(members.select(F.col("set_h").alias("a"), F.col("path").alias("pa")), "a")
        .join(members.select(F.col("set_h").alias("b"), F.col("path").alias("pb")), "b")
        .select("pa", "pb", "similarity")
    )
    # Files with identical shingle sets are similar at 1.0.
    within = (
        members.select("set_h", F.col("path").alias("pa"))
        .join(members.select("set_h", F.col("path").alias("pb")), "set_h")
        .filter(F.col("pa") < F.col("pb"))
        .select("pa", "pb", F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(within)
    return both.select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "similarity"
    ).dropDuplicates(["path_a", "path_b"])


# --- editions ---------------------------------------------------------------


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest reachable node id (``label``) per node ``id``.

    ``edges`` has ``src, dst`` (either direction). Each round hangs every
    node's larger neighbours on its smallest one, then its smaller neighbours
    likewise, until each component is a star around its smallest id. Paths
    shorten by half or more in a round, so long chains take few rounds. Every
    round is materialised, so a lost executor recomputes one round.
    """
    links = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        lower = hung.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(lower.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("label"))
    return nodes.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def edition_links(raw: DataFrame, texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Edges between ids that share an identical text or a normalised title and author.

    Each group is linked as a star around its smallest id, never as all pairs.
    """
    files = raw.select(F.col("id").cast("bigint").alias("id"), F.col("_url").alias("path")).distinct()
    by_text = files.join(texts.select("path", digest().alias("h")), "path").select("h", "id").distinct()
    text_groups = by_text.groupBy("h").agg(F.min("id").alias("root"))
    text_edges = by_text.join(text_groups, "h").select(F.col("root").alias("src"), F.col("id").alias("dst"))
    dup = duplicates.select(F.explode("ids").alias("dst"), F.array_min("ids").alias("src"))
    return text_edges.unionByName(dup.select("src", "dst")).filter(F.col("src") != F.col("dst"))


def edition_components(raw: DataFrame, texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    nodes = raw.select(F.col("id").cast("bigint").alias("id")).distinct()
    labels = connected_components(nodes, edition_links(raw, texts, duplicates))
    sizes = labels.groupBy("label").agg(F.count("*").cast("int").alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def edition_to_score(raw: DataFrame, components: DataFrame, texts: DataFrame, language: str = "en") -> DataFrame:
    """The file that stands for each group of editions: ``location, title, author, files``.

    Only files in ``language`` with a text can stand for a group. Those outside
    ``/old/`` come first, then the smallest id, then the smallest path.
    ``files`` counts the group's catalogued files in any language.
    """
    texts = texts.select(F.col("path").alias("_url"), F.lit(True).alias("has_text"))
    rows = raw.join(components.select("id", "component"), "id").join(texts, "_url", "left")
    file = F.struct(F.col("_url").contains("/old/").alias("old"), "id", "_url", "title", "author")
    usable = (F.col("language") == language) & F.col("has_text")
    groups = rows.groupBy("component").agg(F.min(F.when(usable, file)).alias("file"), F.count("*").alias("files"))
    return groups.filter(F.col("file").isNotNull()).select(
        F.col("file._url").alias("location"), "file.title", "file.author", "files"
    )
