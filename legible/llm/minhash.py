"""Near copies: weighted MinHash signatures by darts, met in bands.

A text is the weighted set of its five-word shingles; a shingle found n times
has weight n. Each unit of weight is a region at which darts arrive at random
times that depend on the shingle alone, so equal regions of two texts get equal
darts. A dart falls on one of the coordinates, and the earliest dart of each
makes the signature: two signatures agree in a coordinate with the probability
that is the texts' weighted Jaccard similarity. Only the earliest darts are
thrown, about ``k log k`` for a text of any length.

Texts whose signatures agree in all coordinates of a band are compared, in large
bands first with the band's leader. That puts most of a group into one class. The
texts of a large band that are still in different classes are then compared in
blocks, each within one task, so that no group is expanded into a row for each pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.llm.arrays import PieceMemo, offsets, ranges, text_chunks
from legible.operators.copies import connected_components
from legible.plans.workspace import output_dir

SHINGLE = 5
# Text signed at once. Darts take many times its size, and several workers share an executor's memory.
CHUNK_BYTES = 256 << 10
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Matching:
    """Texts of ``similarity`` or more are near copies.

    A pair of similarity s shares one of ``bands`` bands of ``rows`` coordinates
    with probability 1 - (1 - s**rows)**bands: 0.9999 at 0.8. Signatures alone
    decide unless their estimate is within ``margin`` of ``similarity``; then
    the whole texts are compared. Bands of up to ``small`` texts compare all
    pairs at once, larger ones in blocks of about ``block_bytes`` of text.
    """

    similarity: float = 0.8
    bands: int = 24
    rows: int = 5
    margin: float = 0.12
    small: int = 8
    block_bytes: int = 8 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_words = PieceMemo(
    lambda words: (
        np.ones(len(words), np.int64),
        np.fromiter((xxhash.xxh64_intdigest(word) for word in words), np.uint64, len(words)).view(np.int64),
    )
)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle unit; the n-th equal shingle of a text has a hash of its own.

    A text of fewer than five words has one shingle of all its words.
    """
    counts, words = _words.get([text.lower().split() for text in texts])
    words = np.concatenate([words.view(np.uint64), np.zeros(SHINGLE, np.uint64)])
    units = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    rows = np.repeat(np.arange(len(texts)), units)
    at = ranges(offsets(counts)[:-1], units)
    ends = offsets(counts)[1:][rows]
    hashes = np.zeros(len(at), np.uint64)
    for place in range(SHINGLE):
        hashes = _mix(hashes + STEP) + np.where(at + place < ends, words[at + place], np.uint64(0))
    keys = _mix(hashes ^ _mix(rows.astype(np.uint64) + STEP))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    copy = np.empty(len(keys), np.uint64)
    copy[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return rows, _mix(hashes + copy * STEP)


def signatures(n: int, rows: np.ndarray, units: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each coordinate for ``n`` texts; zeros for texts without units."""
    out = np.zeros((n, size), np.uint32)
    weight = np.bincount(rows, minlength=n)
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        here = open_[rows]
        text, dart = rows[here], units[here]
        time, thrown = np.zeros(len(text)), []
        while len(text):
            dart = _mix(dart + STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            soon = time <= until[text]
            text, dart, time = text[soon], dart[soon], time[soon]
            thrown.append((text, dart, time))
        text, dart, time = (np.concatenate(part) for part in zip(*thrown))
        late_first = np.argsort(-time, kind="stable")
        place = text * size + (_mix(dart ^ STEP) % np.uint64(size)).astype(np.int64)
        found = np.zeros(n * size, np.uint32)
        found[place[late_first]] = (dart[late_first] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        found = found.reshape(n, size)
        done = open_ & found.all(axis=1)
        out[done] = found[done]
        open_ &= ~done
        until = until * 2
    return out


def sign(text: Column, how: Matching = Matching()) -> Column:
    """``struct<signature array<int>, bands array<bigint>>`` of whole texts; null for texts without words."""
    size = how.bands * how.rows

    @F.arrow_udf("struct<signature array<int>, bands array<bigint>>")
    def signed(column: pa.Array) -> pa.Array:
        parts = [signatures(len(texts), *shingles(texts), size) for texts in text_chunks(column, CHUNK_BYTES)]
        table = np.concatenate([np.zeros((0, size), np.uint32), *parts])
        keys = np.zeros((len(table), how.bands), np.uint64) + np.arange(how.bands, dtype=np.uint64)
        for row in range(how.rows):
            keys = _mix(keys + STEP) + table[:, row :: how.rows]
        lists = [
            pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * width, pa.int32()), pa.array(values.ravel()))
            for width, values in ((size, table.view(np.int32)), (how.bands, keys.view(np.int64)))
        ]
        empty = pa.array(~table.any(axis=1))
        return pa.StructArray.from_arrays(lists, ["signature", "bands"], mask=empty)

    return signed(text)


def similarity(one: Column, other: Column) -> Column:
    """Weighted Jaccard similarity (``double``) of the shingles of two whole texts."""

    @F.arrow_udf("double")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            rows, units = shingles([a or "", b or ""])
            common = len(np.intersect1d(units[rows == 0], units[rows == 1], assume_unique=True))
            out.append(common / max(1, len(units) - common))
        return pa.array(out, pa.float64())

    return similar(one, other)


def _stored(df: DataFrame) -> DataFrame:
    """Write a table once to the shared folder, so that later steps and lost executors read it from there."""
    path = output_dir(df.sparkSession, "near_copies", uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_copies(documents: DataFrame, how: Matching = Matching()) -> DataFrame:
    """The class of near copies of every document: ``doc_id, class_id, n_links``.

    ``documents`` has ``doc_id, text``. Classes are the components of all links
    found, named by their smallest ``doc_id``; ``n_links`` counts a document's
    links that were compared. Documents without words, and those without an id,
    are each a class of their own.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    signed = texts.select("doc_id", sign(F.col("text"), how).alias("s"))
    signed = _stored(signed.select("doc_id", F.xxhash64("s.signature").alias("same"), "s.*").filter("doc_id is not null"))
    # Texts with equal signatures go on as one.
    equal = signed.filter("signature is not null").groupBy("same").agg(F.min("doc_id").alias("id"))
    leaders = signed.join(equal, "same").filter("doc_id = id").select("id", "signature", "bands").dropDuplicates(["id"])
    members = leaders.select("id", F.explode("bands").alias("band"))
    links = _stored(_links(_candidates(members, how), leaders.select("id", "signature"), texts, how))
    classes = connected_components(leaders.select("id"), links)
    links = links.unionByName(_stored(_links_between_classes(members, classes, texts, how)))
    copies = signed.filter("signature is not null").join(equal, "same").select(F.col("doc_id").alias("src"), F.col("id").alias("dst"))
    links = links.select("src", "dst").unionByName(copies.filter("src != dst"))
    classes = connected_components(signed.select(F.col("doc_id").alias("id")), links)
    degree = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    found = classes.join(degree, "id", "left").select(F.col("id").alias("doc_id"), F.col("label").alias("class_id"), "n_links")
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id")).join(found, "doc_id", "left").fillna(0, ["n_links"])


def _candidates(members: DataFrame, how: Matching) -> DataFrame:
    """Pairs (src < dst) to compare, from ``members`` (id, band).

    A band's leader is the text that shares its bands with most others: in a
    group of copies with different edits, that is the one closest to all.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = _stored(members.join(sizes, "band"))
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    ranked = shared.join(company, "id").select("band", "n", "id", F.struct("company", (-F.col("id")).alias("order")).alias("rank"))
    first = ranked.groupBy("band").agg(F.max("rank").alias("rank")).select("band", (-F.col("rank.order")).alias("other"))
    with_leader = ranked.join(first, "band").select("id", "other")
    small = shared.filter(F.col("n") <= how.small)
    groups = small.groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    among = groups.select(F.posexplode("ids").alias("place", "id"), "ids").select(
        "id", F.explode(F.slice("ids", F.col("place") + 2, F.lit(how.small))).alias("other")
    )
    pairs = with_leader.unionByName(among).filter("id != other")
    return pairs.select(F.least("id", "other").alias("src"), F.greatest("id", "other").alias("dst")).distinct()


def _links(pairs: DataFrame, leaders: DataFrame, texts: DataFrame, how: Matching) -> DataFrame:
    """The pairs that are similar enough."""
    for side in ("src", "dst"):
        pairs = pairs.join(leaders.select(F.col("id").alias(side), F.col("signature").alias(f"{side}_signature")), side)
    agree = F.size(F.filter(F.zip_with("src_signature", "dst_signature", lambda a, b: a == b), lambda same: same))
    guessed = _stored(pairs.select("src", "dst", (agree / (how.bands * how.rows)).alias("guess")))
    sure = guessed.filter(F.col("guess") >= how.similarity + how.margin).select("src", "dst")
    unsure = guessed.filter(F.abs(F.col("guess") - how.similarity) < how.margin).select("src", "dst")
    for side in ("src", "dst"):
        unsure = unsure.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
    exact = unsure.filter(similarity(F.col("src_text"), F.col("dst_text")) >= how.similarity)
    return sure.unionByName(exact.select("src", "dst")).distinct()


def _links_between_classes(members: DataFrame, classes: DataFrame, texts: DataFrame, how: Matching) -> DataFrame:
    """Links that join the ``classes`` (id, label) wherever similar texts of a large band are in different ones.

    Of two such texts, one at least is outside the band's largest class. Those
    texts, in blocks, meet all texts of the band, in blocks too.
    """
    large = members.groupBy("band").agg(F.count("*").alias("n")).filter(F.col("n") > how.small).select("band")
    inside = members.join(large, "band").join(classes, "id")
    sizes = inside.groupBy("band", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("classes"))
    main = main.filter("classes > 1").select("band", F.col("main.label").alias("main"))
    apart = _stored(inside.join(main, "band").select("band", "id", "label", (F.col("label") != F.col("main")).alias("outside")))
    wanted = texts.withColumnRenamed("doc_id", "id").join(apart.select("id").distinct(), "id")
    wanted = _stored(wanted.withColumn("bytes", F.octet_length("text")))
    blocks = lambda size: F.ceil(F.greatest(size, F.lit(1)) / how.block_bytes).cast("int")
    weights = apart.join(wanted.select("id", "bytes"), "id").groupBy("band")
    weights = weights.agg(
        blocks(F.sum("bytes")).alias("blocks"), blocks(F.sum(F.when(F.col("outside"), F.col("bytes")))).alias("outer_blocks")
    )
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    numbers = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    meets = F.transform(numbers("outer_blocks"), lambda other: F.struct(block("blocks").alias("block"), other.alias("outer")))
    met = F.transform(numbers("blocks"), lambda other: F.struct(other.alias("block"), block("outer_blocks").alias("outer")))
    cells = F.when(F.col("outside"), F.array_union(meets, met)).otherwise(meets)
    dealt = apart.join(weights, "band").select("band", "id", "label", "outside", F.explode(cells).alias("cell"))

    def compare(cell: pa.Table) -> pa.Table:
        ids = cell.column("id").to_numpy()
        found = joining_pairs(
            cell.column("text").combine_chunks(), cell.column("label").to_numpy(), cell.column("outside").to_numpy(), how.similarity
        )
        one, other = ids[found[:, 0]], ids[found[:, 1]]
        return pa.table({"src": np.minimum(one, other), "dst": np.maximum(one, other)})

    dealt = dealt.join(wanted.select("id", "text"), "id")
    return dealt.groupBy("band", "cell").applyInArrow(compare, "src bigint, dst bigint").distinct()


def joining_pairs(texts: pa.Array, labels: np.ndarray, outside: np.ndarray, least: float) -> np.ndarray:
    """Pairs of similar texts that join all classes they can, from comparing each text ``outside`` with all others."""
    parts, done = [], 0
    for chunk in text_chunks(texts):
        rows, units = shingles(chunk)
        parts.append((rows + done, units))
        done += len(chunk)
    rows, units = (np.concatenate(part) for part in zip(*parts))
    _, units = np.unique(units, return_inverse=True)
    sizes, holders = np.bincount(rows, minlength=done), np.bincount(units)
    begin, first = offsets(sizes), offsets(holders)
    holding = rows[np.argsort(units, kind="stable")]
    labels, found = labels.copy(), []
    for text in np.flatnonzero(outside):
        own = units[begin[text] : begin[text + 1]]
        own = own[holders[own] > 1]
        if len(own) < least * sizes[text] or (labels == labels[text]).all():
            continue  # too much of it is in no other text, or nothing is left to join
        common = np.bincount(holding[ranges(first[own], holders[own])], minlength=done)
        for other in np.flatnonzero(common / np.maximum(1, sizes[text] + sizes - common) >= least):
            if labels[other] != labels[text]:
                found.append((text, other))
                labels[labels == labels[other]] = labels[text]
    return np.array(found, np.int64).reshape(-1, 2)
