"""Repeated passages: every byte covered by a long string that stands earlier in the corpus.

A string of ``length`` bytes is repeated if the same bytes start at an earlier
place: in a document with a smaller id, or earlier in the same one. To find such
strings among all places of all documents:

1. Each string has an anchor, the 20 bytes in it with the smallest hash. Equal
   strings have equal anchors, and neighbouring strings mostly share one, so a
   few places in a hundred stand for all. Anchors found once are dropped.
2. Passages around repeated anchors meet by anchor. Anchors found very often
   are split by the whole string instead, after each task has joined equal
   strings, so that no common passage gathers in one task.
3. The suffixes of the passages that meet are sorted: by multikey quicksort,
   eight bytes at a time, to a shallow depth, and groups that still agree there
   by blind tries, which look only at the bytes where suffixes part. Suffixes
   with equal beginnings of full length are the repeats; the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.llm.arrays import PieceMemo, offsets, ranges, text_chunks

GRAM = 20
LOW = np.uint64(0xFFFFFFFF)
ODD = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20
# Anchors are looked for in so many bytes at once; this takes memory of about a hundred times their size.
ANCHOR_BYTES = 1 << 18
# Documents without an id come before all others.
FIRST = -(1 << 63)
# Passages sorted together hold about so many bytes.
SORT_BYTES = 1 << 20


@dataclass(frozen=True)
class Repeats:
    """``length`` is the shortest repeat in bytes; anchors found ``common`` times are split by whole strings."""

    length: int = 100
    common: int = 10_000
    shallow: int = 32

    def __post_init__(self):
        if self.length < 2 * GRAM or self.shallow % 8 or self.shallow > self.length:
            raise ValueError("length must be 40 or more, and shallow a multiple of 8 below it")


# --- sorting suffixes ----------------------------------------------------------


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` but the last seven, as numbers that sort like the bytes."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int, shallow: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``length`` bytes (all must lie in ``data``).

    Returns the order and, for each place in it, the number of its group of
    equal beginnings.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    words = _eight(np.concatenate([data, np.zeros(8, np.uint8)]))
    open_ = np.arange(len(starts)) if len(starts) > 1 else np.zeros(0, np.int64)

    def split(keys: np.ndarray) -> None:
        """Sort each open group by ``keys``, part it where they differ, and close groups of one."""
        nonlocal open_
        within = np.lexsort((keys, group[open_]))
        keys, order[open_] = keys[within], order[open_][within]
        old = group[open_]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (old[1:] != old[:-1])])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(keys)))
        # A group is named by the place of its first member, which keeps the order of groups.
        group[open_] = np.repeat(open_[heads], sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]

    for depth in range(0, shallow, 8):
        if len(open_):
            split(words[starts[order[open_]] + depth])
    columns = np.arange(shallow, length)
    while len(open_):
        heads = np.flatnonzero(np.concatenate([[True], group[open_][1:] != group[open_][:-1]]))
        sizes = np.diff(np.append(heads, len(open_)))
        at = starts[order[open_]]
        first = np.repeat(at[heads], sizes)
        parts = np.empty(len(at), np.int64)
        for low in range(0, len(at), 1 << 14):
            part = slice(low, low + (1 << 14))
            differ = data[at[part, None] + columns] != data[first[part, None] + columns]
            parts[part] = np.where(differ.any(axis=1), differ.argmax(axis=1) + shallow, length)
        # Where the group's trie branches first; groups that never do are equal strings.
        branch = np.repeat(np.minimum.reduceat(parts, heads), sizes)
        goes_on = branch < length
        open_, at, branch = open_[goes_on], at[goes_on], branch[goes_on]
        if len(open_):
            split(data[at + branch].astype(np.uint64))
    return order, group


def later_copies(passages: list[bytes], places: list[tuple], how: Repeats) -> Iterator[tuple[int, int, int]]:
    """Repeats among passages: (passage, first string, strings) for each run of strings that stand earlier.

    ``places`` says where each passage starts: any tuple that sorts like the
    order of documents, with the offset last. Passages at one and the same
    place are one passage.
    """
    by_place = sorted(range(len(passages)), key=places.__getitem__)
    seen: dict[bytes, int] = {}
    distinct = []
    for i in by_place:
        earlier = seen.setdefault(passages[i], i)
        if earlier == i:
            distinct.append(i)
        elif places[earlier] != places[i]:
            yield i, 0, len(passages[i]) - how.length + 1
    sizes = np.array([len(passages[i]) for i in distinct], np.int64)
    data = np.frombuffer(b"".join([passages[i] for i in distinct]), np.uint8)
    strings = sizes - how.length + 1
    starts = ranges(offsets(sizes)[:-1], strings)
    order, group = sort_suffixes(data, starts, how.length, how.shallow)
    # ``distinct`` is in order of place, so the smallest start of a group is the earliest string,
    # but for passages that overlap: the same string of a document then stands in both.
    owner = np.repeat(np.arange(len(distinct)), strings)
    inside = starts - offsets(sizes)[:-1][owner]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    repeated = np.zeros(len(starts), bool)
    ends = np.append(heads[1:], len(order))
    several = ends - heads > 1
    for head, end in zip(heads[several].tolist(), ends[several].tolist()):
        equal = order[head:end]
        where = [(*places[distinct[owner[s]]][:-1], places[distinct[owner[s]]][-1] + int(inside[s])) for s in equal]
        first = min(where)
        repeated[[s for s, place in zip(equal, where) if place != first]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    for low, high in edges.reshape(-1, 2):
        while low < high:  # a run may go over the end of a passage
            stop = min(high, int(low - inside[low] + strings[owner[low]]))
            yield distinct[owner[low]], int(inside[low]), int(stop - low)
            low = stop


# --- anchors -------------------------------------------------------------------


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text number, first string, strings, hash of the anchor."""
    part = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // ANCHOR_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    found = [_anchors(texts[low:high], length) for low, high in zip(edges, edges[1:])]
    owner = np.concatenate([each[0] + low for each, low in zip(found, edges)])
    return owner, *(np.concatenate([each[column] for each in found]) for column in (1, 2, 3))


def _anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    strings = np.maximum(sizes - length + 1, 0)
    if not strings.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    words = _eight(data)
    n = int(sizes.sum()) - GRAM + 1
    hashes = words[:n] * ODD
    for at in (8, GRAM - 8):
        hashes = ((hashes ^ (hashes >> np.uint64(29))) + words[at : at + n]) * ODD
    hashes ^= hashes >> np.uint64(32)
    width = length - GRAM + 1
    keys = np.full(-(-n // width) * width + width, ~np.uint64(0))
    keys[:n] = (hashes & ~LOW) | np.arange(n, dtype=np.uint64)
    rows = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    begins = ranges(offsets(sizes)[:-1], strings)
    smallest = (np.minimum(behind[begins], ahead[begins + width - 1]) & LOW).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), strings)
    heads = np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])]))
    first = begins[heads] - offsets(sizes)[:-1][owner[heads]]
    return owner[heads], first, np.diff(np.append(heads, len(begins))), hashes[smallest[heads]]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    PieceMemo.forget_last()
    for batch in batches:
        done = 0
        for texts in text_chunks(batch.column("text"), CHUNK):
            yield batch.slice(done, len(texts)), [text.encode() for text in texts]
            done += len(texts)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


# --- the whole table -----------------------------------------------------------


def repeated_ranges(documents: DataFrame, how: Repeats = Repeats()) -> DataFrame:
    """``doc_id, version, ranges``: the bytes of each document that repeat earlier ones.

    ``documents`` has ``doc_id, version, text``; ``version`` is a hash of both
    others, which tells apart documents that share an id. ``ranges`` lists (start, stop) pairs that may
    overlap. Documents without repeats have no row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            grams, n = np.unique(anchors(texts, how.length)[3], return_counts=True)
            yield _batch(gram=grams.view(np.int64), n=n)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _chunks(batches):
            owner, _, _, grams = anchors(texts, how.length)
            yield _by_anchor(grams.view(np.int64), np.asarray(batch["version"])[owner])

    found = documents.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    repeated = found.filter("n > 1").select("gram", (F.col("n") >= how.common).alias("common"))
    placed = documents.select("version", "text").mapInArrow(place, "gram bigint, version bigint, others array<bigint>")
    holders = F.when(F.col("others").isNull(), F.array("version")).otherwise(F.array_append("others", F.col("version")))
    kept = placed.join(repeated.hint("shuffle_hash"), "gram").select("gram", "common", F.explode(holders).alias("version"))
    marks = kept.groupBy("version").agg(
        F.collect_set("gram").alias("grams"), F.collect_set(F.when(F.col("common"), F.col("gram"))).alias("common")
    )
    marked = documents.join(marks.hint("shuffle_hash"), "version")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _chunks(batches):
            yield _passages(batch, texts, how)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            yield _compare(table, how)

    met = marked.mapInArrow(passages, "key bigint, doc_id bigint, version bigint, start bigint, stop bigint, passage binary")
    met = met.repartition("key").sortWithinPartitions("key")
    repeats = met.mapInArrow(compare, "version bigint, start bigint, stop bigint")
    return repeats.groupBy("version").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def _by_anchor(grams: np.ndarray, versions: np.ndarray) -> pa.RecordBatch:
    """One row for each anchor, with all versions that hold it, so that a common one is not sent once for each document.

    ``versions`` are in the order of the texts. ``others`` is null for an anchor of one version.
    """
    order = np.argsort(grams, kind="stable")
    grams, versions = grams[order], versions[order]
    new_gram = np.ones(len(grams), bool)
    new_gram[1:] = grams[1:] != grams[:-1]
    distinct = new_gram.copy()
    distinct[1:] |= versions[1:] != versions[:-1]
    grams, versions, new_gram = grams[distinct], versions[distinct], new_gram[distinct]
    first = np.flatnonzero(new_gram)
    sizes = np.diff(np.append(first, len(grams))) - 1
    others = pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), pa.array(versions[~new_gram]), mask=pa.array(sizes == 0))
    return _batch(gram=grams[first], version=versions[first], others=others)


def _passages(batch: pa.RecordBatch, texts: list[bytes], how: Repeats) -> pa.RecordBatch:
    """Passages around repeated anchors, by key; those known to be repeats already come without their bytes."""
    doc_ids = [FIRST if i is None else i for i in pc.struct_field(batch["row"], "doc_id").to_pylist()]
    versions = batch["version"].to_pylist()
    grams = [set(each) for each in batch["grams"].to_pylist()]
    common = [set(each) for each in batch["common"].to_pylist()]
    earliest: dict[bytes, tuple] = {}
    later: list[tuple] = []

    def add(key: int | None, place: tuple, stop: int, passage: bytes) -> None:
        other = earliest.setdefault(passage, (place, stop, key))
        if other[0] > place:
            earliest[passage] = (place, stop, key)
            later.append((*other[0], other[1]))
        elif other[0] != place:
            later.append((*place, stop))

    owner, firsts, counts, hashes = anchors(texts, how.length)
    for text, first, n, gram in zip(owner.tolist(), firsts.tolist(), counts.tolist(), hashes.view(np.int64).tolist()):
        if gram not in grams[text]:
            continue
        document, data = (doc_ids[text], versions[text]), texts[text]
        if gram not in common[text]:
            add(gram, (*document, first), first + n, data[first : first + n + how.length - 1])
            continue
        for start in range(first, first + n):
            add(None, (*document, start), start + 1, data[start : start + how.length])
    rows = [
        (xxhash.xxh64_intdigest(passage) - (1 << 63) if key is None else key, *place, stop, passage)
        for passage, (place, stop, key) in earliest.items()
    ]
    # Known repeats only pass through: joined where they touch, and spread by place.
    joined: list[list[int]] = []
    for doc_id, version, start, stop in sorted(later):
        if joined and joined[-1][:2] == [doc_id, version] and start <= joined[-1][3]:
            joined[-1][3] = max(stop, joined[-1][3])
        else:
            joined.append([doc_id, version, start, stop])
    rows += [(version ^ start, doc_id, version, start, stop, None) for doc_id, version, start, stop in joined]
    columns = list(zip(*rows)) or [[]] * 6
    names = ["key", "doc_id", "version", "start", "stop", "passage"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "passage" else pa.int64()) for n, c in zip(names, columns)], names)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of some size that never part a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for low in range(0, len(batch), 2000):
            part = batch.slice(low, 2000)
            keys = np.asarray(part["key"])
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and sum(each.nbytes for each in held) > SORT_BYTES and (cut or held[-1]["key"][-1].as_py() != keys[0]):
                yield pa.Table.from_batches([*held, part.slice(0, cut)])
                held, part = [], part.slice(cut)
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _compare(table: pa.Table, how: Repeats) -> pa.RecordBatch:
    known = table.filter(pc.is_null(table["passage"]))
    rows = [(v, start, stop - 1 + how.length) for v, start, stop in zip(*(known[c].to_pylist() for c in ("version", "start", "stop")))]
    table = table.filter(pc.is_valid(table["passage"]))
    keys = np.asarray(table["key"])
    if len(keys):
        # A passage alone with its key repeats nothing.
        _, where, n = np.unique(keys, return_inverse=True, return_counts=True)
        table = table.filter(pa.array(n[where] > 1))
    places = list(zip(*(table[c].to_pylist() for c in ("doc_id", "version", "start"))))
    for i, first, n in later_copies(table["passage"].to_pylist(), places, how):
        _, version, start = places[i]
        rows.append((version, start + first, start + first + n - 1 + how.length))
    columns = list(zip(*rows)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["version", "start", "stop"])


def cut(text: Column, ranges_: Column) -> Column:
    """``struct<kept binary, n_removed bigint, n_spans bigint>``: a text's UTF-8 bytes without ``ranges_``."""

    @F.arrow_udf("struct<kept binary, n_removed bigint, n_spans bigint>")
    def without(column: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, counts = [], [], []
        for text, pairs in zip(column, spans):
            data = (text.as_py() or "").encode()
            parts, end, gone, n = [], 0, 0, 0
            for start, stop in sorted((pair["start"], pair["stop"]) for pair in pairs.as_py() or []):
                if start > end or not n:
                    parts.append(data[end:start])
                    n, gone, end = n + 1, gone + stop - start, stop
                elif stop > end:
                    gone, end = gone + stop - end, stop
            kept.append(b"".join(parts) + data[end:])
            removed.append(gone)
            counts.append(n)
        arrays = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())]
        return pa.StructArray.from_arrays(arrays, ["kept", "n_removed", "n_spans"])

    return without(text, ranges_)


def remove_repeats(documents: DataFrame, how: Repeats = Repeats()) -> DataFrame:
    """Add ``kept, n_removed, n_spans`` to every row of ``documents`` (doc_id, text, ...).

    Columns of these names are replaced. Null and empty texts keep no bytes.
    Rows equal in id and text count as one document. Rows without an id come
    before all others.
    """
    documents = documents.drop("kept", "n_removed", "n_spans")
    keyed = documents.select(
        F.struct(*(c for c in documents.columns if c != "text")).alias("row"),
        "text",
        F.xxhash64("doc_id", "text").alias("version"),
    )
    found = repeated_ranges(keyed, how)
    joined = keyed.join(found.hint("shuffle_hash"), "version", "left")
    result = joined.select("row", "text", cut(F.col("text"), F.col("ranges")).alias("cut"))
    return result.select("row.*", "text", "cut.*").select(*documents.columns, "kept", "n_removed", "n_spans")
