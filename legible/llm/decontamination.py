"""Benchmark leaks: test items that stand in training documents, word for word or edited.

A first reading of the corpus counts how often it holds each triple of neighbouring
words of an item. Those that are rare for the item become its seeds. Wherever a
document holds a seed, the passage around it is aligned with the item
(Smith-Waterman over words), and the score says how much of the item is there.

Rare is meant loosely: a triple counts if it is at most ``spread`` times as frequent
as the item's rarer ones. An edited copy has lost some triples, and if the original
is in the corpus too, those that it still has are the more frequent ones.

Items are matched in blocks of bounded size; each block is sent to all tasks,
and every whole document is read against it, twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legible.llm.arrays import HashTable, offsets, ranges, text_chunks

WORDS = 3
# ASCII punctuation counts as blank. The zero byte stays: as a word, it stands between texts.
BLANKS = bytes(b if b >= 128 or b == 0 or chr(b).isalnum() else 32 for b in range(256))
BETWEEN, BETWEEN_CODE = "\n\0\n", -2


@dataclass(frozen=True)
class Matching:
    """``least_score`` is the part of an item that must be found.

    Found words count 1, other words and gaps -``penalty``.
    ``block_bytes`` bounds the item text that is matched at once. Triples found more
    than ``spread`` times as often as an item's rarest quarter are no seeds. Items of
    ``short`` words or more need two seeds in a passage.
    """

    least_score: float = 0.6
    penalty: float = 0.5
    spread: int = 8
    short: int = 20
    block_bytes: int = 8 << 20


def words(text: str) -> list[bytes]:
    return text.lower().encode().translate(BLANKS).split()


def align(item: np.ndarray, passage: np.ndarray, penalty: float) -> tuple[float, int, int]:
    """Best local alignment: its score, and the first and last word of the passage in it."""
    places = np.arange(len(passage) + 1)
    fall = penalty * places
    row, begin = np.zeros(len(places)), places.copy()
    best = (0.0, 0, 0)
    for word in item:
        across = row[:-1] + np.where(passage == word, 1.0, -penalty)
        down = row[1:] - penalty
        value = np.concatenate([[0.0], np.maximum(np.maximum(across, down), 0.0)])
        start = np.concatenate([[0], np.where(across >= down, begin[:-1], begin[1:])])
        start = np.where(value > 0, start, places)
        # Gaps in the item: the best earlier place, less the distance.
        lifted = value + fall
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), places, 0))
        row, begin = lifted[source] - fall, start[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (float(row[at]), int(begin[at]), at)
    return best


class Items:
    """A block of test items, with a number for each of their words and triples."""

    def __init__(self, rows: list[tuple[int, str]]):
        self._codes: dict[bytes, int] = {b"\0": BETWEEN_CODE}
        code = lambda word: self._codes.setdefault(word, len(self._codes))
        self.ids = [item_id for item_id, _ in rows]
        self.words = [np.fromiter(map(code, words(text)), np.int64) for _, text in rows]
        keys = [self._keys(item) for item in self.words]
        triples, numbers = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_inverse=True)
        self._table = HashTable(triples, np.arange(len(triples)))
        # Where each triple stands: items and places in them, in order of the triples.
        order = np.argsort(numbers, kind="stable")
        sizes = np.array([len(each) for each in keys], np.int64)
        self._items = np.repeat(np.arange(len(keys)), sizes)[order]
        self._places = order - offsets(sizes)[self._items]
        self._ends = offsets(np.bincount(numbers, minlength=len(triples)))
        self.n_triples = len(triples)
        self._lengths = np.array([len(item) for item in self.words], np.int64)
        self._places_of: dict[int, dict[int, int]] = {}

    def choose_seeds(self, counts: np.ndarray, spread: int) -> None:
        """Keep only triples that are rare for their item, by how often the corpus holds each triple."""
        triple = np.repeat(np.arange(self.n_triples), np.diff(self._ends))
        found = counts[triple]
        order = np.lexsort((found, self._items))
        order = order[found[order] > 0]
        sizes = np.bincount(self._items[order], minlength=len(self.ids))
        first = offsets(sizes)[:-1]
        limits = np.zeros(len(sizes), np.int64)
        held = sizes > 0
        limits[held] = spread * found[order][(first + sizes // 4)[held]]
        kept = (found > 0) & (found <= limits[self._items])
        self._items, self._places = self._items[kept], self._places[kept]
        self._ends = offsets(np.bincount(triple[kept], minlength=self.n_triples))

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        """A number for each triple of neighbouring words; -1 where a word is in no item."""
        if len(codes) < WORDS:
            return np.zeros(0, np.int64)
        first, second, third = codes[:-2], codes[1:-1], codes[2:]
        with np.errstate(over="ignore"):
            mixed = ((first * 0x1F3D5B79 + second) * 0x2545F491 + third) & np.int64((1 << 62) - 1)
        return np.where((first < 0) | (second < 0) | (third < 0), -1, mixed)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Word codes of a document (-1: in no item), and the triple at each place (-1: in no item)."""
        codes = np.fromiter(map(self._codes.get, words(text), repeat(-1)), np.int64)
        keys = self._keys(codes)
        triples = np.full(len(keys), -1, np.int64)
        at = np.flatnonzero(keys >= 0)
        triples[at] = self._table.get(keys[at])
        return codes, triples

    def read_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``read`` for many texts at once, with a code of its own between them."""
        return self.read(BETWEEN.join(text.replace("\0", " ") for text in texts))

    def with_seeds(self, texts: list[str]) -> np.ndarray:
        """Which texts hold a seed of an item."""
        codes, triples = self.read_all(texts)
        places = np.flatnonzero(triples >= 0)
        places = places[np.diff(self._ends)[triples[places]] > 0]
        return np.unique(np.searchsorted(np.flatnonzero(codes == BETWEEN_CODE), places))

    def _in_order(self, item: int, passage: np.ndarray) -> int:
        """How many words of an item stand in the passage in the same order, at most (longest common subsequence, by bits)."""
        if item not in self._places_of:
            self._places_of[item] = defaultdict(int)
            for place, word in enumerate(self.words[item].tolist()):
                self._places_of[item][word] |= 1 << place
        places, size = self._places_of[item], len(self.words[item])
        free = full = (1 << size) - 1
        for word in passage.tolist():
            if word in places:
                met = free & places[word]
                free = (free + met | free - met) & full
        return size - free.bit_count()

    def leaks(self, text: str, how: Matching) -> Iterator[tuple[int, float, int, int]]:
        """Items found in a text: item id, score, first word, words; the best place of each item."""
        codes, triples = self.read(text)
        places = np.flatnonzero(triples >= 0)
        seeds = triples[places]
        sizes = np.diff(self._ends)[seeds]
        hits = ranges(self._ends[seeds], sizes)
        items, starts = self._items[hits], np.repeat(places, sizes) - self._places[hits]
        lengths = self._lengths[items]
        near = lengths // 8 + 1
        # As many words as can be added to the item before it scores too little.
        slack = near + ((1 - how.least_score) * lengths / how.penalty).astype(np.int64)
        # A single seed is a common phrase, unless the item is short.
        order = np.lexsort((starts, items))
        close = (np.diff(items[order]) == 0) & (np.diff(starts[order]) <= slack[order[1:]])
        paired = lengths < how.short
        paired[order[1:]] |= close
        paired[order[:-1]] |= close
        tried: dict[int, list[int]] = defaultdict(list)
        best: dict[int, tuple[float, int, int]] = {}
        good = np.flatnonzero(paired)
        for item, start, near, slack in zip(*(each[good].tolist() for each in (items, starts, near, slack))):
            target = self.words[item]
            if any(abs(start - other) <= near for other in tried[item][-4:]):
                continue
            tried[item].append(start)
            low = max(0, start - slack)
            passage = codes[low : start + len(target) + slack]
            if self._in_order(item, passage) < how.least_score * len(target):
                continue  # no alignment can score enough
            score, first, last = align(target, passage, how.penalty)
            score /= len(target)
            if score >= how.least_score and score > best.get(item, (0.0,))[0]:
                best[item] = (score, low + first, last - first)
        for item, (score, first, size) in best.items():
            yield self.ids[item], score, first, size


SCHEMA = "doc_id bigint, item_id bigint, score double, first_word bigint, n_words bigint"


def find_leaks(documents: DataFrame, benchmark: DataFrame, how: Matching = Matching()) -> DataFrame:
    """Test items (item_id, text) that stand in ``documents`` (doc_id, text), one row for each pair.

    ``score`` is the part of the item that is found, less what was changed;
    ``first_word`` and ``n_words`` say where. Null texts hold nothing, and items
    of fewer than three words are never found.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(-(-size // how.block_bytes))
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        known = Items([tuple(row) for row in part.sort("item_id", "text").collect()])
        known.choose_seeds(_count_triples(texts, known), how.spread)
        found.append(_leaks_of_block(texts, known, how))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], SCHEMA)


def _count_triples(texts: DataFrame, items: Items) -> np.ndarray:
    """How often the texts hold each triple of the items. What comes back is bounded by the block of items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(items.n_triples, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                _, triples = items.read_all(chunk)
                counts += np.bincount(triples[triples >= 0], minlength=len(counts))
        found = np.flatnonzero(counts)
        for start in range(0, len(found), 10_000):
            part = found[start : start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["triple", "n"])

    summed = texts.select("text").mapInArrow(count, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(items.n_triples, np.int64)
    counts[summed.column("triple").to_numpy()] = summed.column("n").to_numpy()
    return counts


def _leaks_of_block(texts: DataFrame, items: Items, how: Matching) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in text_chunks(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(done, len(chunk)).to_pylist()
                done += len(chunk)
                rows = [(doc_ids[i], *leak) for i in items.with_seeds(chunk) for leak in items.leaks(chunk[i], how)]
                columns = list(zip(*rows)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                names = ["doc_id", "item_id", "score", "first_word", "n_words"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.mapInArrow(match, SCHEMA)
