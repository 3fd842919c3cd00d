"""Easier books with the most similar wording.

A word weighs as often as it occurs in a book, times the logarithm of how rare
it is among the books; two books are as similar as the cosine of their weights.
The most similar books often share no telling word, only many ordinary ones, so
short lists of the books that use a word most would miss them. Every book is
therefore compared with every easier one:

1. Books are ordered by grade and packed into blocks of about ``BLOCK_CHARS``
   characters of text, each a single row that holds the counts of its words.
2. Each pair of blocks is a task of its own, which keeps the best alternatives
   of every book in the first block. Blocks without easy enough books are skipped.

The comparisons grow with the square of the number of books. Memory does not
grow, as a task holds two blocks, and each block is shuffled once, not once for
every block that it meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legible.operators.copies import shingle_tokens
from legible.operators.lineage import materialize

BLOCK_CHARS = 1 << 25
# Books of a block that are compared at once.
ROWS = 256
# Words that at least this share of the pairs of books have in common are compared as matrices.
DENSE = 0.001
LEVELS = 5
GRADE_BINS = 2**LEVELS

PACKED = """low double, high double, ids array<string>, grades array<double>, starts array<int>,
    words array<int>, counts array<int>, vocabulary array<bigint>, having array<int>"""


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all ``id, grade, tokens``: the counts of book ``i`` are those from ``starts[i]`` to ``starts[i + 1]``.

    Books are in the order of their ids. ``words`` are places in ``vocabulary``, and ``having`` counts each word's books.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    tokens = table["tokens"].combine_chunks()
    ids, first, book = np.unique(table["id"].to_numpy().astype(object), return_index=True, return_inverse=True)
    grades = table["grade"].to_numpy()[first]
    vocabulary, word = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(book, tokens.value_lengths().to_numpy())
    used, counts = np.unique(owner * max(len(vocabulary), 1) + word, return_counts=True)
    owner, words = np.divmod(used, max(len(vocabulary), 1))
    known = grades[~np.isnan(grades)]
    row = {
        "low": known.min() if len(known) else None,
        "high": known.max() if len(known) else None,
        "ids": ids,
        "grades": grades,
        "starts": np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32),
        "words": words.astype(np.int32),
        "counts": counts.astype(np.int32),
        "vocabulary": vocabulary,
        "having": np.bincount(words, minlength=len(vocabulary)).astype(np.int32),
    }
    columns = [pa.array([v]) if v is None or np.isscalar(v) else pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for v in row.values()]
    yield pa.RecordBatch.from_arrays(
        [c.cast(pa.float64()) if name in ("low", "high") else c for name, c in zip(row, columns)], names=list(row)
    )


def packed_books(texts: DataFrame, blocks: int) -> DataFrame:
    """``id, grade, value`` in so many rows of books with neighbouring grades; ``spread`` has the number of all books with each word."""
    tokens = F.coalesce(F.transform(shingle_tokens(F.col("value")), lambda t: F.xxhash64(t)), F.array().cast("array<bigint>"))
    ordered = texts.repartitionByRange(blocks, "grade", "id").coalesce(blocks).select("id", "grade", tokens.alias("tokens"))
    packed = materialize(ordered.mapInArrow(_pack, PACKED).withColumn("block", F.monotonically_increasing_id()))
    words = packed.select("block", F.posexplode(F.arrays_zip("vocabulary", "having")).alias("place", "word"))
    books = F.sum("word.having").over(Window.partitionBy("word.vocabulary")).cast("int")
    spread = words.select("block", F.struct("place", books.alias("books")).alias("word")).groupBy("block").agg(
        F.transform(F.array_sort(F.collect_list("word")), lambda w: w["books"]).alias("spread")
    )
    # No more parts than blocks, as each pair of parts is a task.
    return packed.join(spread, "block").repartitionByRange(blocks, "block").coalesce(blocks)


class Block(NamedTuple):
    """Books with the weights of their words, each book's a vector of length 1."""

    ids: np.ndarray
    grades: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    vocabulary: np.ndarray
    having: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar, books: int) -> Block:
        ids, grades, starts, words, counts, vocabulary, having, spread = (
            row[name].values.to_numpy(zero_copy_only=False)
            for name in ("ids", "grades", "starts", "words", "counts", "vocabulary", "having", "spread")
        )
        weights = counts * np.log(books / spread)[words]
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        length = np.sqrt(np.bincount(owner, weights * weights, minlength=len(ids)))
        return cls(ids, grades, starts, words, weights / np.where(length > 0, length, 1)[owner], vocabulary, having)

    def among(self, places: np.ndarray, size: int) -> Block:
        """Only the words at ``places`` of the vocabulary, numbered anew in that order."""
        number = np.full(len(self.vocabulary), -1)
        number[places] = np.arange(size)
        words = number[self.words]
        kept = words >= 0
        starts = np.concatenate([[0], np.cumsum(kept)])[self.starts]
        return self._replace(starts=starts, words=words[kept], weights=self.weights[kept], having=self.having[places])

    def matrix(self, start: int, stop: int, column: np.ndarray, columns: int) -> np.ndarray:
        """The weights of some books for the words that have a column."""
        part = slice(self.starts[start], self.starts[stop])
        place = column[self.words[part]]
        owner = np.repeat(np.arange(stop - start), np.diff(self.starts[start : stop + 1]))
        out = np.zeros((stop - start, columns), np.float32)
        out[owner[place >= 0], place[place >= 0]] = self.weights[part][place >= 0]
        return out


def _nearest(scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``best`` positive scores of each row; of those equal to the last, the first in order."""
    last = np.partition(scores, -best, axis=1)[:, -best, None] if scores.shape[1] > best else np.zeros((len(scores), 1), scores.dtype)
    row, column = np.nonzero((scores > 0) & (scores >= last * (1 - 1e-5)))
    equal = scores[row, column] <= last[row, 0] * (1 + 1e-5)
    place = np.cumsum(equal) - 1
    before = np.concatenate([[0], np.cumsum(equal)])[np.searchsorted(row, row)]
    kept = ~equal | (place - before < best)
    return row[kept], column[kept]


def compare_blocks(asking: Block, easier: Block, easier_by: float, best: int) -> Iterator[tuple[str, str, float]]:
    """For each book of ``asking`` the ``best`` most similar ones of ``easier`` that are easy enough, with their similarity."""
    shared, a, b = np.intersect1d(asking.vocabulary, easier.vocabulary, assume_unique=True, return_indices=True)
    asking, easier = asking.among(a, len(shared)), easier.among(b, len(shared))
    n = len(easier.ids)
    dense = asking.having.astype(float) * easier.having >= DENSE * len(asking.ids) * n
    column = np.where(dense, np.cumsum(dense) - 1, -1)
    common = easier.matrix(0, n, column, dense.sum()).T

    # The books that have each word, for the words without a column.
    order = np.argsort(easier.words, kind="stable")
    holder, held = np.repeat(np.arange(n), np.diff(easier.starts))[order], easier.weights[order]
    begin = np.searchsorted(easier.words[order], np.arange(len(shared) + 1))

    weight_of = np.zeros(len(shared))
    for start in range(0, len(asking.ids), ROWS):
        stop = min(start + ROWS, len(asking.ids))
        allowed = easier.grades <= asking.grades[start:stop, None] - easier_by
        if not allowed.any():
            continue
        part = slice(asking.starts[start], asking.starts[stop])
        rare = ~dense[asking.words[part]]
        words, weights = asking.words[part][rare], asking.weights[part][rare]
        owner = np.repeat(np.arange(stop - start), np.diff(asking.starts[start : stop + 1]))[rare]
        times = begin[words + 1] - begin[words]
        met = np.arange(times.sum()) + np.repeat(begin[words] - np.cumsum(times) + times, times)
        scores = np.bincount(np.repeat(owner * n, times) + holder[met], np.repeat(weights, times) * held[met], minlength=(stop - start) * n)
        scores = scores.reshape(stop - start, n).astype(np.float32) + asking.matrix(start, stop, column, dense.sum()) @ common
        last = -1
        for i, j in zip(*_nearest(np.where(allowed, scores, 0), best)):
            if i != last:
                weight_of[:] = 0
                own = slice(asking.starts[start + i], asking.starts[start + i + 1])
                weight_of[asking.words[own]] = asking.weights[own]
                last = i
            other = slice(easier.starts[j], easier.starts[j + 1])
            products = weight_of[easier.words[other]] * easier.weights[other]
            # Without zeros, copies of a book in different blocks get the same sum.
            yield asking.ids[start + i], easier.ids[j], products[products > 0].sum()


def _ranges_holding(share: Column) -> Column:
    """The ranges of a binary tree over ``GRADE_BINS`` shares (root 1, children 2i and 2i+1) that hold a share."""
    return F.array(*[F.shiftright(share + GRADE_BINS, level) for level in range(LEVELS + 1)])


def _ranges_up_to(share: Column) -> Column:
    """The fewest ranges that together hold the shares from 0 to ``share``."""
    end = share + 1
    each = [
        F.when(F.shiftright(end, level) % 2 == 1, F.lit(GRADE_BINS >> level) + F.shiftright(end, level) - 1)
        for level in range(LEVELS + 1)
    ]
    return F.filter(F.array(*each), lambda r: r.isNotNull())


def easier_similar_books(texts: DataFrame, grades: DataFrame, easier_by: float = 2.0, best: int = 3) -> DataFrame:
    """``id, rank, similar_id, similarity``: the ``best`` books with similar wording that are easier by ``easier_by`` grades or more.

    ``texts`` has ``id, value`` and ``grades`` has ``id, grade_level``, one row for each book.
    Ties go to the smaller id. Books without an id are left out. Books without words or without an easier book that shares one have no row.
    """
    texts = texts.filter(F.col("id").isNotNull())
    books, chars = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("value")), F.lit(0))).first()
    graded = texts.join(grades.select("id", F.col("grade_level").alias("grade")), "id", "left")
    packed = packed_books(graded, chars // BLOCK_CHARS + 1)
    asking, easier = packed.select(F.struct("*").alias("asking")), packed.select(F.struct("*").alias("easier"))
    met = asking.join(easier.hint("shuffle_replicate_nl"), F.col("easier.low") <= F.col("asking.high") - easier_by)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["asking"], batch["easier"]):
                found = list(compare_blocks(Block.read(a, books), Block.read(b, books), easier_by, best))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.float64()))]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "similar_id", "similarity"])

    compared = met.mapInArrow(compare, "id string, similar_id string, similarity double")
    nearest = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    ranked = compared.filter(F.col("similarity") > 0).withColumn("rank", F.row_number().over(nearest))
    return ranked.filter(F.col("rank") <= best).select("id", "rank", "similar_id", "similarity")
