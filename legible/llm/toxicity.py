"""Toxicity by a factorisation machine over hashed terms.

A document is the set of its terms: its words and the beginnings of its words,
which inflected forms share. Terms are hashed to a fixed number of slots. Each
slot has a weight and a short vector; the score adds the weights of all terms
and the inner products of all pairs of vectors, so that two terms together can
count for more, or less, than each does alone.

Training takes a bounded sample of the labelled documents, in one task; scoring
reads every whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.llm.arrays import PieceMemo, offsets, text_chunks

SLOTS = 1 << 18
PREFIXES = (4, 5)
PUNCTUATION = ".,;:!?\"'()[]"


@dataclass(frozen=True)
class Training:
    """``sample`` bounds the documents that training reads; the other fields set how it fits.

    Terms take part if ``least_documents`` of them hold it and its share of
    toxic documents is ``least_link`` standard deviations from the usual one.
    """

    sample: int = 12_000
    factors: int = 4
    passes: int = 6
    batch: int = 64
    rate: float = 0.3
    shrink: float = 1e-4
    least_documents: int = 5
    least_link: float = 6.0
    seed: int = 5


def _slots_of_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    slots, counts = [], []
    for word in words:
        word = word.strip(PUNCTUATION)
        terms = [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)] if word else []
        slots += [zlib.crc32(term.encode()) % SLOTS for term in terms]
        counts.append(len(terms))
    return np.array(counts, np.int64), np.array(slots, np.int32)


_memo = PieceMemo(_slots_of_words)


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct terms of each text, and the slots of all texts end to end."""
    counts, slots = _memo.get([list(set(text.lower().split())) for text in texts])
    keys = np.unique(np.repeat(np.arange(len(texts), dtype=np.int64), counts) * SLOTS + slots)
    return np.bincount(keys // SLOTS, minlength=len(texts)), (keys % SLOTS).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """``weights`` and ``vectors`` by slot; ``bias`` is the score of a text without terms."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, counts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        known = (self.weights[slots] != 0) | self.vectors[slots].any(axis=1)
        rows = np.repeat(np.arange(len(counts)), counts)[known]
        slots = slots[known]
        total = np.bincount(rows, self.weights[slots], len(counts)) + self.bias
        for vector in self.vectors.T:
            each = vector[slots]
            total += 0.5 * (np.bincount(rows, each, len(counts)) ** 2 - np.bincount(rows, each**2, len(counts)))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def to_bytes(self) -> bytes:
        used = np.flatnonzero((self.weights != 0) | self.vectors.any(axis=1)).astype("<i4")
        head = np.array([len(used), self.vectors.shape[1]], "<i4").tobytes() + np.array([self.bias], "<f4").tobytes()
        table = np.column_stack([self.weights[used], self.vectors[used]]).astype("<f4")
        return head + used.tobytes() + table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Model:
        n, factors = np.frombuffer(data, "<i4", 2)
        used = np.frombuffer(data, "<i4", n, 12)
        table = np.frombuffer(data, "<f4", offset=12 + 4 * n).reshape(n, factors + 1)
        weights, vectors = np.zeros(SLOTS, np.float32), np.zeros((SLOTS, factors), np.float32)
        weights[used], vectors[used] = table[:, 0], table[:, 1:]
        return cls(float(np.frombuffer(data, "<f4", 1, 8)[0]), weights, vectors)


def fit(counts: np.ndarray, slots: np.ndarray, labels: np.ndarray, how: Training = Training()) -> Model:
    """Fit by logistic loss with step sizes for each weight."""
    rng = np.random.default_rng(how.seed)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    found = np.bincount(slots, minlength=SLOTS)
    toxic = np.bincount(slots, np.repeat(labels, counts), SLOTS)
    spread = np.sqrt(np.maximum(found, 1) * share * (1 - share))
    kept = (found >= how.least_documents) & (np.abs(toxic - found * share) >= how.least_link * spread)
    table = np.zeros((SLOTS, 1 + how.factors), np.float32)
    table[kept, 1:] = rng.normal(0, 0.01, (int(kept.sum()), how.factors))
    squares = np.full_like(table, 1e-2)
    bias = float(np.log(share / (1 - share)))
    used_slot = kept[slots]
    rows = np.repeat(np.arange(len(counts)), counts)[used_slot]
    slots, counts = slots[used_slot], np.bincount(rows, minlength=len(counts))
    starts = offsets(counts)
    for _ in range(how.passes if 0 < labels.sum() < len(labels) else 0):
        order = rng.permutation(len(counts))
        for batch in (order[i : i + how.batch] for i in range(0, len(order), how.batch)):
            used = np.concatenate([slots[starts[d] : starts[d + 1]] for d in batch])
            rows = np.repeat(np.arange(len(batch)), counts[batch])
            if not len(used):
                continue
            at, place = np.unique(used, return_inverse=True)
            values = table[used]
            sums = np.column_stack([np.bincount(rows, column, len(batch)) for column in values.T])
            squared = np.bincount(rows, (values[:, 1:] ** 2).sum(axis=1), len(batch))
            total = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squared)
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[batch]
            slope = np.column_stack([np.ones(len(used)), sums[rows, 1:] - values[:, 1:]]) * error[rows, None]
            step = np.column_stack([np.bincount(place, column, len(at)) for column in slope.T]) / len(batch)
            step += how.shrink * table[at]
            squares[at] += step**2
            table[at] -= how.rate * step / np.sqrt(squares[at])
    return Model(bias, table[:, 0].copy(), table[:, 1:].copy())


def train(labelled: DataFrame, how: Training = Training()) -> Model:
    """Fit a model on a sample of ``labelled`` (doc_id, text, label 0 or 1).

    At most about ``how.sample`` rows are used, picked by a hash of ``doc_id``.
    Rows without a label are left out. Without labels of both kinds, every text
    gets the same score.
    """
    rows = labelled.select("doc_id", "text", F.col("label").cast("double").alias("label")).filter("label is not null")
    total = rows.select("doc_id").count()
    part = max(1, -(-total // how.sample))
    sample = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(part)) == 0).select("text", "label")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch.column("label"))
            done = 0
            for texts in text_chunks(batch.column("text")):
                counts, slots = terms(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(slots))
                yield pa.RecordBatch.from_arrays([lists, pa.array(labels[done : done + len(texts)])], ["slots", "label"])
                done += len(texts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column("slots"), np.asarray(batch.column("label"))) for batch in batches]
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(np.asarray(lists.offsets)) for lists, _ in parts)])
        slots = np.concatenate([np.zeros(0, np.int32), *(np.asarray(lists.flatten()) for lists, _ in parts)])
        labels = np.concatenate([np.zeros(0), *(labels for _, labels in parts)])
        model = fit(counts, slots, labels, how)
        yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()], pa.binary())], ["model"])

    read_rows = sample.mapInArrow(read, "slots array<int>, label double")
    # Order the few rows, so that the same table gives the same model.
    one_task = read_rows.repartition(1).sortWithinPartitions(F.xxhash64("slots"), "label")
    learned = one_task.mapInArrow(learn, "model binary").first()
    if learned is None:
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0), how)
    return Model.from_bytes(bytes(learned["model"]))


def score(text: Column, model: Model) -> Column:
    """Probability (``double``) that each whole text is toxic. Null and empty texts get the bias alone."""
    shared = model.to_bytes()
    ready: list[Model] = []

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Model.from_bytes(shared))
        parts = [ready[0].score(*terms(texts)) for texts in text_chunks(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scores(text)
