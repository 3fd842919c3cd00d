"""Numpy helpers for work on many short sequences at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; the working memory is a small multiple of it.
CHUNK_BYTES = 1 << 20
# Distinct pieces of text whose results a task keeps; beyond that it starts anew.
MEMO_PIECES = 250_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` (``length`` of them) of every row, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each sequence starts when all lie end to end, and where the last one ends."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """The texts of a column in lists of about ``limit`` bytes; null counts as empty.

    Afterwards free memory goes back to the system, as Python workers wait for their next task with all they hold.
    """
    if not len(column):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    chunk = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(column)]
    for start, stop in zip(edges, edges[1:]):
        yield [text or "" for text in column.slice(start, stop - start).to_pylist()]
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class HashTable:
    """A map from whole numbers (0 or more) to int32 values that looks up arrays of keys.

    Open addressing in a table at most a quarter full; unknown keys give -1.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, (4 * len(keys)).bit_length())
        self._mask = (1 << bits) - 1
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, -1, np.int32)
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        there = self._keys[slots]
        out = self._values[slots]
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            at = slots[open_]
            there = self._keys[at]
            out[open_] = self._values[at]
            open_ = open_[(there != keys[open_]) & (there >= 0)]
        return out


class _Numbering(dict):
    """Numbers pieces in the order in which they are first asked for; ``new`` has those since it was emptied."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        row = self[piece] = len(self)
        self.new.append(piece)
        return row


class PieceMemo:
    """Numbers (such as token ids) of pieces of text, worked out once for each distinct piece.

    ``work`` takes new pieces and returns how many numbers each has, and all
    numbers end to end. A Python worker serves many jobs, so only the memo used
    last keeps its contents; beyond ``most`` pieces it starts anew.
    """

    _last: PieceMemo | None = None

    def __init__(self, work: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MEMO_PIECES):
        self._work = work
        self._most = most
        self._forget()

    @classmethod
    def forget_last(cls) -> None:
        """Empty the memo used last, for work that needs none."""
        if cls._last:
            cls._last._forget()
            cls._last = None

    def _forget(self) -> None:
        self._rows = _Numbering()
        self._numbers = np.zeros(0, np.int32)
        self._at = np.zeros(1, np.int64)

    def get(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of pieces: how many numbers each text has, and all end to end."""
        if PieceMemo._last is not self or len(self._rows) > self._most:
            PieceMemo.forget_last()
            PieceMemo._last = self
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = np.fromiter(map(self._rows.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self._rows.new:
            lengths, numbers = self._work(self._rows.new)
            self._rows.new = []
            self._numbers = np.concatenate([self._numbers, numbers])
            self._at = np.concatenate([self._at, self._at[-1] + np.cumsum(lengths)])
        lengths = self._at[rows + 1] - self._at[rows]
        return np.diff(offsets(lengths)[offsets(counts)]), self._numbers[ranges(self._at[rows], lengths)]
