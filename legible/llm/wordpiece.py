"""Token counts: how many word pieces a text has, without building the pieces.

Words are cut greedily: the longest vocabulary piece that starts the rest of
the word is taken, again and again. Doing that by search looks at some letters
many times. Here the vocabulary is a trie with failure links: when no longer
match is possible, the link leads to the node for what is left after taking
pieces, and the node knows how many pieces that takes. Each letter is so read
once, and only counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from legible.llm.arrays import HashTable, PieceMemo, text_chunks
from legible.llm.bpe import PATTERN, read_ranks

ROWS = 20_000
NOWHERE = -1


class PieceCounter:
    """Greedy longest-match automaton over bytes.

    ``continuation`` is the mark before vocabulary pieces that go on inside a
    word (such as ``##``); empty where the vocabulary has no such mark. A word
    that cannot be cut into pieces counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes], continuation: bytes = b"", pattern: str = PATTERN):
        self._split = regex.compile(pattern).findall
        # Node 0 starts words; ``inside`` starts what follows a piece.
        self._inside = inside = 1 if continuation else 0
        children: list[dict[int, int]] = [{} for _ in range(inside + 1)]
        ends = [False] * len(children)

        def add(piece: bytes, node: int) -> int:
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            return node

        for piece in pieces:
            goes_on = bool(continuation) and piece.startswith(continuation)
            if end := add(piece[len(continuation) :], inside) if goes_on else add(piece, 0):
                ends[end] = True
        ends[inside] = False
        fail = [NOWHERE] * len(children)
        taken = [0] * len(children)
        # Parents and shorter strings come first, so links point to finished nodes.
        level = sorted({0, inside})
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if ends[node]:
                        fail[node], taken[node] = inside, 1
                        continue
                    at, count = fail[parent], taken[parent]
                    while at != NOWHERE and byte not in children[at]:
                        at, count = fail[at], count + taken[at]
                    if at != NOWHERE:
                        fail[node], taken[node] = children[at][byte], count
            level = below
        self._fail = np.array(fail, np.int64)
        self._taken = np.array(taken, np.int32)
        steps = [(node * 256 + byte, child) for node, below in enumerate(children) for byte, child in below.items()]
        self._steps = HashTable(np.array([key for key, _ in steps], np.int64), np.array([to for _, to in steps], np.int32))
        self._memo = PieceMemo(lambda words: (np.ones(len(words), np.int64), self.count_words(words)))

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and of pieces of each text."""
        words, pieces = self._memo.get(list(map(self._split, texts)))
        ends = np.concatenate([[0], np.cumsum(pieces, dtype=np.int64)])
        return words, np.diff(ends[np.concatenate([[0], np.cumsum(words)])])

    def count_words(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words), np.int32)
        data = [word.encode() for word in words]
        order = np.argsort(np.fromiter(map(len, data), np.int64, len(data)), kind="stable")
        for start in range(0, len(order), ROWS):
            rows = order[start : start + ROWS]
            out[rows] = self._run([data[row] for row in rows])
        return out

    def _run(self, words: list[bytes]) -> np.ndarray:
        """Read words of similar length side by side, one byte of each at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        node, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int32)
        for place in range(int(sizes.max(initial=0))):
            open_ = np.flatnonzero((sizes > place) & (node != NOWHERE))
            while len(open_):
                to = self._steps.get(node[open_] * 256 + text[starts[open_] + place])
                node[open_[to >= 0]] = to[to >= 0]
                open_ = self._leave(node, count, open_[to < 0])
        # Take the pieces of what is left at the end of each word.
        open_ = np.flatnonzero((node != NOWHERE) & (node != self._inside) & (sizes > 0))
        while len(open_):
            open_ = self._leave(node, count, open_)
            open_ = open_[node[open_] != self._inside]
        return np.where(node == NOWHERE, 1, count)

    def _leave(self, node: np.ndarray, count: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Follow the failure links of ``rows``; returns the rows that are still somewhere."""
        count[rows] += self._taken[node[rows]]
        node[rows] = self._fail[node[rows]]
        return rows[node[rows] != NOWHERE]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(read_ranks(path))


def count_pieces(text: Column, vocabulary: str) -> Column:
    """Words and word pieces of a text: ``struct<n_words bigint, n_tokens bigint>``.

    ``vocabulary`` is a rank file of byte strings; pieces that start a word
    begin with a space there. Null and empty texts have no words.
    """

    @F.arrow_udf("struct<n_words bigint, n_tokens bigint>")
    def counts(column: pa.Array) -> pa.Array:
        parts = [counter(vocabulary).count(texts) for texts in text_chunks(column)]
        both = [np.concatenate([np.zeros(0, np.int64), *(part[i] for part in parts)]) for i in (0, 1)]
        return pa.StructArray.from_arrays([pa.array(both[0]), pa.array(both[1])], ["n_words", "n_tokens"])

    return counts(text)
