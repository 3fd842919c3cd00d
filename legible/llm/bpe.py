"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by a split pattern; within a piece, the neighbouring
pair of tokens whose joined bytes have the lowest rank is merged (the leftmost
of equals), again and again, until no pair is in the vocabulary.

All new pieces of a chunk of texts are merged together: pieces of similar
length form one padded matrix of token ids, every row merges its best pair in
each round, and the matrix closes up by one column. Pair ranks come from a hash
table over whole arrays. Pieces seen before are taken from a bounded memo.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from legible.llm.arrays import HashTable, PieceMemo, offsets, ranges, text_chunks

# Split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Widths of the padded matrices; longer pieces are merged with a heap, in n log n steps.
WIDTHS = (8, 16, 32, 64, 128)
SLICE_IDS = 1 << 20
NO_PAIR = np.iinfo(np.int32).max


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and a number. The rank is also the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCodec:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._size = max(ranks.values()) + 1
        tokens = [b""] * self._size
        for token, rank in ranks.items():
            tokens[rank] = token
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_at = offsets(np.fromiter(map(len, tokens), np.int64, self._size))
        self._byte_ids = np.fromiter((ranks[bytes([b])] for b in range(256)), np.int32, 256)
        pairs = {
            ranks[token[:cut]] * self._size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = HashTable(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self._memo = PieceMemo(self._merge)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the ids of all texts end to end."""
        return self._memo.get(list(map(self._split, texts)))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of bytes of each id, and the bytes of all ids end to end."""
        if len(ids) and not (0 <= ids.min() and ids.max() < self._size):
            raise ValueError("token ids outside the vocabulary")
        starts = self._token_at[ids]
        lengths = self._token_at[ids + 1] - starts
        return lengths, self._token_bytes[ranges(starts, lengths)]

    def _merge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each piece of text has, and all ids end to end."""
        pieces = [text.encode() for text in texts]
        whole = np.fromiter((self._ranks.get(piece, -1) for piece in pieces), np.int32, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        lengths = np.ones(len(pieces), np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(known := np.flatnonzero(whole >= 0), lengths[known], whole[known])]
        open_ = whole < 0
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero(open_ & (sizes > low) & (sizes <= width))
            if len(rows):
                matrix = np.full((len(rows), width), -1, np.int32)
                matrix[np.arange(width) < sizes[rows, None]] = self._byte_ids[
                    np.frombuffer(b"".join([pieces[row] for row in rows]), np.uint8)
                ]
                found += [(rows[done], counts, ids) for done, counts, ids in self._merge_rows(matrix)]
            low = width
        for row in np.flatnonzero(open_ & (sizes > low)):
            ids = self._merge_long(pieces[row])
            found.append((np.array([row]), np.array([len(ids)]), np.array(ids, np.int32)))
        for rows, counts, _ in found:
            lengths[rows] = counts
        out = np.empty(int(lengths.sum()), np.int32)
        starts = offsets(lengths)
        for rows, counts, ids in found:
            out[ranges(starts[rows], counts)] = ids
        return lengths, out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get(np.maximum(left, 0).astype(np.int64) * self._size + np.maximum(right, 0))
        rank[(rank < 0) | (left < 0) | (right < 0)] = NO_PAIR
        return rank

    def _merge_rows(self, ids: np.ndarray):
        """Merge all rows of a padded matrix; yields (rows, token counts, ids) as rows are done."""
        rows = np.arange(len(ids))
        ranks = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_PAIR
            if done.any():
                used = ids[done] >= 0
                yield rows[done], used.sum(axis=1), ids[done][used]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(rows):
                    return
            each, width = np.arange(len(rows)), ids.shape[1]
            ids[each, at] = best
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(-1, width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(-1, width - 2)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self._rank(ids[left, at[left] - 1], best[left])
            right = np.flatnonzero(at < width - 2)
            ranks[right, at[right]] = self._rank(best[right], ids[right, at[right] + 1])
            if ranks.shape[1] == 0:
                yield rows, np.ones(len(rows), np.int64), ids[:, 0]
                return

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece: a heap of pairs over a linked list of tokens."""
        rank, tokens, n = self._ranks.get, [piece[i : i + 1] for i in range(len(piece))], len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not tokens[i] or j >= n or len(tokens[i]) + len(tokens[j]) != size:
                continue
            tokens[i], tokens[j], after[i] = tokens[i] + tokens[j], b"", after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    joined = tokens[left] + tokens[after[left]]
                    if (r := rank(joined)) is not None:
                        heapq.heappush(heap, (r, left, len(joined)))
        return [self._ranks[token] for token in tokens if token]


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = PATTERN) -> BytePairCodec:
    """The codec of a rank file, made once in each Python worker."""
    return BytePairCodec(read_ranks(path), pattern)


def encode(text: Column, ranks: str, pattern: str = PATTERN) -> Column:
    """Token ids (``array<int>``) of a text column by the rank file ``ranks``. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        parts = [codec(ranks, pattern).encode(texts) for texts in text_chunks(column)]
        counts = np.concatenate([np.zeros(0, np.int64), *(counts for counts, _ in parts)])
        flat = np.concatenate([np.zeros(0, np.int32), *(ids for _, ids in parts)])
        return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(flat))

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes (``binary``) that a column of token ids stands for. Null and empty lists give no bytes.

    Ids may end inside a character, so the result is bytes, not a string. An
    id outside the vocabulary, or a null in a list, fails.
    """

    @F.arrow_udf("binary")
    def text(column: pa.Array) -> pa.Array:
        flat = column.flatten()
        if flat.null_count:
            raise ValueError("a list of token ids holds a null")
        counts = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
        # In slices, as the work of decoding takes some ten times the room of its result.
        tokens = np.asarray(flat)
        parts = [codec(ranks).decode(tokens[start : start + SLICE_IDS]) for start in range(0, len(tokens), SLICE_IDS)]
        data = b"".join(part.tobytes() for _, part in parts)
        ends = offsets(np.concatenate([np.zeros(0, np.int64), *(lengths for lengths, _ in parts)]))[offsets(counts)]
        return pa.Array.from_buffers(
            pa.binary(), len(column), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
        )

    return text(ids)
