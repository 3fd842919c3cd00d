"""Quality rules: word counts, repeats, and how well a text compresses.

Text that compresses far better than prose of its length repeats itself; text
that hardly compresses is noise. Short texts compress less well than long ones,
so each length has its own band of accepted ratios. Fixed chunks of a text are
held against the band too, which finds long stretches of junk that the ratio of
the whole text hides.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from legible.llm.arrays import text_chunks

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Accepted compressed/plain size ratios (zstandard, level 3).

    ``limits`` has (bytes, lowest, highest) in order of length; between two
    lengths, limits are interpolated over the logarithm of the length. A text
    is rejected if its own ratio is outside, or if more than ``bad_chunks`` of
    its full chunks of ``chunk`` bytes are. The lowest ratios lie below those of
    stories, manuals and licences, which repeat their terms.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (100, 0.50, 2.00),
        (300, 0.28, 1.20),
        (600, 0.27, 0.95),
        (1_200, 0.26, 0.85),
        (2_500, 0.25, 0.75),
        (5_000, 0.24, 0.70),
        (10_000, 0.22, 0.68),
        (20_000, 0.20, 0.66),
        (100_000, 0.16, 0.64),
    )
    chunk: int = 2_048
    bad_chunks: float = 0.3
    level: int = 3

    def accept(self, sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        lengths, low, high = np.array(self.limits, float).T
        at = np.log(np.maximum(sizes, 1))
        return (ratios >= np.interp(at, np.log(lengths), low)) & (ratios <= np.interp(at, np.log(lengths), high))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words found twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(width))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    inside = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.fromiter((counts[run] > 1 for run in runs), bool, len(runs)))
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + width, -1)
    return int((np.cumsum(inside) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "ratio": pa.float64(),
    "bad_chunks": pa.float64(),
    "ratio_kept": pa.bool_(),
}
TYPE = (
    "struct<n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, bad_chunks double, ratio_kept boolean>"
)


def measure(text: Column, bands: Bands = Bands()) -> Column:
    """Counts and compression verdict of each whole text, as a struct.

    Words are runs of anything but ASCII white space. ``ratio`` is the
    compressed share of the text's bytes and ``bad_chunks`` the share of its
    full chunks outside the band. Null and empty texts have no words, a ratio
    of 1 and are not kept.
    """

    @F.arrow_udf(TYPE)
    def measured(column: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=bands.level).compress
        rows = []
        for text in (text for texts in text_chunks(column) for text in texts):
            data = text.encode()
            words = data.split()
            parts = [
                len(compress(data[start : start + bands.chunk])) / bands.chunk
                for start in range(0, len(data) - bands.chunk + 1, bands.chunk)
            ]
            bad = 1 - bands.accept(np.array(bands.chunk), np.array(parts)).mean() if parts else 0.0
            ratio = len(compress(data)) / len(data) if data else 1.0
            rows.append(
                (
                    len(words),
                    len(text) - sum(map(text.count, SPACE)),
                    sum(map(text.count, SYMBOLS)),
                    repeated_lines(text),
                    repeated_words(words),
                    ratio,
                    float(bad),
                    bool(data) and bool(bands.accept(np.array(len(data)), np.array(ratio))) and bad <= bands.bad_chunks,
                )
            )
        columns = list(zip(*rows)) or [[] for _ in FIELDS]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], list(FIELDS))

    return measured(text)
