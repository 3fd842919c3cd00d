"""Runs of words that repeat with a fixed period, such as looping generated text.

A word inside a run stands there at least ``least_periods`` times. So words that
are rarer than that within a segment split it, which makes others rare within
the parts, until nothing changes; most prose is gone by then. The segments left are
scanned at growing lags. For lags above g/2 and up to g, each window of g words
is compared with its next occurrence: where neighbouring windows all recur after
the same lag, they form a run, and that lag is its smallest period.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from legible.llm.arrays import offsets, text_chunks


@dataclass(frozen=True)
class Periodic:
    """A run has at least ``least_words`` words and ``least_periods`` (3 or more) times its period."""

    least_words: int = 24
    least_periods: int = 3


def segments(words: np.ndarray, texts: np.ndarray, rule: Periodic) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may lie in a run, and the segment of each.

    ``words`` has the number of each word, ``texts`` that of its text.
    """
    at, segment = np.arange(len(words)), texts
    while len(at):
        _, group, found = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = found[group] >= rule.least_periods
        kept, before = at[frequent], segment[frequent]
        parts = np.cumsum(np.diff(kept, prepend=-1) + np.diff(before, prepend=-1) * len(words) != 1)
        long = np.bincount(parts)[parts] >= rule.least_words if len(parts) else np.zeros(0, bool)
        stable = len(kept) == len(at) and long.all()
        at, segment = kept[long], parts[long]
        if stable:
            break
    return at, segment


def find_runs(words: np.ndarray, texts: np.ndarray, rule: Periodic = Periodic()) -> np.ndarray:
    """Start, length and period of every run, in order of start and period."""
    at, segment = segments(words, texts, rule)
    found = [np.zeros((0, 3), np.int64)]
    # The same word has another name in each segment, so nothing recurs across them.
    names = np.unique(segment * (int(words.max(initial=0)) + 1) + words[at], return_inverse=True)[1]
    _, first, sizes = np.unique(segment, return_index=True, return_counts=True)
    left = np.repeat(first + sizes, sizes) - np.arange(len(at))
    most = np.repeat(sizes // rule.least_periods, sizes)
    here, width = np.arange(len(at)), 1
    while len(here):
        order = here[np.argsort(names[here], kind="stable")]
        lag = np.zeros(len(at) + 1, np.int64)
        again = names[order[1:]] == names[order[:-1]]
        lag[order[:-1][again]] = np.diff(order)[again]
        lag[(lag <= width // 2) | (lag > width)] = 0
        edges = np.flatnonzero(np.diff(lag, prepend=0))
        starts = edges[lag[edges] > 0]
        stops = edges[np.searchsorted(edges, starts, "right")] if len(starts) else starts
        periods = lag[starts]
        lengths = stops - starts - 1 + width + periods
        good = lengths >= np.maximum(rule.least_words, rule.least_periods * periods)
        found.append(np.stack([at[starts[good]], lengths[good], periods[good]], axis=1))
        # Windows of twice the width, in segments that have room for runs with longer periods.
        here = here[(left[here] >= 2 * width) & (most[here] > width)]
        pairs = names[here] * (int(names.max(initial=0)) + 1) + names[here + width]
        names = np.zeros_like(names)
        names[here] = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
TYPE = "struct<n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, kept string>"


def periodic_runs(text: Column, rule: Periodic = Periodic()) -> Column:
    """All runs of each whole text, and the text without their repeats, as a struct.

    Words are runs of anything but ASCII white space, numbered from 0. ``runs``
    are in order of start and period; none can be made longer, and they may
    overlap. ``kept`` has the words that no run repeats, joined by single spaces: of
    each run, its first period stays. Null and empty texts have no words and no runs.
    """

    @F.arrow_udf(TYPE)
    def described(column: pa.Array) -> pa.Array:
        counts, found, kept = [], [np.zeros((0, 3), np.int64)], []
        per_text = []
        for texts in text_chunks(column):
            split = [text.encode().split() for text in texts]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            numbers = defaultdict(count().__next__)
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
            runs = find_runs(words, np.repeat(np.arange(len(split)), sizes), rule)
            first = offsets(sizes)
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(covered) == 0
            for number in np.unique(owner).tolist():
                mask = stays[first[number] : first[number + 1]]
                split[number] = [split[number][i] for i in np.flatnonzero(mask).tolist()]
            runs[:, 0] -= first[owner]
            counts.append(sizes)
            found.append(runs)
            per_text.append(np.bincount(owner, minlength=len(split)))
            kept.extend(b" ".join(words).decode() for words in split)
        if not counts:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("kept", pa.string())]))
        columns = [pa.array(numbers) for numbers in np.concatenate(found).T]
        ends = pa.array(offsets(np.concatenate(per_text)).astype(np.int32))
        runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=list(RUN)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), runs, pa.array(kept, pa.string())], ["n_words", "runs", "kept"])

    return described(text)
