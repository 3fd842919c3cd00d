"""Syllables as Liang hyphenation pieces.

Liang's method (F. M. Liang, *Word Hy-phen-a-tion by Com-put-er*, 1983) finds
the places where a word may break: every pattern that occurs in the word,
wrapped in ``.`` edge marks, votes a level on the gap it covers; each gap
keeps its highest vote and odd levels are breaks. A word of ``n`` breaks has
``n + 1`` syllables.

Pattern and exception files are parsed by Spark into two small tables, whose
size does not depend on the texts. Every task gets them whole, as a letter tree,
so a text's syllables are counted where the text is read and nothing is
shuffled. All characters of a text walk the tree at the same time.

Words shorter than ``min_len`` have one syllable; an exception entry fixes the
breaks of its word outright.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legible.functions.text import words as split_words


@dataclass(frozen=True)
class HyphenationParams:
    """Shortest hyphenated word, and the fewest characters before / after a break."""

    min_len: int = 5
    left_min: int = 2
    right_min: int = 2


DEFAULT_PARAMS = HyphenationParams()

# Rows that a parsed pattern or exception table may have; real files have some thousands.
MOST_RULES = 1_000_000
# Characters that walk the tree at once; a text is cut at the next space.
CHUNK = 1 << 20
# Levels of exceptions, which overrule all patterns.
EXCEPTION = 1_000


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def pattern_table(patterns: DataFrame, column: str = "pattern") -> DataFrame:
    """Parse TeX pattern lines into ``(letters, pos, level)``, one row per digit.

    Lines are trimmed; blank lines and ``%`` comments are skipped. ``pos`` is
    the number of letters (edge dots included) before the digit. When several
    lines give the same ``(letters, pos)`` the highest level wins.
    """
    lines = (
        patterns.select(_strip_ws(F.col(column)).alias("line"))
        .filter((F.length("line") > 0) & ~F.col("line").startswith("%"))
        .distinct()
    )
    chars = lines.select(
        "line", F.explode(F.sequence(F.lit(1), F.length("line"))).alias("j")
    ).withColumn("c", F.col("line").substr(F.col("j"), F.lit(1)))
    digits = chars.filter(F.col("c").rlike("^[1-9]$")).select(
        F.regexp_replace("line", "[0-9]", "").alias("letters"),
        F.length(F.regexp_replace(F.col("line").substr(F.lit(1), F.col("j") - 1), "[0-9]", "")).alias(
            "pos"
        ),
        F.col("c").cast("int").alias("level"),
    )
    return digits.groupBy("letters", "pos").agg(F.max("level").alias("level"))


def exception_table(exceptions: DataFrame, column: str = "entry") -> DataFrame:
    """Parse exception entries into ``(word, hyphenated, syllables)``.

    Entries are trimmed and lower-cased; repeats collapse. If a word has
    entries with different breaks, the greatest hyphenated spelling wins.
    """
    e = exceptions.select(F.lower(_strip_ws(F.col(column))).alias("hyphenated")).filter(
        F.length("hyphenated") > 0
    )
    best = e.groupBy(F.replace("hyphenated", F.lit("-"), F.lit("")).alias("word")).agg(
        F.max("hyphenated").alias("hyphenated")
    )
    return best.select(
        "word",
        "hyphenated",
        (F.length("hyphenated") - F.length(F.replace("hyphenated", F.lit("-"), F.lit(""))) + 1)
        .cast("int")
        .alias("syllables"),
    )


def spell_hyphenated(word: Column, breaks: Column) -> Column:
    """Insert ``-`` after each break position of ``word``."""
    starts = F.concat(F.array(F.lit(0)), breaks)
    ends = F.concat(breaks, F.array(F.length(word)))
    return F.array_join(
        F.transform(
            F.arrays_zip(starts.alias("s"), ends.alias("e")),
            lambda z: F.substring(word, z["s"] + 1, z["e"] - z["s"]),
        ),
        "-",
    )


class _Rules:
    """Patterns and exceptions as a tree of letters, walked from every character of a text.

    A space stands for the edges of the words beside it. Edge marks of patterns also match a
    full stop, as those of a word wrapped in full stops do. An exception is a pattern of a
    whole word that votes on all of its gaps.
    """

    def __init__(self, patterns: tuple, exceptions: tuple, params: HyphenationParams):
        self.params = params
        votes: dict[str, dict[int, int]] = {}
        for letters, pos, level in patterns:
            edges = [(f" {letters[1:]}", 1, len(letters))] if letters[:1] == "." and len(letters) > 1 else []
            for spelling, first, last in [(letters, 0, len(letters)), *edges]:
                for ending in {spelling, spelling[:-1] + " " if spelling[-1:] == "." and len(spelling) > 1 else spelling}:
                    if first <= pos <= last - ending.endswith(" "):
                        held = votes.setdefault(ending, {})
                        held[pos] = max(level, held.get(pos, 0))
        for word, hyphenated in exceptions:
            if word and " " not in word:
                ends = np.cumsum([len(piece) for piece in hyphenated.split("-")[:-1]], dtype=int).tolist()
                # An odd level for a break, higher by two for each further one at the same place.
                votes[f" {word} "] = {k + 1: EXCEPTION + max(0, 2 * ends.count(k) - 1) for k in range(len(word) + 1)}
        letters = sorted(set("".join(votes)) | {" "})
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        self.space = self.codes[ord(" ")]
        tree, ends = [{}], {}
        for spelling, held in votes.items():
            node = 0
            for code in self.codes[[ord(letter) for letter in spelling]].tolist():
                if code not in tree[node]:
                    tree[node][code] = len(tree)
                    tree.append({})
                node = tree[node][code]
            ends[node] = sorted(held.items())
        # Node 0 is the root; as no letter leads back to it, it also means that there is no way on.
        self.next = np.zeros((len(tree), len(letters) + 1), np.int32)
        for node, ways in enumerate(tree):
            self.next[node, list(ways)] = list(ways.values())
        most = max(map(len, ends.values()), default=0)
        self.places = np.zeros((most, len(tree)), np.int32)
        self.levels = np.zeros((most, len(tree)), np.int16)
        for node, held in ends.items():
            self.places[: len(held), node], self.levels[: len(held), node] = np.array(held).T

    def breaks(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The word (numbered from 0) and the number of its characters before each break, in order."""
        codes = self.codes[np.frombuffer(f" {text} \0".encode("utf-32-le"), "<u4")]
        spaces = np.flatnonzero(codes == self.space)
        sizes = np.diff(spaces) - 1
        # The space before a word belongs to it here; short words have no breaks.
        at = np.flatnonzero(np.repeat(sizes >= self.params.min_len, sizes + 1))
        node, step, width = np.zeros(len(at), np.int32), 0, self.next.shape[1]
        gaps, levels = [np.zeros(0, at.dtype)], [np.zeros(0, np.int16)]
        while len(at):
            node = self.next.ravel()[node * width + codes[at + step]]
            on = np.flatnonzero(node)
            at, node, step = at[on], node[on], step + 1
            for places, strengths in zip(self.places, self.levels):
                strength = strengths[node]
                voting = np.flatnonzero(strength)
                if not len(voting):
                    break
                gaps.append(at[voting] + places[node[voting]])
                levels.append(strength[voting])
        gaps, votes = np.concatenate(gaps), np.concatenate(levels)
        levels = np.zeros(len(codes) + 1, np.int16)
        # Of several votes on a gap the last one stays, which is the highest.
        rising = np.argsort(votes, kind="stable")
        levels[gaps[rising]] = votes[rising]
        gaps = np.flatnonzero(levels % 2)
        word = np.searchsorted(spaces, gaps) - 1
        before, size = gaps - spaces[word] - 1, sizes[word]
        fixed = levels[gaps] > EXCEPTION
        inside = (before >= self.params.left_min) & (before <= size - self.params.right_min)
        good = fixed | inside
        times = np.where(fixed, (levels[gaps] - EXCEPTION + 1) // 2, 1)[good]
        return np.repeat(word[good], times), np.repeat(before[good], times)


def _chunks(text: str) -> Iterator[str]:
    """A text in parts of whole words."""
    start = 0
    while start <= len(text):
        stop = text.find(" ", start + CHUNK)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop + 1


@lru_cache(maxsize=1)
def _rules(patterns: tuple, exceptions: tuple, params: HyphenationParams) -> _Rules:
    """The rules that a Python worker used last."""
    return _Rules(patterns, exceptions, params)


class Hyphenator:
    """Liang's rules from parsed pattern and exception tables, as functions of columns.

    Both tables are read once, here. They are parameters of the method and must have at most ``MOST_RULES`` rows.
    """

    def __init__(self, patterns: DataFrame, exceptions: DataFrame, params: HyphenationParams = DEFAULT_PARAMS):
        def rules(table: DataFrame, *columns: str) -> tuple:
            rows = tuple(sorted(map(tuple, table.select(*columns).limit(MOST_RULES + 1).collect())))
            if len(rows) > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} hyphenation rules: is this a pattern file?")
            return rows

        self._rules = rules(patterns, "letters", "pos", "level"), rules(exceptions, "word", "hyphenated"), params

    @classmethod
    def from_raw(cls, raw_patterns: DataFrame, raw_exceptions: DataFrame, params=DEFAULT_PARAMS):
        return cls(pattern_table(raw_patterns), exception_table(raw_exceptions), params)

    def fingerprint(self) -> str:
        """A name for these rules; other patterns, exceptions or parameters have another."""
        return hashlib.sha256(repr(self._rules).encode()).hexdigest()[:16]

    def positions(self, word: Column) -> Column:
        """Where a word may break, as an array of the numbers of characters before each break."""
        rules = self._rules

        @F.arrow_udf("array<int>")
        def positions(words: pa.Array) -> pa.Array:
            # Words hold no spaces, so a column of them is a text.
            words = [(word or "").replace(" ", "\0") for word in words.to_pylist()]
            number, before = _rules(*rules).breaks(" ".join(words)) if words else (np.zeros(0, int), np.zeros(0, int))
            ends = np.searchsorted(number, np.arange(len(words) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(before.astype(np.int32)))

        return positions(F.lower(word))

    def tally(self, text: Column) -> Column:
        """Over all words of a text, repeats included: ``breaks``, and ``complex`` words of three syllables or more."""
        rules = self._rules

        @F.arrow_udf("struct<breaks bigint, complex bigint>")
        def tally(texts: pa.Array) -> pa.Array:
            found, breaks = [], _rules(*rules).breaks
            for text in texts:
                counts = [np.bincount(breaks(part)[0]) for part in _chunks(text.as_py() or "")]
                found.append((sum(int(c.sum()) for c in counts), sum(int((c > 1).sum()) for c in counts)))
            columns = np.array(found, np.int64).reshape(-1, 2).T
            return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["breaks", "complex"])

        return tally(F.lower(text))

    def breaks(self, words: DataFrame, word: str = "w", with_positions: bool = False) -> DataFrame:
        """``w, breaks`` of a table of words, and their ``positions`` if asked for."""
        placed = words.select(F.lower(word).alias("w"), self.positions(F.col(word)).alias("positions"))
        return placed.select("w", F.size("positions").alias("breaks"), *(["positions"] if with_positions else []))


def word_syllables(texts: DataFrame, hyphenator: Hyphenator, text: str = "value") -> DataFrame:
    """Syllables of every distinct token (case-sensitive) of the texts."""
    tokens = texts.select(F.explode(split_words(F.col(text))).alias("token")).distinct()
    return tokens.select("token", (F.size(hyphenator.positions(F.col("token"))) + 1).alias("syllables"))


def vocabulary(texts: DataFrame, text: str = "value") -> DataFrame:
    """Every distinct lower-cased word, but for the empty one, as ``word``."""
    words = texts.select(F.explode(split_words(F.lower(text))).alias("word"))
    return words.filter("word != ''").distinct()


def spelled(words: DataFrame, hyphenator: Hyphenator) -> DataFrame:
    """Lower-cased words (``word``) with their hyphenated spelling and number of pieces; other columns stay."""
    placed = words.withColumn("positions", hyphenator.positions(F.col("word")))
    return placed.withColumns(
        {"hyphenated": spell_hyphenated(F.col("word"), F.col("positions")), "pieces": F.size("positions") + 1}
    ).drop("positions")


def hyphenate_vocabulary(texts: DataFrame, hyphenator: Hyphenator, text: str = "value") -> DataFrame:
    """Every distinct lower-cased non-empty token with its hyphenated spelling."""
    return spelled(vocabulary(texts, text), hyphenator)
