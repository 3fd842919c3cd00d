"""Sentence and word rules, as native Column expressions.

A *word* is whatever lies between single U+0020 spaces: line breaks, tabs and
no-break spaces do not separate, two adjacent spaces give an empty word and
punctuation stays attached.

A *sentence boundary* is one whitespace character (space, tab, LF, VT, FF or
CR) directly after ``.`` or ``?``, unless the terminator closes a dotted
abbreviation (word char, ``.``, word char, terminator: ``e.g.``, ``U.S.``) or a
two-letter title (capital, lower-case letter, ``.``: ``Mr.``). ``!`` never
ends a sentence. Word characters are ASCII letters, digits and ``_``.

All functions stay inside the JVM so they take part in whole-stage codegen.
Counting uses ``regexp_count`` and string lengths, so no array is built for a
multi-megabyte text unless the caller asks for the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters that can form a sentence boundary: space, tab, LF, VT, FF, CR.
BOUNDARY_WHITESPACE = r"[ \t\n\x0B\f\r]"

# Exceptions, checked right after the terminator: a dotted abbreviation such as
# "e.g." or "U.S." and a two-letter title such as "Mr.".
_NOT_DOTTED = r"(?<![A-Za-z0-9_]\.[A-Za-z0-9_].)"
_NOT_TITLE = r"(?<![A-Z][a-z]\.)"

_AFTER_SENTENCE = r"(?<=[.?])" + _NOT_DOTTED + _NOT_TITLE

# Matches the boundary whitespace only; the terminator stays with its sentence.
SENTENCE_BOUNDARY = _AFTER_SENTENCE + BOUNDARY_WHITESPACE

WORD_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentence_count(text: Column | str, boundary: str = SENTENCE_BOUNDARY) -> Column:
    """Number of sentences: boundaries + 1, so never below 1. Builds no array."""
    return (F.regexp_count(_col(text), F.lit(boundary)) + F.lit(1)).cast("int")


def sentences(text: Column | str, boundary: str = SENTENCE_BOUNDARY) -> Column:
    """The sentence pieces in order; empty pieces are kept."""
    return F.split(_col(text), boundary, -1)


def sentences_with_boundaries(text: Column | str) -> Column:
    """As ``sentences``, but every piece after the first begins with its boundary character: joined they give the text."""
    return F.split(_col(text), f"{_AFTER_SENTENCE}(?={BOUNDARY_WHITESPACE})", -1)


def word_count(text: Column | str) -> Column:
    """Number of words: U+0020 spaces + 1, so never below 1. Builds no array."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(WORD_SEPARATOR), F.lit(""))) + F.lit(1)).cast(
        "int"
    )


def words(text: Column | str) -> Column:
    """The words in order, empty words included."""
    return F.split(_col(text), WORD_SEPARATOR, -1)


def count_occurrences(text: Column | str, literal: str) -> Column:
    """Number of non-overlapping occurrences of a literal string."""
    t = _col(text)
    return F.floor(
        (F.length(t) - F.length(F.replace(t, F.lit(literal), F.lit("")))) / F.lit(len(literal))
    ).cast("long")
