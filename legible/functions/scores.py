"""Flesch-Kincaid grade level and Flesch reading ease.

With W words, S sentences and Y syllables:

* grade level   = 0.39 * W / S + 11.8 * Y / W - 15.59
* reading ease  = 206.835 - asl_weight * W / S - 84.6 * Y / W

Both are evaluated left to right in double precision, neither rounded nor
clamped. The job's reading ease uses ``asl_weight = 1.0``; Flesch's published
formula uses 1.015 (``TEXTBOOK_ASL_WEIGHT``). S and W are never zero for
counts made by ``legible.functions.text``; ``try_divide`` turns a zero from
other sources into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formula constants of the Flesch-Kincaid grade level and Flesch reading ease.
GRADE_SENTENCE_WEIGHT = 0.39
GRADE_SYLLABLE_WEIGHT = 11.8
GRADE_OFFSET = 15.59
EASE_BASE = 206.835
EASE_SYLLABLE_WEIGHT = 84.6
DEFAULT_ASL_WEIGHT = 1.0
TEXTBOOK_ASL_WEIGHT = 1.015


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _times(weight: float, value: Column) -> Column:
    return F.lit(weight) * value.cast("double")


def grade_level(words: Column | str, sentences: Column | str, syllables: Column | str) -> Column:
    w, s, y = _col(words), _col(sentences), _col(syllables)
    return (
        F.try_divide(_times(GRADE_SENTENCE_WEIGHT, w), s.cast("double"))
        + F.try_divide(_times(GRADE_SYLLABLE_WEIGHT, y), w.cast("double"))
        - F.lit(GRADE_OFFSET)
    )


def reading_ease(
    words: Column | str,
    sentences: Column | str,
    syllables: Column | str,
    asl_weight: float = DEFAULT_ASL_WEIGHT,
) -> Column:
    w, s, y = _col(words), _col(sentences), _col(syllables)
    if asl_weight == 1.0:
        asl = F.try_divide(w.cast("double"), s.cast("double"))
    else:
        asl = F.try_divide(_times(asl_weight, w), s.cast("double"))
    return (
        F.lit(EASE_BASE) - asl - F.try_divide(_times(EASE_SYLLABLE_WEIGHT, y), w.cast("double"))
    )
