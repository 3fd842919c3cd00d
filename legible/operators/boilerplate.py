"""Licence header and footer removal.

Most archive texts wrap the book between a ``*** START OF ...`` line and an
``*** END OF ...`` line, with the archive's licence before and after. The
body is what lies between those lines, with surrounding blank lines trimmed.
A text without a start line keeps its beginning; one without an end line
keeps its end. The cut uses string positions only (``instr``/``locate``), so
it is linear in the text and runs inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Markers of the archive's licence header and footer lines.
START_MARKER = "*** START OF"
END_MARKER = "*** END OF"


def header(value: str = "value") -> F.Column:
    """The text up to the end of its start line; NULL without one."""
    end = F.expr(f"locate('\\n', `{value}`, instr(`{value}`, '{START_MARKER}'))")
    whole = F.col(value)
    return F.when(F.instr(whole, START_MARKER) > 0, F.when(end == 0, whole).otherwise(F.substring(whole, F.lit(1), end)))


def strip_boilerplate(texts: DataFrame, value: str = "value", keep: Sequence[str] = ("path",)) -> DataFrame:
    """The columns ``keep`` and ``body, has_header, has_footer, removed_chars`` for every text."""
    v = F.col(value)
    start = F.instr(v, START_MARKER)
    start_nl = F.expr(f"locate('\\n', `{value}`, instr(`{value}`, '{START_MARKER}'))")
    body_start = F.when(start == 0, F.lit(1)).when(start_nl == 0, F.length(v) + 1).otherwise(start_nl + 1)
    staged = texts.select(
        *keep, v.alias("_v"), F.length(v).alias("_n"), (start > 0).alias("has_header"), body_start.alias("_b")
    ).withColumn("_e", F.expr(f"locate('{END_MARKER}', _v, _b)"))
    # Up to the end marker; the footer starts at the beginning of the marker's line.
    before = staged.withColumn("_before", F.expr("substring(_v, _b, _e - _b)")).withColumn(
        "_r", F.expr("locate('\\n', reverse(_before))")
    )
    body = (
        F.when(F.col("_e") == 0, F.expr("substring(_v, _b)"))
        .when(F.col("_r") == 0, F.lit(""))
        .otherwise(F.expr("substring(_before, 1, length(_before) - _r + 1)"))
    )
    trimmed = F.regexp_replace(body, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    out = before.select(*keep, trimmed.alias("body"), "has_header", (F.col("_e") > 0).alias("has_footer"), "_n")
    return out.select(
        *keep,
        "body",
        "has_header",
        "has_footer",
        (F.col("_n") - F.length("body")).cast("long").alias("removed_chars"),
    )
