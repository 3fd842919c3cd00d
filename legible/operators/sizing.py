"""Size checks that guard broadcast joins.

A side is broadcast only after its row count has been measured and found
under a bound; above the bound the join is left to Spark, which shuffles
both sides (and lets AQE split skewed partitions). The pattern and exception
tables of hyphenation are fixed-size inputs, so in practice they are always
broadcast, but nothing here trusts that without counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count runs one small job; only use this on lookup tables whose
    size does not grow with the main data.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
