"""Packing many small texts into few large files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legible.operators.lineage import materialize


def running_total(rows: DataFrame, amount: Column, key: str, slices: int = 1_024) -> DataFrame:
    """``before``: the sum of ``amount`` over all earlier rows, in an order that depends on ``key`` alone.

    Rows are summed within slices by a hash of their key, so no task sees them all; only the sums of the slices meet in one.
    """
    sliced = materialize(rows.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices))).withColumn("amount", amount))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("slice").agg(F.sum("amount").alias("total"))
    starts = sums.select("slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("slice").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("amount").over(within), F.lit(0))
    return sliced.withColumn("inside", inside).join(F.broadcast(starts), "slice").select(
        *rows.columns, (F.col("start") + F.col("inside")).alias("before")
    )


def assign_packs(sizes: DataFrame, limit: int, key: str = "path") -> DataFrame:
    """Give each row of ``sizes`` (``key``, ``size_bytes``) the number of a ``pack``.

    A pack holds at most ``limit`` bytes or a single text. Texts of more than half the limit have packs of their
    own. The others lie end to end, and those that begin in the same half limit share a pack: the last of them
    may reach into the next half, but no further. This makes at most 1 + 2 x all bytes / ``limit`` packs.
    """
    half = max(1, limit // 2)
    large = F.col("size_bytes") > half
    small = running_total(sizes.filter(~large), F.col("size_bytes"), key)
    alone = running_total(sizes.filter(large), F.lit(1), key)
    shared = small.withColumn("pack", 2 * F.floor(F.col("before") / half)).drop("before")
    return shared.unionByName(alone.withColumn("pack", 2 * F.col("before") + 1).drop("before"))
