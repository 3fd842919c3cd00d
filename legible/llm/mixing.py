"""Mixing sources to target weights by systematic sampling.

Every source gets a target, in words. Its documents then all have the same
expected number of copies, target / size of the source. These add up along the
source from one random offset, and a document is taken once for every whole
number that the sum passes. The copies so differ from their expected number by
less than one in any stretch of the source. Documents differ in size, so of several
random offsets the one counts whose words come nearest to the target.

The sum needs no task that sees a whole source: documents are ranked within slices,
and the small table of slices tells how many stand before each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legible.operators.lineage import materialize

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Sources in the order of their names (null last) weigh ``weights``, repeating.

    Together they get as many words as all documents have, but none more than
    ``most`` times its own. ``seed`` fixes the ``draws`` random offsets and the
    order of documents, which are dealt over ``slices`` for each source.
    """

    weights: Sequence[int] = (1, 2, 3)
    most: int = 3
    seed: int = 0
    draws: int = 32
    slices: int = 512


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """``target`` of every row of ``sizes`` (``source``, ``source_size``), one for each source.

    A share is weight x level, cut at ``most`` times the source's size. The level
    at which all shares add up to the total is the highest of those found when the
    sources that are cut first are taken out one by one. There is one row for each
    source here, so they are ordered in one task.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, mixture.weights)), number % len(mixture.weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("cap", mixture.most * F.col("source_size"))
    by_cut = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cut = F.coalesce(F.sum("cap").over(by_cut.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_cut.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - cut) / left)
    share = F.col("weight") * F.max("level").over(everything)
    return levels.select("source", "source_size", F.least(share, F.col("cap").cast("double")).alias("target"))


def mix(docs: DataFrame, mixture: Mixture = Mixture(), key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: ``key``, ``size``, ``source``, ``source_size``, ``target``, ``copies``.

    Reads ``text`` and ``source``; other columns play no part. Null and empty texts have size 0,
    documents without a source form one of their own, and rows that repeat count each time. The
    same rows and seed give the same mix, however they are stored. An empty table gives no rows.
    """
    sized = docs.select(key, "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(mixture.seed), F.col(key)).alias("order"))
    sized = materialize(sized.withColumn("slice", F.pmod("order", F.lit(mixture.slices))))
    slot = ["source", "slice"]
    parts = sized.groupBy(*slot).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), mixture)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    def beside(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        """Equal sources meet, null ones included."""
        right = right.withColumnsRenamed({name: f"its_{name}" for name in columns})
        same = [F.col(name).eqNullSafe(F.col(f"its_{name}")) for name in columns]
        return left.join(right, same).drop(*(f"its_{name}" for name in columns))

    parts = beside(parts, targets, ["source"]).drop("n", "words")
    rank = F.row_number().over(Window.partitionBy(*slot).orderBy("order", key, "size"))
    ranked = beside(sized.withColumn("rank", rank), parts, slot)
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    at = F.col("before") + F.col("rank")

    def copies(offset: Column) -> Column:
        """Whole numbers passed on the way to this document; rounding of very long sums must not add one."""
        return F.least(F.floor(at * each + offset) - F.floor((at - 1) * each + offset), F.ceil(each))

    draws = [F.pmod(F.xxhash64(F.lit(mixture.seed), F.lit(i), F.col("source")), F.lit(1 << 16)) / (1 << 16) for i in range(mixture.draws)]
    taken = ranked.groupBy("source").agg(
        F.first("target").alias("target"), *(F.sum(copies(draw) * F.col("size")).alias(f"taken_{i}") for i, draw in enumerate(draws))
    )
    missed = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), draw) for i, draw in enumerate(draws))))
    nearest = taken.select("source", missed.getField("col2").alias("offset"))
    return beside(ranked, nearest, ["source"]).select(
        key, "size", "source", "source_size", "target", copies(F.col("offset")).cast("bigint").alias("copies")
    )


def repeat(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixed`` says. ``key`` must be unique."""
    wanted = mixed.filter("copies > 0").select(key, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("its_copy"))
    return docs.join(wanted, key).select(docs.columns)
