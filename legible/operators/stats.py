"""Order statistics and frequency summaries that stay distributed.

``exact_percentiles`` returns nearest-rank percentiles (the value at position
``ceil(p * n)`` of the ascending sort) without sorting everything into one
task and without buffering a whole group in one aggregate:

1. one pass of ``percentile_approx`` brackets each wanted rank between two
   values whose ranks are within ``margin`` of it (Greenwald-Khanna rank
   error is at most ``n / accuracy``);
2. the values inside each bracket -- a few per ten thousand rows -- are
   ranked, and the count of values below the bracket fixes the offset.

Groups (e.g. one language holding most books) are handled the same way: the
bracket is per group, so no group is ever materialised whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from legible.operators.lineage import materialize

ACCURACY = 10_000


def _bracket_fractions(p: float, accuracy: int) -> tuple[float, float]:
    slack = 3.0 / accuracy
    return max(0.0, p - slack), min(1.0, p + slack)


def exact_percentiles(
    df: DataFrame,
    value: str,
    ps: Sequence[float],
    group: Sequence[str] = (),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Nearest-rank percentiles of ``value`` (NULLs ignored) per group.

    Returns ``*group, p, <value>``; groups with no values give no rows.
    """
    group = list(group)
    data = df.select(*group, F.col(value).alias("v")).filter(F.col("v").isNotNull())
    fr = [_bracket_fractions(p, accuracy) for p in ps]
    lo = F.percentile_approx("v", [a for a, _ in fr], accuracy)
    hi = F.percentile_approx("v", [b for _, b in fr], accuracy)
    stats = data.groupBy(*group).agg(F.count("*").alias("n"), lo.alias("lo"), hi.alias("hi"))
    brackets = stats.select(
        *group,
        "n",
        F.posexplode(F.arrays_zip(F.col("lo").alias("lo"), F.col("hi").alias("hi"))).alias("i", "b"),
    ).select(
        *group,
        "n",
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("b.lo").alias("lo"),
        F.col("b.hi").alias("hi"),
    )
    brackets = brackets.withColumn("r", F.ceil(F.col("p") * F.col("n")).cast("long"))
    brackets = brackets.withColumn("r", F.greatest(F.col("r"), F.lit(1)))
    # Everything below a bracket is only counted; everything inside is ranked.
    b = brackets.select(*[F.col(g).alias(f"_b_{g}") for g in group], "p", "r", "lo", "hi")
    if not group:
        b = F.broadcast(b)
    cond = [F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in group] + [F.col("v") <= F.col("hi")]
    joined = data.join(b, cond, "inner").select(*[F.col(f"_b_{g}").alias(g) for g in group], "p", "r", "lo", "v")
    keys = group + ["p"]
    below = (
        joined.filter(F.col("v") < F.col("lo"))
        .groupBy(*keys)
        .agg(F.count("*").alias("below"))
        .select(*[F.col(k).alias(f"_c_{k}") for k in keys], "below")
    )
    inside = joined.filter(F.col("v") >= F.col("lo"))
    w = Window.partitionBy(*keys).orderBy("v")
    ranked = inside.withColumn("k", F.row_number().over(w))
    picked = ranked.join(below, [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys], "left").select(
        *keys, "v", "k", "r", F.coalesce(F.col("below"), F.lit(0)).alias("below")
    )
    return picked.filter(F.col("k") + F.col("below") == F.col("r")).select(
        *group, "p", F.col("v").alias(value)
    )


def approx_percentiles(df: DataFrame, value: str, ps: Sequence[float], accuracy: int = 1_000) -> DataFrame:
    """One-pass percentiles with rank error at most ``n / accuracy``."""
    agg = df.agg(F.count(value).alias("n"), F.percentile_approx(value, list(ps), accuracy).alias("q"))
    return agg.filter(F.col("n") > 0).select(
        F.posexplode("q").alias("i", value)
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"), value)


def with_total(df: DataFrame, total: Column, name: str) -> DataFrame:
    """Attach a single global aggregate to every row through a one-row broadcast join."""
    t = df.agg(total.alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(t), "_one").drop("_one")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number", parts: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without pulling them into one task.

    Rows are range-partitioned on the sort keys (partition ``i`` holds only
    keys below those of partition ``i + 1``), numbered inside each partition,
    and shifted by the row counts of the partitions before it. Only the
    per-partition counts -- one row per partition -- are combined globally.
    ``order`` must make rows unique (end it with a key).
    """
    n_parts = parts or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged)
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = ranged.withColumn("_k", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_k")).cast("int"))
        .drop("_part", "_k", "_off")
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank", salts: int = 32
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their rank.

    A hot group is split: each of ``salts`` slices keeps only its own top
    ``k``, and the final ranking sees at most ``k * salts`` rows per group.
    ``order`` must make rows unique within a group.
    """
    salt = F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(salts))
    first = df.withColumn("_salt", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    )
    survivors = first.filter(F.col("_r") <= k).drop("_salt", "_r")
    ranked = survivors.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(name) <= k)
