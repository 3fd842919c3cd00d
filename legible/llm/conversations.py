"""The prefix tree of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. A
node is known by a 128-bit hash of the turns that lead to it, which is a running
XOR along each conversation, so nodes form without comparing conversations.

Totals go up in bands of ``HEIGHT`` levels. Within its band, a node adds its own
figures to each of its ancestors. The totals of the bands' top nodes then travel
from band to band, over twice the distance in each round, and the completed ones
are added to the nodes of the band above. So no node is copied more than
``HEIGHT`` times, and a conversation of a million turns needs 16 rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legible.operators.lineage import materialize

HEIGHT = 16
# Conversation ids are joined in parts that span 2 ** PART_BITS ids, so each part is small.
PART_BITS = 10
KEY = ["a", "b"]
FIGURES = ["n_children", "n_leaves", "saved"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth: the node's key, and those of its ancestors up to the next band's top."""
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    spoken = turns.filter("conv_id is not null").select(
        "conv_id",
        F.lit(1).alias("level"),
        "turn",
        *(F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in enumerate(KEY)),
        F.octet_length(said[1]).cast("bigint").alias("size"),
    )
    ids = spoken.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id is not null").select("conv_id"))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("level"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"))
    rows = spoken.unionByName(tops, allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), *KEY)
    depth = (F.row_number().over(order) - 1).cast("bigint")
    ends = F.lead("level").over(order).isNull()
    rows = rows.select("conv_id", "level", "turn", *KEY, "size", depth.alias("depth"), ends.cast("int").alias("ends"))
    # The hash of a turn includes its depth, so the same turns in another order give another node.
    placed = rows.withColumns({k: F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", *KEY[i:], *KEY[:i])) for i, k in enumerate(KEY)})
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    keyed = placed.withColumns({k: F.bit_xor(k).over(so_far.rowsBetween(Window.unboundedPreceding, 0)) for k in KEY})
    above = F.when(F.col("depth") == 0, 0).otherwise((F.col("depth") - 1) % HEIGHT + 1).cast("int")
    lists = {f"above_{k}": F.collect_list(k).over(so_far.rowsBetween(-HEIGHT, -1)) for k in KEY}
    cut = {name: F.slice(name, F.size(name) - above + 1, above) for name in lists}
    return keyed.withColumns(lists).withColumns(cut).select("conv_id", "depth", *KEY, "ends", F.coalesce("size", F.lit(0)).alias("size"), *lists)


def _sums(rows: DataFrame, figures: list[str]) -> DataFrame:
    return rows.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in figures))


def _to_ancestors(nodes: DataFrame, figures: dict[str, Column]) -> DataFrame:
    """The figures of each node once for every ancestor in its ``above`` lists; ``near`` is true for the parent."""
    zipped = F.arrays_zip(*(F.col(f"above_{k}").alias(k) for k in KEY))
    spread = nodes.select("*", F.posexplode(zipped).alias("at", "up")).withColumn("near", F.col("at") == F.size("above_a") - 1)
    return spread.select(*(F.col(f"up.{k}").alias(k) for k in KEY), *(value.cast("bigint").alias(name) for name, value in figures.items()))


def _across_bands(tops: DataFrame, deepest: int) -> DataFrame:
    """Totals of whole subtrees for the top nodes of bands, from those of their own band.

    Each round adds the totals of the nodes that a pointer leads from, then makes every pointer twice as long.
    """
    ups = [f"up_{k}" for k in KEY]
    figures = FIGURES[1:]
    reach = 1
    while reach <= deepest // HEIGHT:
        below = _sums(tops.filter("up_a is not null").select(*(F.col(u).alias(k) for u, k in zip(ups, KEY)), *figures), figures)
        further = tops.select(*(F.col(k).alias(f"via_{k}") for k in KEY), *(F.col(u).alias(f"next_{u}") for u in ups))
        grown = tops.join(below.withColumnsRenamed({name: f"more_{name}" for name in figures}), KEY, "left")
        grown = grown.withColumns({name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) for name in figures})
        met = reduce(lambda x, y: x & y, (F.col(f"up_{k}") == F.col(f"via_{k}") for k in KEY))
        moved = grown.join(further, met, "left").select("depth", *KEY, *figures, *(F.col(f"next_{u}").alias(u) for u in ups))
        tops, reach = materialize(moved), 2 * reach
    return tops


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at a node, joined by commas.

    The ids are first joined in small parts, which one task then hashes one after another.
    """
    part = F.shiftright(F.col("conv_id").cast("bigint"), PART_BITS).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    parts = paths.filter("ends = 1").groupBy(*KEY, part).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(name).to_pylist() for name in (*KEY, "ids"))):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), (*node, sha.hexdigest())))], schema)

    schema = pa.schema([*((k, pa.int64()) for k in KEY), ("ends_sha256", pa.string())])
    dealt = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return dealt.mapInArrow(digests, "a bigint, b bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree in which conversations share their common beginnings.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns play no part.
    ``conversations`` may name further ``conv_id``, which have no turns. Turns stand in order of ``turn``,
    null first; among equal numbers their content decides. Null roles and texts count as empty, repeated
    rows as repeated turns, and rows without a ``conv_id`` not at all. No conversations, no nodes.

    ``conv_id`` is the smallest conversation that passes a node and ``depth`` the number of turns up to it; the
    two name the node. ``parent_conv_id`` is that of the node above, and null at the root. ``n_convs`` counts
    the conversations through the node, ``n_children`` its next turns, ``n_leaves`` the nodes without any in its
    subtree. ``saved_bytes`` is what storing each shared turn once saves in the subtree. ``ends_sha256`` digests
    the ids of the conversations that end here.
    """
    paths = materialize(_paths(turns, conversations))
    above = [f"above_{k}" for k in KEY]
    nodes = paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.sum("ends").alias("ends"),
        F.first("size").alias("size"),
        *(F.first(name).alias(name) for name in above),
    )
    own = {"n_children": F.lit(0), "n_leaves": F.col("ends") == F.col("n_convs"), "saved": (F.col("n_convs") - 1) * F.col("size")}
    nodes = materialize(nodes.withColumns({name: value.cast("bigint") for name, value in own.items()}).drop("ends", "size"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    inside = F.col("depth") % HEIGHT != 0
    upward = {"n_children": F.col("near"), **{name: F.when(inside, F.col(name)).otherwise(0) for name in FIGURES[1:]}}
    band = nodes.select(*KEY, *FIGURES).unionByName(_to_ancestors(nodes, upward))
    if deepest >= HEIGHT:
        band = materialize(_sums(band, FIGURES))
        tops = nodes.filter(~inside).drop(*FIGURES).join(band, KEY)
        pointers = {f"up_{k}": F.try_element_at(f"above_{k}", F.lit(1)) for k in KEY}
        whole = _across_bands(tops.withColumns(pointers).select("depth", *KEY, *FIGURES[1:], *pointers), deepest)
        lower = nodes.filter(~inside & (F.col("depth") > 0)).select(*KEY, *above).join(whole, KEY)
        band = band.unionByName(_to_ancestors(lower, {"n_children": F.lit(0), **{name: F.col(name) for name in FIGURES[1:]}}))

    parents = nodes.select(*(F.col(k).alias(f"parent_{k}") for k in KEY), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.drop(*FIGURES).join(_sums(band, FIGURES), KEY).join(_ends(paths), KEY, "left")
    full = full.withColumns({f"its_{k}": F.try_element_at(f"above_{k}", F.lit(-1)) for k in KEY})
    return full.join(parents, [F.col(f"its_{k}") == F.col(f"parent_{k}") for k in KEY], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
