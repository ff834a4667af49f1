"""A Merkle manifest of a dataset: one root hash for all rows, and for each row a proof that it belongs to it.

Rows are leaves, ordered by key within their group. Every two neighbouring nodes become the hash of both, a last node
without a neighbour becomes the hash of itself, until a group has one node, its subroot. The subroots, ordered by
group, become the root in the same way.

The rank of a leaf, written in binary, says where it stands in the tree. Leaves are cut into blocks of
``2 ** BLOCK_LEVELS``; in a block, the digits of the rank are grouped away one after the other, from the last, and
each parent nests its children. So a block ends as one row, from which transforms take the proofs of all its leaves.
The tops of the blocks are the leaves of the next blocks, until one is left. On the way back, each block gets the rest
of its proofs from the block above, one row a block; single leaves are never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentlake.llm.store import written

BLOCK_LEVELS = 8
_STEPS = "array<struct<side:int,hash:string>>"
#: What a step of a proof does with the hash so far: nothing stands beside it, or the sibling comes before or after it.
ALONE, BEFORE, AFTER = 0, 1, 2


def row_hash(*values: Column) -> Column:
    """SHA-256 of some values as text, each with its length in bytes before it; a null counts as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash leads to through the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda so_far, step: F.sha2(
        F.when(step["side"] == ALONE, so_far).when(step["side"] == BEFORE, F.concat(step["hash"], so_far))
        .otherwise(F.concat(so_far, step["hash"])), 256))


def _ranked(nodes: DataFrame) -> DataFrame:
    """Add the ``rank`` of each node (from 0) in its group by key, then hash, and the ``size`` of the group."""
    order = ["group", "key", "hash"]
    placed = written(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "ordered-nodes")
    # The upper bits of a place are the partition, so a group is a run of places in each partition that it touches.
    part = F.shiftright("place", 33)
    runs = placed.groupBy("group", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    own = Window.partitionBy("group")
    starts = runs.select(F.col("group").alias("own_group"), F.col("part").alias("own_part"), F.sum("rows").over(own).alias("size"), (
        F.col("first") + F.col("rows") - F.sum("rows").over(own.orderBy("part"))).alias("origin"))
    return placed.join(starts, F.col("group").eqNullSafe(F.col("own_group")) & (part == F.col("own_part"))).select(
        "group", "size", (F.col("place") - F.col("origin")).alias("rank"), "hash", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row a block, with the nodes of the block nested in ``node`` by the digits of their ranks."""
    digits = [f"digit_{level}" for level in range(BLOCK_LEVELS)]
    block = ["group", "size", "block"]
    rows = nodes.select("group", "size", F.shiftright("rank", BLOCK_LEVELS).alias("block"), *[
        F.shiftright("rank", level).bitwiseAND(1).alias(digit) for level, digit in enumerate(digits)],
        F.struct("hash", "item").alias("node"))
    # One shuffle and one sort serve all groupings, since each groups by a beginning of the same columns.
    rows = rows.repartition("group", "block").sortWithinPartitions(*block, *reversed(digits))
    for level, digit in enumerate(digits):
        left = block + digits[:level:-1]
        pair = rows.groupBy(*left).agg(*[F.first(F.when(F.col(digit) == side, F.col("node")), True).alias(f"child_{side}")
                                         for side in (0, 1)])
        both = F.concat("child_0.hash", F.coalesce("child_1.hash", F.lit("")))
        rows = pair.select(*left, F.struct(
            F.when(F.col("size") > 2 ** level, F.sha2(both, 256)).otherwise(F.col("child_0.hash")).alias("hash"),
            F.array_compact(F.array("child_0", "child_1")).alias("children")).alias("node"))
    return rows


def _paths(node: Column, size: Column) -> Column:
    """All leaves below ``node``, each with the steps of its proof up to there."""
    def below(path: Column, hashed: Column) -> Column:
        children = path["node"]["children"]

        def step(child: Column, place: Column) -> Column:
            sibling = F.get(children, 1 - place)
            side = F.when(sibling.isNull(), ALONE).when(place == 1, BEFORE).otherwise(AFTER)
            own = F.array(F.struct(side.alias("side"), sibling["hash"].alias("hash")))
            return F.struct(child.alias("node"),
                            F.when(hashed, F.concat(own, path["steps"])).otherwise(path["steps"]).alias("steps"))
        return F.transform(children, step)

    paths = F.array(F.struct(node.alias("node"), F.array().cast(_STEPS).alias("steps")))
    for level in reversed(range(BLOCK_LEVELS)):
        hashed = size > 2 ** level
        paths = F.flatten(F.transform(paths, lambda path: below(path, hashed)))
    return paths


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all heights, lowest first, and the top node of each group."""
    nodes = _ranked(nodes)
    largest = nodes.agg(F.max("size")).first()[0] or 1
    heights = []
    while largest > 1 or not heights:
        heights.append(written(_blocks(nodes), "tree-blocks"))
        nodes = heights[-1].select("group", F.ceil(F.col("size") / 2 ** BLOCK_LEVELS).alias("size"),
                                   F.col("block").alias("rank"), "node.hash", F.struct("block").alias("item"))
        largest = -(-largest // 2 ** BLOCK_LEVELS)
    return heights, nodes.select("group", "hash")


def _descend(heights: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of the lowest blocks with whole proofs; ``tops`` has the group, block 0, the proof and more columns."""
    more = [c for c in tops.columns if c not in ("group", "block", "proof")]
    for blocks in reversed(heights):
        above = tops.select(F.col("group").alias("own_group"), F.col("block").alias("own_block"), "proof", *more)
        leaves = blocks.join(above, F.col("group").eqNullSafe(F.col("own_group")) & (F.col("block") == F.col("own_block"))) \
            .select("group", "proof", *more, F.explode(_paths(F.col("node"), F.col("size"))).alias("leaf"))
        tops = leaves.select("group", "leaf.node.item.*", F.col("leaf.node.hash").alias("hash"),
                             F.concat("leaf.steps", "proof").alias("proof"), *more)
    return tops


def build_manifest(rows: DataFrame, leaf: str = "leaf", group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their own hash in ``leaf``.

    ``proof`` lists the siblings from the leaf to the root, as ``fold_proof`` takes them. Groups and keys stand in
    ascending order, nulls first, text by its bytes; rows with equal keys stand in the order of their hashes, so
    repeated rows are leaves of their own. An empty table has no root and gives no rows. Columns that are named like
    the added ones are replaced. All columns travel through the tree: select those that are needed first.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = written(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("hash"),
                                 F.struct(F.struct(*kept).alias("row")).alias("item")), "leaves")
    heights, subroots = _climb(leaves)
    group_heights, root = _climb(subroots.select(F.lit(0).alias("group"), F.col("group").alias("key"), "hash",
                                                 F.struct(F.col("group").alias("own")).alias("item")))
    start = root.select("group", F.lit(0).alias("block"), F.array().cast(_STEPS).alias("proof"), F.col("hash").alias("root"))
    tops = _descend(group_heights, start).select(
        F.col("own").alias("group"), F.lit(0).alias("block"), "proof", "root", F.col("hash").alias("subroot"))
    return _descend(heights, tops).select("row.*", "subroot", "root", "proof")
