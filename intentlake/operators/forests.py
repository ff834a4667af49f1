"""Random forests grown level by level from histograms.

Splits are sought between at most ``BINS`` ranges of each feature. Rows that agree in all ranges are the same to every
tree, so they are merged into one cell with its rows per class before any tree is grown. A pass over the cells then serves
one level of all trees; only the best split of each node leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentlake.operators.tree_paths import Trees
from intentlake.session import cut_lineage

BINS = 32
#: Cells that one task holds at a time.
BLOCK_CELLS = 250_000
SPLIT_COLUMNS = ("slot", "feature", "cut", "left0", "left1", "rows0", "rows1")
NODE_COLUMNS = ("node", "feature", "threshold", "left_child", "right_child", "value", "is_root")


def range_of(column: str, edges: list[float]) -> Column:
    """How many of ``edges`` lie below the value; null counts as not a number, which is above all."""
    value = F.coalesce(F.col(column).cast("double"), F.lit(float("nan")))
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < value)) if edges else F.lit(0)


def balanced_edges(train: DataFrame, features, label: str) -> list[list[float]]:
    """Range limits of each feature: quantiles of either class, since both have the same weight in all."""
    shares = [i / (BINS // 2) for i in range(1, BINS // 2)]
    found = train.filter(F.col(label).isin(0, 1)).groupBy(label).agg(
        *[F.percentile_approx(F.col(c).cast("double"), shares).alias(f"q{i}") for i, c in enumerate(features)]).collect()
    return [sorted({v for r in found for v in r[f"q{i}"] or [] if v == v}) for i in range(len(features))]


def _pack(width: int) -> Callable[[tuple[int, ...], pd.DataFrame], pd.DataFrame]:
    names = [f"b{i}" for i in range(width)]

    def pack(key: tuple[int, ...], cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(names)  # always the same order, so that rows can be drawn again for each level
        return pd.DataFrame({"block": [key[0]], "bins": [cells[names].to_numpy(np.uint8).tobytes()],
                             "rows": [cells[["n0", "n1"]].to_numpy(np.int64).tobytes()]})
    return pack


def best_splits(slots: np.ndarray, counts: np.ndarray, drawn: np.ndarray, weights: np.ndarray, leaf: int) -> pd.DataFrame:
    """The split of each node that lowers the Gini impurity most, with feature -1 where none does.

    ``counts`` holds the rows of a node by drawn feature, range and class.
    """
    left = counts.cumsum(axis=2)[:, :, :-1]
    total = counts.sum(axis=2, keepdims=True)

    def purity(rows: np.ndarray) -> np.ndarray:
        weighed = rows * weights
        return (weighed ** 2).sum(axis=-1) / np.maximum(weighed.sum(axis=-1), 1e-300)
    gain = purity(left) + purity(total - left) - purity(total)
    enough = np.minimum(left.sum(axis=-1), (total - left).sum(axis=-1)) >= leaf
    gain = np.where(enough, gain, 0.0).reshape(len(slots), -1)
    best, each = gain.argmax(axis=1), np.arange(len(slots))
    which, cut = np.divmod(best, left.shape[2])
    splits = gain[each, best] > 1e-9 * (total[:, 0, 0] * weights).sum(axis=-1)
    return pd.DataFrame(dict(zip(SPLIT_COLUMNS, (
        slots, np.where(splits, drawn[each, which], -1), cut, *left[each, which, cut].T, *total[:, 0, 0].T))))


def _grow_level(shipped, groups: int, bootstrap: bool, seed: int, finish) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For every tree of a group, the rows of a block in each open node, by drawn feature and range."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        feature, cut, left, slot_of, drawn, trees, depth = shipped.value
        width = drawn.shape[1]
        for work in (w for batch in batches for w in batch.itertuples()):
            rows = np.frombuffer(work.rows, np.int64).reshape(-1, 2)
            bins = np.frombuffer(work.bins, np.uint8).reshape(len(rows), -1)
            for tree in range(work.group, trees, groups):
                taken = np.random.default_rng((seed, tree, work.block)).poisson(rows) if bootstrap else rows
                cell = np.flatnonzero(taken.any(axis=1))
                node = np.full(len(cell), tree)
                for _ in range(depth):
                    inner = feature[node] >= 0
                    cell, node = cell[inner], node[inner]
                    node = left[node] + (bins[cell, feature[node]] > cut[node])
                slot = slot_of[node]
                cell, slot = cell[slot >= 0], slot[slot >= 0]
                if not len(slot):
                    continue
                first, last = slot.min(), slot.max()  # the open nodes of a tree follow each other
                size = (last - first + 1) * width * BINS
                at = (slot - first)[:, None] * width * BINS + np.arange(width) * BINS + bins[cell[:, None], drawn[slot]]
                counts = np.stack([np.bincount(at.ravel(), np.repeat(taken[cell, c], width), size) for c in (0, 1)], axis=-1)
                yield finish(np.arange(first, last + 1), counts.reshape(-1, width, BINS, 2), drawn[first:last + 1])
    return run


def _as_bytes(slots: np.ndarray, counts: np.ndarray, drawn: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"slot": slots, "counts": [c.tobytes() for c in counts]})


def _merge_blocks(shipped, weights: np.ndarray, leaf: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        drawn = shipped.value[4]
        slots, of = np.unique(parts["slot"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(slots), drawn.shape[1], BINS, 2))
        for i, part in zip(of, parts["counts"]):
            counts[i] += np.frombuffer(part).reshape(counts.shape[1:])
        return best_splits(slots, counts, drawn[slots], weights, leaf)
    return merge


def grow_forest(train: DataFrame, features, label: str, trees: int, depth: int, leaf: int, bootstrap: bool, seed: int,
                block_cells: int = BLOCK_CELLS) -> Trees:
    """Class-balanced trees, each on its own draw of the rows; a split looks at the square root of all features.

    A leaf keeps at least ``leaf`` drawn rows. A row is drawn as often as a Poisson variable of mean 1 says, so a cell is
    drawn as often as one whose mean is its number of rows.
    """
    spark, width = train.sparkSession, len(features)
    edges = balanced_edges(train, features, label)
    cells = cut_lineage(train.groupBy(*[range_of(c, e).alias(f"b{i}") for i, (c, e) in enumerate(zip(features, edges))])
                        .agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")))
    size = cells.agg(F.count(F.lit(1)).alias("cells"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).first()
    if not size["n0"] or not size["n1"]:
        raise ValueError("a forest needs both classes")
    weights = np.array([(size["n0"] + size["n1"]) / (2.0 * size[c]) for c in ("n0", "n1")])
    blocks, groups = -(-size["cells"] // block_cells), min(trees, 2 * spark.sparkContext.defaultParallelism)
    packed = cells.groupBy(F.pmod(F.xxhash64(*[f"b{i}" for i in range(width)]), F.lit(blocks)).alias("block")).applyInPandas(
        _pack(width), "block long, bins binary, rows binary")
    work = cut_lineage(packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartitionByRange(
        blocks * groups, "group", "block"))

    rng, several = np.random.default_rng(seed), int(np.ceil(np.sqrt(width)))
    feature, cut, left = np.full(trees, -1), np.zeros(trees, np.int64), np.zeros(trees, np.int64)
    rows, is_open = np.zeros((trees, 2)), np.arange(trees)
    schema = "slot long, feature long, cut long, left0 double, left1 double, rows0 double, rows1 double"
    for level in range(depth):
        if not len(is_open):
            break
        drawn = rng.permuted(np.tile(np.arange(width), (len(is_open), 1)), axis=1)[:, :several]
        slot_of = np.full(len(feature), -1)
        slot_of[is_open] = np.arange(len(is_open))
        shipped = spark.sparkContext.broadcast((feature, cut, left, slot_of, drawn, trees, level))
        if blocks == 1:
            found = work.mapInPandas(_grow_level(shipped, groups, bootstrap, seed, lambda *node: best_splits(
                *node, weights, leaf)), schema)
        else:
            found = work.mapInPandas(_grow_level(shipped, groups, bootstrap, seed, _as_bytes), "slot long, counts binary") \
                .groupBy(F.floor(F.col("slot") / 512)).applyInPandas(_merge_blocks(shipped, weights, leaf), schema)
        splits = found.toPandas().sort_values("slot")  # one row for each open node
        shipped.unpersist()
        node = is_open[splits["slot"].to_numpy()]
        rows[node] = splits[["rows0", "rows1"]]
        inner = splits["feature"].to_numpy() >= 0
        node, splits = node[inner], splits[inner]
        feature[node], cut[node] = splits["feature"], splits["cut"]
        left[node] = len(feature) + 2 * np.arange(len(node))
        ours = splits[["left0", "left1"]].to_numpy()
        children = np.stack([ours, rows[node] - ours], axis=1).reshape(-1, 2)
        is_open = len(feature) + np.flatnonzero((children.sum(axis=1) >= 2 * leaf) & (children > 0).all(axis=1))
        feature = np.concatenate([feature, np.full(len(children), -1)])
        cut, left = (np.concatenate([a, np.zeros(len(children), np.int64)]) for a in (cut, left))
        rows = np.concatenate([rows, children])
    weighed = rows * weights
    share = np.where(weighed.sum(axis=1) > 0, weighed[:, 1] / np.maximum(weighed.sum(axis=1), 1e-300), 0.5)
    limits = np.array([e + [np.inf] * (BINS - len(e)) for e in edges])
    return Trees(feature, limits[feature, cut], left, left + 1, share / trees, np.arange(trees), True)


def node_table(trees: Trees, spark) -> DataFrame:
    """The nodes as a table, to be saved with a model."""
    nodes = np.arange(len(trees.feature))
    return spark.createDataFrame(pd.DataFrame(dict(zip(NODE_COLUMNS, (
        nodes, trees.feature, trees.threshold, trees.left, trees.right, trees.value, np.isin(nodes, trees.roots))))))


def trees_from(nodes: DataFrame) -> Trees:
    """The trees of a ``node_table``."""
    found = nodes.orderBy("node").toPandas()
    columns = [found[c].to_numpy() for c in NODE_COLUMNS[1:-1]]
    return Trees(*columns, np.flatnonzero(found["is_root"]), True)


def forest_score(trees: Trees, features, spark) -> Column:
    """The mean share of class 1 in the leaves that a row falls into."""
    shipped = spark.sparkContext.broadcast(trees)
    edges = [np.unique(trees.threshold[trees.feature == i]) for i in range(len(features))]

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        t = shipped.value
        # limits as ranks among the limits of their feature, so that equal rows are walked once
        rank = np.zeros(len(t.feature), np.int64)
        for i, e in enumerate(edges):
            rank[t.feature == i] = np.searchsorted(e, t.threshold[t.feature == i])
        for columns in parts:
            seen = np.column_stack([np.searchsorted(e, c.to_numpy(np.float64)) for e, c in zip(edges, columns)])
            kinds, of = np.unique(seen.astype(np.uint8), axis=0, return_inverse=True)
            total = np.zeros(len(kinds))
            for root in t.roots:
                row, node = np.arange(len(kinds)), np.full(len(kinds), root)
                while len(row):
                    done = t.feature[node] < 0
                    total[row[done]] += t.value[node[done]]
                    row, node = row[~done], node[~done]
                    node = np.where(kinds[row, t.feature[node]] <= rank[node], t.left[node], t.right[node])
            yield pd.Series(total[of.ravel()])
    return score(*[F.col(c).cast("double") for c in features])
