"""What a tree model says for every mix of a row's features and a reference point, from one walk through its trees.

Where a row and the reference take different branches, the walk follows both and notes which features must come from the
row and which from the reference. So it visits the few leaves that some mix reaches, instead of running the model for all
``2 ** features`` mixes. Trees are flat arrays that are broadcast; their size is that of the model, whatever the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentlake.session import checkpoint_dir

#: Rows walked at a time; the table of leaves by mix takes 8 * 3 ** features bytes for each.
CHUNK_ROWS = 256
#: Probabilities and margins are kept inside these bounds, as in scoring.
LEAST_PROBABILITY, LARGEST_MARGIN = 1e-15, 40.0


@dataclass
class Trees:
    """Nodes of all trees; ``feature`` is -1 at a leaf. Leaf values add up to the margin, or to a probability."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    probability: bool

    def margin(self, total: np.ndarray) -> np.ndarray:
        if not self.probability:
            return total
        inside = np.clip(total, LEAST_PROBABILITY, 1 - LEAST_PROBABILITY)
        return np.clip(np.log(inside / (1 - inside)), -LARGEST_MARGIN, LARGEST_MARGIN)


def trees_of(known: Trees | None, pipeline: PipelineModel | None, params: dict, scratch: DataFrame) -> Trees | None:
    """The trees of a model: its ``known`` ones, else those of its pipeline, or None if that has none or splits on categories.

    Reading nodes one by one from the JVM takes minutes for a forest, so they are read from the model's saved form.
    """
    if known is not None:
        return known
    learner, margin_from_raw = pipeline.stages[-1] if pipeline is not None else None, params.get("margin_from_raw")
    if not hasattr(learner, "trees") and not hasattr(learner, "depth"):
        return None
    spark = scratch.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/trees-{uuid.uuid4().hex}"
    learner.write().save(path)
    rows = spark.read.parquet(f"{path}/data")
    rows = rows.select("treeID", "nodeData.*") if "treeID" in rows.columns else rows.select(F.lit(0).alias("treeID"), "*")
    weights = learner.treeWeights if hasattr(learner, "trees") else [1.0]
    votes = F.col("impurityStats")
    value = F.col("prediction") if margin_from_raw is not None else votes[1] / F.aggregate(votes, F.lit(0.0), lambda a, b: a + b)
    nodes = rows.select(
        "treeID", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.col("split.numCategories").alias("categories"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        value.alias("value")).orderBy("treeID", "id").toPandas()
    if (nodes["categories"] >= 0).any():
        return None
    tree = nodes["treeID"].to_numpy()
    roots = np.searchsorted(tree, np.arange(len(weights)))
    scale = np.array(weights) * (1 / sum(weights) if margin_from_raw is None else margin_from_raw)
    return Trees(nodes["feature"].to_numpy(), nodes["threshold"].to_numpy(np.float64),
                 nodes["leftChild"].to_numpy() + roots[tree], nodes["rightChild"].to_numpy() + roots[tree],
                 nodes["value"].to_numpy() * scale[tree], roots, margin_from_raw is None)


def mixed_margins(trees: Trees, rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The margin of every row (first axis) for every mix (second axis).

    Bit ``i`` of a mix says that feature ``i`` comes from the row, not from the reference.
    """
    count, width = rows.shape
    bits = np.arange(2 ** width)
    threes = ((bits[:, None] >> np.arange(width) & 1) * 3 ** np.arange(width)).sum(axis=1)
    # A leaf that needs some features from the row and some from the reference counts for all mixes that agree.
    digits = np.arange(3 ** width)[:, None] // 3 ** np.arange(width) % 3
    own = ((digits == 1) << np.arange(width)).sum(axis=1)
    other = ((digits == 2) << np.arange(width)).sum(axis=1)
    agrees = ((bits & own[:, None]) == own[:, None]) & ((bits & other[:, None]) == 0)
    reference_left = reference[trees.feature] <= trees.threshold
    leaves = np.zeros(count * 3 ** width)
    row = np.repeat(np.arange(count), len(trees.roots))
    node = np.tile(trees.roots, count)
    on, off = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    while len(row):
        done = trees.feature[node] < 0
        leaves += np.bincount(row[done] * 3 ** width + threes[on[done]] + 2 * threes[off[done]],
                              trees.value[node[done]], len(leaves))
        row, node, on, off = row[~done], node[~done], on[~done], off[~done]
        feature = trees.feature[node]
        bit = 1 << feature
        row_left, other_left = rows[row, feature] <= trees.threshold[node], reference_left[node]
        fixed = (off & bit) > 0
        forks = (row_left != other_left) & ~fixed & ((on & bit) == 0)
        taken = np.where(fixed, other_left, row_left)
        row = np.concatenate((row, row[forks]))
        left = np.concatenate((taken, other_left[forks]))
        node = np.concatenate((node, node[forks]))
        node = np.where(left, trees.left[node], trees.right[node])
        on, off = np.concatenate((on | bit * forks, on[forks])), np.concatenate((off, off[forks] | bit[forks]))
    return trees.margin(leaves.reshape(count, -1) @ agrees)


def _weigh(shipped) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, reference, weights = shipped.value
        for batch in (b.slice(i, CHUNK_ROWS) for b in batches for i in range(0, b.num_rows, CHUNK_ROWS)):
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]).astype(np.float64)
            margins = mixed_margins(trees, rows, reference)
            sums = margins @ weights
            lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(margins[:, 0].copy())], ["key", "sums", "base"])
    return weigh


def weighted_mixes(rows: DataFrame, key: Column, trees: Trees, reference: dict[str, float], features: tuple[str, ...],
                   weights: np.ndarray) -> DataFrame:
    """For each row its ``key``, the ``sums`` of its margins over all mixes by each column of ``weights``, and ``base``.

    ``base`` is the margin of the reference. Null features count as not a number and go right at every split.
    """
    chosen = rows.select(key.alias("key"), *[F.col(c).cast("double").alias(c) for c in features])
    shipped = rows.sparkSession.sparkContext.broadcast((trees, np.array([reference[c] for c in features]), weights))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(_weigh(shipped), f"key {kind}, sums array<double>, base double")
