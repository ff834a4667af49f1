"""Hard negatives for contrastive training: vectors of another label that come close to an anchor's positives.

The scores of an anchor are read once, from the highest down. A positive on the way opens a window below its own score,
and the negatives that follow are its hard ones until the window is full or the scores have fallen too far.

1. Anchors and vectors meet in blocks. Each block names its best positives for every anchor.
2. The blocks meet again with the positives known, and each names the first negatives of every window. Nothing else can
   be in a result, so a block passes on a few rows for each anchor instead of every pair.
3. These scores are packed into keys (anchor, descending score, id), and one shuffle sorts them by key. An iterator
   reads them and keeps no more than the open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentlake.llm.store import written

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least so many percent of its positive, and no more than the positive.
LEAST_PERCENT = 80
#: Components are multiplied by this and rounded down, so that all scores are exact whole numbers.
SCALE = 256
ROW_BLOCK = 16_384
ANCHOR_BLOCK = 65_536
_CHUNK = 2_048


def _matrix(table: pa.Table, scale: int) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64) * scale).reshape(len(table), -1 if len(flat) else 0)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, in the fastest type that holds every partial sum exactly."""
    longest = [np.sqrt((side ** 2).sum(axis=1)).max(initial=0) for side in (left, right)]
    for bits, kind in ((24, np.float32), (53, np.float64)):
        if longest[0] * longest[1] < 2 ** (bits - 1):
            return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in side], dtype=object) for side in (left, right)]
    return (whole[0] @ whole[1].T).astype(np.int64)


def _least(top: np.ndarray, percent: int) -> np.ndarray:
    """The smallest whole number that is at least ``percent`` of ``top``, without a product beyond 64 bits."""
    return top // 100 * percent - (-(top % 100) * percent) // 100


def _order(owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -score, owner))


def _first(owner: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """Which rows are among the first ``count`` fitting ones of their owner; rows of an owner stand together."""
    so_far = np.cumsum(fits)
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.zeros(0, int)
    before = np.repeat(so_far[starts] - fits[starts], np.diff(np.append(starts, len(owner))))
    return fits & (so_far - before <= count)


def _best_positives(count: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(rows):
            (own, own_label, left), (ids, label, right) = [
                (t["id"].to_numpy(), t["label"].to_numpy(), _matrix(t, scale)) for t in (anchors, rows)]
            for kind in np.unique(own_label):
                mine, theirs = np.flatnonzero(own_label == kind), np.flatnonzero(label == kind)
                for a in range(0, len(mine), _CHUNK):
                    part, kept = mine[a:a + _CHUNK], np.zeros((3, 0), np.int64)
                    for b in range(0, len(theirs), _CHUNK):
                        others = theirs[b:b + _CHUNK]
                        scores = exact_products(left[part], right[others])
                        last = max(scores.shape[1] - count - 1, 0)
                        # One more than asked for, since the anchor itself may be among them.
                        near = scores >= np.partition(scores, last, axis=1)[:, last, None]
                        row, column = np.nonzero(near & (own[part][:, None] != ids[others][None, :]))
                        kept = np.hstack((kept, [own[part][row], scores[row, column], ids[others][column]]))
                        kept = kept[:, _order(*kept)]
                        kept = kept[:, _first(kept[0], np.ones(kept.shape[1], bool), count)]
                    found.append(kept)
        return pa.table(dict(zip(("anchor", "score", "id"), np.hstack(found))))
    return best


def _window_negatives(count: int, percent: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def select(kept: np.ndarray, tops: np.ndarray) -> np.ndarray:
        """Rows (place of anchor, score, id) that are among the first of any window of their anchor."""
        kept = kept[:, _order(*kept)]
        wanted = np.zeros(kept.shape[1], bool)
        for top in tops.T:
            top = top[kept[0]]
            wanted |= _first(kept[0], (top >= 0) & (kept[1] <= top) & (kept[1] >= _least(top, percent)), count)
        return kept[:, wanted]

    def negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(rows):
            (own, own_label, left), (ids, label, right) = [
                (t["id"].to_numpy(), t["label"].to_numpy(), _matrix(t, scale)) for t in (anchors, rows)]
            tops = [np.array(t, dtype=np.int64) for t in anchors["tops"].to_pylist()]
            # An absent positive and one below zero have empty windows.
            padded = np.full((len(own), max(map(len, tops))), -1, dtype=np.int64)
            for place, top in enumerate(tops):
                padded[place, :len(top)] = top
            low = np.where(padded >= 0, _least(padded, percent), np.iinfo(np.int64).max).min(axis=1)
            for a in range(0, len(own), _CHUNK):
                part, kept = slice(a, a + _CHUNK), np.zeros((3, 0), np.int64)
                for b in range(0, len(ids), _CHUNK):
                    others = slice(b, b + _CHUNK)
                    scores = exact_products(left[part], right[others])
                    row, column = np.nonzero((scores <= padded[part].max(axis=1)[:, None])
                                             & (scores >= low[part][:, None])
                                             & (own_label[part][:, None] != label[others][None, :]))
                    kept = select(np.hstack((kept, [row, scores[row, column], ids[others][column]])), padded[part])
                kept[0] = own[part][kept[0]]
                found.append(kept)
        return pa.table(dict(zip(("anchor", "score", "id"), np.hstack(found))))
    return negatives


def read_windows(keys: Iterator[tuple[tuple[int, int, int, int], None]], positives: int, negatives: int,
                 percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Hard negatives from keys (anchor, minus score, 0 for a positive or 1 for a negative, id) in ascending order."""
    anchor, seen, windows = None, 0, []
    for (own, below, negative, other), _ in keys:
        score = -below
        if own != anchor:
            anchor, seen, windows = own, 0, []
        if not negative:
            if seen < positives:
                windows.append([other, score, 0])
            seen += 1
            continue
        windows = [w for w in windows if w[2] < negatives and 100 * score >= percent * w[1]]
        for window in windows:
            window[2] += 1
            yield own, window[0], window[2], other, window[1], score


def _meet(anchors: DataFrame, rows: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], anchor_blocks: int,
          row_blocks: int) -> DataFrame:
    """Run ``task`` for every block of anchors with every block of rows of the same vector length."""
    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))) \
            .withColumn("length", F.size("vector")).groupBy("length", "anchor_block", "row_block")
    return dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(
        dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)).applyInArrow(
        task, "anchor long, score long, id long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """The first ``negatives`` hard negatives for each of the first ``positives`` positives of each anchor.

    One row each: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, then smaller ids. A hard negative has another label than the anchor and
    scores from ``percent`` of the positive's score up to all of it, so a positive below zero has none. Ids and labels
    are whole numbers. Rows with a null id, label or vector, or a null or non-finite component, take no part; vectors of
    different lengths are never compared. Rows that repeat an id are partners of their own, but never of an anchor with
    that id, and such an anchor counts once, with its smallest label and vector. A score beyond 64 bits is an error.
    """
    item = F.col(vector)
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & item.isNotNull() & ~F.exists(
        item, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    columns = [F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), item.alias("vector")]
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(*columns)
    anchors = written(vectors.filter(F.coalesce(usable & is_anchor, F.lit(False))).select(*columns).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1, -(-rows.count() // ROW_BLOCK) or 1

    own = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = written(_meet(anchors, rows, _best_positives(positives, scale), *blocks).withColumn(
        "place", F.row_number().over(own)).filter(F.col("place") <= positives), "positives")
    tops = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("tops"))
    hard = _meet(anchors.join(tops, "id"), rows, _window_negatives(negatives, percent, scale), *blocks)

    scores = best.select("anchor", "score", F.lit(0).alias("negative"), "id").unionByName(
        hard.select("anchor", "score", F.lit(1).alias("negative"), "id"))
    keys = scores.rdd.map(lambda r: ((r[0], -r[1], r[2], r[3]), None))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = keys.repartitionAndSortWithinPartitions(parts, lambda key: hash(key[0])).mapPartitions(
        lambda part: read_windows(part, positives, negatives, percent))
    return vectors.sparkSession.createDataFrame(
        read, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        verifySchema=False)
