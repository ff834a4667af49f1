"""Exact nearest-neighbour and radius joins with kd-cell blocking.

A kd partition of space is grown from a hash-seeded sample (at most
``max_cells`` leaves, so the broadcast box list stays small). Every point is
assigned to its leaf cell. Each cell then answers, with NumPy inside a
cogrouped task, the queries sent to it:

1. every point asks its home cell, which yields a local k-th distance r;
2. every point asks each other cell whose box lies within r (only those can
   hold closer points; found by a pruned descent of the kd tree), and the
   cells return points within r;
3. candidates are merged per point with a window over its few candidates.

The result is exact: a point outside the asked cells is farther than r,
which is already beaten by k local candidates. No pair is formed outside a
cell's own block.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentlake.session import cut_lineage, write_once

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
    T.StructField("distance", T.DoubleType()), T.StructField("radius", T.DoubleType()),
])
EDGE_TABLE = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("distance", pa.float64()), ("radius", pa.float64())])


def _median_cut(points: np.ndarray):
    """The widest dimension and a value that leaves points on both sides (``<=`` goes left), or None."""
    low, high = points.min(axis=0), points.max(axis=0)
    d = int(np.argmax(high - low))
    if not high[d] > low[d]:
        return None
    x = points[:, d]
    t = float(np.median(x))
    return d, t if t < high[d] else float(x[x < high[d]].max())


def _grow_kd(sample: np.ndarray, leaf_rows: int, max_cells: int):
    """Median splits of the fullest cell first, so that a spent budget leaves cells of like size.

    Returns the split arrays and the boxes of the leaves.
    """
    dims = sample.shape[1]
    feature, threshold, left, right = [-1], [0.0], [-1], [-1]
    cells = [(-len(sample), 0, np.arange(len(sample)), np.full(dims, -np.inf), np.full(dims, np.inf))]
    leaves = []
    while cells and len(cells) + len(leaves) < max_cells:
        size, node, idx, lo, hi = heapq.heappop(cells)
        cut = _median_cut(sample[idx]) if -size > leaf_rows else None
        if cut is None:
            leaves.append((node, lo, hi))
            continue
        d, t = feature[node], threshold[node] = cut
        go = sample[idx, d] <= t
        lhi, rlo = hi.copy(), lo.copy()
        lhi[d] = rlo[d] = t
        for side, own, box in ((left, idx[go], (lo, lhi)), (right, idx[~go], (rlo, hi))):
            side[node] = len(feature)
            heapq.heappush(cells, (-len(own), len(feature), own, *box))
            feature.append(-1)
            threshold.append(0.0)
            left.append(-1)
            right.append(-1)
    leaves += [(node, lo, hi) for _, node, _, lo, hi in cells]
    leaf = np.full(len(feature), -1)
    leaf[[node for node, _, _ in leaves]] = np.arange(len(leaves))
    tree = {"feature": np.array(feature), "threshold": np.array(threshold), "left": np.array(left),
            "right": np.array(right), "leaf": leaf}
    return tree, np.array([lo for _, lo, _ in leaves]), np.array([hi for _, _, hi in leaves])


def _leaf_of(x: np.ndarray, tree) -> np.ndarray:
    idx = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    feat, thr, left, right = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    while True:
        f = feat[idx]
        inner = f >= 0
        if not inner.any():
            break
        fi = np.where(inner, f, 0)
        go = x[rows, fi] <= thr[idx]
        idx = np.where(inner, np.where(go, left[idx], right[idx]), idx)
    return tree["leaf"][idx]


def _vectors(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """An Arrow column of arrays as an (n, dims) float matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype="float64").reshape(-1, dims)


def _vector_column(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype="int32") * x.shape[1]), pa.array(x.ravel()))


class KdCells:
    """A kd partition of the points of ``df`` (columns ``id`` and array ``v``).

    The tree is grown from about 16 sampled points per cell (100,000 at least, a million at most with 65,536
    cells), so that cells hold like numbers of rows at every table size.
    """

    def __init__(self, df: DataFrame, dims: int, leaf_rows: int = 1024, max_cells: int = 65536,
                 sample_rows: int = 100_000, seed: int = 7):
        n = df.count()
        wanted = max(sample_rows, 16 * min(max_cells, n // leaf_rows))
        frac = min(1.0, wanted / max(n, 1))
        sample = df.filter(F.xxhash64("id", F.lit(seed)) < int((frac - 0.5) * 2 ** 64)) if frac < 1.0 else df
        x = sample.select(*[F.col("v")[i].alias(f"v{i}") for i in range(dims)]).toPandas() \
            .to_numpy(dtype="float64").reshape(-1, dims)
        leaf_sample = max(1, int(leaf_rows * frac))
        self.tree, self.lo, self.hi = _grow_kd(x, leaf_sample, max_cells)
        self.dims = dims
        sc = df.sparkSession.sparkContext
        self._shipped = sc.broadcast((self.tree, self.lo, self.hi))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the home ``cell`` of every point."""
        shipped = self._shipped
        schema = T.StructType(df.schema.fields + [T.StructField("cell", T.IntegerType())])

        def run(batches):
            tree, _, _ = shipped.value
            for pdf in batches:
                x = np.array(pdf["v"].tolist(), dtype="float64").reshape(len(pdf), -1)
                pdf = pdf.copy()
                pdf["cell"] = _leaf_of(x, tree).astype("int32") if len(pdf) else np.zeros(0, dtype="int32")
                yield pdf
        return df.mapInPandas(run, schema)

    def tighten(self, members: DataFrame) -> None:
        """Shrink every cell to the box around its ``members`` (v, cell), so that fewer queries reach it."""
        sides = [side(F.col("v")[i]) for side in (F.min, F.max) for i in range(self.dims)]
        boxes = members.groupBy("cell").agg(*[c.alias(f"b{i}") for i, c in enumerate(sides)]) \
            .toPandas().to_numpy(dtype="float64").reshape(-1, 2 * self.dims + 1)  # one row per cell
        self.lo, self.hi = np.full_like(self.lo, np.inf), np.full_like(self.hi, np.inf)  # a cell without members is out of reach
        at = boxes[:, 0].astype("int64")
        self.lo[at] = np.nan_to_num(boxes[:, 1:self.dims + 1], nan=-np.inf, posinf=np.inf, neginf=-np.inf)
        self.hi[at] = np.nan_to_num(boxes[:, self.dims + 1:], nan=np.inf, posinf=np.inf, neginf=-np.inf)
        self._shipped = members.sparkSession.sparkContext.broadcast((self.tree, self.lo, self.hi))

    def requests(self, queries: DataFrame) -> DataFrame:
        """Each query (id, v, cell, radius) fanned out to every other cell within its radius."""
        shipped = self._shipped
        schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.ArrayType(T.DoubleType())),
                               T.StructField("radius", T.DoubleType()), T.StructField("cell", T.IntegerType())])

        dims = self.dims

        def run(batches):
            tree, lo, hi = shipped.value
            for batch in batches:
                ids, radius, home = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "radius", "cell"))
                x = _vectors(batch.column("v"), dims)
                for start in range(0, len(x), 1024):
                    sl = slice(start, start + 1024)
                    qi, ci = _cells_within(x[sl], radius[sl], tree, lo, hi)
                    keep = ci != home[sl][qi]
                    qi, ci = qi[keep] + start, ci[keep]
                    for part in range(0, len(qi), 65536):
                        to = slice(part, part + 65536)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[qi[to]]), _vector_column(x[qi[to]]), pa.array(radius[qi[to]]),
                             pa.array(ci[to].astype("int32"))], ["id", "v", "radius", "cell"])
        return queries.select("id", "v", "radius", "cell").mapInArrow(run, schema)


def _cells_within(x: np.ndarray, r: np.ndarray, tree, lo: np.ndarray, hi: np.ndarray):
    """(query index, leaf cell) for every leaf whose box lies within each query's radius.

    Descends the kd tree level by level for all queries at once, entering a
    side of a split only when the query's radius slab reaches it, so the work
    per query follows the cells it can touch rather than all cells.
    """
    feat, thr, left, right, leaf = tree["feature"], tree["threshold"], tree["left"], tree["right"], tree["leaf"]
    qi = np.arange(len(x))
    node = np.zeros(len(x), dtype=np.int64)
    found_q, found_c = [], []
    while len(qi):
        f = feat[node]
        at_leaf = f < 0
        found_q.append(qi[at_leaf])
        found_c.append(leaf[node[at_leaf]])
        qi, node, f = qi[~at_leaf], node[~at_leaf], f[~at_leaf]
        if not len(qi):
            break
        v, t = x[qi, f], thr[node]
        rr = r[qi] + 1e-12 * (np.abs(v) + r[qi])  # rounding must not hide a side; the boxes decide
        go_left = v - rr <= t
        go_right = v + rr > t
        qi = np.concatenate([qi[go_left], qi[go_right]])
        node = np.concatenate([left[node[go_left]], right[node[go_right]]])
    q = np.concatenate(found_q)
    c = np.concatenate(found_c)
    gap = np.maximum(lo[c] - x[q], 0) + np.maximum(x[q] - hi[c], 0)
    keep = np.sqrt((gap ** 2).sum(axis=1)) <= r[q]
    return q[keep], c[keep]


def _stack(values, dims: int) -> np.ndarray:
    """Array column of a pandas batch as an (n, dims) float matrix."""
    if not len(values):
        return np.zeros((0, dims))
    return np.stack(values.to_numpy()).astype("float64", copy=False).reshape(len(values), dims)


def _answer(k: int | None, include_self: bool, ties: bool, dims: int, report_all: bool = False):
    """Cell-side search: for each query, members within its radius (and among its k nearest).

    One matrix product gives all squared distances but for rounding; the few members that may count are measured
    again directly, so results are those of exact differences. Distance ties are ordered by member id. Every row also
    carries the query's k-th distance here (infinite with fewer candidates), or its own radius for a plain radius
    search. With ``report_all``, a query without candidates still gives one row (no member) to carry that radius.
    """
    def run(q: pa.Table, m: pa.Table) -> pa.Table:
        qids = q.column("id").to_numpy()
        qr = q.column("radius").to_numpy().astype("float64")
        qx, mx = _vectors(q.column("v"), dims), _vectors(m.column("mv"), dims)
        mids = m.column("mid").to_numpy()
        order = np.argsort(mids, kind="stable")
        mids, mx = mids[order], mx[order]
        mn = (mx ** 2).sum(axis=1)
        largest = mn[np.isfinite(mn)].max(initial=0.0)
        members = np.vstack([mx.T, np.ones(len(mx)), mn])
        found = []
        for start in range(0, len(qx), 512):
            x, ids, r = qx[start:start + 512], qids[start:start + 512], qr[start:start + 512]
            qn = (x ** 2).sum(axis=1)
            slack = 1e-12 * (qn + largest)
            sq = np.column_stack([-2.0 * x, qn, np.ones(len(x))]) @ members
            if not include_self:
                sq[ids[:, None] == mids[None, :]] = np.nan
            limit = r ** 2 * (1 + 1e-12) + slack
            may = sq <= limit[:, None]
            if k is not None and len(mx) > k and np.count_nonzero(may) > 2 * k * len(x):
                limit = np.fmin(limit, np.partition(sq, k - 1, axis=1)[:, k - 1] + 2 * slack)
                may = sq <= limit[:, None]
            qi, mi = np.nonzero(may)
            d = np.sqrt(((x[qi] - mx[mi]) ** 2).sum(axis=1))
            near = np.isfinite(d) & (d <= r[qi])
            qi, mi, d = qi[near], mi[near], d[near]
            count = np.bincount(qi, minlength=len(x))
            radius = r
            if k is not None:
                order = np.lexsort((d, qi))
                qi, mi, d = qi[order], mi[order], d[order]
                first = np.cumsum(count) - count
                radius = np.full(len(x), np.inf)
                full = np.flatnonzero(count >= k)
                radius[full] = d[first[full] + k - 1]
                kept = d <= radius[qi] if ties else np.arange(len(qi)) - first[qi] < k
                qi, mi, d = qi[kept], mi[kept], d[kept]
            found.append((ids[qi], mids[mi], d, radius[qi], np.zeros(len(qi), dtype=bool)))
            if report_all:
                lonely = np.flatnonzero(count == 0)
                found.append((ids[lonely], np.zeros(len(lonely), dtype="int64"), np.zeros(len(lonely)), radius[lonely],
                              np.ones(len(lonely), dtype=bool)))
        if not found:
            return EDGE_TABLE.empty_table()
        src, dst, distance, radius, none = (np.concatenate(part) for part in zip(*found))
        return pa.Table.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64(), mask=none),
                                     pa.array(distance, pa.float64(), mask=none), pa.array(radius, pa.float64())],
                                    schema=EDGE_TABLE)
    return run


def _member_side(members: DataFrame):
    """Cell members under their own column names, grouped by cell, for a cogroup."""
    return members.select("cell", F.col("id").alias("mid"), F.col("v").alias("mv")).groupBy("cell")


def _points(df: DataFrame, key: str, cols) -> DataFrame:
    return df.select(F.col(key).cast("long").alias("id"), F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))


def _knn(queries: DataFrame, members: DataFrame, cells: "KdCells", k: int, include_self: bool,
         ties: bool) -> DataFrame:
    """k nearest members of every query; both sides are (id, v, cell) point frames."""
    cells.tighten(members)
    home = queries.withColumn("radius", F.lit(float("inf")))
    local = home.groupBy("cell").cogroup(_member_side(members)).applyInArrow(
        _answer(k, include_self, ties, cells.dims, report_all=True), EDGE_SCHEMA)
    local = cut_lineage(local)
    radius = local.groupBy("src").agg(F.max("radius").alias("radius"))
    asks_from = queries.join(radius, queries["id"] == radius["src"]).select("id", "v", "cell", "radius")
    asks = cells.requests(asks_from)
    remote = asks.groupBy("cell").cogroup(_member_side(members)).applyInArrow(
        _answer(k, include_self, ties, cells.dims), EDGE_SCHEMA)
    cand = local.unionByName(remote).filter(F.col("dst").isNotNull()).select("src", "dst", "distance") \
        .repartition("src").dropDuplicates(["src", "dst"])  # both steps below keep a source's rows where they are
    w = Window.partitionBy("src").orderBy("distance", "dst")
    ranked = cand.withColumn("rank", F.row_number().over(w))
    if ties:
        kth = F.max(F.when(F.col("rank") == k, F.col("distance"))).over(Window.partitionBy("src"))
        ranked = ranked.withColumn("_kth", F.coalesce(kth, F.lit(float("inf"))))
        return ranked.filter(F.col("distance") <= F.col("_kth")).drop("_kth")
    return ranked.filter(F.col("rank") <= k)


def knn_edges(df: DataFrame, key: str, cols, k: int, include_self: bool = False, ties: bool = False,
              leaf_rows: int = 1024) -> DataFrame:
    """(src, dst, distance, rank) for the k nearest points of every point.

    Ranks break distance ties by neighbour id; with ``ties`` every point at
    the k-th distance is kept (ranks then continue past k).
    """
    pts = cut_lineage(_points(df, key, cols))
    cells = KdCells(pts, len(cols), leaf_rows)
    members = cut_lineage(cells.assign(pts))
    return _knn(members, members, cells, k, include_self, ties)


def knn_join(queries: DataFrame, qkey: str, members: DataFrame, mkey: str, cols, k: int,
             leaf_rows: int = 1024) -> DataFrame:
    """(src, dst, distance, rank): the k nearest ``members`` rows of every ``queries`` row."""
    mpts = cut_lineage(_points(members, mkey, cols))
    cells = KdCells(mpts, len(cols), leaf_rows)
    m = cut_lineage(cells.assign(mpts))
    q = cut_lineage(cells.assign(_points(queries, qkey, cols)))
    return _knn(q, m, cells, k, True, False)


def radius_edges(df: DataFrame, key: str, cols, eps: float, include_self: bool = True,
                 leaf_rows: int = 1024) -> DataFrame:
    """(src, dst, distance) for every pair of points within ``eps``."""
    pts = cut_lineage(_points(df, key, cols))
    cells = KdCells(pts, len(cols), leaf_rows)
    members = cut_lineage(cells.assign(pts))
    cells.tighten(members)
    queries = members.withColumn("radius", F.lit(float(eps)))
    own = queries.groupBy("cell").cogroup(_member_side(members)).applyInArrow(
        _answer(None, include_self, True, len(cols)), EDGE_SCHEMA)
    asks = cells.requests(queries)
    other = asks.groupBy("cell").cogroup(_member_side(members)).applyInArrow(
        _answer(None, include_self, True, len(cols)), EDGE_SCHEMA)
    return own.unionByName(other).filter(F.col("dst").isNotNull()).select("src", "dst", "distance")


# ---------------------------------------------------------------- rows that share a feature vector

def vector_groups(df: DataFrame, key: str, cols) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors and the vector of every row.

    Returns ``groups`` (id = smallest key holding the vector, w = its rows,
    ``_x0.._xd``) and ``rows`` (pid = the row's key, u = its vector's id).
    Rows reach their vector through an equi-join on the features, so a vector
    held by a third of all rows is split by AQE's skew handling, not sorted
    in one task.
    """
    xs = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]
    xcols = [f"_x{i}" for i in range(len(cols))]
    groups = cut_lineage(df.groupBy(*xs).agg(F.min(F.col(key).cast("long")).alias("id"),
                                             F.count(F.lit(1)).alias("w")))
    rows = cut_lineage(df.select(F.col(key).cast("long").alias("pid"), *xs)
                       .join(groups.select(F.col("id").alias("u"), *xcols), xcols).select("pid", "u"))
    return groups, rows


def knn_rows(df: DataFrame, key: str, cols, k: int, include_self: bool = False) -> DataFrame:
    """(src, dst, distance, rank): the k nearest rows of every row, ties broken by row key.

    Same result as ``knn_edges`` without ties, but the search runs over
    distinct vectors: each vector lists its k+1 smallest keys at distance 0
    and the keys of its nearest other vectors; a row takes the first k of its
    vector's list (itself left out unless ``include_self``). The per-vector
    top-k+1 is a row_number filter that Spark limits map-side, so a hot
    vector ships only k+1 keys per partition.
    """
    groups, rows = vector_groups(df, key, cols)
    xcols = [f"_x{i}" for i in range(len(cols))]
    firsts = rows.withColumn("_r", F.row_number().over(Window.partitionBy("u").orderBy("pid"))) \
        .filter(F.col("_r") <= k + 1).select("u", "pid")
    near = knn_edges(groups, "id", xcols, k, ties=True).select(F.col("src").alias("u"), F.col("dst").alias("v"),
                                                               "distance")
    own = firsts.select("u", F.col("pid").alias("dst"), F.lit(0.0).alias("distance"))
    other = near.join(firsts.withColumnRenamed("u", "v"), "v").select("u", F.col("pid").alias("dst"), "distance")
    per_vector = own.unionByName(other).withColumn(
        "_r", F.row_number().over(Window.partitionBy("u").orderBy("distance", "dst"))).filter(F.col("_r") <= k + 1)
    cand = rows.join(per_vector.drop("_r"), "u")
    if not include_self:
        cand = cand.filter(F.col("dst") != F.col("pid"))
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("pid").orderBy("distance", "dst")))
    return ranked.filter(F.col("rank") <= k).select(F.col("pid").alias("src"), "dst", "distance", "rank")


# ---------------------------------------------------------------- density clustering without pair tables

_PASS_SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
                             T.StructField("d", T.DoubleType())])


def _within(qb: np.ndarray, mx: np.ndarray, mn: np.ndarray, eps: float) -> np.ndarray:
    """Boolean (queries x members) matrix of distance <= eps.

    Squared distances come from one matrix product; the few pairs whose
    distance is eps but for rounding are measured again directly, so the
    comparison is the same as on exact differences.
    """
    d = np.column_stack([-2.0 * qb, (qb ** 2).sum(axis=1) - eps ** 2, np.ones(len(qb))]) @ np.vstack([
        mx.T, np.ones(len(mx)), mn])
    near = d <= 0.0
    qi, mi = np.nonzero(np.abs(d, out=d) <= 4e-9 * max(1.0, eps) ** 2)
    if len(qi):
        near[qi, mi] = np.sqrt(((qb[qi] - mx[mi]) ** 2).sum(axis=1)) <= eps
    return near


def _cell_reduce(mode: str, eps: float):
    """Cell-side reducers of the density passes; each emits at most a few rows per query.

    count:  (query id, total weight ``ml`` of the members within eps, -)
    cross:  (query component, member component within eps, -) for each distinct other component
    border: (query id, cluster of the nearest member within eps, its distance); ties to the smaller cluster
    Each block of queries is reduced with whole-array operations.
    """
    def run(q: pd.DataFrame, m: pd.DataFrame) -> pd.DataFrame:
        if q.empty or m.empty:
            return pd.DataFrame({"a": pd.array([], dtype="Int64"), "b": pd.array([], dtype="Int64"), "d": []})
        dims = len(q["v"].iloc[0])
        qx = _stack(q["v"], dims)
        mx = _stack(m["mv"], dims)
        qid = q["qx"].to_numpy(dtype="int64")
        mlab = m["ml"].to_numpy(dtype="int64")
        if mode == "cross":  # members of a component side by side, so that one reduction finds the components near a query
            order = np.argsort(mlab, kind="stable")
            mx, mlab = mx[order], mlab[order]
            labels, first = np.unique(mlab, return_index=True)
        a, b, d = [], [], []
        mn = (mx ** 2).sum(axis=1)
        for start in range(0, len(q), 512):
            sl = slice(start, start + 512)
            if mode == "border":
                dist = np.sqrt(((qx[sl, None, :] - mx[None, :, :]) ** 2).sum(axis=2))
                near = dist <= eps
            else:
                near = _within(qx[sl], mx, mn, eps)
            if mode == "count":
                a.append(qid[sl])
                b.append(near @ mlab)
                d.append(np.zeros(near.shape[0]))
            elif mode == "cross":
                asking, place = np.unique(qid[sl], return_inverse=True)
                qi, li = np.nonzero(np.logical_or.reduceat(near, first, axis=1))
                qi, li = np.divmod(np.unique(place[qi] * len(labels) + li), len(labels))
                other = asking[qi] != labels[li]
                if other.any():
                    a.append(asking[qi[other]])
                    b.append(labels[li[other]])
                    d.append(np.zeros(np.count_nonzero(other)))
            else:
                masked = np.where(near, dist, np.inf)
                best = masked.min(axis=1)
                found = np.isfinite(best)
                if found.any():
                    tie = masked[found] == best[found][:, None]
                    label = np.where(tie, mlab[None, :], np.iinfo(np.int64).max).min(axis=1)
                    a.append(qid[sl][found])
                    b.append(label)
                    d.append(best[found])
        if not a:
            return pd.DataFrame({"a": pd.array([], dtype="Int64"), "b": pd.array([], dtype="Int64"), "d": []})
        return pd.DataFrame({"a": pd.array(np.concatenate(a), dtype="Int64"),
                             "b": pd.array(np.concatenate(b), dtype="Int64"), "d": np.concatenate(d)})
    return run


#: Queries that one task answers from a cell; a cell asked by more of them is copied to several tasks.
ASKS_PER_TASK = 50_000


def _ask_home(queries: DataFrame, members: DataFrame, eps: float, mode: str) -> DataFrame:
    """Run a reducer for every query (id, v, cell, qx) against the members (id, v, cell, ml) of its home cell."""
    mside = members.select(F.col("cell").alias("at"), F.col("v").alias("mv"), "ml").groupBy("at")
    return queries.select("cell", "v", "qx").groupBy("cell").cogroup(mside).applyInPandas(
        _cell_reduce(mode, eps), _PASS_SCHEMA)


def _ask_others(cells: KdCells, queries: DataFrame, members: DataFrame, eps: float, mode: str) -> DataFrame:
    """Run a reducer for every query against every other cell within ``eps``."""
    asks = cells.requests(queries.withColumn("radius", F.lit(float(eps))))
    asked = write_once(asks.join(queries.select("id", "qx"), "id").select("cell", "v", "qx"))
    blocks = F.broadcast(asked.groupBy("cell").agg(  # one row per kd cell
        F.ceil(F.count(F.lit(1)) / ASKS_PER_TASK).cast("int").alias("blocks")))
    qside = asked.join(blocks, "cell").select(
        "cell", F.pmod(F.xxhash64("v", "qx"), "blocks").cast("int").alias("block"), "v", "qx")
    mside = members.join(blocks, "cell").select(
        F.col("cell").alias("at"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.col("v").alias("mv"), "ml")
    return qside.groupBy("cell", "block").cogroup(mside.groupBy("at", "part")).applyInPandas(
        _cell_reduce(mode, eps), _PASS_SCHEMA)


def _cell_pass(cells: KdCells, queries: DataFrame, members: DataFrame, eps: float, mode: str) -> DataFrame:
    """Run a reducer for every query against its home cell and every other cell within ``eps``."""
    return _ask_home(queries, members, eps, mode).unionByName(_ask_others(cells, queries, members, eps, mode))


def _local_components(eps: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["v"].tolist(), dtype="float64").reshape(len(pdf), -1)
        ids = pdf["id"].to_numpy(dtype="int64")
        comp = np.full(len(ids), -1, dtype=np.int64)
        for start in range(len(ids)):
            if comp[start] >= 0:
                continue
            frontier = [start]
            members = [start]
            comp[start] = start
            while frontier:
                nxt = []
                for i in frontier:
                    near = np.flatnonzero((comp < 0) & (np.sqrt(((x - x[i]) ** 2).sum(axis=1)) <= eps))
                    comp[near] = start
                    nxt.extend(near.tolist())
                    members.extend(near.tolist())
                frontier = nxt
            comp[members] = ids[members].min()
        return pd.DataFrame({"id": ids, "comp": comp})
    return run


def distinct_points(df: DataFrame, key: str, cols) -> DataFrame:
    """One weighted point per distinct feature vector: (id, v, w).

    ``id`` is the smallest key holding the vector and ``w`` its number of rows.
    Copies of one vector sit at distance 0 and cannot be split by any kd cut;
    merging them keeps a hot vector from becoming quadratic work in one cell.
    """
    xs = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]
    grouped = df.groupBy(*xs).agg(F.min(F.col(key).cast("long")).alias("id"), F.count(F.lit(1)).alias("w"))
    return grouped.select("id", F.array(*[f"_x{i}" for i in range(len(cols))]).alias("v"), "w")


DENSITY_LEAF_ROWS = 1024


def neighbour_counts(df: DataFrame, key: str, cols, eps: float, enough: int, leaf_rows: int = DENSITY_LEAF_ROWS):
    """Kd cells over the distinct vectors and, per vector, the number ``n`` of rows within ``eps`` (its own copies
    included): ``(id, v, w, cell, n)``.

    A vector with ``enough`` rows in its home cell asks no other cell: its ``n`` is a lower bound then.
    """
    pts = write_once(distinct_points(df, key, cols))
    cells = KdCells(pts, len(cols), leaf_rows)
    members = write_once(cells.assign(pts))
    cells.tighten(members)
    weighted = members.withColumn("ml", F.col("w"))
    home = _ask_home(members.withColumn("qx", F.col("id")), weighted, eps, "count")
    counted = write_once(members.join(home.select(F.col("a").alias("id"), F.col("b").alias("n")), "id"))
    short = counted.filter(F.col("n") < enough).withColumn("qx", F.col("id"))
    others = _ask_others(cells, short, weighted, eps, "count").groupBy(F.col("a").alias("id")).agg(
        F.sum("b").alias("more"))
    return cells, write_once(counted.join(others, "id", "left").select(
        "id", "v", "w", "cell", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by min-label propagation with pointer jumping; label = smallest id.

    ``edges`` (src, dst) hold every link in both directions.
    """
    labels = write_once(nodes.select("id", F.col("id").alias("label")))
    while True:
        via = edges.join(labels.withColumnRenamed("id", "dst").withColumnRenamed("label", "nl"), "dst") \
            .groupBy("src").agg(F.min("nl").alias("nl"))
        step = labels.join(via.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = write_once(step.join(step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left")
                           .select("id", F.least("label", F.coalesce("ll", "label")).alias("label")))
        changed = jump.join(labels.withColumnRenamed("label", "old"), "id").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jump
        if changed == 0:
            return labels


def _component_links(cells: KdCells, queries: DataFrame, cores: DataFrame, eps: float) -> DataFrame:
    """(src, dst), both ways, for the components of ``queries`` and the other components with a core within ``eps``."""
    found = _cell_pass(cells, queries.withColumn("qx", F.col("comp")), cores.withColumn("ml", F.col("comp")), eps, "cross")
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                   F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return write_once(found.select(F.inline(ends)).distinct())  # read in every propagation round: written once


#: Cores of each in-cell component that look for neighbouring components before all others do, and how far, in eps.
#: Nearly all components meet at the first distance, where a scout asks the cells around it and not a large part of all.
SCOUTS = 8
SCOUT_REACH = (0.25, 1.0)


def density_clusters(df: DataFrame, key: str, cols, eps: float, min_samples: int, leaf_rows: int = DENSITY_LEAF_ROWS,
                     counted=None):
    """Exact DBSCAN labels of the distinct vectors, with only per-query reductions crossing cells.

    Every vector stands for all rows holding it (``id`` = their smallest key).
    1. weighted neighbour counts within eps (with the point itself) give the cores;
    2. cores are joined into components inside each cell; a component pair
       is linked when some core of one lies within eps of a core of the
       other. A few scouts of each component find most links, first close by
       and then, outside the largest merged component, as far as eps; at last
       every core outside the largest one looks for what they missed (a link
       always has an end there);
    3. a non-core point within eps of a core joins the nearest core's
       cluster (ties to the smaller cluster id); the rest are noise.
    Returns the cells, every point with its neighbour count and core flag,
    the cores with their merged component, and the component graph (nodes
    and links) whose connected components are the clusters. ``counted`` comes
    from ``neighbour_counts`` with ``enough`` of ``min_samples`` or more.
    """
    cells, counts = counted or neighbour_counts(df, key, cols, eps, min_samples, leaf_rows)
    flagged = counts.withColumn("core", F.col("n") >= min_samples)
    cores = flagged.filter("core")
    local = cores.groupBy("cell").applyInPandas(_local_components(eps), "id long, comp long")
    in_cell = write_once(cores.join(local, "id"))
    cores_c, searching = in_cell, in_cell
    for reach in SCOUT_REACH:
        scouts = searching.groupBy("comp").agg(F.array_distinct(F.array(*[
            F.min_by("id", F.xxhash64("id", F.lit(i))) for i in range(SCOUTS)])).alias("ids"))
        scouting = searching.join(scouts.select(F.explode("ids").alias("id")), "id", "left_semi")
        merged = components(cores_c.select(F.col("comp").alias("id")).distinct(),
                            _component_links(cells, scouting, cores_c, reach * eps))
        cores_c = write_once(cores_c.join(merged.withColumnRenamed("id", "comp"), "comp")
                              .drop("comp").withColumnRenamed("label", "comp"))
        nodes = write_once(cores_c.groupBy(F.col("comp").alias("id")).count())
        largest = nodes.select(F.max_by("id", "count")).scalar()
        searching = cores_c.filter(F.col("comp") != largest)
    links = _component_links(cells, searching, cores_c, eps)
    return cells, flagged, cores_c, nodes, links


def border_assignment(cells: KdCells, flagged: DataFrame, core_clusters: DataFrame, eps: float) -> DataFrame:
    """(id, cluster) of non-core points within eps of a core: nearest core, ties to the smaller cluster."""
    queries = flagged.filter(~F.col("core")).withColumn("qx", F.col("id"))
    members = core_clusters.withColumn("ml", F.col("cluster").cast("long"))
    best = _cell_pass(cells, queries, members, eps, "border").groupBy("a").agg(F.min(F.struct("d", "b")).alias("m"))
    return best.select(F.col("a").alias("id"), F.col("m.b").cast("int").alias("cluster"))
