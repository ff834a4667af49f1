"""Exact k-nearest and radius joins against brute force on small built data."""

import numpy as np
import pandas as pd
import pytest

from intentlake.operators.neighbors import components, knn_edges, knn_rows, radius_edges


def _points(n=400, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:40] = x[0]  # a block of identical points
    x[40:60, 0] += 8.0  # a far cluster
    return pd.DataFrame({"vid": np.arange(1000, 1000 + n), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})


def _brute(pdf, k, include_self):
    x = pdf[["a", "b", "c"]].to_numpy()
    ids = pdf["vid"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = {}
    for i in range(len(x)):
        cand = [j for j in range(len(x)) if include_self or j != i]
        cand.sort(key=lambda j: (d[i, j], ids[j]))
        out[ids[i]] = [(ids[j], d[i, j]) for j in cand[:k]]
    return out, d, ids


@pytest.mark.parametrize("include_self", [False, True])
def test_knn_matches_brute_force(spark, include_self):
    pdf = _points()
    got = knn_edges(spark.createDataFrame(pdf), "vid", ["a", "b", "c"], 5, include_self=include_self,
                    leaf_rows=30).toPandas()
    want, _, _ = _brute(pdf, 5, include_self)
    for src, rows in got.groupby("src"):
        rows = rows.sort_values("rank")
        exp = want[src]
        assert list(rows["dst"]) == [e[0] for e in exp]
        assert np.allclose(rows["distance"], [e[1] for e in exp])
    assert got["src"].nunique() == len(pdf)


def test_radius_matches_brute_force(spark):
    pdf = _points(300, seed=2)
    got = radius_edges(spark.createDataFrame(pdf), "vid", ["a", "b", "c"], 0.7, leaf_rows=25).toPandas()
    _, d, ids = _brute(pdf, 1, True)
    want = {(ids[i], ids[j]) for i in range(len(ids)) for j in range(len(ids)) if d[i, j] <= 0.7}
    assert set(zip(got["src"], got["dst"])) == want
    assert len(got) == len(want)


@pytest.mark.parametrize("include_self", [False, True])
def test_knn_rows_with_repeated_vectors(spark, include_self):
    pdf = _points(300, seed=4)
    pdf.loc[100:109, ["a", "b", "c"]] = pdf.loc[100, ["a", "b", "c"]].to_numpy()  # ten copies: fewer than k + 1
    got = knn_rows(spark.createDataFrame(pdf), "vid", ["a", "b", "c"], 12, include_self=include_self).toPandas()
    want, _, _ = _brute(pdf, 12, include_self)
    assert got["src"].nunique() == len(pdf)
    for src, rows in got.groupby("src"):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 13))
        assert list(rows["dst"]) == [e[0] for e in want[src]]
        assert np.allclose(rows["distance"], [e[1] for e in want[src]])


def test_cells_stay_alike_when_the_budget_is_spent():
    from intentlake.operators.neighbors import _grow_kd, _leaf_of
    rng = np.random.default_rng(2)
    sample, rows = rng.normal(size=(16_000, 3)), rng.normal(size=(200_000, 3))
    tree, lo, hi = _grow_kd(sample, 1, 1_000)
    assert len(lo) == 1_000
    cell = _leaf_of(rows, tree)
    assert np.bincount(cell, minlength=1_000).max() < 5 * len(rows) / 1_000
    assert ((rows >= lo[cell]) & (rows <= hi[cell])).all()


def test_a_value_held_by_most_points_gets_a_cell_of_its_own():
    from intentlake.operators.neighbors import _grow_kd, _leaf_of
    x = np.concatenate([np.linspace(0, 1, 40), np.full(100, 2.0)])[:, None]
    tree, _, _ = _grow_kd(x, 50, 16)
    cell = _leaf_of(x, tree)
    assert len(set(cell[40:])) == 1 and not set(cell[:40]) & set(cell[40:])


def test_components_that_lie_close_meet_without_asking_most_cells(spark, monkeypatch):
    from intentlake.operators import neighbors

    asked, ask = [], neighbors.KdCells.requests

    def counted(cells, queries):
        found = ask(cells, queries)
        asked.append(found.count())
        return found
    monkeypatch.setattr(neighbors.KdCells, "requests", counted)
    points = np.random.default_rng(3).random((3000, 2))
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "k long, x double, y double")
    _, flagged, _, nodes, _ = neighbors.density_clusters(df, "k", ["x", "y"], 0.4, 5, leaf_rows=24)
    assert flagged.count() == 3000 and nodes.count() == 1
    assert sum(asked) < 20_000  # 128 cells or more; asking for all of them within 0.4 would take over 40,000 requests


def test_queries_skip_cells_whose_rows_are_far(spark, monkeypatch):
    from intentlake.operators import neighbors

    x = np.concatenate([np.linspace(0, 1, 40), np.linspace(100, 101, 40)])
    points = spark.createDataFrame(pd.DataFrame({"vid": np.arange(80), "a": x}))
    asked, ask = [], neighbors.KdCells.requests

    def counted(cells, queries):
        asks = ask(cells, queries)
        asked.append(asks.count())
        return asks
    monkeypatch.setattr(neighbors.KdCells, "requests", counted)
    edges = neighbors.knn_edges(points, "vid", ["a"], 3, leaf_rows=40)
    assert edges.count() == 240 and edges.agg({"distance": "max"}).first()[0] < 1
    assert asked == [0]


def test_estimated_size_stays_true_over_many_rounds(spark, capsys):
    links = spark.range(1, 200).selectExpr("inline(array(struct(id AS src, id - 1 AS dst), struct(id - 1 AS src, id AS dst)))")
    labels = components(spark.range(200), links)
    assert labels.filter("label = 0").count() == 200
    labels.explain("cost")
    shown = capsys.readouterr().out
    assert "sizeInBytes=" in shown and "E+" not in shown  # sizes beyond exabytes are shown with an exponent
