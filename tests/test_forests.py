"""Forests grown from merged rows: independent of how these are dealt out, and true to the rows they stand for."""

import numpy as np
import pytest

from intentlake.operators import forests

FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 12, (3000, 3)).astype(float)
    bought = rng.random(3000) < np.where(values[:, 0] * values[:, 1] > 40, 0.7, 0.1)
    return spark.createDataFrame([(*map(float, v), int(y)) for v, y in zip(values, bought)],
                                 "a double, b double, c double, converted int")


@pytest.mark.parametrize("depth", [1, 6])
def test_blocks_of_cells_add_up_to_the_same_trees(train, depth):
    def grow(block_cells):
        return forests.grow_forest(train, FEATURES, "converted", 5, depth, 10, False, 42, block_cells)
    one, several = grow(forests.BLOCK_CELLS), grow(200)
    assert len(one.feature) > 5
    for name in ("feature", "threshold", "left", "right", "value"):
        assert np.array_equal(getattr(one, name), getattr(several, name)), name


def test_leaves_count_rows_and_not_merged_rows(spark):
    rows = [(float(i % 2), 0.0, 0.0, int(i % 2 and i % 10 > 1)) for i in range(200)]
    train = spark.createDataFrame(rows, "a double, b double, c double, converted int")
    grown = {leaf: forests.grow_forest(train, ("a",), "converted", 1, 3, leaf, False, 1) for leaf in (100, 101)}
    assert [len(t.feature) for t in grown.values()] == [3, 1]
    assert grown[100].value[1] == 0.0 and grown[101].value[0] == 0.5  # both classes weigh the same in all rows


def test_drawn_rows_make_different_trees_and_the_same_ones_again(train):
    first, again = (forests.grow_forest(train, FEATURES, "converted", 4, 4, 10, True, 7, 200) for _ in range(2))
    assert np.array_equal(first.value, again.value) and np.array_equal(first.feature, again.feature)
    assert len(set(first.value[np.isin(np.arange(len(first.value)), first.left[first.roots])])) == 4
