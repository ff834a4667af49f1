"""Ranks, running totals and quantiles stay right, and their tasks small, when a table needs many ranges."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from intentlake.functions import ordered
from intentlake.operators.campaigns import rank_rows


@pytest.fixture()
def short_ranges(monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 20)


def test_ranges_follow_the_number_of_rows(spark, short_ranges):
    for rows in (2_000, 10_000):
        table = spark.range(rows).withColumn("value", (F.col("id") * 7919 % rows).cast("double"))
        for descending in (False, True):
            bounds = ordered._bounds(table, "value", 64)
            placed = table.withColumn("bucket", ordered.bucket_of(F.col("value"), bounds, descending)).toPandas()
            assert placed.groupby("bucket").size().max() <= 40 and placed["bucket"].nunique() == len(bounds) + 1
            steps = np.diff(placed.sort_values("value")["bucket"])
            assert set(steps) == ({0, -1} if descending else {0, 1})


def test_ranks_and_quantiles_over_many_ranges(spark, short_ranges):
    values = np.random.default_rng(2).integers(0, 900, 4000) / 7
    table = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, value double")
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    got = {r.id: r["rank"] for r in rank_rows(table, "value", "id").collect()}
    assert [got[i] for i in order] == list(range(1, len(values) + 1))
    row = ordered.exact_quantiles(table, [], "value", [0.1, 0.5, 0.99]).first()
    assert np.allclose([row.q_0, row.q_1, row.q_2], np.quantile(values, [0.1, 0.5, 0.99]))
