"""Explanations and correlations on inputs with constant columns and a known interaction."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from intentlake.operators import quality


class ProductModel:
    """Its margin is the product of two features."""

    def transform(self, rows):
        return rows.withColumn("margin", F.col("a") * F.col("b"))


def test_correlation_with_a_constant_column_is_null(spark):
    rows = spark.createDataFrame([(i, float(i), 7.0, float(-i)) for i in range(20)], "id long, a double, b double, c double")
    got = {(r.feature_a, r.feature_b): r.spearman for r in quality.feature_correlation(rows, "id", ("a", "b", "c")).collect()}
    assert got["a", "b"] is None and got["b", "c"] is None and abs(got["a", "c"] + 1) < 1e-9
