"""Wide-to-long and long-to-wide helpers for per-feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list[str], columns, name: str = "feature", value: str = "value") -> DataFrame:
    """One row per (ids, column) with the column's value as a double."""
    return df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])))


def widen(long: DataFrame, ids: list[str], columns, name: str = "feature", value: str = "value",
          prefix: str = "") -> DataFrame:
    """Inverse of ``melt``: one row per ids with one column per listed name."""
    return long.groupBy(*ids).agg(*[
        F.max(F.when(F.col(name) == c, F.col(value))).alias(f"{prefix}{c}") for c in columns])


def feature_order(name: str, columns) -> F.Column:
    """Position of a feature name in ``columns`` (1-based)."""
    expr = None
    for i, c in enumerate(columns):
        expr = F.when(F.col(name) == c, F.lit(i + 1)) if expr is None else expr.when(F.col(name) == c, F.lit(i + 1))
    return expr.cast("int")
