"""Global statistics as scalar subqueries.

A one-row aggregate becomes a struct-valued scalar subquery: Spark runs it
once and inlines the value into every row, so attaching a global statistic
never joins or shuffles the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_struct(one_row: DataFrame) -> Column:
    """The single row of ``one_row`` as a struct column (a scalar subquery)."""
    return one_row.select(F.struct(*one_row.columns).alias("s")).scalar()


def scalar_value(one_row: DataFrame, column: str) -> Column:
    return one_row.select(column).scalar()
