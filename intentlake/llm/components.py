"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentlake.llm.store import written


def _to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node next to it.

    With ``keep_smaller`` only the neighbours below the node move (and the node itself), else only those above.
    """
    if keep_smaller:
        sided = links
    else:
        sided = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = sided.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = sided.join(lowest, "a")
    moved = joined.select(F.when(F.lit(keep_smaller) | (F.col("b") > F.col("a")), F.col("b")).alias("a"),
                          F.col("low").alias("b")).filter("a is not null")
    if keep_smaller:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type. Alternates between moving larger and smaller neighbours to
    the local minimum until every component is a star, which takes a number of rounds that grows with the
    logarithm of the longest chain. Rows with a null, self links and repeats change nothing; no links, no rows.
    """
    first, second = links.columns
    now = written(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                  .filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") > F.col("b")))
                  .distinct(), "links")
    state = None
    while True:
        now = written(_to_smallest(_to_smallest(now, False), True), "links")
        row = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = row
