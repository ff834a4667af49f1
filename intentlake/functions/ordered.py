"""Distributed running totals, exact quantiles and ranking metrics.

A window over a whole table runs in a single task. These helpers instead
range-bucket the (pre-aggregated) rows by sampled quantile bounds of the
ordering value, take per-bucket totals (a small table), turn them into
bucket offsets with a window over that small table, and add a window running
sum inside each bucket. Every step is partitioned by group and bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
#: Rows of one range, about. A table that needs more than the default number of ranges gets them.
RANGE_ROWS = 1_000_000


def _bounds(df: DataFrame, value: str, buckets: int) -> list[float]:
    """Distinct approximate quantiles of ``value`` that cut it into ``buckets`` ranges, or more if those grew too long."""
    if buckets <= 1:
        return []

    def quantiles(parts: int):
        probs = [i / parts for i in range(1, parts)]
        return F.percentile_approx(F.col(value).cast("double"), probs, max(1000, 20 * parts)).alias("q")
    row = df.agg(quantiles(buckets), F.count(F.lit(1)).alias("rows")).collect()[0]
    needed = -(-row["rows"] // RANGE_ROWS)
    if needed > buckets:
        row = df.agg(quantiles(needed)).collect()[0]
    return sorted({float(v) for v in row["q"] or [] if v is not None})


def bucket_of(value: Column, bounds: list[float], descending: bool) -> Column:
    """Index of the range bucket holding ``value``; ordered the same way as the values.

    Many bounds are searched in two steps, so that the work for a row grows with their square root.
    """
    if not bounds:
        return F.lit(0)

    def count_below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b < value))
    width = len(bounds) if len(bounds) <= DEFAULT_BUCKETS else math.isqrt(len(bounds)) + 1
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    if len(groups) == 1:
        below = count_below(F.lit(bounds))
    else:
        passed = count_below(F.lit([g[-1] for g in groups]))
        below = F.when(passed == len(groups), len(bounds)).otherwise(
            passed * width + count_below(F.get(F.array(*[F.lit(g) for g in groups]), passed)))
    return (F.lit(len(bounds)) - below) if descending else below


def running_totals(df: DataFrame, group: list[str], order: list[tuple[str, bool]], sums: list[str],
                   buckets: int = DEFAULT_BUCKETS, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``sums`` within ``group``, in ``order``.

    ``order`` is a list of (column, descending) pairs; the first must be
    numeric and drives the bucketing, and the full order must be unique
    within a group (pre-aggregate ties first). Adds ``<col><suffix>`` and
    ``_group_total_<col>`` columns.
    """
    lead, desc = order[0]
    bounds = _bounds(df, lead, buckets)
    tagged = df.withColumn("_bucket", bucket_of(F.col(lead).cast("double"), bounds, desc))
    totals = tagged.groupBy(*group, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    w_before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group)
    offsets = totals.select(*group, "_bucket", *[
        F.coalesce(F.sum(f"_bt_{c}").over(w_before), F.lit(0)).alias(f"_off_{c}") for c in sums], *[
        F.sum(f"_bt_{c}").over(w_all).alias(f"_group_total_{c}") for c in sums])
    order_cols = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    w_in = Window.partitionBy(*group, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = tagged.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in sums])
    joined = within.join(offsets, [*group, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{c}{suffix}") for c in sums],
        *[F.col(f"_group_total_{c}") for c in sums])


def exact_quantiles(df: DataFrame, group: list[str], value: str, probs: list[float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Works from value counts and distributed running totals, so no task ever
    holds a whole group. Returns one row per group with ``q_<i>`` columns in
    the order of ``probs`` (null for an empty group), plus ``n``.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*group, value)
              .agg(F.count(F.lit(1)).alias("_cnt")))
    ran = running_totals(counts, group, [(value, False)], ["_cnt"], buckets)
    n = F.col("_group_total__cnt")
    first_idx = F.col("_cnt_cum") - F.col("_cnt")
    last_idx = F.col("_cnt_cum") - 1
    probe = ran.select(*group, value, first_idx.alias("_lo_i"), last_idx.alias("_hi_i"), n.alias("n"),
                       F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_pi", "_p"))
    h = (F.col("n") - 1) * F.col("_p")
    lo = F.floor(h)
    hi = F.ceil(h)
    covers_lo = (F.col("_lo_i") <= lo) & (lo <= F.col("_hi_i"))
    covers_hi = (F.col("_lo_i") <= hi) & (hi <= F.col("_hi_i"))
    hits = probe.filter(covers_lo | covers_hi)
    per_p = hits.groupBy(*group, "_pi", "n").agg(
        F.max(F.when(covers_lo, F.col(value))).alias("_vlo"),
        F.max(F.when(covers_hi, F.col(value))).alias("_vhi"),
        F.first(h).alias("_h"))
    q = F.col("_vlo") + (F.col("_h") - F.floor(F.col("_h"))) * (F.col("_vhi") - F.col("_vlo"))
    wide = per_p.groupBy(*group, "n").agg(*[
        F.max(F.when(F.col("_pi") == i, q)).alias(f"q_{i}") for i in range(len(probs))])
    return wide


def score_counts(df: DataFrame, group: list[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score within each group."""
    return df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def ranking_metrics(df: DataFrame, group: list[str], score: str = "score", label: str = "label",
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows, positives, step-wise average precision and tie-aware ROC-AUC per group.

    Average precision sums, over distinct scores from high to low, the recall
    gained at that score times the precision of everything scored at least
    as high. ROC-AUC counts a positive above a negative as 1 and a tie as 1/2.
    """
    counts = score_counts(df, group, score, label)
    ran = running_totals(counts, group, [(score, True)], ["pos", "neg"], buckets)
    P = F.col("_group_total_pos")
    N = F.col("_group_total_neg")
    prec = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    parts = ran.select(
        *group, P.alias("P"), N.alias("N"),
        F.when(P > 0, F.col("pos") / P * prec).alias("_ap"),
        (F.col("pos") * (N - F.col("neg_cum") + 0.5 * F.col("neg"))).alias("_auc"))
    agg = parts.groupBy(*group).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum("_ap").alias("_ap"), F.sum("_auc").alias("_auc"))
    return agg.select(
        *group, (F.col("P") + F.col("N")).cast("bigint").alias("rows"), F.col("P").cast("bigint").alias("positives"),
        F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"))
