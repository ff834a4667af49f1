"""Threshold sweeps, operating points, ranking metrics and model leaderboards.

Everything starts from row-level predictions (group, label, score, decision),
so the heavy step is always one distributed aggregation; the per-group
results are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentlake.config import BUSINESS_WEIGHTS, THRESHOLD_GRID
from intentlake.functions.columns import safe_div
from intentlake.functions.ordered import ranking_metrics as _ranking


def grid_index(score: F.Column, grid=THRESHOLD_GRID) -> F.Column:
    """Index of the highest grid threshold t with score >= t (-1 below the grid)."""
    arr = F.array(*[F.lit(float(t)) for t in grid])
    return F.size(F.filter(arr, lambda t: score >= t)) - 1


def threshold_sweep(pred: DataFrame, group: list[str], score: str = "score", label: str = "label",
                    grid=THRESHOLD_GRID) -> DataFrame:
    """Targeting figures per group and grid threshold (positive means score >= t).

    Rows are counted per (group, highest threshold reached); a reverse
    cumulative sum over the grid, per group, gives counts at or above each t.
    """
    counted = pred.withColumn("_gi", grid_index(F.col(score), grid)).groupBy(*group, "_gi").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_p"))
    totals = counted.groupBy(*group).agg(F.sum("_n").alias("rows"), F.sum("_p").alias("positives"))
    grid_df = totals.select(*group, "rows", "positives",
                            F.posexplode(F.array(*[F.lit(float(t)) for t in grid])).alias("_gi", "threshold"))
    dense = grid_df.join(counted, [*group, "_gi"], "left").fillna(0, ["_n", "_p"])
    w = Window.partitionBy(*group).orderBy(F.col("_gi").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = dense.select(*group, "threshold", "rows", "positives",
                       F.sum("_n").over(w).alias("targeted"), F.sum("_p").over(w).alias("tp"))
    precision = safe_div("tp", "targeted")
    recall = safe_div("tp", "positives")
    base_rate = safe_div("positives", "rows")
    return cum.select(
        *group, "threshold", F.col("targeted").cast("bigint"), safe_div("targeted", "rows").alias("targeted_share"),
        F.col("tp").cast("bigint"), precision.alias("precision"), recall.alias("recall"),
        safe_div(2 * precision * recall, precision + recall).alias("f1"),
        base_rate.alias("base_rate"), safe_div(precision, base_rate).alias("lift"))


def best_threshold(sweep: DataFrame, group: list[str]) -> DataFrame:
    """Per group the grid row with the best F1, then precision, recall, lowest threshold."""
    key = F.struct(F.col("f1"), F.col("precision"), F.col("recall"), (-F.col("threshold")).alias("nt"))
    return sweep.groupBy(*group).agg(F.max_by(F.struct(*[c for c in sweep.columns if c not in group]), key)
                                     .alias("b")).select(*group, "b.*")


def ranking_metrics(pred: DataFrame, group: list[str], score: str = "score", label: str = "label") -> DataFrame:
    return _ranking(pred, group, score, label)


def confusion_report(pred: DataFrame, group: list[str], decision: str = "decision",
                     label: str = "label") -> DataFrame:
    """Confusion counts and rates of a 0/1 decision per group."""
    p, y = F.col(decision) == 1, F.col(label) == 1
    c = pred.groupBy(*group).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))
    precision = safe_div("tp", F.col("tp") + F.col("fp"))
    recall = safe_div("tp", F.col("tp") + F.col("fn"))
    return c.select(
        *group, "tp", "fp", "fn", "tn",
        safe_div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        safe_div(2 * precision * recall, precision + recall).alias("f1"),
        safe_div("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
        safe_div("tn", F.col("tn") + F.col("fp")).alias("specificity"))


def business_score(ap="average_precision", f1="f1", precision="precision", recall="recall",
                   roc="roc_auc") -> F.Column:
    w = BUSINESS_WEIGHTS
    return (w["average_precision"] * F.coalesce(F.col(ap), F.lit(0.0))
            + w["f1"] * F.coalesce(F.col(f1), F.lit(0.0))
            + w["precision"] * F.coalesce(F.col(precision), F.lit(0.0))
            + w["recall"] * F.coalesce(F.col(recall), F.lit(0.0))
            + w["roc_auc"] * F.coalesce(F.col(roc), F.lit(0.0)))


def model_leaderboard(best: DataFrame, ranking: DataFrame, key: str = "model_generation") -> DataFrame:
    """Rank models by the weighted business score and name the champion."""
    joined = best.join(ranking, key, "full").withColumn("business_score", business_score())
    order = Window.orderBy(F.col("business_score").desc(), F.col("average_precision").desc_nulls_last(),
                           F.col("f1").desc_nulls_last(), F.col("roc_auc").desc_nulls_last(), F.col(key))
    whole = Window.partitionBy()
    lo, hi = F.min("business_score").over(whole), F.max("business_score").over(whole)
    ranked = joined.select(
        key, "business_score",
        F.when(hi == lo, F.lit(100.0)).otherwise(100.0 * (F.col("business_score") - lo) / (hi - lo))
        .alias("business_score_scaled"),
        F.row_number().over(order).cast("int").alias("rank"))
    return ranked.withColumn("champion", F.col("rank") == 1)


def pareto_frontier(points: DataFrame, keys: list[str]) -> DataFrame:
    """Operating points that no other point matches on precision and recall while beating on one.

    A point is dominated exactly when some point has precision >= it and
    strictly higher recall, or recall >= it and strictly higher precision.
    Sorting points by precision (desc) and taking the running maximum of
    recall over strictly better precisions (and vice versa) decides this with
    two window scans instead of a pairwise self-join.
    """
    pr = points.select(*keys, "precision", "recall")
    # best recall among points with precision >= p (ties included) ...
    by_p = pr.groupBy("precision").agg(F.max("recall").alias("_max_r_at_p"))
    w_p = Window.orderBy(F.col("precision").desc()).rowsBetween(Window.unboundedPreceding, 0)
    w_p_strict = Window.orderBy(F.col("precision").desc()).rowsBetween(Window.unboundedPreceding, -1)
    by_p = by_p.select("precision", F.max("_max_r_at_p").over(w_p).alias("_r_ge"),
                       F.max("_max_r_at_p").over(w_p_strict).alias("_r_gt"))
    flagged = pr.join(by_p, "precision")
    dominated = (F.col("_r_ge") > F.col("recall")) | (F.coalesce(F.col("_r_gt"), F.lit(-1.0)) >= F.col("recall"))
    return flagged.filter(~dominated).select(*keys, "precision", "recall")
