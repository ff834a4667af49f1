"""Named queries of provenance, the prediction ledger and the monitoring snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.operators import provenance as pv
from intentlake.sources.tables import load

SCORE_COLUMNS = ("visitorid", "purchase_intent_score", "predicted_conversion", "production_threshold",
                 "model_generation", "scored_at")


def fingerprint_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content fingerprint of the score export, independent of row order and partitioning."""
    return pv.fingerprint_table(load(spark, base_dir, "intent_scores"), SCORE_COLUMNS, key="visitorid")


def provenance_of(spark, base_dir) -> DataFrame:
    """Model name and hashes per generation, as recorded in the ledger."""
    led = load(spark, base_dir, "prediction_ledger")
    return led.groupBy("model_generation").agg(
        F.min("model_name").alias("model_name"), F.min("model_hash").alias("model_hash"),
        F.min("metadata_hash").alias("metadata_hash"), F.min("feature_schema").alias("feature_schema"),
        F.min("feature_schema_hash").alias("feature_schema_hash"))


def ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pv.ledger_rows(load(spark, base_dir, "intent_scores"), provenance_of(spark, base_dir))


def monitoring_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long (metric, label, value) table of model, population, score, anomaly, forecast, KPI, log and drift figures.

    Labels name what a figure is about: a model generation, feature, rule, KPI or kind of log row.
    """
    from intentlake.plans import forecasting, monitoring, quality, scoring
    parts = []

    def add(df: DataFrame, metric_cols, label: F.Column):
        parts.append(df.select(label.alias("label"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_cols]))))
    add(quality.dataset_quality(spark, base_dir), ["rows", "distinct_ids", "duplicate_ids", "missing_rate",
                                                   "mean_total_events"], F.lit("population"))
    add(scoring.score_health(spark, base_dir), ["rows", "invalid", "mean", "median", "p90", "positive_rate",
                                                "duplicate_ids"], F.col("model_generation"))
    add(quality.anomaly_summary(spark, base_dir).filter(F.col("scope") != "tier"), ["flagged", "rate"],
        F.col("name"))
    add(forecasting.forecast_summary(spark, base_dir), ["total", "mean", "worst_error"], F.col("target_name"))
    kpis = forecasting.daily_kpis(spark, base_dir)
    latest = kpis.orderBy(F.col("date").desc()).limit(1)
    add(latest, ["unique_visitors", "event_volume", "converted_visitor_count", "high_intent_visitor_count"],
        F.lit("latest_day"))
    logs = monitoring.prediction_log_stats(spark, base_dir).groupBy("prediction_type").agg(
        F.sum("rows").alias("rows"), F.sum("errors").alias("errors"))
    add(logs, ["rows", "errors"], F.col("prediction_type"))
    add(scoring.ranking_metrics(spark, base_dir), ["positives", "average_precision", "roc_auc"], F.col("model_generation"))
    add(scoring.confusion_report(spark, base_dir), ["precision", "recall", "f1"], F.col("model_generation"))
    add(quality.feature_drift(spark, base_dir), ["psi"], F.col("feature"))
    add(scoring.score_psi(spark, base_dir), ["psi"], F.lit("score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", "label", "value")
