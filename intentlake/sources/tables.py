"""Table loading by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each raw table, in delivery order.
TABLE_COLUMNS = {
    "shop_events": ("timestamp", "visitorid", "event", "itemid", "transactionid", "received_at"),
    "intent_scores": ("visitorid", "purchase_intent_score", "predicted_conversion",
                      "production_threshold", "model_generation", "scored_at"),
    "upload_rows": ("upload_row_id", "upload_name", "visitor_id", "total_events", "view_count",
                    "addtocart_count", "unique_items", "activity_span_ms", "uploaded_at"),
    "prediction_ledger": ("ledger_schema_version", "prediction_id", "visitorid", "scoring_time",
                          "outcome_window_days", "outcome_window_end", "purchase_intent_score",
                          "production_threshold", "predicted_conversion", "model_name",
                          "model_generation", "model_hash", "metadata_hash", "feature_schema",
                          "feature_schema_hash", "score_source"),
    "delayed_labels": ("label_schema_version", "prediction_id", "outcome_observed_at", "converted",
                       "label_source", "label_recorded_at"),
    "prediction_log": ("log_id", "timestamp_utc", "page_name", "prediction_type", "visitor_id",
                       "purchase_intent_score", "intent_segment", "source_label", "total_visitors",
                       "high_intent_count", "status", "error_message"),
    "metric_samples": ("metric", "component", "sampled_at", "value"),
    "tracking_runs": ("run_id", "experiment_name", "run_name", "model_family", "status",
                      "start_time", "end_time", "tag"),
    "run_metrics": ("run_id", "key", "value", "step", "logged_at"),
    "run_params": ("run_id", "key", "value"),
    "score_exports": ("export_id", "row_number", "visitorid", "purchase_intent_score", "predicted_conversion",
                      "production_threshold"),
    "score_manifests": ("export_id", "model_generation", "model_hash", "metadata_hash", "feature_columns", "threshold",
                        "row_count", "score_min", "score_max", "score_mean", "visitor_id_sha256", "created_at"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, projecting its known columns so scans stay pruned."""
    df = spark.read.parquet(table_path(base_dir, name))
    columns = TABLE_COLUMNS.get(name)
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
        df = df.select(*columns)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
