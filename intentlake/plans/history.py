"""Named queries over score and experiment histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intentlake.operators import history, tracking
from intentlake.plans.monitoring import _ts
from intentlake.sources.tables import load


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score each visitor received, from all places that record one, with the score before it."""
    return history.score_history(*[load(spark, base_dir, t) for t in ("intent_scores", "prediction_ledger",
                                                                      "prediction_log")])


def stability_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model families ranked by how well and how steadily they score across random seeds."""
    return tracking.stability_ranking(*[load(spark, base_dir, t) for t in ("tracking_runs", "run_metrics",
                                                                           "run_params")])


# ---------------------------------------------------------------- reference SQL

_NUMERIC_ID = "CASE WHEN regexp_full_match(trim({0}), '[0-9]+') THEN TRY_CAST(trim({0}) AS BIGINT) END"

SCORE_HISTORY_SQL = f"""
WITH raw AS (
  SELECT 'intent_scores' AS source, visitorid, CAST(scored_at AS TIMESTAMPTZ) AS t, purchase_intent_score AS s,
         production_threshold AS threshold, predicted_conversion AS d, model_generation FROM intent_scores
  UNION ALL
  SELECT 'prediction_ledger', {_NUMERIC_ID.format('visitorid')}, CAST(scoring_time AS TIMESTAMPTZ), purchase_intent_score,
         production_threshold, predicted_conversion, model_generation FROM prediction_ledger
  UNION ALL
  SELECT 'prediction_log', {_NUMERIC_ID.format('visitor_id')}, {_ts('timestamp_utc')}, purchase_intent_score, NULL, NULL,
         'unknown' FROM prediction_log WHERE prediction_type = 'single_prediction'),
h AS (SELECT * EXCLUDE (s), CASE WHEN NOT isnan(s) AND s BETWEEN 0 AND 1 THEN s END AS score FROM raw),
best AS (SELECT visitorid, t, max(score) AS score FROM h WHERE score IS NOT NULL AND visitorid IS NOT NULL
         AND t IS NOT NULL GROUP BY ALL)
SELECT h.source, h.visitorid, CAST(h.t AS TIMESTAMP) AS scored_at, h.score, h.threshold,
       CAST(coalesce(h.d, CAST(h.score >= h.threshold AS INT)) AS INT) AS decision, h.model_generation,
       best.score AS previous_score
FROM h ASOF LEFT JOIN best ON h.visitorid = best.visitorid AND h.t > best.t
"""

STABILITY_RANKING_SQL = """
WITH lm AS (SELECT run_id, key, arg_max(value, (step, logged_at, value)) AS value FROM run_metrics GROUP BY 1, 2),
runs AS (
  SELECT r.run_id, r.model_family, p.value AS seed, a.value AS pr, b.value AS roc,
         row_number() OVER (PARTITION BY r.model_family, p.value ORDER BY r.start_time DESC, r.run_id DESC) AS place
  FROM tracking_runs r JOIN (SELECT DISTINCT run_id, value FROM run_params WHERE key = 'seed') p USING (run_id)
  JOIN lm a ON a.run_id = r.run_id AND a.key = 'val_pr_auc' AND NOT isnan(a.value)
  JOIN lm b ON b.run_id = r.run_id AND b.key = 'val_roc_auc' AND NOT isnan(b.value)
  WHERE r.status = 'FINISHED'),
f AS (SELECT model_family, count(*) AS seeds, avg(pr) AS pr_mean, stddev_samp(pr) AS pr_std, min(pr) AS pr_min,
             max(pr) AS pr_max, avg(roc) AS roc_mean, stddev_samp(roc) AS roc_std, min(roc) AS roc_min, max(roc) AS roc_max
      FROM runs WHERE place = 1 GROUP BY 1 HAVING count(*) > 1),
c AS (SELECT *, CASE WHEN pr_mean = 0 THEN 0 ELSE pr_std / pr_mean END AS pr_cv,
             CASE WHEN roc_mean = 0 THEN 0 ELSE roc_std / roc_mean END AS roc_cv FROM f),
champion AS (SELECT model_family FROM tracking_runs WHERE tag = 'champion' ORDER BY start_time DESC, run_id DESC LIMIT 1),
challenger AS (SELECT model_family FROM c WHERE model_family NOT IN (SELECT * FROM champion)
               ORDER BY pr_mean DESC, roc_mean DESC, model_family LIMIT 1)
SELECT model_family, seeds, pr_mean, pr_std, pr_min, pr_max, pr_cv,
       CASE WHEN max(pr_mean) OVER () = 0 THEN 0 ELSE 100 * pr_mean / max(pr_mean) OVER () END AS pr_performance,
       CASE WHEN max(pr_cv) OVER () = min(pr_cv) OVER () THEN 100
            ELSE 100 * (max(pr_cv) OVER () - pr_cv) / (max(pr_cv) OVER () - min(pr_cv) OVER ()) END AS pr_consistency,
       roc_mean, roc_std, roc_min, roc_max, roc_cv,
       CASE WHEN max(roc_mean) OVER () = 0 THEN 0 ELSE 100 * roc_mean / max(roc_mean) OVER () END AS roc_performance,
       CASE WHEN max(roc_cv) OVER () = min(roc_cv) OVER () THEN 100
            ELSE 100 * (max(roc_cv) OVER () - roc_cv) / (max(roc_cv) OVER () - min(roc_cv) OVER ()) END AS roc_consistency,
       CAST(rank() OVER (ORDER BY pr_mean DESC) AS INT) AS rank,
       CASE WHEN model_family IN (SELECT * FROM champion) THEN 'champion'
            WHEN model_family IN (SELECT * FROM challenger) THEN 'challenger' END AS role
FROM c
"""
