"""Named queries over score exports: populations, evaluation and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.operators import campaigns as cp
from intentlake.operators import evaluation as evl
from intentlake.operators import scores as sc
from intentlake.operators.exports import export_table
from intentlake.plans.features import clean_events
from intentlake.plans.sql_parts import CLEAN_EVENTS, CURRENT_SCORES, SCORED_OUTCOMES, with_ctes
from intentlake.sources.published import published_path
from intentlake.sources.tables import load

GEN = ["model_generation"]


def _scores(spark, base_dir):
    return load(spark, base_dir, "intent_scores")


def current_of(spark, base_dir) -> DataFrame:
    return sc.current_scores(_scores(spark, base_dir))


def outcomes_of(spark, base_dir) -> DataFrame:
    return sc.scored_outcomes(_scores(spark, base_dir), clean_events(spark, base_dir))


def predictions_of(spark, base_dir) -> DataFrame:
    """Scored outcomes in the (group, score, label, decision) shape of the evaluators."""
    return outcomes_of(spark, base_dir).select(
        "model_generation", "visitorid", F.col("purchase_intent_score").alias("score"),
        F.col("actual_conversion").alias("label"), "decision")


def sweep_of(spark, base_dir) -> DataFrame:
    return evl.threshold_sweep(predictions_of(spark, base_dir), GEN)


def tiers_of(spark, base_dir) -> DataFrame:
    return sc.intent_tiers(current_of(spark, base_dir))


def current_sweep_of(spark, base_dir) -> DataFrame:
    """The threshold sweep of the current generation only."""
    gen = sc.current_generation(_scores(spark, base_dir))
    return sweep_of(spark, base_dir).filter(F.col("model_generation") == gen)


# ---------------------------------------------------------------- queries

def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_of(spark, base_dir)


def scored_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes_of(spark, base_dir)


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return sweep_of(spark, base_dir)


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return evl.best_threshold(sweep_of(spark, base_dir), GEN).select(
        "model_generation", "threshold", "targeted", "precision", "recall", "f1", "lift")


def ranking_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evl.ranking_metrics(predictions_of(spark, base_dir), GEN)


def confusion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return evl.confusion_report(predictions_of(spark, base_dir), GEN)


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    best = evl.best_threshold(sweep_of(spark, base_dir), GEN).select(
        "model_generation", "f1", "precision", "recall")
    return evl.model_leaderboard(best, evl.ranking_metrics(predictions_of(spark, base_dir), GEN))


def pareto_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return evl.pareto_frontier(sweep_of(spark, base_dir), ["model_generation", "threshold"])


def intent_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tiers_of(spark, base_dir)


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    gen = sc.current_generation(_scores(spark, base_dir))
    outcomes = outcomes_of(spark, base_dir).filter(F.col("model_generation") == gen)
    return sc.segment_summary(tiers_of(spark, base_dir), outcomes)


def score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.score_density(sc.generation_scores(_scores(spark, base_dir)))


def rank_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return cp.rank_batch(tiers_of(spark, base_dir), current_of(spark, base_dir))


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir)
    return cp.batch_summary(scores.filter(F.col("model_generation") == sc.current_generation(scores)))


def campaign_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audience as exported for the campaign, without the export's own columns."""
    current = current_of(spark, base_dir)
    audience = cp.campaign_audience(tiers_of(spark, base_dir), current)
    exported = export_table(audience, published_path(spark, "campaign-audience"), "intent_scores",
                            current.agg(F.max("production_threshold")).scalar(),
                            {"tiers": cp.AUDIENCE_TIERS, "capacity": cp.AUDIENCE_CAPACITY, "decision": 1})
    return exported.select(*audience.columns)


def threshold_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return cp.threshold_scenarios(current_of(spark, base_dir), current_sweep_of(spark, base_dir))


def compare_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir)
    gen = sc.current_generation(scores)
    outcomes = outcomes_of(spark, base_dir).filter(F.col("model_generation") == gen)
    return cp.compare_strategies(current_of(spark, base_dir), current_sweep_of(spark, base_dir), outcomes)


def campaign_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    return cp.campaign_economics(sweep_of(spark, base_dir), GEN)


def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir)
    source = scores.filter(F.col("model_generation") == sc.current_generation(scores))
    return cp.campaign_funnel(source, current_of(spark, base_dir), current_sweep_of(spark, base_dir))


def score_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.score_health(_scores(spark, base_dir))


def score_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.score_psi(_scores(spark, base_dir))


# ---------------------------------------------------------------- DuckDB oracles

_VALID = ("purchase_intent_score IS NOT NULL AND NOT isnan(purchase_intent_score) "
          "AND purchase_intent_score BETWEEN 0 AND 1")

CURRENT_SCORES_SQL = with_ctes(CURRENT_SCORES) + "SELECT * FROM current_scores"

SCORED_OUTCOMES_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES) + "SELECT * FROM scored_outcomes"

_GRID = ("(VALUES (0.05::DOUBLE), (0.10), (0.15), (0.20), (0.25), (0.30), (0.35), (0.40), (0.45), (0.50), "
         "(0.55), (0.60), (0.65), (0.70), (0.75), (0.80), (0.85), (0.90), (0.95), (0.97), (0.98), (0.99)) g(threshold)")

SWEEP = f"""
sweep_counts AS (
  SELECT o.model_generation, g.threshold, count(*) FILTER (WHERE o.purchase_intent_score >= g.threshold) AS targeted,
         count(*) FILTER (WHERE o.purchase_intent_score >= g.threshold AND o.actual_conversion = 1) AS tp,
         count(*) AS rows, count(*) FILTER (WHERE o.actual_conversion = 1) AS positives
  FROM scored_outcomes o, {_GRID}
  GROUP BY 1, 2),
sweep0 AS (
  SELECT model_generation, threshold, targeted, CASE WHEN rows = 0 THEN 0 ELSE targeted / rows END AS targeted_share, tp,
         CASE WHEN targeted = 0 THEN 0 ELSE tp / targeted END AS precision,
         CASE WHEN positives = 0 THEN 0 ELSE tp / positives END AS recall,
         CASE WHEN rows = 0 THEN 0 ELSE positives / rows END AS base_rate
  FROM sweep_counts),
sweep AS (
  SELECT model_generation, threshold, targeted, targeted_share, tp, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         base_rate, CASE WHEN base_rate = 0 THEN 0 ELSE precision / base_rate END AS lift
  FROM sweep0)
"""

BEST = """
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_generation
                 ORDER BY f1 DESC, precision DESC, recall DESC, threshold ASC) AS rn FROM sweep) WHERE rn = 1)
"""

RANKING = """
score_counts AS (
  SELECT model_generation, purchase_intent_score AS s, count_if(actual_conversion = 1) AS pos,
         count_if(actual_conversion <> 1) AS neg FROM scored_outcomes GROUP BY 1, 2),
cum AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY model_generation) AS P, sum(neg) OVER (PARTITION BY model_generation) AS N
  FROM score_counts WINDOW w AS (PARTITION BY model_generation ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
ranking AS (
  SELECT model_generation, CAST(max(P) + max(N) AS BIGINT) AS rows, CAST(max(P) AS BIGINT) AS positives,
         CASE WHEN max(P) > 0 THEN sum(pos / P * cp / (cp + cn)) END AS average_precision,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - cn + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc
  FROM cum GROUP BY 1)
"""

THRESHOLD_SWEEP_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, SWEEP) + "SELECT * FROM sweep"

BEST_THRESHOLD_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, SWEEP, BEST) + \
    "SELECT model_generation, threshold, targeted, precision, recall, f1, lift FROM best"

RANKING_METRICS_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, RANKING) + "SELECT * FROM ranking"

CONFUSION_REPORT_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, """
cm AS (SELECT model_generation, count_if(decision = 1 AND actual_conversion = 1) AS tp,
              count_if(decision = 1 AND actual_conversion <> 1) AS fp,
              count_if(decision <> 1 AND actual_conversion = 1) AS fn,
              count_if(decision <> 1 AND actual_conversion <> 1) AS tn FROM scored_outcomes GROUP BY 1),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM cm)
""") + """
SELECT model_generation, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS false_positive_rate,
       CASE WHEN fp + tn = 0 THEN 0 ELSE tn / (tn + fp) END AS specificity
FROM r
"""

MODEL_LEADERBOARD_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, SWEEP, BEST, RANKING, """
lb AS (SELECT b.model_generation, r.average_precision, b.f1, r.roc_auc,
              0.45 * coalesce(r.average_precision, 0) + 0.30 * coalesce(b.f1, 0) + 0.15 * coalesce(b.precision, 0)
              + 0.05 * coalesce(b.recall, 0) + 0.05 * coalesce(r.roc_auc, 0) AS business_score
       FROM best b JOIN ranking r USING (model_generation))
""") + """
SELECT model_generation, business_score,
       CASE WHEN max(business_score) OVER () = min(business_score) OVER () THEN 100.0
            ELSE 100.0 * (business_score - min(business_score) OVER ())
                 / (max(business_score) OVER () - min(business_score) OVER ()) END AS business_score_scaled,
       CAST(row_number() OVER (ORDER BY business_score DESC, average_precision DESC NULLS LAST, f1 DESC NULLS LAST,
                               roc_auc DESC NULLS LAST, model_generation) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY business_score DESC, average_precision DESC NULLS LAST, f1 DESC NULLS LAST,
                          roc_auc DESC NULLS LAST, model_generation) = 1 AS champion
FROM lb
"""

PARETO_FRONTIER_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, SWEEP) + """
SELECT a.model_generation, a.threshold, a.precision, a.recall FROM sweep a
WHERE NOT EXISTS (SELECT 1 FROM sweep b WHERE b.precision >= a.precision AND b.recall >= a.recall
                  AND (b.precision > a.precision OR b.recall > a.recall))
"""

TIERS = """
tiers AS (
  SELECT visitorid, purchase_intent_score,
         CASE WHEN purchase_intent_score >= 0.90 THEN 'High Intent' WHEN purchase_intent_score >= 0.70 THEN 'Strong Intent'
              WHEN purchase_intent_score >= 0.50 THEN 'Warm Intent' WHEN purchase_intent_score >= 0.20 THEN 'Low Intent'
              ELSE 'Cold Visitor' END AS tier, decision
  FROM current_scores)
"""

INTENT_TIERS_SQL = with_ctes(CURRENT_SCORES, TIERS) + """
SELECT visitorid, purchase_intent_score, tier,
       CAST(CASE tier WHEN 'High Intent' THEN 1 WHEN 'Strong Intent' THEN 2 WHEN 'Warm Intent' THEN 3
                      WHEN 'Low Intent' THEN 4 ELSE 5 END AS INTEGER) AS tier_order,
       CASE tier WHEN 'High Intent' THEN 'Contact now with a personal offer'
                 WHEN 'Strong Intent' THEN 'Send a time-limited incentive'
                 WHEN 'Warm Intent' THEN 'Retarget with product reminders'
                 WHEN 'Low Intent' THEN 'Nurture with content' ELSE 'No paid outreach' END AS action
FROM tiers
"""

SEGMENT_SUMMARY_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, TIERS, SCORED_OUTCOMES) + """
SELECT tier, count(*) AS visitors, count(*) / (SELECT count(*) FROM tiers) AS share,
       avg(t.purchase_intent_score) AS mean, stddev_samp(t.purchase_intent_score) AS std,
       min(t.purchase_intent_score) AS min,
       quantile_cont(t.purchase_intent_score, 0.10) AS p10, quantile_cont(t.purchase_intent_score, 0.25) AS p25,
       quantile_cont(t.purchase_intent_score, 0.50) AS median, quantile_cont(t.purchase_intent_score, 0.75) AS p75,
       quantile_cont(t.purchase_intent_score, 0.90) AS p90, max(t.purchase_intent_score) AS max,
       quantile_cont(t.purchase_intent_score, 0.75) - quantile_cont(t.purchase_intent_score, 0.25) AS iqr,
       CAST(sum(o.actual_conversion) AS BIGINT) AS converters,
       sum(o.actual_conversion) / count(o.actual_conversion) AS conversion_rate
FROM tiers t LEFT JOIN scored_outcomes o
  ON o.visitorid = t.visitorid AND o.model_generation = (SELECT model_generation FROM current_gen)
GROUP BY tier
"""

SCORE_DENSITY_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, """
gens AS (SELECT model_generation, count(*) AS rows FROM valid_scores GROUP BY 1),
spine AS (SELECT model_generation, rows, b AS bin FROM gens, range(0, 90) r(b)),
cnt AS (SELECT model_generation, least(CAST(floor(purchase_intent_score * 90) AS INTEGER), 89) AS bin, count(*) AS c
        FROM valid_scores GROUP BY 1, 2),
dense AS (SELECT s.model_generation, CAST(s.bin AS INTEGER) AS bin, s.bin / 90 AS bin_start, (s.bin + 1) / 90 AS bin_end,
                 coalesce(c.c, 0) AS count, coalesce(c.c, 0) / (s.rows / 90) AS density
          FROM spine s LEFT JOIN cnt c USING (model_generation, bin))
""") + """
SELECT d.model_generation, d.bin, d.bin_start, d.bin_end, d.count, d.density,
       (SELECT sum(e.density * CASE abs(e.bin - d.bin) WHEN 0 THEN 10 WHEN 1 THEN 7 WHEN 2 THEN 4 WHEN 3 THEN 2
                                                       WHEN 4 THEN 1 ELSE 0 END)
        FROM dense e WHERE e.model_generation = d.model_generation AND abs(e.bin - d.bin) <= 4) / 38 AS smoothed
FROM dense d
"""

RANK_BATCH_SQL = with_ctes(CURRENT_SCORES, TIERS) + """
SELECT visitorid, purchase_intent_score, round_even(purchase_intent_score * 100, 2) AS score_pct, tier,
       decision = 1 AS target_now,
       row_number() OVER (ORDER BY purchase_intent_score DESC, visitorid) AS rank
FROM tiers
"""

BATCH_SUMMARY_SQL = with_ctes(CURRENT_SCORES, f"""
b AS (SELECT * FROM intent_scores WHERE model_generation = (SELECT model_generation FROM current_gen)),
agg AS (SELECT count(*) AS rows, count_if({_VALID}) AS valid_scores,
               count_if({_VALID} AND coalesce(predicted_conversion,
                        CASE WHEN purchase_intent_score >= production_threshold THEN 1 ELSE 0 END) = 1) AS targets,
               count_if({_VALID} AND purchase_intent_score >= 0.90) AS high_intent,
               avg(CASE WHEN {_VALID} THEN purchase_intent_score END) AS mean_score,
               count(*) - count(DISTINCT visitorid) AS duplicate_ids,
               sum((visitorid IS NULL)::INT + (purchase_intent_score IS NULL OR isnan(purchase_intent_score))::INT
                   + (predicted_conversion IS NULL)::INT
                   + (production_threshold IS NULL OR isnan(production_threshold))::INT
                   + (model_generation IS NULL)::INT + (scored_at IS NULL)::INT) AS missing_cells
        FROM b)
""") + """
SELECT rows, valid_scores, targets, CASE WHEN valid_scores = 0 THEN 0 ELSE targets / valid_scores END AS target_share,
       high_intent, mean_score, targets * 0.3 AS expected_buyers, duplicate_ids, missing_cells
FROM agg
"""

CAMPAIGN_AUDIENCE_SQL = with_ctes(CURRENT_SCORES, TIERS) + """
SELECT visitorid, purchase_intent_score, tier,
       CAST(row_number() OVER (ORDER BY purchase_intent_score DESC, visitorid) AS INTEGER) AS audience_rank
FROM tiers WHERE decision = 1 AND tier IN ('High Intent', 'Strong Intent')
ORDER BY purchase_intent_score DESC, visitorid LIMIT 5000
"""

CAMPAIGN_ECONOMICS_SQL = with_ctes(CLEAN_EVENTS, SCORED_OUTCOMES, SWEEP) + """
SELECT model_generation, threshold, targeted, targeted * precision AS buyers,
       greatest(targeted * precision - targeted * base_rate, 0) AS incremental, targeted * 1.0 AS spend,
       targeted * precision * 50 - targeted * 1.0 AS net,
       CASE WHEN targeted = 0 THEN 0 ELSE (targeted * precision * 50 - targeted * 1.0) / (targeted * 1.0) END AS roi
FROM sweep
"""

CURRENT_SWEEP = """
csweep AS (SELECT * FROM sweep WHERE model_generation = (SELECT model_generation FROM current_gen)),
prod_t AS (SELECT first(production_threshold) AS t FROM current_scores)
"""

THRESHOLD_SCENARIOS_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, SCORED_OUTCOMES, SWEEP, CURRENT_SWEEP, """
scen AS (SELECT t + d AS scenario_threshold FROM prod_t, (VALUES (-0.10), (-0.05), (0.0), (0.05), (0.10)) o(d)
         WHERE t + d BETWEEN 0 AND 1),
near AS (SELECT scenario_threshold, arg_min(threshold, abs(threshold - scenario_threshold) * 1e12 + threshold) AS nt
         FROM scen, csweep GROUP BY 1)
""") + """
SELECT n.scenario_threshold,
       (SELECT count(*) FROM current_scores c WHERE c.purchase_intent_score >= n.scenario_threshold) AS audience,
       n.nt AS nearest_threshold, s.precision, s.recall,
       (SELECT count(*) FROM current_scores c WHERE c.purchase_intent_score >= n.scenario_threshold) * s.precision
         AS expected_buyers,
       s.recall AS captured_share
FROM near n JOIN csweep s ON s.threshold = n.nt
"""

COMPARE_STRATEGIES_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, SCORED_OUTCOMES, SWEEP, CURRENT_SWEEP, """
near_p AS (SELECT arg_min(precision, abs(threshold - (SELECT t FROM prod_t)) * 1e12 + threshold) AS p FROM csweep),
near_s AS (SELECT arg_min(precision, abs(threshold - 0.90) * 1e12 + threshold) AS p FROM csweep),
top_rows AS (SELECT avg(actual_conversion::DOUBLE) AS p FROM (
               SELECT * FROM scored_outcomes WHERE model_generation = (SELECT model_generation FROM current_gen)
               ORDER BY purchase_intent_score DESC, visitorid LIMIT 1000)),
n AS (SELECT count(*) AS rows, count_if(purchase_intent_score >= (SELECT t FROM prod_t)) AS prod,
             count_if(purchase_intent_score >= 0.90) AS scen FROM current_scores)
""") + """
SELECT 'production' AS strategy, prod AS size, CASE WHEN rows = 0 THEN 0 ELSE prod / rows END AS share,
       (SELECT p FROM near_p) AS precision, prod * (SELECT p FROM near_p) AS expected_buyers FROM n
UNION ALL
SELECT 'scenario', scen, CASE WHEN rows = 0 THEN 0 ELSE scen / rows END, (SELECT p FROM near_s),
       scen * (SELECT p FROM near_s) FROM n
UNION ALL
SELECT 'top_n', least(1000, rows), CASE WHEN rows = 0 THEN 0 ELSE least(1000, rows) / rows END,
       (SELECT p FROM top_rows), least(1000, rows) * (SELECT p FROM top_rows) FROM n
"""

CAMPAIGN_FUNNEL_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, SCORED_OUTCOMES, SWEEP, CURRENT_SWEEP, """
near_p AS (SELECT arg_min(precision, abs(threshold - (SELECT t FROM prod_t)) * 1e12 + threshold) AS p FROM csweep),
c AS (SELECT (SELECT count(*) FROM intent_scores WHERE model_generation = (SELECT model_generation FROM current_gen))
               AS source,
             count(*) AS validated, count_if(decision = 1) AS eligible FROM current_scores),
st AS (SELECT 'source' AS stage, 1 AS stage_order, source::DOUBLE AS count FROM c
       UNION ALL SELECT 'validated', 2, validated::DOUBLE FROM c
       UNION ALL SELECT 'eligible', 3, eligible::DOUBLE FROM c
       UNION ALL SELECT 'targeted', 4, least(eligible, 5000)::DOUBLE FROM c
       UNION ALL SELECT 'expected_buyers', 5, least(eligible, 5000) * coalesce((SELECT p FROM near_p), 0) FROM c)
""") + """
SELECT stage, stage_order, count,
       CASE WHEN coalesce(lag(count) OVER (ORDER BY stage_order), 0) = 0 THEN 1.0
            ELSE least(count / lag(count) OVER (ORDER BY stage_order), 1.0) END AS retention
FROM st
"""
