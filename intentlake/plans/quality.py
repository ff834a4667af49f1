"""Named queries of feature health, drift, uploads and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intentlake.config import BASE_FEATURES, FEATURES
from intentlake.operators import anomalies as an
from intentlake.operators import campaigns as cp
from intentlake.operators import evaluation as evl
from intentlake.operators import journeys
from intentlake.operators import quality as qa
from intentlake.operators import scores as sc
from intentlake.operators import uploads as up
from intentlake.operators.campaigns import rank_rows
from intentlake.operators.isolation import isolation_scores as _iso
from intentlake.plans.features import scoring_of, snapshots_of
from intentlake.plans.scoring import current_of, outcomes_of, tiers_of
from intentlake.plans.sql_parts import (CLEAN_EVENTS, CURRENT_SCORES, SCHEDULE, SCORED_OUTCOMES, SCORING,
                                        SNAPSHOTS, with_ctes)
from intentlake.session import cut_lineage
from intentlake.sources.tables import load

ISO_INPUTS = FEATURES + ("purchase_intent_score",)


def conformed_of(spark, base_dir) -> DataFrame:
    return up.conform_uploads(load(spark, base_dir, "upload_rows"))


# The scoring table takes a full pass over the raw log. Queries that need it more than once build it once and hand it on.

def ranks_of(spark, base_dir, scoring: DataFrame | None = None) -> DataFrame:
    return qa.percentile_ranks(scoring_of(spark, base_dir) if scoring is None else scoring)


def rules_of(spark, base_dir, scoring: DataFrame | None = None) -> DataFrame:
    scoring = scoring_of(spark, base_dir) if scoring is None else scoring
    return an.rule_anomalies(scoring, ranks_of(spark, base_dir, scoring), current_of(spark, base_dir))


def iso_of(spark, base_dir, scoring: DataFrame | None = None) -> DataFrame:
    """Isolation scores, top-2% flag and average-rank percentile per scoring visitor."""
    scoring = scoring_of(spark, base_dir) if scoring is None else scoring
    feats = an.with_score(scoring, current_of(spark, base_dir))
    z = qa.standardize(feats, ISO_INPUTS, prefix="")
    scored = cut_lineage(_iso(cut_lineage(z), "visitorid", ISO_INPUTS))
    n = scored.agg(F.count(F.lit(1)).alias("n")).scalar()
    ranked = rank_rows(scored, "iso_score", "visitorid", out="_r")
    pct = qa.percentile_ranks(scored, "visitorid", ["iso_score"], prefix="pct_")
    return ranked.join(pct, "visitorid").select(
        "visitorid", "iso_score", (F.col("_r") <= F.round(n * 0.02)).alias("iso_flag"),
        F.col("pct_iso_score").alias("iso_percentile"))


def behavior_of_scoring(spark, base_dir, scoring: DataFrame | None = None) -> DataFrame:
    scoring = scoring_of(spark, base_dir) if scoring is None else scoring
    return scoring.select("visitorid", journeys.behavior_tier().alias("behavior_tier"))


def enriched_of(spark, base_dir) -> DataFrame:
    audience = cp.campaign_audience(tiers_of(spark, base_dir), current_of(spark, base_dir))
    scoring = scoring_of(spark, base_dir)
    return cp.enrich_audience(audience, rules_of(spark, base_dir, scoring), behavior_of_scoring(spark, base_dir, scoring))


# ---------------------------------------------------------------- queries

def percentile_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranks_of(spark, base_dir)


def rule_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules_of(spark, base_dir)


def isolation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return iso_of(spark, base_dir)


def anomaly_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    scoring = scoring_of(spark, base_dir)
    return an.anomaly_risk(iso_of(spark, base_dir, scoring), rules_of(spark, base_dir, scoring))


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.anomaly_summary(rules_of(spark, base_dir), tiers_of(spark, base_dir))


def anomaly_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    scoring = scoring_of(spark, base_dir)
    return an.anomaly_review_queue(rules_of(spark, base_dir, scoring), scoring)


def anomaly_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """AP and ROC-AUC on all rows versus rows without a rule anomaly, per generation.

    Each scored row is exploded into the cohorts it belongs to (all, and
    unflagged when it has no flag), so both cohorts are measured in one
    grouped ranking pass.
    """
    outcomes = outcomes_of(spark, base_dir)
    flags = rules_of(spark, base_dir).select("visitorid", "any_flag")
    df = outcomes.join(flags, "visitorid", "left").withColumn("any_flag", F.coalesce("any_flag", F.lit(False)))
    cohorts = F.when(F.col("any_flag"), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("unflagged")))
    pred = df.select("model_generation", F.col("purchase_intent_score").alias("score"),
                     F.col("actual_conversion").alias("label"), F.explode(cohorts).alias("cohort"))
    m = evl.ranking_metrics(pred, ["model_generation", "cohort"])
    spine = outcomes.select("model_generation").distinct().select(
        "model_generation", F.explode(F.array(F.lit("all"), F.lit("unflagged"))).alias("cohort"))
    out = spine.join(m, ["model_generation", "cohort"], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("model_generation")
    unfl = F.col("cohort") == "unflagged"
    all_rows = F.max(F.when(~unfl, F.col("rows"))).over(w)
    unfl_rows = F.max(F.when(unfl, F.col("rows"))).over(w)
    all_ap = F.max(F.when(~unfl, F.col("average_precision"))).over(w)
    all_roc = F.max(F.when(~unfl, F.col("roc_auc"))).over(w)
    ap_delta = F.when(unfl, F.col("average_precision") - all_ap)
    return out.select(
        "model_generation", "cohort", "rows", (all_rows - unfl_rows).cast("bigint").alias("rows_removed"),
        "average_precision", "roc_auc", ap_delta.alias("ap_delta"),
        F.when(unfl & (all_ap != 0), ap_delta / all_ap).alias("ap_relative"),
        F.when(unfl, F.col("roc_auc") - all_roc).alias("roc_delta"))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.standardize(scoring_of(spark, base_dir))


def log_share_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.log_share_features(scoring_of(spark, base_dir))


def impute_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.impute_uploads(conformed_of(spark, base_dir))


def conform_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return conformed_of(spark, base_dir).drop("uploaded_at")


def upload_batch_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.upload_batch_validation(conformed_of(spark, base_dir))


def feature_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.feature_validity(conformed_of(spark, base_dir))


def feature_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.feature_distribution(scoring_of(spark, base_dir))


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.feature_correlation(scoring_of(spark, base_dir))


def dataset_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.dataset_quality(scoring_of(spark, base_dir))


def baseline_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.baseline_population(snapshots_of(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.feature_drift(baseline_population(spark, base_dir), scoring_of(spark, base_dir))


def drift_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.drift_status(feature_drift(spark, base_dir), sc.score_psi(load(spark, base_dir, "intent_scores")))


def enrich_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_of(spark, base_dir)


def audience_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    return cp.audience_composition(enriched_of(spark, base_dir))


# ---------------------------------------------------------------- DuckDB oracles

def _pr(c: str) -> str:
    return (f"(rank() OVER (ORDER BY {c}) - 1 + (count(*) OVER (PARTITION BY {c}) + 1) / 2) "
            f"/ count(*) OVER () AS pr_{c}")


RANKS = "ranks AS (SELECT visitorid, " + ", ".join(_pr(c) for c in FEATURES) + " FROM scoring)"

RULES = """
rules0 AS (
  SELECT s.visitorid, coalesce(c.purchase_intent_score, 0.0) AS purchase_intent_score,
         r.pr_total_events >= 0.99 AS events_flag,
         r.pr_addtocart_count >= 0.99 AND s.addtocart_count > 0 AS cart_flag,
         r.pr_unique_items >= 0.99 AS items_flag,
         r.pr_activity_span_ms >= 0.99 AS span_flag,
         r.pr_cart_to_view_ratio >= 0.99 AND s.cart_to_view_ratio > 0 AS ratio_flag
  FROM scoring s JOIN ranks r USING (visitorid) LEFT JOIN current_scores c USING (visitorid)),
rules AS (
  SELECT *, CAST(events_flag::INT + cart_flag::INT + items_flag::INT + span_flag::INT + ratio_flag::INT
                 + high_intent_flag::INT AS INTEGER) AS rule_count,
         (events_flag::INT + cart_flag::INT + items_flag::INT + span_flag::INT + ratio_flag::INT
          + high_intent_flag::INT) > 0 AS any_flag
  FROM (SELECT *, purchase_intent_score >= 0.95 AND (events_flag OR cart_flag OR items_flag OR span_flag)
                  AS high_intent_flag FROM rules0))
"""

PERCENTILE_RANKS_SQL = with_ctes(CLEAN_EVENTS, SCORING, RANKS) + "SELECT * FROM ranks"

RULE_ANOMALIES_SQL = with_ctes(CLEAN_EVENTS, SCORING, RANKS, CURRENT_SCORES, RULES) + "SELECT * FROM rules"

_MED = {c: f"(SELECT quantile_cont({c}, 0.5) FROM scoring WHERE isfinite({c}::DOUBLE))" for c in FEATURES}

STANDARDIZE = "filled AS (SELECT visitorid, " + ", ".join(
    f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE ELSE {_MED[c]} END AS {c}" for c in FEATURES) + \
    " FROM scoring),\nstd AS (SELECT visitorid, " + ", ".join(
    f"CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}" for c in FEATURES) + " FROM filled)"

STANDARDIZE_FEATURES_SQL = with_ctes(CLEAN_EVENTS, SCORING, STANDARDIZE) + "SELECT * FROM std"

LOG_SHARE_FEATURES_SQL = with_ctes(CLEAN_EVENTS, SCORING) + """
SELECT visitorid, ln(1 + greatest(total_events, 0)) AS log_events, ln(1 + greatest(view_count, 0)) AS log_views,
       ln(1 + greatest(addtocart_count, 0)) AS log_carts, ln(1 + greatest(unique_items, 0)) AS log_items,
       ln(1 + greatest(activity_span_ms, 0) / 3600000.0) AS log_span_hours,
       least(greatest(greatest(view_count, 0) / greatest(greatest(total_events, 0), 1), 0), 1) AS view_share,
       least(greatest(greatest(addtocart_count, 0) / greatest(greatest(total_events, 0), 1), 0), 1) AS cart_share
FROM scoring
"""


def _num(c: str) -> str:
    d = f"TRY_CAST(trim({c}) AS DECIMAL(38, 12))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END AS {c}"


CONFORM = "parsed AS (SELECT upload_row_id, upload_name, CAST(uploaded_at AS TIMESTAMP) AS uploaded_at, " + \
    "CASE WHEN trim(visitor_id) <> '' THEN trim(visitor_id) END AS visitor_id, " + \
    ", ".join(_num(c) for c in BASE_FEATURES) + " FROM upload_rows),\n" + \
    "conformed AS (SELECT *, len(reasons) = 0 AS valid FROM (SELECT *, list_filter([" + \
    "CASE WHEN visitor_id IS NULL THEN 'missing_visitor_id' END, " + \
    ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}_missing' WHEN {c} < 0 THEN '{c}_negative' END" for c in BASE_FEATURES) + \
    ", CASE WHEN total_events <= 0 THEN 'events_not_positive' END" \
    ", CASE WHEN unique_items <= 0 THEN 'items_not_positive' END" \
    ", CASE WHEN view_count > total_events THEN 'views_above_events' END" \
    ", CASE WHEN addtocart_count > total_events THEN 'carts_above_events' END], lambda x: x IS NOT NULL) AS reasons " \
    "FROM parsed))"

CONFORM_UPLOADS_SQL = with_ctes(CONFORM) + (
    "SELECT upload_row_id, upload_name, visitor_id, " + ", ".join(BASE_FEATURES) + ", valid, reasons FROM conformed")

UPLOAD_BATCH_VALIDATION_SQL = with_ctes(CONFORM) + """
SELECT upload_name, count(*) AS rows, count_if(NOT valid) AS invalid_rows,
       count(visitor_id) - (SELECT count(*) FROM (SELECT DISTINCT visitor_id FROM conformed c2
                            WHERE c2.upload_name = c.upload_name AND visitor_id IS NOT NULL)) AS duplicate_ids,
       count_if(NOT valid) = 0 AS accepted, max(uploaded_at) AS uploaded_at
FROM conformed c GROUP BY upload_name
"""

IMPUTE_FEATURES_SQL = with_ctes(CONFORM) + "SELECT upload_row_id, 'median' AS strategy, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}, 0.5) FROM conformed)) AS {c}" for c in BASE_FEATURES) + \
    " FROM conformed UNION ALL SELECT upload_row_id, 'zero', " + ", ".join(
    f"coalesce({c}::DOUBLE, 0.0)" for c in BASE_FEATURES) + " FROM conformed"

_VALIDITY_FEATURES = list(BASE_FEATURES) + ["cart_to_view_ratio"]
FEATURE_VALIDITY_SQL = with_ctes(CONFORM, """
v AS (SELECT *, addtocart_count / (view_count + 1) AS cart_to_view_ratio FROM conformed)
""") + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS rows, count_if({c} IS NULL) AS missing, 0::BIGINT AS non_finite, "
    f"count_if({c} < 0) AS negative, count_if({c} = 0) AS zero, "
    f"{'count_if(' + c + ' > 1)' if c == 'cart_to_view_ratio' else '0::BIGINT'} AS ratio_above_one, "
    f"count_if({c} IS NULL) / count(*) AS missing_rate, count_if({c} < 0) / count(*) AS negative_rate, "
    f"count_if({c} = 0) / count(*) AS zero_rate FROM v" for c in _VALIDITY_FEATURES)

FEATURE_DISTRIBUTION_SQL = with_ctes(CLEAN_EVENTS, SCORING) + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}::DOUBLE) AS min, "
    f"quantile_cont({c}, 0.05) AS p05, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS p75, quantile_cont({c}, 0.95) AS p95, quantile_cont({c}, 0.99) AS p99, "
    f"max({c}::DOUBLE) AS max, count_if({c} = 0) / count({c}) AS zero_rate FROM scoring WHERE isfinite({c}::DOUBLE)"
    for c in FEATURES)

_PAIRS = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]]
_AVG_RANK = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2 AS r_{c}"
                      for c in FEATURES)
FEATURE_CORRELATION_SQL = with_ctes(CLEAN_EVENTS, SCORING, f"ar AS (SELECT {_AVG_RANK} FROM scoring)", """
pairs AS (""" + " UNION ALL ".join(
    f"SELECT {i} AS i, '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN count(*) >= greatest(5, 0.01 * count(*)) THEN corr(r_{a}, r_{b}) END AS spearman FROM ar"
    for i, (a, b) in enumerate(_PAIRS)) + ")") + """
SELECT feature_a, feature_b, spearman,
       spearman IS NOT NULL AND row_number() OVER (ORDER BY abs(spearman) DESC NULLS LAST, i) = 1 AS strongest
FROM pairs
"""

_SCOLS = ("visitorid",) + FEATURES + ("first_event_time", "last_event_time", "scoring_time")
DATASET_QUALITY_SQL = with_ctes(CLEAN_EVENTS, SCORING) + """
SELECT count(*) AS rows, count(DISTINCT visitorid) AS distinct_ids, count(*) - count(DISTINCT visitorid) AS duplicate_ids,
       CAST(sum(""" + " + ".join(f"({c} IS NULL)::INT" for c in _SCOLS) + """) AS BIGINT) AS missing_cells,
       sum(""" + " + ".join(f"({c} IS NULL)::INT" for c in _SCOLS) + """) / (count(*) * 11) AS missing_rate,
       CAST(sum(total_events) AS BIGINT) AS total_events_sum, avg(total_events) AS mean_total_events,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring)) AS duplicate_rows,
       CAST(""" + " + ".join(f"(count(DISTINCT {c}) = 1)::INT" for c in _SCOLS) + """ AS INTEGER) AS constant_columns,
       CAST(""" + " + ".join(f"(count(DISTINCT {c}) = 0)::INT" for c in _SCOLS) + """ AS INTEGER) AS empty_columns
FROM scoring
"""

BASELINE = """
baseline AS (
  SELECT visitorid, snapshot_time, """ + ", ".join(FEATURES) + """
  FROM (SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY snapshot_time DESC) AS rn
        FROM snapshots WHERE data_split IN ('train', 'validation')) WHERE rn = 1)
"""

BASELINE_POPULATION_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS, BASELINE) + "SELECT * FROM baseline"

DRIFT = "drift_long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS o, {c}::DOUBLE AS v, false AS cur FROM baseline "
    f"UNION ALL SELECT '{c}', {i}, {c}::DOUBLE, true FROM scoring" for i, c in enumerate(FEATURES)) + """),
drift_rng AS (SELECT feature, o, min(v) AS lo, max(v) AS hi, count_if(cur) AS na, count_if(NOT cur) AS ne
              FROM drift_long GROUP BY 1, 2),
drift_bins AS (SELECT d.feature, CASE WHEN r.hi = r.lo THEN 0 ELSE least(CAST(floor((d.v - r.lo) / (r.hi - r.lo) * 10) AS INTEGER), 9) END AS bin,
                      count_if(cur) AS a, count_if(NOT cur) AS e
               FROM drift_long d JOIN drift_rng r USING (feature) GROUP BY 1, 2),
drift_spine AS (SELECT feature, o, na, ne, b AS bin FROM drift_rng, range(0, 10) t(b) WHERE hi > lo OR b = 0),
drift_terms AS (SELECT s.feature, s.o,
                       CASE WHEN coalesce(b.a, 0) = 0 THEN 0.0001 ELSE b.a / s.na END AS a,
                       CASE WHEN coalesce(b.e, 0) = 0 THEN 0.0001 ELSE b.e / s.ne END AS e
                FROM drift_spine s LEFT JOIN drift_bins b USING (feature, bin)),
drift AS (SELECT feature, sum((a - e) * ln(a / e)) AS psi, sum((a - e) * ln(a / e)) >= 0.10 AS drifted
          FROM drift_terms GROUP BY feature)
"""

FEATURE_DRIFT_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS, BASELINE, SCORING, DRIFT) + "SELECT * FROM drift"

ANOMALY_SUMMARY_SQL = with_ctes(CLEAN_EVENTS, SCORING, RANKS, CURRENT_SCORES, RULES, """
rt AS (SELECT r.*, coalesce(CASE WHEN c.visitorid IS NULL THEN NULL
                            WHEN c.purchase_intent_score >= 0.90 THEN 'High Intent'
                            WHEN c.purchase_intent_score >= 0.70 THEN 'Strong Intent'
                            WHEN c.purchase_intent_score >= 0.50 THEN 'Warm Intent'
                            WHEN c.purchase_intent_score >= 0.20 THEN 'Low Intent' ELSE 'Cold Visitor' END,
                            'unscored') AS tier
       FROM rules r LEFT JOIN current_scores c USING (visitorid))
""") + "SELECT 'overall' AS scope, 'any_flag' AS name, count(*) AS visitors, count_if(any_flag) AS flagged, " \
    "count_if(any_flag) / count(*) AS rate, avg(purchase_intent_score) AS mean_score FROM rt " + "".join(
        f"UNION ALL SELECT 'rule', '{r}', count(*), count_if({r}), count_if({r}) / count(*), "
        f"avg(purchase_intent_score) FROM rt "
        for r in ("events_flag", "cart_flag", "items_flag", "span_flag", "ratio_flag", "high_intent_flag")) + \
    "UNION ALL SELECT 'tier', tier, count(*), count_if(any_flag), count_if(any_flag) / count(*), " \
    "avg(purchase_intent_score) FROM rt GROUP BY tier"

ANOMALY_REVIEW_QUEUE_SQL = with_ctes(CLEAN_EVENTS, SCORING, RANKS, CURRENT_SCORES, RULES, """
q AS (SELECT r.*, s.total_events, s.addtocart_count, s.activity_span_ms FROM rules r JOIN scoring s USING (visitorid)),
med AS (SELECT quantile_cont(total_events, 0.5) AS me, quantile_cont(addtocart_count, 0.5) AS mc,
               quantile_cont(activity_span_ms, 0.5) AS ms FROM q WHERE NOT any_flag)
""") + """
SELECT visitorid, CAST(row_number() OVER (ORDER BY rule_count DESC, purchase_intent_score DESC, visitorid) AS INTEGER)
         AS queue_rank, rule_count,
       CASE WHEN any_flag AND rule_count >= 3 THEN 'investigate'
            WHEN any_flag AND purchase_intent_score >= 0.7 THEN 'verify before targeting'
            WHEN any_flag THEN 'monitor' WHEN purchase_intent_score >= 0.7 THEN 'target' ELSE 'none' END AS action,
       total_events - (SELECT me FROM med) AS events_vs_normal, addtocart_count - (SELECT mc FROM med) AS carts_vs_normal,
       activity_span_ms - (SELECT ms FROM med) AS span_vs_normal
FROM q ORDER BY rule_count DESC, purchase_intent_score DESC, visitorid LIMIT 10000
"""
