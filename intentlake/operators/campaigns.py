"""Campaign audiences, rankings, scenarios and economics from scored visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentlake.functions.columns import round_half_even, safe_div, valid_probability
from intentlake.functions.ordered import _bounds, bucket_of, running_totals
from intentlake.operators.scores import decision

AUDIENCE_TIERS = ("High Intent", "Strong Intent")
AUDIENCE_CAPACITY = 5000


def rank_rows(df: DataFrame, score: str, key: str, out: str = "rank", buckets: int = 64) -> DataFrame:
    """1-based unique rank by ``score`` descending, then ``key`` ascending, without a global window.

    Rows are counted per (score, key range); distributed running totals give
    each cell's offset, and a window inside each cell (bounded by the key
    ranges even when one score is shared by many rows) numbers its rows.
    """
    key_bounds = _bounds(df, key, buckets)
    cells = df.withColumn("_kb", bucket_of(F.col(key).cast("double"), key_bounds, False))
    counts = cells.groupBy(score, "_kb").agg(F.count(F.lit(1)).alias("_n"))
    ran = running_totals(counts, [], [(score, True), ("_kb", False)], ["_n"], buckets)
    offsets = ran.select(score, "_kb", (F.col("_n_cum") - F.col("_n")).alias("_off"))
    w = Window.partitionBy(score, "_kb").orderBy(F.col(key))
    numbered = cells.withColumn("_rn", F.row_number().over(w))
    return (numbered.join(offsets, [score, "_kb"])
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_kb", "_rn", "_off"))


def rank_batch(tiers: DataFrame, current: DataFrame) -> DataFrame:
    """Every scored visitor with percent score, tier, target flag and unique rank."""
    df = tiers.join(current.select("visitorid", "decision"), "visitorid")
    ranked = rank_rows(df, "purchase_intent_score", "visitorid")
    return ranked.select("visitorid", "purchase_intent_score",
                         round_half_even(F.col("purchase_intent_score") * 100, 2).alias("score_pct"),
                         "tier", (F.col("decision") == 1).alias("target_now"), "rank")


def batch_summary(rows: DataFrame, precision: float = 0.3) -> DataFrame:
    """Headline figures of a scored batch, before any de-duplication."""
    valid = valid_probability("purchase_intent_score")
    cols = ("visitorid", "purchase_intent_score", "predicted_conversion", "production_threshold",
            "model_generation", "scored_at")
    missing = sum(
        (F.col(c).isNull() | (F.isnan(F.col(c)) if c == "purchase_intent_score" or c == "production_threshold"
                              else F.lit(False))).cast("int") for c in cols)
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_scores"),
        F.count_if(valid & (decision() == 1)).alias("targets"),
        F.count_if(valid & (F.col("purchase_intent_score") >= 0.90)).alias("high_intent"),
        F.avg(F.when(valid, F.col("purchase_intent_score"))).alias("mean_score"),
        F.count_distinct("visitorid").alias("_ids"),
        F.sum(missing).cast("bigint").alias("missing_cells"))
    return agg.select(
        "rows", "valid_scores", "targets", safe_div("targets", "valid_scores").alias("target_share"),
        "high_intent", "mean_score", (F.col("targets") * precision).alias("expected_buyers"),
        (F.col("rows") - F.col("_ids")).alias("duplicate_ids"), "missing_cells")


def campaign_audience(tiers: DataFrame, current: DataFrame, tiers_wanted=AUDIENCE_TIERS,
                      capacity: int = AUDIENCE_CAPACITY) -> DataFrame:
    """Top eligible visitors in the chosen tiers, up to the campaign capacity.

    The top-k is a distributed take-ordered; only ``capacity`` rows reach the
    final numbering.
    """
    df = tiers.join(current.select("visitorid", "decision"), "visitorid")
    eligible = df.filter((F.col("decision") == 1) & F.col("tier").isin(*tiers_wanted))
    top = eligible.orderBy(F.col("purchase_intent_score").desc(), F.col("visitorid")).limit(capacity)
    w = Window.orderBy(F.col("purchase_intent_score").desc(), F.col("visitorid"))
    return top.select("visitorid", "purchase_intent_score", "tier",
                      F.row_number().over(w).cast("int").alias("audience_rank"))


def enrich_audience(audience: DataFrame, rules: DataFrame, behavior: DataFrame) -> DataFrame:
    """Attach anomaly flags and behaviour tier without changing the audience rows."""
    r = rules.select("visitorid", F.col("any_flag").alias("_flag"), F.col("rule_count").alias("_rc"))
    b = behavior.select("visitorid", "behavior_tier")
    joined = audience.join(r, "visitorid", "left").join(b, "visitorid", "left")
    return joined.select(
        "visitorid", "purchase_intent_score", "tier", "audience_rank",
        F.coalesce("_flag", F.lit(False)).alias("any_flag"),
        F.coalesce("_rc", F.lit(0)).cast("int").alias("rule_count"),
        F.when(F.col("_flag").isNull(), "no evidence").when(F.col("_flag"), "flagged").otherwise("clear")
        .alias("risk_band"),
        "behavior_tier")


def audience_composition(enriched: DataFrame) -> DataFrame:
    """Audience counts by behaviour tier, intent tier and anomaly status."""
    dims = {"behavior_tier": "behavior_tier", "intent_tier": "tier", "risk_band": "risk_band"}
    long = enriched.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(c), F.lit("not covered")).alias("value"))
        for d, c in dims.items()])))
    size = enriched.agg(F.count(F.lit(1)).alias("n")).scalar()
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("visitors")) \
        .withColumn("share", safe_div("visitors", size))


def nearest_grid_point(sweep: DataFrame, target: F.Column) -> F.Column:
    """Struct of the sweep row whose threshold is nearest ``target`` (smaller on ties), as a scalar."""
    return sweep.agg(F.min_by(F.struct("threshold", "precision", "recall"),
                              F.struct(F.abs(F.col("threshold") - target).alias("d"), F.col("threshold")))
                     .alias("p")).select("p").scalar()


def threshold_scenarios(current: DataFrame, sweep: DataFrame, offsets=(-0.10, -0.05, 0.0, 0.05, 0.10)) -> DataFrame:
    """Audience and expected buyers at thresholds around the production threshold.

    The scenario thresholds come from the data (the production threshold), the
    audience counts are one conditional aggregate over the scores, and each
    scenario looks up its nearest grid point in the small sweep table through
    a scalar subquery.
    """
    t = current.agg(F.first("production_threshold").alias("t")).scalar()
    counts = current.agg(*[F.count_if(F.col("purchase_intent_score") >= t + F.lit(d)).alias(f"a{i}")
                           for i, d in enumerate(offsets)])
    structs = []
    for i, d in enumerate(offsets):
        s_t = t + F.lit(d)
        near = nearest_grid_point(sweep, s_t)
        structs.append(F.struct(s_t.alias("scenario_threshold"), F.col(f"a{i}").alias("audience"),
                                near["threshold"].alias("nearest_threshold"), near["precision"].alias("precision"),
                                near["recall"].alias("recall")))
    long = counts.select(F.inline(F.array(*structs))).filter(F.col("scenario_threshold").between(0.0, 1.0))
    return long.select("scenario_threshold", "audience", "nearest_threshold", "precision", "recall",
                       (F.col("audience") * F.col("precision")).alias("expected_buyers"),
                       F.col("recall").alias("captured_share"))


def compare_strategies(current: DataFrame, sweep: DataFrame, outcomes: DataFrame,
                       scenario: float = 0.90, top_n: int = 1000) -> DataFrame:
    """Size, share, precision and expected buyers under three targeting strategies."""
    t = current.agg(F.first("production_threshold").alias("t")).scalar()
    counts = current.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("purchase_intent_score") >= t).alias("prod"),
                         F.count_if(F.col("purchase_intent_score") >= scenario).alias("scen"))
    p_prod = nearest_grid_point(sweep, t)["precision"]
    p_scen = nearest_grid_point(sweep, F.lit(scenario))["precision"]
    top = outcomes.orderBy(F.col("purchase_intent_score").desc(), F.col("visitorid")).limit(top_n)
    p_top = top.agg(F.avg(F.col("actual_conversion").cast("double")).alias("p")).scalar()
    rows = F.col("rows")
    out = counts.select(F.inline(F.array(
        F.struct(F.lit("production").alias("strategy"), F.col("prod").alias("size"), p_prod.alias("precision")),
        F.struct(F.lit("scenario").alias("strategy"), F.col("scen").alias("size"), p_scen.alias("precision")),
        F.struct(F.lit("top_n").alias("strategy"), F.least(F.lit(top_n).cast("bigint"), rows).alias("size"),
                 p_top.alias("precision")),
    )), rows)
    return out.select("strategy", "size", safe_div("size", "rows").alias("share"), "precision",
                      (F.col("size") * F.col("precision")).alias("expected_buyers"))


def campaign_economics(sweep: DataFrame, group: list[str], cost: float = 1.0, value: float = 50.0) -> DataFrame:
    """Buyers, incremental buyers, spend, net value and ROI per sweep row."""
    buyers = F.col("targeted") * F.col("precision")
    spend = F.col("targeted") * F.lit(float(cost))
    net = buyers * F.lit(float(value)) - spend
    return sweep.select(
        *group, "threshold", "targeted", buyers.alias("buyers"),
        F.greatest(buyers - F.col("targeted") * F.col("base_rate"), F.lit(0.0)).alias("incremental"),
        spend.alias("spend"), net.alias("net"), safe_div(net, spend).alias("roi"))


def campaign_funnel(source_rows: DataFrame, current: DataFrame, sweep: DataFrame,
                    capacity: int = 5000) -> DataFrame:
    """Stage counts from scored rows to expected buyers, with capped retention."""
    t = current.agg(F.first("production_threshold").alias("t")).scalar()
    precision = nearest_grid_point(sweep, t)["precision"]
    src = source_rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    c = current.agg(F.count(F.lit(1)).alias("validated"), F.count_if(F.col("decision") == 1).alias("eligible"))
    targeted = F.least(F.col("eligible"), F.lit(capacity))
    stages = c.select(F.inline(F.array(
        F.struct(F.lit("source").alias("stage"), F.lit(1).alias("stage_order"), src.cast("double").alias("count")),
        F.struct(F.lit("validated").alias("stage"), F.lit(2).alias("stage_order"),
                 F.col("validated").cast("double").alias("count")),
        F.struct(F.lit("eligible").alias("stage"), F.lit(3).alias("stage_order"),
                 F.col("eligible").cast("double").alias("count")),
        F.struct(F.lit("targeted").alias("stage"), F.lit(4).alias("stage_order"),
                 targeted.cast("double").alias("count")),
        F.struct(F.lit("expected_buyers").alias("stage"), F.lit(5).alias("stage_order"),
                 (targeted * F.coalesce(precision, F.lit(0.0))).cast("double").alias("count")),
    )))
    prev = F.lag("count").over(Window.orderBy("stage_order"))
    retention = F.when(prev.isNull() | (prev == 0), F.lit(1.0)).otherwise(F.least(F.col("count") / prev, F.lit(1.0)))
    return stages.select("stage", F.col("stage_order").cast("int"), "count", retention.alias("retention"))
