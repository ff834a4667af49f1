"""Score exports: current population, realised outcomes, tiers and score health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentlake.config import TRANSACTION
from intentlake.functions.columns import first_match, safe_div, valid_probability
from intentlake.functions.ordered import exact_quantiles

# Intent tier ladders: (tier, lower bound), highest first; lower bounds are inclusive.
SEGMENT_LADDER = (("High Intent", 0.90), ("Strong Intent", 0.70), ("Warm Intent", 0.50), ("Low Intent", 0.20))
ANOMALY_LADDER = (("High Intent", 0.95), ("Strong Intent", 0.80), ("Warm Intent", 0.50), ("Low Intent", 0.20))
LOWEST_TIER = "Cold Visitor"
TIER_ORDER = ("High Intent", "Strong Intent", "Warm Intent", "Low Intent", "Cold Visitor")
# One recommended action per intent tier.
TIER_ACTIONS = {
    "High Intent": "Contact now with a personal offer",
    "Strong Intent": "Send a time-limited incentive",
    "Warm Intent": "Retarget with product reminders",
    "Low Intent": "Nurture with content",
    "Cold Visitor": "No paid outreach",
}


def decision(score="purchase_intent_score", threshold="production_threshold",
             saved="predicted_conversion") -> F.Column:
    """The saved 0/1 decision, otherwise score >= threshold."""
    return F.coalesce(F.col(saved).cast("int"),
                      (F.col(score) >= F.col(threshold)).cast("int")).cast("int")


def _best_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the highest score, then the earliest scoring time."""
    pick = F.max(F.struct(
        F.col("purchase_intent_score"), (-F.unix_micros("scored_at")).alias("neg_t"),
        F.col("production_threshold"), F.col("predicted_conversion"), F.col("scored_at"),
        *[F.col(c) for c in ("model_generation", "visitorid") if c not in keys])).alias("b")
    best = df.groupBy(*keys).agg(pick)
    return best.select(*keys, "b.purchase_intent_score", "b.production_threshold", "b.predicted_conversion",
                       "b.scored_at", *[F.col(f"b.{c}") for c in ("model_generation", "visitorid") if c not in keys])


def current_generation(scores: DataFrame) -> F.Column:
    """Scalar: the generation with the latest scoring time."""
    per_gen = scores.groupBy("model_generation").agg(F.max("scored_at").alias("last"))
    return per_gen.agg(F.max_by("model_generation", "last").alias("g")).scalar()


def generation_rank(scores: DataFrame) -> DataFrame:
    """Generations numbered 1 (latest) and up by their latest scoring time."""
    per_gen = scores.groupBy("model_generation").agg(F.max("scored_at").alias("last"))
    return per_gen.withColumn("recency", F.row_number().over(
        Window.orderBy(F.col("last").desc(), F.col("model_generation"))))


def valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(valid_probability("purchase_intent_score"))


def current_scores(scores: DataFrame) -> DataFrame:
    """The current generation's best valid score per visitor with its decision."""
    gen = current_generation(scores)
    rows = valid_scores(scores.filter(F.col("model_generation") == gen))
    best = _best_per(rows, ["visitorid"])
    return best.select("visitorid", "purchase_intent_score", "production_threshold",
                       decision().alias("decision"), "model_generation", "scored_at")


def generation_scores(scores: DataFrame) -> DataFrame:
    """One valid score per (generation, visitor): highest score, then earliest time."""
    best = _best_per(valid_scores(scores), ["model_generation", "visitorid"])
    return best.select("model_generation", "visitorid", "purchase_intent_score", "production_threshold",
                       decision().alias("decision"), "scored_at")


def scored_outcomes(scores: DataFrame, clean_events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Each generation's scores with whether the visitor bought within the horizon.

    A semi join and an anti join on visitor with a time-range condition; both
    read the same shuffled inputs, and AQE splits a skewed visitor.
    """
    gs = generation_scores(scores)
    buys = clean_events.filter(F.col("event") == TRANSACTION).select(
        F.col("visitorid").alias("b_visitor"), F.col("event_time").alias("b_time"))
    cond = ((gs["visitorid"] == buys["b_visitor"]) & (buys["b_time"] > gs["scored_at"])
            & (buys["b_time"] <= gs["scored_at"] + F.make_dt_interval(days=F.lit(horizon_days))))
    hit = gs.join(buys, cond, "left_semi").withColumn("actual_conversion", F.lit(1))
    miss = gs.join(buys, cond, "left_anti").withColumn("actual_conversion", F.lit(0))
    return hit.unionByName(miss)


def intent_tier(score="purchase_intent_score", ladder=SEGMENT_LADDER) -> F.Column:
    return first_match([(F.col(score) >= lo, name) for name, lo in ladder], LOWEST_TIER)


def tier_order(tier="tier") -> F.Column:
    return first_match([(F.col(tier) == t, i + 1) for i, t in enumerate(TIER_ORDER)], None).cast("int")


def tier_action(tier="tier") -> F.Column:
    return first_match([(F.col(tier) == t, a) for t, a in TIER_ACTIONS.items()], None)


def intent_tiers(current: DataFrame, ladder=SEGMENT_LADDER) -> DataFrame:
    tiered = current.withColumn("tier", intent_tier(ladder=ladder))
    return tiered.select("visitorid", "purchase_intent_score", "tier", tier_order().alias("tier_order"),
                         tier_action().alias("action"))


SUMMARY_PROBS = (0.10, 0.25, 0.50, 0.75, 0.90)


def segment_summary(tiers: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Score distribution and realised conversion per intent tier."""
    df = tiers
    if outcomes is not None:
        df = tiers.join(outcomes.select("visitorid", "actual_conversion"), "visitorid", "left")
    else:
        df = tiers.withColumn("actual_conversion", F.lit(None).cast("int"))
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    stats = df.groupBy("tier").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("purchase_intent_score").alias("mean"),
        F.stddev_samp("purchase_intent_score").alias("std"), F.min("purchase_intent_score").alias("min"),
        F.max("purchase_intent_score").alias("max"),
        F.sum("actual_conversion").cast("bigint").alias("converters"),
        F.count("actual_conversion").alias("_labelled"))
    q = exact_quantiles(df, ["tier"], "purchase_intent_score", list(SUMMARY_PROBS)).drop("n")
    out = stats.join(q, "tier", "left")
    return out.select(
        "tier", "visitors", safe_div("visitors", total).alias("share"), "mean", "std", "min",
        F.col("q_0").alias("p10"), F.col("q_1").alias("p25"), F.col("q_2").alias("median"),
        F.col("q_3").alias("p75"), F.col("q_4").alias("p90"), "max", (F.col("q_3") - F.col("q_1")).alias("iqr"),
        "converters",
        F.when(F.col("_labelled") > 0, F.col("converters") / F.col("_labelled")).alias("conversion_rate"))


def score_density(gen_scores: DataFrame, bins: int = 90,
                  kernel: tuple[int, ...] = (1, 2, 4, 7, 10, 7, 4, 2, 1)) -> DataFrame:
    """Histogram density on [0, 1] per generation, smoothed by a fixed kernel.

    Counts are taken per (generation, bin); a dense spine of every bin is
    built from the generations present; smoothing is a weighted sum of
    ``lag``/``lead`` over that small per-generation spine.
    """
    b = F.least(F.floor(F.col("purchase_intent_score") * bins).cast("int"), F.lit(bins - 1))
    counts = gen_scores.withColumn("bin", b).groupBy("model_generation", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    gens = gen_scores.groupBy("model_generation").agg(F.count(F.lit(1)).alias("rows"))
    spine = gens.select("model_generation", "rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    dense = spine.join(counts, ["model_generation", "bin"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("bigint"))
    dense = dense.withColumn("density", safe_div(F.col("count"), F.col("rows") / bins))
    w = Window.partitionBy("model_generation").orderBy("bin")
    half = len(kernel) // 2
    total_w = float(sum(kernel))
    terms = []
    for i, weight in enumerate(kernel):
        off = i - half
        if off > 0:
            shifted = F.lead("density", off).over(w)
        elif off < 0:
            shifted = F.lag("density", -off).over(w)
        else:
            shifted = F.col("density")
        terms.append(F.coalesce(shifted, F.lit(0.0)) * weight)
    smoothed = sum(terms[1:], terms[0]) / total_w
    return dense.select("model_generation", F.col("bin").cast("int"),
                        (F.col("bin") / bins).alias("bin_start"), ((F.col("bin") + 1) / bins).alias("bin_end"),
                        "count", "density", smoothed.alias("smoothed"))


def score_health(scores: DataFrame) -> DataFrame:
    """Per generation: invalid and duplicate counts and the valid score distribution."""
    valid = valid_probability("purchase_intent_score")
    s = F.when(valid, F.col("purchase_intent_score"))
    base = scores.groupBy("model_generation").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~valid).alias("invalid"),
        F.min(s).alias("min"), F.max(s).alias("max"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"),
        F.avg(F.when(valid, (F.col("purchase_intent_score") >= F.col("production_threshold")).cast("double")))
        .alias("positive_rate"),
        F.count_distinct("visitorid").alias("_ids"))
    q = exact_quantiles(scores.filter(valid), ["model_generation"], "purchase_intent_score",
                        [0.5, 0.9, 0.95, 0.99]).drop("n")
    return base.join(q, "model_generation", "left").select(
        "model_generation", "rows", "invalid", "min", "max", "mean", "std",
        F.col("q_0").alias("median"), F.col("q_1").alias("p90"), F.col("q_2").alias("p95"),
        F.col("q_3").alias("p99"), "positive_rate", (F.col("rows") - F.col("_ids")).alias("duplicate_ids"))


def psi_from_shares(a: F.Column, e: F.Column, floor: float = 0.0001) -> F.Column:
    """One bin's term (a - e) * ln(a / e), with empty shares replaced by ``floor``."""
    a2 = F.when(a > 0, a).otherwise(F.lit(floor))
    e2 = F.when(e > 0, e).otherwise(F.lit(floor))
    return (a2 - e2) * F.log(a2 / e2)


def psi_level(psi: F.Column) -> F.Column:
    return F.when(psi.isNull(), F.lit(None)).when(psi < 0.10, "stable").when(psi < 0.25, "moderate") \
        .otherwise("major")


def score_psi(scores: DataFrame, bins: int = 10, min_live: int = 30) -> DataFrame:
    """PSI of the current generation's valid scores against the previous generation's."""
    ranks = generation_rank(scores)
    gs = generation_scores(scores).join(F.broadcast(ranks.filter(F.col("recency") <= 2)), "model_generation")
    b = F.least(F.floor(F.col("purchase_intent_score") * bins).cast("int"), F.lit(bins - 1))
    counts = gs.withColumn("bin", b).groupBy("bin").agg(
        F.count_if(F.col("recency") == 1).alias("live"), F.count_if(F.col("recency") == 2).alias("base"))
    spine = F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    names = ranks.agg(F.max_by("model_generation", F.when(F.col("recency") == 1, 1)).alias("live_gen"),
                      F.max_by("model_generation", F.when(F.col("recency") == 2, 1)).alias("base_gen"))
    totals = counts.agg(F.sum("live").alias("nl"), F.sum("base").alias("nb"))
    t = totals.select(F.struct("nl", "nb")).scalar()
    dense = counts.sparkSession.range(1).select(spine).join(counts, "bin", "left").fillna(0, ["live", "base"])
    terms = dense.select(psi_from_shares(safe_div("live", t["nl"]), safe_div("base", t["nb"])).alias("term"))
    psi = terms.agg(F.sum("term").alias("psi"))
    n = names.select(F.struct("live_gen", "base_gen")).scalar()
    return psi.select(
        n["base_gen"].alias("baseline_generation"), n["live_gen"].alias("live_generation"),
        F.when(F.coalesce(t["nl"], F.lit(0)) >= min_live, F.col("psi")).alias("psi")) \
        .withColumn("level", psi_level(F.col("psi")))
