"""Every score a visitor ever received, in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentlake.functions.columns import valid_probability, zoned_iso_time


def numeric_id(text: str) -> Column:
    """A text id as a number: null unless only digits that fit a BIGINT remain once spaces around it are gone."""
    digits = F.trim(F.col(text))
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def _scores(df: DataFrame, source: str, visitor: Column, time: Column, threshold: Column, decision: Column,
            generation: Column) -> DataFrame:
    score = F.when(valid_probability("purchase_intent_score"), F.col("purchase_intent_score"))
    return df.select(
        F.lit(source).alias("source"), visitor.alias("visitorid"), time.alias("scored_at"), score.alias("score"),
        threshold.cast("double").alias("threshold"),
        F.coalesce(decision.cast("int"), (score >= threshold).cast("int")).alias("decision"),
        generation.alias("model_generation"))


def with_previous_score(scores: DataFrame) -> DataFrame:
    """Add ``previous_score``: the visitor's score at the latest earlier time that has one, the highest of several.

    Rows are first merged per visitor and time. Windows then run within a visitor's hour and over the hours of a
    visitor, so that no window holds a visitor's whole history.
    """
    moments = scores.filter(F.col("visitorid").isNotNull() & F.col("scored_at").isNotNull()).groupBy(
        "visitorid", "scored_at").agg(F.max("score").alias("best")).withColumn("hour", F.date_trunc("hour", "scored_at"))
    before = (Window.unboundedPreceding, -1)
    within = F.last("best", ignorenulls=True).over(
        Window.partitionBy("visitorid", "hour").orderBy("scored_at").rowsBetween(*before))
    hours = moments.groupBy("visitorid", "hour").agg(
        F.max_by("best", F.when(F.col("best").isNotNull(), F.col("scored_at"))).alias("closing"))
    carried = hours.select("visitorid", "hour", F.last("closing", ignorenulls=True).over(
        Window.partitionBy("visitorid").orderBy("hour").rowsBetween(*before)).alias("carried"))
    previous = moments.withColumn("within", within).join(carried, ["visitorid", "hour"]).select(
        "visitorid", "scored_at", F.coalesce("within", "carried").alias("previous_score"))
    return scores.join(previous, ["visitorid", "scored_at"], "left").select(*scores.columns, "previous_score")


def score_history(exports: DataFrame, ledger: DataFrame, log: DataFrame) -> DataFrame:
    """One row per score of the exports, the prediction ledger and the single predictions of the application log.

    Invalid scores become null; a missing decision follows from score and threshold. Log rows have no threshold, and
    their model generation is ``unknown``.
    """
    threshold, decision, generation = (F.col(c) for c in ("production_threshold", "predicted_conversion",
                                                          "model_generation"))
    rows = _scores(exports, "intent_scores", F.col("visitorid"), F.col("scored_at"), threshold, decision, generation) \
        .unionByName(_scores(ledger, "prediction_ledger", numeric_id("visitorid"), F.col("scoring_time"), threshold,
                             decision, generation)) \
        .unionByName(_scores(log.filter(F.col("prediction_type") == "single_prediction"), "prediction_log",
                             numeric_id("visitor_id"), zoned_iso_time("timestamp_utc"), F.lit(None).cast("double"),
                             F.lit(None).cast("int"), F.lit("unknown")))
    return with_previous_score(rows)
