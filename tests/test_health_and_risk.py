"""Risk, audience, drift and validation figures on small made-up rows with known answers."""

import datetime

import numpy as np
import pytest

from intentlake.operators import campaigns, features, quality, scores

RULES = "events_flag boolean, cart_flag boolean, items_flag boolean, span_flag boolean, high_intent_flag boolean"


def test_audience_keeps_its_rows_when_enriched(spark):
    audience = spark.createDataFrame([(1, 0.9, "High Intent", 1), (2, 0.8, "Strong Intent", 2), (3, 0.7, "Strong Intent", 3)],
                                     "visitorid long, purchase_intent_score double, tier string, audience_rank int")
    rules = spark.createDataFrame([(1, True, 2), (2, False, 0), (9, True, 1)], "visitorid long, any_flag boolean, rule_count int")
    tiers = spark.createDataFrame([(1, "Cart"), (9, "Browse")], "visitorid long, behavior_tier string")
    enriched = campaigns.enrich_audience(audience, rules, tiers)
    assert [(r.visitorid, r.any_flag, r.rule_count, r.risk_band, r.behavior_tier) for r in enriched.orderBy("audience_rank").collect()] \
        == [(1, True, 2, "flagged", "Cart"), (2, False, 0, "clear", None), (3, False, 0, "no evidence", None)]
    counted = {(r.dimension, r.value): r.visitors for r in campaigns.audience_composition(enriched).collect()}
    assert counted["behavior_tier", "not covered"] == 2 and counted["intent_tier", "Strong Intent"] == 2
    assert sum(counted.values()) == 9


@pytest.mark.parametrize("drifted,psi,level", [((), 0.05, "healthy"), ((), 0.3, "warning"), ((), None, "healthy"),
                                               (("a",), None, "warning"), (("a", "b"), 0.0, "critical")])
def test_drift_levels(spark, drifted, psi, level):
    drift = spark.createDataFrame([(f, 0.2 if f in drifted else 0.01, f in drifted) for f in "abcd"],
                                  "feature string, psi double, drifted boolean")
    row = quality.drift_status(drift, spark.createDataFrame([(psi,)], "psi double")).first()
    assert (row.level, row.drifted_features, row.drifted_count) == (level, list(drifted), len(drifted))


def test_score_figures_equal_plain_ones(spark):
    random = np.random.default_rng(6)
    old, new = random.random(400), random.random(300) ** 2
    rows = [(i, float(s), int(s >= 0.5), 0.5, g, datetime.datetime(2026, 3, day)) for g, day, part in (("g1", 1, old), ("g2", 2, new))
            for i, s in enumerate(part)] + [(0, 1.5, 1, 0.5, "g2", datetime.datetime(2026, 3, 2))]
    table = spark.createDataFrame(rows, "visitorid long, purchase_intent_score double, predicted_conversion int, "
                                        "production_threshold double, model_generation string, scored_at timestamp")
    live, base = (np.histogram(part, 10, (0, 1))[0] / len(part) for part in (new, old))
    live, base = (np.where(x > 0, x, 1e-4) for x in (live, base))
    psi = scores.score_psi(table).first()
    assert (psi.baseline_generation, psi.live_generation) == ("g1", "g2")
    assert abs(psi.psi - ((live - base) * np.log(live / base)).sum()) < 1e-9 and psi.level == "major"
    health = {r.model_generation: r for r in scores.score_health(table).collect()}["g2"]
    assert (health.rows, health.invalid, health.duplicate_ids) == (301, 1, 1)
    assert np.allclose([health.median, health.p99, health.std, health.positive_rate],
                       [np.median(new), np.quantile(new, 0.99), new.std(ddof=1), (new >= 0.5).mean()])


def test_snapshot_checks_find_planted_faults(spark):
    day = datetime.datetime(2026, 3, 1)
    good = [(i, day, split, i % 2) for split in ("train", "validation", "final_holdout") for i in (
        {"train": (0, 1), "validation": (2, 3), "final_holdout": (4, 5)}[split])]
    schema = "visitorid long, snapshot_time timestamp, data_split string, converted int"

    def failed(rows):
        return {r.check for r in features.validate_snapshots(spark.createDataFrame(rows, schema)).collect() if not r.passed}
    assert failed(good) == set()
    assert failed(good + [good[0]]) == {"unique_visitor_cutoff"}
    assert failed(good + [(9, day, "train", 2)]) == {"label_binary"}
    assert failed(good[1:]) == {"both_classes_train"}
    assert failed(good + [(9, day, "purge", 0)]) == {"splits_exact"}


def test_constant_and_empty_columns(spark):
    rows = spark.createDataFrame([(1, 5, 7, None), (2, 6, 7, None), (2, 6, None, None)],
                                 "visitorid long, total_events long, same int, none string")
    row = quality.dataset_quality(rows).first()
    assert (row.constant_columns, row.empty_columns, row.duplicate_ids, row.missing_cells) == (1, 1, 1, 4)
