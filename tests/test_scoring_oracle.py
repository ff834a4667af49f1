"""Score, evaluation and campaign queries against their DuckDB oracles."""

import pytest

from intentlake.plans import scoring as q
from tests.oracle import assert_matches

CASES = [
    (q.current_scores, q.CURRENT_SCORES_SQL, ["visitorid"]),
    (q.scored_outcomes, q.SCORED_OUTCOMES_SQL, ["model_generation", "visitorid"]),
    (q.threshold_sweep, q.THRESHOLD_SWEEP_SQL, ["model_generation", "threshold"]),
    (q.best_threshold, q.BEST_THRESHOLD_SQL, ["model_generation"]),
    (q.ranking_metrics, q.RANKING_METRICS_SQL, ["model_generation"]),
    (q.confusion_report, q.CONFUSION_REPORT_SQL, ["model_generation"]),
    (q.model_leaderboard, q.MODEL_LEADERBOARD_SQL, ["model_generation"]),
    (q.pareto_frontier, q.PARETO_FRONTIER_SQL, ["model_generation", "threshold"]),
    (q.intent_tiers, q.INTENT_TIERS_SQL, ["visitorid"]),
    (q.segment_summary, q.SEGMENT_SUMMARY_SQL, ["tier"]),
    (q.score_density, q.SCORE_DENSITY_SQL, ["model_generation", "bin"]),
    (q.rank_batch, q.RANK_BATCH_SQL, ["visitorid"]),
    (q.batch_summary, q.BATCH_SUMMARY_SQL, None),
    (q.campaign_audience, q.CAMPAIGN_AUDIENCE_SQL, ["visitorid"]),
    (q.campaign_economics, q.CAMPAIGN_ECONOMICS_SQL, ["model_generation", "threshold"]),
    (q.threshold_scenarios, q.THRESHOLD_SCENARIOS_SQL, ["scenario_threshold"]),
    (q.compare_strategies, q.COMPARE_STRATEGIES_SQL, ["strategy"]),
    (q.campaign_funnel, q.CAMPAIGN_FUNNEL_SQL, ["stage"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_matches(fn(spark, base), sql, base, key=key, tol=1e-7)
