"""Feature health, upload and anomaly queries against their DuckDB oracles."""

import pytest
from pyspark.sql.functions import col as spark_col

from intentlake.plans import quality as q
from tests.oracle import assert_matches

CASES = [
    (q.percentile_ranks, q.PERCENTILE_RANKS_SQL, ["visitorid"]),
    (q.rule_anomalies, q.RULE_ANOMALIES_SQL, ["visitorid"]),
    (q.standardize_features, q.STANDARDIZE_FEATURES_SQL, ["visitorid"]),
    (q.log_share_features, q.LOG_SHARE_FEATURES_SQL, ["visitorid"]),
    (q.conform_uploads, q.CONFORM_UPLOADS_SQL, ["upload_row_id"]),
    (q.upload_batch_validation, q.UPLOAD_BATCH_VALIDATION_SQL, ["upload_name"]),
    (q.impute_features, q.IMPUTE_FEATURES_SQL, ["upload_row_id", "strategy"]),
    (q.feature_validity, q.FEATURE_VALIDITY_SQL, ["feature"]),
    (q.feature_distribution, q.FEATURE_DISTRIBUTION_SQL, ["feature"]),
    (q.feature_correlation, q.FEATURE_CORRELATION_SQL, ["feature_a", "feature_b"]),
    (q.dataset_quality, q.DATASET_QUALITY_SQL, None),
    (q.baseline_population, q.BASELINE_POPULATION_SQL, ["visitorid"]),
    (q.feature_drift, q.FEATURE_DRIFT_SQL, ["feature"]),
    (q.anomaly_summary, q.ANOMALY_SUMMARY_SQL, ["scope", "name"]),
    (q.anomaly_review_queue, q.ANOMALY_REVIEW_QUEUE_SQL, ["visitorid"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_matches(fn(spark, base), sql, base, key=key, tol=1e-7)


def test_feature_validity_with_zero_view_divisor(spark):
    """The sf0.1 uploads hold view counts of -1, so the cart ratio divides by zero."""
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_matches(q.feature_validity(spark, base), q.FEATURE_VALIDITY_SQL, base, key=["feature"], tol=1e-7)


def test_ieee_division(spark):
    import math
    from intentlake.functions.columns import ieee_div
    rows = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 0.0), (1.0, None)],
                                 "n double, d double").select(ieee_div("n", "d").alias("r")).collect()
    got = [r["r"] for r in rows]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2]) and got[3] == 1.5
    assert got[4] is None and got[5] is None


def test_round_half_even_uses_the_binary_value(spark):
    from intentlake.functions.columns import round_half_even
    rows = spark.createDataFrame([(0.00575,), (0.125,), (2.5,), (3.5,), (-0.125,), (None,)], "x double").select(
        round_half_even(spark_col("x") * 100, 2).alias("p"), round_half_even("x").alias("r")).collect()
    assert [r["p"] for r in rows[:5]] == [0.57, 12.5, 250.0, 350.0, -12.5]
    assert [r["r"] for r in rows[:5]] == [0.0, 0.0, 2.0, 4.0, -0.0]
    assert rows[5]["p"] is None
