"""Saved models, score files with manifests, and the jobs that score with them."""

import dataclasses
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from intentlake.config import FEATURES
from intentlake.operators import balancing
from intentlake.operators import models as ml
from intentlake.plans import models as plans
from tests.oracle import assert_matches

QUICK = {"lda": lambda rows: ml.fit_discriminant(rows), "gaussian_nb": lambda rows: ml.fit_gaussian_nb(rows)}


@pytest.fixture(scope="module")
def snaps(spark):
    """Made-up visitors over three splits; those with more carts buy more often."""
    rng = np.random.default_rng(4)
    x = rng.gamma(2.0, 3.0, size=(900, len(FEATURES)))
    frame = pd.DataFrame({c: x[:, i] for i, c in enumerate(FEATURES)})
    frame["visitorid"] = np.arange(900)
    frame["converted"] = (x[:, 2] + rng.normal(size=900) > 10).astype(int)
    frame["data_split"] = np.repeat(["train", "validation", "final_holdout"], 300)
    frame["snapshot_time"] = frame["scoring_time"] = pd.Timestamp("2026-01-01", tz="UTC")
    return spark.createDataFrame(frame)


def _scores(model, rows):
    return model.transform(rows).select("visitorid", "score").toPandas().set_index("visitorid")["score"].sort_index()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_of_given_exports(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_matches(plans.score_audit(spark, base), plans.SCORE_AUDIT_SQL, base)


def test_synthetic_rows_lie_between_buyers(spark, snaps):
    train = snaps.filter("data_split = 'train'")
    rows = balancing.oversample(train).toPandas()
    assert rows["converted"].mean() == 0.5
    x = train.filter("converted = 1").select(*FEATURES).toPandas().to_numpy()
    for new in rows[rows["synthetic"]][list(FEATURES)].to_numpy()[:50]:
        span = np.linalg.norm(x[:, None] - x[None], axis=2)
        detour = np.linalg.norm(x - new, axis=1)
        assert np.min(np.abs(detour[:, None] + detour[None] - span)) < 1e-6


def test_balancing_treatments_are_measured_on_validation_rows(spark, snaps, scratch_dir):
    got = plans.compare_balancing(snaps, f"{scratch_dir}/oversampled").toPandas().set_index("treatment")
    assert set(got.index) == {"plain", "weighted", "smote"}
    assert (got["validation_rows"] == 300).all() and got.loc["plain", "train_rows"] == 300
    assert got.loc["smote", "train_rows"] == 2 * got.loc["smote", "train_positives"]
    assert got["average_precision"].between(0.5, 1).all()


def test_the_champion_scores_each_evaluated_row_once(spark, snaps, scratch_dir):
    scored = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def counted(score: pd.Series) -> pd.Series:
        scored.add(len(score))
        return score

    def fit(rows):
        model = ml.fit_gaussian_nb(rows)
        return dataclasses.replace(model, apply=lambda df: model.transform(df).withColumn(
            "score", counted.asNondeterministic()("score")))
    assert plans.train_champion(snaps, scratch_dir, {"gaussian_nb": fit}).count() == 2
    assert scored.value == 900  # validation rows for the comparison, then validation and holdout rows for the metrics
