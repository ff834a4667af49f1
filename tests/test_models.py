"""Learners, sampling and contributions on small built data with a planted signal (made up for the tests)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from intentlake.config import FEATURES
from intentlake.operators import evaluation as evl
from intentlake.operators import models as ml


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    n = 3000
    x = {c: rng.poisson(4, n).astype(float) for c in FEATURES}
    x["addtocart_count"] = rng.poisson(1.5, n).astype(float)
    logit = -3.0 + 1.4 * x["addtocart_count"]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    pdf = pd.DataFrame({"visitorid": np.arange(n), **x, "converted": y, "true_logit": logit})
    pdf["snapshot_time"] = pd.Timestamp("2026-03-01")
    pdf["data_split"] = np.where(np.arange(n) < 2000, "train", "validation")
    return spark.createDataFrame(pdf)


def _auc(spark, df):
    pred = df.select(F.lit("m").alias("g"), "score", F.col("converted").alias("label"))
    return evl.ranking_metrics(pred, ["g"]).collect()[0]["roc_auc"]


@pytest.mark.parametrize("factory", [ml.fit_logistic, ml.fit_gaussian_nb, ml.fit_decision_tree,
                                     lambda t: ml.fit_discriminant(t, kind="lda"),
                                     lambda t: ml.fit_discriminant(t, kind="qda")])
def test_learners_recover_planted_signal(spark, planted, factory):
    train = planted.filter(F.col("data_split") == "train")
    valid = planted.filter(F.col("data_split") == "validation")
    scored = factory(train).transform(valid)
    truth = valid.withColumn("score", F.col("true_logit"))
    assert _auc(spark, scored) >= 0.95 * _auc(spark, truth)
    s = scored.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= s[0] <= s[1] <= 1.0


def test_adaboost_scores_in_range(spark, planted):
    train = planted.filter(F.col("data_split") == "train")
    model = ml.fit_adaboost(train, rounds=10)
    scored = model.transform(planted.filter(F.col("data_split") == "validation"))
    assert _auc(spark, scored) > 0.8


def test_stratified_split_law(spark, planted):
    train = planted.filter(F.col("data_split") == "train")
    parts = ml.stratified_split(train, seed=42).toPandas()
    for cls, rows in parts.groupby("converted"):
        share = (rows["part"] == "test").mean()
        assert abs(share - 0.25) <= (0.02 if len(rows) < 1000 else 0.01)
    again = ml.stratified_split(train.repartition(7), seed=42).toPandas()
    assert dict(zip(parts["visitorid"], parts["part"])) == dict(zip(again["visitorid"], again["part"]))


def test_sample_rows_law(spark, planted):
    got = ml.sample_rows(planted, "visitorid", 500, keep=(2999,)).toPandas()
    assert len(got) == 500 and got["visitorid"].is_unique and 2999 in set(got["visitorid"])
    again = ml.sample_rows(planted.repartition(5), "visitorid", 500, keep=(2999,)).toPandas()
    assert set(got["visitorid"]) == set(again["visitorid"])


def test_class_weights(spark, planted):
    w = {r["converted"]: r for r in ml.class_weights(planted).collect()}
    n = planted.count()
    n1 = planted.filter("converted = 1").count()
    assert w[1]["balanced_weight"] == pytest.approx(n / (2 * n1))
    assert w[0]["scale_pos_weight"] == pytest.approx((n - n1) / n1)


def test_knn_vote_with_repeated_rows(spark):
    rng = np.random.default_rng(9)
    n, k = 600, 25
    x = rng.normal(size=(n, len(FEATURES)))
    x[:200] = x[0]  # a third of the training rows repeat one vector
    y = (rng.random(n) < 0.3).astype(int)
    train = pd.DataFrame({**{c: x[:, i] for i, c in enumerate(FEATURES)}, "converted": y})
    qx = np.vstack([rng.normal(size=(40, len(FEATURES))), np.repeat(x[:1], 10, axis=0)])
    queries = pd.DataFrame({"qid": np.arange(len(qx)), **{c: qx[:, i] for i, c in enumerate(FEATURES)}})
    model = ml.fit_knn(spark.createDataFrame(train), k=k)
    got = model.transform(spark.createDataFrame(queries)).select("qid", "score").toPandas().set_index("qid")
    mean, std = x.mean(axis=0), x.std(axis=0)
    vecs, inv = np.unique((x - mean) / std, axis=0, return_inverse=True)
    w = np.bincount(inv.ravel(), minlength=len(vecs)).astype(float)
    wy = np.bincount(inv.ravel(), weights=y, minlength=len(vecs))
    assert len(got) == len(qx)
    for i, q in enumerate((qx - mean) / std):
        d = np.sqrt(((vecs - q) ** 2).sum(axis=1))
        num = den = 0.0
        left = k
        for j in np.argsort(d, kind="stable"):
            take = min(w[j], left)
            if take <= 0:
                break
            left -= take
            wt = take / max(d[j], 1e-12)
            num += wt * wy[j] / w[j]
            den += wt
        assert got.loc[i, "score"] == pytest.approx(num / den, rel=1e-9)


def test_smote_balances_training_classes(spark):
    import os
    from intentlake.plans import models as pm
    from intentlake.plans.features import snapshots_of
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = pm.smote_oversample(spark, base).toPandas()
    train = snapshots_of(spark, base).filter(F.col("data_split") == "train").toPandas()
    counts = out.groupby("converted").size()
    assert counts.get(0, 0) == counts.get(1, 0)
    assert (~out["synthetic"]).sum() == len(train)
    assert out.loc[out["synthetic"], "converted"].eq(1).all()


def test_search_gives_the_same_table_however_many_fits_run_at_once(spark):
    from intentlake.config import FEATURES
    from intentlake.plans.models import search_settings
    rows = [(i, *[float((i * (k + 3)) % 17) for k in range(len(FEATURES))], int((i * 3 % 17 > 8) != (i * 4 % 17 > 8))) for i in range(300)]
    train = spark.createDataFrame(rows, "visitorid long, " + ", ".join(f"{c} double" for c in FEATURES) + ", converted int")
    grid = [{"trees": 2, "depth": d, "leaf": 5} for d in (1, 4)]
    one, several = (search_settings(train, grid, folds=2, at_once=n) for n in (1, 2))
    assert one[0].collect() == several[0].collect() and one[2] == several[2]
    assert [r.chosen for r in one[0].orderBy("draw").collect()] == [False, True] and 0 < one[2] < 1


def test_every_boosted_preset_samples_features_as_declared(spark, monkeypatch):
    from intentlake.operators import models
    rows = [(i, float(i % 7), float(i % 5), int(i % 7 > i % 5)) for i in range(300)]
    train = spark.createDataFrame(rows, "id long, a double, b double, converted int")
    short = {name: (3, *preset[1:]) for name, preset in models.BOOSTED_PRESETS.items()}
    monkeypatch.setattr(models, "BOOSTED_PRESETS", short)
    for name, preset in short.items():
        model = models.fit_boosted_trees(train, ("a", "b"), preset=name)
        learner = model.spark_model.stages[-1]
        assert float(learner.getFeatureSubsetStrategy()) == preset[4] and learner.getSubsamplingRate() == preset[3]
        scored = model.transform(train).groupBy("converted").avg("score").collect()
        assert dict(map(tuple, scored))[1] > dict(map(tuple, scored))[0]


def test_training_rows_fill_all_cores_alike(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000)
    assert [ml.spread_evenly(rows.repartition(n)).rdd.getNumPartitions() for n in (2, cores, cores + 1, 2 * cores + 3)] == [
        2, cores, cores, 2 * cores]
    assert ml.spread_evenly(rows.repartition(cores + 1)).distinct().count() == 1000
