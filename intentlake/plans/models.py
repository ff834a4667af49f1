"""Named queries of model training, selection, scoring and explanation."""

from __future__ import annotations

import functools
import random
import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.config import CRAWLER_VISITOR, FEATURES
from intentlake.functions.columns import safe_div
from intentlake.functions.ordered import running_totals
from intentlake.functions.scalars import scalar_struct
from intentlake.operators import balancing, bundles, exports
from intentlake.operators import evaluation as evl
from intentlake.operators import explain as xp
from intentlake.operators import models as ml
from intentlake.operators import provenance as pv
from intentlake.operators.features import ratio_features
from intentlake.operators.scores import current_generation, intent_tier
from intentlake.operators.uploads import conform_uploads
from intentlake.plans.features import scoring_of, snapshots_of
from intentlake.plans.provenance import provenance_of
from intentlake.session import checkpoint_dir, cut_lineage
from intentlake.sources.tables import load, table_exists

FITS_AT_ONCE = 4
LABEL = "converted"
SPLITS = ("validation", "final_holdout")
TRAINING_COLUMNS = (*FEATURES, LABEL, "data_split")


def train_of(snaps: DataFrame) -> DataFrame:
    return snaps.filter(F.col("data_split") == "train")


def _scored_splits(model, snaps: DataFrame) -> DataFrame:
    rows = snaps.filter(F.col("data_split").isin(*SPLITS))
    return model.transform(rows).select(F.lit(model.name).alias("model_name"), "visitorid", "snapshot_time",
                                        "data_split", "score", F.col(LABEL).alias("label"))


def side_by_side(spark: SparkSession, task, items, threads: int = FITS_AT_ONCE) -> list:
    """``task`` of each item, in order. Several run at a time, so that the many short jobs of one fit leave no core idle."""
    with ThreadPool(threads) as pool:
        return pool.map(inheritable_thread_target(spark)(task), items, chunksize=1)


def _fit_query(spark, base_dir, factory) -> DataFrame:
    snaps = snapshots_of(spark, base_dir)
    return _scored_splits(factory(train_of(snaps)), snaps)


# ---------------------------------------------------------------- sampling and balancing

def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.class_weights(train_of(snapshots_of(spark, base_dir)))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.stratified_split(train_of(snapshots_of(spark, base_dir)))


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.sample_rows(scoring_of(spark, base_dir), "visitorid", 50_000, keep=(CRAWLER_VISITOR,))


def smote_oversample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Original train rows plus synthetic positives on segments toward positive neighbours."""
    return balancing.oversample(train_of(snapshots_of(spark, base_dir)), LABEL).select("visitorid", "synthetic", LABEL)


def compare_balancing(snaps: DataFrame, oversampled: str) -> DataFrame:
    """Logistic regression fitted plainly, with class weights and on oversampled rows, measured on validation rows.

    All three see features scaled by the original train rows. The oversampled training table is written to the path
    ``oversampled``. A treatment that cannot be fitted has no
    metrics and the row counts of the plain one.
    """
    train, valid = train_of(snaps), snaps.filter(F.col("data_split") == "validation")
    balancing.oversample(train, LABEL).write.parquet(oversampled)
    rows = {"plain": train, "weighted": train, "smote": snaps.sparkSession.read.parquet(oversampled)}
    figures = dict(zip(FEATURES, zip(*ml.scaling_figures(train, FEATURES))))

    def scaled(df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - float(mean)) / float(deviation) for c, (mean, deviation) in figures.items()})
    sizes, preds = None, valid.select(F.lit(None).cast("string").alias("treatment"), F.lit(0.0).alias("score"),
                                      F.col(LABEL).alias("label")).limit(0)
    for treatment, fitted_on in rows.items():
        try:
            model = ml.fit_logistic(scaled(fitted_on), weighted=treatment == "weighted", scaled=False)
            preds = preds.unionByName(cut_lineage(model.transform(scaled(valid)).select(
                F.lit(treatment).alias("treatment"), "score", F.col(LABEL).alias("label"))))
        except Exception:  # reported as a row without metrics
            fitted_on = train
        size = fitted_on.agg(F.lit(treatment).alias("treatment"), F.count(F.lit(1)).alias("train_rows"),
                             F.count_if(F.col(LABEL) == 1).alias("train_positives"))
        sizes = size if sizes is None else sizes.unionByName(size)
    held_out = valid.agg(F.count(F.lit(1)).alias("validation_rows"),
                         F.count_if(F.col(LABEL) == 1).alias("validation_positives"))
    total = scalar_struct(held_out)
    return sizes.join(_evaluate(preds, ["treatment"]), "treatment", "left").select(
        "treatment", "train_rows", "train_positives", total["validation_rows"].alias("validation_rows"),
        total["validation_positives"].alias("validation_positives"), "average_precision", "roc_auc", "threshold", "f1")


def imbalance_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether class weights or synthetic buyers help the classifier, measured on untouched validation rows."""
    return compare_balancing(snapshots_of(spark, base_dir), f"{model_store(spark)}/oversampled-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- learners

def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit_query(spark, base_dir, ml.fit_logistic)


def fit_discriminant(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = snapshots_of(spark, base_dir)
    tr = train_of(snaps)
    return _scored_splits(ml.fit_discriminant(tr, kind="lda"), snaps).unionByName(
        _scored_splits(ml.fit_discriminant(tr, kind="qda"), snaps))


def fit_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit_query(spark, base_dir, ml.fit_gaussian_nb)


def knn_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit_query(spark, base_dir, ml.fit_knn)


def fit_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit_query(spark, base_dir, ml.fit_decision_tree)


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = snapshots_of(spark, base_dir)
    tr = train_of(snaps)
    presets = [{}, {"trees": 150, "depth": 14, "leaf": 25, "bootstrap": False, "name": "random_forest_no_bootstrap"}]
    fitted = side_by_side(spark, lambda preset: ml.fit_random_forest(tr, **preset), presets)
    return functools.reduce(DataFrame.unionByName, [_scored_splits(model, snaps) for model in fitted])


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = snapshots_of(spark, base_dir)
    tr = train_of(snaps)
    fitted = side_by_side(spark, lambda preset: ml.fit_boosted_trees(tr, preset=preset), list(ml.BOOSTED_PRESETS))
    return functools.reduce(DataFrame.unionByName, [_scored_splits(model, snaps) for model in fitted])


def fit_adaboost(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit_query(spark, base_dir, ml.fit_adaboost)


# ---------------------------------------------------------------- selection

def _evaluate(pred: DataFrame, group: list[str]) -> DataFrame:
    ranking = evl.ranking_metrics(pred, group)
    best = evl.best_threshold(evl.threshold_sweep(pred, group), group).select(*group, "threshold", "f1",
                                                                               "precision", "recall")
    return ranking.join(best, group, "left")


def benchmark(train: DataFrame, valid: DataFrame, candidates=None) -> tuple[DataFrame, dict]:
    """Fit each candidate on train and measure it on validation; a failure becomes a row."""
    candidates = candidates or ml.CANDIDATES
    spark = train.sparkSession

    def measure(candidate):
        name, factory = candidate
        try:
            model, secs = ml.timed_fit(name, factory, train)
            return model, float(secs), cut_lineage(model.transform(valid).select(
                F.lit(name).alias("model_name"), "score", F.col(LABEL).alias("label")))
        except Exception:  # a failing candidate is reported as a row and the run goes on
            return None
    measured = dict(zip(candidates, side_by_side(spark, measure, list(candidates.items()))))
    fitted = {name: m[0] for name, m in measured.items() if m}
    preds = functools.reduce(DataFrame.unionByName, [m[2] for m in measured.values() if m]) if fitted else None
    status = [(name, "ok", m[1], m[0].deployable) if m else (name, "failed", None, False) for name, m in measured.items()]
    st = spark.createDataFrame(status, "model_name STRING, status STRING, fit_seconds DOUBLE, deployable BOOLEAN")
    if preds is None:
        return st.select("model_name", "status", "fit_seconds", *[F.lit(None).cast("double").alias(c) for c in (
            "average_precision", "roc_auc", "threshold", "f1", "precision", "recall")], "deployable"), fitted
    metrics = _evaluate(preds, ["model_name"])
    out = st.join(metrics, "model_name", "left").select(
        "model_name", "status", "fit_seconds", "average_precision", "roc_auc", "threshold", "f1", "precision",
        "recall", "deployable")
    return out, fitted


def benchmark_models(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = snapshots_of(spark, base_dir)
    table, _ = benchmark(train_of(snaps), snaps.filter(F.col("data_split") == "validation"))
    return table.select("model_name", "status", "fit_seconds", "average_precision", "roc_auc", "threshold", "f1")


def fingerprint(df: DataFrame, columns) -> str:
    """Order-independent content digest of a table (see the provenance query)."""
    r = pv.fingerprint_table(df, columns).collect()[0]
    return f"{r['rows']}:{r['row_digest']}"


def model_store(spark: SparkSession) -> str:
    """Where the queries keep their models: a folder beside the session's checkpoints, shared by all executors."""
    return f"{checkpoint_dir(spark).rstrip('/')}/intent-models"


def train_champion(snaps: DataFrame, store: str, candidates=None) -> DataFrame:
    """Benchmark on validation, choose, refit on train and validation, save, and evaluate once on the holdout.

    The store receives the comparison of all candidates, the chosen model as fitted on the train rows (initial) and
    its refit (final). Returns one row of metrics for each split.
    """
    spark, data = snaps.sparkSession, fingerprint(snaps, TRAINING_COLUMNS)
    valid = snaps.filter(F.col("data_split") == "validation")
    table, fitted = benchmark(train_of(snaps), valid, candidates)
    comparisons = f"{store}/comparisons-{uuid.uuid4().hex}"
    table.withColumns({"training_data": F.lit(data), "business_score": evl.business_score()}).write.parquet(comparisons)
    best = _ranked_candidates(spark.read.parquet(comparisons)).first()
    if best is None:
        raise ValueError("none of the candidates could be fitted")
    name, threshold = best["model_name"], 0.5 if best["threshold"] is None else float(best["threshold"])
    bundles.save_bundle(spark, store, fitted[name], threshold, bundles.INITIAL, data)
    final = (candidates or ml.CANDIDATES)[name](snaps.filter(F.col("data_split").isin("train", "validation")))
    bundles.save_bundle(spark, store, final, threshold, bundles.FINAL, data)
    holdout = final.transform(snaps.filter(F.col("data_split") == "final_holdout"))
    pred = cut_lineage(fitted[name].transform(valid).unionByName(holdout).select(  # scored once for all figures below
        "data_split", "score", F.col(LABEL).alias("label"), (F.col("score") >= threshold).cast("int").alias("decision")))
    ranking = evl.ranking_metrics(pred, ["data_split"])
    conf = evl.confusion_report(pred, ["data_split"]).select("data_split", "precision", "recall", "f1")
    return ranking.join(conf, "data_split").select(
        F.lit(name).alias("model_name"), "data_split", F.lit(threshold).alias("threshold"), "rows", "positives",
        "average_precision", "roc_auc", "precision", "recall", "f1")


def _ranked_candidates(comparison: DataFrame) -> DataFrame:
    """Fitted, deployable candidates, the best first."""
    return comparison.filter((F.col("status") == "ok") & F.col("deployable")).orderBy(
        F.col("business_score").desc(), F.col("average_precision").desc_nulls_last(),
        F.col("f1").desc_nulls_last(), F.col("roc_auc").desc_nulls_last(), "model_name")


def champion_of(spark: SparkSession, base_dir: str) -> bundles.Bundle:
    """The saved champion for the current training data; trained and saved first if there is none yet."""
    snaps, store = snapshots_of(spark, base_dir), model_store(spark)
    data = fingerprint(snaps, TRAINING_COLUMNS)
    saved = bundles.load_bundle(spark, store, data)
    if saved is None:
        train_champion(snaps, store)
        saved = bundles.load_bundle(spark, store, data)
    return saved


def train_intent_champion(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_champion(snapshots_of(spark, base_dir), model_store(spark))


def run_champion_training(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Train on the snapshots of ``base_dir`` and save model and comparison in ``store``; returns the evaluation."""
    return train_champion(snapshots_of(spark, base_dir), store)


# ---------------------------------------------------------------- scoring with the saved model

def saved_scores(feats: DataFrame, bundle: bundles.Bundle) -> DataFrame:
    """Scores of all feature rows, from an earlier export if one still holds, else scored and exported now."""
    data = fingerprint(feats, ("visitorid", "scoring_time", *FEATURES))
    known = bundle.provenance(feats.sparkSession).withColumns(
        {"threshold": F.lit(bundle.threshold), "is_current": F.lit(True)})
    rows = exports.reusable_scores(feats.sparkSession, bundle.path, data, known)
    if rows is None:
        scored = bundle.score(feats).select("visitorid", "scoring_time", *exports.SCORE_COLUMNS)
        rows = exports.save_scores(scored, bundle.path, data, known)
    return rows.withColumn("visitorid", F.col("visitorid").cast("bigint"))


def score_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every visitor with the saved champion; feature names and order are checked first."""
    scores = saved_scores(scoring_of(spark, base_dir), champion_of(spark, base_dir))
    return scores.select("visitorid", "purchase_intent_score", "predicted_conversion", "production_threshold")


def record_scores(feats: DataFrame, bundle: bundles.Bundle, ledger: str) -> DataFrame:
    """Score all feature rows and append the predictions that the ledger lacks; returns this run's ledger rows."""
    spark = feats.sparkSession
    scores = saved_scores(feats, bundle).withColumnRenamed("scoring_time", "scored_at").withColumn(
        "model_generation", F.lit(bundle.generation))
    rows = cut_lineage(pv.ledger_rows(scores, bundle.provenance(spark)))
    if table_exists(spark, f"{ledger}/predictions"):
        pv.append_once(spark, f"{ledger}/predictions", rows, f"{ledger}/conflicts")
    else:
        rows.write.parquet(f"{ledger}/predictions")
    return spark.read.parquet(f"{ledger}/predictions").join(rows.select("prediction_id"), "prediction_id", "left_semi") \
        .select(*pv.LEDGER_COLUMNS)


def production_scoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """From click log to ledger: features, scores of the saved champion, and one recorded prediction per visitor."""
    return record_scores(scoring_of(spark, base_dir), champion_of(spark, base_dir), f"{model_store(spark)}/ledger")


def score_upload_rows(uploads: DataFrame, bundle: bundles.Bundle) -> DataFrame:
    """Check uploaded feature rows, score and rank the valid ones per file, and keep the others with their reasons."""
    checked = conform_uploads(uploads)
    scored = cut_lineage(bundle.score(ratio_features(checked.filter("valid"))).select(
        "upload_row_id", "upload_name", "purchase_intent_score", F.lit(1).alias("campaign_rank")))
    ranked = running_totals(scored, ["upload_name"], [("purchase_intent_score", True), ("upload_row_id", False)],
                            ["campaign_rank"])
    results = ranked.select(
        "upload_row_id", "purchase_intent_score", intent_tier().alias("tier"),
        (F.col("purchase_intent_score") >= bundle.threshold).alias("target_now"),
        F.col("campaign_rank_cum").cast("bigint").alias("campaign_rank"))
    return checked.join(results, "upload_row_id", "left").select(
        "upload_row_id", "upload_name", "visitor_id", F.when(F.col("valid"), "scored").otherwise("rejected").alias("status"),
        "reasons", "purchase_intent_score", "tier", "target_now", "campaign_rank")


def publish_upload_scores(results: DataFrame, folder: str) -> DataFrame:
    """Write scored rows, rejected rows and a summary of each file to tables in ``folder``; returns all rows."""
    results.write.partitionBy("status").parquet(f"{folder}/rows")
    saved = results.sparkSession.read.schema(results.schema).parquet(f"{folder}/rows").select(*results.columns)
    scored = F.col("status") == "scored"
    saved.groupBy("upload_name").agg(
        F.count_if(scored).alias("visitors"), F.count_if(~scored).alias("rejected"),
        F.count_if(F.col("target_now")).alias("targets"),
        F.count_if(F.col("tier") == "High Intent").alias("high_intent"),
        F.avg("purchase_intent_score").alias("mean_score")).write.parquet(f"{folder}/summary")
    return saved


def score_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score uploaded files with the saved champion and publish scores, rejections and file summaries."""
    results = score_upload_rows(load(spark, base_dir, "upload_rows"), champion_of(spark, base_dir))
    return publish_upload_scores(results, f"{model_store(spark)}/uploads-{uuid.uuid4().hex}")


def score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which saved score files may be reused, and what speaks against the others.

    A file must come with its manifest, from the current model generation as recorded in the ledger, and hold the
    rows, ids and scores that the manifest describes.
    """
    scores = load(spark, base_dir, "intent_scores")
    generations = scores.groupBy("model_generation").agg(
        F.max_by("production_threshold", "scored_at").alias("threshold"))
    known = generations.join(provenance_of(spark, base_dir), "model_generation", "left").withColumn(
        "is_current", F.col("model_generation") == current_generation(scores))
    return exports.audit_exports(load(spark, base_dir, "score_exports"), load(spark, base_dir, "score_manifests"), known)


def generalization_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout minus validation AP of every candidate fitted on train."""
    snaps = snapshots_of(spark, base_dir)
    train = train_of(snaps)

    def measure(candidate):
        name, factory = candidate
        try:
            model = factory(train)
        except Exception:  # a failing candidate has no gap row
            return None
        return cut_lineage(model.transform(snaps.filter(F.col("data_split").isin(*SPLITS))).select(
            F.lit(name).alias("model_name"), "data_split", "score", F.col(LABEL).alias("label")))
    scored = side_by_side(spark, measure, list(ml.CANDIDATES.items()))
    preds = functools.reduce(DataFrame.unionByName, [p for p in scored if p is not None])
    m = evl.ranking_metrics(preds, ["model_name", "data_split"])
    wide = m.groupBy("model_name").agg(
        F.max(F.when(F.col("data_split") == "validation", F.col("average_precision"))).alias("validation_ap"),
        F.max(F.when(F.col("data_split") == "final_holdout", F.col("average_precision"))).alias("holdout_ap"))
    return wide.withColumn("gap", F.col("holdout_ap") - F.col("validation_ap"))


def seed_stability(spark: SparkSession, base_dir: str, seeds=(11, 22, 33)) -> DataFrame:
    """AP and ROC-AUC spread of the top three deployable models refitted under three seeds.

    Each seed draws its own stratified 75/25 split of the training rows by
    visitor; models are refitted on the fit part and scored on the test part.
    """
    snaps = snapshots_of(spark, base_dir)
    train = train_of(snaps)
    table, _ = benchmark(train, snaps.filter(F.col("data_split") == "validation"))
    ranked = _ranked_candidates(table.withColumn("business_score", evl.business_score()))
    top = [r["model_name"] for r in ranked.limit(3).collect()]
    splits = {}
    for seed in seeds:
        parts = ml.stratified_split(train, seed=seed).select("visitorid", "snapshot_time", "part")
        splits[seed] = cut_lineage(train.join(parts, ["visitorid", "snapshot_time"]))

    def refit(which):
        seed, name = which
        model = ml.CANDIDATES[name](splits[seed].filter(F.col("part") == "fit"))
        return cut_lineage(model.transform(splits[seed].filter(F.col("part") == "test")).select(
            F.lit(name).alias("model_name"), F.lit(seed).alias("seed"), "score", F.col(LABEL).alias("label")))
    preds = functools.reduce(DataFrame.unionByName, side_by_side(spark, refit, [(s, n) for s in seeds for n in top]))
    m = evl.ranking_metrics(preds, ["model_name", "seed"])
    return m.groupBy("model_name").agg(
        F.avg("average_precision").alias("mean_ap"), F.stddev_samp("average_precision").alias("std_ap"),
        (F.max("average_precision") - F.min("average_precision")).alias("range_ap"),
        safe_div(F.stddev_samp("average_precision"), F.avg("average_precision"), None).alias("cv_ap"),
        F.avg("roc_auc").alias("mean_roc_auc"), F.stddev_samp("roc_auc").alias("std_roc_auc"),
        F.count(F.lit(1)).alias("seeds"))


def ensemble_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean member probability per validation row; margin-only members are min-max scaled first."""
    snaps = snapshots_of(spark, base_dir)
    train, rows = train_of(snaps), snaps.filter(F.col("data_split") == "validation")
    members = {"logistic_regression": ml.fit_logistic, "gaussian_nb": ml.fit_gaussian_nb,
               "adaboost": ml.fit_adaboost}
    out = None
    for name, factory in members.items():
        p = factory(train).transform(rows).select("visitorid", "snapshot_time", F.lit(name).alias("member"),
                                                  "score", "margin")
        out = p if out is None else out.unionByName(p)
    out = cut_lineage(out)
    rng = out.groupBy("member").agg(F.min("margin").alias("lo"), F.max("margin").alias("hi"))
    scaled = out.join(F.broadcast(rng), "member").withColumn(  # one row per member
        "prob", F.when(F.col("member") == "adaboost",
                       F.when(F.col("hi") > F.col("lo"), (F.col("margin") - F.col("lo")) / (F.col("hi") - F.col("lo")))
                       .otherwise(F.lit(0.0))).otherwise(F.col("score")))
    return scaled.groupBy("visitorid", "snapshot_time").agg(F.avg("prob").alias("ensemble_score"),
                                                            F.count(F.lit(1)).alias("members"))


def tune_model(spark: SparkSession, base_dir: str, draws: int = 10, folds: int = 3, seed: int = 42) -> DataFrame:
    """Random search of random-forest settings by cross-validated AP, folds assigned by visitor hash.

    The best setting is fitted again on all training rows and saved, with the threshold of the best F1 among its
    cross-validated scores.
    """
    rnd = random.Random(seed)
    grid = [{"trees": rnd.choice([60, 120, 200]), "depth": rnd.choice([6, 8, 12, 16]),
             "leaf": rnd.choice([10, 20, 25, 40])} for _ in range(draws)]
    table, tuned, threshold = search_settings(train_of(snapshots_of(spark, base_dir)), grid, folds, seed)
    bundles.save_bundle(spark, f"{model_store(spark)}/tuned", tuned, threshold, bundles.INITIAL,
                        fingerprint(train_of(snapshots_of(spark, base_dir)), TRAINING_COLUMNS))
    return table


def search_settings(train: DataFrame, grid: list[dict], folds: int = 3, seed: int = 42, at_once: int = FITS_AT_ONCE):
    """Cross-validate forests with each setting of ``grid``: their table, the best one refitted, and its threshold.

    Several settings are fitted at a time, each from a thread of its own, so that the small last tasks of one fit do not
    leave a cluster idle. The result does not depend on how many.
    """
    train = cut_lineage(train.withColumn("_fold", F.pmod(F.xxhash64("visitorid", F.lit(seed)), F.lit(folds)).cast("int")))

    def measure(setting: dict) -> tuple[float | None, float | None]:
        parts = []
        for fold in range(folds):
            model = ml.fit_random_forest(train.filter(F.col("_fold") != fold), seed=seed, **setting)
            parts.append(model.transform(train.filter(F.col("_fold") == fold)).select(
                F.lit(fold).alias("fold"), "score", F.col(LABEL).alias("label")))
        scores = cut_lineage(functools.reduce(DataFrame.unionByName, parts))
        ap = evl.ranking_metrics(scores, ["fold"]).agg(F.avg("average_precision")).first()[0]
        chosen = evl.best_threshold(evl.threshold_sweep(scores.withColumn("all", F.lit(1)), ["all"]), ["all"]).first()
        return ap, chosen and chosen["threshold"]
    measured = side_by_side(train.sparkSession, measure, grid, at_once)
    best = max(range(len(grid)), key=lambda i: (-1.0 if measured[i][0] is None else measured[i][0], -i))
    tuned = ml.fit_random_forest(train, seed=seed, **grid[best])
    rows = [(i + 1, s["trees"], s["depth"], s["leaf"], measured[i][0], i == best) for i, s in enumerate(grid)]
    table = train.sparkSession.createDataFrame(
        rows, "draw INT, trees INT, depth INT, leaf INT, cv_average_precision DOUBLE, chosen BOOLEAN")
    return table, tuned, 0.5 if measured[best][1] is None else float(measured[best][1])


# ---------------------------------------------------------------- explanations

def contributions_of(spark, base_dir) -> DataFrame:
    final = champion_of(spark, base_dir).model
    feats = cut_lineage(scoring_of(spark, base_dir))
    r = feats.agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()[0]
    reference = {c: float(r[c] or 0.0) for c in FEATURES}
    return cut_lineage(xp.contributions(feats, "visitorid", final, reference))


def feature_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return contributions_of(spark, base_dir)


def feature_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    final = champion_of(spark, base_dir).model
    feats = cut_lineage(scoring_of(spark, base_dir))
    r = feats.agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()[0]
    return xp.interactions(feats, "visitorid", final, {c: float(r[c] or 0.0) for c in FEATURES})


def global_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return xp.global_impact(contributions_of(spark, base_dir))


def contribution_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return xp.contribution_waterfall(contributions_of(spark, base_dir))


def dependence_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return xp.dependence_profile(contributions_of(spark, base_dir))


def representative_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = cut_lineage(score_visitors(spark, base_dir).select("visitorid",
                                                                F.col("purchase_intent_score").alias("score")))
    return xp.representative_visitors(scores, contributions_of(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORE_AUDIT_SQL = f"""
WITH generations AS (
  SELECT model_generation, arg_max(production_threshold, scored_at) AS known_threshold, max(scored_at) AS last
  FROM intent_scores GROUP BY ALL),
hashes AS (SELECT model_generation, min(model_hash) AS h, min(metadata_hash) AS m FROM prediction_ledger GROUP BY ALL),
files AS (
  SELECT export_id, count(*) AS n, max(row_number) AS last_row,
         min(purchase_intent_score) AS lo, max(purchase_intent_score) AS hi, avg(purchase_intent_score) AS mean,
         bool_and(coalesce(purchase_intent_score BETWEEN 0 AND 1, false)) AS valid,
         bool_and(coalesce(predicted_conversion = CAST(purchase_intent_score >= production_threshold AS INT),
                           predicted_conversion IS NULL AND purchase_intent_score >= production_threshold IS NULL)) AS decided,
         min(coalesce(production_threshold, '-inf')) AS t_lo, max(coalesce(production_threshold, 'inf')) AS t_hi,
         sha256(string_agg(visitorid, chr(10) ORDER BY row_number)) AS ids
  FROM score_exports GROUP BY ALL),
checked AS (
  SELECT coalesce(f.export_id, s.export_id) AS export_id, s.model_generation, coalesce(n, 0) AS rows,
    CASE WHEN s.export_id IS NULL THEN ['no_manifest'] WHEN n IS NULL THEN ['no_rows'] ELSE list_filter([
      CASE WHEN s.model_generation IS DISTINCT FROM (SELECT arg_max(model_generation, last) FROM generations)
           THEN 'outdated_model' END,
      CASE WHEN NOT coalesce(s.model_hash = h AND s.metadata_hash = m, false) THEN 'other_model' END,
      CASE WHEN NOT coalesce(feature_columns = {list(FEATURES)}, false) THEN 'other_features' END,
      CASE WHEN NOT coalesce(abs(threshold - known_threshold) <= 1e-9 AND abs(threshold - t_lo) <= 1e-9
                             AND abs(threshold - t_hi) <= 1e-9, false) THEN 'other_threshold' END,
      CASE WHEN NOT coalesce(row_count = n AND last_row = n, false) THEN 'rows_missing' END,
      CASE WHEN NOT coalesce(visitor_id_sha256 = ids, false) THEN 'other_visitors' END,
      CASE WHEN NOT valid THEN 'invalid_scores' END,
      CASE WHEN NOT coalesce(abs(score_min - lo) <= 1e-9 AND abs(score_max - hi) <= 1e-9
                             AND abs(score_mean - mean) <= 1e-9, false) THEN 'other_scores' END,
      CASE WHEN NOT decided THEN 'wrong_decisions' END], lambda x: x IS NOT NULL) END AS reasons
  FROM files f FULL JOIN score_manifests s ON f.export_id = s.export_id
  LEFT JOIN generations g ON s.model_generation = g.model_generation
  LEFT JOIN hashes l ON s.model_generation = l.model_generation)
SELECT export_id, model_generation, rows, len(reasons) = 0 AS reusable, reasons FROM checked
"""
