"""Purchase-intent learners, class balancing, sampling and model selection.

Every learner takes a training DataFrame with the seven features and a 0/1
label and returns a fitted model whose ``transform`` adds ``score`` (the
purchase probability) and ``margin`` (its log-odds). MLlib estimators are
used for regression, single and boosted trees; discriminant analysis, naive
Bayes and AdaBoost stumps are fitted from distributed moment and histogram
aggregates and applied as column expressions, and forests are grown from
histograms of merged rows.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentlake.config import FEATURES
from intentlake.functions.ordered import running_totals
from intentlake.operators import forests
from intentlake.operators.tree_paths import Trees
from intentlake.session import cut_lineage


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.least(F.greatest(F.log(q / (1 - q)), F.lit(-40.0)), F.lit(40.0))


def class_weights(train: DataFrame, label: str = "converted") -> DataFrame:
    """Balanced weights n / (2 n_class) and the boosting weight negatives / positives."""
    c = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 0).alias("n0"),
                  F.count_if(F.col(label) == 1).alias("n1"))
    spw = F.when(F.col("n1") > 0, F.col("n0") / F.col("n1")).otherwise(F.lit(1.0))
    return c.select(F.inline(F.array(
        F.struct(F.lit(0).alias(label), F.col("n0").alias("rows")),
        F.struct(F.lit(1).alias(label), F.col("n1").alias("rows")))), "n", spw.alias("scale_pos_weight")).select(
        label, "rows", F.when(F.col("rows") > 0, F.col("n") / (2.0 * F.col("rows"))).alias("balanced_weight"),
        "scale_pos_weight")


def with_balanced_weight(train: DataFrame, label: str = "converted", out: str = "weight") -> DataFrame:
    w = class_weights(train, label).select(label, "balanced_weight")
    return train.join(F.broadcast(w), label).withColumn(out, F.coalesce("balanced_weight", F.lit(1.0))) \
        .drop("balanced_weight")  # the weight table has two rows


def stratified_split(train: DataFrame, key: str = "visitorid", label: str = "converted", test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Seeded split by visitor that keeps each class's test share near ``test_share``.

    Visitors are grouped by whether they have any positive row, ordered by a
    hash of (visitor, seed), and taken into the test part until the running
    count of the stratum's target rows reaches the share. The running count
    is a distributed running total, so the result does not depend on row
    order or partitioning.
    """
    per = train.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                 F.count_if(F.col(label) == 1).alias("_pos"))
    per = per.withColumn("_stratum", (F.col("_pos") > 0).cast("int")).withColumn(
        "_target", F.when(F.col("_stratum") == 1, F.col("_pos")).otherwise(F.col("_rows"))).withColumn(
        "_h", (F.xxhash64(F.col(key), F.lit(seed)) / 2.0 ** 64 + 0.5))
    ran = running_totals(per, ["_stratum"], [("_h", False), (key, False)], ["_target"])
    test = (ran["_target_cum"] - ran["_target"]) < test_share * ran["_group_total__target"]
    parts = ran.select(key, F.when(test, "test").otherwise("fit").alias("part"))
    return train.join(parts, key).select(key, "snapshot_time", label, "part")


def sample_rows(df: DataFrame, key: str, n: int, keep=(), seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct keys: the kept ones plus the lowest seeded hashes."""
    kept = df.filter(F.col(key).isin(*keep)) if keep else df.limit(0)
    rest = df.filter(~F.col(key).isin(*keep)) if keep else df
    m = kept.agg(F.count(F.lit(1)).alias("m")).collect()[0]["m"]
    top = rest.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(max(n - m, 0))
    return kept.select(key).unionByName(top.select(key))


# ---------------------------------------------------------------- fitted models

@dataclass
class FittedModel:
    """A fitted learner: ``transform`` adds ``score`` and ``margin`` columns.

    ``form`` names the function of ``FORMS`` that builds the same model again from its name, features, plain
    ``params`` and, where the learner has one, its MLlib pipeline or its table (``vectors``) of training vectors or tree nodes.
    """

    name: str
    features: tuple
    apply: object
    form: str
    params: dict = field(default_factory=dict)
    spark_model: PipelineModel | None = None
    vectors: DataFrame | None = None
    deployable: bool = True
    trees: Trees | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        return self.apply(df)


def _vector(features, scaled: bool):
    stages = [VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")]
    if scaled:
        stages.append(StandardScaler(inputCol="_raw", outputCol="_vec", withMean=True, withStd=True))
    return stages, ("_vec" if scaled else "_raw")


def spread_evenly(train: DataFrame) -> DataFrame:
    """The same rows in a whole number of partitions per core.

    Iterative learners run hundreds of short jobs over the same partitions. A few more partitions than cores would make
    every one of these jobs take twice as long.
    """
    cores, parts = train.sparkSession.sparkContext.defaultParallelism, train.rdd.getNumPartitions()
    return train if parts <= cores or parts % cores == 0 else train.repartition(parts // cores * cores)


def _mllib(name: str, estimator_factory, train: DataFrame, features, label: str, scaled: bool,
           weighted: bool, margin_from_raw: float | None = None) -> FittedModel:
    stages, vec = _vector(features, scaled)
    train = spread_evenly(train)
    data = with_balanced_weight(train, label) if weighted else train
    est = estimator_factory(vec)
    model = Pipeline(stages=stages + [est]).fit(data.withColumn(label, F.col(label).cast("double")))
    return pipeline_model(name, features, {"margin_from_raw": margin_from_raw}, model)


def pipeline_model(name: str, features, params: dict, model: PipelineModel, vectors=None) -> FittedModel:
    """``margin_from_raw`` times the raw prediction is the exact margin, for learners whose raw prediction is one."""
    margin_from_raw = params["margin_from_raw"]

    def apply(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        p = vector_to_array("probability")[1]
        cols = [c for c in df.columns]
        margin = _logit(p) if margin_from_raw is None else margin_from_raw * vector_to_array("rawPrediction")[1]
        return out.select(*cols, p.alias("score"), margin.alias("margin"))
    return FittedModel(name, tuple(features), apply, "pipeline", params, spark_model=model)


def fit_logistic(train, features=FEATURES, label="converted", max_iter=1000, reg=0.0, weighted=True,
                 scaled=True) -> FittedModel:
    """Logistic regression with balanced class weights unless ``weighted`` is off.

    Features are scaled by the figures of ``train``; turn ``scaled`` off for features that are scaled already.
    """
    weight = {"weightCol": "weight"} if weighted else {}
    return _mllib("logistic_regression", lambda v: LogisticRegression(
        featuresCol=v, labelCol=label, maxIter=max_iter, regParam=reg, standardization=False, **weight),
        train, features, label, scaled=scaled, weighted=weighted, margin_from_raw=1.0)


def fit_decision_tree(train, features=FEATURES, label="converted", depth=10, leaf=30, seed=42) -> FittedModel:
    return _mllib("decision_tree", lambda v: DecisionTreeClassifier(
        featuresCol=v, labelCol=label, weightCol="weight", maxDepth=depth, minInstancesPerNode=leaf, seed=seed),
        train, features, label, scaled=False, weighted=True)


def fit_random_forest(train, features=FEATURES, label="converted", trees=120, depth=12, leaf=25, bootstrap=True,
                      seed=42, name="random_forest") -> FittedModel:
    grown = forests.grow_forest(train, features, label, trees, depth, leaf, bootstrap, seed)
    return forest_model(name, features, {}, vectors=forests.node_table(grown, train.sparkSession))


def forest_model(name: str, features, params: dict, pipeline=None, vectors: DataFrame | None = None) -> FittedModel:
    trees = forests.trees_from(vectors)
    score = forests.forest_score(trees, features, vectors.sparkSession)

    def apply(df: DataFrame) -> DataFrame:
        return df.select(*df.columns, score.alias("score")).withColumn("margin", _logit(F.col("score")))
    return FittedModel(name, tuple(features), apply, "forest", params, vectors=vectors, trees=trees)


# Boosted-tree presets: rounds, learning rate, depth, share of rows for each tree, share of features for each split.
BOOSTED_PRESETS = {"classic": (80, 0.06, 3, 0.75, 1.0), "histogram": (150, 0.08, 5, 1.0, 1.0),
                   "tuned": (350, 0.05, 5, 0.85, 0.85)}


def fit_boosted_trees(train, features=FEATURES, label="converted", preset="classic", seed=42) -> FittedModel:
    rounds, rate, depth, sub, columns = BOOSTED_PRESETS[preset]
    return _mllib(f"boosted_trees_{preset}", lambda v: GBTClassifier(
        featuresCol=v, labelCol=label, weightCol="weight", maxIter=rounds, stepSize=rate, maxDepth=depth,
        subsamplingRate=sub, featureSubsetStrategy=str(columns), seed=seed), train, features, label, scaled=False, weighted=True, margin_from_raw=2.0)


def _class_moments(train: DataFrame, features, label: str):
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)]
    aggs += [F.avg(F.col(a) * F.col(b)).alias(f"p_{i}_{j}") for i, a in enumerate(features)
             for j, b in enumerate(features) if j >= i]
    rows = {int(r[label]): r for r in train.groupBy(label).agg(*aggs).collect()}  # two rows: one per class
    d = len(features)
    out = {}
    for cls, r in rows.items():
        mean = np.array([r[f"m_{i}"] for i in range(d)], dtype=float)
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = r[f"p_{i}_{j}"] - mean[i] * mean[j]
        n = r["n"]
        out[cls] = (n, mean, cov * n / max(n - 1, 1))
    return out


def scaling_figures(train: DataFrame, features):
    """Mean and population deviation of each feature; a constant one has deviation 1."""
    r = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).collect()[0]
    mean = np.array([r[f"m{i}"] or 0.0 for i in range(len(features))])
    std = np.array([r[f"s{i}"] or 0.0 for i in range(len(features))])
    std[std == 0] = 1.0
    return mean, std


def _scaled(df: DataFrame, features, mean, std, prefix="_s"):
    return df.withColumns({f"{prefix}{i}": (F.col(c) - float(mean[i])) / float(std[i])
                           for i, c in enumerate(features)})


def _quadratic_score(x_cols, means, precisions, logdets, priors) -> Column:
    """Posterior of class 1 from Gaussian class densities written as expressions."""
    def loglik(cls):
        mu, prec = means[cls], precisions[cls]
        quad = None
        for i in range(len(x_cols)):
            for j in range(len(x_cols)):
                if prec[i, j] == 0:
                    continue
                t = (F.col(x_cols[i]) - float(mu[i])) * (F.col(x_cols[j]) - float(mu[j])) * float(prec[i, j])
                quad = t if quad is None else quad + t
        quad = quad if quad is not None else F.lit(0.0)
        return F.lit(math.log(priors[cls]) - 0.5 * logdets[cls]) - 0.5 * quad
    margin = loglik(1) - loglik(0)
    return margin


def fit_discriminant(train, features=FEATURES, label="converted", kind="lda", reg=0.05) -> FittedModel:
    """Linear (pooled covariance) or quadratic (per-class, regularised) discriminant analysis."""
    mean, std = scaling_figures(train, features)
    cols = [f"_s{i}" for i in range(len(features))]
    st = _scaled(train, features, mean, std)
    mom = _class_moments(st, cols, label)
    if set(mom) != {0, 1}:
        raise ValueError("discriminant analysis needs both classes")
    n = mom[0][0] + mom[1][0]
    priors = {c: mom[c][0] / n for c in (0, 1)}
    d = len(cols)
    if kind == "lda":
        pooled = ((mom[0][0] - 1) * mom[0][2] + (mom[1][0] - 1) * mom[1][2]) / max(n - 2, 1)
        covs = {0: pooled, 1: pooled}
    else:
        covs = {c: (1 - reg) * mom[c][2] + reg * np.eye(d) for c in (0, 1)}
    covs = {c: v + 1e-9 * np.eye(d) for c, v in covs.items()}
    prec = {c: np.linalg.inv(covs[c]) for c in (0, 1)}
    logdet = {c: float(np.linalg.slogdet(covs[c])[1]) for c in (0, 1)}
    return discriminant_model(kind, features, {
        "mean": mean.tolist(), "std": std.tolist(), "class_means": [mom[c][1].tolist() for c in (0, 1)],
        "precisions": [prec[c].tolist() for c in (0, 1)], "logdets": [logdet[c] for c in (0, 1)],
        "priors": [priors[c] for c in (0, 1)]})


def discriminant_model(name: str, features, params: dict, pipeline=None, vectors=None) -> FittedModel:
    cols = [f"_s{i}" for i in range(len(features))]
    margin = _quadratic_score(cols, params["class_means"], [np.array(p) for p in params["precisions"]],
                              params["logdets"], params["priors"])

    def apply(df):
        s = _scaled(df, features, params["mean"], params["std"])
        return s.select(*df.columns, (1 / (1 + F.exp(-margin))).alias("score"), margin.alias("margin"))
    return FittedModel(name, tuple(features), apply, "discriminant", params)


def fit_gaussian_nb(train, features=FEATURES, label="converted", var_smoothing=1e-9) -> FittedModel:
    """Class priors with independent Gaussian likelihoods per feature."""
    stats = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in
                                                                     enumerate(features)],
                                     *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(features)]).collect()
    by = {int(r[label]): r for r in stats}
    if set(by) != {0, 1}:
        raise ValueError("naive Bayes needs both classes")
    total_var = train.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(features)]).collect()[0]
    eps = var_smoothing * max(float(total_var[f"v{i}"] or 0.0) for i in range(len(features)))
    indexes = range(len(features))
    return naive_bayes_model("gaussian_nb", features, {
        "prior_margin": math.log(by[1]["n"] / by[0]["n"]),
        "means": [[float(by[cls][f"m{i}"]) for i in indexes] for cls in (0, 1)],
        "variances": [[float(by[cls][f"v{i}"] or 0.0) + eps or 1e-12 for i in indexes] for cls in (0, 1)]})


def naive_bayes_model(name: str, features, params: dict, pipeline=None, vectors=None) -> FittedModel:
    terms = F.lit(params["prior_margin"])
    for i, c in enumerate(features):
        for cls, sign in ((1, 1.0), (0, -1.0)):
            mu, v = params["means"][cls][i], params["variances"][cls][i]
            terms = terms + sign * (F.lit(-0.5 * math.log(2 * math.pi * v)) - (F.col(c) - mu) ** 2 / (2 * v))

    def apply(df):
        return df.select(*df.columns, (1 / (1 + F.exp(-terms))).alias("score"), terms.alias("margin"))
    return FittedModel(name, tuple(features), apply, "naive_bayes", params)


def fit_adaboost(train, features=FEATURES, label="converted", rounds=80, rate=0.08, bins=32) -> FittedModel:
    """AdaBoost of decision stumps from balanced starting weights.

    Stumps split at approximate quantile edges, so a row only matters through
    its vector of bin indices. Training rows are first collapsed into cells
    (bin vector, label) carrying their summed starting weight; each round is
    then one small aggregate over the cells: weighted class totals per
    (feature, bin), from which the best stump follows by prefix sums.
    """
    probs = [i / bins for i in range(1, bins)]
    q = train.agg(*[F.percentile_approx(c, probs, 1000).alias(f"q{i}") for i, c in enumerate(features)]).collect()[0]
    edges = {c: sorted({float(v) for v in (q[f"q{i}"] or [])}) for i, c in enumerate(features)}

    def bin_of(c):
        arr = F.array(*[F.lit(t) for t in edges[c]]) if edges[c] else F.array().cast("array<double>")
        return F.size(F.filter(arr, lambda t: t < F.col(c)))
    weighted = with_balanced_weight(train, label, "_w0")
    cells = cut_lineage(weighted.groupBy(*[bin_of(c).alias(f"b{i}") for i, c in enumerate(features)],
                                         (F.col(label) == 1).cast("double").alias("_pos"))
                        .agg(F.sum("_w0").alias("_w0")))
    y = F.when(F.col("_pos") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    stumps = []
    score_expr = F.lit(0.0)
    for _ in range(rounds):
        w = F.col("_w0") * F.exp(-y * score_expr)
        long = cells.select(F.inline(F.array(*[F.struct(F.lit(i).alias("f"), F.col(f"b{i}").alias("b"))
                                              for i in range(len(features))])), (w * y).alias("wy"), w.alias("w"))
        table = long.groupBy("f", "b").agg(F.sum("wy").alias("wy"), F.sum("w").alias("w")).collect()
        per = {}
        for r in table:
            per.setdefault(r["f"], {})[r["b"]] = (r["wy"], r["w"])
        tot_y = sum(v[0] for v in per.get(0, {}).values())
        tot_w = sum(v[1] for v in per.get(0, {}).values()) or 1.0
        best = None
        for i, c in enumerate(features):
            left = 0.0
            for j, t in enumerate(edges[c]):
                left += per.get(i, {}).get(j, (0.0, 0.0))[0]
                right = tot_y - left
                gain = abs(left) + abs(right)
                if best is None or gain > best[0] + 1e-15:
                    best = (gain, i, j, 1.0 if left >= 0 else -1.0, 1.0 if right >= 0 else -1.0)
        if best is None:
            break
        gain, i, j, lsign, rsign = best
        err = min(max((tot_w - gain) / (2 * tot_w), 1e-10), 1 - 1e-10)
        alpha = rate * 0.5 * math.log((1 - err) / err)
        c, t = features[i], edges[features[i]][j]
        stumps.append((c, t, lsign * alpha, rsign * alpha))
        score_expr = score_expr + F.when(F.col(f"b{i}") <= j, F.lit(lsign * alpha)).otherwise(F.lit(rsign * alpha))
    return stump_model("adaboost", features, {"stumps": stumps})


def stump_model(name: str, features, params: dict, pipeline=None, vectors=None) -> FittedModel:
    """The summed votes of stumps (feature, threshold, vote at or below it, vote above it)."""
    final = None
    for c, t, lv, rv in params["stumps"]:
        term = F.when(F.col(c) <= t, F.lit(lv)).otherwise(F.lit(rv))
        final = term if final is None else final + term
    final = final if final is not None else F.lit(0.0)

    def apply(df):
        m = F.least(F.greatest(2 * final, F.lit(-40.0)), F.lit(40.0))
        return df.select(*df.columns, (1 / (1 + F.exp(-m))).alias("score"), m.alias("margin"))
    return FittedModel(name, tuple(features), apply, "stumps", params)


def fit_knn(train, features=FEATURES, label="converted", k=25) -> FittedModel:
    """Inverse-distance vote of the k nearest standardised training rows.

    Training rows are merged per distinct scaled vector (rows, positives),
    and scored rows per distinct vector too, so a vector repeated by many
    rows is searched once. Nearest vectors are taken in (distance, id) order
    until k rows are covered; a vector that straddles the k-th row
    contributes only the rows still needed, at its positive share.
    """
    mean, std = scaling_figures(train, features)
    cols = [f"_s{i}" for i in range(len(features))]
    members = cut_lineage(_scaled(train, features, mean, std).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_w"), F.sum(F.col(label).cast("double")).alias("_wy"))
        .withColumn("_mid", F.monotonically_increasing_id()))
    return neighbor_model("knn", features, {"mean": mean.tolist(), "std": std.tolist(), "k": k}, vectors=members)


def neighbor_model(name: str, features, params: dict, pipeline=None, vectors: DataFrame | None = None) -> FittedModel:
    from intentlake.operators.neighbors import knn_join
    cols, members, k = [f"_s{i}" for i in range(len(features))], vectors, params["k"]

    def apply(df):
        q = _scaled(df, features, params["mean"], params["std"])
        qv = cut_lineage(q.select(*cols).distinct().withColumn("_qid", F.monotonically_increasing_id()))
        edges = knn_join(qv, "_qid", members, "_mid", cols, k)
        ys = edges.join(members.select(F.col("_mid").alias("dst"), "_w", "_wy"), "dst")
        before = F.coalesce(F.sum("_w").over(Window.partitionBy("src").orderBy("rank").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        ys = ys.withColumn("_take", F.greatest(F.least(F.col("_w"), F.lit(k) - before), F.lit(0)))
        wt = F.col("_take") / F.greatest(F.col("distance"), F.lit(1e-12))
        votes = ys.groupBy("src").agg((F.sum(wt * F.col("_wy") / F.col("_w")) / F.sum(wt)).alias("score"))
        scored = qv.join(votes.withColumnRenamed("src", "_qid"), "_qid", "left").drop("_qid")
        out = q.join(scored, cols, "left")
        p = F.coalesce("score", F.lit(0.0))
        return out.select(*df.columns, p.alias("score"), _logit(p).alias("margin"))
    return FittedModel(name, tuple(features), apply, "neighbors", params, vectors=vectors)


# How to build a fitted model again from what a bundle stores of it.
FORMS = {
    "pipeline": pipeline_model,
    "discriminant": discriminant_model,
    "naive_bayes": naive_bayes_model,
    "stumps": stump_model,
    "neighbors": neighbor_model,
    "forest": forest_model,
}

# Candidate learners of the benchmark, in report order.
CANDIDATES = {
    "logistic_regression": lambda tr: fit_logistic(tr),
    "lda": lambda tr: fit_discriminant(tr, kind="lda"),
    "qda": lambda tr: fit_discriminant(tr, kind="qda"),
    "gaussian_nb": lambda tr: fit_gaussian_nb(tr),
    "knn": lambda tr: fit_knn(tr),
    "decision_tree": lambda tr: fit_decision_tree(tr),
    "random_forest": lambda tr: fit_random_forest(tr),
    "boosted_trees_classic": lambda tr: fit_boosted_trees(tr, preset="classic"),
    "adaboost": lambda tr: fit_adaboost(tr),
}


def timed_fit(name, factory, train):
    start = time.time()
    model = factory(train)
    return model, time.time() - start
