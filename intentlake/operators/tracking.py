"""Model experiment logs: latest metrics per run and verified runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Metrics widened into columns of the run history, in output order.
RUN_METRICS = ("val_pr_auc", "val_roc_auc", "val_f1", "val_precision", "val_recall", "fit_seconds")
# Tokens that exclude a run from the verified list (case-insensitive, anywhere in run name or tag).
DENY_TOKENS = ("smoke", "debug", "leaky")


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Per (run, key) the value at the highest step, then latest time, then largest value."""
    return metrics.groupBy("run_id", "key").agg(
        F.max(F.struct("step", "logged_at", "value")).alias("m")).select("run_id", "key", F.col("m.value").alias("value"))


def run_history(runs: DataFrame, metrics: DataFrame, params: DataFrame, keys=RUN_METRICS) -> DataFrame:
    """One row per run with its latest metric values and a map of its parameters."""
    wide = latest_metrics(metrics).filter(F.col("key").isin(*keys)).groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys])
    p = params.dropDuplicates(["run_id", "key"]).groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("params"))
    out = runs.select("run_id", "model_family", "status").join(wide, "run_id", "left").join(p, "run_id", "left")
    return out.select("run_id", "model_family", "status", *keys,
                      F.coalesce("params", F.create_map().cast("map<string,string>")).alias("params"))


def varying_keys(history: DataFrame, keys=RUN_METRICS) -> DataFrame:
    """Which metrics (>= 2 runs with values) and parameters (>= 6 runs, >= 3 values) vary across runs."""
    m = history.select(F.inline(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value"))
                                          for k in keys]))).filter(F.col("value").isNotNull())
    mv = m.groupBy("key").agg(F.count(F.lit(1)).alias("runs"), F.count_distinct("value").alias("values")) \
        .withColumn("kind", F.lit("metric")).withColumn("varies", (F.col("runs") >= 2) & (F.col("values") >= 2))
    p = history.select(F.explode("params").alias("key", "value"))
    pv = p.groupBy("key").agg(F.count(F.lit(1)).alias("runs"), F.count_distinct("value").alias("values")) \
        .withColumn("kind", F.lit("param")).withColumn("varies", (F.col("runs") >= 6) & (F.col("values") >= 3))
    return mv.unionByName(pv)


def stability_ranking(runs: DataFrame, metrics: DataFrame, params: DataFrame) -> DataFrame:
    """Per model family, the spread of PR and ROC areas over random seeds, with rank and role.

    The latest finished run of a family and seed counts; families with a single seed have no spread and are left out.
    ``performance`` is the mean in percent of the best family's, ``consistency`` places the relative spread between
    the widest (0) and the narrowest (100). The champion is the family of the latest run tagged so, the challenger
    the best other family.
    """
    areas = {"pr": "val_pr_auc", "roc": "val_roc_auc"}
    values = latest_metrics(metrics.filter(F.col("key").isin(*areas.values()))).groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(a) for a, k in areas.items()])
    seeds = params.filter(F.col("key") == "seed").select("run_id", F.col("value").alias("seed")).distinct()
    usable = runs.filter(F.col("status") == "FINISHED").join(seeds, "run_id").join(values, "run_id").filter(
        ~F.isnan("pr") & ~F.isnan("roc") & F.col("pr").isNotNull() & F.col("roc").isNotNull())
    latest = usable.groupBy("model_family", "seed").agg(F.max(F.struct("start_time", "run_id", *areas)).alias("run"))
    stats = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    families = latest.groupBy("model_family").agg(
        F.count(F.lit(1)).alias("seeds"),
        *[f(f"run.{a}").alias(f"{a}_{s}") for a in areas for s, f in stats.items()]).filter("seeds > 1").withColumns(
        {f"{a}_cv": F.when(F.col(f"{a}_mean") == 0, 0.0).otherwise(F.try_divide(f"{a}_std", f"{a}_mean")) for a in areas})
    champion = runs.filter(F.col("tag") == "champion").select(
        F.max_by("model_family", F.struct("start_time", "run_id"))).scalar()
    challenger = families.filter(~F.col("model_family").eqNullSafe(champion)).select(
        F.min_by("model_family", F.struct(-F.col("pr_mean"), -F.col("roc_mean"), "model_family"))).scalar()
    everyone = Window.partitionBy()  # one row per model family

    def scaled(a: str) -> list[Column]:
        top, cv = F.max(f"{a}_mean").over(everyone), F.col(f"{a}_cv")
        widest, narrowest = F.max(cv).over(everyone), F.min(cv).over(everyone)
        return [*[F.col(f"{a}_{s}") for s in (*stats, "cv")],
                F.when(top == 0, 0.0).otherwise(F.try_divide(100 * F.col(f"{a}_mean"), top)).alias(f"{a}_performance"),
                F.when(widest == narrowest, 100.0).otherwise(F.try_divide(100 * (widest - cv), widest - narrowest))
                .alias(f"{a}_consistency")]
    role = F.when(F.col("model_family") == champion, "champion").when(F.col("model_family") == challenger, "challenger")
    return families.select("model_family", "seeds", *scaled("pr"), *scaled("roc"),
                           F.rank().over(Window.orderBy(F.desc("pr_mean"))).alias("rank"), role.alias("role"))


def verified_runs(runs: DataFrame, tags=("champion", "challenger"), deny=DENY_TOKENS) -> DataFrame:
    """Finished champion / challenger runs without a denied token in name or tag."""
    pattern = "(?i)(" + "|".join(deny) + ")"
    denied = F.coalesce(F.col("run_name").rlike(pattern), F.lit(False)) | \
        F.coalesce(F.col("tag").rlike(pattern), F.lit(False))
    return runs.filter((F.col("status") == "FINISHED") & F.col("tag").isin(*tags) & ~denied).select(
        "run_id", "experiment_name", "model_family", "tag")
