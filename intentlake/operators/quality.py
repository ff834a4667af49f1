"""Feature health, standardisation, distributions and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentlake.config import FEATURES
from intentlake.functions.columns import correlation, finite, safe_div
from intentlake.functions.ordered import exact_quantiles, running_totals
from intentlake.functions.reshape import feature_order, melt, widen
from intentlake.functions.scalars import scalar_struct
from intentlake.operators.scores import psi_from_shares, psi_level


def column_medians(df: DataFrame, columns, only_finite: bool = True) -> dict[str, float | None]:
    """Each column's exact median (mean of the middle two for even counts).

    Computed by one distributed exact-quantile job; only the medians (one
    number per column) reach the driver, where they become literals.
    """
    long = melt(df, [], columns)
    if only_finite:
        long = long.filter(finite("value"))
    else:
        long = long.filter(F.col("value").isNotNull())
    med = exact_quantiles(long, ["feature"], "value", [0.5])
    found = {r["feature"]: r["q_0"] for r in med.collect()}
    return {c: found.get(c) for c in columns}


def _lit(v) -> F.Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def impute(df: DataFrame, columns, strategy: str = "median", medians: dict | None = None) -> DataFrame:
    """Replace null and non-finite values by the column median, or by zero."""
    if strategy == "median":
        med = column_medians(df, columns) if medians is None else medians
        fill = {c: F.when(finite(c), F.col(c).cast("double")).otherwise(_lit(med[c])) for c in columns}
    elif strategy == "zero":
        fill = {c: F.when(finite(c), F.col(c).cast("double")).otherwise(F.lit(0.0)) for c in columns}
    else:
        raise ValueError(f"unknown imputation strategy {strategy!r}")
    return df.withColumns(fill)


def standardize(df: DataFrame, columns=FEATURES, key: str = "visitorid", prefix: str = "z_") -> DataFrame:
    """Population z-scores after median imputation; a constant column becomes 0.

    Medians, means and standard deviations are bounded statistics (three
    numbers per column); they are computed by distributed aggregates and
    applied as literals, so the z-score projection stays a narrow map.
    """
    filled = impute(df, columns, "median")
    stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).collect()[0]
    zs = []
    for c in columns:
        sd, mean = stats[f"s_{c}"], stats[f"m_{c}"]
        if sd is None or sd == 0 or mean is None:
            zs.append(F.lit(0.0).alias(f"{prefix}{c}"))
        else:
            zs.append(((F.col(c) - F.lit(float(mean))) / F.lit(float(sd))).alias(f"{prefix}{c}"))
    return filled.select(key, *zs)


def log_share_features(scoring: DataFrame) -> DataFrame:
    """Log-scaled counts and view / cart shares, with values clipped below at 0."""
    c = {k: F.greatest(F.col(k).cast("double"), F.lit(0.0)) for k in FEATURES[:5]}
    events = F.greatest(c["total_events"], F.lit(1.0))
    def clip01(x):
        return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))

    return scoring.select(
        "visitorid", F.log1p(c["total_events"]).alias("log_events"), F.log1p(c["view_count"]).alias("log_views"),
        F.log1p(c["addtocart_count"]).alias("log_carts"), F.log1p(c["unique_items"]).alias("log_items"),
        F.log1p(c["activity_span_ms"] / 3_600_000.0).alias("log_span_hours"),
        clip01(c["view_count"] / events).alias("view_share"), clip01(c["addtocart_count"] / events).alias("cart_share"))


LOG_SHARE_COLUMNS = ("log_events", "log_views", "log_carts", "log_items", "log_span_hours", "view_share", "cart_share")

DIST_PROBS = (0.05, 0.25, 0.50, 0.75, 0.95, 0.99)


def feature_distribution(df: DataFrame, columns=FEATURES) -> DataFrame:
    """Per feature over finite values: moments, exact percentiles and zero rate."""
    long = melt(df, [], columns).filter(finite("value"))
    base = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_if(F.col("value") == 0).alias("_zeros"))
    q = exact_quantiles(long, ["feature"], "value", list(DIST_PROBS)).drop("n")
    out = base.join(q, "feature", "left")
    return out.select(
        "feature", "count", "mean", "std", "min", F.col("q_0").alias("p05"), F.col("q_1").alias("p25"),
        F.col("q_2").alias("median"), F.col("q_3").alias("p75"), F.col("q_4").alias("p95"),
        F.col("q_5").alias("p99"), "max", safe_div("_zeros", "count").alias("zero_rate"),
        feature_order("feature", columns).alias("_o")).orderBy("_o").drop("_o")


def average_ranks(df: DataFrame, key: str, columns, prefix: str = "r_") -> DataFrame:
    """Average rank (1-based, ties share the mean rank) of each finite column value.

    Works on value counts per (feature, value) with distributed running
    totals, then joins the per-value rank back to the long rows and widens.
    Also returns ``_n_<feature>``: the number of finite values per feature.
    """
    long = melt(df, [key], columns).filter(finite("value"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    ran = running_totals(counts, ["feature"], [("value", False)], ["_cnt"])
    per_value = ran.select("feature", "value", (F.col("_cnt_cum") - F.col("_cnt") + (F.col("_cnt") + 1) / 2.0)
                           .alias("avg_rank"), F.col("_group_total__cnt").alias("n"))
    ranked = long.join(per_value, ["feature", "value"])
    wide = ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("feature") == c, F.col("avg_rank"))).alias(f"{prefix}{c}") for c in columns],
        *[F.max(F.when(F.col("feature") == c, F.col("n"))).alias(f"_n_{c}") for c in columns])
    return wide


def percentile_ranks(df: DataFrame, key: str = "visitorid", columns=FEATURES, prefix: str = "pr_") -> DataFrame:
    """(rows below + (ties + 1) / 2) / n per feature, where n counts all rows."""
    ranks = average_ranks(df, key, columns, prefix="_r_")
    n = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return ranks.select(key, *[(F.col(f"_r_{c}") / n).alias(f"{prefix}{c}") for c in columns])


def feature_correlation(df: DataFrame, key: str = "visitorid", columns=FEATURES) -> DataFrame:
    """Spearman correlation of every feature pair from average ranks, one aggregate."""
    ranks = average_ranks(df, key, columns)
    n_rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    agg = ranks.agg(*[correlation(F.col(f"r_{a}"), F.col(f"r_{b}")).alias(f"c{i}") for i, (a, b) in enumerate(pairs)],
                    *[F.count_if(F.col(f"r_{a}").isNotNull() & F.col(f"r_{b}").isNotNull()).alias(f"n{i}")
                      for i, (a, b) in enumerate(pairs)])
    minimum = F.greatest(F.lit(5.0), n_rows * 0.01)
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.when(F.col(f"n{i}") >= minimum, F.col(f"c{i}")).alias("spearman"))
        for i, (a, b) in enumerate(pairs)])))
    w = Window.orderBy(F.abs(F.col("spearman")).desc_nulls_last(), F.col("_i"))
    return long.select("feature_a", "feature_b", "spearman",
                       ((F.row_number().over(w) == 1) & F.col("spearman").isNotNull()).alias("strongest"))


def dataset_quality(df: DataFrame, key: str = "visitorid", total: str = "total_events") -> DataFrame:
    """Rows, duplicates, missing cells and constant / empty columns of a feature table."""
    cols = df.columns
    n_cols = len(cols)
    missing = sum(F.col(c).isNull().cast("int") for c in cols)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_ids"),
        F.sum(missing).cast("bigint").alias("missing_cells"), F.sum(total).cast("bigint").alias("total_events_sum"),
        F.avg(total).alias("mean_total_events"),
        *[(F.min(c) == F.max(c)).alias(f"_same_{c}") for c in cols])
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    # Without a value there is no smallest one, and the comparison is null.
    constant = sum(F.coalesce(F.col(f"_same_{c}"), F.lit(False)).cast("int") for c in cols)
    empty = sum(F.col(f"_same_{c}").isNull().cast("int") for c in cols)
    return agg.select(
        "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("duplicate_ids"), "missing_cells",
        safe_div("missing_cells", F.col("rows") * n_cols).alias("missing_rate"), "total_events_sum",
        "mean_total_events", (F.col("rows") - distinct_rows).alias("duplicate_rows"),
        constant.cast("int").alias("constant_columns"), empty.cast("int").alias("empty_columns"))


def baseline_population(snapshots: DataFrame) -> DataFrame:
    """Each visitor's latest train or validation snapshot (never the holdout)."""
    keep = snapshots.filter(F.col("data_split").isin("train", "validation"))
    latest = keep.groupBy("visitorid").agg(
        F.max_by(F.struct("snapshot_time", *FEATURES), F.col("snapshot_time")).alias("b"))
    return latest.select("visitorid", "b.snapshot_time", *[f"b.{c}" for c in FEATURES])


def feature_drift(baseline: DataFrame, current: DataFrame, columns=FEATURES, bins: int = 10,
                  threshold: float = 0.10) -> DataFrame:
    """PSI per feature over equal-width bins of the pooled range."""
    tagged = (melt(baseline, [], columns).withColumn("_cur", F.lit(False))
              .unionByName(melt(current, [], columns).withColumn("_cur", F.lit(True)))).filter(finite("value"))
    rng = tagged.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.count_if("_cur").alias("n_a"), F.count_if(~F.col("_cur")).alias("n_e"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins).cast("int"),
                F.lit(bins - 1)))
    counts = (tagged.join(F.broadcast(rng), "feature").withColumn("bin", b)  # one row per feature
              .groupBy("feature", "bin").agg(F.count_if("_cur").alias("a"), F.count_if(~F.col("_cur")).alias("e")))
    spine = rng.select("feature", "n_a", "n_e", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1))))
        .alias("bin"))
    dense = spine.join(counts, ["feature", "bin"], "left").fillna(0, ["a", "e"])
    terms = dense.select("feature", psi_from_shares(safe_div("a", "n_a"), safe_div("e", "n_e")).alias("t"))
    psi = terms.groupBy("feature").agg(F.sum("t").alias("psi"))
    return psi.select("feature", "psi", (F.col("psi") >= threshold).alias("drifted"),
                      feature_order("feature", columns).alias("_o")).orderBy("_o").drop("_o")


def drift_status(drift: DataFrame, score_psi: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Overall drift level from feature and score drift."""
    s = score_psi.agg(F.first("psi").alias("p")).scalar()
    agg = drift.agg(F.count(F.lit(1)).alias("n"), F.count_if("drifted").alias("d"),
                    F.array_sort(F.collect_list(F.when(F.col("drifted"), F.col("feature")))).alias("names"),
                    F.max("psi").alias("max_psi"))
    level = (F.when((F.col("n") > 0) & (F.col("d") >= 0.5 * F.col("n")), "critical")
             .when((F.col("d") > 0) | F.coalesce(s >= threshold, F.lit(False)), "warning").otherwise("healthy"))
    return agg.select(level.alias("level"), F.col("d").cast("int").alias("drifted_count"),
                      F.col("names").alias("drifted_features"), F.col("max_psi").alias("max_feature_psi"),
                      s.alias("score_psi"))
