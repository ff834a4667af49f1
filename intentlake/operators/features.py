"""Point-in-time visitor features, labels and snapshot schedules.

Features for a cut-off only see view and add-to-cart events inside the
observation window (cut-off minus observe days, cut-off]; the label looks at
transactions in (cut-off, cut-off plus target days]. Events are paired with
their cut-offs arithmetically (an event belongs to at most
ceil(observe / step) cut-offs), so the whole snapshot table is one grouped
aggregate instead of a loop over cut-offs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentlake.config import CART, DEFAULT_WINDOWS, FEATURES, TRANSACTION, VIEW, Windows
from intentlake.functions.columns import ceil_day, first_match, ieee_div, safe_div
from intentlake.functions.scalars import scalar_struct

DAY_US = 86_400_000_000
#: Pairs of an event and a cut-off that one task groups, about.
TASK_PAIRS = 1_000_000
SNAPSHOT_COLUMNS = (
    "visitorid", "snapshot_time", "data_split", *FEATURES, "first_event_time", "last_event_time",
    "observation_start", "target_end", "converted")
SCORING_COLUMNS = ("visitorid", *FEATURES, "first_event_time", "last_event_time", "scoring_time")


def _days(n) -> F.Column:
    return F.make_dt_interval(days=F.lit(int(n)) if isinstance(n, int) else n)


def snapshot_schedule(clean: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Cut-offs every ``step`` days with chronological splits and purge gaps.

    The first cut-off is the earliest event plus the observation window,
    rounded up to midnight; the last allowed is the latest event minus the
    target window, rounded down. Validation and holdout each take
    max(3, round-half-even(0.2 n)) cut-offs, separated from their neighbours by
    purge cut-offs that produce no rows. Fails when the span is too short.
    """
    purge = max(1, -(-windows.target_days // windows.step_days) - 1)
    bounds = clean.agg(F.min("event_time").alias("mn"), F.max("event_time").alias("mx"))
    first = ceil_day(F.col("mn") + _days(windows.observe_days))
    last = F.date_trunc("day", F.col("mx") - _days(windows.target_days))
    cuts = (bounds
            .select(F.when(first <= last, F.sequence(first, last, _days(windows.step_days)))
                    .otherwise(F.array().cast("array<timestamp>")).alias("cuts"))
            .withColumn("n", F.size("cuts"))
            .withColumn("n_eval", F.greatest(F.lit(3), F.bround(F.col("n") * 0.2, 0).cast("int")))
            .withColumn("n_train", F.col("n") - 2 * F.col("n_eval") - 2 * purge))
    checked = cuts.withColumn("ok", F.when(
        (F.col("n") < windows.min_cutoffs) | (F.col("n_train") < windows.min_train),
        F.raise_error(F.concat(F.lit("snapshot schedule needs at least "), F.lit(str(windows.min_cutoffs)),
                               F.lit(" cut-offs and "), F.lit(str(windows.min_train)),
                               F.lit(" training cut-offs; got "), F.col("n").cast("string"))))
        .otherwise(F.lit(True))).filter("ok")
    rows = checked.select("n_eval", "n_train", F.posexplode("cuts").alias("pos", "snapshot_time"))
    position = F.col("pos") + 1
    t, v = F.col("n_train"), F.col("n_eval")
    split = first_match([
        (position <= t, "train"),
        (position <= t + purge, "purge"),
        (position <= t + purge + v, "validation"),
        (position <= t + 2 * purge + v, "purge"),
    ], "final_holdout")
    return rows.select(
        "snapshot_time",
        (F.col("snapshot_time") - _days(windows.observe_days)).alias("observation_start"),
        (F.col("snapshot_time") + _days(windows.target_days)).alias("target_end"),
        split.alias("data_split"),
        position.cast("int").alias("position"))


def pair_with_cutoffs(events: DataFrame, schedule: DataFrame, before_days: int, after_days: int,
                      step_days: int) -> DataFrame:
    """Pair each event with every cut-off c where c - before < t <= c + after... expressed as
    c in [t - after, t + before).

    Cut-off k sits at first + k * step, so the admissible k form one integer
    range per event; it is exploded and joined to the (small, bounded by
    span / step) schedule, which is broadcast.
    """
    first_us = scalar_struct(schedule.agg(F.unix_micros(F.min("snapshot_time")).alias("first_us")))["first_us"]
    step_us = step_days * DAY_US
    t_us = F.unix_micros(F.col("event_time"))
    lo = t_us - after_days * DAY_US - first_us
    hi = t_us + before_days * DAY_US - first_us
    k_lo = F.greatest(F.lit(0), F.ceil(lo / F.lit(step_us)).cast("bigint"))
    k_hi = F.ceil(hi / F.lit(step_us)).cast("bigint") - 1
    exploded = (events
                .withColumn("k", F.explode(F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))
                                           .otherwise(F.array().cast("array<bigint>"))))
                .withColumn("position", (F.col("k") + 1).cast("int")).drop("k"))
    return exploded.join(F.broadcast(schedule), "position")


def behavior_features(events: DataFrame, by: list[str]) -> DataFrame:
    """Counts, distinct items and time span per group of view / add-to-cart events."""
    return events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event") == VIEW).alias("view_count"),
        F.count_if(F.col("event") == CART).alias("addtocart_count"),
        F.count_distinct("itemid").alias("unique_items"),
        F.min("timestamp").alias("first_event_time"),
        F.max("timestamp").alias("last_event_time"),
    ).withColumn("activity_span_ms", F.col("last_event_time") - F.col("first_event_time"))


def ratio_features(df: DataFrame) -> DataFrame:
    """The two derived ratios shared by training, scoring and uploads."""
    return df.withColumns({
        "cart_to_view_ratio": ieee_div("addtocart_count", F.col("view_count") + 1),
        "events_per_unique_item": ieee_div("total_events", F.col("unique_items") + 1),
    })


def training_snapshots(clean: DataFrame, schedule: DataFrame | None = None,
                       windows: Windows = DEFAULT_WINDOWS, events: int | None = None) -> DataFrame:
    """Labelled visitor snapshots for every non-purge cut-off.

    One grouped aggregate over (cut-off, visitor) builds all features; labels
    come from transactions paired with cut-offs the same way and are
    de-duplicated before a left join, so buyers without enough earlier
    activity get no row. With ``events``, about how many there are, the pairs
    of events and cut-offs are dealt out to as many tasks as they need, so that
    no task groups more of them when the log grows.
    """
    schedule = snapshot_schedule(clean, windows) if schedule is None else schedule
    kept = schedule.filter(F.col("data_split") != "purge")
    browse = clean.filter(F.col("event").isin(VIEW, CART)).select("visitorid", "event", "itemid",
                                                                   "timestamp", "event_time")
    paired = pair_with_cutoffs(browse, kept, windows.observe_days, 0, windows.step_days).filter(
        (F.col("event_time") > F.col("observation_start")) & (F.col("event_time") <= F.col("snapshot_time")))
    if events is not None:
        pairs = events * -(-windows.observe_days // windows.step_days)
        tasks = max(clean.sparkSession.sparkContext.defaultParallelism, -(-pairs // TASK_PAIRS))
        paired = paired.select("snapshot_time", "visitorid", "itemid", "event", "timestamp").repartition(
            tasks, "snapshot_time", "visitorid", "itemid")
    feats = ratio_features(
        behavior_features(paired, ["snapshot_time", "visitorid"])
        .filter(F.col("total_events") >= windows.min_events))
    buys = clean.filter(F.col("event") == TRANSACTION).select("visitorid", "event_time")
    labels = (pair_with_cutoffs(buys, kept.select("position", "snapshot_time", "target_end"), 0,
                                windows.target_days, windows.step_days)
              .filter((F.col("event_time") > F.col("snapshot_time")) & (F.col("event_time") <= F.col("target_end")))
              .select("snapshot_time", "visitorid").distinct()
              .withColumn("converted", F.lit(1)))
    snaps = (feats.join(labels, ["snapshot_time", "visitorid"], "left")
             .join(F.broadcast(kept.select("snapshot_time", "data_split", "observation_start", "target_end")),
                   "snapshot_time"))
    return snaps.withColumn("converted", F.coalesce("converted", F.lit(0)).cast("int")).select(*SNAPSHOT_COLUMNS)


def scoring_features(clean: DataFrame, as_of=None, min_events: int = 2) -> DataFrame:
    """One unlabelled feature row per visitor as of ``as_of``, a time or a column of one (default: latest event)."""
    if as_of is None:
        as_of_col = clean.agg(F.max("event_time").alias("as_of")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    browse = clean.filter(F.col("event").isin(VIEW, CART) & (F.col("event_time") <= as_of_col))
    feats = ratio_features(behavior_features(browse, ["visitorid"]).filter(F.col("total_events") >= min_events))
    return feats.withColumn("scoring_time", as_of_col).select(*SCORING_COLUMNS)


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Rows, visitors, positives and rate per (split, cut-off) and per split."""
    agg = [F.count(F.lit(1)).alias("rows"), F.count_distinct("visitorid").alias("visitors"),
           F.count_if(F.col("converted") == 1).alias("positives"),
           F.min("snapshot_time").alias("first_cutoff"), F.max("snapshot_time").alias("last_cutoff")]
    per_cut = snapshots.groupBy("data_split", "snapshot_time").agg(*agg).withColumn("level", F.lit("cutoff"))
    per_split = (snapshots.groupBy("data_split").agg(*agg).withColumn("level", F.lit("split"))
                 .withColumn("snapshot_time", F.lit(None).cast("timestamp")))
    return (per_cut.unionByName(per_split)
            .withColumn("positive_rate", safe_div("positives", "rows"))
            .select("level", "data_split", "snapshot_time", "rows", "visitors", "positives",
                    "positive_rate", "first_cutoff", "last_cutoff"))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per check of the snapshot table's split, key and label rules."""
    dup_rows = (snapshots.groupBy("visitorid", "snapshot_time").count().filter("count > 1")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("dup_rows")))
    per_split = snapshots.groupBy("data_split").agg(
        F.count_if(F.col("converted") == 0).alias("neg"), F.count_if(F.col("converted") == 1).alias("pos"))
    totals = snapshots.agg(
        F.count_if(F.col("converted").isNull() | ~F.col("converted").isin(0, 1)).alias("bad_labels"),
        F.count_if(~F.coalesce(F.col("data_split").isin("train", "validation", "final_holdout"),
                               F.lit(False))).alias("bad_split_rows"))
    splits = per_split.agg(F.array_sort(F.collect_set("data_split")).alias("splits"),
                           *[F.max(F.when(F.col("data_split") == s, (F.col("neg") > 0) & (F.col("pos") > 0)))
                             .alias(f"both_{s}") for s in ("train", "validation", "final_holdout")])
    s = scalar_struct(splits)
    t = scalar_struct(totals)
    d = scalar_struct(dup_rows)
    exact = F.array_sort(F.array(*[F.lit(x) for x in ("train", "validation", "final_holdout")]))
    splits_ok = F.coalesce(s["splits"] == exact, F.lit(False))
    checks = [
        ("splits_exact", splits_ok, t["bad_split_rows"]),
        ("unique_visitor_cutoff", d["dup_rows"] == 0, d["dup_rows"]),
        ("label_binary", t["bad_labels"] == 0, t["bad_labels"]),
    ] + [(f"both_classes_{x}", F.coalesce(s[f"both_{x}"], F.lit(False)),
          F.when(F.coalesce(s[f"both_{x}"], F.lit(False)), 0).otherwise(1))
         for x in ("train", "validation", "final_holdout")]
    spark = snapshots.sparkSession
    base = spark.range(1)
    return base.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), ok.alias("passed"), viol.cast("bigint").alias("violations"))
        for name, ok, viol in checks])))
