"""Daily KPI series and per-series forecasters distributed by series key.

Series are keyed by ``target_name`` (any number of keyed series works the
same way). Calendar, lag and split logic are window functions; the rolling
mean is a higher-order-function recurrence; the model-based forecasters fit
each series inside ``groupBy(key).applyInPandas`` with NumPy, so Spark spreads
series across tasks and one task only ever holds one series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentlake.config import TRANSACTION
from intentlake.functions.columns import safe_div

KPI_TARGETS = ("unique_visitors", "event_volume", "converted_visitor_count", "high_intent_visitor_count")
FORECAST_SCHEMA = T.StructType([
    T.StructField("target_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("model_name", T.StringType()), T.StructField("actual_value", T.DoubleType()),
    T.StructField("predicted_value", T.DoubleType()), T.StructField("data_split", T.StringType()),
    T.StructField("status", T.StringType()),
])


def daily_kpis(clean_events: DataFrame, current: DataFrame) -> DataFrame:
    """Per UTC day: visitors, events, buyers and high-intent visitors over a zero-filled calendar.

    Events collapse to (day, visitor) first, so a visitor with millions of
    rows adds one row per day to the later join and aggregate.
    """
    per_visit = clean_events.groupBy(F.to_date("event_time").alias("date"), "visitorid").agg(
        F.count(F.lit(1)).alias("events"), F.max((F.col("event") == TRANSACTION).cast("int")).alias("bought"))
    decided = current.select("visitorid", "decision")
    joined = per_visit.join(decided, "visitorid", "left")
    daily = joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("unique_visitors"), F.sum("events").alias("event_volume"),
        F.count_if(F.col("bought") == 1).alias("converted_visitor_count"),
        F.count_if(F.col("decision") == 1).alias("high_intent_visitor_count"))
    span = per_visit.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    full = calendar.join(daily, "date", "left").fillna(0, list(KPI_TARGETS))
    return full.select(
        "date", *[F.col(c).cast("bigint").alias(c) for c in KPI_TARGETS],
        safe_div("converted_visitor_count", "unique_visitors").alias("conversion_rate"),
        safe_div("event_volume", "unique_visitors").alias("events_per_visitor"),
        safe_div("high_intent_visitor_count", "unique_visitors").alias("high_intent_share"))


def long_series(kpis: DataFrame, targets=KPI_TARGETS) -> DataFrame:
    return kpis.select("date", F.inline(F.array(*[
        F.struct(F.lit(t).alias("target_name"), F.col(t).cast("double").alias("value")) for t in targets])))


def lag_features(series: DataFrame) -> DataFrame:
    """Calendar, lag and trailing-mean features; rows lacking any are dropped."""
    w = Window.partitionBy("target_name").orderBy("date")
    first = F.min("date").over(Window.partitionBy("target_name"))
    out = series.select(
        "target_name", "date", "value", F.datediff("date", first).cast("int").alias("day_index"),
        F.weekday("date").cast("int").alias("weekday"), (F.weekday("date") >= 5).alias("is_weekend"),
        *[F.lag("value", k).over(w).alias(f"lag_{k}") for k in (1, 7, 14)],
        *[F.when(F.count("value").over(w.rowsBetween(-k, -1)) == k, F.avg("value").over(w.rowsBetween(-k, -1)))
          .alias(f"mean_{k}") for k in (3, 7, 14)])
    return out.dropna(subset=["lag_1", "lag_7", "lag_14", "mean_3", "mean_7", "mean_14"])


def backtest_split(series: DataFrame, test_days: int = 14, horizon: int = 14, min_rows: int = 25) -> DataFrame:
    """Last ``test_days`` dates per series are test, earlier ones train, plus future dates."""
    w = Window.partitionBy("target_name").orderBy(F.col("date").desc())
    ranked = series.withColumn("_back", F.row_number().over(w))
    per = series.groupBy("target_name").agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
    checked = per.withColumn("_ok", F.when(F.col("n") < min_rows, F.raise_error(
        F.concat(F.lit("series too short for a backtest: "), F.col("target_name")))).otherwise(F.lit(True)))
    hist = ranked.join(checked.select("target_name", "_ok"), "target_name").filter("_ok").select(
        "target_name", "date", "value",
        F.when(F.col("_back") <= test_days, "test").otherwise("train").alias("data_split"))
    future = checked.filter("_ok").select("target_name", F.explode(
        F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date")).select(
        "target_name", "date", F.lit(None).cast("double").alias("value"), F.lit("future").alias("data_split"))
    return hist.unionByName(future)


def _recursive_mean(history: F.Column, steps: F.Column, window: int) -> F.Column:
    grown = F.aggregate(F.sequence(F.lit(1), steps), history, lambda acc, i: F.concat(
        acc, F.array(F.aggregate(F.slice(acc, -window, window), F.lit(0.0), lambda s, x: s + x) / window)))
    return F.slice(grown, F.size(history) + 1, steps)


def forecast_rolling(split: DataFrame, window: int = 7) -> DataFrame:
    """Recursive rolling-mean forecast of test dates (from train) and future dates (from all data)."""
    known = split.filter(F.col("data_split") != "future")
    w = Window.partitionBy("target_name").orderBy(F.col("date").desc())

    def last_values(df):
        lastk = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= window)
        return lastk.groupBy("target_name").agg(
            F.array_sort(F.collect_list(F.struct("date", "value"))).alias("h")).select(
            "target_name", F.col("h.value").alias("hist"))

    def predict(targets, hist):
        steps = targets.withColumn("_step", F.row_number().over(
            Window.partitionBy("target_name").orderBy("date")))
        n = steps.groupBy("target_name").agg(F.count(F.lit(1)).alias("_h"))
        preds = hist.join(n, "target_name").select(
            "target_name", F.posexplode(_recursive_mean(F.col("hist"), F.col("_h").cast("int"), window))
            .alias("_pos", "predicted_value"))
        return steps.join(preds.withColumn("_step", F.col("_pos") + 1), ["target_name", "_step"])

    test = predict(split.filter(F.col("data_split") == "test"), last_values(known.filter(F.col("data_split") == "train")))
    fut = predict(split.filter(F.col("data_split") == "future"), last_values(known))
    out = test.unionByName(fut)
    return out.select("target_name", "date", F.lit(f"rolling_mean_{window}").alias("model_name"),
                      F.col("value").alias("actual_value"), "predicted_value", "data_split")


# ------------------------------------------------------------------ per-series model forecasters

def _arima_111(y: np.ndarray, h: int) -> np.ndarray:
    """ARIMA(1,1,1) without constant, fitted by two-step (Hannan-Rissanen) least squares."""
    d = np.diff(y)
    if len(d) < 6 or np.allclose(d, d[0]):
        step = d[0] if len(d) else 0.0
        return y[-1] + step * np.arange(1, h + 1)
    p = min(6, len(d) // 3)
    rows = np.array([d[t - p:t][::-1] for t in range(p, len(d))])
    coef, *_ = np.linalg.lstsq(rows, d[p:], rcond=None)
    resid = np.zeros_like(d)
    resid[p:] = d[p:] - rows @ coef
    x = np.column_stack([d[p:-1], resid[p:-1]])
    target = d[p + 1:]
    (phi, theta), *_ = np.linalg.lstsq(x, target, rcond=None)
    phi, theta = float(np.clip(phi, -0.99, 0.99)), float(np.clip(theta, -0.99, 0.99))
    e = np.zeros_like(d)
    for t in range(1, len(d)):
        e[t] = d[t] - phi * d[t - 1] - theta * e[t - 1]
    out, last_y, last_d, last_e = [], y[-1], d[-1], e[-1]
    for k in range(h):
        nd = phi * last_d + (theta * last_e if k == 0 else 0.0)
        last_y = last_y + nd
        out.append(last_y)
        last_d, last_e = nd, 0.0
    return np.array(out)


def _seasonal_trend(y: np.ndarray, dates: pd.Series, future: pd.Series, prior_scale: float = 0.05,
                    n_changepoints: int = 25) -> np.ndarray:
    """Piecewise-linear trend plus day-of-week effects by penalised least squares."""
    n = len(y)
    scale = max(np.abs(y).max(), 1e-9)
    ys = y / scale
    t_all = np.arange(n + len(future), dtype="float64") / max(n - 1, 1)
    k = min(n_changepoints, max(n // 3, 1))
    cps = np.linspace(0, 0.8, k + 2)[1:-1]
    dow = np.concatenate([pd.to_datetime(dates).dt.weekday.to_numpy(),
                          pd.to_datetime(future).dt.weekday.to_numpy()])

    def design(idx):
        t = t_all[idx]
        hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
        week = np.stack([(dow[idx] == j).astype(float) for j in range(1, 7)], axis=1)
        return np.column_stack([np.ones_like(t), t, hinge, week])

    xtr = design(np.arange(n))
    penalty = np.zeros(xtr.shape[1])
    penalty[2:2 + len(cps)] = 1.0 / prior_scale
    a = xtr.T @ xtr + np.diag(penalty) * 1e-2
    beta = np.linalg.solve(a + 1e-10 * np.eye(len(a)), xtr.T @ ys)
    return design(np.arange(n, n + len(future))) @ beta * scale


def _fit_tree(x, r, depth, min_leaf=1):
    """Regression tree of limited depth as nested tuples; exact splits on small data."""
    if depth == 0 or len(r) < 2 * min_leaf:
        return float(r.mean())
    best = None
    total = r.sum()
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        xs, rs = x[order, j], r[order]
        cs = np.cumsum(rs)
        for i in range(min_leaf, len(r) - min_leaf + 1):
            if i < len(r) and xs[i - 1] == xs[i]:
                continue
            if i >= len(r):
                break
            left, right = cs[i - 1], total - cs[i - 1]
            gain = left * left / i + right * right / (len(r) - i)
            if best is None or gain > best[0]:
                best = (gain, j, (xs[i - 1] + xs[i]) / 2.0)
    if best is None:
        return float(r.mean())
    _, j, thr = best
    m = x[:, j] <= thr
    return (j, thr, _fit_tree(x[m], r[m], depth - 1, min_leaf), _fit_tree(x[~m], r[~m], depth - 1, min_leaf))


def _tree_predict(tree, row):
    while isinstance(tree, tuple):
        j, thr, left, right = tree
        tree = left if row[j] <= thr else right
    return tree


def _boosted_recursive(values: np.ndarray, dates: pd.Series, horizon_dates: pd.Series, rounds: int = 180,
                       depth: int = 3, rate: float = 0.05) -> np.ndarray:
    """Gradient-boosted trees on lag features, applied day by day, within the training range."""
    def feats(hist, when, idx):
        h = np.asarray(hist)
        return [idx, when.weekday(), float(when.weekday() >= 5), h[-1], h[-7], h[-14], h[-3:].mean(), h[-7:].mean(),
                h[-14:].mean()]
    dts = list(pd.to_datetime(dates))
    x, y = [], []
    for i in range(14, len(values)):
        x.append(feats(values[:i], dts[i], i))
        y.append(values[i])
    x, y = np.array(x, dtype="float64"), np.array(y, dtype="float64")
    lo, hi = y.min(), y.max()
    base = y.mean()
    pred = np.full(len(y), base)
    trees = []
    for _ in range(rounds):
        tree = _fit_tree(x, y - pred, depth)
        trees.append(tree)
        pred += rate * np.array([_tree_predict(tree, row) for row in x])
    hist = list(values)
    out = []
    for k, when in enumerate(pd.to_datetime(horizon_dates)):
        row = feats(hist, when, len(hist))
        p = base + rate * sum(_tree_predict(t, row) for t in trees)
        p = float(np.clip(p, max(lo, 0.0), max(hi, 0.0)))
        out.append(p)
        hist.append(p)
    return np.array(out)


def _per_series(method: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        name = pdf["target_name"].iloc[0]
        train = pdf[pdf["data_split"] == "train"]
        test = pdf[pdf["data_split"] == "test"]
        known = pdf[pdf["data_split"] != "future"]
        fut = pdf[pdf["data_split"] == "future"]
        rows = []
        try:
            for fit, target in ((train, test), (known, fut)):
                y = fit["value"].to_numpy(dtype="float64")
                if method == "arima_111":
                    p = _arima_111(y, len(target))
                elif method == "seasonal_trend":
                    p = _seasonal_trend(y, fit["date"], target["date"])
                else:
                    p = _boosted_recursive(y, fit["date"], target["date"])
                if not np.all(np.isfinite(p)):
                    raise ValueError("non-finite forecast")
                rows.append(pd.DataFrame({"target_name": name, "date": target["date"].to_numpy(),
                                          "model_name": method, "actual_value": target["value"].to_numpy(),
                                          "predicted_value": p, "data_split": target["data_split"].to_numpy(),
                                          "status": "ok"}))
            return pd.concat(rows, ignore_index=True)
        except Exception:  # a failed fit becomes one status row; the other series go on
            return pd.DataFrame([{"target_name": name, "date": None, "model_name": method, "actual_value": None,
                                  "predicted_value": None, "data_split": None, "status": "failed"}])
    return run


def forecast_model(split: DataFrame, method: str) -> DataFrame:
    """One of ``arima_111``, ``seasonal_trend`` or ``boosted_trees`` per series."""
    return split.groupBy("target_name").applyInPandas(_per_series(method), FORECAST_SCHEMA)


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Backtest errors per series and model, and the best successful model per series."""
    test = forecasts.filter(F.col("data_split") == "test")
    if "status" in test.columns:
        test = test.filter(F.coalesce(F.col("status"), F.lit("ok")) == "ok")
    p = F.greatest(F.col("predicted_value"), F.lit(0.0))
    a = F.col("actual_value")
    err = F.abs(a - p)
    den = (F.abs(a) + F.abs(p)) / 2
    agg = test.groupBy("target_name", "model_name").agg(
        F.avg(err).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(den != 0, err / den)).alias("smape"), F.avg(F.when(a != 0, err / F.abs(a))).alias("mape"))
    w = Window.partitionBy("target_name").orderBy(F.col("mae").asc_nulls_last(), F.col("model_name"))
    return agg.withColumn("is_best", F.row_number().over(w) == 1)


def forecast_bands(forecasts: DataFrame, accuracy: DataFrame, factors=(("low", 0.9), ("base", 1.0), ("high", 1.1)),
                   q: float = 0.8) -> DataFrame:
    """Scenario forecasts of the best model with an 80th-percentile residual band."""
    best = accuracy.filter("is_best").select("target_name", "model_name")
    rows = forecasts.join(best, ["target_name", "model_name"])
    p = F.greatest(F.col("predicted_value"), F.lit(0.0))
    band = rows.filter(F.col("data_split") == "test").groupBy("target_name").agg(
        F.percentile(F.abs(F.col("actual_value") - p), q).alias("band"))
    fut = rows.filter(F.col("data_split") == "future").join(band, "target_name", "left")
    long = fut.select("target_name", "date", "band", p.alias("_p"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.lit(float(f)).alias("factor")) for name, f in factors])))
    value = F.col("_p") * F.col("factor")
    return long.select("target_name", "date", "scenario", value.alias("value"),
                       F.greatest(value - F.col("band"), F.lit(0.0)).alias("lower"), (value + F.col("band")).alias("upper"))


def forecast_summary(forecasts: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Totals of the best model's future forecast and its worst backtest day per series."""
    best = accuracy.filter("is_best").select("target_name", "model_name")
    rows = forecasts.join(best, ["target_name", "model_name"])
    p = F.greatest(F.col("predicted_value"), F.lit(0.0))
    fut = rows.filter(F.col("data_split") == "future").groupBy("target_name", "model_name").agg(
        F.count(F.lit(1)).alias("days"), F.sum(p).alias("total"), F.avg(p).alias("mean"), F.min(p).alias("min"),
        F.max(p).alias("max"))
    err = F.abs(F.col("actual_value") - p)
    worst = rows.filter(F.col("data_split") == "test").groupBy("target_name").agg(
        F.max_by(F.struct(F.col("date").alias("worst_day"), err.alias("worst_error")),
                 F.struct(err, F.negative(F.unix_date("date")))).alias("w"))
    return fut.join(worst, "target_name", "left").select(
        "target_name", "model_name", "days", "total", "mean", "min", "max", "w.worst_day", "w.worst_error")
