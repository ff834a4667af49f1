"""Named queries of the daily KPI forecasting job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.operators import forecasting as fc
from intentlake.plans.features import clean_events
from intentlake.plans.scoring import current_of
from intentlake.plans.sql_parts import CLEAN_EVENTS, CURRENT_SCORES, with_ctes
from intentlake.sources.published import Version, new_version, published_path

MODELS = ("arima_111", "seasonal_trend", "boosted_trees")


def kpis_of(spark, base_dir) -> DataFrame:
    return fc.daily_kpis(clean_events(spark, base_dir), current_of(spark, base_dir))


def split_of(spark, base_dir) -> DataFrame:
    return fc.backtest_split(fc.long_series(kpis_of(spark, base_dir)))


def rolling_of(spark, base_dir) -> DataFrame:
    return fc.forecast_rolling(split_of(spark, base_dir))


# ---------------------------------------------------------------- queries

def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis_of(spark, base_dir)


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.lag_features(fc.long_series(kpis_of(spark, base_dir)))


def backtest_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_of(spark, base_dir)


def forecast_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_of(spark, base_dir)


def forecast_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_model(split_of(spark, base_dir), "arima_111")


def forecast_seasonal_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_model(split_of(spark, base_dir), "seasonal_trend").drop("status")


def forecast_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_model(split_of(spark, base_dir), "boosted_trees").drop("status")


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_accuracy(rolling_of(spark, base_dir))


def forecast_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    rolling = rolling_of(spark, base_dir)
    return fc.forecast_bands(rolling, fc.forecast_accuracy(rolling))


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rolling = rolling_of(spark, base_dir)
    return fc.forecast_summary(rolling, fc.forecast_accuracy(rolling))


def all_forecasts(split: DataFrame) -> DataFrame:
    """Backtest and future rows of every forecaster, with a status column."""
    out = fc.forecast_rolling(split).withColumn("status", F.lit("ok"))
    for m in MODELS:
        out = out.unionByName(fc.forecast_model(split, m))
    return out


def run_kpi_forecasts(spark: SparkSession, base_dir: str, path: str) -> Version:
    """Publish one version of the tables ``daily_kpis``, ``forecasts``, ``forecast_accuracy`` and ``forecast_bands``.

    A fit that fails is a status row of ``forecasts`` and never wins.
    """
    with new_version(spark, path) as version:
        kpis = version.write("daily_kpis", kpis_of(spark, base_dir))
        forecasts = version.write("forecasts", all_forecasts(fc.backtest_split(fc.long_series(kpis))))
        accuracy = version.write("forecast_accuracy", fc.forecast_accuracy(forecasts))
        version.write("forecast_bands", fc.forecast_bands(forecasts.filter(F.col("status") == "ok"), accuracy))
    return version


def kpi_forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast rows of all models as published, flagged with each series' winning model."""
    version = run_kpi_forecasts(spark, base_dir, published_path(spark, "kpi-forecasts"))
    best = version.read("forecast_accuracy").select("target_name", "model_name", "is_best")
    rows = version.read("forecasts").filter(F.col("status") == "ok").join(best, ["target_name", "model_name"], "left")
    return rows.select("target_name", "date", "model_name", "actual_value", "predicted_value", "data_split",
                       F.coalesce("is_best", F.lit(False)).alias("is_best_model"))


# ---------------------------------------------------------------- DuckDB oracles

KPIS = """
pv AS (SELECT CAST(event_time AS DATE) AS date, visitorid, count(*) AS events,
              max(CASE WHEN event = 'transaction' THEN 1 ELSE 0 END) AS bought FROM clean GROUP BY 1, 2),
daily AS (SELECT date, count(*) AS unique_visitors, sum(events) AS event_volume,
                 count_if(bought = 1) AS converted_visitor_count, count_if(c.decision = 1) AS high_intent_visitor_count
          FROM pv LEFT JOIN current_scores c USING (visitorid) GROUP BY date),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM pv),
kpis AS (SELECT cal.date, CAST(coalesce(unique_visitors, 0) AS BIGINT) AS unique_visitors,
                CAST(coalesce(event_volume, 0) AS BIGINT) AS event_volume,
                CAST(coalesce(converted_visitor_count, 0) AS BIGINT) AS converted_visitor_count,
                CAST(coalesce(high_intent_visitor_count, 0) AS BIGINT) AS high_intent_visitor_count
         FROM cal LEFT JOIN daily USING (date)),
series AS (SELECT target_name, date, value FROM (
             SELECT date, 'unique_visitors' AS target_name, unique_visitors::DOUBLE AS value FROM kpis
             UNION ALL SELECT date, 'event_volume', event_volume::DOUBLE FROM kpis
             UNION ALL SELECT date, 'converted_visitor_count', converted_visitor_count::DOUBLE FROM kpis
             UNION ALL SELECT date, 'high_intent_visitor_count', high_intent_visitor_count::DOUBLE FROM kpis)),
split AS (
  SELECT target_name, date, value,
         CASE WHEN row_number() OVER (PARTITION BY target_name ORDER BY date DESC) <= 14 THEN 'test' ELSE 'train' END
           AS data_split FROM series
  UNION ALL
  SELECT target_name, CAST(max(date) + to_days(CAST(d AS INTEGER)) AS DATE), NULL, 'future'
  FROM series, range(1, 15) r(d) GROUP BY target_name, d)
"""

DAILY_KPIS_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS) + """
SELECT *, CASE WHEN unique_visitors = 0 THEN 0 ELSE converted_visitor_count / unique_visitors END AS conversion_rate,
       CASE WHEN unique_visitors = 0 THEN 0 ELSE event_volume / unique_visitors END AS events_per_visitor,
       CASE WHEN unique_visitors = 0 THEN 0 ELSE high_intent_visitor_count / unique_visitors END AS high_intent_share
FROM kpis
"""

LAG_FEATURES_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS) + """
SELECT * FROM (
  SELECT target_name, date, value,
         CAST(date - min(date) OVER (PARTITION BY target_name) AS INTEGER) AS day_index,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday, isodow(date) >= 6 AS is_weekend,
         lag(value, 1) OVER w AS lag_1, lag(value, 7) OVER w AS lag_7, lag(value, 14) OVER w AS lag_14,
         CASE WHEN count(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
              THEN avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS mean_3,
         CASE WHEN count(value) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
              THEN avg(value) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS mean_7,
         CASE WHEN count(value) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
              THEN avg(value) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS mean_14
  FROM series WINDOW w AS (PARTITION BY target_name ORDER BY date))
WHERE lag_14 IS NOT NULL AND mean_14 IS NOT NULL AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL
  AND mean_3 IS NOT NULL AND mean_7 IS NOT NULL
"""

BACKTEST_SPLIT_SQL = with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS) + "SELECT * FROM split"

ROLLING = """
seed_test AS (SELECT target_name, list(value ORDER BY date) AS h FROM (
                SELECT *, row_number() OVER (PARTITION BY target_name ORDER BY date DESC) AS r FROM split
                WHERE data_split = 'train') WHERE r <= 7 GROUP BY 1),
seed_future AS (SELECT target_name, list(value ORDER BY date) AS h FROM (
                SELECT *, row_number() OVER (PARTITION BY target_name ORDER BY date DESC) AS r FROM split
                WHERE data_split <> 'future') WHERE r <= 7 GROUP BY 1),
rec AS (
  SELECT target_name, 'test' AS part, 0 AS step, h FROM seed_test
  UNION ALL SELECT target_name, 'future', 0, h FROM seed_future
  UNION ALL
  SELECT target_name, part, step + 1, list_append(h, list_sum(h[-7:]) / 7) FROM rec WHERE step < 14),
preds AS (SELECT target_name, part, step, h[-1] AS predicted_value FROM rec WHERE step > 0),
steps AS (SELECT *, row_number() OVER (PARTITION BY target_name, data_split ORDER BY date) AS step FROM split
          WHERE data_split IN ('test', 'future')),
rolling AS (SELECT s.target_name, s.date, 'rolling_mean_7' AS model_name, s.value AS actual_value, p.predicted_value,
                   s.data_split
            FROM steps s JOIN preds p ON p.target_name = s.target_name AND p.part = s.data_split AND p.step = s.step),
acc AS (
  SELECT target_name, model_name, avg(abs(actual_value - greatest(predicted_value, 0))) AS mae,
         sqrt(avg((actual_value - greatest(predicted_value, 0)) ^ 2)) AS rmse,
         avg(CASE WHEN (abs(actual_value) + abs(greatest(predicted_value, 0))) / 2 <> 0
                  THEN abs(actual_value - greatest(predicted_value, 0))
                       / ((abs(actual_value) + abs(greatest(predicted_value, 0))) / 2) END) AS smape,
         avg(CASE WHEN actual_value <> 0 THEN abs(actual_value - greatest(predicted_value, 0)) / abs(actual_value) END)
           AS mape
  FROM rolling WHERE data_split = 'test' GROUP BY 1, 2),
accuracy AS (SELECT *, row_number() OVER (PARTITION BY target_name ORDER BY mae, model_name) = 1 AS is_best FROM acc)
"""

FORECAST_ROLLING_SQL = "WITH RECURSIVE " + with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS, ROLLING)[5:] + \
    "SELECT * FROM rolling"

FORECAST_ACCURACY_SQL = "WITH RECURSIVE " + with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS, ROLLING)[5:] + \
    "SELECT * FROM accuracy"

FORECAST_BANDS_SQL = "WITH RECURSIVE " + with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS, ROLLING)[5:] + """,
best AS (SELECT r.* FROM rolling r JOIN accuracy a USING (target_name, model_name) WHERE a.is_best),
band AS (SELECT target_name, quantile_cont(abs(actual_value - greatest(predicted_value, 0)), 0.8) AS band
         FROM best WHERE data_split = 'test' GROUP BY 1)
SELECT b.target_name, b.date, s.scenario, greatest(b.predicted_value, 0) * s.f AS value,
       greatest(greatest(b.predicted_value, 0) * s.f - band.band, 0) AS lower,
       greatest(b.predicted_value, 0) * s.f + band.band AS upper
FROM best b JOIN band USING (target_name), (VALUES ('low', 0.9), ('base', 1.0), ('high', 1.1)) s(scenario, f)
WHERE b.data_split = 'future'
"""

FORECAST_SUMMARY_SQL = "WITH RECURSIVE " + with_ctes(CLEAN_EVENTS, CURRENT_SCORES, KPIS, ROLLING)[5:] + """,
best AS (SELECT r.* FROM rolling r JOIN accuracy a USING (target_name, model_name) WHERE a.is_best),
fut AS (SELECT target_name, model_name, count(*) AS days, sum(greatest(predicted_value, 0)) AS total,
               avg(greatest(predicted_value, 0)) AS mean, min(greatest(predicted_value, 0)) AS min,
               max(greatest(predicted_value, 0)) AS max FROM best WHERE data_split = 'future' GROUP BY 1, 2),
worst AS (SELECT target_name, arg_max(date, (abs(actual_value - greatest(predicted_value, 0)), -epoch(date))) AS worst_day,
                 max(abs(actual_value - greatest(predicted_value, 0))) AS worst_error
          FROM best WHERE data_split = 'test' GROUP BY 1)
SELECT * FROM fut JOIN worst USING (target_name)
"""
