"""KPI and forecasting queries against their DuckDB oracles, plus forecaster laws."""

import numpy as np
import pandas as pd
import pytest

from intentlake.operators import forecasting as fc
from intentlake.plans import forecasting as q
from tests.oracle import assert_matches

CASES = [
    (q.daily_kpis, q.DAILY_KPIS_SQL, ["date"]),
    (q.lag_features, q.LAG_FEATURES_SQL, ["target_name", "date"]),
    (q.backtest_split, q.BACKTEST_SPLIT_SQL, ["target_name", "date"]),
    (q.forecast_rolling, q.FORECAST_ROLLING_SQL, ["target_name", "date"]),
    (q.forecast_accuracy, q.FORECAST_ACCURACY_SQL, ["target_name", "model_name"]),
    (q.forecast_bands, q.FORECAST_BANDS_SQL, ["target_name", "date", "scenario"]),
    (q.forecast_summary, q.FORECAST_SUMMARY_SQL, ["target_name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_matches(fn(spark, base), sql, base, key=key, tol=1e-7)


def _split_frame(spark, values, start="2026-01-05"):
    dates = pd.date_range(start, periods=len(values), freq="D")
    pdf = pd.DataFrame({"target_name": "s", "date": dates.date, "value": np.asarray(values, dtype=float)})
    return fc.backtest_split(spark.createDataFrame(pdf))


def test_arima_constant_series_is_constant(spark):
    out = fc.forecast_model(_split_frame(spark, [5.0] * 60), "arima_111").toPandas()
    assert (out["status"] == "ok").all()
    assert np.allclose(out["predicted_value"], 5.0, atol=1e-6)
    assert len(out) == 28


def test_seasonal_trend_continues_weekly_pattern(spark):
    week = [10, 12, 15, 11, 9, 30, 28]
    out = fc.forecast_model(_split_frame(spark, week * 10), "seasonal_trend").toPandas()
    out["dow"] = pd.to_datetime(out["date"]).dt.weekday
    expected = {(pd.Timestamp("2026-01-05") + pd.Timedelta(days=i)).weekday(): week[i] for i in range(7)}
    for _, r in out.iterrows():
        assert abs(r["predicted_value"] - expected[r["dow"]]) <= 0.01 * expected[r["dow"]]


def test_boosted_forecasts_stay_in_training_range(spark):
    rng = np.random.default_rng(3)
    values = 50 + 10 * np.sin(np.arange(80) / 3) + rng.normal(0, 1, 80)
    out = fc.forecast_model(_split_frame(spark, values), "boosted_trees").toPandas()
    assert len(out) == 28 and out["predicted_value"].notna().all()
    assert (out["predicted_value"] >= 0).all()
    assert out["predicted_value"].min() >= values.min() - 1e-9
    assert out["predicted_value"].max() <= values.max() + 1e-9


def test_too_short_series_fails(spark):
    with pytest.raises(Exception):
        _split_frame(spark, [1.0] * 20).collect()
