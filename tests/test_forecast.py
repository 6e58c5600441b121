"""Forecast models: exact oracles where they exist, behaviour checks elsewhere."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from dealstar.operators.forecast.holt_winters import holt_winters_backtest, holt_winters_fixed
from dealstar.operators.forecast.trend_weekday import trend_weekday
from dealstar.operators.series import daily_series

START = dt.date(2024, 1, 1)


def series_df(spark, values, keys=None):
    rows = [((keys or {}).get("k", "a"), START + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, ds date, y double")


def plain_holt_winters(y, a=0.3, b=0.05, g=0.1, h=1):
    """Textbook loop, one parameter set, as a reader would write it."""
    level = sum(y[:7]) / 7
    trend = (sum(y[7:14]) / 7 - level) / 7
    season = [v - level for v in y[:7]]
    for t, v in enumerate(y):
        p = t % 7
        s = season[p]
        new_level = a * (v - s) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season[p] = g * (v - level - trend) + (1 - g) * s
        level, trend = new_level, new_trend
    n = len(y)
    return [max(0.0, level + k * trend + season[(n + k - 1) % 7]) for k in range(1, h + 1)]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([100.0] * 28, 100.0),
        ([10, 20, 30, 40, 50, 0, 0] * 4, 10.0),
        ([1000.0] * 21 + [1.0] * 7, 0.0),
    ],
)
def test_holt_winters_fixed_examples(spark, values, expected):
    out = holt_winters_fixed(series_df(spark, values)).collect()
    assert len(out) == 1
    assert out[0].yhat == pytest.approx(expected, abs=1e-9)
    assert out[0].ds == START + dt.timedelta(days=len(values))


def test_holt_winters_fixed_equals_plain_loop(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.gamma(2.0, 500.0, 200), 2))
    got = holt_winters_fixed(series_df(spark, values), horizon=3).orderBy("ds").collect()
    want = plain_holt_winters(values, h=3)
    assert [r.yhat for r in got] == pytest.approx(want, rel=1e-12)


def test_holt_winters_needs_two_weeks(spark):
    assert holt_winters_fixed(series_df(spark, [5.0] * 13)).count() == 0


def test_backtest_matches_refits(spark):
    rng = np.random.default_rng(5)
    values = list(np.round(rng.gamma(2.0, 100.0, 40), 2))
    got = {r.origin: r for r in holt_winters_backtest(series_df(spark, values)).collect()}
    n = len(values)
    origins = [o for o in range(max(14, n - 27), n)]
    assert len(got) == len(origins)
    for o in origins:
        row = got[START + dt.timedelta(days=o - 1)]
        assert row.yhat == pytest.approx(plain_holt_winters(values[:o])[0], rel=1e-9)
        assert row.y == values[o]


def test_trend_weekday_equals_least_squares(spark):
    rng = np.random.default_rng(2)
    n = 60
    y = 100 + 3 * np.arange(n) + np.tile([5, -3, 8, 0, 2, -10, 4], 9)[:n] + rng.normal(0, 2, n)
    got = trend_weekday(series_df(spark, list(y))).first().yhat
    wd = np.array([(START + dt.timedelta(days=i)).weekday() for i in range(n + 1)])
    X = np.column_stack([np.ones(n + 1), np.arange(n + 1)] + [(wd == w).astype(float) for w in range(1, 7)])
    beta = np.linalg.lstsq(X[:n], y, rcond=None)[0]
    assert got == pytest.approx(max(0.0, X[n] @ beta), rel=1e-9)
    assert trend_weekday(series_df(spark, list(y[:8]))).count() == 0


def test_label_is_batch_date_plus_one(spark):
    from dealstar.plans.forecasting import next_day_forecast

    values = [100.0 + i for i in range(20)]
    batch = START + dt.timedelta(days=26)  # the last win is a week before the batch
    row = next_day_forecast(series_df(spark, values), batch).first()
    assert row.ds == START + dt.timedelta(days=20)
    assert row.Predicted_Won_Time == batch + dt.timedelta(days=1)
    assert row.Prediction_Model == "trend_seasonal" and row.Predicted_Deal_Value >= 0


def test_failed_run_keeps_previous_forecast(spark, scratch):
    import os

    from dealstar.plans.forecasting import (
        facts_with_forecast,
        latest_forecast,
        next_day_forecast,
        publish_forecast,
        read_forecasts,
    )

    path = os.path.join(scratch, "forecasts")
    assert publish_forecast(next_day_forecast(series_df(spark, [5.0] * 20), START), path) == 1
    assert publish_forecast(next_day_forecast(series_df(spark, [0.0] * 20), START), path) == 0
    facts = spark.createDataFrame(
        [], "Deal_ID_SK_PK long, Deal_ID_NK long, Product_Amount decimal(18,2), Product_Quantity long, "
        "Deal_Value decimal(18,2), Won_Time date, Deal_Created_Date date, Lost_Reason string, "
        "Organization_SK long, Owner_ID_FK long, Status_ID_FK long, Date_FK long")
    view = facts_with_forecast(spark, facts, latest_forecast(read_forecasts(spark, path))).collect()
    assert len(view) == 1 and view[0].Deal_ID_SK_PK == -2
    assert view[0].Predicted_Deal_Value == pytest.approx(5.0, rel=1e-6)
    empty_view = facts_with_forecast(spark, facts, None).collect()
    assert len(empty_view) == 1 and empty_view[0].Prediction_Model is None


def test_many_short_spans_are_laid_out_by_many_tasks(spark):
    sums = spark.range(9).selectExpr("id k", "date'2024-01-01' Won_Time", "1 Deal_Value")
    plan = daily_series(sums, keys=["k"])._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan
