"""Forecast jobs over the gap-free daily won series of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.jobs import common
from dealstar.jobs.reports import (
    daily_won_series,
    daily_won_series_per_owner,
    daily_won_series_per_region,
)
from dealstar.operators.forecast.backtest import first_success_regret, model_backtest
from dealstar.operators.forecast.holt_winters import holt_winters_backtest, holt_winters_fixed
from dealstar.operators.forecast.models import forecast_all, holt_winters_fitted, single_model
from dealstar.operators.forecast.trend_weekday import trend_weekday
from dealstar.operators.series import daily_series, won_history
from dealstar.plans import forecasting
from dealstar.sources.staging import materialize


def _latest_batch(spark: SparkSession, tables_dir: str):
    return common.staging(spark, tables_dir).agg(F.max("ingestion_date")).first()[0]


def _positive(series: DataFrame, key: str) -> DataFrame:
    totals = series.groupBy(key).agg(F.sum("y").alias("_t")).where(F.col("_t") > 0)
    return series.join(totals.select(key), key, "left_semi")


def forecast_holt_winters_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters with alpha 0.3, beta 0.05, gamma 0.1, one day ahead."""
    return holt_winters_fixed(daily_won_series(spark, tables_dir))


def forecast_holt_winters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters with least one-step squared error parameters."""
    return holt_winters_fitted(daily_won_series(spark, tables_dir))


def forecast_trend_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise-linear trend plus weekly and yearly seasonality, one day ahead."""
    return single_model(daily_won_series(spark, tables_dir), "trend_seasonal")


def forecast_trend_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend plus weekday effects, one day ahead."""
    return trend_weekday(daily_won_series(spark, tables_dir))


def forecast_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted regression trees on calendar features, one day ahead."""
    return single_model(daily_won_series(spark, tables_dir), "boosted_trees")


def forecast_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's next-day forecast or failure."""
    return forecast_all(daily_won_series(spark, tables_dir), horizon=1)


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tomorrow's revenue from the first model that succeeds, as written to the
    forecast table; no row, and the earlier forecast kept, when every model fails."""
    path = os.path.join(common.output_folder(spark, tables_dir), "forecasts")
    forecast = forecasting.next_day_forecast(
        daily_won_series(spark, tables_dir), _latest_batch(spark, tables_dir)
    )
    written = forecasting.publish_forecast(forecast, path)
    if not written:
        return forecast.limit(0)
    return forecasting.latest_forecast(forecasting.read_forecasts(spark, path)).select(*forecast.columns)


def forecast_next_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven days from the first model whose seven values all succeed."""
    return forecasting.forecast_horizon(daily_won_series(spark, tables_dir), 7)


def forecast_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-parameter Holt-Winters per owner series with >= 14 days and positive total."""
    series = _positive(daily_won_series_per_owner(spark, tables_dir), "Owner_ID_FK")
    return holt_winters_fixed(series, keys=["Owner_ID_FK"])


def forecast_per_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-parameter Holt-Winters per client organization series."""
    facts = common.warehouse(spark, tables_dir).facts
    series = _positive(daily_series(won_history(facts), keys=["Organization_SK"]), "Organization_SK")
    return holt_winters_fixed(series, keys=["Organization_SK"])


def forecast_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first successful model's next-day value per region series."""
    return forecasting.forecast_horizon(daily_won_series_per_region(spark, tables_dir), 1, keys=["Region"])


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-origin next-day accuracy of fixed Holt-Winters over the last four weeks."""
    return holt_winters_backtest(daily_won_series(spark, tables_dir))


def model_selection_by_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: rolling-origin mean absolute error and the lowest-error choice."""
    return model_backtest(daily_won_series(spark, tables_dir))


def forecast_per_region_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: each model's rolling-origin error, and what the first-success choice costs."""
    return first_success_regret(materialize(daily_won_series_per_region(spark, tables_dir), "region-series"), "Region")


def facts_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts plus the single -2 row holding the latest forecast, after refreshing it."""
    facts = common.warehouse(spark, tables_dir).facts
    next_day_forecast(spark, tables_dir)
    stored = forecasting.read_forecasts(spark, os.path.join(common.output_folder(spark, tables_dir), "forecasts"))
    return forecasting.facts_with_forecast(spark, facts, forecasting.latest_forecast(stored))
