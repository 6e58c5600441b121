"""The forecast job: series -> models -> first success -> forecast table -> fact view.

Forecasts live in their own append-only table, one row per successful run.
The published fact view (``facts_with_forecast``) is the fact table plus
exactly one row with key -2 carrying the latest forecast; a run whose models
all fail appends nothing, so the previous forecast stays in the view.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.operators.forecast.models import first_success_forecast
from dealstar.operators.series import daily_series, won_history
from dealstar.session import table_exists

FORECAST_KEY = -2


def next_day_forecast(
    series: DataFrame,
    latest_batch: dt.date | str | None,
    keys: Sequence[str] = (),
    as_of: Column | None = None,
) -> DataFrame:
    """Tomorrow's predicted revenue from the first model that succeeds.

    ``ds`` is the series' last day + 1; ``Predicted_Won_Time`` is the label the
    job has always written, the latest batch date + 1, which differs from
    ``ds`` when the last win is older than the batch. No row when the series is
    empty, all zero, or every model fails.
    """
    keys = list(keys)
    chosen = first_success_forecast(series, keys, horizon=1)
    label = (
        F.date_add(F.lit(str(latest_batch)).cast("date"), 1)
        if latest_batch is not None
        else F.lit(None).cast("date")
    )
    return chosen.select(
        *keys,
        F.col("model").alias("Prediction_Model"),
        "ds",
        label.alias("Predicted_Won_Time"),
        F.col("yhat").alias("Predicted_Deal_Value"),
        (as_of if as_of is not None else F.current_timestamp()).alias("Prediction_Timestamp"),
    )


def forecast_series(facts: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """The daily won series a forecast trains on.

    By default only the won facts count. Given ``batch`` (the day's staging
    rows), its won rows with a positive value are added on top, as the job
    always did, even when the facts already hold them (``include_batch``).
    """
    won = won_history(facts).select("Won_Time", "Deal_Value")
    if batch is not None:
        extra = batch.where(F.col("Won_Time").isNotNull() & (F.col("Deal_Value") > 0)).select(
            F.to_date("Won_Time").alias("Won_Time"), "Deal_Value"
        )
        won = won.unionByName(extra)
    return daily_series(won)


def forecast_horizon(series: DataFrame, horizon: int, keys: Sequence[str] = ()) -> DataFrame:
    """``horizon`` days from the first model whose every value succeeds."""
    keys = list(keys)
    chosen = first_success_forecast(series, keys, horizon=horizon)
    return chosen.select(*keys, F.col("model").alias("Prediction_Model"), "ds", "yhat")


def publish_forecast(forecast: DataFrame, forecast_path: str) -> int:
    """Append a forecast row to the forecast table; returns the rows written.

    Writes nothing when the forecast is empty, keeping the previous one.
    """
    request = [] if "request_id" in forecast.columns else [F.lit(None).cast("long").alias("request_id")]
    rows = forecast.select("*", *request).select(*schemas.FORECAST_TABLE.fieldNames()).checkpoint(eager=True)
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(forecast_path)
    return n


def read_forecasts(spark: SparkSession, forecast_path: str) -> DataFrame | None:
    """The forecast table, or None before the first forecast is written."""
    if not table_exists(spark, forecast_path):
        return None
    return spark.read.schema(schemas.FORECAST_TABLE).parquet(forecast_path)


def latest_forecast(forecasts: DataFrame | None) -> DataFrame | None:
    """The most recent row of the forecast table."""
    if forecasts is None:
        return None
    return forecasts.orderBy(F.desc("Prediction_Timestamp"), F.desc("ds")).limit(1)


def facts_with_forecast(spark: SparkSession, facts: DataFrame, forecast: DataFrame | None) -> DataFrame:
    """Facts with NULL prediction columns plus the single -2 row of ``forecast``.

    ``forecast`` holds at most one row (see ``latest_forecast``); without one
    the -2 row's prediction columns are NULL.
    """
    pred_cols = [f.name for f in schemas.PREDICTION_FIELDS]
    typed_null = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PREDICTION_FIELDS]
    no_fact = [
        F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in schemas.FACT_COLUMNS[1:]
    ]
    key = F.lit(FORECAST_KEY).cast("long").alias("Deal_ID_SK_PK")
    body = facts.select(*schemas.FACT_COLUMNS, *typed_null)
    if forecast is not None:
        row = forecast.select(*pred_cols).limit(1)
        if row.count() == 1:
            return body.unionByName(row.select(key, *no_fact, *pred_cols))
    return body.unionByName(spark.range(1).select(key, *no_fact, *typed_null))
