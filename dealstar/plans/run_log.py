"""What each daily run forecast and achieved, for a whole list of runs at once.

A run's history is a running total: the facts that earlier runs added, plus its
own. Facts are summed per run and day first; each day's total then holds from
one run that changes it until the next, so the histories of all runs come from
one pass over the facts instead of one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.operators.forecast.models import first_success_forecast
from dealstar.operators.series import daily_series, spread, won_history
from dealstar.sources.staging import materialize


def run_series(runs: DataFrame, facts: DataFrame, again: DataFrame | None = None) -> DataFrame:
    """The daily won series ``run, ds, y`` that each of ``runs`` forecasts from.

    ``facts`` carry the ``run`` that added them. ``again`` has staging rows; the
    won ones of a run's own workbook are counted on top, as the daily job does
    with ``include_batch``.
    """
    first, last = runs.agg(F.min("run"), F.max("run")).first()
    added = won_history(facts).groupBy("Won_Time", "run").agg(F.sum("Deal_Value").alias("value"))
    by_run = Window.partitionBy("Won_Time").orderBy("run")
    totals = added.select(
        "Won_Time",
        "run",
        F.sum("value").over(by_run).alias("Deal_Value"),
        (F.lead("run", 1, last + 1).over(by_run) - 1).alias("until"),
    ).where(f"until >= {first} and run <= {last}")
    since = F.greatest("run", F.lit(first))
    until = F.least("until", F.lit(last))
    won = spread(totals, ["Won_Time", "run"]).select("Won_Time", "Deal_Value", F.explode(F.sequence(since, until)).alias("run"))
    won = won.join(runs, "run", "left_semi")
    if again is not None:
        rows = again.select("source_file", F.to_date("Won_Time").alias("Won_Time"), "Deal_Value")
        rows = won_history(rows).groupBy("source_file", "Won_Time").agg(F.sum("Deal_Value").alias("Deal_Value"))
        rows = rows.join(runs.select("source_file", "run"), "source_file")
        won = won.unionByName(rows.select("Won_Time", "Deal_Value", "run"))
    return materialize(daily_series(won, keys=["run"]), "run-series")


def run_forecasts(runs: DataFrame, series: DataFrame) -> DataFrame:
    """Each run's next-day forecast from the first model that succeeds, in the
    forecast table's columns. A run without won revenue, or for which every
    model fails, has no row."""
    chosen = first_success_forecast(series, ["run"])
    return runs.join(chosen, "run").select(
        F.col("model").alias("Prediction_Model"),
        "ds",
        F.date_add("run_date", 1).alias("Predicted_Won_Time"),
        F.col("yhat").alias("Predicted_Deal_Value"),
        F.col("requested_at").alias("Prediction_Timestamp"),
        "request_id",
    )


def forecast_log(runs: DataFrame, facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per run: the facts it added, the forecast it stored and the revenue recorded
    for that day after the last run."""
    new = facts.groupBy("run").agg(F.count(F.lit(1)).alias("new_facts"))
    won = won_history(facts).groupBy(F.col("Won_Time").alias("ds")).agg(F.sum("Deal_Value").cast("double").alias("won"))
    return (
        runs.join(new, "run", "left")
        .join(forecasts, "request_id", "left")
        .join(won, "ds", "left")
        .select(
            "request_id",
            "run_date",
            F.coalesce("new_facts", F.lit(0)).cast("long").alias("new_facts"),
            "ds",
            "Predicted_Won_Time",
            "Predicted_Deal_Value",
            F.when(F.col("ds").isNotNull(), F.coalesce("won", F.lit(0.0))).alias("actual"),
        )
    )
