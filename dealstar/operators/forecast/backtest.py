"""Rolling-origin evaluation of the three models and selection by error.

Origins are the days o of the last ``window`` days with o >= 14 and o < n.
Each origin's training prefix is produced by exploding every series day into
the origins whose prefix contains it, so the fits of different origins run as
separate groups in parallel; no join pairs rows with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar.operators.forecast import numeric
from dealstar.operators.forecast.holt_winters import MIN_DAYS
from dealstar.operators.forecast.models import first_success_forecast, forecast_all
from dealstar.operators.series import series_positions, spread
from dealstar.session import ship_package


def origin_errors(
    series: DataFrame, keys: Sequence[str] = (), window: int = 28, models: Sequence[tuple] = numeric.MODELS
) -> DataFrame:
    """Per series, origin and model: the next-day forecast from the prefix, the
    actual value and the absolute error (NULL with ``error`` set on failure)."""
    ship_package(series.sparkSession)
    keys = list(keys)
    grp = keys or [F.lit(0)]
    pos = series_positions(series, keys).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*grp)))
    first = F.greatest(F.lit(MIN_DAYS), F.col("_n") - F.lit(window) + 1)
    lo = F.greatest(first, F.col("t"))
    hi = F.col("_n") - 1
    expanded = pos.where(lo <= hi).select(
        *keys, "ds", "y", "t", F.explode(F.sequence(lo, hi)).alias("origin_day")
    )
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("origin", T.DateType()),
            T.StructField("ds", T.DateType()),
            T.StructField("model", T.StringType()),
            T.StructField("priority", T.LongType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("abs_error", T.DoubleType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        ds = list(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float)
        train_ds, train_y = ds[:-1], y[:-1]
        base = {k: pdf[k].iloc[0] for k in keys}
        rows = []
        for model, priority, fn in models:
            try:
                yhat, err = float(fn(train_ds, train_y, 1)[0]), None
            except (numeric.ForecastError, ArithmeticError, ValueError, np.linalg.LinAlgError) as exc:
                yhat, err = None, f"{type(exc).__name__}: {exc}"
            rows.append({**base, "origin": train_ds[-1], "ds": ds[-1], "model": model,
                         "priority": priority, "yhat": yhat, "y": float(y[-1]),
                         "abs_error": None if yhat is None else abs(yhat - float(y[-1])),
                         "error": err})
        return pd.DataFrame(rows, columns=schema.fieldNames())

    groups = [*keys, "origin_day"]
    return spread(expanded, groups).groupBy(*groups).applyInPandas(evaluate, schema)


def model_backtest(series: DataFrame, keys: Sequence[str] = (), window: int = 28) -> DataFrame:
    """Per series and model: origins evaluated, mean absolute error, whether it
    is the selected model (lowest error among models that never failed; ties
    to the higher priority) and its next-day forecast from the whole series."""
    keys = list(keys)
    errors = origin_errors(series, keys, window)
    per_model = errors.groupBy(*keys, "model", "priority").agg(
        F.count(F.lit(1)).alias("origins"),
        F.avg("abs_error").alias("mae"),
        F.count("error").alias("_failures"),
    )
    grp = keys or [F.lit(0)]
    eligible = F.col("_failures") == 0
    rank = F.row_number().over(
        Window.partitionBy(*grp).orderBy(F.when(eligible, 0).otherwise(1), "mae", "priority")
    )
    ranked = per_model.withColumn("selected", (rank == 1) & eligible)
    forecasts = forecast_all(series, keys, horizon=1).select(*keys, "model", "ds", "yhat")
    return ranked.join(forecasts, [*keys, "model"], "left").select(
        *keys, "model", "priority", "origins", "mae", "selected", "ds", "yhat"
    )


def first_success_regret(series: DataFrame, key: str, window: int = 28) -> DataFrame:
    """What taking the first successful model costs each series.

    Per series: its ``origins``, each model's mean absolute next-day error over
    them (``mae_<model>``), the model that the first-success rule publishes
    (``first_model``), the one with the least error (``best_model``, ties to the
    higher priority) and the ``excess`` error of the first over the best. A
    series too short for an origin has NULL errors. NULL is a series key too.
    """
    errors = origin_errors(series, [key], window, numeric.GRID_MODELS)
    names = [name for name, _, _ in numeric.GRID_MODELS]
    maes = [f"mae_{name}" for name in names]
    measured = errors.groupBy(F.col(key).alias("_key")).agg(
        F.countDistinct("origin").alias("origins"),
        *[F.avg(F.when(F.col("model") == name, F.col("abs_error"))).alias(mae) for name, mae in zip(names, maes)],
    )
    first = first_success_forecast(series, [key]).select(key, F.col("model").alias("first_model"))
    found = first.join(measured, first[key].eqNullSafe(measured["_key"]), "left")
    least = F.least(*maes)
    best = F.coalesce(*[F.when(F.col(mae) == least, name) for name, mae in zip(names, maes)])
    chosen = F.coalesce(*[F.when(F.col("first_model") == name, F.col(mae)) for name, mae in zip(names, maes)])
    return found.select(
        key, F.coalesce("origins", F.lit(0).cast("long")).alias("origins"), *maes, "first_model",
        best.alias("best_model"), (chosen - least).alias("excess"),
    )
