"""Least-squares linear trend plus weekday effects, solved with aggregates.

The model ``y_t = a + b t + c_w(t)`` with one effect per weekday is the
fixed-effects regression: the slope is the pooled within-weekday slope

    b = sum_w sum_{t in w} (t - tbar_w)(y_t - ybar_w) / sum_w sum_{t in w} (t - tbar_w)^2

and the fitted value at day t of weekday w is ``ybar_w + b (t - tbar_w)``,
whichever weekday is the reference. Two grouped passes (means, then centred
sums) give it exactly, distributed like any aggregate, with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.functions import weekday_monday0
from dealstar.operators.series import series_positions

MIN_DAYS = 9


def trend_weekday(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Next-day forecast ``keys..., ds, yhat`` (floored at 0) for series of >= 9 days."""
    keys = list(keys)
    pos = series_positions(series, keys).withColumn("w", weekday_monday0(F.col("ds")))
    group = [*keys, "w"] if keys else ["w"]
    by_day = Window.partitionBy(*group) if keys else Window.partitionBy("w")
    centred = pos.select(
        *keys,
        "ds",
        "w",
        "t",
        "y",
        (F.col("t") - F.avg("t").over(by_day)).alias("_dt"),
        (F.col("y") - F.avg("y").over(by_day)).alias("_dy"),
    )
    per_series = centred.groupBy(*keys).agg(
        F.sum(F.col("_dt") * F.col("_dy")).alias("_sxy"),
        F.sum(F.col("_dt") * F.col("_dt")).alias("_sxx"),
        F.count(F.lit(1)).alias("_n"),
        F.max("ds").alias("_last"),
    )
    per_series = per_series.where(F.col("_n") >= MIN_DAYS).select(
        *keys,
        (F.col("_sxy") / F.col("_sxx")).alias("_slope"),
        "_n",
        F.date_add("_last", 1).alias("ds"),
    )
    means = pos.groupBy(*group).agg(F.avg("t").alias("_tbar"), F.avg("y").alias("_ybar"))
    target = per_series.withColumn("w", weekday_monday0(F.col("ds")))
    fitted = target.join(means, group)
    yhat = F.col("_ybar") + F.col("_slope") * (F.col("_n").cast("double") - F.col("_tbar"))
    return fitted.select(*keys, "ds", F.when(yhat < 0, F.lit(0.0)).otherwise(yhat).alias("yhat"))
