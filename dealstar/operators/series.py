"""Daily series: won history, gap-free daily sums and future dates.

A series is a long DataFrame ``(keys..., ds, y)`` with one row per day from
the series' first to its last observed day; ``keys=()`` is the single series
of all revenue. Values are summed exactly in decimal, then given as doubles,
so totals don't depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread(df: DataFrame, keys: Sequence) -> DataFrame:
    """Hash-partition by the group keys into a fixed number of partitions.

    Series are small but their fits are CPU-heavy, and a row per series can
    become a row per day; without an explicit count, adaptive execution would
    coalesce the tiny shuffle into one task that does it all.
    Grouping by the same keys reuses this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, 1), *keys)


def won_history(facts: DataFrame) -> DataFrame:
    """Facts with a win date and a positive value: the revenue forecasts train on."""
    return facts.where(F.col("Won_Time").isNotNull() & (F.col("Deal_Value") > 0))


def daily_series(
    df: DataFrame,
    time_col: str = "Won_Time",
    value_col: str = "Deal_Value",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Gap-free daily sums per key: ``keys..., ds, y``.

    Days between a series' first and last observation without rows get 0; a
    series without rows is absent. NULL keys form a series of their own.
    """
    keys = list(keys)
    sums = df.groupBy(*keys, F.to_date(time_col).alias("ds")).agg(
        F.sum(value_col).alias("_sum")
    )
    spans = sums.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    if keys:
        spans = spread(spans, keys)
    days = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("ds"))
    if keys:
        s = sums.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("ds").alias("_ds"), "_sum")
        cond = days["ds"] == s["_ds"]
        for k in keys:
            cond = cond & days[k].eqNullSafe(s[f"_k_{k}"])
        joined = days.join(s, cond, "left")
    else:
        joined = days.join(sums, "ds", "left")
    return joined.select(
        *keys,
        "ds",
        F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias("y"),
    )


def series_positions(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``t``, the 0-based day index within each series (days since its first day).

    The window spans one series, whose length is bounded by its number of days.
    """
    keys = list(keys) or [F.lit(0)]
    first = F.min("ds").over(Window.partitionBy(*keys))
    return series.withColumn("t", F.datediff(F.col("ds"), first).cast("long"))
