"""Additive Holt-Winters with a weekly season.

Start: ``l`` is the mean of days 1-7, ``b`` is (mean of days 8-14 - l) / 7 and
the seasonal term of day i <= 7 is ``y_i - l``. For every day t, with ``s``
the latest term of t's weekday slot::

    l' = a (y_t - s) + (1 - a)(l + b)
    b' = g_b (l' - l) + (1 - g_b) b
    s' = g (y_t - l - b) + (1 - g) s

and the forecast for day n + k is ``l + k b + s`` of that day's slot.

Two implementations share these equations:

- ``holt_winters_fixed`` evaluates them inside the JVM with ``aggregate`` over
  each series' day array, so forecasting thousands of series needs no Python.
- ``run`` / ``fit`` evaluate them in NumPy, vectorised over many parameter
  sets at once, for the least-squares parameter search in ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON = 7
MIN_DAYS = 2 * SEASON

# Default smoothing parameters of the fixed-parameter forecast.
ALPHA, BETA, GAMMA = 0.3, 0.05, 0.1


def _series_arrays(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: ``keys..., last_ds, ys`` (values in day order)."""
    grouped = series.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("_days")
    )
    return grouped.select(
        *keys,
        F.element_at("_days", -1)["ds"].alias("last_ds"),
        F.transform("_days", lambda d: d["y"]).alias("ys"),
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(SEASON))


def _initial_state(ys: Column) -> Column:
    level = _mean(F.slice(ys, 1, SEASON))
    trend = (_mean(F.slice(ys, SEASON + 1, SEASON)) - level) / F.lit(float(SEASON))
    season = F.transform(F.slice(ys, 1, SEASON), lambda x: x - level)
    return F.struct(
        level.alias("l"),
        trend.alias("b"),
        season.alias("s"),
        F.array().cast("array<double>").alias("p"),
    )


def _state_after(
    ys: Column,
    alpha: float,
    beta: float,
    gamma: float,
    record_from: Column | None = None,
) -> Column:
    """Struct ``(l, b, s, p)`` after all days; ``p`` holds the one-step
    predictions ``l + b + s`` made before each day index >= ``record_from``."""
    a, b_, g = F.lit(alpha), F.lit(beta), F.lit(gamma)
    one_a, one_b, one_g = F.lit(1.0 - alpha), F.lit(1.0 - beta), F.lit(1.0 - gamma)

    def step(acc: Column, i: Column) -> Column:
        y = F.element_at(ys, i + 1)
        pos = i % SEASON
        s_old = F.element_at(acc["s"], pos + 1)
        l_new = a * (y - s_old) + one_a * (acc["l"] + acc["b"])
        b_new = b_ * (l_new - acc["l"]) + one_b * acc["b"]
        s_new = g * (y - acc["l"] - acc["b"]) + one_g * s_old
        season = F.transform(acc["s"], lambda x, j: F.when(j == pos, s_new).otherwise(x))
        preds = acc["p"]
        if record_from is not None:
            pred = acc["l"] + acc["b"] + s_old
            preds = F.when(i >= record_from, F.array_append(preds, pred)).otherwise(preds)
        return F.struct(l_new.alias("l"), b_new.alias("b"), season.alias("s"), preds.alias("p"))

    days = F.sequence(F.lit(0), F.size(ys) - 1)
    return F.aggregate(days, _initial_state(ys), step)


def holt_winters_fixed(
    series: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = ALPHA,
    beta: float = BETA,
    gamma: float = GAMMA,
    horizon: int = 1,
) -> DataFrame:
    """Forecast ``horizon`` days after each series with fixed parameters.

    Returns ``keys..., ds, yhat`` with ``yhat`` floored at 0; series with
    fewer than 14 days give no rows. One row per series reaches the
    aggregate, holding that series' day values in order.
    """
    keys = list(keys)
    arrays = _series_arrays(series, keys).where(F.size("ys") >= MIN_DAYS)
    state = arrays.select(
        *keys, "last_ds", F.size("ys").alias("_n"), _state_after(F.col("ys"), alpha, beta, gamma).alias("_st")
    )
    ahead = state.select(*keys, "last_ds", "_n", "_st", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    slot = (F.col("_n") + F.col("_k") - 1) % SEASON
    yhat = (
        F.col("_st.l")
        + F.col("_k").cast("double") * F.col("_st.b")
        + F.element_at(F.col("_st.s"), slot + 1)
    )
    return ahead.select(
        *keys,
        F.date_add("last_ds", F.col("_k")).alias("ds"),
        F.when(yhat < 0, F.lit(0.0)).otherwise(yhat).alias("yhat"),
    )


def holt_winters_backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    window: int = 28,
    alpha: float = ALPHA,
    beta: float = BETA,
    gamma: float = GAMMA,
) -> DataFrame:
    """Rolling-origin one-day-ahead forecasts over the last ``window`` days.

    For each origin day o (1-based) with o >= 14, o < n and o among the last
    ``window`` days, the forecast made from days 1..o for day o + 1 is the
    one-step prediction the recursion makes just before day o + 1, so one pass
    over the series yields every origin. Returns ``keys..., origin, ds, yhat,
    y, abs_error``.
    """
    keys = list(keys)
    arrays = _series_arrays(series, keys).where(F.size("ys") >= MIN_DAYS + 1)
    n = F.size("ys")
    first_origin = F.greatest(F.lit(MIN_DAYS), n - F.lit(window) + 1)
    st = arrays.select(
        *keys,
        "last_ds",
        "ys",
        first_origin.alias("_o1"),
        _state_after(F.col("ys"), alpha, beta, gamma, record_from=first_origin).alias("_st"),
    )
    rows = st.select(*keys, "last_ds", "ys", "_o1", F.posexplode("_st.p").alias("_j", "_pred"))
    n2 = F.size("ys")
    origin_idx = F.col("_o1") + F.col("_j")  # 1-based origin day o; forecast day o + 1
    yhat = F.when(F.col("_pred") < 0, F.lit(0.0)).otherwise(F.col("_pred"))
    actual = F.element_at("ys", origin_idx + 1)
    return rows.select(
        *keys,
        F.date_sub("last_ds", n2 - origin_idx).alias("origin"),
        F.date_sub("last_ds", n2 - origin_idx - 1).alias("ds"),
        yhat.alias("yhat"),
        actual.alias("y"),
        F.abs(yhat - actual).alias("abs_error"),
    )


# --- NumPy twin, vectorised over parameter sets -------------------------------


def run(y: np.ndarray, alpha, beta, gamma):
    """Run the recursion for arrays of parameters; returns (l, b, s, sse).

    ``sse`` sums the squared one-step errors ``y_t - (l + b + s)`` taken
    before each update.
    """
    y = np.asarray(y, dtype=float)
    alpha = np.atleast_1d(np.asarray(alpha, dtype=float))
    beta = np.atleast_1d(np.asarray(beta, dtype=float))
    gamma = np.atleast_1d(np.asarray(gamma, dtype=float))
    p = max(alpha.size, beta.size, gamma.size)
    level0 = sum(float(v) for v in y[:SEASON]) / SEASON
    trend0 = (sum(float(v) for v in y[SEASON : 2 * SEASON]) / SEASON - level0) / SEASON
    level = np.full(p, level0)
    trend = np.full(p, trend0)
    season = np.tile(np.array([float(v) - level0 for v in y[:SEASON]]), (p, 1))
    sse = np.zeros(p)
    one_a, one_b, one_g = 1.0 - alpha, 1.0 - beta, 1.0 - gamma
    for t in range(y.size):
        pos = t % SEASON
        s_old = season[:, pos].copy()
        err = y[t] - (level + trend + s_old)
        sse += err * err
        l_new = alpha * (y[t] - s_old) + one_a * (level + trend)
        b_new = beta * (l_new - level) + one_b * trend
        season[:, pos] = gamma * (y[t] - level - trend) + one_g * s_old
        level, trend = l_new, b_new
    return level, trend, season, sse


def forecast_from(level, trend, season, n: int, horizon: int) -> np.ndarray:
    """Forecasts for days n+1..n+horizon (shape (P, horizon)), not floored."""
    ks = np.arange(1, horizon + 1)
    slots = (n + ks - 1) % SEASON
    return level[:, None] + ks[None, :] * trend[:, None] + season[:, slots]


def fit(y: np.ndarray, grid_step: float = 0.05, refine: int = 2):
    """Least one-step SSE parameters in [0, 1]^3: a full grid, then finer local grids.

    Returns ``(alpha, beta, gamma, sse)``. The result is never worse than the
    best point of the 0.05 grid.
    """
    axis = np.round(np.arange(0.0, 1.0 + 1e-9, grid_step), 10)
    a, b, g = (m.ravel() for m in np.meshgrid(axis, axis, axis, indexing="ij"))
    _, _, _, sse = run(y, a, b, g)
    best = int(np.argmin(sse))
    cur = (a[best], b[best], g[best], sse[best])
    step = grid_step
    for _ in range(refine):
        step = step / 5.0
        offsets = step * np.arange(-5, 6)
        local = [np.unique(np.clip(np.round(c + offsets, 12), 0.0, 1.0)) for c in cur[:3]]
        la, lb, lg = (m.ravel() for m in np.meshgrid(*local, indexing="ij"))
        _, _, _, lsse = run(y, la, lb, lg)
        i = int(np.argmin(lsse))
        if lsse[i] < cur[3]:
            cur = (la[i], lb[i], lg[i], lsse[i])
    return float(cur[0]), float(cur[1]), float(cur[2]), float(cur[3])
