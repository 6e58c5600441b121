"""Numeric cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealstar.schemas import MONEY


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons behave as in SQL (NaN > 0 is true in Spark)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_money(c: Column | str) -> Column:
    """Double cell -> decimal(18,2), rounded half away from zero; NaN and NULL give NULL."""
    return nan_to_null(c).try_cast(MONEY)
