"""Column expressions shared by the loads, reports and models.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside whole-stage code generation with no Python on the rows.
"""

from dealstar.functions.text import (
    product_tokens,
    resolve_id,
    trim_unicode,
)
from dealstar.functions.times import (
    batch_date_of,
    calendar_key,
    day_name,
    month_name,
    parse_extract_time,
    sunday_week,
    valid_extract_time,
    weekday_monday0,
)
from dealstar.functions.values import clean_money, nan_to_null

__all__ = [
    "batch_date_of",
    "calendar_key",
    "clean_money",
    "day_name",
    "month_name",
    "nan_to_null",
    "parse_extract_time",
    "product_tokens",
    "resolve_id",
    "sunday_week",
    "trim_unicode",
    "valid_extract_time",
    "weekday_monday0",
]
