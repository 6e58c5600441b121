"""Naming rows of a table without a unique id."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column that, with ``doc_id``, names a document: rows equal in both are one document.
ROW_HASH = "__row_hash"


def with_row_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW_HASH, F.xxhash64("doc_id", "text"))


def same_row(left: str, right: str) -> Column:
    """Join condition between two aliased tables; null ids equal each other."""
    return (F.col(f"{left}.{ROW_HASH}") == F.col(f"{right}.{ROW_HASH}")) & F.col(f"{left}.doc_id").eqNullSafe(
        F.col(f"{right}.doc_id")
    )


def carries_columns(*read: str):
    """Let an operator on documents see only the columns that it reads.

    All others pass through under names of their own, so they can't clash with
    the operator's. A result takes the place of an input column with its name.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            inside = {c: c if c in read else f"carried_{i}" for i, c in enumerate(docs.columns)}
            found = operator(docs.toDF(*inside.values()), *args, **options)
            added = [c for c in found.columns if c not in inside.values()]
            kept = [F.col(name).alias(c) for c, name in inside.items() if c not in added]
            return found.select(*kept, *added)

        return run

    return wrap
