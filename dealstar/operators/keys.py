"""Key primitives: first version per natural key, unseen rows and dense surrogate keys.

Insert-only loads keep the first version of each natural key. Over any set of
batches loaded in date order that is a closed form: the key's earliest batch,
and within it the row with the highest ``staging_raw_id`` (ties to the
greatest ``source_file``). ``first_version`` computes it as a single ``max``
over an ordering struct, which Spark aggregates partially on the map side, so
a natural key holding a third of all rows costs one pre-aggregated row per
task instead of one oversized group.

``dense_keys`` numbers rows 1, 2, ... in a total order without funnelling the
rows through one task: it range-partitions by the order, numbers rows inside
each partition and adds the counts of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar.session import ensure_checkpoint_dir

_ORDER = "_order"


def first_version(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    batch_col: str = "ingestion_date",
    row_col: str = "staging_raw_id",
    file_col: str = "source_file",
    first_batch_col: str = "first_batch",
) -> DataFrame:
    """One row per key: ``payload`` of its first-batch row with the highest
    row position (ties to the greatest file name), plus ``first_batch_col``.
    Batches go by date or by a number.

    Equivalent to ``row_number() over (partition by keys order by batch,
    row desc, file desc) = 1`` but computed by a partial aggregate, which does
    not gather a hot key's rows into one task.
    """
    dated = df.schema[batch_col].dataType == T.DateType()
    batch = F.unix_date(batch_col) if dated else F.col(batch_col)
    ordering = F.struct(
        (-batch).alias("_neg_batch"),
        F.col(row_col).alias("_row"),
        F.col(file_col).alias("_file"),
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(ordering).alias(_ORDER))
    first = -F.col(f"{_ORDER}._neg_batch")
    return best.select(
        *keys,
        (F.date_from_unix_date(first) if dated else first).alias(first_batch_col),
        *[F.col(f"{_ORDER}.{c}").alias(c) for c in payload],
    )


def unseen(new: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing`` (NOT EXISTS as an anti join)."""
    if existing is None:
        return new
    return new.join(existing.select(*keys), list(keys), "left_anti")


def max_key(existing: DataFrame | None, key_col: str) -> int:
    """Highest surrogate key in use, 0 for an empty or absent table."""
    if existing is None:
        return 0
    value = existing.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_col: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` must be a total order (unique per row) for the keys to be
    repeatable. The rows are range-partitioned and sorted inside partitions;
    a row's rank is its position inside its partition plus the row counts of
    the partitions before it, so no step holds more than one partition. The
    sorted rows are checkpointed first, so the counts and the numbering read
    the same partitions even if tasks are retried. Only the row count of each
    partition reaches the driver (one number per partition, as
    ``RDD.zipWithIndex`` does); the offsets go back as a broadcast table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, adaptive execution coalesces the range
    # partitions to the data size; it merges only adjacent ranges, so the
    # partitions stay in key order.
    ranged = (
        df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    )
    ordered = (
        ranged.sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = sorted(
        (r[0], r[1]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1))).collect()
    )
    offsets, before = [], 0
    for part, rows in counts:
        offsets.append((part, before))
        before += rows
    table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _before long")
    numbered = ordered.join(F.broadcast(table), "_part")
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's position inside the partition in the lower 33.
    inside = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    key = F.lit(start) + F.col("_before") + inside + F.lit(1)
    return numbered.withColumn(key_col, key.cast("long")).drop("_part", "_pos", "_before")

