"""Current state per deal: the upsert alternative to the insert-only facts.

``current_deal_state`` gives each deal's latest row over any set of batches;
``merge_batch`` folds one more batch into a stored state (update matched
deals, insert new ones). Merging the batches one at a time in date order
gives the same rows as ``current_deal_state`` over all of them, and merging
the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.functions import resolve_id
from dealstar.session import table_exists
from dealstar.sources.staging import materialize

STATE_PAYLOAD = ["Status_ID", "Won_Time", "Deal_Value", "Owner_Id"]


def current_deal_state(staging: DataFrame) -> DataFrame:
    """One row per non-NULL ``Deal_ID``: its latest batch's row with the highest
    ``staging_raw_id`` (ties to the greatest ``source_file``), plus
    ``first_batch`` and the number of distinct batches it appears in."""
    rows = staging.where(F.col("Deal_ID").isNotNull()).withColumn(
        "Status_ID", resolve_id("Status_Id")
    )
    latest = F.max(
        F.struct(
            F.col("ingestion_date").alias("ingestion_date"),
            F.col("staging_raw_id").alias("_row"),
            F.col("source_file").alias("_file"),
            *[F.col(c).alias(c) for c in STATE_PAYLOAD],
        )
    )
    per_deal = rows.groupBy("Deal_ID").agg(
        latest.alias("_last"),
        F.min("ingestion_date").alias("first_batch"),
        F.countDistinct("ingestion_date").alias("batches"),
    )
    return per_deal.select(
        "Deal_ID",
        "_last.ingestion_date",
        "_last._row",
        "_last._file",
        *[F.col(f"_last.{c}").alias(c) for c in STATE_PAYLOAD],
        "first_batch",
        F.col("batches").cast("long").alias("batches"),
    )


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold one batch's staging rows into a stored current state.

    Batches are merged in date order; re-merging the latest batch is a no-op.
    ``batch`` may hold several dates if all are later than those merged before.
    """
    new = current_deal_state(batch)
    cur = current.alias("c")
    b = new.alias("b")
    joined = cur.join(b, F.col("c.Deal_ID") == F.col("b.Deal_ID"), "full_outer")
    newer = F.struct("b.ingestion_date", "b._row", "b._file") > F.struct(
        "c.ingestion_date", "c._row", "c._file"
    )
    take_b = F.col("c.Deal_ID").isNull() | (F.col("b.Deal_ID").isNotNull() & newer)
    cols = ["ingestion_date", "_row", "_file", *STATE_PAYLOAD]
    picked = [F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in cols]
    added = F.when(
        F.col("c.Deal_ID").isNotNull()
        & F.col("b.Deal_ID").isNotNull()
        & (F.col("b.ingestion_date") > F.col("c.ingestion_date")),
        F.col("b.batches"),
    ).otherwise(F.lit(0))
    return joined.select(
        F.coalesce("c.Deal_ID", "b.Deal_ID").alias("Deal_ID"),
        *picked,
        F.least("c.first_batch", "b.first_batch").alias("first_batch"),
        F.when(F.col("c.Deal_ID").isNull(), F.col("b.batches"))
        .otherwise(F.col("c.batches") + added)
        .cast("long")
        .alias("batches"),
    )


def merge_into(staging: DataFrame, path: str) -> DataFrame:
    """Merge the batches that are later than the stored state's into it: update
    known deals, insert new ones. Returns the stored state.

    Merging the same batches again changes nothing. The merged rows are written
    aside first, so the table is never read and replaced at once.
    """
    spark = staging.sparkSession
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        last = stored.agg(F.max("ingestion_date")).first()[0]
        later = staging if last is None else staging.where(F.col("ingestion_date") > last)
        if later.isEmpty():
            return stored
        merged = merge_batch(stored, later)
    else:
        merged = current_deal_state(staging)
    materialize(merged, "deal-state").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
