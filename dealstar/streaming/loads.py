"""Streaming loads: the earliest win report per deal, and deal facts.

Outputs go through ``foreachBatch`` into a ``batch_id=N`` partition with
dynamic overwrite, so a batch replayed after a failure rewrites the same
partition instead of adding to it; the streaming checkpoint records which
batches are done. Win reports and facts use Spark's streaming aggregation state;
only the dimension loads read what earlier batches wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealstar import schemas
from dealstar.functions import resolve_id
from dealstar.operators import warehouse as W
from dealstar.session import table_exists
from dealstar.sources.extracts import stage_rows


def _prior(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """State written by earlier micro-batches (a replayed batch ignores its own output)."""
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") != batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# --- daily revenue of reported wins --------------------------------------------


REPORT_ORDER = ["landed_at", "source_file", "staging_raw_id"]


def win_reports(staged: DataFrame) -> DataFrame:
    """Staged rows that report a win: a deal, a win time and a positive value."""
    return staged.where(
        F.col("Deal_ID").isNotNull() & F.col("Won_Time").isNotNull() & (F.col("Deal_Value") > 0)
    )


def earliest_reports(rows: DataFrame) -> DataFrame:
    """Streaming per-deal aggregate: each deal's earliest win report so far.

    Spark keeps one state row per deal in its state store and, in update
    mode, emits a deal again only when an earlier report arrives, so totals
    don't depend on how arrivals are grouped into micro-batches.
    """
    reports = win_reports(stage_rows(rows, keep=("landed_at",)))
    first = F.min(F.struct(*[F.col(c) for c in REPORT_ORDER], "Won_Time", "Deal_Value"))
    return reports.groupBy("Deal_ID").agg(first.alias("r"))


def record_batch(state_path: str):
    """``foreachBatch`` sink writing each micro-batch's updated deals under its id,
    so a replayed batch rewrites its own output instead of adding to it."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, state_path, batch_id)

    return apply


def start_won_revenue_stream(rows: DataFrame, state_path: str, checkpoint: str, available_now: bool = False):
    """Maintain the earliest win report per deal from a stream of workbook rows."""
    writer = (
        earliest_reports(rows)
        .writeStream.outputMode("update")
        .foreachBatch(record_batch(state_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_won_revenue(spark: SparkSession, state_path: str) -> DataFrame:
    """``ds, y, deals`` from the recorded reports: each deal once, at its earliest report."""
    if not table_exists(spark, state_path):
        return spark.createDataFrame([], "ds date, y double, deals long")
    per_deal = spark.read.parquet(state_path).groupBy("Deal_ID").agg(F.min("r").alias("r"))
    return per_deal.groupBy(F.to_date("r.Won_Time").alias("ds")).agg(
        F.sum("r.Deal_Value").cast("double").alias("y"), F.count(F.lit(1)).alias("deals")
    )


# --- deal facts as workbooks arrive ----------------------------------------------


DEAL_FIELDS = ["Product_Amount", "Product_Quantity", "Deal_Value", "Won_Time", "Deal_Created_Date", "Lost_Reason",
               "Owner_Id", "Status_Id", "Organization_ID"]


def first_deal_rows(rows: DataFrame) -> DataFrame:
    """Streaming per-deal aggregate: the row that makes each deal's fact.

    That is the last row about the deal in the first workbook to arrive with it.
    Spark keeps it in its state store. A deal comes out when it is first seen,
    and again only if the rows that decide its fact arrive in a later
    micro-batch, as when a large workbook is read in pieces. So no batch reads
    earlier facts, and the facts don't depend on how arrivals are grouped.
    """
    # Spark gives all of a micro-batch one current time, also when it is repeated
    now = F.current_timestamp()
    staged = stage_rows(rows, keep=("landed_at",)).where(F.col("Deal_ID").isNotNull()).withColumn("seen", now)
    order = ["landed_at", "ingestion_date", "source_file", (-F.col("staging_raw_id")).alias("from_end")]
    first = F.min(F.struct(*order, *DEAL_FIELDS, "seen"))
    return staged.groupBy("Deal_ID").agg(first.alias("f")).where(F.col("f.seen") == now)


def dimension_batch(root: str):
    """``foreachBatch`` function maintaining the dimensions under ``root`` by the
    usual insert-only rules."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = stage_rows(batch, keep=("landed_at",)).checkpoint(eager=True)
        for name, load in [
            ("owners", W.new_owner_rows),
            ("statuses", W.new_status_rows),
            ("organizations", W.new_organization_rows),
        ]:
            path = os.path.join(root, name)
            prior = _prior(batch.sparkSession, path, batch_id)
            _write_batch(load(staged, prior.drop("batch_id") if prior is not None else None), path, batch_id)

    return apply


def start_fact_stream(rows: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> list[StreamingQuery]:
    """Maintain dimensions and deal facts under ``root`` from a stream of workbook rows."""
    writers = [
        rows.writeStream.foreachBatch(dimension_batch(root))
        .option("checkpointLocation", os.path.join(checkpoint, "dimensions")),
        first_deal_rows(rows)
        .writeStream.outputMode("update")
        .foreachBatch(record_batch(os.path.join(root, "deals")))
        .option("checkpointLocation", os.path.join(checkpoint, "deals")),
    ]
    return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]


def deal_key(deal: Column) -> Column:
    """Positive key of a deal, different for each deal number within 62 bits.

    It follows from the number alone: no lookup, and the same after any restart.
    """
    return F.when(deal >= 0, F.shiftleft(deal, 1) + 1).otherwise(F.shiftleft(-deal, 1))


def deal_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table that the stream has built so far, one row per deal.

    An id that isn't in its dimension, or not yet, gives key -1.
    """
    path = os.path.join(root, "deals")
    if not table_exists(spark, path):
        return spark.createDataFrame([], schemas.FACT_DDL)
    facts = spark.read.parquet(path).groupBy("Deal_ID").agg(F.min("f").alias("f")).select("Deal_ID", "f.*")
    for table, id_col, nk, sk, out in [
        ("organizations", "Organization_ID", "Organization_ID_NK", "Organization_ID_SK_PK", "Organization_SK"),
        ("owners", "Owner_Id", "Owner_ID_NK", "Owner_ID_SK_PK", "Owner_ID_FK"),
        ("statuses", "Status_Id", "Status_ID_NK", "Status_ID_SK_PK", "Status_ID_FK"),
    ]:
        unknown = F.lit(-1).cast("long")
        if table_exists(spark, os.path.join(root, table)):
            dim = spark.read.parquet(os.path.join(root, table)).select(nk, sk)
            facts = facts.join(dim, resolve_id(id_col) == F.col(nk), "left").withColumn(out, F.coalesce(sk, unknown))
        else:
            facts = facts.withColumn(out, unknown)
    created = F.to_date("Deal_Created_Date")
    return facts.select(
        deal_key(F.col("Deal_ID")).alias("Deal_ID_SK_PK"),
        F.col("Deal_ID").alias("Deal_ID_NK"),
        "Product_Amount",
        "Product_Quantity",
        "Deal_Value",
        F.to_date("Won_Time").alias("Won_Time"),
        created.alias("Deal_Created_Date"),
        "Lost_Reason",
        "Organization_SK",
        "Owner_ID_FK",
        "Status_ID_FK",
        W.created_date_key(created, F.col("ingestion_date")).alias("Date_FK"),
    )
