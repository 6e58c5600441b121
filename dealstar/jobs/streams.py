"""Streaming jobs over a tables folder: the extract table is read as a stream,
processed to the end (``availableNow``) and the committed result returned."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealstar.sources.staging import work_folder
from dealstar.streaming import ingest, loads


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    # the pattern makes the table a stream source whether it is one file or a folder of them
    return ingest.read_landing(spark, os.path.join(tables_dir, "deal_rows.parquet*"))


def stream_ingest_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built by the streaming ingest after the whole table has landed."""
    root = work_folder(spark, "stream-ingest")
    staging = os.path.join(root, "staging")
    for q in ingest.start_staging_stream(
        _landing(spark, tables_dir), staging, os.path.join(root, "quarantine"),
        os.path.join(root, "checkpoints"), available_now=True,
    ):
        q.awaitTermination()
    return ingest.read_streamed_staging(spark, staging)


def stream_daily_won_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue of reported wins, each deal once at its earliest report."""
    root = work_folder(spark, "stream-won")
    state = os.path.join(root, "reports")
    loads.start_won_revenue_stream(
        _landing(spark, tables_dir), state, os.path.join(root, "checkpoint"), available_now=True
    ).awaitTermination()
    return loads.daily_won_revenue(spark, state)


def stream_load_fact_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal facts maintained by the streaming load, each deal from its first-arriving workbook."""
    root = work_folder(spark, "stream-facts")
    tables = os.path.join(root, "tables")
    for q in loads.start_fact_stream(
        _landing(spark, tables_dir), tables, os.path.join(root, "checkpoints"), available_now=True
    ):
        q.awaitTermination()
    return loads.deal_facts(spark, tables)
