"""Warehouse jobs: staging and each star-schema table after all batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.jobs import common
from dealstar.plans.audits import batch_counts, table_row_counts
from dealstar.plans.backlog import load_backlog
from dealstar.plans.forecasting import read_forecasts
from dealstar.plans.pipeline import WarehousePaths, load_batch, stored_facts, stored_runs, write_warehouse
from dealstar.plans.recovery import recover_misnamed
from dealstar.plans.run_log import forecast_log
from dealstar.sources.staging import materialize
from dealstar.sources.workbooks import decode_workbooks


def ingest_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging: one row per row of a well-named workbook, times and money coerced."""
    return common.staging(spark, tables_dir).select(*schemas.STAGING_COLUMNS)


def load_dim_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner dimension after all batches."""
    return common.warehouse(spark, tables_dir).owners.select(*schemas.DIM_OWNERS_COLUMNS)


def load_dim_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal status dimension after all batches."""
    return common.warehouse(spark, tables_dir).statuses.select(*schemas.DIM_STATUS_COLUMNS)


def load_dim_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client organization dimension after all batches."""
    return common.warehouse(spark, tables_dir).organizations.select(
        *schemas.DIM_ORGANIZATIONS_COLUMNS
    )


def load_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension after all batches."""
    return common.warehouse(spark, tables_dir).products.select(*schemas.DIM_PRODUCTS_COLUMNS)


def load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar from 2020-01-01 to the latest batch date."""
    return common.warehouse(spark, tables_dir).calendar.select(*schemas.DIM_DATE_COLUMNS)


def load_fact_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal facts after all batches; each batch's row in the load log says how many
    staging rows it had."""
    paths = common.staged_tables(spark, tables_dir)
    batch_counts(common.staging(spark, tables_dir)).write.mode("overwrite").parquet(paths.batch_log)
    return common.warehouse(spark, tables_dir).facts.select(*schemas.FACT_COLUMNS)


def load_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal-product bridge after all batches."""
    return common.warehouse(spark, tables_dir).bridge.select(*schemas.BRIDGE_COLUMNS)


def warehouse_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each warehouse table, and facts with an unresolved key."""
    return table_row_counts(common.warehouse(spark, tables_dir))


def staging_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion date: staged rows, workbooks and the load's log line."""
    return batch_counts(common.staging(spark, tables_dir))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all run requests in the order they were made: stage each workbook, load
    the warehouse and store a forecast. Returns each request's outcome: bad date,
    missing file, loaded or reloaded, with the workbook's staged rows."""
    return common.requested_runs(spark, tables_dir)[1]


def daily_run_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deal facts that the run requests leave, each with the request that inserted it."""
    paths, _ = common.requested_runs(spark, tables_dir)
    facts = stored_facts(spark, paths).join(stored_runs(spark, paths).select("run", "request_id"), "run")
    return facts.select("Deal_ID_SK_PK", "Deal_ID_NK", "request_id", *schemas.FACT_COLUMNS[2:])


def daily_forecast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts added and forecast stored by each daily run, beside the revenue then recorded."""
    paths, _ = common.requested_runs(spark, tables_dir)
    forecasts = read_forecasts(spark, paths.forecasts)
    if forecasts is None:
        forecasts = spark.createDataFrame([], schemas.FORECAST_TABLE)
    return forecast_log(stored_runs(spark, paths), stored_facts(spark, paths), forecasts)


def load_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily increment: load the newest date into the stored warehouse of all
    earlier ones, and report each table's size before and the rows added.

    Only the date's partition of staging is read, and only what the stored tables
    lack is appended."""
    paths = common.staged_tables(spark, tables_dir)
    staging = common.staging(spark, tables_dir)
    latest = staging.agg(F.max("ingestion_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "ingestion_date date, table_name string, stored long, added long")
    built = write_warehouse(staging.where(F.col("ingestion_date") < latest), paths)
    before = table_row_counts(built).select("table_name", F.col("row_count").alias("stored"))
    before = materialize(before, "sizes")
    added = load_batch(spark, latest, paths)
    rows = spark.createDataFrame(list(added.items()), "table_name string, added long")
    return rows.join(before, "table_name").select(F.lit(latest).alias("ingestion_date"), "table_name", "stored", "added")


def recover_misnamed_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badly named workbooks and what became of them; those whose rows are nowhere
    else are added to a warehouse of all well-named ones."""
    paths = WarehousePaths(os.path.join(common.output_folder(spark, tables_dir), "recovery"))
    write_warehouse(common.staging(spark, tables_dir), paths)
    return recover_misnamed(common.extract_files(spark, tables_dir), common.deal_rows(spark, tables_dir), paths)


def _backlog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = spark.read.parquet(common.table_path(tables_dir, "workbook_files"))
    return files.select(F.col("source_file").alias("path"), F.col("landed_at").alias("modificationTime"), "content")


def load_workbook_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the undecoded workbook backlog into a warehouse of its own; per file, what it brought."""
    root = os.path.join(common.output_folder(spark, tables_dir), "backlog")
    return load_backlog(_backlog_files(spark, tables_dir), root)


def decode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every readable workbook of the undecoded backlog, in the extracts' schema."""
    return decode_workbooks(_backlog_files(spark, tables_dir))
