"""Shared inputs of the published jobs: the extract tables and the warehouse
derived from them.

A tables folder holds one Parquet dataset per table (``deal_rows.parquet``,
``extract_files.parquet``, ``run_requests.parquet``, ...). The warehouse built
from a folder is kept per Spark application until its files change, so the
reports of one session share one build.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.plans.pipeline import WarehousePaths, run_backlog
from dealstar.plans.warehouse import Warehouse, build_warehouse
from dealstar.sources.extracts import rejected_rows
from dealstar.sources.staging import read_staging, work_folder, write_staging
from dealstar.sources import (
    read_deal_rows,
    read_extract_files,
    read_run_requests,
    stage_rows,
)

_WAREHOUSES: dict[tuple, Warehouse] = {}
_STAGING: dict[tuple, WarehousePaths] = {}
_FOLDERS: dict[tuple, str] = {}
_REQUESTED: dict[tuple, tuple[WarehousePaths, DataFrame]] = {}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def deal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_deal_rows(spark, table_path(tables_dir, "deal_rows"))


def extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_extract_files(spark, table_path(tables_dir, "extract_files"))


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_run_requests(spark, table_path(tables_dir, "run_requests"))


def _version(spark: SparkSession, tables_dir: str, *tables: str) -> tuple:
    """Names what a folder's tables (the deal rows by default) are now: their files, sizes and times."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(tables_dir, name) for name in tables or ("deal_rows",)])
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    return (spark.sparkContext.applicationId, tables_dir, *files.agg(F.count("file"), F.bit_xor("file")).first())


def output_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where this application keeps the tables that jobs write for a tables folder."""
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _FOLDERS:
        _FOLDERS[key] = work_folder(spark, "warehouse")
    return _FOLDERS[key]


def staged_tables(spark: SparkSession, tables_dir: str) -> WarehousePaths:
    """Where the folder's staging lies, and the tables that jobs write beside it.

    Staging is written once per state of the input, partitioned by date and
    workbook, with the rows of badly named workbooks under ``rejected``.
    """
    key = _version(spark, tables_dir)
    if key not in _STAGING:
        paths = WarehousePaths(work_folder(spark, "staging"))
        rows = deal_rows(spark, tables_dir)
        write_staging(stage_rows(rows), paths.staging)
        rejected_rows(rows).write.mode("overwrite").parquet(os.path.join(paths.root, "rejected"))
        _STAGING[key] = paths
    return _STAGING[key]


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of every well-named workbook in the folder."""
    return read_staging(spark, staged_tables(spark, tables_dir).staging)


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse after loading every batch of the folder, built once per state of the input."""
    key = _version(spark, tables_dir)
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = build_warehouse(staging(spark, tables_dir))
    return _WAREHOUSES[key]


def requested_runs(spark: SparkSession, tables_dir: str) -> tuple[WarehousePaths, DataFrame]:
    """The warehouse that the folder's run requests leave, and their outcomes;
    applied once per state of the input."""
    key = _version(spark, tables_dir, "deal_rows", "extract_files", "run_requests")
    if key not in _REQUESTED:
        paths = WarehousePaths(work_folder(spark, "daily-runs"))
        tables = run_requests(spark, tables_dir), extract_files(spark, tables_dir), deal_rows(spark, tables_dir)
        _REQUESTED[key] = paths, run_backlog(spark, *tables, paths.root, include_batch=True)
    return _REQUESTED[key]
