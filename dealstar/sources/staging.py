"""The staging table on Parquet: write, reread and per-batch reads.

Staging is partitioned by ``ingestion_date``, so its folders grow with the days
covered and not with the workbooks, of which every team drops one a day.
Staging a workbook again replaces its rows instead of duplicating them; the
other workbooks of its date are carried over, other dates are untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar import schemas
from dealstar.session import ensure_checkpoint_dir, table_exists


def write_staging(staging: DataFrame, path: str, mode: str = "replace") -> None:
    """Write staging rows partitioned by ``ingestion_date``.

    ``mode='replace'`` (the default) replaces the workbooks present, so staging
    one again doesn't duplicate it; ``mode='append'`` adds the rows as they
    are. Rows are dealt by date first, so each task writes few dates; adaptive
    execution sizes the partitions to the data and splits a large date. Unlike
    ranges, this needs no pass of its own over the rows. Within a date the rows
    keep no order; ``staging_raw_id`` tells each one's place.
    """
    rows = staging.select(*schemas.STAGING_COLUMNS)
    if mode != "append" and table_exists(staging.sparkSession, path):
        rows = rows.unionByName(_other_workbooks(rows, path))
    (
        rows.hint("rebalance", "ingestion_date")
        .write.mode("append" if mode == "append" else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(path)
    )


def _other_workbooks(rows: DataFrame, path: str) -> DataFrame:
    """What the table at ``path`` holds for the dates of ``rows`` from workbooks not
    among them, kept aside so that these dates can be overwritten."""
    books = materialize(rows.select("ingestion_date", "source_file").distinct(), "workbooks")
    dates = [r[0] for r in books.select("ingestion_date").distinct().collect()]
    stored = read_staging(rows.sparkSession, path).where(F.col("ingestion_date").isin(dates))
    return materialize(stored.join(books, ["ingestion_date", "source_file"], "left_anti"), "kept-workbooks")


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table with its explicit schema (the date comes from the folders)."""
    data_fields = [f for f in schemas.STAGING.fields if f.name != "ingestion_date"]
    schema = T.StructType(data_fields + [schemas.STAGING["ingestion_date"]])
    return spark.read.schema(schema).parquet(path).select(*schemas.STAGING_COLUMNS)


def read_batch(spark: SparkSession, path: str, ingestion_date) -> DataFrame:
    """One batch of staging; the date filter prunes every other partition."""
    return read_staging(spark, path).where(
        F.col("ingestion_date") == F.lit(str(ingestion_date)).cast("date")
    )


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, inside the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"dealstar-{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and read it back.

    Later plans read only the columns they need and no longer recompute its
    lineage; sorting by ``sort_by`` inside files lets filters on those
    columns skip row groups.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
