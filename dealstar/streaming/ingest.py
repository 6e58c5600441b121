"""Stream decoded workbook rows into staging as workbooks land.

Staging rows go to a Parquet file sink partitioned by ``ingestion_date``;
rows of badly named workbooks go to a quarantine sink beside it. File sinks
commit each micro-batch through their metadata log together with the source
offsets in the checkpoint, so after a restart every row is staged exactly
once, whatever the grouping of arrivals into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealstar import schemas
from dealstar.sources.extracts import rejected_rows, stage_rows


def read_landing(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Decoded workbook rows as a stream over the files landing in ``path``, a
    folder or a pattern, oldest files first."""
    reader = spark.readStream.schema(schemas.DEAL_ROWS).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start_staging_stream(
    rows: DataFrame, staging_path: str, quarantine_path: str, checkpoint_root: str, available_now: bool = False
) -> list[StreamingQuery]:
    """Start the staging and quarantine sinks; returns both running queries."""
    queries = []
    for df, path, name, parts in [
        # each task writes few dates, and a date with many workbooks still spreads over tasks
        (
            stage_rows(rows).repartitionByRange("ingestion_date", "source_file"),
            staging_path, "staging", ["ingestion_date"],
        ),
        (rejected_rows(rows), quarantine_path, "quarantine", []),
    ]:
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(checkpoint_root, name))
            .outputMode("append")
        )
        if parts:
            writer = writer.partitionBy(*parts)
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start(path))
    return queries


def read_streamed_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """Committed staging rows of the file sink, in the staging schema."""
    return spark.read.parquet(staging_path).select(*schemas.STAGING_COLUMNS)
