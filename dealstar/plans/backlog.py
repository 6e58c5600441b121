"""Load a backlog of undecoded workbook files and account for every file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.functions import batch_date_of
from dealstar.operators.keys import first_version
from dealstar.plans.pipeline import WarehousePaths, write_warehouse
from dealstar.sources.extracts import stage_rows
from dealstar.sources.staging import materialize, read_staging, write_staging
from dealstar.sources.workbooks import decode_files


def load_backlog(files: DataFrame, warehouse_root: str) -> DataFrame:
    """Decode workbook files, stage their rows and fill the warehouse under
    ``warehouse_root``; returns what each file brought.

    ``files`` has ``path, modificationTime, content``. Per file, ``outcome`` is
    'unreadable' (cut short or no workbook), 'bad_name', 'empty' (no data rows)
    or 'loaded'; then follow its staged rows, the facts copied from it and the
    won value of those. Unreadable and badly named files are listed under
    ``set_aside``. Loading the same files again replaces every table by its equal.
    """
    spark = files.sparkSession
    paths = WarehousePaths(warehouse_root)
    decoded = materialize(decode_files(files), "decoded")
    write_staging(stage_rows(decoded.where("file_row > 0")), paths.staging)
    staging = read_staging(spark, paths.staging)
    write_warehouse(staging, paths)

    rows = decoded.groupBy("source_file").agg(F.count_if(F.col("file_row") > 0).alias("rows"))
    deals = staging.where(F.col("Deal_ID").isNotNull())
    # the rows that the facts were copied from, by the same rule
    origins = first_version(deals, ["Deal_ID"], ["source_file", "Won_Time", "Deal_Value"])
    won = F.col("Won_Time").isNotNull() & (F.col("Deal_Value") > 0)
    facts = origins.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("new_facts"), F.sum(F.when(won, F.col("Deal_Value"))).alias("won_value")
    )
    outcome = (
        F.when(F.col("rows").isNull(), "unreadable")
        .when(batch_date_of("source_file").isNull(), "bad_name")
        .when(F.col("rows") == 0, "empty")
        .otherwise("loaded")
    )
    report = materialize(
        files.select(F.col("path").alias("source_file"))
        .join(rows, "source_file", "left")
        .join(facts, "source_file", "left")
        .withColumn("outcome", outcome)
        .select(
            "source_file",
            "outcome",
            F.when(F.col("outcome") == "loaded", F.col("rows")).otherwise(F.lit(0)).cast("long").alias("staged_rows"),
            F.coalesce("new_facts", F.lit(0)).cast("long").alias("new_facts"),
            F.coalesce("won_value", F.lit(0)).cast("decimal(38,2)").alias("won_value"),
        ),
        "backlog-report",
    )
    aside = report.where(F.col("outcome").isin("unreadable", "bad_name")).select("source_file", "outcome")
    aside.write.mode("overwrite").parquet(os.path.join(warehouse_root, "set_aside"))
    return report
