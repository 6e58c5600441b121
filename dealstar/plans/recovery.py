"""Recover workbooks that staging passed over because of their names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions import batch_date_of
from dealstar.plans.pipeline import WarehousePaths, load_rows
from dealstar.sources.extracts import stage_rows
from dealstar.sources.staging import materialize, write_staging

#: deals_YYYY-M-D.xlsx in any letter case, with an optional copy number.
LOOSE_NAME = r"(?i)^(?:.*/)?deals_([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?: \([0-9]+\))?\.xlsx$"


def loose_date_of(source_file: str) -> Column:
    """The date that a workbook's name was meant to give, or NULL."""
    text = F.regexp_extract(source_file, LOOSE_NAME, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-M-d"))


def _contents(deal_rows: DataFrame) -> DataFrame:
    """Per workbook its number of rows and a key that is equal for equal rows in any order."""
    cells = [F.col(c) for c in schemas.WORKBOOK_COLUMNS]
    # a hash passes over NULLs, so where they stand is hashed too
    blanks = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in schemas.WORKBOOK_COLUMNS])
    sums = [F.sum(F.xxhash64(*order).cast("decimal(38,0)")) for order in ((*cells, blanks), (blanks, *cells[::-1]))]
    return deal_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.array(*sums).alias("rows"))


def misnamed_workbooks(extract_files: DataFrame, deal_rows: DataFrame) -> DataFrame:
    """Each badly named workbook: ``source_file, ingestion_date, outcome, new_deals``
    and, for recovered ones, ``proper_name``.

    ``outcome`` is 'no_date', 'empty', 'copy' (the workbook of its folder and date
    has the same rows), 'conflict' (it has others) or 'recovered'. That workbook is
    the well-named one or else the first to land. ``new_deals`` counts the deals
    that no well-named workbook and none recovered before it holds.
    """
    contents = materialize(_contents(deal_rows), "contents")
    folder = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    named = contents.select(
        folder.alias("folder"), batch_date_of("source_file").alias("ingestion_date"), F.col("rows").alias("named_rows")
    ).where("ingestion_date is not null")
    lost = extract_files.where(batch_date_of("source_file").isNull()).select(
        "source_file", "landed_at", folder.alias("folder"), loose_date_of("source_file").alias("ingestion_date")
    ).join(contents, "source_file", "left")
    dated = lost.where("ingestion_date is not null and n_rows > 0")
    firsts = dated.groupBy("folder", "ingestion_date").agg(
        F.min(F.struct("landed_at", "source_file", "rows")).alias("first")
    )
    place = ["folder", "ingestion_date"]
    outcome = (
        F.when(F.col("ingestion_date").isNull(), "no_date")
        .when(F.col("n_rows").isNull(), "empty")
        .when(F.col("named_rows").isNull() & (F.col("first.source_file") == F.col("source_file")), "recovered")
        .when(F.coalesce("named_rows", "first.rows") == F.col("rows"), "copy")
        .otherwise("conflict")
    )
    judged = lost.join(named, place, "left").join(firsts, place, "left").select(
        "source_file", "landed_at", *place, outcome.alias("outcome")
    )
    judged = materialize(judged, "misnamed")

    deals = deal_rows.where("Deal_ID is not null").select("Deal_ID", "source_file")
    known = deals.where(batch_date_of("source_file").isNotNull()).select("Deal_ID")
    found = deals.join(judged.where("outcome = 'recovered'"), "source_file").groupBy("Deal_ID").agg(
        F.min(F.struct("landed_at", "source_file")).alias("first")
    )
    new = found.join(known, "Deal_ID", "left_anti").groupBy("first.source_file").agg(F.count(F.lit(1)).alias("new_deals"))
    proper = F.concat("folder", F.lit("/deals_"), F.date_format("ingestion_date", "yyyy-MM-dd"), F.lit(".xlsx"))
    return judged.join(new, "source_file", "left").select(
        "source_file",
        "ingestion_date",
        "outcome",
        F.coalesce("new_deals", F.lit(0)).cast("long").alias("new_deals"),
        F.when(F.col("outcome") == "recovered", proper).alias("proper_name"),
    )


def recover_misnamed(extract_files: DataFrame, deal_rows: DataFrame, paths: WarehousePaths) -> DataFrame:
    """Stage the recoverable workbooks under their proper names and load them into
    the stored warehouse; conflicting ones are listed under ``set_aside``.

    Running it again replaces the same staging rows and adds nothing else.
    """
    found = materialize(misnamed_workbooks(extract_files, deal_rows), "recovery")
    recovered = found.where("outcome = 'recovered'").select("source_file", "proper_name")
    rows = deal_rows.join(recovered, "source_file").drop("source_file").withColumnRenamed("proper_name", "source_file")
    staged = materialize(stage_rows(rows), "recovered-rows")
    end = staged.agg(F.max("ingestion_date")).first()[0]
    if end is not None:
        write_staging(staged, paths.staging)
        load_rows(staged, end, paths)
    aside = found.where("outcome = 'conflict'").select("source_file", "ingestion_date")
    aside.write.mode("overwrite").parquet(os.path.join(paths.root, "set_aside"))
    return found.drop("proper_name")
