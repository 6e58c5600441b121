"""Extract tables: decoded workbook rows, workbook listings and run requests.

``stage_rows`` turns decoded workbook rows into staging rows: it keeps rows of
well-named workbooks, coerces the time and money cells and stamps the batch
date and row position. It is a narrow transform (no shuffle), so staging a
day's or a year's workbooks costs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions import batch_date_of, clean_money, parse_extract_time


def read_deal_rows(spark: SparkSession, path: str) -> DataFrame:
    """Decoded workbook rows, read with the explicit extract schema."""
    return spark.read.schema(schemas.DEAL_ROWS).parquet(path)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per workbook found in the drop folders."""
    return spark.read.schema(schemas.EXTRACT_FILES).parquet(path)


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    """One row per requested daily run."""
    return spark.read.schema(schemas.RUN_REQUESTS).parquet(path)


def _typed(df: DataFrame, name: str, dtype) -> Column:
    """The column if the extract has it, else a typed NULL (absent header column)."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def stage_rows(deal_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows of well-named workbooks, in the staging schema.

    ``ingestion_date`` is the date in the name ``deals_YYYY-MM-DD.xlsx``;
    ``staging_raw_id`` the row's 1-based position in its workbook. Rows of
    badly named workbooks (``Deals_``, ``.XLSX``, unpadded dates, re-sent
    ``(1)`` copies) are dropped here; ``rejected_rows`` lists them. Columns in
    ``keep`` (such as ``landed_at``) are carried after the staging columns.
    """
    batch = batch_date_of("source_file")
    types = {f.name: f.dataType for f in schemas.DEAL_ROWS.fields}
    cols = {
        "source_file": F.col("source_file"),
        "staging_raw_id": F.col("file_row"),
        "ingestion_date": batch,
        "Deal_ID": _typed(deal_rows, "Deal_ID", types["Deal_ID"]),
        "Deal_Created_Date": parse_extract_time(
            _typed(deal_rows, "Deal_Created_Date", types["Deal_Created_Date"])
        ),
        "Won_Time": parse_extract_time(_typed(deal_rows, "Won_Time", types["Won_Time"])),
        "Deal_Value": clean_money(_typed(deal_rows, "Deal_Value", types["Deal_Value"])),
        "Product_Amount": clean_money(
            _typed(deal_rows, "Product_Amount", types["Product_Amount"])
        ),
    }
    selected = []
    for field in schemas.STAGING.fields:
        expr = cols.get(field.name)
        if expr is None:
            expr = _typed(deal_rows, field.name, types[field.name])
        selected.append(expr.cast(field.dataType).alias(field.name))
    return deal_rows.where(batch.isNotNull()).select(*selected, *keep)


def rejected_rows(deal_rows: DataFrame) -> DataFrame:
    """Rows of badly named workbooks, which staging sets aside."""
    return deal_rows.where(batch_date_of("source_file").isNull())
