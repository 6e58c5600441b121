"""How owners and deals changed over the batches, which insert-only tables lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.functions.text import resolve_id, trim_unicode

#: Status ids of deals that are still being worked on: open and stalled.
OPEN_STATUSES = (3, 4)


def last_of_day(staging: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Per key and batch date, the columns of its row with the highest position."""
    last = F.max(F.struct("staging_raw_id", "source_file", *payload)).alias("last")
    return staging.groupBy(key, "ingestion_date").agg(last).select(
        key, "ingestion_date", *[f"last.{c}" for c in payload]
    )


def owner_name_history(staging: DataFrame) -> DataFrame:
    """``Owner_ID_NK, valid_from, valid_to, Owner``: one row per name an owner has
    had; names that differ in case or outer spaces are one."""
    rows = staging.withColumn("Owner_ID_NK", resolve_id("Owner_Id")).where(
        F.col("Owner_ID_NK").isNotNull() & F.col("Owner").isNotNull()
    )
    along = Window.partitionBy("Owner_ID_NK").orderBy("ingestion_date")
    name = F.lower(trim_unicode("Owner"))
    starts = (
        last_of_day(rows, "Owner_ID_NK", ["Owner"])
        .withColumn("before", F.lag(name).over(along))
        .where(F.col("before").isNull() | (F.col("before") != name))
    )
    return starts.select(
        "Owner_ID_NK",
        F.col("ingestion_date").alias("valid_from"),
        F.date_sub(F.lead("ingestion_date").over(along), 1).alias("valid_to"),
        "Owner",
    )


def open_deals_by_day(staging: DataFrame) -> DataFrame:
    """``ds, open_deals, open_value, opened, closed`` for every day of the extracts.

    Each deal gives one change per batch it appears in; running sums over one
    row per day turn the changes into levels.
    """
    deals = last_of_day(staging.where("Deal_ID is not null"), "Deal_ID", ["Status_Id", "Deal_Value"])
    is_open = F.coalesce(resolve_id("Status_Id").isin(*OPEN_STATUSES), F.lit(False)).cast("int")
    value = F.when(F.col("open") == 1, F.coalesce("Deal_Value", F.lit(0))).otherwise(0).cast("decimal(18,2)")
    along = Window.partitionBy("Deal_ID").orderBy("ingestion_date")
    changes = deals.withColumn("open", is_open).withColumn("value", value)
    changes = changes.select(
        F.col("ingestion_date").alias("ds"),
        (F.col("open") - F.coalesce(F.lag("open").over(along), F.lit(0))).alias("step"),
        (F.col("value") - F.coalesce(F.lag("value").over(along), F.lit(0))).alias("more"),
    )
    days = staging.agg(F.min("ingestion_date").alias("a"), F.max("ingestion_date").alias("b")).where("a is not null")
    days = days.select(F.explode(F.sequence("a", "b")).alias("ds"))
    daily = changes.groupBy("ds").agg(
        F.count_if(F.col("step") == 1).alias("opened"), F.count_if(F.col("step") == -1).alias("closed"), F.sum("more").alias("more")
    )
    upto = Window.orderBy("ds")
    opened, closed = (F.coalesce(c, F.lit(0)) for c in ("opened", "closed"))
    return days.join(daily, "ds", "left").select(
        "ds",
        F.sum(opened - closed).over(upto).alias("open_deals"),
        F.sum(F.coalesce("more", F.lit(0)).cast("decimal(28,2)")).over(upto).cast("decimal(38,2)").alias("open_value"),
        opened.alias("opened"),
        closed.alias("closed"),
    )
