"""The daily series as the original, unfixed loads would compute it.

Those loads dedup dimension sources on whole attribute tuples, so an id with
several tuples in its first batch is inserted several times; the fact load's
left joins then repeat the deal once per matching dimension row. Facts with a
NULL ``Deal_ID`` never match an earlier fact, so each batch inserts one more.
The forecast history is read after the day's load and the day's raw won rows
are added on top, counting them again.

This plan recomputes that series in closed form for parity checks against the
old system: it multiplies each fact by its dimension row counts instead of
materialising the duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealstar.functions import resolve_id
from dealstar.operators.keys import first_version
from dealstar.operators.series import daily_series


def _dimension_copies(staging: DataFrame, nk: Column, where: Column, tuple_cols: list) -> DataFrame:
    """Per natural key: first batch and how many rows the tuple dedup inserts there."""
    per_batch = (
        staging.where(where & nk.isNotNull())
        .select(nk.alias("_nk"), "ingestion_date", *tuple_cols)
        .distinct()
        .groupBy("_nk", "ingestion_date")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    first = per_batch.groupBy("_nk").agg(
        F.min(F.struct("ingestion_date", "_copies")).alias("_f")
    )
    return first.select("_nk", F.col("_f.ingestion_date").alias("_db"), F.col("_f._copies").alias("_copies"))


def as_written_daily_series(staging: DataFrame) -> DataFrame:
    """``ds, y`` of the unfixed loads after every batch, in date order."""
    owners = _dimension_copies(
        staging, resolve_id("Owner_Id"), F.col("Owner").isNotNull(), ["Owner"]
    )
    statuses = _dimension_copies(
        staging, resolve_id("Status_Id"), F.col("Status").isNotNull(), ["Status_Id", "Status"]
    )
    orgs = _dimension_copies(
        staging,
        resolve_id("Organization_ID"),
        F.col("Organization_ID").isNotNull(),
        ["Organization_ID", "Won_Deals", "Lost_Deals", "Region", "Employee_Count", "Industry",
         "Won_Time", "Lost_Reason"],
    )
    payload = ["Won_Time", "Deal_Value", "Owner_Id", "Status_Id", "Organization_ID"]
    # NULL deal ids never match an earlier fact: one more fact per batch.
    keyed = staging.withColumn(
        "_deal",
        F.when(
            F.col("Deal_ID").isNotNull(),
            F.struct(F.col("Deal_ID").alias("id"), F.lit(None).cast("date").alias("batch")),
        ).otherwise(
            F.struct(F.lit(None).cast("long").alias("id"), F.col("ingestion_date").alias("batch"))
        ),
    )
    facts = first_version(keyed, ["_deal"], payload, first_batch_col="_batch")
    copies = F.lit(1).cast("long")
    for dim, id_col in [(orgs, "Organization_ID"), (owners, "Owner_Id"), (statuses, "Status_Id")]:
        name = f"_c_{id_col}"
        d = dim.select(F.col("_nk").alias(f"_k_{id_col}"), F.col("_db").alias(f"_b_{id_col}"),
                       F.col("_copies").alias(name))
        facts = facts.join(
            d,
            (resolve_id(id_col) == d[f"_k_{id_col}"]) & (d[f"_b_{id_col}"] <= facts["_batch"]),
            "left",
        )
        copies = copies * F.coalesce(F.col(name), F.lit(1))
    won = facts.where(F.col("Won_Time").isNotNull() & (F.col("Deal_Value") > 0)).select(
        F.to_date("Won_Time").alias("Won_Time"),
        (F.col("Deal_Value") * copies).cast("decimal(38,2)").alias("Deal_Value"),
    )
    last = staging.agg(F.max("ingestion_date")).first()[0]
    again = staging.where(
        (F.col("ingestion_date") == F.lit(last))
        & F.col("Won_Time").isNotNull()
        & (F.col("Deal_Value") > 0)
    ).select(F.to_date("Won_Time").alias("Won_Time"), F.col("Deal_Value").cast("decimal(38,2)"))
    return daily_series(won.unionByName(again))
