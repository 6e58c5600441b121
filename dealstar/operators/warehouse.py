"""Insert-only star-schema loads: dimensions, calendar, facts and bridge.

Each load is a ``(staging, existing) -> new rows`` plan. ``staging`` may hold
one batch (the daily load) or many (a backfill); either way the result equals
loading the batches one at a time in ingestion-date order, because each key's
row comes from its first batch (``first_version``) and keys are numbered by
(first batch, natural key). Every returned row carries ``batch_date``, the
ingestion date of the batch that inserts it.

Surrogate keys continue from the highest key in ``existing``; existing rows
are never changed, and a batch loaded twice adds nothing.

Batches are the ingestion dates. Loads that run in another order pass ``by``,
the staging column that numbers their runs; new rows then carry that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.functions import (
    calendar_key,
    day_name,
    month_name,
    resolve_id,
    sunday_week,
    trim_unicode,
)
from dealstar.functions.times import CALENDAR_START
from dealstar.operators.keys import (
    dense_keys,
    first_version,
    max_key,
    unseen,
)
from dealstar.sources.staging import materialize

BATCH = "batch_date"


def _loaded(by: str) -> str:
    """The column of a warehouse table that tells by which batch a row came."""
    return BATCH if by == "ingestion_date" else by


def owner_candidates(staging: DataFrame) -> DataFrame:
    """Staging rows that can define an owner: a name and a resolving id."""
    return staging.withColumn("_nk", resolve_id("Owner_Id")).where(
        F.col("Owner").isNotNull() & F.col("_nk").isNotNull()
    )


def status_candidates(staging: DataFrame) -> DataFrame:
    """Staging rows that can define a status: a name and a resolving id."""
    return staging.withColumn("_nk", resolve_id("Status_Id")).where(
        F.col("Status").isNotNull() & F.col("_nk").isNotNull()
    )


def organization_candidates(staging: DataFrame) -> DataFrame:
    """Staging rows with a resolving organization id."""
    return staging.withColumn("_nk", resolve_id("Organization_ID")).where(
        F.col("_nk").isNotNull()
    )


def _new_dimension_rows(
    candidates: DataFrame,
    payload: list[str],
    existing: DataFrame | None,
    sk: str,
    nk: str,
    by: str,
) -> DataFrame:
    batch = _loaded(by)
    firsts = first_version(candidates, ["_nk"], payload, batch_col=by, first_batch_col=batch)
    firsts = firsts.withColumnRenamed("_nk", nk)
    fresh = unseen(firsts, existing, [nk])
    keyed = dense_keys(fresh, [batch, nk], sk, start=max_key(existing, sk))
    return keyed.select(sk, nk, *payload, batch)


def new_owner_rows(staging: DataFrame, existing: DataFrame | None = None, by: str = "ingestion_date") -> DataFrame:
    """Owners first seen in ``staging``: ``Owner_ID_SK_PK, Owner_ID_NK, Owner, batch_date``.

    The name is kept exactly as typed; later names never replace it.
    """
    return _new_dimension_rows(
        owner_candidates(staging), ["Owner"], existing, "Owner_ID_SK_PK", "Owner_ID_NK", by
    )


def new_status_rows(staging: DataFrame, existing: DataFrame | None = None, by: str = "ingestion_date") -> DataFrame:
    """Statuses first seen in ``staging``: ``Status_ID_SK_PK, Status_ID_NK, Status, batch_date``."""
    return _new_dimension_rows(
        status_candidates(staging), ["Status"], existing, "Status_ID_SK_PK", "Status_ID_NK", by
    )


def new_organization_rows(
    staging: DataFrame, existing: DataFrame | None = None, by: str = "ingestion_date"
) -> DataFrame:
    """Organizations first seen in ``staging``, with imputed counts and defaults.

    ``Won_Deals`` falls back to 1 when the row has a win time, else 0;
    ``Lost_Deals`` to 1 when it has a lost reason, else 0. Missing region,
    head count and industry read ``'Unknown'``; present text is kept as typed.
    """
    payload = [
        "Won_Deals",
        "Lost_Deals",
        "Region",
        "Employee_Count",
        "Industry",
    ]
    cands = organization_candidates(staging).select(
        "_nk",
        by,
        "staging_raw_id",
        "source_file",
        F.coalesce("Won_Deals", F.col("Won_Time").isNotNull().cast("long")).alias(
            "Won_Deals"
        ),
        F.coalesce("Lost_Deals", F.col("Lost_Reason").isNotNull().cast("long")).alias(
            "Lost_Deals"
        ),
        F.coalesce("Region", F.lit("Unknown")).alias("Region"),
        F.coalesce("Employee_Count", F.lit("Unknown")).alias("Employee_Count"),
        F.coalesce("Industry", F.lit("Unknown")).alias("Industry"),
    )
    return _new_dimension_rows(
        cands, payload, existing, "Organization_ID_SK_PK", "Organization_ID_NK", by
    )


def staged_tokens(staging: DataFrame, by: str = "ingestion_date") -> DataFrame:
    """``(Deal_ID, by, Product)`` for every listed product of every row."""
    # the names are trimmed as rows of their own: inside a list that takes far longer
    listed = staging.where(F.col("Product_Name").isNotNull()).select(
        "Deal_ID",
        by,
        F.explode(F.split("Product_Name", ",", -1)).alias("Product"),
    )
    return listed.withColumn("Product", trim_unicode("Product"))


def new_product_rows(staging: DataFrame, existing: DataFrame | None = None, by: str = "ingestion_date") -> DataFrame:
    """Products first listed in ``staging``: ``Product_SK_PK, Product, batch_date``.

    Names are trimmed of Unicode white space but keep case and inner spaces;
    the empty name from ``',,'`` or a trailing comma is a product too. Keys go
    by (first batch, name in code-point order).
    """
    batch = _loaded(by)
    firsts = staged_tokens(staging, by).groupBy("Product").agg(F.min(by).alias(batch))
    fresh = unseen(firsts, existing, ["Product"])
    keyed = dense_keys(
        fresh, [batch, "Product"], "Product_SK_PK", start=max_key(existing, "Product_SK_PK")
    )
    return keyed.select("Product_SK_PK", "Product", batch)


def calendar_rows(
    spark: SparkSession, end_date, existing: DataFrame | None = None
) -> DataFrame:
    """Calendar days from 2020-01-01 up to ``end_date`` (a date or ISO text)
    that ``existing`` lacks, with Sunday-based weeks and English names.

    ``Date_SK_PK`` is the day count from 2019-12-31, so keys don't depend on
    which run added a day. An end before the start gives no rows.
    """
    end = F.lit(str(end_date)).cast("date")
    start = F.lit(CALENDAR_START).cast("date")
    days = spark.range(1).select(
        F.explode(F.when(start <= end, F.sequence(start, end))).alias("Full_Date")
    )
    days = unseen(days, existing, ["Full_Date"])
    d = F.col("Full_Date")
    return days.select(
        calendar_key(d).alias("Date_SK_PK"),
        d.alias("Full_Date"),
        F.year(d).cast("long").alias("Year"),
        F.quarter(d).cast("long").alias("Quarter"),
        F.month(d).cast("long").alias("Month"),
        F.dayofmonth(d).cast("long").alias("Day"),
        day_name(d).alias("Day_Name"),
        month_name(d).alias("Month_Name"),
        sunday_week(d).alias("Week"),
        F.dayofweek(d).isin(1, 7).alias("Is_Weekend"),
    )


FACT_PAYLOAD = [
    "Product_Amount",
    "Product_Quantity",
    "Deal_Value",
    "Won_Time",
    "Deal_Created_Date",
    "Lost_Reason",
    "Owner_Id",
    "Status_Id",
    "Organization_ID",
]


def _resolve_fk(
    facts: DataFrame, dim: DataFrame, id_col: str, nk: str, sk: str, out: str, stored: bool, batch: str
) -> DataFrame:
    """Left-join a dimension key, -1 where there is none.

    A stored dimension holds what was loaded before these facts, whatever its
    date. One built from all batches at once must have held the id by the
    fact's own batch.
    """
    d = dim.select(F.col(nk).alias("_dnk"), F.col(sk).alias("_dsk"), F.col(batch).alias("_db"))
    same = facts[id_col] == d["_dnk"]
    joined = facts.join(d, same if stored else same & (d["_db"] <= facts[batch]), "left")
    return joined.withColumn(out, F.coalesce("_dsk", F.lit(-1).cast("long"))).drop(
        "_dnk", "_dsk", "_db", id_col
    )


def created_date_key(created: Column, end: Column) -> Column:
    """Calendar key of a created date from 2020-01-01 up to the calendar's end, else -1."""
    in_calendar = (created >= F.lit(CALENDAR_START).cast("date")) & (created <= end)
    return F.when(in_calendar, calendar_key(created)).otherwise(F.lit(-1).cast("long"))


def new_fact_rows(
    staging: DataFrame,
    owners: DataFrame,
    statuses: DataFrame,
    organizations: DataFrame,
    existing: DataFrame | None = None,
    stored_dimensions: bool = False,
    by: str = "ingestion_date",
    calendar_end: str | None = None,
) -> DataFrame:
    """Deals first seen in ``staging``, one fact each, with resolved keys.

    A deal's fact is its first batch's row with the highest ``staging_raw_id``;
    later rows never change it (a deal first seen open keeps a NULL win time).
    Foreign keys resolve when the id entered its dimension by the deal's batch
    (with ``stored_dimensions``, when it is in the dimension), else -1;
    ``Date_FK`` follows ``created_date_key``; the calendar ends at the batch date
    or, if given, at the date in the staging column ``calendar_end``. Rows without
    ``Deal_ID`` make no fact.
    """
    batch = _loaded(by)
    end = [calendar_end] if calendar_end else []
    deals = staging.where(F.col("Deal_ID").isNotNull())
    firsts = first_version(deals, ["Deal_ID"], FACT_PAYLOAD + end, batch_col=by, first_batch_col=batch)
    firsts = firsts.withColumnRenamed("Deal_ID", "Deal_ID_NK")
    fresh = unseen(firsts, existing, ["Deal_ID_NK"])
    fresh = fresh.select(
        "Deal_ID_NK",
        batch,
        *end,
        "Product_Amount",
        "Product_Quantity",
        "Deal_Value",
        F.to_date("Won_Time").alias("Won_Time"),
        F.to_date("Deal_Created_Date").alias("Deal_Created_Date"),
        "Lost_Reason",
        resolve_id("Organization_ID").alias("_org"),
        resolve_id("Owner_Id").alias("_own"),
        resolve_id("Status_Id").alias("_sta"),
    )
    fresh = _resolve_fk(
        fresh, organizations, "_org", "Organization_ID_NK", "Organization_ID_SK_PK", "Organization_SK",
        stored_dimensions, batch,
    )
    fresh = _resolve_fk(fresh, owners, "_own", "Owner_ID_NK", "Owner_ID_SK_PK", "Owner_ID_FK", stored_dimensions, batch)
    fresh = _resolve_fk(fresh, statuses, "_sta", "Status_ID_NK", "Status_ID_SK_PK", "Status_ID_FK", stored_dimensions, batch)
    fresh = fresh.withColumn("Date_FK", created_date_key(F.col("Deal_Created_Date"), F.col(calendar_end or batch)))
    # numbering first looks for ranges: written once, the facts aren't computed again for that
    fresh = materialize(fresh, "unnumbered-facts")
    keyed = dense_keys(
        fresh, [batch, "Deal_ID_NK"], "Deal_ID_SK_PK", start=max_key(existing, "Deal_ID_SK_PK")
    )
    return keyed.select(
        "Deal_ID_SK_PK",
        "Deal_ID_NK",
        "Product_Amount",
        "Product_Quantity",
        "Deal_Value",
        "Won_Time",
        "Deal_Created_Date",
        "Lost_Reason",
        "Organization_SK",
        "Owner_ID_FK",
        "Status_ID_FK",
        "Date_FK",
        batch,
    )


def new_bridge_rows(
    staging: DataFrame,
    facts: DataFrame,
    products: DataFrame,
    existing: DataFrame | None = None,
    by: str = "ingestion_date",
) -> DataFrame:
    """Deal-product pairs first listed in ``staging``: ``Deal_ID_FK, Product_ID_FK, batch_date``.

    Every staging row counts, not only the row that made the fact, so a deal
    gains products in later batches and never loses any. Repeated rows and
    repeated tokens give one pair.
    """
    batch = _loaded(by)
    tokens = staged_tokens(staging.where(F.col("Deal_ID").isNotNull()), by)
    pairs = tokens.groupBy("Deal_ID", "Product").agg(F.min(by).alias(batch))
    f = facts.select(F.col("Deal_ID_NK").alias("Deal_ID"), F.col("Deal_ID_SK_PK").alias("Deal_ID_FK"))
    p = products.select("Product", F.col("Product_SK_PK").alias("Product_ID_FK"))
    linked = pairs.join(f, "Deal_ID").join(p, "Product")
    fresh = unseen(linked, existing, ["Deal_ID_FK", "Product_ID_FK"])
    return fresh.select("Deal_ID_FK", "Product_ID_FK", batch)
