"""Audits of the extracts, staging and warehouse: counts, checks and lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions import (
    batch_date_of,
    resolve_id,
    trim_unicode,
    valid_extract_time,
)
from dealstar.operators.keys import first_version
from dealstar.operators.warehouse import (
    BATCH,
    organization_candidates,
    owner_candidates,
    status_candidates,
)
from dealstar.plans.warehouse import Warehouse


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def table_row_counts(wh: Warehouse) -> DataFrame:
    """One row per warehouse table: ``table_name, row_count, unresolved``.

    ``unresolved`` counts facts with at least one -1 foreign key; it is 0 for
    the other tables.
    """
    tables = [
        ("staging", wh.staging, None),
        ("dim_owners", wh.owners, None),
        ("dim_products", wh.products, None),
        ("dim_organizations", wh.organizations, None),
        ("dim_status", wh.statuses, None),
        ("dim_date", wh.calendar, None),
        (
            "fact_deals",
            wh.facts,
            (F.col("Organization_SK") == -1)
            | (F.col("Owner_ID_FK") == -1)
            | (F.col("Status_ID_FK") == -1)
            | (F.col("Date_FK") == -1),
        ),
        ("bridge", wh.bridge, None),
    ]
    frames = []
    for name, df, bad in tables:
        unresolved = F.count_if(bad) if bad is not None else F.lit(0)
        frames.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
                unresolved.cast("long").alias("unresolved"),
            )
        )
    return _union_all(frames)


LOG_FORMAT = "Update complete. Checked %d staging rows for ingestion_date %s."


def batch_counts(staging: DataFrame) -> DataFrame:
    """Per ingestion date: staged rows, distinct workbooks and the load's log line."""
    per_date = staging.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.countDistinct("source_file").alias("workbooks"),
    )
    return per_date.select(
        "ingestion_date",
        "staged_rows",
        "workbooks",
        F.format_string(
            LOG_FORMAT, F.col("staged_rows"), F.date_format("ingestion_date", "yyyy-MM-dd")
        ).alias("log"),
    )


def file_checks(extract_files: DataFrame, deal_rows: DataFrame) -> DataFrame:
    """Validate each workbook: name, header columns, emptiness and lateness.

    ``verdict`` is 'bad_name' (no valid ``deals_YYYY-MM-DD.xlsx`` name), else
    'empty' (no rows), else 'partial' (header lacks workbook columns), else 'ok'.
    """
    expected = F.array(*[F.lit(c.lower()) for c in schemas.WORKBOOK_COLUMNS])
    expected_names = F.array(*[F.lit(c) for c in schemas.WORKBOOK_COLUMNS])
    have = F.transform("header", lambda h: F.lower(trim_unicode(h)))
    missing = F.filter(
        expected_names, lambda name: ~F.array_contains(have, F.lower(name))
    )
    extra = F.filter("header", lambda h: ~F.array_contains(expected, F.lower(trim_unicode(h))))
    rows = deal_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    checked = extract_files.join(rows, "source_file", "left").select(
        "source_file",
        batch_date_of("source_file").alias("ingestion_date"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "landed_at",
    )
    return checked.select(
        "source_file",
        "ingestion_date",
        "missing_columns",
        "extra_columns",
        "n_rows",
        F.datediff(utc_date(F.col("landed_at")), F.col("ingestion_date"))
        .cast("long")
        .alias("landed_days_after"),
        F.when(F.col("ingestion_date").isNull(), "bad_name")
        .when(F.col("n_rows") == 0, "empty")
        .when(F.size("missing_columns") > 0, "partial")
        .otherwise("ok")
        .alias("verdict"),
    )


def _bad_id(c: str) -> Column:
    return F.col(c).isNotNull() & resolve_id(c).isNull()


def quarantine(deal_rows: DataFrame) -> DataFrame:
    """One row per (workbook row, reason) for rows that cannot load cleanly."""
    reasons = [
        ("bad_file_name", batch_date_of("source_file").isNull()),
        ("null_deal_id", F.col("Deal_ID").isNull()),
        ("bad_owner_id", _bad_id("Owner_Id")),
        ("bad_status_id", _bad_id("Status_Id")),
        ("bad_organization_id", _bad_id("Organization_ID")),
        ("bad_created_time", ~valid_extract_time("Deal_Created_Date")),
        ("bad_won_time", ~valid_extract_time("Won_Time")),
        ("bad_value", F.isnan("Deal_Value")),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons])
    return deal_rows.select(
        "source_file",
        "file_row",
        F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("reason"),
        "Deal_ID",
    )


def duplicate_rows(deal_rows: DataFrame) -> DataFrame:
    """Groups of rows repeated verbatim inside one workbook.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text
    compares exactly. Rows of different workbooks never group together.
    """
    groups = deal_rows.groupBy("source_file", *schemas.WORKBOOK_COLUMNS).agg(
        F.min("file_row").alias("first_row"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "source_file", "first_row", "Deal_ID", "copies"
    )


def as_written_org_tuples(staging: DataFrame) -> DataFrame:
    """Per batch and organization id text: distinct attribute tuples, where >= 2.

    These are the ids that a dedup over whole attribute tuples would insert
    more than once.
    """
    tuple_cols = [
        "Won_Deals",
        "Lost_Deals",
        "Region",
        "Employee_Count",
        "Industry",
        "Won_Time",
        "Lost_Reason",
    ]
    distinct = (
        staging.where(F.col("Organization_ID").isNotNull())
        .groupBy("ingestion_date", "Organization_ID", *tuple_cols)
        .agg(F.lit(1).alias("_one"))
    )
    counted = distinct.groupBy("ingestion_date", "Organization_ID").agg(
        F.count(F.lit(1)).alias("tuples")
    )
    return counted.where(F.col("tuples") >= 2)


def _conflicts(cands: DataFrame, dimension: str, attrs: list[str]) -> DataFrame:
    variants = (
        cands.groupBy("_nk", *attrs)
        .agg(F.lit(1).alias("_one"))
        .groupBy("_nk")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )
    batches = (
        cands.groupBy("_nk", "ingestion_date")
        .agg(F.lit(1).alias("_one"))
        .groupBy("_nk")
        .agg(F.count(F.lit(1)).alias("batches"))
    )
    return variants.join(batches, "_nk").select(
        F.lit(dimension).alias("dimension"),
        F.col("_nk").alias("natural_key"),
        "variants",
        "batches",
    )


def dimension_conflicts(staging: DataFrame) -> DataFrame:
    """Natural keys whose candidate rows disagree on their attributes."""
    return _union_all(
        [
            _conflicts(owner_candidates(staging), "owner", ["Owner"]),
            _conflicts(status_candidates(staging), "status", ["Status"]),
            _conflicts(
                organization_candidates(staging),
                "organization",
                ["Region", "Employee_Count", "Industry"],
            ),
        ]
    )


def unresolved_keys(facts: DataFrame) -> DataFrame:
    """Per insert batch and key: facts whose foreign key is -1, and their value."""
    keys = [
        ("organization", "Organization_SK"),
        ("owner", "Owner_ID_FK"),
        ("status", "Status_ID_FK"),
        ("date", "Date_FK"),
    ]
    flagged = F.array(*[F.when(F.col(c) == -1, F.lit(name)) for name, c in keys])
    exploded = facts.select(
        BATCH, "Deal_Value", F.explode(F.filter(flagged, lambda k: k.isNotNull())).alias("key_name")
    )
    return exploded.groupBy(F.col(BATCH).alias("ingestion_date"), "key_name").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("Deal_Value").cast("decimal(38,2)").alias("value"),
    )


def skipped_rows(staging: DataFrame) -> DataFrame:
    """Per batch and load: staging rows skipped for a missing name or key."""
    skips = [
        ("owners", F.col("Owner").isNull() | resolve_id("Owner_Id").isNull()),
        ("statuses", F.col("Status").isNull() | resolve_id("Status_Id").isNull()),
        ("organizations", resolve_id("Organization_ID").isNull()),
        ("facts", F.col("Deal_ID").isNull()),
    ]
    per_date = staging.groupBy("ingestion_date").agg(
        *[F.count_if(cond).alias(name) for name, cond in skips]
    )
    stacked = per_date.select(
        "ingestion_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("load"), F.col(name).alias("skipped_rows"))
                    for name, _ in skips
                ]
            )
        ).alias("_s"),
    ).select("ingestion_date", "_s.load", F.col("_s.skipped_rows").cast("long").alias("skipped_rows"))
    return stacked.where(F.col("skipped_rows") > 0)


def late_wins(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts stored without a win that a later batch reports won."""
    open_facts = facts.where(F.col("Won_Time").isNull()).select(
        F.col("Deal_ID_NK").alias("Deal_ID"), F.col(BATCH).alias("first_batch")
    )
    wins = staging.where(F.col("Deal_ID").isNotNull() & F.col("Won_Time").isNotNull())
    later = wins.join(open_facts, "Deal_ID").where(F.col("ingestion_date") > F.col("first_batch"))
    chosen = first_version(
        later.withColumn("won_batch", F.col("ingestion_date")),
        ["Deal_ID"],
        ["first_batch", "won_batch", "Won_Time", "Deal_Value"],
        first_batch_col="_batch",
    )
    return chosen.select(
        "Deal_ID",
        "first_batch",
        "won_batch",
        F.to_date("Won_Time").alias("Won_Time"),
        "Deal_Value",
    )


def batch_load_summary(wh: Warehouse) -> DataFrame:
    """Per staged batch: staged rows and the new rows each load added."""
    dates = wh.staging.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    added = [
        ("new_owners", wh.owners),
        ("new_products", wh.products),
        ("new_organizations", wh.organizations),
        ("new_statuses", wh.statuses),
        ("new_facts", wh.facts),
        ("new_bridge_pairs", wh.bridge),
    ]
    out = dates
    for name, df in added:
        counts = df.groupBy(F.col(BATCH).alias("ingestion_date")).agg(
            F.count(F.lit(1)).alias(name)
        )
        out = out.join(F.broadcast(counts), "ingestion_date", "left")
    return out.select(
        "ingestion_date",
        F.col("staged_rows").cast("long").alias("staged_rows"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name, _ in added],
    )


def key_integrity(wh: Warehouse) -> DataFrame:
    """Seven checks; each counts offending rows and a correct load gives 0."""
    facts = wh.facts

    def dangling(col: str, dim: DataFrame, dim_key: str) -> DataFrame:
        keys = dim.select(F.col(dim_key).alias(col))
        return facts.where(F.col(col) != -1).join(keys, col, "left_anti")

    def bridge_dangling(col: str, target: DataFrame, key: str) -> DataFrame:
        keys = target.select(F.col(key).alias(col))
        return wh.bridge.join(keys, col, "left_anti")

    def dup_count(col: str) -> DataFrame:
        return (
            facts.groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        )

    checks = [
        ("organization", dangling("Organization_SK", wh.organizations, "Organization_ID_SK_PK")),
        ("owner", dangling("Owner_ID_FK", wh.owners, "Owner_ID_SK_PK")),
        ("status", dangling("Status_ID_FK", wh.statuses, "Status_ID_SK_PK")),
        ("date", dangling("Date_FK", wh.calendar, "Date_SK_PK")),
        ("bridge_deal", bridge_dangling("Deal_ID_FK", facts, "Deal_ID_SK_PK")),
        ("bridge_product", bridge_dangling("Product_ID_FK", wh.products, "Product_SK_PK")),
    ]
    frames = [
        df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).cast("long").alias("violations"))
        for name, df in checks
    ]
    dups = dup_count("Deal_ID_SK_PK").unionByName(dup_count("Deal_ID_NK"))
    frames.append(
        dups.agg(
            F.lit("fact_key_unique").alias("check_name"),
            F.sum("violations").cast("long").alias("violations"),
        )
    )
    return _union_all(frames)


def status_changes(staging: DataFrame) -> DataFrame:
    """One row whenever a deal's status differs from its previous appearance."""
    per_day = first_version(
        staging.where(F.col("Deal_ID").isNotNull()).withColumn("_status", resolve_id("Status_Id")),
        ["Deal_ID", "ingestion_date"],
        ["_status"],
        first_batch_col="_batch",
    )
    w = Window.partitionBy("Deal_ID").orderBy("ingestion_date")
    with_prev = per_day.select(
        "Deal_ID",
        "ingestion_date",
        F.lag("_status").over(w).alias("from_status"),
        F.col("_status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    )
    changed = (F.col("_n") == 1) | ~F.col("from_status").eqNullSafe(F.col("to_status"))
    return with_prev.where(changed).drop("_n")


def normalized_product(name: str) -> Column:
    """A product name without differences in letter case and inner white space."""
    return F.lower(F.regexp_replace(name, r"(?U)\s+", " "))


def name_variants(products: DataFrame) -> DataFrame:
    """Product names equal up to letter case and inner white space."""
    grouped = products.groupBy(normalized_product("Product").alias("normalized")).agg(
        F.countDistinct("Product").alias("variants"),
        F.array_sort(F.collect_set("Product")).alias("names"),
    )
    return grouped.where(F.col("variants") >= 2)


def missed_late_win_revenue(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Per month of win: revenue the facts record and the late wins they miss.

    Insert-only facts keep a deal's first version, so a deal loaded open and
    reported won in a later batch adds nothing to the won history. This sets
    the two side by side: ``recorded_value`` from facts with a win date and a
    positive value, ``missed_value`` from late wins with a positive value,
    and ``missed_share`` = missed / (recorded + missed).
    """
    recorded = (
        facts.where(F.col("Won_Time").isNotNull() & (F.col("Deal_Value") > 0))
        .groupBy(F.trunc("Won_Time", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("recorded_deals"), F.sum("Deal_Value").alias("_rec"))
    )
    missed = (
        late_wins(staging, facts)
        .where(F.col("Deal_Value") > 0)
        .groupBy(F.trunc("Won_Time", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("missed_deals"), F.sum("Deal_Value").alias("_mis"))
    )
    joined = recorded.join(missed, "month", "full_outer")
    rec = F.coalesce(F.col("_rec"), F.lit(0)).cast("decimal(38,2)")
    mis = F.coalesce(F.col("_mis"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "month",
        F.coalesce("recorded_deals", F.lit(0)).cast("long").alias("recorded_deals"),
        rec.alias("recorded_value"),
        F.coalesce("missed_deals", F.lit(0)).cast("long").alias("missed_deals"),
        mis.alias("missed_value"),
        F.when(rec + mis > 0, mis.cast("double") / (rec + mis).cast("double")).alias("missed_share"),
    )
