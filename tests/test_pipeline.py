"""The daily run over stored Parquet tables: same end state as the backfill,
reloads add nothing, and an interrupted run resumes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dealstar.jobs import common
from dealstar.plans import pipeline
from dealstar.plans.warehouse import build_warehouse
from dealstar.sources import stage_rows
from dealstar.sources.staging import read_staging


@pytest.fixture(scope="module")
def small(spark, sf0001):
    """The first five well-named workbooks of the smallest tables, in date order."""
    rows = common.deal_rows(spark, sf0001)
    staged = stage_rows(rows)
    books = [
        r.source_file
        for r in staged.select("source_file", "ingestion_date").distinct()
        .orderBy("ingestion_date", "source_file").limit(5).collect()
    ]
    return rows.where(F.col("source_file").isin(books)), books


def table(spark, paths, name, cols):
    return sorted(tuple(r) for r in spark.read.parquet(getattr(paths, name)).select(*cols).collect())


def expected(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_runs_equal_backfill_and_reload_is_a_no_op(spark, small, scratch):
    rows, books = small
    paths = pipeline.WarehousePaths(os.path.join(scratch, "wh"))
    staged = stage_rows(rows)
    dates = sorted({r.ingestion_date for r in staged.select("ingestion_date").distinct().collect()})
    for d in dates:
        pipeline.run_day(spark, rows.where(F.col("source_file").contains(f"deals_{d.isoformat()}")), d, paths)
    wh = build_warehouse(staged)
    checks = {
        "dim_owners": (wh.owners, ["Owner_ID_SK_PK", "Owner_ID_NK", "Owner"]),
        "dim_products": (wh.products, ["Product_SK_PK", "Product"]),
        "dim_organizations": (wh.organizations, ["Organization_ID_SK_PK", "Organization_ID_NK", "Region"]),
        "dim_status": (wh.statuses, ["Status_ID_SK_PK", "Status_ID_NK", "Status"]),
        "fact_deals": (wh.facts, ["Deal_ID_SK_PK", "Deal_ID_NK", "Deal_Value", "Organization_SK", "Owner_ID_FK", "Date_FK"]),
        "bridge": (wh.bridge, ["Deal_ID_FK", "Product_ID_FK"]),
    }
    for name, (df, cols) in checks.items():
        assert table(spark, paths, name, cols) == expected(df, cols), name
    assert read_staging(spark, paths.staging).count() == staged.count()
    # A day whose facts hold no won revenue yet writes no forecast.
    assert 1 <= spark.read.parquet(paths.forecasts).count() <= len(dates)
    published = pipeline.published_facts(spark, paths)
    slot = published.where("Deal_ID_SK_PK = -2").collect()
    assert len(slot) == 1 and slot[0].Prediction_Model is not None
    assert slot[0].Predicted_Won_Time == dates[-1] + __import__("datetime").timedelta(days=1)
    assert published.count() == wh.facts.count() + 1

    # Re-running the first day stages its workbook again and adds nothing else.
    first = dates[0]
    added = pipeline.run_day(
        spark, rows.where(F.col("source_file").contains(f"deals_{first.isoformat()}")), first, paths
    )
    assert {k: v for k, v in added.items() if k not in ("staging", "forecasts")} == {
        "dim_owners": 0, "dim_products": 0, "dim_organizations": 0, "dim_status": 0,
        "dim_date": 0, "fact_deals": 0, "bridge": 0,
    }
    assert read_staging(spark, paths.staging).count() == staged.count()


def test_interrupted_run_resumes(spark, small, scratch):
    rows, books = small
    paths = pipeline.WarehousePaths(os.path.join(scratch, "wh2"))
    staged = stage_rows(rows)
    d = sorted({r.ingestion_date for r in staged.select("ingestion_date").collect()})[0]
    day_rows = rows.where(F.col("source_file").contains(f"deals_{d.isoformat()}"))
    # Stop after staging and the first two dimension loads.
    pipeline.stage_workbook(spark, day_rows, paths)
    batch = read_staging(spark, paths.staging)
    from dealstar.operators import warehouse as W

    W.new_owner_rows(batch).checkpoint().write.parquet(paths.dim_owners)
    W.new_product_rows(batch).checkpoint().write.parquet(paths.dim_products)
    pipeline.run_day(spark, day_rows, d, paths)
    wh = build_warehouse(stage_rows(day_rows))
    assert table(spark, paths, "fact_deals", ["Deal_ID_SK_PK", "Deal_ID_NK"]) == expected(
        wh.facts, ["Deal_ID_SK_PK", "Deal_ID_NK"]
    )
    assert table(spark, paths, "dim_owners", ["Owner_ID_SK_PK", "Owner_ID_NK"]) == expected(
        wh.owners, ["Owner_ID_SK_PK", "Owner_ID_NK"]
    )


def test_request_outcomes(spark, sf0001):
    out = {r.request_id: r for r in pipeline.request_outcomes(
        common.run_requests(spark, sf0001), common.extract_files(spark, sf0001), common.deal_rows(spark, sf0001)
    ).collect()}
    reqs = common.run_requests(spark, sf0001).collect()
    assert len(out) == len(reqs)
    for r in reqs:
        o = out[r.request_id]
        if pipeline.parse_run_date(r.requested_date) is None:
            assert o.outcome == "bad_date" and o.staged_rows is None
        else:
            assert o.outcome in ("missing_file", "loaded", "reloaded")


def test_backdated_load_resolves_ids_that_are_stored(spark, small, scratch):
    rows, books = small
    paths = pipeline.WarehousePaths(os.path.join(scratch, "back"))
    staged = stage_rows(rows)
    first, last = staged.agg(F.min("ingestion_date"), F.max("ingestion_date")).first()
    for day in (last, first):
        pipeline.run_day(spark, rows.where(F.col("source_file").contains(f"deals_{day.isoformat()}")), day, paths)
    facts, owners = (spark.read.parquet(getattr(paths, n)) for n in ("fact_deals", "dim_owners"))
    late = facts.where(F.col("batch_date") == first)
    assert late.count() > 0
    known = {r.Owner_ID_NK for r in owners.collect()}
    unresolved = late.where("Owner_ID_FK = -1").select(F.col("Deal_ID_NK").alias("Deal_ID"))
    ids = staged.where(F.col("ingestion_date") == first).join(unresolved, "Deal_ID").select("Owner_Id").collect()
    assert not {int(float(r.Owner_Id)) for r in ids if r.Owner_Id and r.Owner_Id.replace(".", "").isdigit()} & known
    assert spark.read.parquet(paths.batch_log).count() == 2


LOADED = {
    "staging": ["source_file", "staging_raw_id", "Deal_ID"],
    "dim_owners": ["Owner_ID_SK_PK", "Owner_ID_NK", "Owner", "run"],
    "dim_products": ["Product_SK_PK", "Product", "run"],
    "dim_organizations": ["Organization_ID_SK_PK", "Organization_ID_NK", "Won_Deals", "run"],
    "dim_status": ["Status_ID_SK_PK", "Status_ID_NK", "Status", "run"],
    "dim_date": ["Date_SK_PK"],
    "fact_deals": ["Deal_ID_SK_PK", "Deal_ID_NK", "Deal_Value", "Organization_SK", "Owner_ID_FK", "Status_ID_FK", "Date_FK", "run"],
    "bridge": ["Deal_ID_FK", "Product_ID_FK", "run"],
    "runs": ["run", "request_id", "run_date", "staged_rows", "log"],
    "forecasts": ["request_id", "Prediction_Model", "ds", "Predicted_Won_Time", "Predicted_Deal_Value"],
}


def requests_for(spark, books, extra=()):
    """A made-up request for each workbook, a minute apart."""
    made = [(i, b.rsplit("/", 1)[0], b[-15:-5], i) for i, b in enumerate(books, 1)] + list(extra)
    requests = spark.createDataFrame(made, "request_id long, extract_folder string, requested_date string, at long")
    return requests.withColumn("requested_at", F.timestamp_seconds(F.col("at") * 60)).drop("at")


def same_tables(spark, one, other):
    for name, cols in LOADED.items():
        assert table(spark, one, name, cols) == table(spark, other, name, cols), name


def test_list_leaves_the_tables_of_single_runs(spark, small, sf0001, scratch):
    """Backdated dates, a rerun, a bad date and a missing workbook."""
    rows, books = small
    files = common.extract_files(spark, sf0001)
    extra = [(7, "drop/none", "2025-01-01", 7), (8, books[0].rsplit("/", 1)[0], "2025/01/01", 8)]
    order = [books[2], books[0], books[0]]
    requests = requests_for(spark, order, extra)
    one, all_ = (pipeline.WarehousePaths(os.path.join(scratch, d)) for d in ("single", "list"))
    pipeline.run_requests(spark, requests, files, rows, one.root, include_batch=True)
    for _ in range(2):  # applied again, a list adds nothing
        out = pipeline.run_backlog(spark, requests, files, rows, all_.root, include_batch=True)
    assert [r.outcome for r in out.orderBy("request_id").collect()] == [
        "loaded", "loaded", "reloaded", "missing_file", "bad_date",
    ]
    same_tables(spark, one, all_)
    facts = spark.read.parquet(all_.fact_deals)
    late = facts.where("run = 2")
    assert late.count() and facts.where("run = 3").count() == 0
    assert late.agg(F.min("Deal_ID_SK_PK")).first()[0] > facts.where("run = 1").agg(F.max("Deal_ID_SK_PK")).first()[0]
    # from the first won revenue on, every request has its own forecast
    won = facts.where("Won_Time is not null and Deal_Value > 0").agg(F.min("run")).first()[0]
    assert table(spark, all_, "runs", ["run"]) == [(1,), (2,), (3,)]
    assert table(spark, all_, "forecasts", ["request_id"]) == [(r,) for r in range(won, 4)]


def test_lists_keep_each_others_workbooks_and_resume(spark, small, sf0001, scratch):
    """Two lists that name different workbooks of one date, the second stopped midway."""
    rows, books = small
    day = books[2][-15:-5]
    other = rows.where(F.col("source_file") == books[1]).withColumn("source_file", F.lit(f"drop/other/deals_{day}.xlsx"))
    rows = rows.where(F.col("source_file") == books[2]).unionByName(other)
    files = rows.select("source_file").distinct()
    requests = requests_for(spark, [books[2], f"drop/other/deals_{day}.xlsx"])
    one, apart = (pipeline.WarehousePaths(os.path.join(scratch, d)) for d in ("together", "apart"))
    pipeline.run_backlog(spark, requests, files, rows, one.root)
    pipeline.run_backlog(spark, requests.where("request_id = 1"), files, rows, apart.root)
    second = requests.where("request_id = 2")
    pipeline.number_runs(second, pipeline.request_outcomes(second, files, rows), apart)
    pipeline.stage_workbook(spark, other, apart)
    pipeline.run_backlog(spark, second, files, rows, apart.root)
    same_tables(spark, one, apart)
    assert read_staging(spark, apart.staging).select("source_file").distinct().count() == 2
