"""Streaming jobs: same answers as the batch jobs, whatever the micro-batches,
and a restart from the checkpoint repeats nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from dealstar.jobs import common, streams, warehouse
from dealstar.streaming import ingest, loads


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The smallest extract rows split into one file per landing day, written
    in landing order, as workbooks would arrive."""
    folder = str(tmp_path_factory.mktemp("landing"))
    rows = common.deal_rows(spark, sf0001)
    days = sorted({r.d for r in rows.select(F.to_date("landed_at").alias("d")).distinct().collect()})
    for i, d in enumerate(days):
        part = rows.where(F.to_date("landed_at") == F.lit(d)).coalesce(1)
        part.write.parquet(os.path.join(folder, f"tmp{i:04d}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i:04d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{i:04d}", src), os.path.join(folder, f"arrival_{i:04d}.parquet"))
    return folder


def test_micro_batches_and_restart_change_nothing(spark, sf0001, landing, tmp_path):
    root = str(tmp_path)
    rows = ingest.read_landing(spark, os.path.join(landing, "arrival_*.parquet"), files_per_trigger=3)
    state = os.path.join(root, "reports")
    ckpt = os.path.join(root, "ckpt")
    loads.start_won_revenue_stream(rows, state, ckpt, available_now=True).awaitTermination()
    first = sorted(tuple(r) for r in loads.daily_won_revenue(spark, state).collect())
    # A restart on the same checkpoint finds nothing new and counts nothing twice.
    again = ingest.read_landing(spark, os.path.join(landing, "arrival_*.parquet"), files_per_trigger=3)
    loads.start_won_revenue_stream(again, state, ckpt, available_now=True).awaitTermination()
    assert sorted(tuple(r) for r in loads.daily_won_revenue(spark, state).collect()) == first
    whole = sorted(tuple(r) for r in streams.stream_daily_won_revenue(spark, sf0001).collect())
    assert first == whole


def test_deal_keys_are_positive_and_distinct(spark):
    deals = [0, 1, -1, 2, -2, 2**61, -(2**61)]
    keys = [r[0] for r in spark.createDataFrame([(d,) for d in deals], "d long").select(loads.deal_key(F.col("d"))).collect()]
    assert min(keys) > 0 and len(set(keys)) == len(deals)


def test_a_folder_of_part_files_streams_like_one_file(spark, sf0001, scratch):
    """Large tables are folders; the jobs must not skip their part files."""
    source = spark.read.parquet(os.path.join(sf0001, "deal_rows.parquet")).limit(300)
    source.coalesce(1).write.parquet(os.path.join(scratch, "one", "deal_rows.parquet"))
    source.repartition(5).write.parquet(os.path.join(scratch, "many", "deal_rows.parquet"))
    for job in (streams.stream_ingest_extracts, streams.stream_daily_won_revenue, streams.stream_load_fact_deals):
        one, many = (job(spark, os.path.join(scratch, d)) for d in ("one", "many"))
        assert one.count() > 0
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty(), job.__name__


def test_rows_that_land_later_reach_staging_and_facts(spark, sf0001, scratch):
    rows = spark.read.parquet(os.path.join(sf0001, "deal_rows.parquet"))
    path = os.path.join(scratch, "deal_rows.parquet")
    rows.where("landed_at < '2025-01-01'").write.parquet(path)
    before = warehouse.ingest_extracts(spark, scratch).count(), warehouse.load_fact_deals(spark, scratch).count()
    rows.where("landed_at >= '2025-01-01'").write.mode("append").parquet(path)
    after = warehouse.ingest_extracts(spark, scratch).count(), warehouse.load_fact_deals(spark, scratch).count()
    assert after[0] > before[0] > 0 and after[1] > before[1] > 0
