"""Tables that the jobs store, read back after a rerun."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.jobs import common, reports, warehouse
from dealstar.plans.audits import batch_load_summary
from dealstar.plans.current_state import current_deal_state, merge_into
from dealstar.sources.staging import read_staging, write_staging


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fact_load_logs_every_batch(spark, sf0001):
    for _ in range(2):
        warehouse.load_fact_deals(spark, sf0001)
    log = spark.read.parquet(common.staged_tables(spark, sf0001).batch_log)
    staged = common.staging(spark, sf0001).groupBy("ingestion_date").count()
    assert rows(log.select("ingestion_date", "staged_rows")) == rows(staged)


def test_increment_adds_what_the_newest_batch_brings(spark, sf0001):
    for _ in range(2):
        got = {r.table_name: (r.stored, r.added) for r in warehouse.load_latest_batch(spark, sf0001).collect()}
    built = common.warehouse(spark, sf0001)
    last = batch_load_summary(built).orderBy(F.desc("ingestion_date")).first()
    assert [got[t][1] for t in ("dim_owners", "fact_deals", "bridge")] == [last.new_owners, last.new_facts, last.new_bridge_pairs]
    stored = spark.read.parquet(common.staged_tables(spark, sf0001).bridge)
    assert rows(stored.select("Deal_ID_FK", "Product_ID_FK")) == rows(built.bridge.select("Deal_ID_FK", "Product_ID_FK"))
    assert sum(got["bridge"]) == built.bridge.count()


def test_state_merged_in_steps_equals_state_of_all_batches(spark, sf0001, scratch):
    staging = common.staging(spark, sf0001)
    days = sorted(r[0] for r in staging.select("ingestion_date").distinct().collect())
    path = os.path.join(scratch, "state")
    for end in (days[2], days[2], days[len(days) // 2], days[-1], days[-1]):
        merge_into(staging.where(F.col("ingestion_date") <= end), path)
    assert rows(spark.read.parquet(path)) == rows(current_deal_state(staging))


def test_quarantine_lies_beside_staging(spark, sf0001):
    listed = reports.extract_row_quarantine(spark, sf0001)
    stored = spark.read.parquet(os.path.join(common.staged_tables(spark, sf0001).root, "quarantine"))
    assert listed.count() == stored.count() > 0


def test_staging_folders_follow_days_not_workbooks(spark, sf0001, scratch):
    path = os.path.join(scratch, "staging")
    staged = common.staging(spark, sf0001)
    days = sorted(r[0] for r in staged.select("ingestion_date").distinct().collect())[:2]
    staged = staged.where(F.col("ingestion_date").isin(days))
    teams = [staged.withColumn("source_file", F.concat(F.lit(f"team{k}/"), "source_file")) for k in range(3)]
    write_staging(teams[0].union(teams[1]).union(teams[2]), path)
    assert len([name for name in os.listdir(path) if name.startswith("ingestion_date=")]) == len(days)
    assert not [name for day in days for name in os.listdir(f"{path}/ingestion_date={day}") if "=" in name]

    shorter = teams[1].where((F.col("ingestion_date") == days[0]) & (F.col("staging_raw_id") == 1))
    write_staging(shorter, path)
    rest = teams[1].where(F.col("ingestion_date") == days[1])
    assert rows(read_staging(spark, path)) == rows(teams[0].union(teams[2]).union(rest).union(shorter))


def test_staging_reads_its_rows_once(spark, tmp_path):
    """Made-up rows of two dates, counted as they are computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(40).selectExpr("date_add(date'2024-01-01', cast(id % 2 as int)) ingestion_date", "id staging_raw_id", "'a' source_file")
    rows = rows.mapInArrow(count, rows.schema)
    rows = rows.select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGING])
    write_staging(rows, str(tmp_path / "staging"))
    assert read_staging(spark, str(tmp_path / "staging")).count() == 40
    assert seen.value == 40
