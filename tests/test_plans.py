"""Physical plans of the loads: pruned scans, partition filters, partial
aggregation, no Python on rows, and no single-partition step over deals."""

from __future__ import annotations

import os
import re

import pytest

from dealstar.jobs import common
from dealstar.operators import warehouse as W
from dealstar.operators.keys import dense_keys, first_version
from dealstar.sources import stage_rows
from dealstar.sources.staging import read_batch, write_staging


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def staging(spark, sf001):
    return common.staging(spark, sf001)


def test_dimension_scan_reads_only_its_columns(staging):
    p = plan(first_version(W.owner_candidates(staging), ["_nk"], ["Owner"]))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert set(schema.replace(":string", "").replace(":bigint", "").replace(":date", "").split(",")) <= {
        "source_file", "staging_raw_id", "ingestion_date", "Owner_Id", "Owner",
    }
    assert "partial_max" in p


def test_loads_run_no_python_on_rows(spark, sf001):
    wh = common.warehouse(spark, sf001)
    for df in [wh.owners, wh.products, wh.organizations, wh.facts, wh.bridge]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_fact_plan_has_no_single_partition_over_deals(staging):
    deals = first_version(staging.where("Deal_ID IS NOT NULL"), ["Deal_ID"], W.FACT_PAYLOAD)
    p = plan(deals)
    assert "SinglePartition" not in p
    assert "partial_max" in p


def test_staging_matches_each_cell_once(spark, sf001):
    p = plan(stage_rows(common.deal_rows(spark, sf001)))
    assert "regexp_extract" in p and "RLIKE" not in p


def test_facts_are_computed_before_they_are_numbered(spark, sf001, staging, monkeypatch):
    wh = common.warehouse(spark, sf001)
    numbered = []
    monkeypatch.setattr(W, "dense_keys", lambda df, *rest, **named: numbered.append(df) or dense_keys(df, *rest, **named))
    facts = W.new_fact_rows(staging, wh.owners, wh.statuses, wh.organizations)
    assert "Aggregate" not in plan(numbered[0])
    assert facts.count() == wh.facts.count()


def test_batch_read_prunes_partitions(spark, staging, scratch):
    path = os.path.join(scratch, "staging")
    write_staging(staging, path)
    first = staging.agg({"ingestion_date": "min"}).first()[0]
    p = plan(read_batch(spark, path, first))
    assert "PartitionFilters: [isnotnull(ingestion_date" in p and "ingestion_date" in p
    assert read_batch(spark, path, first).count() == staging.where(staging.ingestion_date == first).count()
