"""The log of daily runs, against the same runs worked out one at a time."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealstar.jobs import common, warehouse
from dealstar.sources.extracts import stage_rows


def test_facts_carry_the_request_that_inserted_them(spark, sf0001):
    """Owners and facts of all requests, keyed and resolved in a plain loop."""
    rows = stage_rows(common.deal_rows(spark, sf0001)).select(
        "source_file", "staging_raw_id", "Deal_ID", "Owner_Id", "Owner", F.to_date("Deal_Created_Date").alias("created")
    ).collect()
    books = {}
    for r in sorted(rows, key=lambda r: r.staging_raw_id):
        books.setdefault(r.source_file, []).append(r)
    log, _ = common.requested_runs(spark, sf0001)
    owners, facts, end = {}, {}, dt.date(2020, 1, 1)
    for run in spark.read.parquet(log.runs).orderBy("requested_at", "request_id").collect():
        end, mine = max(end, run.run_date), books.get(run.source_file, [])
        resolved = {id(r): int(m[1]) for r in mine if (m := re.fullmatch(r"\s*(\d+)(\.0*)?\s*", r.Owner_Id or ""))}
        for nk in sorted({resolved[id(r)] for r in mine if r.Owner is not None and id(r) in resolved} - owners.keys()):
            owners[nk] = len(owners) + 1
        new = {r.Deal_ID: r for r in mine if r.Deal_ID is not None and r.Deal_ID not in facts}
        for deal in sorted(new):
            created = new[deal].created
            known = created is not None and dt.date(2020, 1, 1) <= created <= end
            day = (created - dt.date(2019, 12, 31)).days if known else -1
            facts[deal] = (len(facts) + 1, deal, run.request_id, owners.get(resolved.get(id(new[deal])), -1), day)
    got = warehouse.daily_run_facts(spark, sf0001).select("Deal_ID_SK_PK", "Deal_ID_NK", "request_id", "Owner_ID_FK", "Date_FK")
    assert sorted(map(tuple, got.collect())) == sorted(facts.values())
