"""Approximate reports against exact answers, within their stated error, and
the rolling-origin model errors against direct refits."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealstar.functions import resolve_id
from dealstar.jobs import common, reports
from dealstar.plans.reports import days_to_win


def rank_ok(values, v, q, err=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + err) * n and at_most >= (q - err) * n and v in values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_to_win_quantiles_within_rank_error(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    wh = common.warehouse(spark, tables)
    groups = defaultdict(list)
    for r in days_to_win(wh).collect():
        groups[r.Industry].append(r.days)
    got = reports.approx_time_to_win_quantiles(spark, tables).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        assert rank_ok(groups[r.Industry], r.days, r.q)


def test_deal_value_quantiles_within_rank_error(spark, sf001):
    wh = common.warehouse(spark, sf001)
    groups = defaultdict(list)
    facts = wh.facts.where(F.col("Deal_Value").isNotNull() & F.col("Deal_Created_Date").isNotNull())
    for r in facts.select(F.trunc("Deal_Created_Date", "month").alias("m"), "Deal_Value").collect():
        groups[r.m].append(r.Deal_Value)
    got = reports.approx_deal_value_quantiles(spark, sf001).collect()
    assert len(got) == 4 * len(groups)
    for r in got:
        assert rank_ok(groups[r.month], r.value, r.q)


def test_distinct_orgs_within_five_percent(spark, sf001):
    staged = common.staging(spark, sf001)
    exact = {
        r.m: r.n
        for r in staged.select(F.trunc("ingestion_date", "month").alias("m"), resolve_id("Organization_ID").alias("o"))
        .where("o IS NOT NULL")
        .groupBy("m")
        .agg(F.countDistinct("o").alias("n"))
        .collect()
    }
    got = {r.month: r.orgs for r in reports.approx_distinct_orgs_per_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
