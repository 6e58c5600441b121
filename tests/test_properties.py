"""Properties of the warehouse on generated staging rows (all made up for the test):
keys are unique and gap-free, foreign keys resolve or are -1, the daily series
keeps the won total, loading twice adds nothing, and the partition count
changes no result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.operators import warehouse as W
from dealstar.operators.series import daily_series, won_history
from dealstar.plans.audits import key_integrity
from dealstar.plans.warehouse import build_warehouse

DAY0 = dt.date(2024, 3, 1)
IDS = st.one_of(st.none(), st.sampled_from(["1", "2", "2.0", " 3", "abc", "", "10"]))
NAMES = st.one_of(st.none(), st.sampled_from(["Ann", "ann ", "Bo", "Cy"]))
PRODUCTS = st.one_of(st.none(), st.sampled_from(["A", "A, B", "b,,A", " A\t,C", "C,", "A,B,C,D"]))


@st.composite
def staging_rows(draw):
    n = draw(st.integers(1, 40))
    rows = []
    for i in range(n):
        batch = DAY0 + dt.timedelta(days=draw(st.integers(0, 4)))
        won = draw(st.one_of(st.none(), st.integers(-20, 5)))
        value = draw(st.one_of(st.none(), st.integers(-5, 500)))
        rows.append((
            f"drop/t{draw(st.integers(0, 1))}/deals_{batch.isoformat()}.xlsx",
            i + 1,
            batch,
            draw(st.one_of(st.none(), st.integers(1, 12))),
            dt.datetime.combine(batch - dt.timedelta(days=draw(st.integers(0, 30))), dt.time()),
            None if won is None else dt.datetime.combine(batch + dt.timedelta(days=won), dt.time(12)),
            None if value is None else Decimal(value),
            draw(PRODUCTS), None, None,
            draw(IDS), draw(NAMES), draw(IDS), draw(st.sampled_from([None, "Won", "Open"])),
            draw(IDS), draw(st.one_of(st.none(), st.integers(0, 3))), None,
            draw(st.one_of(st.none(), st.just("Price"))), draw(st.sampled_from([None, "EU", " eu"])),
            None, None,
        ))
    return rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=5, deadline=None)
@given(staging_rows())
def test_warehouse_properties(spark, rows):
    staging = spark.createDataFrame(rows, schemas.STAGING)
    wh = build_warehouse(staging)
    assert {r.check_name: r.violations for r in key_integrity(wh).collect()} == {
        "organization": 0, "owner": 0, "status": 0, "date": 0,
        "bridge_deal": 0, "bridge_product": 0, "fact_key_unique": 0,
    }
    for df, key in [(wh.owners, "Owner_ID_SK_PK"), (wh.products, "Product_SK_PK"),
                    (wh.organizations, "Organization_ID_SK_PK"), (wh.facts, "Deal_ID_SK_PK")]:
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    won = won_history(wh.facts)
    total = won.agg(F.sum("Deal_Value")).first()[0]
    series = daily_series(won)
    assert (series.agg(F.sum("y")).first()[0] or 0) == float(total or 0)
    assert W.new_fact_rows(staging, wh.owners, wh.statuses, wh.organizations, wh.facts).count() == 0
    assert W.new_bridge_rows(staging, wh.facts, wh.products, wh.bridge).count() == 0

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = build_warehouse(staging.repartition(5))
        assert _rows(again.facts) == _rows(wh.facts)
        assert _rows(again.bridge) == _rows(wh.bridge)
        assert _rows(again.products) == _rows(wh.products)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
