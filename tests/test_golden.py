"""Two-day golden case: hand-made staging rows and the warehouse they must give.

The rows are invented for the test. They cover a repeated row, a product list
with an empty token, a deal created before the calendar, an open deal that is
won in a later batch, and a client with no attributes.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.operators import warehouse as W
from dealstar.operators.series import daily_series, won_history
from dealstar.plans.warehouse import build_warehouse

D1, D2 = dt.date(2025, 2, 10), dt.date(2025, 2, 11)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _row(batch, raw, deal, created, won, value, products, owner_id, owner, status_id,
         status, org, won_deals=None, lost_deals=None, lost_reason=None, region=None,
         employees=None, industry=None):
    return (
        "drop/team/deals_%s.xlsx" % batch.isoformat(), raw, batch, deal, _ts(created), _ts(won),
        None if value is None else Decimal(value), products, None, None, owner_id, owner,
        status_id, status, org, won_deals, lost_deals, lost_reason, region, employees, industry,
    )


ROWS = [
    _row(D1, 1, 101, "2025-02-01", "2025-02-07", "100", "CRM, Support", "1", "Ann", "1", "Won", "10",
         region="EU", employees="50", industry="Tech"),
    _row(D1, 2, 102, "2025-02-02", None, "200", "CRM", "2", "Bo", "2", "Lost", "20",
         lost_reason="Price"),
    _row(D1, 3, 103, "2019-12-31", "2025-02-09", "50", "Support,,Support", None, None, "1", "Won", None),
    _row(D1, 4, 104, None, None, "0", None, "1", "Ann", "3", "Open", "10",
         region="EU", employees="50", industry="Tech"),
    _row(D1, 5, 101, "2025-02-01", "2025-02-07", "100", "CRM, Support", "1", "Ann", "1", "Won", "10",
         region="EU", employees="50", industry="Tech"),
    _row(D2, 1, 104, "2025-02-03", "2025-02-11", "300", "Training", "1", "Ann", "1", "Won", "10",
         region="EU", employees="50", industry="Tech"),
    _row(D2, 2, 105, "2025-02-11", "2025-02-11", "70", "CRM", "3", "Cy", "1", "Won", "30",
         won_deals=4, lost_deals=2, region="US", employees="200", industry="Retail"),
]


@pytest.fixture(scope="module")
def staging(spark):
    return spark.createDataFrame(ROWS, schemas.STAGING)


@pytest.fixture(scope="module")
def wh(staging):
    return build_warehouse(staging)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dimensions(wh):
    assert rows(wh.owners, *schemas.DIM_OWNERS_COLUMNS) == [(1, 1, "Ann"), (2, 2, "Bo"), (3, 3, "Cy")]
    assert rows(wh.statuses, *schemas.DIM_STATUS_COLUMNS) == [(1, 1, "Won"), (2, 2, "Lost"), (3, 3, "Open")]
    assert rows(wh.products, *schemas.DIM_PRODUCTS_COLUMNS) == [
        (1, ""), (2, "CRM"), (3, "Support"), (4, "Training")
    ]
    assert rows(wh.organizations, *schemas.DIM_ORGANIZATIONS_COLUMNS) == [
        (1, 10, 1, 0, "EU", "50", "Tech"),
        (2, 20, 0, 1, "Unknown", "Unknown", "Unknown"),
        (3, 30, 4, 2, "US", "200", "Retail"),
    ]
    assert wh.calendar.count() == 1869


def test_facts_and_bridge(wh):
    facts = rows(
        wh.facts, "Deal_ID_SK_PK", "Deal_ID_NK", "Deal_Value", "Won_Time", "Organization_SK",
        "Owner_ID_FK", "Status_ID_FK", "Date_FK",
    )
    assert facts == [
        (1, 101, Decimal("100.00"), dt.date(2025, 2, 7), 1, 1, 1, 1859),
        (2, 102, Decimal("200.00"), None, 2, 2, 2, 1860),
        (3, 103, Decimal("50.00"), dt.date(2025, 2, 9), -1, -1, 1, -1),
        (4, 104, Decimal("0.00"), None, 1, 1, 3, -1),
        (5, 105, Decimal("70.00"), dt.date(2025, 2, 11), 3, 3, 1, 1869),
    ]
    assert rows(wh.bridge, "Deal_ID_FK", "Product_ID_FK") == [
        (1, 2), (1, 3), (2, 2), (3, 1), (3, 3), (4, 4), (5, 2)
    ]


def test_daily_series(wh):
    series = daily_series(won_history(wh.facts)).orderBy("ds")
    assert [r.y for r in series.collect()] == [100.0, 0.0, 50.0, 0.0, 70.0]


def test_incremental_loads_equal_backfill(spark, staging, wh):
    """Loading day 1, then day 2 against the stored tables gives the backfill's rows."""
    day1 = staging.where(F.col("ingestion_date") == D1)
    day2 = staging.where(F.col("ingestion_date") == D2)
    owners = W.new_owner_rows(day1)
    statuses = W.new_status_rows(day1)
    orgs = W.new_organization_rows(day1)
    products = W.new_product_rows(day1)
    facts = W.new_fact_rows(day1, owners, statuses, orgs)
    bridge = W.new_bridge_rows(day1, facts, products)
    owners = owners.unionByName(W.new_owner_rows(day2, owners))
    statuses = statuses.unionByName(W.new_status_rows(day2, statuses))
    orgs = orgs.unionByName(W.new_organization_rows(day2, orgs))
    products = products.unionByName(W.new_product_rows(day2, products))
    facts = facts.unionByName(W.new_fact_rows(day2, owners, statuses, orgs, facts))
    bridge = bridge.unionByName(W.new_bridge_rows(day2, facts, products, bridge))
    for got, want in [
        (owners, wh.owners), (statuses, wh.statuses), (orgs, wh.organizations),
        (products, wh.products), (facts, wh.facts), (bridge, wh.bridge),
    ]:
        assert rows(got, *want.columns) == rows(want, *want.columns)


def test_reloading_a_batch_adds_nothing(staging, wh):
    assert W.new_owner_rows(staging, wh.owners).count() == 0
    assert W.new_product_rows(staging, wh.products).count() == 0
    assert W.new_organization_rows(staging, wh.organizations).count() == 0
    assert W.new_status_rows(staging, wh.statuses).count() == 0
    assert W.new_fact_rows(staging, wh.owners, wh.statuses, wh.organizations, wh.facts).count() == 0
    assert W.new_bridge_rows(staging, wh.facts, wh.products, wh.bridge).count() == 0


def test_calendar_edges(spark):
    cal = W.calendar_rows(spark, "2023-12-31")
    got = {
        r.Full_Date.isoformat(): (r.Day_Name, r.Week, r.Is_Weekend)
        for r in cal.where(
            F.col("Full_Date").isin(
                *[dt.date.fromisoformat(d) for d in
                  ["2020-01-01", "2020-02-29", "2021-01-01", "2023-01-01", "2023-12-31"]]
            )
        ).collect()
    }
    assert got == {
        "2020-01-01": ("Wednesday", 0, False),
        "2020-02-29": ("Saturday", 8, True),
        "2021-01-01": ("Friday", 0, False),
        "2023-01-01": ("Sunday", 1, True),
        "2023-12-31": ("Sunday", 53, True),
    }
    assert W.calendar_rows(spark, "2019-06-01").count() == 0


def test_as_written_series_counts_duplicates(staging):
    """The unfixed loads: organization 10 has two attribute tuples on day 1, so
    deal 101 is stored twice (200); on day 2 deal 105 is both a fact and a raw
    row of the last batch, and deal 104's late win counts only as a raw row."""
    from dealstar.plans.parity import as_written_daily_series

    series = as_written_daily_series(staging).orderBy("ds").collect()
    assert [r.y for r in series] == [200.0, 0.0, 50.0, 0.0, 440.0]


def test_forecast_series_with_the_batch(staging, wh):
    """Adding the day's raw won rows on top of the facts counts them again."""
    from dealstar.plans.forecasting import forecast_series

    day1 = staging.where(F.col("ingestion_date") == D1)
    facts1 = build_warehouse(day1).facts
    s1 = forecast_series(facts1, day1).orderBy("ds").collect()
    assert [r.y for r in s1] == [300.0, 0.0, 100.0]
    day2 = staging.where(F.col("ingestion_date") == D2)
    s2 = forecast_series(wh.facts, day2).orderBy("ds").collect()
    assert [r.y for r in s2] == [100.0, 0.0, 50.0, 0.0, 440.0]
    assert [r.y for r in forecast_series(wh.facts).orderBy("ds").collect()] == [100.0, 0.0, 50.0, 0.0, 70.0]


def test_merging_batches_one_by_one_equals_current_state(staging):
    """Upserting each day's rows into the stored state gives the closed-form
    current state, and merging the latest batch again changes nothing."""
    from dealstar.plans.current_state import current_deal_state, merge_batch

    day1 = staging.where(F.col("ingestion_date") == D1)
    day2 = staging.where(F.col("ingestion_date") == D2)
    state = merge_batch(current_deal_state(day1).limit(0), day1)
    state = merge_batch(state, day2)
    want = current_deal_state(staging)
    assert rows(state, *want.columns) == rows(want, *want.columns)
    again = merge_batch(state, day2)
    assert rows(again, *want.columns) == rows(want, *want.columns)
    deal_104 = [r for r in state.collect() if r.Deal_ID == 104][0]
    assert (deal_104.first_batch, deal_104.ingestion_date, deal_104.batches) == (D1, D2, 2)
    assert deal_104.Status_ID == 1
