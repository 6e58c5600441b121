"""Owner names and open deals over time, on hand-made staging rows."""

import datetime as dt
from decimal import Decimal

from dealstar.plans.history import open_deals_by_day, owner_name_history


def rows(spark, made):
    return spark.createDataFrame(
        [("f", i, dt.date(2025, 1, d), deal, own, name, status, None if v is None else Decimal(v)) for i, (d, deal, own, name, status, v) in enumerate(made)],
        "source_file string, staging_raw_id long, ingestion_date date, Deal_ID long, Owner_Id string, Owner string, "
        "Status_Id string, Deal_Value decimal(18,2)",
    )


def test_names_that_return_start_a_new_version(spark):
    made = [(1, 1, "7.0", "Ann Lee", "3", 1), (2, 1, "7", "ann lee ", "3", 1), (4, 1, "7", "Ann Roy", "3", 1),
            (6, 1, "7", "Ann Lee", "3", 1), (6, 1, "x", "Nobody", "3", 1)]
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.Owner) for r in owner_name_history(rows(spark, made)).collect())
    assert got == [(1, 3, "Ann Lee"), (4, 5, "Ann Roy"), (6, None, "Ann Lee")]


def test_open_deals_follow_each_deals_last_state(spark):
    made = [(1, 1, "7", "A", "3", 10), (1, 2, "7", "A", "1", 5), (3, 1, "7", "A", "2", 10), (3, 3, "7", "A", "4.0", None),
            (4, 3, "7", "A", "4", 8), (4, None, "7", "A", "3", 99)]
    got = [(r.ds.day, r.open_deals, float(r.open_value), r.opened, r.closed) for r in open_deals_by_day(rows(spark, made)).orderBy("ds").collect()]
    assert got == [(1, 1, 10.0, 1, 0), (2, 1, 10.0, 0, 0), (3, 1, 0.0, 1, 1), (4, 1, 8.0, 0, 0)]
