"""Audits on made-up extract rows with verbatim repeats, NULLs and NaN."""

from __future__ import annotations

import datetime as dt

from dealstar import schemas
from dealstar.plans.audits import duplicate_rows, quarantine

LANDED = dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc)


def row(book, n, deal, value, owner="5001", when="2024-01-01"):
    return (book, LANDED, n, deal, when, None, value, "A, B", 10.0, 3, owner, "Ann", "3", "Open",
            "100000", None, None, None, "EU", "50", "Tech")


def test_duplicate_rows_group_nulls_and_nan_within_a_workbook(spark):
    a, resent = "drop/t/deals_2024-01-01.xlsx", "drop/t/deals_2024-01-01 (1).xlsx"
    nan = float("nan")
    rows = [
        row(a, 1, 7, 100.0), row(a, 2, 7, 100.0), row(a, 5, 7, 100.0),   # three copies
        row(a, 3, 8, nan), row(a, 4, 8, nan),                             # NaN equals NaN
        row(a, 6, None, None), row(a, 9, None, None),                     # NULL equals NULL
        row(a, 7, 9, 1.0, owner="5001"), row(a, 8, 9, 1.0, owner="5001 "),  # text differs
        row(resent, 1, 7, 100.0),                                         # other workbook
    ]
    df = spark.createDataFrame(rows, schemas.DEAL_ROWS)
    got = sorted(tuple(r) for r in duplicate_rows(df).collect())
    assert got == sorted([(a, 1, 7, 3), (a, 3, 8, 2), (a, 6, None, 2)], key=lambda t: (t[0], t[1]))


def test_quarantine_lists_every_reason(spark):
    bad = ("drop/t/Deals_2024-01-01.xlsx", LANDED, 1, None, "2024-02-30", "TBD", float("nan"), None,
           None, None, "abc", "Ann", "x", "Open", "#N/A", None, None, None, None, None, None)
    fine = ("drop/t/deals_2024-01-01.xlsx", LANDED, 2, 5, " 2024-01-01 ", "", 1.0, None, None, None,
            "5001.0", "Ann", "3", "Open", None, None, None, None, None, None, None)
    df = spark.createDataFrame([bad, fine], schemas.DEAL_ROWS)
    got = sorted(r.reason for r in quarantine(df).collect())
    assert got == sorted([
        "bad_file_name", "null_deal_id", "bad_owner_id", "bad_status_id", "bad_organization_id",
        "bad_created_time", "bad_won_time", "bad_value",
    ])
