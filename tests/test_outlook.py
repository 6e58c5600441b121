"""Nowcast, outlook, recommendations and recovery against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions import resolve_id
from dealstar.functions.text import product_tokens
from dealstar.jobs import common, reports, warehouse
from dealstar.plans.pipeline import WarehousePaths
from dealstar.plans.recommendations import product_recommendations
from dealstar.sources.staging import read_staging

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def staged(spark, odd):
    return common.staging(spark, odd).select(
        "source_file", "staging_raw_id", "ingestion_date", "Deal_ID", "Deal_Value", F.to_date("Won_Time").alias("won"),
        resolve_id("Status_Id").alias("status"), resolve_id("Owner_Id").alias("owner"),
        resolve_id("Organization_ID").alias("client"), product_tokens("Product_Name").alias("products"),
    ).collect()


def last_key(r):
    return r.staging_raw_id, r.source_file


def test_nowcast(spark, odd, staged):
    deals = {}
    for r in sorted(staged, key=lambda r: (-r.ingestion_date.toordinal(), *last_key(r))):
        if r.Deal_ID is not None and r.won and r.Deal_Value is not None and r.Deal_Value > 0 and r.won <= r.ingestion_date:
            deals[r.Deal_ID] = r
    cells = defaultdict(Counter)
    for r in deals.values():
        cells[r.won][(r.ingestion_date - r.won).days] += r.Deal_Value
    today, longest = max(r.ingestion_date for r in staged), max(k for c in cells.values() for k in c)
    growth = []
    for k in range(longest):
        seen = [c for d, c in cells.items() if d <= today - (k + 1) * DAY]
        under, over = (sum(v for c in seen for j, v in c.items() if j <= n) for n in (k, k + 1))
        growth.append(float(over) / float(under) if under else 1.0)
    got = {r.ds: r for r in reports.won_revenue_nowcast(spark, odd).collect()}
    day = min(cells)
    assert len(got) == (today - day).days + 1
    while day <= today:
        value = cells[day].total() if day in cells else 0
        want = float(value)
        for k in range((today - day).days, longest):
            want *= growth[k]
        assert got[day].reported == value and got[day].expected == pytest.approx(want, rel=1e-9)
        day += DAY


def test_open_deal_outlook(spark, odd, staged):
    states = defaultdict(dict)
    for r in sorted(staged, key=last_key):
        if r.Deal_ID is not None:
            states[r.Deal_ID][r.ingestion_date] = r
    today = max(r.ingestion_date for r in staged)
    trials, wins, held = Counter(), Counter(), []
    for by_day in states.values():
        born, now, along = min(by_day), None, {}
        for n in range((today - born).days + 1):
            now = by_day.get(born + n * DAY, now)
            along[n] = now
        for n, r in along.items():
            if r.status in (3, 4) and n <= (today - born).days - 30:
                trials[n // 7] += 1
                wins[n // 7] += any(along[m].status == 1 for m in range(n + 1, n + 31))
        if now.status in (3, 4):
            held.append((now, (today - born).days // 7))
    want = defaultdict(lambda: [0, 0, 0.0])
    for r, week in held:
        known = [w for w in trials if w <= week]
        rate = wins[max(known)] / trials[max(known)] if known else 0
        own = want[r.owner]
        own[0], own[1], own[2] = own[0] + 1, own[1] + (r.Deal_Value or 0), own[2] + float(r.Deal_Value or 0) * rate
    got = {r.Owner_ID_NK: [r.open_deals, r.open_value, r.expected_value] for r in reports.open_deal_outlook(spark, odd).collect()}
    assert got.keys() == want.keys() and any(v[2] for v in want.values())
    for owner, row in want.items():
        assert got[owner][:2] == row[:2] and got[owner][2] == pytest.approx(row[2], rel=1e-9)


def test_product_recommendations(spark, odd, staged):
    bought = defaultdict(set)
    for r in staged:
        if r.client is not None and r.status == 1:
            names = {re.sub(r"\s+", " ", p).lower() for p in r.products or []} - {""}
            if names:
                bought[r.client] |= names
    buyers = Counter(p for held in bought.values() for p in held)
    both = Counter((p, q) for held in bought.values() for p in held for q in held if p != q)
    want = {}
    for client, held in bought.items():
        scores = {p: round(sum(both[p, q] / (buyers[p] * buyers[q]) ** 0.5 for q in held), 9) for p in buyers if p not in held}
        best = sorted((-s, p) for p, s in scores.items() if s > 0)[:5]
        want |= {(client, i): (p, -s) for i, (s, p) in enumerate(best, 1)}
    got = {(r.Organization_ID_NK, r["rank"]): (r["product"], r.score) for r in reports.product_recommendations(spark, odd).collect()}
    assert got.keys() == want.keys() and want
    for key, (product, score) in want.items():
        assert got[key][1] == pytest.approx(score, abs=2e-9)
        assert got[key][0] == product or any(want.get((key[0], k), ("", 0))[1] == pytest.approx(score, abs=2e-9) for k in (key[1] - 1, key[1] + 1))


def test_scores_are_summed_where_the_purchases_lie(spark):
    """Made-up clients that bought three of four products."""
    sold = [("1", str(i), ", ".join(p for k, p in enumerate("abcd") if k != i % 4)) for i in range(20_000)]
    got = product_recommendations(spark.createDataFrame(sold, "Status_Id string, Organization_ID string, Product_Name string"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert {(r.Organization_ID_NK % 4, r["rank"], r["product"]) for r in got.collect()} == {(k, 1, p) for k, p in enumerate("abcd")}


def test_misnamed_workbooks(spark, sf0001):
    books = defaultdict(Counter)
    for r in common.deal_rows(spark, sf0001).collect():
        books[r.source_file][repr([r[c] for c in schemas.WORKBOOK_COLUMNS])] += 1
    deals = defaultdict(set)
    for r in common.deal_rows(spark, sf0001).where("Deal_ID is not null").select("source_file", "Deal_ID").distinct().collect():
        deals[r.source_file].add(r.Deal_ID)

    def date(text):
        try:
            return dt.date(*map(int, text.split("-")))
        except ValueError:
            return None

    files = common.extract_files(spark, sf0001).select("source_file", "landed_at").collect()
    proper = re.compile(r"deals_(\d{4}-\d\d-\d\d)\.xlsx")
    held, known, lost = {}, set(), []
    for name in {f.source_file for f in files} | books.keys():
        folder, _, last = name.rpartition("/")
        found = proper.fullmatch(last)
        if found and date(found[1]):
            known |= deals[name]
            if name in books:
                held[folder, date(found[1])] = books[name]
    for f in sorted(files, key=lambda f: (f.landed_at, f.source_file)):
        folder, _, last = f.source_file.rpartition("/")
        found = proper.fullmatch(last)
        if found and date(found[1]):
            continue
        found = re.fullmatch(r"(?i)deals_(\d{4}-\d\d?-\d\d?)( \(\d+\))?\.xlsx", last)
        day, new = found and date(found[1]), 0
        if not day:
            outcome = "no_date"
        elif f.source_file not in books:
            outcome = "empty"
        elif (folder, day) in held:
            outcome = "copy" if held[folder, day] == books[f.source_file] else "conflict"
        else:
            outcome, held[folder, day] = "recovered", books[f.source_file]
            new = len(deals[f.source_file] - known)
            known |= deals[f.source_file]
        lost.append((f.source_file, day, outcome, new))
    for _ in range(2):
        got = warehouse.recover_misnamed_extracts(spark, sf0001)
    assert sorted(map(tuple, got.collect())) == sorted(lost)
    assert {"copy", "recovered"} <= {r[2] for r in lost}
    paths = WarehousePaths(f"{common.output_folder(spark, sf0001)}/recovery")
    assert spark.read.parquet(paths.fact_deals).count() == len(known)
    assert read_staging(spark, paths.staging).select("source_file").distinct().count() == sum(r[2] == "recovered" for r in lost)
