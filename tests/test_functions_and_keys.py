"""Column helpers and key operators against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealstar.functions import (
    batch_date_of,
    clean_money,
    parse_extract_time,
    product_tokens,
    resolve_id,
)
from dealstar.operators.keys import dense_keys, first_version
from dealstar.operators.warehouse import staged_tokens


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


def test_resolve_id(spark):
    cases = {
        "5001": 5001, "5001.0": 5001, " 5001 ": 5001, "\t5001 ": 5001, "5001.000": 5001,
        "5001.5": None, "abc": None, "#N/A": None, "-": None, "": None, None: None,
        "99999999999999999999": None, "-5": None,
    }
    for text, want in cases.items():
        assert one(spark, resolve_id, text) == want, text


def test_ids_of_unusual_shape(spark):
    """Numbers that a plain cast takes, or writes otherwise than they were typed."""
    cases = {
        "0": 0, "007": 7, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
        "+5": None, "-0": None, "1e3": None, "5001.": 5001, "\u30005001\xa0": 5001,
    }
    for text, want in cases.items():
        assert one(spark, resolve_id, text) == want, text


def test_listed_names_are_trimmed_of_any_space(spark):
    rows = [(1, 1, "A b,\u3000Cé\t, ,,\xa0~ "), (2, 1, None)]
    tokens = staged_tokens(spark.createDataFrame(rows, "Deal_ID long, run long, Product_Name string"), by="run")
    assert [r.Product for r in tokens.collect()] == ["A b", "Cé", "", "", "~"]


def test_parse_extract_time(spark):
    cases = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        " 2024-02-29 10:11:12 ": dt.datetime(2024, 2, 29, 10, 11, 12),
        "2024-02-29T10:11:12": dt.datetime(2024, 2, 29, 10, 11, 12),
        "2025-02-30": None, "2024-12-32 17:18:03": None, "2024-1-5": None,
        "2024-01-05 24:00:00": None, "TBD": None, "#VALUE!": None, "": None, None: None,
    }
    for text, want in cases.items():
        assert one(spark, parse_extract_time, text) == want, text


def test_workbook_names(spark):
    cases = {
        "drop/t/deals_2024-01-01.xlsx": dt.date(2024, 1, 1),
        "drop/t/Deals_2024-01-01.xlsx": None,
        "drop/t/deals_2024-1-01.xlsx": None,
        "drop/t/deals_2024-02-30.xlsx": None,
        "drop/t/deals_2024-01-01 (1).xlsx": None,
        "drop/t/deals_2024-01-01.XLSX": None,
    }
    for text, want in cases.items():
        assert one(spark, batch_date_of, text) == want, text


def test_money_and_tokens(spark):
    assert one(spark, clean_money, float("nan"), "double") is None
    assert str(one(spark, clean_money, 7279.74, "double")) == "7279.74"
    assert one(spark, product_tokens, "A,,B, ") == ["A", "", "B", ""]
    assert one(spark, product_tokens, " Crm Suite\t,x") == ["Crm Suite", "x"]
    assert one(spark, product_tokens, None) is None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 5)), min_size=1, max_size=200))
def test_dense_keys_match_row_number(spark, pairs):
    df = spark.createDataFrame(sorted(set(pairs)), "a int, b int")
    got = dense_keys(df, ["a", "b"], "k", start=10, partitions=4)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b")) + 10)
    assert sorted(got.collect()) == sorted(want.collect())


def test_first_version_on_a_hot_key(spark):
    """A key holding most rows still gets its first batch's highest row."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.randint(2, 50)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((key, day, rnd.randint(1, 50) * 10000 + i, rnd.choice(["a/x", "a/y"]), f"v{i}"))
    df = spark.createDataFrame(rows, "k int, ingestion_date date, staging_raw_id int, source_file string, v string")
    got = first_version(df, ["k"], ["v"]).select("k", "first_batch", "v")
    w = Window.partitionBy("k").orderBy("ingestion_date", F.desc("staging_raw_id"), F.desc("source_file"))
    want = (
        df.withColumn("r", F.row_number().over(w))
        .where("r = 1")
        .select("k", F.col("ingestion_date").alias("first_batch"), "v")
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_times_keep_their_hour_in_any_session_zone(spark):
    from dealstar.functions.times import batch_date_of, parse_extract_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        made = spark.createDataFrame([("2026-03-08 02:30:00",), ("2025-02-30",), ("2025-02-03",)], "t string")
        got = [r[0] for r in made.select(parse_extract_time("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08 02:30:00", None, "2025-02-03 00:00:00"]
    names = spark.createDataFrame([("a/deals_2025-01-02.xlsx",), ("a/deals_2025-01-02.xlsx\n",)], "f string")
    assert [r[0] is not None for r in names.select(batch_date_of("f")).collect()] == [True, False]
