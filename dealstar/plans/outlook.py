"""What revenue is still to come: late win reports and open deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.functions.text import resolve_id
from dealstar.operators.keys import first_version
from dealstar.plans.history import OPEN_STATUSES, last_of_day

WON_STATUS = 1
#: Days within which an open deal is judged to have been won.
OUTLOOK_DAYS = 30


def won_revenue_nowcast(staging: DataFrame) -> DataFrame:
    """``ds, reported, expected``: each day's won revenue so far, and what it will
    come to once late reports are in.

    Wins are often reported days later. ``expected`` raises a day's revenue by
    the growth that earlier days saw from its present age on. Deals are reduced
    to sums per day and delay, then to one row per age; only those are ordered.
    """
    reports = staging.where(
        F.col("Deal_ID").isNotNull() & (F.col("Deal_Value") > 0) & (F.to_date("Won_Time") <= F.col("ingestion_date"))
    )
    first = first_version(reports, ["Deal_ID"], ["Won_Time", "Deal_Value"])
    day = F.to_date("Won_Time")
    cells = first.groupBy(day.alias("ds"), F.datediff("first_batch", day).alias("delay")).agg(
        F.sum("Deal_Value").cast("decimal(38,2)").alias("value")
    )
    ends = staging.agg(F.max("ingestion_date").alias("today")).crossJoin(
        F.broadcast(cells.agg(F.min("ds").alias("start"), F.max("delay").alias("longest")))
    ).where("start is not null")
    ends = F.broadcast(ends)

    # a day known to age k + 1 counts for ages up to k: from its delay on, below and above the line
    known = cells.crossJoin(ends).withColumn("age", F.datediff("today", "ds"))
    none = F.lit(0).cast("decimal(38,2)")
    steps = known.select(
        F.explode(
            F.array(
                F.struct(F.col("delay").alias("k"), F.col("value").alias("under"), none.alias("over")),
                F.struct(F.greatest(F.col("delay") - 1, F.lit(0)).alias("k"), none.alias("under"), F.col("value").alias("over")),
                F.struct(F.col("age").alias("k"), (-F.col("value")).cast("decimal(38,2)").alias("under"), (-F.col("value")).cast("decimal(38,2)").alias("over")),
            )
        ).alias("s")
    ).groupBy("s.k").agg(F.sum("s.under").alias("under"), F.sum("s.over").alias("over"))
    ages = ends.where("longest > 0").select(F.explode(F.sequence(F.lit(0), F.col("longest") - 1)).alias("k"))
    upto, onward = Window.orderBy("k"), Window.orderBy(F.desc("k"))
    # events past the longest delay don't matter: no age reaches them
    sums = ages.join(steps, "k", "left").select(
        "k", F.sum(F.coalesce("under", none)).over(upto).alias("under"), F.sum(F.coalesce("over", none)).over(upto).alias("over")
    )
    growth = F.when(F.col("under") == 0, 1.0).otherwise(F.col("over").cast("double") / F.col("under").cast("double"))
    factors = sums.select(F.col("k").alias("age"), F.product(growth).over(onward).alias("factor"))

    daily = cells.groupBy("ds").agg(F.sum("value").cast("decimal(38,2)").alias("reported"))
    days = ends.select(F.explode(F.sequence("start", "today")).alias("ds"), "today")
    days = days.join(daily, "ds", "left").withColumn("age", F.datediff("today", "ds")).join(F.broadcast(factors), "age", "left")
    reported = F.coalesce("reported", none)
    factor = F.greatest(F.coalesce("factor", F.lit(1.0)), F.lit(1.0))
    return days.select("ds", reported.alias("reported"), (reported.cast("double") * factor).alias("expected"))


def open_deal_outlook(staging: DataFrame) -> DataFrame:
    """``Owner_ID_NK, open_deals, open_value, expected_value``: the deals each owner
    has open on the last day, and the value to expect of them within 30 days.

    An open deal is worth its value times the share of earlier open deals of its
    age, in weeks, that were won within 30 days. A deal's days are counted by
    stretches between its reports, not one by one.
    """
    states = last_of_day(staging.where("Deal_ID is not null"), "Deal_ID", ["Status_Id", "Deal_Value", "Owner_Id"])
    status = resolve_id("Status_Id")
    deal = Window.partitionBy("Deal_ID").orderBy("ingestion_date")
    later = deal.rowsBetween(1, Window.unboundedFollowing)
    today = F.broadcast(staging.agg(F.max("ingestion_date").alias("today")))
    states = states.crossJoin(today).select(
        "today",
        F.col("ingestion_date").alias("since"),
        F.coalesce(F.date_sub(F.lead("ingestion_date").over(deal), 1), "today").alias("until"),
        F.lead("ingestion_date").over(deal).isNull().alias("current"),
        F.min("ingestion_date").over(Window.partitionBy("Deal_ID")).alias("born"),
        F.min(F.when(status == WON_STATUS, F.col("ingestion_date"))).over(later).alias("won"),
        F.coalesce(status.isin(*OPEN_STATUSES), F.lit(False)).alias("open"),
        resolve_id("Owner_Id").alias("Owner_ID_NK"),
        "Deal_Value",
    ).where("open")

    tried = states.withColumn("until", F.least("until", F.date_sub("today", OUTLOOK_DAYS))).where("since <= until")
    weeks = F.sequence(F.expr("datediff(since, born) div 7"), F.expr("datediff(until, born) div 7"))
    tried = tried.withColumn("week", F.explode(weeks))
    start = F.greatest(F.datediff("since", "born"), F.col("week") * 7)
    end = F.least(F.datediff("until", "born"), F.col("week") * 7 + 6)
    sure = F.greatest(start, F.datediff("won", "born") - OUTLOOK_DAYS)
    tried = tried.groupBy("week").agg(
        F.sum(end - start + 1).alias("trials"),
        F.sum(F.when(F.col("won").isNotNull(), F.greatest(end - sure + 1, F.lit(0))).otherwise(0)).alias("successes"),
    )

    held = states.where("current").withColumn("week", F.expr("datediff(today, born) div 7"))
    all_weeks = held.agg(F.max("week").alias("last")).where("last is not null")
    all_weeks = all_weeks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("week"))
    rate = F.last(F.col("successes") / F.col("trials"), ignorenulls=True).over(Window.orderBy("week"))
    rates = all_weeks.join(tried, "week", "left").select("week", F.coalesce(rate, F.lit(0.0)).alias("rate"))
    value = F.coalesce("Deal_Value", F.lit(0))
    return held.join(F.broadcast(rates), "week").groupBy("Owner_ID_NK").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.sum(value).cast("decimal(38,2)").alias("open_value"),
        F.sum(value.cast("double") * F.col("rate")).alias("expected_value"),
    )
