"""Reports over the star schema: revenue, reps, products, win rates and cohorts.

Every report is an aggregate over the facts (or the daily series) with
partial aggregation before the shuffle, so a client holding a tenth of all
deals adds rows to many map-side buffers rather than one oversized group.
Rankings partition by the reporting period; global running totals go
through ``ranked_running_sum``, which never puts all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealstar.functions import day_name, resolve_id, weekday_monday0
from dealstar.operators.keys import dense_keys
from dealstar.operators.series import won_history
from dealstar.operators.warehouse import BATCH
from dealstar.plans.warehouse import Warehouse

MONEY_SUM = "decimal(38,2)"


def scalar(one_row: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return one_row.first()[0]


def _exact_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _org_attrs(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.organizations.select(
        F.col("Organization_ID_SK_PK").alias("Organization_SK"), *cols
    )


def won_revenue_by_month_region(wh: Warehouse) -> DataFrame:
    """Per year, month of win and client region: won deals and their exact value."""
    won = won_history(wh.facts).join(_org_attrs(wh, "Region"), "Organization_SK", "left")
    return won.groupBy(
        F.year("Won_Time").cast("long").alias("year"),
        F.month("Won_Time").cast("long").alias("month"),
        "Region",
    ).agg(F.count(F.lit(1)).alias("won_deals"), _exact_sum("Deal_Value").alias("won_value"))


def _rate(won: Column, lost: Column) -> Column:
    total = won + lost
    return F.when(total > 0, won / total).cast("double")


def owner_leaderboard(wh: Warehouse) -> DataFrame:
    """Per sales rep: deals, wins, losses, won revenue and win rate."""
    facts = wh.facts.where(F.col("Owner_ID_FK") != -1)
    won = F.col("Won_Time").isNotNull()
    counts = facts.groupBy("Owner_ID_FK").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(won).alias("won_deals"),
        F.count_if(F.col("Lost_Reason").isNotNull()).alias("lost_deals"),
        F.sum(F.when(won & (F.col("Deal_Value") > 0), F.col("Deal_Value"))).alias("_won"),
    )
    owners = wh.owners.select(
        F.col("Owner_ID_SK_PK").alias("Owner_ID_FK"), "Owner_ID_NK", "Owner"
    )
    return counts.join(owners, "Owner_ID_FK").select(
        "Owner_ID_NK",
        "Owner",
        "deals",
        "won_deals",
        "lost_deals",
        F.coalesce(F.col("_won"), F.lit(0)).cast(MONEY_SUM).alias("won_value"),
        _rate(F.col("won_deals"), F.col("lost_deals")).alias("win_rate"),
    )


def top_owners_per_month(wh: Warehouse, top: int = 5) -> DataFrame:
    """The ``top`` reps by won revenue in each month (ties to the smaller id)."""
    owners = wh.owners.select(F.col("Owner_ID_SK_PK").alias("Owner_ID_FK"), "Owner_ID_NK")
    won = won_history(wh.facts).where(F.col("Owner_ID_FK") != -1).join(owners, "Owner_ID_FK")
    per_month = won.groupBy(
        F.trunc("Won_Time", "month").alias("month"), "Owner_ID_NK"
    ).agg(_exact_sum("Deal_Value").alias("won_value"))
    w = Window.partitionBy("month").orderBy(F.desc("won_value"), "Owner_ID_NK")
    ranked = per_month.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "Owner_ID_NK", "won_value")


def product_deal_counts(wh: Warehouse) -> DataFrame:
    """Per product: deals listing it, how many were won, and their full won value."""
    won = won_history(wh.facts).select(
        F.col("Deal_ID_SK_PK").alias("Deal_ID_FK"), F.col("Deal_Value").alias("_won_value")
    )
    linked = wh.bridge.join(won, "Deal_ID_FK", "left")
    per_product = linked.groupBy("Product_ID_FK").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("_won_value").alias("won_deals"),
        F.sum("_won_value").alias("_won"),
    )
    products = wh.products.select(F.col("Product_SK_PK").alias("Product_ID_FK"), "Product")
    return per_product.join(products, "Product_ID_FK").select(
        "Product",
        "deals",
        "won_deals",
        F.coalesce(F.col("_won"), F.lit(0)).cast(MONEY_SUM).alias("won_value"),
    )


def top_products_per_quarter(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` products on the most won deals of each quarter."""
    won = won_history(wh.facts).select(
        F.col("Deal_ID_SK_PK").alias("Deal_ID_FK"),
        F.year("Won_Time").cast("long").alias("year"),
        F.quarter("Won_Time").cast("long").alias("quarter"),
    )
    products = wh.products.select(F.col("Product_SK_PK").alias("Product_ID_FK"), "Product")
    counts = (
        wh.bridge.join(won, "Deal_ID_FK")
        .groupBy("year", "quarter", "Product_ID_FK")
        .agg(F.count(F.lit(1)).alias("won_deals"))
        .join(products, "Product_ID_FK")
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.desc("won_deals"), "Product")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= top).select(
        "year", "quarter", "rank", "Product", "won_deals"
    )


def product_pairs(wh: Warehouse, min_deals: int = 5) -> DataFrame:
    """Pairs of products listed together on at least ``min_deals`` deals, with lift.

    A pair can only reach the threshold if both products do, so products below
    it are dropped before pairs are formed (the Apriori rule). Pairs are then
    generated inside each deal from its sorted product ids, exactly once per
    pair, so a deal with k kept products yields k(k-1)/2 rows; the list
    grows with the rows of the deal. Names are attached after the counts are
    reduced.
    """
    bridge = wh.bridge.select("Deal_ID_FK", "Product_ID_FK")
    total = scalar(bridge.agg(F.countDistinct("Deal_ID_FK")))
    per_product = bridge.groupBy("Product_ID_FK").agg(F.count(F.lit(1)).alias("_deals"))
    frequent = per_product.where(F.col("_deals") >= min_deals)
    kept = bridge.join(frequent.select("Product_ID_FK"), "Product_ID_FK", "left_semi")
    per_deal = (
        kept.groupBy("Deal_ID_FK")
        .agg(F.array_sort(F.collect_list("Product_ID_FK")).alias("_ps"))
        .where(F.size("_ps") >= 2)
    )
    # Each pair (a, b) with a listed before b in the deal's sorted ids, once.
    pairs_of_deal = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("_ps") - 1),
            lambda i: F.transform(
                F.slice("_ps", i + 1, F.size("_ps") - i),
                lambda b: F.struct(F.element_at("_ps", i).alias("_pa"), b.alias("_pb")),
            ),
        )
    )
    pairs = (
        per_deal.select(F.explode(pairs_of_deal).alias("_pair"))
        .groupBy("_pair._pa", "_pair._pb")
        .agg(F.count(F.lit(1)).alias("deals"))
        .where(F.col("deals") >= min_deals)
    )
    named = frequent.join(
        wh.products.select(F.col("Product_SK_PK").alias("Product_ID_FK"), "Product"), "Product_ID_FK"
    )
    na = named.select(F.col("Product_ID_FK").alias("_pa"), F.col("Product").alias("_na"), F.col("_deals").alias("_da"))
    nb = named.select(F.col("Product_ID_FK").alias("_pb"), F.col("Product").alias("_nb"), F.col("_deals").alias("_db"))
    out = pairs.join(na, "_pa").join(nb, "_pb")
    a_first = F.col("_na") < F.col("_nb")
    return out.select(
        F.when(a_first, F.col("_na")).otherwise(F.col("_nb")).alias("product_a"),
        F.when(a_first, F.col("_nb")).otherwise(F.col("_na")).alias("product_b"),
        "deals",
        F.when(a_first, F.col("_da")).otherwise(F.col("_db")).alias("deals_a"),
        F.when(a_first, F.col("_db")).otherwise(F.col("_da")).alias("deals_b"),
        (
            F.col("deals").cast("double")
            * F.lit(float(total or 0))
            / (F.col("_da").cast("double") * F.col("_db").cast("double"))
        ).alias("lift"),
    )


def lost_reason_breakdown(wh: Warehouse) -> DataFrame:
    """Per lost-reason text: lost deals, lost value and share of all lost deals."""
    lost = wh.facts.where(F.col("Lost_Reason").isNotNull())
    per_reason = lost.groupBy("Lost_Reason").agg(
        F.count(F.lit(1)).alias("lost_deals"), _exact_sum("Deal_Value").alias("lost_value")
    )
    total = scalar(lost.agg(F.count(F.lit(1))))
    return per_reason.select(
        "Lost_Reason",
        "lost_deals",
        "lost_value",
        (F.col("lost_deals") / F.lit(total)).cast("double").alias("share"),
    )


def days_to_win(wh: Warehouse) -> DataFrame:
    """``Industry, days`` for facts with both dates; Industry NULL for unresolved clients."""
    facts = wh.facts.where(
        F.col("Won_Time").isNotNull() & F.col("Deal_Created_Date").isNotNull()
    )
    return facts.join(_org_attrs(wh, "Industry"), "Organization_SK", "left").select(
        "Industry",
        F.datediff("Won_Time", "Deal_Created_Date").cast("long").alias("days"),
    )


def time_to_win_stats(wh: Warehouse) -> DataFrame:
    """Per industry: count, mean, exact lower median and maximum of days to win.

    The median comes from counts per (industry, days value), so its cost is
    bounded by distinct day counts, not by the number of deals.
    """
    counts = days_to_win(wh).groupBy("Industry", "days").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("Industry")
    upto = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "Industry",
        "days",
        "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(group).alias("_total"),
    )
    return cum.groupBy("Industry").agg(
        F.sum("_n").cast("long").alias("deals"),
        (F.sum(F.col("days") * F.col("_n")) / F.sum("_n")).cast("double").alias("mean_days"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("days"))).cast("long").alias("median_days"),
        F.max("days").cast("long").alias("max_days"),
    )


def approx_time_to_win_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of days to win per industry.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; with ``accuracy`` 10000 the rank error is 0.01%.
    """
    qs = [0.5, 0.9, 0.99]
    sketch = days_to_win(wh).groupBy("Industry").agg(
        F.percentile_approx("days", qs, accuracy).alias("_v")
    )
    return sketch.select(
        "Industry",
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("days"))
        ).alias("_z"),
    ).select(F.col("_z.q").alias("q"), F.col("_z.days").cast("long").alias("days"), "Industry").select(
        "Industry", "q", "days"
    )


def approx_distinct_orgs_per_month(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct resolving organization ids per month of extracts (HyperLogLog++)."""
    return (
        staging.select(
            F.trunc("ingestion_date", "month").alias("month"),
            resolve_id("Organization_ID").alias("_org"),
        )
        .where(F.col("_org").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("_org", rsd).alias("orgs"))
    )


def approx_deal_value_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of deal value per creation month."""
    qs = [0.25, 0.5, 0.75, 0.95]
    facts = wh.facts.where(
        F.col("Deal_Value").isNotNull() & F.col("Deal_Created_Date").isNotNull()
    )
    sketch = facts.groupBy(F.trunc("Deal_Created_Date", "month").alias("month")).agg(
        F.percentile_approx("Deal_Value", qs, accuracy).alias("_v")
    )
    return sketch.select(
        "month",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z"),
    ).select("month", F.col("_z.q").alias("q"), F.col("_z.value").cast("decimal(18,2)").alias("value"))


def win_rate_by_industry_region(wh: Warehouse) -> DataFrame:
    """Per client industry and region: deals, wins, losses and win rate."""
    facts = wh.facts.where(F.col("Organization_SK") != -1).join(
        _org_attrs(wh, "Industry", "Region"), "Organization_SK"
    )
    counts = facts.groupBy("Industry", "Region").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.col("Won_Time").isNotNull()).alias("won_deals"),
        F.count_if(F.col("Lost_Reason").isNotNull()).alias("lost_deals"),
    )
    return counts.select(
        "Industry",
        "Region",
        "deals",
        "won_deals",
        "lost_deals",
        _rate(F.col("won_deals"), F.col("lost_deals")).alias("win_rate"),
    )


def ranked_running_sum(
    df: DataFrame, order_by: list, value_col: str, rank_col: str, cum_col: str
) -> DataFrame:
    """Global rank and running sum of ``value_col`` in ``order_by`` order.

    Built on ``dense_keys``: the rank is the dense key; the running sum adds
    the totals of earlier range partitions to a sum inside each partition.
    """
    keyed = dense_keys(df, order_by, rank_col)
    bucket = F.floor((F.col(rank_col) - 1) / F.lit(1 << 16))
    keyed = keyed.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(F.sum(value_col).alias("_bsum"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_bucket").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(cum_col, F.col("_off") + F.sum(value_col).over(inside))
        .drop("_bucket", "_off")
    )


def organization_revenue_pareto(wh: Warehouse, share: float = 0.8) -> DataFrame:
    """Organizations ranked by won revenue, with cumulative share and the top-80% mark."""
    orgs = wh.organizations.select(
        F.col("Organization_ID_SK_PK").alias("Organization_SK"), "Organization_ID_NK"
    )
    per_org = (
        won_history(wh.facts)
        .where(F.col("Organization_SK") != -1)
        .join(orgs, "Organization_SK")
        .groupBy("Organization_ID_NK")
        .agg(_exact_sum("Deal_Value").alias("won_value"))
    )
    ranked = ranked_running_sum(
        per_org, [F.desc("won_value"), F.asc("Organization_ID_NK")], "won_value", "rank", "_cum"
    )
    total = F.lit(scalar(per_org.agg(F.sum("won_value")))).cast(MONEY_SUM).cast("double")
    cum_share = F.col("_cum").cast("double") / total
    prev_share = (F.col("_cum") - F.col("won_value")).cast("double") / total
    return ranked.select(
        "Organization_ID_NK",
        F.col("won_value").cast(MONEY_SUM).alias("won_value"),
        F.col("rank").cast("long").alias("rank"),
        cum_share.alias("cum_share"),
        ((F.col("rank") == 1) | (prev_share < F.lit(share))).alias("top80"),
    )


def cohort_conversion(wh: Warehouse) -> DataFrame:
    """Per creation month: deals, and those won within 30 days, 90 days and at all."""
    facts = wh.facts.where(F.col("Deal_Created_Date").isNotNull())
    lag = F.datediff("Won_Time", "Deal_Created_Date")
    won = F.col("Won_Time").isNotNull()
    return facts.groupBy(F.trunc("Deal_Created_Date", "month").alias("cohort")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(won & (lag <= 30)).alias("won_30"),
        F.count_if(won & (lag <= 90)).alias("won_90"),
        F.count_if(won).alias("won_any"),
    )


def weekday_revenue_profile(series: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday (Monday 0), zero days included."""
    wd = weekday_monday0(F.col("ds"))
    return series.groupBy(wd.alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("y").alias("mean_y"),
        F.first(day_name(F.col("ds"))).alias("day_name"),
    ).select(
        "weekday",
        "day_name",
        "days",
        F.col("mean_y").cast("double").alias("mean_y"),
        F.col("weekday").isin(5, 6).alias("is_weekend"),
    )


def cumulative_won_revenue(series: DataFrame) -> DataFrame:
    """Year-to-date revenue per series day, restarting each January 1."""
    w = (
        Window.partitionBy(F.year("ds"))
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.select("ds", "y", F.sum("y").over(w).alias("ytd"))


def owner_portfolio(current_state: DataFrame) -> DataFrame:
    """Per resolved owner: open deals (status 3 or 4), their value and oldest first batch."""
    open_deals = current_state.where(F.col("Status_ID").isin(3, 4)).withColumn(
        "Owner_ID_NK", resolve_id("Owner_Id")
    ).where(F.col("Owner_ID_NK").isNotNull())
    return open_deals.groupBy("Owner_ID_NK").agg(
        F.count(F.lit(1)).alias("open_deals"),
        _exact_sum("Deal_Value").alias("open_value"),
        F.min("first_batch").alias("oldest_open_batch"),
    )
