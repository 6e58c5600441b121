"""Report and series jobs over the warehouse built from a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.jobs import common
from dealstar.operators.keys import dense_keys
from dealstar.operators.series import daily_series, won_history as won_rows
from dealstar.plans import audits, reports
from dealstar.plans import history, outlook, recommendations
from dealstar.plans.current_state import current_deal_state, merge_into
from dealstar.plans.parity import as_written_daily_series


def _wh(spark: SparkSession, tables_dir: str):
    return common.warehouse(spark, tables_dir)


def won_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with a win date and a positive value."""
    return won_rows(_wh(spark, tables_dir).facts).select("Deal_ID_NK", "Won_Time", "Deal_Value")


def ordered_won_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All won facts in win order with their position, whatever their value."""
    won = _wh(spark, tables_dir).facts.where(F.col("Won_Time").isNotNull())
    return dense_keys(
        won.select("Deal_ID_SK_PK", "Deal_ID_NK", "Won_Time", "Deal_Value"),
        ["Won_Time", "Deal_ID_SK_PK"],
        "position",
    ).select("position", "Deal_ID_NK", "Won_Time", "Deal_Value")


def daily_won_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily won revenue, the single series the forecasts consume."""
    return daily_series(won_rows(_wh(spark, tables_dir).facts))


def daily_won_series_with_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series of the facts plus the latest batch's raw won rows, counted again."""
    wh = _wh(spark, tables_dir)
    return daily_series(series_input_with_batch(wh))


def series_input_with_batch(wh) -> DataFrame:
    """Won facts plus the latest batch's staged won rows (which the facts may already hold)."""
    facts = won_rows(wh.facts).select("Won_Time", "Deal_Value")
    last = wh.staging.agg(F.max("ingestion_date")).first()[0]
    batch = wh.staging.where(
        (F.col("ingestion_date") == F.lit(last))
        & F.col("Won_Time").isNotNull()
        & (F.col("Deal_Value") > 0)
    ).select(F.to_date("Won_Time").alias("Won_Time"), "Deal_Value")
    return facts.unionByName(batch)


def daily_won_series_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily won revenue per owner key (-1 is a series of its own)."""
    return daily_series(won_rows(_wh(spark, tables_dir).facts), keys=["Owner_ID_FK"])


def daily_won_series_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily won revenue per client region as stored (NULL for unresolved clients)."""
    wh = _wh(spark, tables_dir)
    regions = wh.organizations.select(
        F.col("Organization_ID_SK_PK").alias("Organization_SK"), "Region"
    )
    won = won_rows(wh.facts).join(regions, "Organization_SK", "left")
    return daily_series(won, keys=["Region"])


def won_revenue_by_month_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.won_revenue_by_month_region(_wh(spark, tables_dir))


def owner_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.owner_leaderboard(_wh(spark, tables_dir))


def top_owners_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_owners_per_month(_wh(spark, tables_dir))


def product_deal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_deal_counts(_wh(spark, tables_dir))


def top_products_per_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_per_quarter(_wh(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_pairs(_wh(spark, tables_dir))


def lost_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lost_reason_breakdown(_wh(spark, tables_dir))


def time_to_win_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.time_to_win_stats(_wh(spark, tables_dir))


def win_rate_by_industry_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.win_rate_by_industry_region(_wh(spark, tables_dir))


def organization_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.organization_revenue_pareto(_wh(spark, tables_dir))


def cohort_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_conversion(_wh(spark, tables_dir))


def approx_time_to_win_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_time_to_win_quantiles(_wh(spark, tables_dir))


def approx_distinct_orgs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_orgs_per_month(common.staging(spark, tables_dir))


def approx_deal_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_deal_value_quantiles(_wh(spark, tables_dir))


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_revenue_profile(daily_won_series(spark, tables_dir))


def cumulative_won_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_won_revenue(daily_won_series(spark, tables_dir))


def upsert_deal_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per deal: every batch merged in date order into the stored
    ``deal_state`` table beside staging."""
    paths = common.staged_tables(spark, tables_dir)
    state = merge_into(common.staging(spark, tables_dir), os.path.join(paths.root, "deal_state"))
    return state.select(
        "Deal_ID",
        "ingestion_date",
        "Status_ID",
        "Won_Time",
        "Deal_Value",
        "first_batch",
        "batches",
    )


def owner_portfolio_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.owner_portfolio(current_deal_state(common.staging(spark, tables_dir)))


def extract_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.file_checks(
        common.extract_files(spark, tables_dir), common.deal_rows(spark, tables_dir)
    )


def extract_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that can't load cleanly, with every reason; written as ``quarantine`` beside staging."""
    path = os.path.join(common.staged_tables(spark, tables_dir).root, "quarantine")
    audits.quarantine(common.deal_rows(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_rows(common.deal_rows(spark, tables_dir))


def as_written_org_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and organization id: attribute tuples a whole-tuple dedup would insert."""
    return audits.as_written_org_tuples(common.staging(spark, tables_dir))


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dimension_conflicts(common.staging(spark, tables_dir))


def unresolved_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unresolved_keys(_wh(spark, tables_dir).facts)


def skipped_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.skipped_rows(common.staging(spark, tables_dir))


def late_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return audits.late_wins(wh.staging, wh.facts)


def deal_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.status_changes(common.staging(spark, tables_dir))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.name_variants(_wh(spark, tables_dir).products)


def batch_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.batch_load_summary(_wh(spark, tables_dir))


def fact_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.key_integrity(_wh(spark, tables_dir))


def as_written_daily_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series of the unfixed loads, duplicates and double counting included."""
    return as_written_daily_series(common.staging(spark, tables_dir))


def missed_late_win_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per win month: revenue recorded by the facts and late-win revenue they miss."""
    wh = _wh(spark, tables_dir)
    return audits.missed_late_win_revenue(wh.staging, wh.facts)


def owner_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a sales rep has had and when it was valid."""
    return history.owner_name_history(common.staging(spark, tables_dir))


def open_deals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals open at the end of each day, their value, and how many opened and closed."""
    return history.open_deals_by_day(common.staging(spark, tables_dir))


def won_revenue_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won revenue per day so far, and what it will come to once late reports are in."""
    return outlook.won_revenue_nowcast(common.staging(spark, tables_dir))


def open_deal_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue to expect from each owner's open deals within 30 days."""
    return outlook.open_deal_outlook(common.staging(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products to offer each client next."""
    return recommendations.product_recommendations(common.staging(spark, tables_dir))
