"""The star schema over a staging table, as one set of DataFrame plans.

``build_warehouse`` returns every warehouse table as it stands after loading
all batches of ``staging`` in ingestion-date order. It runs the same loads as
the daily job, over all batches at once: the loads' first-batch rule makes
the two agree, and the backfill needs one pass per table instead of one job
per day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.operators.warehouse import (
    calendar_rows,
    new_bridge_rows,
    new_fact_rows,
    new_organization_rows,
    new_owner_rows,
    new_product_rows,
    new_status_rows,
)
from dealstar.sources.staging import materialize


@dataclass
class Warehouse:
    """Warehouse tables; each carries ``batch_date`` except the calendar."""

    staging: DataFrame
    owners: DataFrame
    statuses: DataFrame
    organizations: DataFrame
    products: DataFrame
    calendar: DataFrame
    facts: DataFrame
    bridge: DataFrame


def build_warehouse(staging: DataFrame) -> Warehouse:
    """All warehouse tables after loading every batch of ``staging`` in order."""
    spark = staging.sparkSession
    owners = materialize(new_owner_rows(staging), "owners")
    statuses = materialize(new_status_rows(staging), "statuses")
    organizations = materialize(new_organization_rows(staging), "organizations")
    products = materialize(new_product_rows(staging), "products")
    last = staging.agg(F.max("ingestion_date")).first()[0]
    if last is None:
        calendar = calendar_rows(spark, "1900-01-01")
    else:
        calendar = calendar_rows(spark, last)
    facts = materialize(new_fact_rows(staging, owners, statuses, organizations), "facts")
    # every table is written once: reports read the columns they need, and Spark
    # broadcasts the dimensions whose files are small
    bridge = materialize(new_bridge_rows(staging, facts, products), "bridge")
    return Warehouse(
        staging=staging,
        owners=owners,
        statuses=statuses,
        organizations=organizations,
        products=products,
        calendar=calendar,
        facts=facts,
        bridge=bridge,
    )
