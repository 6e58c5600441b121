"""The daily run: stage one workbook, update the star schema, refresh the forecast.

Tables live under one warehouse folder, one Parquet dataset each. Every load
computes its new rows against the stored table (anti join on the natural
key), materializes them and appends them, so:

- a workbook staged again replaces its earlier staging rows, and reloading a
  batch adds no dimension, fact or bridge rows;
- a run stopped after any step and run again reaches the same end state,
  because finished steps find nothing new and unfinished ones resume;
- a missing workbook or a malformed date fails that request only.

Runs must be applied by one writer at a time, in the order they are requested.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.operators import warehouse as W
from dealstar.operators.keys import dense_keys, max_key, unseen
from dealstar.plans.audits import LOG_FORMAT, batch_counts
from dealstar.plans.forecasting import (
    facts_with_forecast,
    forecast_series,
    latest_forecast,
    next_day_forecast,
    publish_forecast,
    read_forecasts,
)
from dealstar.plans.run_log import run_forecasts, run_series
from dealstar.plans.warehouse import Warehouse, build_warehouse
from dealstar.session import table_exists
from dealstar.sources.extracts import stage_rows
from dealstar.sources.staging import materialize, read_batch, read_staging, write_staging

_ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

TABLES = [
    "staging",
    "dim_owners",
    "dim_products",
    "dim_organizations",
    "dim_status",
    "dim_date",
    "fact_deals",
    "bridge",
    "forecasts",
    "batch_log",
    "runs",
]


@dataclass
class WarehousePaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name in TABLES:
            return os.path.join(self.root, name)
        raise AttributeError(name)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if table_exists(spark, path) else None


def _append(df: DataFrame, path: str) -> int:
    """Materialize new rows, then append them; returns how many were added."""
    rows = materialize(df, "new-rows")
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(path)
    return n


def parse_run_date(text: str) -> dt.date | None:
    """A requested date: exactly YYYY-MM-DD naming a real day, else None."""
    if text is None or not _ISO_DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def stage_workbook(spark: SparkSession, rows: DataFrame, paths: WarehousePaths) -> int:
    """Stage one workbook's rows, replacing any earlier staging of that workbook;
    returns the staged row count."""
    staged = materialize(stage_rows(rows), "workbook")
    n = staged.count()
    if n:
        write_staging(staged, paths.staging)
    return n


RUNS_DDL = (
    "run long, request_id long, requested_at timestamp, run_date date, source_file string, staged_rows long, log string"
)
_EMPTY = {
    "dim_owners": "Owner_ID_SK_PK long, Owner_ID_NK long, Owner string, batch_date date",
    "dim_status": "Status_ID_SK_PK long, Status_ID_NK long, Status string, batch_date date",
    "dim_organizations": "Organization_ID_SK_PK long, Organization_ID_NK long, Won_Deals long, "
    "Lost_Deals long, Region string, Employee_Count string, Industry string, batch_date date",
}


def _read_or_empty(spark: SparkSession, paths: WarehousePaths, name: str) -> DataFrame:
    found = _read(spark, getattr(paths, name))
    return found if found is not None else spark.createDataFrame([], _EMPTY[name])


def load_batch(spark: SparkSession, ingestion_date: dt.date, paths: WarehousePaths) -> dict[str, int]:
    """Run the seven loads for one staged date, in the order owners, products,
    organizations, statuses, calendar, facts, bridge; returns new rows per table."""
    return load_rows(read_batch(spark, paths.staging, ingestion_date), ingestion_date, paths)


def load_rows(batch: DataFrame, end: dt.date, paths: WarehousePaths) -> dict[str, int]:
    """The seven loads of ``load_batch`` over staging rows of any dates up to ``end``."""
    spark = batch.sparkSession
    added: dict[str, int] = {}
    steps = [
        ("dim_owners", W.new_owner_rows),
        ("dim_products", W.new_product_rows),
        ("dim_organizations", W.new_organization_rows),
        ("dim_status", W.new_status_rows),
    ]
    for name, load in steps:
        path = getattr(paths, name)
        added[name] = _append(load(batch, _read(spark, path)), path)
    added["dim_date"] = _append(
        W.calendar_rows(spark, end, _read(spark, paths.dim_date)), paths.dim_date
    )
    added["fact_deals"] = _append(
        W.new_fact_rows(
            batch,
            _read_or_empty(spark, paths, "dim_owners"),
            _read_or_empty(spark, paths, "dim_status"),
            _read_or_empty(spark, paths, "dim_organizations"),
            _read(spark, paths.fact_deals),
            stored_dimensions=True,
        ),
        paths.fact_deals,
    )
    batch_counts(batch).write.mode("append").parquet(paths.batch_log)
    facts, products = _read(spark, paths.fact_deals), _read(spark, paths.dim_products)
    added["bridge"] = (
        _append(W.new_bridge_rows(batch, facts, products, _read(spark, paths.bridge)), paths.bridge)
        if facts is not None and products is not None
        else 0
    )
    return added


def refresh_forecast(
    spark: SparkSession, ingestion_date: dt.date, paths: WarehousePaths, include_batch: bool = False
) -> int:
    """Forecast tomorrow from all loaded facts; appends nothing if every model fails.

    ``include_batch`` adds the day's staged won rows on top of the facts.
    """
    if not table_exists(spark, paths.fact_deals):
        return 0
    facts = spark.read.parquet(paths.fact_deals)
    batch = read_batch(spark, paths.staging, ingestion_date) if include_batch else None
    series = forecast_series(facts, batch)
    return publish_forecast(next_day_forecast(series, ingestion_date), paths.forecasts)


def run_day(
    spark: SparkSession,
    workbook_rows: DataFrame,
    ingestion_date: dt.date,
    paths: WarehousePaths,
    include_batch: bool = False,
) -> dict[str, int]:
    """Stage a workbook, load its date and refresh the forecast."""
    staged = stage_workbook(spark, workbook_rows, paths)
    added = load_batch(spark, ingestion_date, paths) if table_exists(spark, paths.staging) else {}
    added["staging"] = staged
    added["forecasts"] = refresh_forecast(spark, ingestion_date, paths, include_batch)
    return added


def request_outcomes(requests: DataFrame, extract_files: DataFrame, deal_rows: DataFrame) -> DataFrame:
    """What each run request does, in request order: ``request_id, run_date,
    outcome, staged_rows``.

    ``outcome`` is 'bad_date' (not exactly YYYY-MM-DD naming a real day),
    'missing_file' (no such workbook in the folder), 'loaded' (first run of
    the workbook) or 'reloaded' (a later run of the same workbook).
    """
    text = F.col("requested_date")
    run_date = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )
    reqs = requests.select(
        "request_id",
        "requested_at",
        run_date.alias("run_date"),
        F.concat(F.col("extract_folder"), F.lit("/deals_"), text, F.lit(".xlsx")).alias("workbook"),
    )
    files = extract_files.select(F.col("source_file").alias("workbook")).distinct()
    counts = deal_rows.groupBy(F.col("source_file").alias("workbook")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    found = reqs.join(files.withColumn("_found", F.lit(True)), "workbook", "left").join(
        counts, "workbook", "left"
    )
    ok = F.col("run_date").isNotNull() & F.col("_found").isNotNull()
    order = Window.partitionBy("workbook", ok).orderBy("requested_at", "request_id")
    ranked = found.withColumn("_nth", F.row_number().over(order))
    outcome = (
        F.when(F.col("run_date").isNull(), "bad_date")
        .when(F.col("_found").isNull(), "missing_file")
        .when(F.col("_nth") == 1, "loaded")
        .otherwise("reloaded")
    )
    return ranked.select(
        "request_id",
        "run_date",
        outcome.alias("outcome"),
        F.when(ok, F.coalesce(F.col("_rows"), F.lit(0))).cast("long").alias("staged_rows"),
    )


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    extract_files: DataFrame,
    deal_rows: DataFrame,
    warehouse_root: str,
    include_batch: bool = False,
) -> DataFrame:
    """Apply run requests one at a time in request order; returns their outcomes.

    The request list is a small control table, read once on the driver; each
    request is then a set of distributed Spark jobs over its workbook.
    """
    outcomes = materialize(request_outcomes(requests, extract_files, deal_rows), "outcomes")
    wanted = requests.join(outcomes.where("staged_rows is not null"), "request_id", "left_semi")
    for row in wanted.orderBy("requested_at", "request_id").select("request_id").collect():
        own = requests.where(F.col("request_id") == row.request_id)
        run_backlog(spark, own, extract_files, deal_rows, warehouse_root, include_batch)
    return outcomes


def number_runs(requests: DataFrame, outcomes: DataFrame, paths: WarehousePaths) -> DataFrame:
    """Log the requests that load a workbook, numbered in the order they ran.

    ``run`` continues from the highest number stored; a request that is applied
    again keeps its number. ``calendar_end`` is the latest date run so far.
    """
    spark = requests.sparkSession
    stored = _read(spark, paths.runs)
    workbook = F.concat("extract_folder", F.lit("/deals_"), "requested_date", F.lit(".xlsx"))
    made = outcomes.where("staged_rows is not null").join(
        requests.select("request_id", "requested_at", workbook.alias("source_file")), "request_id"
    )
    new = dense_keys(unseen(made, stored, ["request_id"]), ["requested_at", "request_id"], "run", max_key(stored, "run"))
    log = F.format_string(LOG_FORMAT, F.col("staged_rows"), F.date_format("run_date", "yyyy-MM-dd")).alias("log")
    _append(new.select("run", "request_id", "requested_at", "run_date", "source_file", "staged_rows", log), paths.runs)
    runs = _read(spark, paths.runs)
    if runs is None:
        return new.withColumn("calendar_end", F.col("run_date"))
    # each date's first run: at most one entry for a day of the calendar
    dates = runs.groupBy("run_date").agg(F.min("run").alias("since"))
    dates = dates.agg(F.collect_list(F.struct("since", "run_date")).alias("dates"))
    so_far = F.filter("dates", lambda d: d["since"] <= F.col("run"))
    return (
        runs.join(requests, "request_id", "left_semi")
        .crossJoin(F.broadcast(dates))
        .withColumn("calendar_end", F.array_max(F.transform(so_far, lambda d: d["run_date"])))
        .drop("dates")
    )


def load_runs(staging: DataFrame, end: dt.date, paths: WarehousePaths) -> None:
    """The seven loads over staging rows that carry ``run`` and ``calendar_end``, in
    turn; every table gets the rows that loading run by run would add."""
    spark = staging.sparkSession

    def load(name: str, rows: DataFrame) -> DataFrame:
        _append(rows, getattr(paths, name))
        stored = _read(spark, getattr(paths, name))
        return rows.limit(0) if stored is None else stored

    def held(name: str) -> DataFrame | None:
        return _read(spark, getattr(paths, name))

    owners = load("dim_owners", W.new_owner_rows(staging, held("dim_owners"), by="run"))
    products = load("dim_products", W.new_product_rows(staging, held("dim_products"), by="run"))
    organizations = load("dim_organizations", W.new_organization_rows(staging, held("dim_organizations"), by="run"))
    statuses = load("dim_status", W.new_status_rows(staging, held("dim_status"), by="run"))
    load("dim_date", W.calendar_rows(spark, end, held("dim_date")))
    facts = W.new_fact_rows(
        staging, owners, statuses, organizations, held("fact_deals"), by="run", calendar_end="calendar_end"
    )
    facts = load("fact_deals", facts)
    load("bridge", W.new_bridge_rows(staging, facts, products, held("bridge"), by="run"))


def run_backlog(
    spark: SparkSession,
    requests: DataFrame,
    extract_files: DataFrame,
    deal_rows: DataFrame,
    warehouse_root: str,
    include_batch: bool = False,
) -> DataFrame:
    """Apply a whole list of run requests in one pass; returns their outcomes.

    The tables are those that ``run_requests`` leaves, at the cost of one run:
    what an earlier request inserted stays, even if its date is later, and every
    request stores its own forecast. Each workbook replaces its own staging rows
    only. A list may follow others; one that is applied again, after a stop or
    not, adds what is missing. A bad date or missing workbook concerns its own
    request only. With ``include_batch``, a request's forecast counts the won
    rows of its workbook on top of the facts.

    A warehouse is loaded by requests or, with ``run_day``, by dates, not both.
    """
    paths = WarehousePaths(warehouse_root)
    outcomes = materialize(request_outcomes(requests, extract_files, deal_rows), "outcomes")
    runs = materialize(number_runs(requests, outcomes, paths), "runs")
    end, *days = runs.agg(F.max("calendar_end"), F.min("run_date"), F.max("run_date")).first()
    if end is None:
        return outcomes
    books = runs.groupBy("source_file").agg(F.min(F.struct("run", "calendar_end")).alias("first"))
    books = books.select("source_file", "first.*")
    write_staging(stage_rows(deal_rows.join(books, "source_file", "left_semi")), paths.staging)
    staging = read_staging(spark, paths.staging).where(F.col("ingestion_date").between(*days)).join(books, "source_file")
    load_runs(staging, end, paths)

    facts = _read(spark, paths.fact_deals)
    if facts is not None:
        series = run_series(runs, facts, staging if include_batch else None)
        stored = read_forecasts(spark, paths.forecasts)
        _append(unseen(run_forecasts(runs, series), stored, ["request_id"]), paths.forecasts)
    return outcomes


def stored_runs(spark: SparkSession, paths: WarehousePaths) -> DataFrame:
    """The log of applied requests, empty before the first."""
    found = _read(spark, paths.runs)
    return found if found is not None else spark.createDataFrame([], RUNS_DDL)


def stored_facts(spark: SparkSession, paths: WarehousePaths) -> DataFrame:
    """The facts loaded by requests, each with its ``run``; empty before the first."""
    found = _read(spark, paths.fact_deals)
    return found if found is not None else spark.createDataFrame([], f"{schemas.FACT_DDL}, run long")


def write_warehouse(staging: DataFrame, paths: WarehousePaths) -> Warehouse:
    """Build every warehouse table from all batches of ``staging`` and write them,
    with the batch log, in place of earlier ones."""
    built = build_warehouse(staging)
    for name, table in {
        "dim_owners": built.owners,
        "dim_products": built.products,
        "dim_organizations": built.organizations,
        "dim_status": built.statuses,
        "dim_date": built.calendar,
        "fact_deals": built.facts,
        "bridge": built.bridge,
        "batch_log": batch_counts(staging),
    }.items():
        table.write.mode("overwrite").parquet(getattr(paths, name))
    return built


def published_facts(spark: SparkSession, paths: WarehousePaths) -> DataFrame:
    """The fact table in its published shape: every fact plus one -2 row with
    the latest forecast (NULL prediction columns before the first forecast)."""
    facts = _read(spark, paths.fact_deals)
    if facts is None:
        facts = spark.createDataFrame([], f"{schemas.FACT_DDL}, batch_date date")
    latest = latest_forecast(read_forecasts(spark, paths.forecasts))
    return facts_with_forecast(spark, facts, latest)
