"""Loader jobs: each opens a warehouse over a folder of tables, runs one load and
returns the rows it wrote. Batch defaults to the latest landed batch and its
as-of date to that batch's date.

The source folder is never written: the warehouse writes its commits under the
cluster's shared checkpoint folder and reads untouched tables from the source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import catchup
from stockroom.plans import loaders
from stockroom.plans.common import (
    ALL_ENDPOINTS, DEFAULT_AS_OF, batch_date, batch_status, batches, latest_batch, open_warehouse,
)
from stockroom.sources.landing import response_status
from stockroom.sources.warehouse import Warehouse


def _batch(wh: Warehouse, batch: str | None) -> str:
    return batch if batch is not None else latest_batch(wh)


def register_new_symbols(spark: SparkSession, source_dir: str, batch: str | None = None,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Register the batch's new index constituents under consecutive ids in feed order; returns the
    added registry rows."""
    wh = open_warehouse(spark, source_dir)
    return loaders.register_symbols(wh, _batch(wh, batch), run_time)


def refresh_profiles(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Replace the profile snapshot from the batch's profile responses, keeping stored rows where
    the fetch failed; returns the new snapshot."""
    wh = open_warehouse(spark, source_dir)
    return loaders.refresh_profiles(wh, _batch(wh, batch))


def load_price_history(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Append the batch's new daily bars, per symbol from its stored watermark to the batch date;
    returns the appended bars."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_prices(wh, _batch(wh, batch))


def first_load_prices(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Bootstrap the price history from one batch into an empty table (every id asked from
    1900-01-01); returns the rows written."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_prices(wh, _batch(wh, batch), first_load=True)


def load_income_statements(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Append the batch's new quarterly income statements; returns the appended rows."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_statements(wh, schemas.INCOME, _batch(wh, batch))


def load_balance_sheets(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Append the batch's new quarterly balance sheets; returns the appended rows."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_statements(wh, schemas.BALANCE, _batch(wh, batch))


def load_cash_flow_statements(spark: SparkSession, source_dir: str,
                              batch: str | None = None) -> DataFrame:
    """Append the batch's new quarterly cash-flow statements; returns the appended rows."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_statements(wh, schemas.CASH_FLOW, _batch(wh, batch))


def load_financial_statements(spark: SparkSession, source_dir: str,
                              batch: str | None = None) -> DataFrame:
    """Load the three statement kinds of one batch, each committed before the next; returns the
    appended keys of all three."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_all_statements(wh, _batch(wh, batch))


def load_macro_series(spark: SparkSession, source_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild economic_data from the catalogued macro series as known at the as-of date; returns
    the new table."""
    wh = open_warehouse(spark, source_dir)
    return loaders.load_macro(wh, as_of)


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild ``dim_date``; fact date keys that name no calendar day are written to
    ``calendar_gaps`` for review."""
    wh = open_warehouse(spark, source_dir)
    calendar = loaders.load_calendar(wh)
    gaps = loaders.calendar_gaps(calendar, {t: wh.read(t) for t in schemas.FACT_TABLES})
    wh.tables.setdefault("calendar_gaps", gaps.schema)
    wh.replace("calendar_gaps", gaps)
    return calendar


# ---------------------------------------------------------------- whole runs
def daily_run(wh: Warehouse, batch: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One daily run in dependency order, each step committing its own table and
    seeing what the previous steps left. Returns ``table_name, rows_written``.

    Response status of the batch is computed once and written as
    ``response_status`` for the loaders and reports to share, and the record rows
    of its current ok responses are staged once for all six loaders.
    """
    as_of = batch_date(batch)
    landed = wh.read("landed_records")
    status = batch_status(landed, batch, ALL_ENDPOINTS)
    wh.tables.setdefault("response_status", status.schema)
    status = wh.replace("response_status", status)
    records = loaders.stage_current_records(wh, ALL_ENDPOINTS, "batch_records", batch=batch)
    counts = []
    counts.append(("all_symbols",
                   loaders.register_symbols(wh, batch, run_time, status, records).count()))
    counts.append(("dim_stock_profile", loaders.refresh_profiles(wh, batch, status, records).count()))
    counts.append(("fact_price_history",
                   loaders.load_prices(wh, batch, as_of, status, records=records).count()))
    for kind in schemas.STATEMENT_KINDS:
        counts.append((kind.table, loaders.load_statements(
            wh, kind, batch, as_of, status, records=records).count()))
    counts.append(("economic_data", loaders.load_macro(wh, as_of).count()))
    return wh.spark.createDataFrame(counts, "table_name string, rows_written bigint")


def run_daily_batch(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Run the whole daily load for one batch and report rows written per table."""
    wh = open_warehouse(spark, source_dir)
    return daily_run(wh, _batch(wh, batch))


def rerun_check(open_fresh, batch: str) -> DataFrame:
    """Run each appending loader twice on one batch, each loader on its own fresh
    warehouse over the given tables: rows of the first run and of the second.

    The batch's responses are classified once, for all runs."""
    as_of = batch_date(batch)
    shared = open_fresh()
    spark = shared.spark
    records = loaders.stage_current_records(shared, ALL_ENDPOINTS, "batch_records", batch=batch)
    steps = [
        ("register_new_symbols", lambda wh: loaders.register_symbols(wh, batch, records=records)),
        ("load_price_history", lambda wh: loaders.load_prices(wh, batch, as_of, records=records)),
        ("load_income_statements",
         lambda wh: loaders.load_statements(wh, schemas.INCOME, batch, as_of, records=records)),
        ("load_balance_sheets",
         lambda wh: loaders.load_statements(wh, schemas.BALANCE, batch, as_of, records=records)),
        ("load_cash_flow_statements",
         lambda wh: loaders.load_statements(wh, schemas.CASH_FLOW, batch, as_of, records=records)),
    ]
    out = []
    for name, step in steps:
        wh = open_fresh()
        first = step(wh).count()
        second = step(wh).count()
        out.append((name, first, second))
    return spark.createDataFrame(out, "loader string, first_run bigint, second_run bigint")


def rerun_adds_nothing(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Idempotence check: each appending loader run twice on one batch, the second run adding
    nothing."""
    def fresh() -> Warehouse:
        return open_warehouse(spark, source_dir, "rerun")

    return rerun_check(fresh, batch or latest_batch(fresh()))


# ---------------------------------------------------------------- replays
def commit_batches(wh: Warehouse, table: str, rows: DataFrame, todo: list[str], job: str,
                   registry: DataFrame) -> list[str]:
    """Stage catch-up rows once, split by batch and checked inside the write; then
    append each batch's rows as its own commit, in batch order, marking each batch done.
    Returns the committed segments."""
    from stockroom.operators.checks import guarded

    path = wh.stage_by(table, guarded(rows, table, registry), "batch_id")
    committed = []
    for b in todo:
        segment = f"{path}/batch_id={b}"
        if wh.fs.exists(segment):
            wh.commit_append(table, segment)
            committed.append(segment)
        wh.mark(job, b)
    return committed


def replay_prices(wh: Warehouse) -> DataFrame:
    """Apply the price load of every landed batch in ascending order; each batch
    sees what earlier ones appended. The whole catch-up is one plan (see
    ``operators.catchup``); its rows are appended batch by batch, and each applied
    batch is marked, so a restart resumes after the last one and a replayed batch
    adds nothing."""
    done = wh.marked("replay_prices")
    todo = [b for b in batches(wh) if b not in done]
    if not todo:
        return _union(wh, [], schemas.FACT_PRICE_HISTORY)
    records = loaders.stage_current_records(wh, [schemas.PRICE_ENDPOINT], "price_records")
    records = records.filter(F.col("batch_id").isin(*todo))
    registry = wh.read("all_symbols")
    rows = catchup.price_catchup(registry, wh.read("fact_price_history"), records,
                                 wh.latest_by_symbol("fact_price_history"))
    segments = commit_batches(wh, "fact_price_history", rows, todo, "replay_prices", registry)
    return wh.read_paths("fact_price_history", segments)


def replay_statements(wh: Warehouse) -> DataFrame:
    """Apply the three statement loads of every landed batch in ascending order,
    each kind on its own table; as ``replay_prices``, in one plan per kind."""
    landed = batches(wh)
    todo = {}
    for kind in schemas.STATEMENT_KINDS:
        done = wh.marked(f"replay_{kind.table}")
        todo[kind] = [b for b in landed if b not in done]
    schema = "table_name string, symbol_id bigint, date_id bigint, date_actual date, " \
             "link string, accepted_date string"
    if not any(todo.values()):
        return _union(wh, [], schema)
    records = loaders.stage_current_records(
        wh, [k.endpoint for k in schemas.STATEMENT_KINDS], "statement_records")
    registry = wh.read("all_symbols")
    out = []
    for kind, left in todo.items():
        kind_records = records.filter((F.col("endpoint") == kind.endpoint) & F.col("batch_id").isin(*left))
        rows = catchup.statement_catchup(registry, wh.read(kind.table), kind_records, kind)
        segments = commit_batches(wh, kind.table, rows, left, f"replay_{kind.table}", registry)
        out.append(loaders.appended_statement_keys(kind, wh.read_paths(kind.table, segments)))
    return _union(wh, out, schema)


def _union(wh: Warehouse, parts: list[DataFrame], schema) -> DataFrame:
    if not parts:
        return wh.spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_price_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch up on every landed batch in order for prices; returns every appended bar."""
    return replay_prices(open_warehouse(spark, source_dir))


def replay_statement_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch up on every landed batch in order for the three statement kinds; returns the appended
    keys."""
    return replay_statements(open_warehouse(spark, source_dir))


# ---------------------------------------------------------------- response status
def response_status_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every landed response and write the status rows as ``response_status``."""
    wh = open_warehouse(spark, source_dir)
    status = response_status(wh.read("landed_records"))
    wh.tables.setdefault("response_status", status.schema)
    return wh.replace("response_status", status)


# ---------------------------------------------------------------- fetching
PRICE_PLAN = "price_request_plan"
STATEMENT_PLAN = "statement_request_plan"


def write_plans(wh: Warehouse, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Plan the run's price and statement requests and write both plans as tables
    (``price_request_plan``, ``statement_request_plan``) for the fetch job."""
    from stockroom.operators import planning

    registry = wh.read("all_symbols")
    facts = {k.table: wh.read(k.table) for k in schemas.STATEMENT_KINDS}
    prices = planning.plan_price_requests(registry, wh.read("fact_price_history"), as_of,
                                          wh.latest_by_symbol("fact_price_history"))
    statements = planning.plan_statement_requests(registry, facts, as_of)
    written = []
    for name, plan in [(PRICE_PLAN, prices), (STATEMENT_PLAN, statements)]:
        wh.tables.setdefault(name, plan.schema)
        written.append(wh.replace(name, plan))
    return written[0], written[1]


def request_plan(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Every request of a run: the constituent feed, one profile per registered id,
    and the price and statement requests as planned for ``as_of``:
    ``endpoint, key, symbol_id, path``."""
    from stockroom.functions.paths import url_encode
    from stockroom.operators import planning

    registry = wh.read("all_symbols")
    prices, statements = write_plans(wh, as_of)
    paths = planning.request_paths(prices, statements).join(
        registry.select(F.col("id").alias("symbol_id"), F.col("symbol").alias("key")), "symbol_id")
    profiles = registry.select(
        F.lit(schemas.PROFILE_ENDPOINT).alias("endpoint"), F.col("symbol").alias("key"),
        F.col("id").alias("symbol_id"),
        F.concat(F.lit(schemas.PROFILE_ENDPOINT + "/"), url_encode(F.col("symbol"))).alias("path"))
    feed = wh.spark.createDataFrame(
        [(schemas.FEED_ENDPOINT, "sp500", None, schemas.FEED_ENDPOINT)],
        "endpoint string, key string, symbol_id bigint, path string")
    return feed.unionByName(profiles).unionByName(paths.select("endpoint", "key", "symbol_id", "path"))


def fetch_batch(wh: Warehouse, batch: str, fetch, partitions: int = 8,
                as_of: dt.date | None = None) -> DataFrame:
    """Fetch the batch's requests that have no current ok or empty response yet and
    land them: raw responses are written once (``raw_responses``), then split into
    landing rows and appended to ``landed_records`` in one commit. Returns the
    landed rows."""
    from stockroom.sources import fetch as fetching
    from stockroom.sources.landing import semi_join

    as_of = as_of or batch_date(batch)
    plan = request_plan(wh, as_of)
    status = batch_status(wh.read("landed_records"), batch, ALL_ENDPOINTS)
    settled = status.filter(F.col("status").isin("ok", "empty")).select("endpoint", "key", "symbol_id")
    todo = semi_join(plan, settled, ["endpoint", "key", "symbol_id"], "left_anti")
    raw = fetching.fetch_fanout(todo, fetch, batch, partitions)
    wh.tables.setdefault("raw_responses", wh.spark.createDataFrame([], fetching.RAW_SCHEMA).schema)
    written = wh.append("raw_responses", raw)
    return wh.append("landed_records", fetching.landing_rows(written))
