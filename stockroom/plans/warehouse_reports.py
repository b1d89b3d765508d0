"""Jobs over the stored warehouse tables: watermarks, request plans, integrity
checks, browsing views and repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.dates import CALENDAR_END, CALENDAR_START
from stockroom.operators import checks, planning, watermarks
from stockroom.plans import loaders
from stockroom.plans.common import DEFAULT_AS_OF, batch_date, batch_status, latest_batch, open_warehouse, stored_once
from stockroom.functions.payload import record_date
from stockroom.sources.landing import current_records
from stockroom.sources.payloads import parse_constituents
from stockroom.sources.warehouse import Warehouse


def _facts(wh: Warehouse) -> dict[str, DataFrame]:
    return {k.table: wh.read(k.table) for k in schemas.STATEMENT_KINDS}


# ---------------------------------------------------------------- watermarks
def statement_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered symbol, its latest stored income-statement period and that period's calendar
    year and quarter."""
    wh = open_warehouse(spark, source_dir)
    return watermarks.statement_freshness(wh.read("all_symbols"), wh.read("fact_income_statement"))


def statement_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered id and statement table, the newest stored period end and the greatest date
    key."""
    wh = open_warehouse(spark, source_dir)
    return watermarks.statement_watermarks(wh.read("all_symbols"), _facts(wh))


def price_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered id, the newest stored price date (1900-01-01 when nothing is stored)."""
    wh = open_warehouse(spark, source_dir)
    return watermarks.price_watermarks(wh.read("all_symbols"), wh.read("fact_price_history"),
                                       wh.latest_by_symbol("fact_price_history"))


def current_period(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Calendar year and quarter of the as-of date, by default that of the latest landed batch."""
    as_of = as_of or batch_date(latest_batch(open_warehouse(spark, source_dir)))
    return watermarks.current_period(spark.createDataFrame([(as_of,)], "as_of date"))


# ---------------------------------------------------------------- plans
def price_plan(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """The price request plan at ``as_of`` from the warehouse's current tables."""
    return planning.plan_price_requests(wh.read("all_symbols"), wh.read("fact_price_history"), as_of,
                                        wh.latest_by_symbol("fact_price_history"))


def statement_plan(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """The statement request plan at ``as_of`` from the warehouse's current tables."""
    return planning.plan_statement_requests(wh.read("all_symbols"), _facts(wh), as_of)


def plan_price_requests(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the run's request plans (read by the fetch job); returns the price plan."""
    from stockroom.plans.load_jobs import write_plans

    wh = open_warehouse(spark, source_dir)
    return write_plans(wh, as_of)[0]


def plan_statement_requests(spark: SparkSession, source_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the run's request plans (read by the fetch job); returns the statement plan."""
    from stockroom.plans.load_jobs import write_plans

    wh = open_warehouse(spark, source_dir)
    return write_plans(wh, as_of)[1]


# Registered ids a trial run of the statement planner is restricted to.
TRIAL_IDS = 12


def trial_statement_plan(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The statement request plan restricted to the twelve smallest registered ids (a trial run)."""
    wh = open_warehouse(spark, source_dir)
    trial = planning.smallest_ids(wh.read("all_symbols"), TRIAL_IDS)
    return planning.plan_statement_requests(trial, _facts(wh), as_of)


def request_paths(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Provider request paths of both request plans, without credentials."""
    wh = open_warehouse(spark, source_dir)
    return planning.request_paths(price_plan(wh, as_of), statement_plan(wh, as_of))


def refetch(wh: Warehouse, batch: str) -> DataFrame:
    """Planned requests of a batch whose current response failed or never landed."""
    as_of = batch_date(batch)
    planned = price_plan(wh, as_of).select(
        F.lit(schemas.PRICE_ENDPOINT).alias("endpoint"), "symbol_id", "symbol"
    ).unionByName(statement_plan(wh, as_of).select("endpoint", "symbol_id", "symbol"))
    status = batch_status(wh.read("landed_records"), batch, schemas.DATED_ENDPOINTS)
    per = status.filter(F.col("symbol_id").isNotNull()).groupBy("endpoint", "symbol_id").agg(
        F.min_by("status", "key").alias("status")
    )
    return planned.join(per, ["endpoint", "symbol_id"], "left").select(
        "endpoint", "symbol_id", "symbol", F.coalesce("status", F.lit("missing")).alias("status")
    ).filter(F.col("status").isin("failed", "missing"))


def refetch_list(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Planned requests of the latest batch that failed or never landed, to fetch again."""
    wh = open_warehouse(spark, source_dir)
    return refetch(wh, batch or latest_batch(wh))


# ---------------------------------------------------------------- outcomes
def price_outcomes(wh: Warehouse, batch: str) -> DataFrame:
    """Per registered id, what the batch's price load does for it."""
    as_of = batch_date(batch)
    registry = wh.read("all_symbols")
    landed = wh.read("landed_records")
    status = stored_once(wh, "batch_status", batch_status(landed, batch, [schemas.PRICE_ENDPOINT]))
    marks = watermarks.price_watermarks(registry, wh.read("fact_price_history"))
    resp = status.filter(F.col("symbol_id").isNotNull()).groupBy(F.col("symbol_id").alias("id")).agg(
        F.min_by("status", "key").alias("status")
    )
    records = stored_once(wh, "batch_records", current_records(landed, status, schemas.PRICE_ENDPOINT, batch=batch))
    dates = records.select(F.col("symbol_id").alias("id"), record_date(F.col("record")).alias("d"))
    in_range = dates.join(marks.select("id", "last_price_date"), "id") \
        .filter((F.col("d") > F.col("last_price_date")) & (F.col("d") <= F.lit(as_of))) \
        .select("id").distinct().withColumn("has_new", F.lit(True))
    added = loaders.price_rows(wh, batch, as_of, records=records).groupBy(F.col("symbol_id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows_added")
    )
    j = marks.join(resp, "id", "left").join(in_range, "id", "left").join(added, "id", "left")
    outcome = (
        F.when(F.col("last_price_date") >= F.lit(as_of), F.lit("up_to_date"))
        .when(F.col("status").isNull(), F.lit("missing"))
        .when(F.col("status").isin("failed", "empty"), F.col("status"))
        .when(F.col("has_new").isNull(), F.lit("no_new_bars"))
        .otherwise(F.lit("loaded"))
    )
    return j.select(
        F.col("id").alias("symbol_id"), "symbol", outcome.alias("outcome"),
        F.when(outcome == "loaded", F.coalesce("rows_added", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("rows_added"),
    )


def price_load_outcomes(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Write the per-id price outcomes as ``price_load_outcomes``."""
    wh = open_warehouse(spark, source_dir)
    out = price_outcomes(wh, batch or latest_batch(wh))
    wh.tables.setdefault("price_load_outcomes", out.schema)
    return wh.replace("price_load_outcomes", out)


def statement_outcomes(wh: Warehouse, batch: str) -> DataFrame:
    """Per registered id and statement kind, what the batch's statement load does."""
    as_of = batch_date(batch)
    registry = wh.read("all_symbols")
    landed = wh.read("landed_records")
    endpoints = [k.endpoint for k in schemas.STATEMENT_KINDS]
    status = stored_once(wh, "batch_status", batch_status(landed, batch, endpoints))
    records = stored_once(wh, "batch_records", current_records(landed, status, endpoints, batch=batch))
    out = None
    for kind in schemas.STATEMENT_KINDS:
        facts = wh.read(kind.table)
        plan = planning.plan_statement_kind(registry, facts, kind, as_of).select(
            "symbol_id", F.lit(True).alias("requested"))
        resp = status.filter(
            (F.col("endpoint") == kind.endpoint) & F.col("symbol_id").isNotNull()
        ).groupBy("symbol_id").agg(F.min_by("status", "key").alias("status"))
        added = loaders.statement_rows(wh, kind, batch, as_of, records=records).groupBy("symbol_id").agg(
            F.count(F.lit(1)).alias("rows_added"))
        j = registry.select(F.col("id").alias("symbol_id"), "symbol") \
            .join(plan, "symbol_id", "left").join(resp, "symbol_id", "left") \
            .join(added, "symbol_id", "left")
        outcome = (
            F.when(F.col("requested").isNull(), F.lit("not_requested"))
            .when(F.col("status").isNull(), F.lit("missing"))
            .when(F.col("status").isin("failed", "empty"), F.col("status"))
            .when(F.coalesce(F.col("rows_added"), F.lit(0)) == 0, F.lit("nothing_new"))
            .otherwise(F.lit("loaded"))
        )
        part = j.select(
            F.lit(kind.endpoint).alias("endpoint"), "symbol_id", "symbol", outcome.alias("outcome"),
            F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def statement_load_outcomes(spark: SparkSession, source_dir: str,
                            batch: str | None = None) -> DataFrame:
    """Write the per-id statement outcomes as ``statement_load_outcomes``."""
    wh = open_warehouse(spark, source_dir)
    out = statement_outcomes(wh, batch or latest_batch(wh))
    wh.tables.setdefault("statement_load_outcomes", out.schema)
    return wh.replace("statement_load_outcomes", out)


# ---------------------------------------------------------------- browsing
def overview(registry: DataFrame, profiles: DataFrame, prices: DataFrame) -> DataFrame:
    """Registry, profile names and the latest stored close per id (greatest close
    when several rows share the latest date)."""
    last = prices.groupBy("symbol_id").agg(F.max(F.struct("date_actual", "close")).alias("l"))
    prof = profiles.groupBy("id").agg(
        F.max(F.struct("company_name", "sector", "industry")).alias("p"))
    return registry.select("id", "symbol").join(prof, "id", "left").join(
        last, F.col("id") == F.col("symbol_id"), "left"
    ).select(
        "id", "symbol", F.col("p.company_name").alias("company_name"),
        F.col("p.sector").alias("sector"), F.col("p.industry").alias("industry"),
        F.col("l.date_actual").alias("last_date"), F.col("l.close").alias("last_close"),
    )


def symbol_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One browsing line per registered id: names from the profile and the latest stored close."""
    wh = open_warehouse(spark, source_dir)
    return overview(wh.read("all_symbols"), wh.read("dim_stock_profile"), wh.read("fact_price_history"))


def feed_symbols(wh: Warehouse, batch: str) -> DataFrame:
    """Distinct symbols of the batch's current constituent feed when it is ok."""
    landed = wh.read("landed_records")
    status = batch_status(landed, batch, [schemas.FEED_ENDPOINT])
    records = current_records(landed, status, schemas.FEED_ENDPOINT, batch=batch)
    return parse_constituents(records).select("symbol").filter(F.col("symbol").isNotNull()).distinct()


def freshness_board(wh: Warehouse, batch: str) -> DataFrame:
    """One status line per registered id for a batch (see ``symbol_freshness_board``)."""
    as_of = batch_date(batch)
    registry = wh.read("all_symbols")

    def last(table: str, name: str) -> DataFrame:
        return wh.read(table).groupBy("symbol_id").agg(F.max("date_actual").alias(name))

    prof = wh.read("dim_stock_profile").filter(F.col("company_name").isNotNull()) \
        .select(F.col("id").alias("symbol_id")).distinct().withColumn("has_profile", F.lit(True))
    feed = feed_symbols(wh, batch).withColumn("in_feed", F.lit(True))
    j = registry.select(F.col("id").alias("symbol_id"), "symbol")
    for table, name in [("fact_price_history", "last_price_date"),
                        ("fact_income_statement", "last_income_date"),
                        ("fact_balance_sheet", "last_balance_date"),
                        ("fact_cash_flow_statement", "last_cash_flow_date")]:
        j = j.join(last(table, name), "symbol_id", "left")
    j = j.join(prof, "symbol_id", "left").join(feed, "symbol", "left")
    return j.select(
        "symbol_id", "symbol", "last_price_date", "last_income_date", "last_balance_date",
        "last_cash_flow_date", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.datediff(F.lit(as_of), F.col("last_price_date")).alias("days_since_price"),
    )


def symbol_freshness_board(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Per registered id: newest stored dates per table, profile presence, feed membership and
    price lag."""
    wh = open_warehouse(spark, source_dir)
    return freshness_board(wh, batch or latest_batch(wh))


def dropped(wh: Warehouse, batch: str) -> DataFrame:
    """Registered ids whose symbol is missing from the batch's ok feed (none if not ok).

    Whether the feed is ok is one flag, read first.
    """
    landed = wh.read("landed_records")
    status = batch_status(landed, batch, [schemas.FEED_ENDPOINT])
    ok = not status.filter(F.col("status") == "ok").isEmpty()
    registry = wh.read("all_symbols").select("id", "symbol").filter(F.lit(ok))
    return registry.join(feed_symbols(wh, batch), "symbol", "left_anti").select("id", "symbol")


# ---------------------------------------------------------------- integrity
STORED = ["all_symbols", "dim_stock_profile", *schemas.FACT_TABLES]


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL primary-key values in the stored tables."""
    wh = open_warehouse(spark, source_dir)
    out = None
    for t in STORED:
        part = checks.duplicate_keys(wh.read(t), schemas.KEYS[t]).select(
            F.lit(t).alias("table_name"), "key_value", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facts whose symbol_id is not a registered id, counted per table and id."""
    wh = open_warehouse(spark, source_dir)
    registry = wh.read("all_symbols")
    out = None
    for t in schemas.FACT_TABLES:
        part = checks.orphans(wh.read(t), registry).select(
            F.lit(t).alias("table_name"), "symbol_id", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One health line per stored table: rows, repeated rows, duplicate and NULL keys, orphans."""
    wh = open_warehouse(spark, source_dir)
    registry = wh.read("all_symbols")
    out = None
    for t in STORED:
        part = checks.integrity_row(t, wh.read(t), registry)
        out = part if out is None else out.unionByName(part)
    return out


def calendar_check(calendar: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Column rules of the calendar, plus one row for fact date keys: NULL keys, and
    keys inside the calendar's range that name no calendar day."""
    rules = checks.column_rules(calendar, schemas.DIM_DATE_LABEL_LENGTHS)
    lo = int(CALENDAR_START.strftime("%Y%m%d"))
    hi = int(CALENDAR_END.strftime("%Y%m%d"))
    days = calendar.select(F.col("date_dim_id").cast("bigint").alias("date_id"), F.lit(True).alias("day"))
    ids = None
    for df in facts.values():
        part = df.select("date_id")
        ids = part if ids is None else ids.unionByName(part)
    counted = ids.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    j = counted.join(days, "date_id", "left")
    fact_row = j.agg(
        F.coalesce(F.sum(F.when(F.col("date_id").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("date_id").between(lo, hi) & F.col("day").isNull(), F.col("n"))),
                   F.lit(0)).alias("too_long"),
    ).select(F.lit("fact_date_id").alias("column_name"), F.col("nulls").cast("bigint"),
             F.col("too_long").cast("bigint"))
    return rules.unionByName(fact_row)


def calendar_rule_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar's column rules (NULLs, label lengths) and fact date keys naming no calendar
    day."""
    wh = open_warehouse(spark, source_dir)
    calendar = loaders.calendar_frame(spark)
    return calendar_check(calendar, {t: wh.read(t) for t in schemas.FACT_TABLES})


def registry_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbols registered under more than one id, with their ids and first load time."""
    registry = open_warehouse(spark, source_dir).read("all_symbols")
    return registry.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_set("id")).alias("ids"),
        F.min("load_date").alias("first_load"),
    ).filter(F.col("n") > 1).select("symbol", "ids", "first_load")


def dedupe_prices(wh: Warehouse) -> DataFrame:
    """Replace ``fact_price_history`` atomically with its distinct rows."""
    return wh.replace("fact_price_history", wh.read("fact_price_history").distinct())


def dedupe_stored_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the price history by removing rows stored more than once (atomic replace)."""
    return dedupe_prices(open_warehouse(spark, source_dir))


def gaps(prices: DataFrame) -> DataFrame:
    """Weekdays strictly between a symbol's first and last stored bar with no bar.

    Candidate days are generated per symbol from its own span and matched with an
    anti join, so work grows with the stored history.
    """
    span = prices.groupBy("symbol_id").agg(
        F.min("date_actual").alias("first"), F.max("date_actual").alias("last")
    ).filter(F.datediff("last", "first") > 1)
    days = span.select(
        "symbol_id",
        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("date_actual"),
    ).filter(F.weekday("date_actual") < 5)
    stored = prices.select("symbol_id", "date_actual").distinct()
    return days.join(stored, ["symbol_id", "date_actual"], "left_anti")


def price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays missing from each symbol's stored price history between its first and last bar."""
    return gaps(open_warehouse(spark, source_dir).read("fact_price_history"))


def kind_alignment(facts: dict[str, DataFrame]) -> DataFrame:
    """Statement periods present in some statement tables but not all three."""
    flags = {"fact_income_statement": "in_income", "fact_balance_sheet": "in_balance",
             "fact_cash_flow_statement": "in_cash_flow"}
    parts = None
    for table, flag in flags.items():
        p = facts[table].select("symbol_id", "date_id", *[
            F.lit(f == flag).alias(f) for f in flags.values()])
        parts = p if parts is None else parts.unionByName(p)
    agg = parts.groupBy("symbol_id", "date_id").agg(*[F.max(f).alias(f) for f in flags.values()])
    return agg.filter(~(F.col("in_income") & F.col("in_balance") & F.col("in_cash_flow")))


def statement_kind_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement periods stored for some statement kinds but not all three."""
    return kind_alignment(_facts(open_warehouse(spark, source_dir)))


def staleness(registry: DataFrame, facts: dict[str, DataFrame], as_of: dt.date,
              accuracy: int = 10000) -> DataFrame:
    """Per fact table: number of registered ids with rows, and approximate 50th, 90th
    and 99th percentiles of their lag in days (mergeable quantile sketch)."""
    ids = registry.select(F.col("id").alias("symbol_id")).distinct()
    out = None
    for table, df in facts.items():
        lag = df.groupBy("symbol_id").agg(F.max("date_actual").alias("d")).join(ids, "symbol_id") \
            .select(F.datediff(F.lit(as_of), F.col("d")).alias("lag"))
        part = lag.agg(
            F.count(F.lit(1)).cast("bigint").alias("ids"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("p"),
        ).select(
            F.lit(table).alias("table_name"), "ids",
            F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p90"),
            F.col("p")[2].cast("int").alias("p99"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def staleness_percentiles(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate percentiles of how many days each id's stored data lags the as-of date, per
    table."""
    wh = open_warehouse(spark, source_dir)
    return staleness(wh.read("all_symbols"), {t: wh.read(t) for t in schemas.FACT_TABLES}, as_of)


# ---------------------------------------------------------------- profiles
PROFILE_COLUMNS = [n for n, _ in schemas.PROFILE_FIELDS]


def changes(refreshed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per id and profile field whose value a refresh changes (NULL equals NULL)."""
    new = refreshed.select("id", F.col("symbol").alias("n_symbol"),
                           *[F.col(c).alias(f"n__{c}") for c in PROFILE_COLUMNS],
                           F.lit(True).alias("n_here"))
    old = stored.select("id", F.col("symbol").alias("o_symbol"),
                        *[F.col(c).alias(f"o__{c}") for c in PROFILE_COLUMNS],
                        F.lit(True).alias("o_here"))
    j = new.join(old, "id", "full")
    diffs = F.array(*[
        F.when(~F.col(f"n__{c}").eqNullSafe(F.col(f"o__{c}")), F.lit(c)) for c in PROFILE_COLUMNS
    ])
    return j.select(
        "id", F.coalesce("n_symbol", "o_symbol").alias("symbol"),
        F.explode(F.array_compact(diffs)).alias("field"),
    )


def profile_changes(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """What a profile refresh of the batch would change, per id and field."""
    wh = open_warehouse(spark, source_dir)
    batch = batch or latest_batch(wh)
    landed = wh.read("landed_records")
    status = batch_status(landed, batch, [schemas.PROFILE_ENDPOINT])
    stored = wh.read("dim_stock_profile")
    refreshed = loaders.refreshed_profiles(
        wh.read("all_symbols"), stored, loaders.profile_responses(landed, status, batch))
    return changes(refreshed, stored)


def dropped_constituents(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Registered ids whose symbol is missing from the batch's ok constituent feed."""
    wh = open_warehouse(spark, source_dir)
    return dropped(wh, batch or latest_batch(wh))


# ---------------------------------------------------------------- set-up
def initialize(wh: Warehouse) -> DataFrame:
    """Create every warehouse table empty with its declared schema; returns the
    declared columns: ``table_name, position, column_name, data_type``."""
    rows = []
    for name in ["all_symbols", "dim_stock_profile", "fact_price_history",
                 "fact_income_statement", "fact_balance_sheet", "fact_cash_flow_statement",
                 "dim_date", "economic_data"]:
        wh.create_empty(name)
        for i, f in enumerate(schemas.TABLES[name].fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return wh.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def initialize_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every warehouse table empty with its declared schema; returns the declared columns."""
    return initialize(open_warehouse(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# Repeated or NULL primary-key values per stored table.
DUPLICATE_KEY_REPORT_SQL = _union(
    [f"""SELECT '{t}' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_value,
       CAST(count(*) AS BIGINT) AS rows
FROM {t} GROUP BY id HAVING count(*) > 1 OR id IS NULL""" for t in ("all_symbols", "dim_stock_profile")]
    + [f"""SELECT '{t}', coalesce(CAST(symbol_id AS VARCHAR), 'null') || '|' ||
       coalesce(CAST(date_id AS VARCHAR), 'null'), CAST(count(*) AS BIGINT)
FROM {t} GROUP BY symbol_id, date_id
HAVING count(*) > 1 OR symbol_id IS NULL OR date_id IS NULL""" for t in schemas.FACT_TABLES]
)

# Fact rows per unregistered symbol id.
ORPHAN_FACTS_SQL = _union([
    f"""SELECT '{t}' AS table_name, symbol_id, CAST(count(*) AS BIGINT) AS rows FROM {t}
WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT id FROM all_symbols WHERE id IS NOT NULL)
GROUP BY symbol_id""" for t in schemas.FACT_TABLES
])


def _integrity(t: str) -> str:
    keys = schemas.KEYS[t]
    null_cond = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    ref = schemas.SYMBOL_REF.get(t)
    orphan = "0" if ref is None else (
        f"(SELECT count(*) FROM {t} WHERE {ref} IS NOT NULL AND {ref} NOT IN "
        f"(SELECT id FROM all_symbols WHERE id IS NOT NULL))")
    return f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)
         AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT {key_list} FROM {t} WHERE NOT ({null_cond})
             GROUP BY {key_list} HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT count(*) FROM {t} WHERE {null_cond}) AS BIGINT) AS null_keys,
       CAST({orphan} AS BIGINT) AS orphan_rows"""


# One health line per stored table.
INTEGRITY_SUMMARY_SQL = _union([_integrity(t) for t in STORED])

# Symbols registered under more than one id.
REGISTRY_DUPLICATES_SQL = """
SELECT symbol, list(DISTINCT id ORDER BY id) AS ids, min(load_date) AS first_load
FROM all_symbols GROUP BY symbol HAVING count(*) > 1
"""

# Statement periods stored in some statement tables but not all three.
STATEMENT_KIND_ALIGNMENT_SQL = """
WITH k AS (
  SELECT symbol_id, date_id, 'i' AS t FROM fact_income_statement
  UNION ALL SELECT symbol_id, date_id, 'b' FROM fact_balance_sheet
  UNION ALL SELECT symbol_id, date_id, 'c' FROM fact_cash_flow_statement
)
SELECT symbol_id, date_id, bool_or(t = 'i') AS in_income, bool_or(t = 'b') AS in_balance,
       bool_or(t = 'c') AS in_cash_flow
FROM k GROUP BY symbol_id, date_id
HAVING NOT (bool_or(t = 'i') AND bool_or(t = 'b') AND bool_or(t = 'c'))
"""

# Weekdays missing strictly inside each symbol's stored price span.
PRICE_GAPS_SQL = """
WITH span AS (
  SELECT symbol_id, min(date_actual) AS f, max(date_actual) AS l FROM fact_price_history
  GROUP BY symbol_id
), days AS (
  SELECT symbol_id, CAST(unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY)) AS DATE) AS date_actual
  FROM span WHERE l - f > 1
)
SELECT symbol_id, date_actual FROM days
WHERE isodow(date_actual) <= 5
  AND NOT EXISTS (SELECT 1 FROM fact_price_history p
                  WHERE p.symbol_id = days.symbol_id AND p.date_actual = days.date_actual)
"""

# Registry, stored profile names and the latest stored close per id.
SYMBOL_OVERVIEW_SQL = """
WITH last AS (
  SELECT symbol_id, max(date_actual) AS last_date FROM fact_price_history GROUP BY symbol_id
), close AS (
  SELECT p.symbol_id, l.last_date, max(p.close) AS last_close
  FROM fact_price_history p JOIN last l ON p.symbol_id = l.symbol_id AND p.date_actual = l.last_date
  GROUP BY ALL
)
SELECT s.id, s.symbol, d.company_name, d.sector, d.industry, c.last_date, c.last_close
FROM all_symbols s LEFT JOIN dim_stock_profile d ON d.id = s.id
LEFT JOIN close c ON c.symbol_id = s.id
"""

# Calendar year and quarter of 2024-06-28.
CURRENT_PERIOD_SQL = """
SELECT as_of, CAST(year(as_of) AS INTEGER) AS year_actual, CAST(quarter(as_of) AS INTEGER) AS quarter_actual
FROM (SELECT CAST(strptime(max(batch_id), '%Y%m%d') AS DATE) AS as_of FROM landed_records)
"""

# Statement plan restricted to the twelve smallest registered ids.
TRIAL_STATEMENT_PLAN_SQL = f"""
WITH p AS ({planning.PLAN_STATEMENT_REQUESTS_SQL})
SELECT * FROM p WHERE symbol_id IN (SELECT id FROM all_symbols ORDER BY id LIMIT 12)
"""


def _status_sql(body: str) -> str:
    from stockroom.sources.landing import RESPONSE_STATUS_CTES

    return f"WITH {RESPONSE_STATUS_CTES},\n{body}"


# Registered ids missing from the latest batch's ok constituent feed.
DROPPED_CONSTITUENTS_SQL = _status_sql("""
ok AS (
  SELECT 1 FROM response_status
  WHERE endpoint = 'sp500_constituent' AND batch_id = '20240628' AND status = 'ok'
), m AS (
  SELECT DISTINCT CASE WHEN json_valid(record) THEN json_extract_string(jrecord, '$.symbol') END AS symbol
  FROM current_rows
  WHERE endpoint = 'sp500_constituent' AND batch_id = '20240628' AND status = 'ok'
    AND seq IS NOT NULL
)
SELECT id, symbol FROM all_symbols s
WHERE EXISTS (SELECT 1 FROM ok)
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.symbol = s.symbol)
""")

# One freshness line per registered id at the latest batch.
SYMBOL_FRESHNESS_BOARD_SQL = _status_sql("""
m AS (
  SELECT DISTINCT CASE WHEN json_valid(record) THEN json_extract_string(jrecord, '$.symbol') END AS symbol
  FROM current_rows
  WHERE endpoint = 'sp500_constituent' AND batch_id = '20240628' AND status = 'ok'
    AND seq IS NOT NULL
), p AS (SELECT symbol_id, max(date_actual) AS d FROM fact_price_history GROUP BY 1),
i AS (SELECT symbol_id, max(date_actual) AS d FROM fact_income_statement GROUP BY 1),
b AS (SELECT symbol_id, max(date_actual) AS d FROM fact_balance_sheet GROUP BY 1),
c AS (SELECT symbol_id, max(date_actual) AS d FROM fact_cash_flow_statement GROUP BY 1)
SELECT s.id AS symbol_id, s.symbol, p.d AS last_price_date, i.d AS last_income_date,
       b.d AS last_balance_date, c.d AS last_cash_flow_date,
       EXISTS (SELECT 1 FROM dim_stock_profile d WHERE d.id = s.id AND d.company_name IS NOT NULL)
         AS has_profile,
       EXISTS (SELECT 1 FROM m WHERE m.symbol = s.symbol) AS in_feed,
       CAST(DATE '2024-06-28' - p.d AS INTEGER) AS days_since_price
FROM all_symbols s
LEFT JOIN p ON p.symbol_id = s.id LEFT JOIN i ON i.symbol_id = s.id
LEFT JOIN b ON b.symbol_id = s.id LEFT JOIN c ON c.symbol_id = s.id
""")

# Distinct stored price rows.
DEDUPE_STORED_PRICES_SQL = "SELECT DISTINCT * FROM fact_price_history"
