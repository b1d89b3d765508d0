"""The warehouse loaders: each computes the rows to write as one lazy plan,
stages them once, checks keys and references on the staged rows, then commits.

Every loader is idempotent on a batch: a second run on the same batch finds its
rows already stored and appends nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.dates import CALENDAR_DAYS, CALENDAR_START, calendar_columns
from stockroom.operators.checks import IntegrityError, column_rules
from stockroom.operators.incremental import (
    bars_by_symbol, price_delta, statement_delta, statement_heads,
)
from stockroom.operators.registry import new_symbols
from stockroom.plans.common import batch_date, batch_status, stored_once
from stockroom.sources.landing import current_records
from stockroom.sources.payloads import drop_empty_profiles, parse_constituents, parse_profiles
from stockroom.sources.warehouse import Warehouse


# ---------------------------------------------------------------- calendar
def calendar_frame(spark, start: dt.date = CALENDAR_START, n_days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``, with the 29 calendar attributes."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n_days).select(*calendar_columns(d))


def load_calendar(wh: Warehouse, start: dt.date = CALENDAR_START,
                  n_days: int = CALENDAR_DAYS) -> DataFrame:
    """Rebuild ``dim_date`` as a whole; refuse the write if a column is NULL or a
    label is longer than its declared length."""
    path, staged = wh.stage("dim_date", calendar_frame(wh.spark, start, n_days))
    bad = column_rules(staged, schemas.DIM_DATE_LABEL_LENGTHS).filter(
        (F.col("nulls") > 0) | (F.col("too_long") > 0)
    ).collect()
    if bad:
        raise IntegrityError(f"dim_date: column rules broken {[r.asDict() for r in bad]}")
    wh.commit_replace("dim_date", path)
    return staged


def calendar_gaps(calendar: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Fact ``date_id`` values inside the calendar's range that name no calendar day."""
    lo, hi = 19700101, 20491231
    ids = None
    for name, df in facts.items():
        part = df.select(F.lit(name).alias("table_name"), "date_id").filter(
            F.col("date_id").between(lo, hi)
        ).distinct()
        ids = part if ids is None else ids.unionByName(part)
    days = calendar.select(F.col("date_dim_id").cast("bigint").alias("date_id"))
    return ids.join(days, "date_id", "left_anti")


# ---------------------------------------------------------------- symbols
def register_symbols(wh: Warehouse, batch: str, run_time: dt.datetime | None = None,
                     status: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
    """Append the batch's new constituents to ``all_symbols``; returns the added rows."""
    if run_time is None:
        run_time = dt.datetime.combine(batch_date(batch), dt.time())
    records = batch_records(wh, schemas.FEED_ENDPOINT, batch, status, records)
    feed = parse_constituents(records).select("seq", "symbol")
    registry = wh.read("all_symbols")
    path, staged = wh.stage_checked("all_symbols", new_symbols(feed, registry, run_time), None)
    wh.commit_append("all_symbols", path)
    return staged


# ---------------------------------------------------------------- profiles
def profile_responses(landed: DataFrame, status: DataFrame, batch: str,
                      records: DataFrame | None = None) -> DataFrame:
    """Per symbol_id, the batch's current profile response (smallest key if several)
    with its status and, when ok, the fields of its first record."""
    responses = status.filter(
        (F.col("endpoint") == schemas.PROFILE_ENDPOINT) & (F.col("batch_id") == batch)
        & F.col("symbol_id").isNotNull()
    ).groupBy("symbol_id").agg(
        F.min_by(F.struct("key", "fetched_at", "status"), "key").alias("r")
    ).select("symbol_id", "r.key", "r.fetched_at", "r.status")
    if records is None:
        records = current_records(landed, status, schemas.PROFILE_ENDPOINT, batch=batch)
    else:
        records = records.filter((F.col("endpoint") == schemas.PROFILE_ENDPOINT)
                                 & (F.col("batch_id") == batch))
    first = records.groupBy("symbol_id", "key", "fetched_at").agg(
        F.min_by("record", "seq").alias("record")
    )
    parsed = drop_empty_profiles(parse_profiles(first))
    return responses.join(parsed, ["symbol_id", "key", "fetched_at"], "left")


def refreshed_profiles(registry: DataFrame, stored: DataFrame, responses: DataFrame) -> DataFrame:
    """The new snapshot, one row per registered id: fields of an ok response whose
    first record names the registered symbol exactly; all NULL for an empty one or a
    record naming another ticker; the stored row where the fetch failed or is missing."""
    fields = [n for n, _ in schemas.PROFILE_FIELDS]
    reg = registry.select("id", "symbol")
    r = responses.select(
        F.col("symbol_id").alias("id"), "status", "rec_symbol",
        *[F.col(f).alias(f"new__{f}") for f in fields],
    )
    s = stored.select("id", *[F.col(f).alias(f"old__{f}") for f in fields])
    j = reg.join(r, "id", "left").join(s, "id", "left")
    use_new = (F.col("status") == "ok") & (F.col("rec_symbol") == F.col("symbol"))
    keep_old = F.col("status").isNull() | (F.col("status") == "failed")
    cols = [
        F.when(use_new, F.col(f"new__{f}")).when(keep_old, F.col(f"old__{f}")).alias(f)
        for f in fields
    ]
    return j.select("id", "symbol", *cols)


def refresh_profiles(wh: Warehouse, batch: str, status: DataFrame | None = None,
                     records: DataFrame | None = None) -> DataFrame:
    """Replace ``dim_stock_profile`` atomically from the batch; returns the new snapshot.

    The per-id response status of the refresh is written to ``profile_refresh_status``.
    """
    landed = wh.read("landed_records")
    if status is None:
        status = batch_status(landed, batch, [schemas.PROFILE_ENDPOINT])
    registry = wh.read("all_symbols")
    responses = profile_responses(landed, status, batch, records)
    snapshot = refreshed_profiles(registry, wh.read("dim_stock_profile"), responses)
    path, staged = wh.stage_checked("dim_stock_profile", snapshot, registry)
    wh.commit_replace("dim_stock_profile", path)
    report = registry.select("id", "symbol").join(
        responses.select(F.col("symbol_id").alias("id"), "status"), "id", "left"
    ).select("id", "symbol", F.coalesce("status", F.lit("missing")).alias("status"))
    wh.tables.setdefault("profile_refresh_status", report.schema)
    wh.replace("profile_refresh_status", report)
    return staged


# ---------------------------------------------------------------- prices
def batch_records(wh: Warehouse, endpoint: str, batch: str, status: DataFrame | None = None,
                  records: DataFrame | None = None) -> DataFrame:
    """Record rows of the batch's current ok responses of one endpoint, taken from
    ``records`` (see ``stage_current_records``) when given, else from the landing table."""
    if records is not None:
        return records.filter((F.col("endpoint") == endpoint) & (F.col("batch_id") == batch))
    landed = wh.read("landed_records")
    if status is None:
        status = batch_status(landed, batch, [endpoint])
    return current_records(landed, status, endpoint, batch=batch)


def stage_current_records(wh: Warehouse, endpoints: list[str], name: str,
                          since: str | None = None, batch: str | None = None) -> DataFrame:
    """Classify the landed responses of some endpoints once, for every batch (from
    batch ``since`` on, or of one ``batch``, when given), and write the record rows
    of current ok responses as table ``name``.

    Runs that load several endpoints or many batches read this table, filtered by
    endpoint and batch, instead of classifying the landing table again each time.
    """
    landed = wh.read("landed_records")
    if since is not None:
        landed = landed.filter(F.col("batch_id") >= F.lit(since))
    if batch is not None:
        landed = landed.filter(F.col("batch_id") == F.lit(batch))
    records = current_records(landed, batch_status(landed, None, endpoints), endpoints)
    wh.tables.setdefault(name, records.schema)
    return wh.replace(name, records)


def price_rows(wh: Warehouse, batch: str, as_of: dt.date, status: DataFrame | None = None,
               first_load: bool = False, records: DataFrame | None = None) -> DataFrame:
    """The rows a price load of ``batch`` would append (lazy after the batch's typed
    bars are staged as ``batch_price_bars``)."""
    records = batch_records(wh, schemas.PRICE_ENDPOINT, batch, status, records)
    bars = stored_once(wh, "batch_price_bars", bars_by_symbol(records, ["symbol_id"]))
    latest = None if first_load else wh.latest_by_symbol("fact_price_history")
    return price_delta(wh.read("all_symbols"), wh.read("fact_price_history"), bars,
                       as_of, first_load=first_load, latest=latest)


def load_prices(wh: Warehouse, batch: str, as_of: dt.date | None = None,
                status: DataFrame | None = None, first_load: bool = False,
                records: DataFrame | None = None) -> DataFrame:
    """Append the batch's new daily bars to ``fact_price_history``; returns them.

    With ``first_load`` the table is created anew from the batch alone.
    """
    as_of = as_of or batch_date(batch)
    rows = price_rows(wh, batch, as_of, status, first_load, records)
    path, staged = wh.stage_checked("fact_price_history", rows, wh.read("all_symbols"))
    if first_load:
        wh.commit_replace("fact_price_history", path)
    else:
        wh.commit_append("fact_price_history", path)
    return staged


# ---------------------------------------------------------------- statements
def statement_rows(wh: Warehouse, kind: schemas.StatementKind, batch: str, as_of: dt.date,
                   status: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
    """The rows a statement load of one kind would append (lazy after the batch's
    statement headers are staged as ``batch_statement_heads``)."""
    records = batch_records(wh, kind.endpoint, batch, status, records)
    heads = stored_once(wh, "batch_statement_heads", statement_heads(records))
    return statement_delta(wh.read("all_symbols"), wh.read(kind.table), heads, kind, as_of)


def load_statements(wh: Warehouse, kind: schemas.StatementKind, batch: str,
                    as_of: dt.date | None = None, status: DataFrame | None = None,
                    records: DataFrame | None = None) -> DataFrame:
    """Append the batch's new periods of one statement kind; returns them."""
    as_of = as_of or batch_date(batch)
    rows = statement_rows(wh, kind, batch, as_of, status, records)
    path, staged = wh.stage_checked(kind.table, rows, wh.read("all_symbols"))
    wh.commit_append(kind.table, path)
    return staged


def appended_statement_keys(kind: schemas.StatementKind, rows: DataFrame) -> DataFrame:
    """Key, date, link and acceptance time of appended statement rows, tagged with their table."""
    return rows.select(
        F.lit(kind.table).alias("table_name"), "symbol_id", "date_id", "date_actual",
        "link", "accepted_date",
    )


def load_all_statements(wh: Warehouse, batch: str, as_of: dt.date | None = None) -> DataFrame:
    """Load income, balance-sheet and cash-flow statements in that order, each
    committed before the next starts; returns the appended keys of all three.
    Their responses are classified once."""
    records = stage_current_records(
        wh, [kind.endpoint for kind in schemas.STATEMENT_KINDS], "batch_records", batch=batch)
    out = None
    for kind in schemas.STATEMENT_KINDS:
        part = appended_statement_keys(kind, load_statements(wh, kind, batch, as_of, records=records))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- macro
MACRO_START = dt.date(2010, 1, 1)


def macro_catalog(spark) -> DataFrame:
    """The eight catalogued macro series as a small DataFrame."""
    return spark.createDataFrame(schemas.MACRO_CATALOG, "metric string, series_id string")


def macro_rows(observations: DataFrame, catalog: DataFrame, as_of: dt.date,
               start: dt.date = MACRO_START) -> DataFrame:
    """Long-form rows: per catalogued metric and date, the value of the latest
    vintage known at ``as_of`` (ties: the greater value); NULL values are kept.

    The catalog has eight rows, so it is broadcast.
    """
    obs = observations.filter(
        (F.col("realtime_start") <= F.lit(as_of))
        & F.col("date").between(F.lit(start), F.lit(as_of))
    ).join(F.broadcast(catalog), "series_id")
    latest = obs.groupBy("metric", "date").agg(
        F.max(F.struct("realtime_start", "value")).alias("v")
    )
    return latest.select("metric", "date", F.col("v.value").alias("value"))


def load_macro(wh: Warehouse, as_of: dt.date, start: dt.date = MACRO_START) -> DataFrame:
    """Rebuild ``economic_data`` as a whole; returns the new table."""
    rows = macro_rows(wh.read("macro_observations"), macro_catalog(wh.spark), as_of, start)
    path, staged = wh.stage_checked("economic_data", rows, None)
    wh.commit_replace("economic_data", path)
    return staged


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The batch '20240628' is the latest landed batch of the shared test tables.
def _json_double(field: str) -> str:
    return f"TRY_CAST(json_extract_string(jrecord, '$.{field}') AS DOUBLE)"


def _json_bigint(field: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(json_extract_string(jrecord, '$.{field}') AS DECIMAL(38,6))) AS BIGINT)"


def _price_sql(first_load: bool) -> str:
    from stockroom.functions.naming import camel_case
    from stockroom.sources.landing import RESPONSE_STATUS_CTES

    stored = "(SELECT * FROM fact_price_history WHERE false)" if first_load else "fact_price_history"
    measures = ",\n       ".join(f"{_json_double(camel_case(m))} AS {m}" for m in schemas.PRICE_MEASURES)
    return f"""WITH {RESPONSE_STATUS_CTES},
recs AS (
  SELECT symbol_id, key, seq, record, jrecord, TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE) AS d
  FROM current_rows
  WHERE status = 'ok' AND endpoint = 'historical-price-full' AND batch_id = '20240628'
    AND seq IS NOT NULL
),
firsts AS (
  SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY symbol_id, key, d ORDER BY seq) = 1
),
wm AS (
  SELECT s.id AS symbol_id, coalesce(max(p.date_actual), DATE '1900-01-01') AS w
  FROM all_symbols s LEFT JOIN {stored} p ON p.symbol_id = s.id GROUP BY s.id
),
kept AS (
  SELECT f.*, wm.w FROM firsts f JOIN wm USING (symbol_id)
  WHERE wm.w < DATE '2024-06-28' AND f.d BETWEEN wm.w AND DATE '2024-06-28'
),
gated AS (
  SELECT * FROM kept
  WHERE symbol_id IN (SELECT symbol_id FROM kept GROUP BY symbol_id, w HAVING max(d) > w)
),
one AS (
  SELECT * FROM gated QUALIFY row_number() OVER (PARTITION BY symbol_id, d ORDER BY key, seq) = 1
)
SELECT symbol_id, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d AS date_actual,
       {measures}
FROM one o
WHERE NOT EXISTS (SELECT 1 FROM {stored} p WHERE p.symbol_id = o.symbol_id
                  AND p.date_id = CAST(strftime(o.d, '%Y%m%d') AS BIGINT))"""


def _statement_sql(kind: schemas.StatementKind) -> str:
    from pyspark.sql import types as T

    from stockroom.functions.naming import camel_case
    from stockroom.sources.landing import RESPONSE_STATUS_CTES

    cols = []
    for name, t in schemas.STATEMENT_HEADER[2:] + kind.measures + schemas.STATEMENT_TRAILER:
        if name == "date_actual":
            cols.append("d AS date_actual")
        elif isinstance(t, T.LongType):
            cols.append(f"{_json_bigint(camel_case(name))} AS {name}")
        elif isinstance(t, T.DoubleType):
            cols.append(f"{_json_double(camel_case(name))} AS {name}")
        else:
            cols.append(f"json_extract_string(jrecord, '$.{camel_case(name)}') AS {name}")
    body = ",\n       ".join(cols)
    return f"""WITH {RESPONSE_STATUS_CTES},
recs AS (
  SELECT symbol_id, key, fetched_at, seq, record, jrecord,
         TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE) AS d,
         json_extract_string(jrecord, '$.link') AS link,
         json_extract_string(jrecord, '$.acceptedDate') AS acc,
         json_extract_string(jrecord, '$.finalLink') AS fl
  FROM current_rows
  WHERE status = 'ok' AND endpoint = '{kind.endpoint}' AND batch_id = '20240628'
    AND seq IS NOT NULL
),
wm AS (
  SELECT s.id AS symbol_id, max(f.date_actual) AS w
  FROM all_symbols s LEFT JOIN {kind.table} f ON f.symbol_id = s.id GROUP BY s.id
),
tg AS (
  SELECT symbol_id, w,
         CASE WHEN w IS NULL THEN 400
              WHEN year(w) = 2024 AND quarter(w) = 2 THEN NULL
              ELSE greatest(1, CAST(floor((DATE '2024-06-28' - w) / 90) AS INTEGER)) END AS n
  FROM wm
),
ranked AS (
  SELECT r.*, tg.w, tg.n,
         dense_rank() OVER (PARTITION BY r.symbol_id, r.key, r.fetched_at ORDER BY r.d DESC) AS rk
  FROM recs r JOIN tg USING (symbol_id) WHERE tg.n IS NOT NULL
),
kept AS (SELECT * FROM ranked WHERE rk <= n),
gated AS (
  SELECT * FROM kept k
  WHERE (SELECT max(d) FROM kept k2 WHERE k2.symbol_id = k.symbol_id AND k2.key = k.key
         AND k2.fetched_at = k.fetched_at) IS DISTINCT FROM k.w
),
picked AS (
  SELECT * FROM gated
  QUALIFY row_number() OVER (PARTITION BY symbol_id, d
    ORDER BY link DESC NULLS LAST, acc DESC NULLS LAST, fl DESC NULLS LAST, key DESC, record DESC) = 1
)
SELECT symbol_id, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id,
       {body}
FROM picked p
WHERE NOT EXISTS (SELECT 1 FROM {kind.table} f WHERE f.symbol_id = p.symbol_id
                  AND f.date_id = CAST(strftime(p.d, '%Y%m%d') AS BIGINT))"""


# Reference SQL for the price load and first load of the latest batch.
LOAD_PRICE_HISTORY_SQL = _price_sql(first_load=False)
FIRST_LOAD_PRICES_SQL = _price_sql(first_load=True)
# Reference SQL for the three statement loads of the latest batch.
LOAD_INCOME_STATEMENTS_SQL = _statement_sql(schemas.INCOME)
LOAD_BALANCE_SHEETS_SQL = _statement_sql(schemas.BALANCE)
LOAD_CASH_FLOW_STATEMENTS_SQL = _statement_sql(schemas.CASH_FLOW)


def _profile_sql() -> str:
    from pyspark.sql import types as T

    from stockroom.functions.naming import camel_case
    from stockroom.sources.landing import RESPONSE_STATUS_CTES

    cols = []
    for name, t in schemas.PROFILE_FIELDS:
        field = camel_case(name)
        if isinstance(t, T.LongType):
            new = _json_bigint(field)
        elif isinstance(t, T.DoubleType):
            new = _json_double(field)
        elif isinstance(t, T.BooleanType):
            new = f"CAST(json_extract_string(jrecord, '$.{field}') AS BOOLEAN)"
        else:
            new = f"json_extract_string(jrecord, '$.{field}')"
        cols.append(
            f"CASE WHEN status = 'ok' AND json_extract_string(jrecord, '$.symbol') = j.symbol "
            f"THEN {new} WHEN status IS NULL OR status = 'failed' THEN p.{name} END AS {name}"
        )
    body = ",\n       ".join(cols)
    return f"""WITH {RESPONSE_STATUS_CTES},
resp AS (
  SELECT symbol_id, arg_min(key, key) AS key, arg_min(fetched_at, key) AS fetched_at,
         arg_min(status, key) AS status
  FROM response_status
  WHERE endpoint = 'profile' AND batch_id = '20240628' AND symbol_id IS NOT NULL
  GROUP BY symbol_id
),
firsts AS (
  SELECT symbol_id, key, fetched_at, arg_min(jrecord, seq) AS jrecord
  FROM current_rows
  WHERE status = 'ok' AND endpoint = 'profile' AND batch_id = '20240628' AND seq IS NOT NULL
  GROUP BY ALL
),
j AS (
  SELECT s.id, s.symbol, r.status, f.jrecord
  FROM all_symbols s
  LEFT JOIN resp r ON r.symbol_id = s.id
  LEFT JOIN firsts f ON f.symbol_id = s.id AND f.key = r.key AND f.fetched_at = r.fetched_at
)
SELECT j.id, j.symbol,
       {body}
FROM j LEFT JOIN dim_stock_profile p ON p.id = j.id"""


def _register_sql() -> str:
    from stockroom.sources.landing import RESPONSE_STATUS_CTES

    return f"""WITH {RESPONSE_STATUS_CTES},
feed AS (
  SELECT seq, json_extract_string(jrecord, '$.symbol') AS symbol FROM current_rows
  WHERE status = 'ok' AND endpoint = 'sp500_constituent' AND batch_id = '20240628'
    AND seq IS NOT NULL
),
firsts AS (SELECT symbol, min(seq) AS pos FROM feed WHERE symbol IS NOT NULL GROUP BY symbol),
fresh AS (
  SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM all_symbols s WHERE s.symbol = f.symbol)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM all_symbols) + row_number() OVER (ORDER BY pos)
            AS BIGINT) AS id,
       symbol, TIMESTAMP '2024-06-28 00:00:00' AS load_date
FROM fresh"""


# Reference SQL for the profile refresh and symbol registration of the latest batch.
REFRESH_PROFILES_SQL = _profile_sql()
REGISTER_NEW_SYMBOLS_SQL = _register_sql()

# Reference SQL for the economic_data rebuild at 2024-06-28.
LOAD_MACRO_SERIES_SQL = """
WITH catalog(metric, series_id) AS (VALUES
  ('man_hours', 'AWHAEMAN'), ('initail_claims', 'ICSA'),
  ('new_manufacturing_orders', 'DGORDER'), ('new_orders_capgoods', 'ANDENO'),
  ('residential_permits', 'PERMIT'), ('money_supply', 'WM2NS'),
  ('int_rate_spread', 'T10Y2Y'), ('cons_sentiment', 'UMCSENT')),
obs AS (
  SELECT DISTINCT c.metric, o.date, o.value, o.realtime_start
  FROM macro_observations o JOIN catalog c USING (series_id)
  WHERE o.realtime_start <= DATE '2024-06-28'
    AND o.date BETWEEN DATE '2010-01-01' AND DATE '2024-06-28'
)
SELECT metric, date, value FROM obs
QUALIFY row_number() OVER (PARTITION BY metric, date
                           ORDER BY realtime_start DESC, value DESC NULLS LAST) = 1
"""


# The three statement loads of the latest batch as one result.
LOAD_FINANCIAL_STATEMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k.table}' AS table_name, symbol_id, date_id, date_actual, link, accepted_date "
    f"FROM ({_statement_sql(k)})"
    for k in schemas.STATEMENT_KINDS
)
