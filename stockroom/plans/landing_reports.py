"""Reports and maintenance over the landing table of raw provider responses.

All start from the response classification (``sources.landing``), which is a
chain of partially aggregated group-bys, and from the current responses only:
superseded attempts and landed copies never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.naming import snake_case_col
from stockroom.functions.payload import is_json_object, record_date
from stockroom.plans.common import open_warehouse, stored_once
from stockroom.sources.landing import (
    ATTEMPT_KEY, REQUEST_KEY, compact, current_records, response_status,
)
from stockroom.sources.payloads import first_per_date, parse_bars, parse_statements, statement_head
from stockroom.sources.warehouse import Warehouse

RESPONSE = ATTEMPT_KEY
STATEMENT_ENDPOINTS = [k.endpoint for k in schemas.STATEMENT_KINDS]


def _landed(wh: Warehouse) -> DataFrame:
    return wh.read("landed_records")


def _keep(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write a report as its own table and return the written rows."""
    wh.tables.setdefault(name, df.schema)
    return wh.replace(name, df)


# ---------------------------------------------------------------- status and compaction
def compact_landing(wh: Warehouse) -> DataFrame:
    """Replace the landing table atomically with the distinct rows of current responses."""
    landed = _landed(wh)
    return wh.replace("landed_records", compact(landed, response_status(landed)))


def compact_landed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the landing table with the distinct rows of current responses."""
    return compact_landing(open_warehouse(spark, source_dir))


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def landing_summary(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Per batch and endpoint: current responses by status, records, retried and late
    responses, and landed rows that repeat another row exactly."""
    s = status.withColumn(
        "late", utc_date(F.col("fetched_at")) > F.to_date(F.col("batch_id"), "yyyyMMdd")
    )
    by_status = s.groupBy("batch_id", "endpoint").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum("records").alias("records"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("late")).alias("late"),
    )
    cols = [f.name for f in schemas.LANDED_RECORDS.fields]
    copies = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).groupBy(
        "batch_id", "endpoint"
    ).agg(F.sum(F.col("n") - 1).alias("duplicate_rows"))
    out = copies.join(by_status, ["batch_id", "endpoint"], "left")
    return out.select(
        "batch_id", "endpoint",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["responses", "ok", "empty", "failed", "records", "retried", "late", "duplicate_rows"]],
    )


def batch_landing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and endpoint: responses by status, records, retries, late landings and copies."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    return landing_summary(landed, response_status(landed))


# ---------------------------------------------------------------- quarantine
def quarantine(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Record rows of current responses that cannot be loaded, each with the first
    reason that applies: not_object, bad_date, no_symbol, other_symbol.

    Two different rows at one position are two records, with a row each."""
    records = compact(landed.filter(F.col("seq").isNotNull()), status)
    ep = F.col("endpoint")
    rec = F.col("record")
    symbol = F.get_json_object(rec, "$.symbol")
    statement_eps = [k.endpoint for k in schemas.STATEMENT_KINDS]
    reason = (
        F.when(~is_json_object(rec), F.lit("not_object"))
        .when(ep.isin(*schemas.DATED_ENDPOINTS) & record_date(rec).isNull(), F.lit("bad_date"))
        .when(ep.isin(schemas.FEED_ENDPOINT, schemas.PROFILE_ENDPOINT) & symbol.isNull(),
              F.lit("no_symbol"))
        .when(ep.isin(schemas.PROFILE_ENDPOINT, *statement_eps)
              & ~symbol.eqNullSafe(F.col("key")), F.lit("other_symbol"))
    )
    return records.select(*REQUEST_KEY, "seq", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records that cannot be loaded, each with a reason, written to their own table."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    return _keep(wh, "quarantined_records", quarantine(landed, response_status(landed)))


# ---------------------------------------------------------------- staging
def staged_bars(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Typed bars of every current ok price response, one per response and date."""
    records = current_records(landed, status, schemas.PRICE_ENDPOINT)
    bars = first_per_date(parse_bars(records), RESPONSE)
    return bars.select(
        "batch_id", "symbol_id", F.col("key").alias("symbol"), "date_id", "date_actual",
        *schemas.PRICE_MEASURES, "label",
    )


def stage_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bars of every current ok price response, written as a staging table."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    return _keep(wh, "staged_price_bars", staged_bars(landed, response_status(landed)))


# ---------------------------------------------------------------- fields and schemas
ENDPOINT_COLUMNS: dict[str, list[str]] = {
    schemas.FEED_ENDPOINT: [f.name for f in schemas.ALL_SYMBOLS.fields],
    schemas.PROFILE_ENDPOINT: [f.name for f in schemas.DIM_STOCK_PROFILE.fields],
    schemas.PRICE_ENDPOINT: [f.name for f in schemas.FACT_PRICE_HISTORY.fields],
    **{k.endpoint: [f.name for f in k.schema.fields] for k in schemas.STATEMENT_KINDS},
}


def record_fields(records: DataFrame) -> DataFrame:
    """One row per record and top-level field: the response columns, ``seq``,
    ``field`` and the JSON kind of its value (``int``, ``number``, ``boolean``,
    ``string``, ``null`` or ``other``)."""
    base = records.withColumnRenamed("key", "request_key")
    exploded = base.lateralJoin(
        records.sparkSession.tvf.variant_explode(F.try_parse_json(F.col("record").outer()))
    ).withColumnRenamed("key", "field").withColumnRenamed("request_key", "key")
    t = F.schema_of_variant(F.col("value"))
    kind = (
        F.when(t == "BIGINT", F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )
    return exploded.select(*RESPONSE, "seq", "field", kind.alias("kind"))


def drift(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Per endpoint and provider field: stored name, whether the stored table has it,
    and how many records carry it."""
    records = current_records(landed, status, list(ENDPOINT_COLUMNS))
    fields = record_fields(records).filter(F.col("field").isNotNull())
    counted = fields.select(*RESPONSE, "seq", "field").distinct().groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("records")
    )
    known = records.sparkSession.createDataFrame(
        [(e, c) for e, cols in ENDPOINT_COLUMNS.items() for c in cols],
        "endpoint string, stored_name string",
    ).withColumn("in_schema", F.lit(True))
    out = counted.withColumn("stored_name", snake_case_col(F.col("field"))).join(
        F.broadcast(known), ["endpoint", "stored_name"], "left"
    )
    return out.select(
        "endpoint", "field", "stored_name",
        F.coalesce(F.col("in_schema"), F.lit(False)).alias("in_schema"),
        F.col("records").cast("bigint"),
    )


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider field names per endpoint against the stored columns."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    return drift(landed, response_status(landed))


def infer_schema(records: DataFrame, by: list[str]) -> DataFrame:
    """Column definitions inferred from all records, per group ``by`` (e.g. endpoint)
    and field: ``column_name``,
    ``sql_type`` and ``nullable``.

    Integers that fit 64 bits give ``bigint``; numbers with a fraction, an
    exponent or beyond 64 bits give ``double precision``; true/false give
    ``boolean``; strings, mixed kinds and all-NULL fields give ``text``. A field is
    nullable when some record lacks it or holds NULL.
    """
    fields = record_fields(records).filter(F.col("field").isNotNull())
    per = fields.groupBy(*by, "field").agg(
        F.count_if(F.col("kind") == "int").alias("n_int"),
        F.count_if(F.col("kind") == "number").alias("n_num"),
        F.count_if(F.col("kind") == "boolean").alias("n_bool"),
        F.count_if(F.col("kind") == "string").alias("n_str"),
        F.count_if(F.col("kind") == "other").alias("n_other"),
        F.count_if(F.col("kind") != "null").alias("n_values"),
    )
    totals = records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    n = F.col("n_values")
    sql_type = (
        F.when(n == 0, F.lit("text"))
        .when(F.col("n_int") == n, F.lit("bigint"))
        .when(F.col("n_int") + F.col("n_num") == n, F.lit("double precision"))
        .when(F.col("n_bool") == n, F.lit("boolean"))
        .otherwise(F.lit("text"))
    )
    out = per.join(totals, by)
    return out.select(
        *by, snake_case_col(F.col("field")).alias("column_name"), sql_type.alias("sql_type"),
        (n < F.col("n_records")).alias("nullable"),
    )


TABLE_OF_ENDPOINT = {
    schemas.PROFILE_ENDPOINT: "dim_stock_profile",
    **{k.endpoint: k.table for k in schemas.STATEMENT_KINDS},
}


def table_definitions(columns: DataFrame) -> DataFrame:
    """One ``CREATE TABLE`` text per endpoint from inferred column rows
    (``endpoint, column_name, sql_type, nullable``); columns in name order."""
    table = F.coalesce(*[F.when(F.col("endpoint") == e, F.lit(t)) for e, t in TABLE_OF_ENDPOINT.items()])
    line = F.concat(F.lit("  "), F.col("column_name"), F.lit(" "), F.col("sql_type"),
                    F.when(~F.col("nullable"), F.lit(" NOT NULL")).otherwise(F.lit("")))
    per = columns.select("endpoint", table.alias("table_name"), F.struct("column_name", line.alias("line")).alias("c"))
    return per.groupBy("endpoint", "table_name").agg(F.sort_array(F.collect_list("c")).alias("cs")).select(
        "endpoint", "table_name",
        F.concat(F.lit("CREATE TABLE "), F.col("table_name"), F.lit(" (\n"),
                 F.array_join(F.transform("cs", lambda c: c["line"]), ",\n"), F.lit("\n)")).alias("ddl"),
    )


def _inferred(spark: SparkSession, source_dir: str, endpoints: list[str]) -> DataFrame:
    """Inferred columns of some endpoints; their table definitions are written to
    ``inferred_table_definitions``."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    columns = _keep(wh, "inferred_columns",
                    infer_schema(current_records(landed, response_status(landed), endpoints), ["endpoint"]))
    _keep(wh, "inferred_table_definitions", table_definitions(columns))
    return columns


def infer_profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column definitions inferred from every current ok profile record."""
    return _inferred(spark, source_dir, [schemas.PROFILE_ENDPOINT]).drop("endpoint")


def infer_statement_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column definitions per statement kind inferred from every current ok statement record."""
    return _inferred(spark, source_dir, STATEMENT_ENDPOINTS)


# ---------------------------------------------------------------- late bars
def late_bars(landed: DataFrame, status: DataFrame, prices: DataFrame) -> DataFrame:
    """Bars of current ok price responses dated before the symbol's stored watermark."""
    records = current_records(landed, status, schemas.PRICE_ENDPOINT)
    dates = records.select("batch_id", "symbol_id", record_date(F.col("record")).alias("date_actual"))
    marks = prices.groupBy("symbol_id").agg(F.max("date_actual").alias("watermark"))
    wm = F.coalesce(F.col("watermark"), F.lit("1900-01-01").cast("date"))
    return dates.distinct().join(marks, "symbol_id", "left").select(
        "batch_id", "symbol_id", "date_actual", wm.alias("watermark")
    ).filter(F.col("date_actual") < F.col("watermark"))


def late_price_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed bars older than their symbol's stored watermark (corrections the loader ignores)."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    return late_bars(landed, response_status(landed), wh.read("fact_price_history"))


# ---------------------------------------------------------------- feed membership
def feed_members(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct non-NULL symbols of each batch's current ok constituent feed."""
    records = current_records(landed, status, schemas.FEED_ENDPOINT)
    return records.select(
        "batch_id", F.get_json_object("record", "$.symbol").alias("symbol")
    ).filter(F.col("symbol").isNotNull()).distinct()


def membership_changes(status: DataFrame, members: DataFrame) -> DataFrame:
    """Symbols added to or removed from the feed since the nearest earlier batch with an ok feed.
    ``members`` are the symbols of each such batch.

    Batches are few (one per run), so ordering them is a window over a small table.
    """
    ok_batches = status.filter(
        (F.col("endpoint") == schemas.FEED_ENDPOINT) & (F.col("status") == "ok")
    ).select("batch_id").distinct()
    pairs = ok_batches.withColumn(
        "prev", F.lag("batch_id").over(Window.orderBy("batch_id"))
    ).filter(F.col("prev").isNotNull())
    now = members.join(pairs, "batch_id")
    before = members.select(F.col("batch_id").alias("prev"), "symbol").join(pairs, "prev")
    added = now.join(before, ["batch_id", "prev", "symbol"], "left_anti").select(
        "batch_id", "symbol", F.lit("added").alias("change"))
    removed = before.join(now, ["batch_id", "prev", "symbol"], "left_anti").select(
        "batch_id", "symbol", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def feed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbols entering or leaving the constituent feed between consecutive ok feeds."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh).filter(F.col("endpoint") == schemas.FEED_ENDPOINT)
    status = stored_once(wh, "feed_status", response_status(landed))
    return membership_changes(status, stored_once(wh, "feed_members", feed_members(landed, status)))


# ---------------------------------------------------------------- restatements


def restatements(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Periods delivered in two or more versions (distinct link and acceptedDate) and
    the version the loaders keep."""
    heads = statement_head(current_records(landed, status, STATEMENT_ENDPOINTS))
    versions = heads.select("endpoint", "symbol_id", "date_actual", "link", "accepted_date").distinct()
    return versions.groupBy("endpoint", "symbol_id", "date_actual").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("link", "accepted_date")).alias("kept"),
    ).filter(F.col("versions") > 1).select(
        "endpoint", "symbol_id", "date_actual", F.col("versions").cast("bigint"),
        F.col("kept.link").alias("kept_link"), F.col("kept.accepted_date").alias("kept_accepted_date"),
    )


def restated_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement periods landed in more than one version, with the version the loaders keep."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh)
    return restatements(landed, response_status(landed))


def restatement_conflicts(records: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Versions in ``records`` of stored periods whose figures differ from the stored row."""
    out = None
    for kind in schemas.STATEMENT_KINDS:
        versions = records.filter(F.col("endpoint") == kind.endpoint).select("symbol_id", "record").distinct()
        parsed = parse_statements(versions, kind)
        names = kind.measure_names
        facts = stored[kind.table].select(
            "symbol_id", "date_id", *[F.col(m).alias(f"s__{m}") for m in names]
        ).distinct()
        j = parsed.join(facts, ["symbol_id", "date_id"])
        differing = sum(
            (~F.col(m).eqNullSafe(F.col(f"s__{m}"))).cast("int") for m in names
        )
        part = j.select(
            F.lit(kind.table).alias("table_name"), "symbol_id", "date_id", "accepted_date",
            differing.alias("differing"),
        ).filter(F.col("differing") > 0).groupBy(
            "table_name", "symbol_id", "date_id", "accepted_date"
        ).agg(F.max("differing").cast("int").alias("differing"))
        out = part if out is None else out.unionByName(part)
    return out


def stored_restatement_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed versions of stored periods whose figures differ from the stored row."""
    wh = open_warehouse(spark, source_dir)
    landed = _landed(wh).filter(F.col("endpoint").isin(*STATEMENT_ENDPOINTS))
    records = stored_once(wh, "statement_records", current_records(landed, response_status(landed), STATEMENT_ENDPOINTS))
    return restatement_conflicts(records, {k.table: wh.read(k.table) for k in schemas.STATEMENT_KINDS})


# ---------------------------------------------------------------- sketches
def distinct_requests(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per batch and endpoint: exact rows and a HyperLogLog estimate of distinct
    (key, symbol_id) pairs; a NULL symbol_id counts as a value."""
    return landed.groupBy("batch_id", "endpoint").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("key", "symbol_id"), rsd).alias("approx_keys"),
    ).select("batch_id", "endpoint", F.col("rows").cast("bigint"), F.col("approx_keys").cast("bigint"))


def distinct_keys_per_endpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and endpoint: rows and an estimate of distinct requests."""
    return distinct_requests(open_warehouse(spark, source_dir).read("landed_records"))


def heavy_hitters(landed: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts.

    Counting per key is one partially aggregated group-by whose output has one
    row per key, so counts are exact at no extra cost over a sketch.
    """
    total = landed.count()
    counts = landed.groupBy("key").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.filter(F.col("approx_rows") > F.lit(share * total)).select(
        "key", F.col("approx_rows").cast("bigint")
    )


def heavy_hitter_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request keys holding more than 1% of the landing table, with their row counts."""
    return heavy_hitters(open_warehouse(spark, source_dir).read("landed_records"))



# ---------------------------------------------------------------- reference SQL (DuckDB)
def _with_status(body: str) -> str:
    from stockroom.sources.landing import RESPONSE_STATUS_CTES

    return f"WITH {RESPONSE_STATUS_CTES},\n{body}"


# Counts of current responses by status, retries, late landings and copies per batch and endpoint.
BATCH_LANDING_SUMMARY_SQL = _with_status("""
by_status AS (
  SELECT batch_id, endpoint, count(*) AS responses,
         count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'empty') AS empty,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         sum(records) AS records,
         count(*) FILTER (WHERE attempts > 1) AS retried,
         count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE)
                                > strptime(batch_id, '%Y%m%d')::DATE) AS late
  FROM response_status GROUP BY ALL
), copies AS (
  SELECT batch_id, endpoint, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_records d
         WHERE d.batch_id = l.batch_id AND d.endpoint = l.endpoint)) AS duplicate_rows
  FROM landed_records l GROUP BY batch_id, endpoint
)
SELECT c.batch_id, c.endpoint,
       CAST(coalesce(responses, 0) AS BIGINT) AS responses, CAST(coalesce(ok, 0) AS BIGINT) AS ok,
       CAST(coalesce(empty, 0) AS BIGINT) AS empty, CAST(coalesce(failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(records, 0) AS BIGINT) AS records,
       CAST(coalesce(retried, 0) AS BIGINT) AS retried, CAST(coalesce(late, 0) AS BIGINT) AS late,
       CAST(duplicate_rows AS BIGINT) AS duplicate_rows
FROM copies c LEFT JOIN by_status b USING (batch_id, endpoint)
""")

# Distinct rows of current responses.
COMPACT_LANDED_RECORDS_SQL = _with_status("""
keep AS (SELECT 1)
SELECT batch_id, endpoint, key, symbol_id, seq, record, error, fetched_at FROM current_rows
""")

# Record rows of current responses that cannot be loaded, with the first reason that applies.
QUARANTINE_BAD_RECORDS_SQL = _with_status("""
r AS (
  SELECT batch_id, endpoint, key, symbol_id, seq,
         CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j
  FROM current_rows WHERE seq IS NOT NULL
), reasons AS (
  SELECT batch_id, endpoint, key, symbol_id, seq,
    CASE
      WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'not_object'
      WHEN endpoint IN ('historical-price-full', 'income-statement', 'balance-sheet-statement',
                        'cash-flow-statement')
           AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') IS NOT NULL, false)
        THEN 'bad_date'
      WHEN endpoint IN ('sp500_constituent', 'profile') AND json_extract_string(j, '$.symbol') IS NULL
        THEN 'no_symbol'
      WHEN endpoint IN ('profile', 'income-statement', 'balance-sheet-statement', 'cash-flow-statement')
           AND json_extract_string(j, '$.symbol') IS DISTINCT FROM key THEN 'other_symbol'
    END AS reason
  FROM r
)
SELECT * FROM reasons WHERE reason IS NOT NULL
""")

# Typed bars of every current ok price response, one per response and date.
STAGE_PRICE_BARS_SQL = _with_status("""
r AS (
  SELECT batch_id, symbol_id, key, fetched_at, seq, record, jrecord,
         TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE) AS d
  FROM current_rows
  WHERE status = 'ok' AND endpoint = 'historical-price-full' AND seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, key, symbol_id, fetched_at, d ORDER BY seq) = 1
)
SELECT batch_id, symbol_id, key AS symbol, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id,
       d AS date_actual,
       TRY_CAST(json_extract_string(jrecord, '$.open') AS DOUBLE) AS open,
       TRY_CAST(json_extract_string(jrecord, '$.high') AS DOUBLE) AS high,
       TRY_CAST(json_extract_string(jrecord, '$.low') AS DOUBLE) AS low,
       TRY_CAST(json_extract_string(jrecord, '$.close') AS DOUBLE) AS close,
       TRY_CAST(json_extract_string(jrecord, '$.adjClose') AS DOUBLE) AS adj_close,
       TRY_CAST(json_extract_string(jrecord, '$.volume') AS DOUBLE) AS volume,
       TRY_CAST(json_extract_string(jrecord, '$.unadjustedVolume') AS DOUBLE) AS unadjusted_volume,
       TRY_CAST(json_extract_string(jrecord, '$.change') AS DOUBLE) AS change,
       TRY_CAST(json_extract_string(jrecord, '$.changePercent') AS DOUBLE) AS change_percent,
       TRY_CAST(json_extract_string(jrecord, '$.vwap') AS DOUBLE) AS vwap,
       TRY_CAST(json_extract_string(jrecord, '$.changeOverTime') AS DOUBLE) AS change_over_time,
       json_extract_string(jrecord, '$.label') AS label
FROM r
""")

# Bars of current ok price responses dated before the stored watermark of their symbol.
LATE_PRICE_RECORDS_SQL = _with_status("""
r AS (
  SELECT DISTINCT batch_id, symbol_id, TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE) AS date_actual
  FROM current_rows
  WHERE status = 'ok' AND endpoint = 'historical-price-full' AND seq IS NOT NULL
), w AS (SELECT symbol_id, max(date_actual) AS w FROM fact_price_history GROUP BY symbol_id)
SELECT r.batch_id, r.symbol_id, r.date_actual, coalesce(w.w, DATE '1900-01-01') AS watermark
FROM r LEFT JOIN w ON r.symbol_id = w.symbol_id
WHERE r.date_actual < coalesce(w.w, DATE '1900-01-01')
""")

# Symbols entering or leaving the constituent feed between consecutive ok feeds.
FEED_CHANGES_SQL = _with_status("""
ok AS (
  SELECT DISTINCT batch_id FROM response_status
  WHERE endpoint = 'sp500_constituent' AND status = 'ok'
), pairs AS (
  SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM ok
), m AS (
  SELECT DISTINCT batch_id, symbol FROM (
    SELECT batch_id, CASE WHEN json_valid(record) THEN json_extract_string(jrecord, '$.symbol') END AS symbol
    FROM current_rows WHERE status = 'ok' AND endpoint = 'sp500_constituent' AND seq IS NOT NULL
  ) WHERE symbol IS NOT NULL
)
SELECT p.batch_id, n.symbol, 'added' AS change FROM pairs p JOIN m n ON n.batch_id = p.batch_id
WHERE p.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM m o WHERE o.batch_id = p.prev AND o.symbol = n.symbol)
UNION ALL
SELECT p.batch_id, o.symbol, 'removed' FROM pairs p JOIN m o ON o.batch_id = p.prev
WHERE NOT EXISTS (SELECT 1 FROM m n WHERE n.batch_id = p.batch_id AND n.symbol = o.symbol)
""")

# Statement periods delivered in more than one version, with the version kept.
RESTATED_FILINGS_SQL = _with_status("""
v AS (
  SELECT DISTINCT endpoint, symbol_id, TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE) AS date_actual,
         json_extract_string(jrecord, '$.link') AS link,
         json_extract_string(jrecord, '$.acceptedDate') AS accepted_date
  FROM current_rows
  WHERE status = 'ok' AND seq IS NOT NULL
    AND endpoint IN ('income-statement', 'balance-sheet-statement', 'cash-flow-statement')
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY endpoint, symbol_id, date_actual) AS versions,
         row_number() OVER (PARTITION BY endpoint, symbol_id, date_actual
                            ORDER BY link DESC NULLS LAST, accepted_date DESC NULLS LAST) AS rn
  FROM v
)
SELECT endpoint, symbol_id, date_actual, CAST(versions AS BIGINT) AS versions,
       link AS kept_link, accepted_date AS kept_accepted_date
FROM ranked WHERE rn = 1 AND versions > 1
""")

# Keys holding more than 1% of all landed rows, with exact row counts.
HEAVY_HITTER_KEYS_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS approx_rows FROM landed_records GROUP BY key
HAVING count(*) > 0.01 * (SELECT count(*) FROM landed_records)
"""

_FIELD_KINDS = """
fields AS (
  SELECT r.batch_id, r.endpoint, r.key, r.symbol_id, r.fetched_at, r.seq, k.field,
         CASE WHEN json_type(r.j, '$."' || k.field || '"') = 'UBIGINT'
                   AND TRY_CAST(json_extract_string(r.j, '$."' || k.field || '"') AS BIGINT) IS NOT NULL
              THEN 'BIGINT' ELSE json_type(r.j, '$."' || k.field || '"') END AS t
  FROM (SELECT *, CAST(record AS JSON) AS j FROM current_rows
        WHERE status = 'ok' AND seq IS NOT NULL AND {endpoints}) r,
       LATERAL (SELECT unnest(json_keys(r.j)) AS field) k
), recs AS (
  SELECT endpoint, count(*) AS n_records FROM (
    SELECT DISTINCT batch_id, endpoint, key, symbol_id, fetched_at, seq FROM current_rows
    WHERE status = 'ok' AND seq IS NOT NULL AND {endpoints}) GROUP BY endpoint
), per AS (
  SELECT endpoint, field,
         count(*) FILTER (WHERE t = 'BIGINT') AS n_int,
         count(*) FILTER (WHERE t IN ('UBIGINT', 'HUGEINT', 'DOUBLE')) AS n_num,
         count(*) FILTER (WHERE t = 'BOOLEAN') AS n_bool,
         count(*) FILTER (WHERE t <> 'NULL') AS n_values
  FROM fields GROUP BY ALL
)"""

_INFERRED = """
SELECT {endpoint_col}lower(regexp_replace(field, '([A-Z])', '_\\1', 'g')) AS raw_name,
       CASE WHEN n_values = 0 THEN 'text' WHEN n_int = n_values THEN 'bigint'
            WHEN n_int + n_num = n_values THEN 'double precision'
            WHEN n_bool = n_values THEN 'boolean' ELSE 'text' END AS sql_type,
       n_values < n_records AS nullable
FROM per JOIN recs USING (endpoint)"""


def _inferred_sql(endpoints: list[str], with_endpoint: bool) -> str:
    cond = "endpoint IN (" + ", ".join(f"'{e}'" for e in endpoints) + ")"
    cols = "endpoint, " if with_endpoint else ""
    body = _FIELD_KINDS.format(endpoints=cond).lstrip() + ",\ninferred AS (" + \
        _INFERRED.format(endpoint_col=cols) + ")\n"
    out = "endpoint, " if with_endpoint else ""
    # A leading capital gets no '_' by the naming rule; trim the one the regex adds.
    return _with_status(body + f"SELECT {out}ltrim(raw_name, '_') AS column_name, sql_type, nullable "
                               "FROM inferred")


# Inferred profile columns from all current ok profile records.
INFER_PROFILE_SCHEMA_SQL = _inferred_sql([schemas.PROFILE_ENDPOINT], False)
# Inferred statement columns per statement endpoint.
INFER_STATEMENT_SCHEMAS_SQL = _inferred_sql(STATEMENT_ENDPOINTS, True)


def _conflicts_sql() -> str:
    from pyspark.sql import types as T

    from stockroom.functions.naming import camel_case

    parts = []
    for kind in schemas.STATEMENT_KINDS:
        conv = []
        diff = []
        for name, t in kind.measures:
            field = camel_case(name)
            if isinstance(t, T.LongType):
                conv.append(f"TRY_CAST(round(TRY_CAST(json_extract_string(jrecord, '$.{field}') "
                            f"AS DECIMAL(38,6))) AS BIGINT) AS {name}")
            else:
                conv.append(f"TRY_CAST(json_extract_string(jrecord, '$.{field}') AS DOUBLE) AS {name}")
            diff.append(f"CAST(r.{name} IS DISTINCT FROM s.{name} AS INTEGER)")
        parts.append(f"""SELECT '{kind.table}' AS table_name, r.symbol_id, r.date_id, r.accepted_date,
       CAST(max({' + '.join(diff)}) AS INTEGER) AS differing
FROM (
  SELECT symbol_id,
         CAST(strftime(TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE), '%Y%m%d') AS BIGINT)
           AS date_id,
         json_extract_string(jrecord, '$.acceptedDate') AS accepted_date,
         {', '.join(conv)}
  FROM (SELECT DISTINCT symbol_id, jrecord FROM current_rows
        WHERE status = 'ok' AND seq IS NOT NULL AND endpoint = '{kind.endpoint}')
) r
JOIN (SELECT DISTINCT symbol_id, date_id, {', '.join(kind.measure_names)} FROM {kind.table}) s
  ON r.symbol_id = s.symbol_id AND r.date_id = s.date_id
GROUP BY ALL HAVING max({' + '.join(diff)}) > 0""")
    return _with_status("keep AS (SELECT 1)\n" + "\nUNION ALL\n".join(parts))


# Landed versions of stored periods whose measures differ from the stored row.
STORED_RESTATEMENT_CONFLICTS_SQL = _conflicts_sql()


def _drift_sql() -> str:
    known = ", ".join(f"('{e}', '{c}')" for e, cols in ENDPOINT_COLUMNS.items() for c in cols)
    return _with_status(f"""
known(endpoint, stored_name) AS (VALUES {known}),
fields AS (
  SELECT DISTINCT r.batch_id, r.endpoint, r.key, r.symbol_id, r.fetched_at, r.seq, k.field
  FROM (SELECT *, CAST(jrecord AS JSON) AS j FROM current_rows
        WHERE status = 'ok' AND seq IS NOT NULL) r,
       LATERAL (SELECT unnest(json_keys(r.j)) AS field) k
), counted AS (
  SELECT endpoint, field, ltrim(lower(regexp_replace(field, '([A-Z])', '_\\1', 'g')), '_') AS stored_name,
         count(*) AS records
  FROM fields GROUP BY ALL
)
SELECT c.endpoint, c.field, c.stored_name,
       EXISTS (SELECT 1 FROM known k WHERE k.endpoint = c.endpoint AND k.stored_name = c.stored_name)
         AS in_schema,
       CAST(c.records AS BIGINT) AS records
FROM counted c""")


# Provider fields per endpoint against the stored columns.
SCHEMA_DRIFT_REPORT_SQL = _drift_sql()
