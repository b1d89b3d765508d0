"""The landing table: raw provider responses, one row per record.

A *response* is the set of rows sharing ``(batch_id, endpoint, key, symbol_id,
fetched_at)``; rows landed twice count once. A *request* is identified by the
first four of those columns, and its *current* response is the attempt with the
greatest ``fetched_at``; earlier attempts are superseded.

Every response is classified:

* ``failed`` - some row carries a transport error, or an unparsed body that is
  not an empty answer, or a record that is not a JSON object, or (price and
  statement endpoints) a record without a valid ``yyyy-mm-dd`` date;
* ``empty`` - only unparsed rows, each holding ``[]``, ``{}`` or an object with an
  empty ``historical`` array;
* ``ok`` - everything else.

The classification is two aggregations plus one small one, all with map-side
partial aggregation: copies of a row collapse before any shuffle, and the first
shuffle is keyed by ``(response, seq)``, so one huge response still spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.payload import is_empty_body, is_json_object, record_date

REQUEST_KEY = ["batch_id", "endpoint", "key", "symbol_id"]
ATTEMPT_KEY = REQUEST_KEY + ["fetched_at"]
STATUSES = ("ok", "empty", "failed")


def semi_join(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join on ``cols`` with NULL-safe equality."""
    k = keys.select(*[F.col(c).alias(f"__k_{c}") for c in cols])
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(k[f"__k_{c}"])
        cond = term if cond is None else cond & term
    return df.join(k, cond, how)


def record_rows(landed: DataFrame) -> DataFrame:
    """One row per (response, seq) with the record text and its row-level failure flag.

    Identical copies collapse here, map-side. Only fixed-width values are aggregated,
    so Spark can use hash aggregation rather than sorting the landing table.
    """
    dated = F.col("endpoint").isin(*schemas.DATED_ENDPOINTS)
    seq_null = F.col("seq").isNull()
    bad = (
        F.col("error").isNotNull()
        | (seq_null & ~is_empty_body(F.col("record")))
        | (~seq_null & ~is_json_object(F.col("record")))
        | (~seq_null & dated & record_date(F.col("record")).isNull())
    )
    return landed.groupBy(*ATTEMPT_KEY, "seq").agg(F.max(bad).alias("bad"))


def attempt_status(rows: DataFrame) -> DataFrame:
    """Status of every response (attempt), from ``record_rows``."""
    per = rows.groupBy(*ATTEMPT_KEY).agg(
        F.max("bad").alias("bad"),
        F.count("seq").alias("records"),
    )
    status = (
        F.when(F.col("bad"), F.lit("failed"))
        .when(F.col("records") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return per.select(*ATTEMPT_KEY, status.alias("status"), F.col("records").cast("bigint"))


def response_status(landed: DataFrame) -> DataFrame:
    """One row per request: its current response, status, record count and number of attempts.

    The status travels as a small integer through the per-request aggregation, so
    every aggregate is fixed-width and Spark can hash-aggregate.
    """
    attempts = attempt_status(record_rows(landed))
    code = F.when(F.col("status") == "ok", 0).when(F.col("status") == "empty", 1).otherwise(2)
    current = attempts.withColumn("code", code).groupBy(*REQUEST_KEY).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("code", "fetched_at").alias("code"),
        F.max_by("records", "fetched_at").alias("records"),
        F.count(F.lit(1)).alias("attempts"),
    )
    status = F.element_at(F.array(*[F.lit(x) for x in STATUSES]), F.col("code") + 1)
    return current.select(
        *REQUEST_KEY, "fetched_at", status.alias("status"), F.col("records").cast("bigint"),
        F.col("attempts").cast("bigint").alias("attempts"),
    )


def current_records(landed: DataFrame, status: DataFrame, endpoints: list[str] | str,
                    statuses: tuple[str, ...] = ("ok",), batch: str | None = None) -> DataFrame:
    """Record rows (non-NULL seq) of current responses with one of ``statuses``.

    One row per distinct (response, seq, record): ``batch_id, endpoint, key,
    symbol_id, fetched_at, seq, record``; copies collapse in a hash aggregate.
    Rows without a record (only failed responses have them) are dropped.
    Filters on endpoint and batch reach the scan.
    """
    if isinstance(endpoints, str):
        endpoints = [endpoints]
    cond = F.col("endpoint").isin(*endpoints) & F.col("seq").isNotNull()
    if batch is not None:
        cond = cond & (F.col("batch_id") == F.lit(batch))
    wanted = status.filter(F.col("endpoint").isin(*endpoints) & F.col("status").isin(*statuses))
    if batch is not None:
        wanted = wanted.filter(F.col("batch_id") == F.lit(batch))
    rows = landed.filter(cond).select(*ATTEMPT_KEY, "seq", "record")
    rows = semi_join(rows, wanted.select(*ATTEMPT_KEY), ATTEMPT_KEY).distinct()
    return rows.filter(F.col("record").isNotNull())


def compact(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct landed rows that belong to a current response; all columns unchanged."""
    cols = [f.name for f in schemas.LANDED_RECORDS.fields]
    return semi_join(landed.select(*cols), status.select(*ATTEMPT_KEY), ATTEMPT_KEY).distinct()


def batch_date(batch: Column | str) -> Column:
    """The as-of date of a batch: its id read as yyyymmdd."""
    c = F.lit(batch) if isinstance(batch, str) else batch
    return F.to_date(c, "yyyyMMdd")


# Reference SQL (DuckDB) for the response classification, as CTEs named
# ``response_status`` and ``current_rows`` (distinct record rows of current responses).
RESPONSE_STATUS_CTES = """
landed_distinct AS (SELECT DISTINCT * FROM landed_records),
landed_json AS (
  SELECT *, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j FROM landed_distinct
),
landed_flags AS (
  SELECT *,
    (error IS NOT NULL)
    OR (seq IS NULL AND NOT coalesce(
          (json_type(j) = 'ARRAY' AND json_array_length(j) = 0)
          OR (json_type(j) = 'OBJECT' AND len(json_keys(j)) = 0)
          OR (json_type(j) = 'OBJECT' AND json_type(j, '$.historical') = 'ARRAY'
              AND json_array_length(j, '$.historical') = 0), false))
    OR (seq IS NOT NULL AND NOT coalesce(json_type(j) = 'OBJECT', false))
    OR (seq IS NOT NULL
        AND endpoint IN ('historical-price-full', 'income-statement',
                         'balance-sheet-statement', 'cash-flow-statement')
        AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') IS NOT NULL, false))
    AS bad
  FROM landed_json
),
attempt_flags AS (
  SELECT batch_id, endpoint, key, symbol_id, fetched_at, bool_or(bad) AS bad,
         count(DISTINCT seq) AS records, count(seq) AS n_seq_rows
  FROM landed_flags GROUP BY ALL
),
attempt_status AS (
  SELECT *, CASE WHEN bad THEN 'failed' WHEN n_seq_rows = 0 THEN 'empty'
                 ELSE 'ok' END AS status
  FROM attempt_flags
),
response_status AS (
  SELECT batch_id, endpoint, key, symbol_id, fetched_at, status,
         CAST(records AS BIGINT) AS records, CAST(attempts AS BIGINT) AS attempts
  FROM (
    SELECT *, row_number() OVER w AS rn, count(*) OVER w AS attempts
    FROM attempt_status
    WINDOW w AS (PARTITION BY batch_id, endpoint, key, symbol_id ORDER BY fetched_at DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
  ) WHERE rn = 1
),
current_rows AS (
  SELECT l.*, s.status, CASE WHEN json_valid(l.record) THEN l.record END AS jrecord
  FROM landed_distinct l
  JOIN response_status s
    ON l.batch_id = s.batch_id AND l.endpoint = s.endpoint AND l.key = s.key
   AND l.symbol_id IS NOT DISTINCT FROM s.symbol_id AND l.fetched_at = s.fetched_at
)"""

RESPONSE_STATUS_SQL = f"WITH {RESPONSE_STATUS_CTES}\nSELECT * FROM response_status"
