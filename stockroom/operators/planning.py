"""Request plans: what a run must ask the provider for, per registered id.

The plan is a table (one row per request) rather than a driver-side loop, so
the fetch job can spread it over executors and every later step is a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.dates import periods_between, same_quarter
from stockroom.functions.paths import price_request_path, statement_request_path
from stockroom.operators.watermarks import price_watermarks

# Periods asked for a symbol with nothing stored yet.
FIRST_LOAD_PERIODS = 400


def plan_price_requests(registry: DataFrame, prices: DataFrame, as_of: dt.date,
                        latest: DataFrame | None = None) -> DataFrame:
    """Ids whose stored history ends before ``as_of``: ``symbol_id, symbol, last_date,
    date_from, date_to``. The watermark day itself is asked for again."""
    wm = price_watermarks(registry, prices, latest)
    return wm.filter(F.col("last_price_date") < F.lit(as_of)).select(
        F.col("id").alias("symbol_id"), "symbol",
        F.col("last_price_date").alias("last_date"),
        F.col("last_price_date").alias("date_from"),
        F.lit(as_of).alias("date_to"),
    )


def statement_periods(last_date, as_of: dt.date):
    """Periods to ask for: 400 when nothing is stored; NULL (no request) when the
    watermark is in ``as_of``'s calendar quarter; else the 90-day count, at least 1."""
    a = F.lit(as_of)
    return (
        F.when(last_date.isNull(), F.lit(FIRST_LOAD_PERIODS))
        .when(same_quarter(last_date, a), F.lit(None).cast("int"))
        .otherwise(F.greatest(F.lit(1), periods_between(last_date, a)))
    ).cast("int")


def plan_statement_kind(registry: DataFrame, facts: DataFrame, kind: schemas.StatementKind,
                        as_of: dt.date) -> DataFrame:
    """Requests of one statement kind: ``endpoint, symbol_id, symbol, last_date, n_periods``."""
    latest = facts.groupBy("symbol_id").agg(F.max("date_actual").alias("last_date"))
    planned = registry.select("id", "symbol").join(
        latest, F.col("id") == F.col("symbol_id"), "left"
    ).select(
        F.lit(kind.endpoint).alias("endpoint"), F.col("id").alias("symbol_id"), "symbol",
        "last_date", statement_periods(F.col("last_date"), as_of).alias("n_periods"),
    )
    return planned.filter(F.col("n_periods").isNotNull())


def plan_statement_requests(registry: DataFrame, facts: dict[str, DataFrame],
                            as_of: dt.date) -> DataFrame:
    """Statement requests of all three kinds at ``as_of``."""
    out = None
    for kind in schemas.STATEMENT_KINDS:
        part = plan_statement_kind(registry, facts[kind.table], kind, as_of)
        out = part if out is None else out.unionByName(part)
    return out


def smallest_ids(registry: DataFrame, n: int) -> DataFrame:
    """The ``n`` registry rows with the smallest ids (a trial run's subset)."""
    return registry.orderBy("id").limit(n)


def request_paths(price_plan: DataFrame, statement_plan: DataFrame) -> DataFrame:
    """Provider request paths for both plans: ``endpoint, symbol_id, path``; no credentials."""
    prices = price_plan.select(
        F.lit(schemas.PRICE_ENDPOINT).alias("endpoint"), "symbol_id",
        price_request_path(F.col("symbol"), F.col("date_from"), F.col("date_to")).alias("path"),
    )
    statements = statement_plan.select(
        "endpoint", "symbol_id",
        statement_request_path(F.col("endpoint"), F.col("symbol"), F.col("n_periods")).alias("path"),
    )
    return prices.unionByName(statements)


# Reference SQL for the statement request plan at 2024-06-28.
PLAN_STATEMENT_REQUESTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{k.endpoint}' AS endpoint, s.id AS symbol_id, s.symbol, m.d AS last_date,
         CAST(CASE WHEN m.d IS NULL THEN 400
              WHEN year(m.d) = 2024 AND quarter(m.d) = 2 THEN NULL
              ELSE greatest(1, floor((DATE '2024-06-28' - m.d) / 90)) END AS INTEGER) AS n_periods
  FROM all_symbols s
  LEFT JOIN (SELECT symbol_id, max(date_actual) AS d FROM {k.table} GROUP BY 1) m
    ON s.id = m.symbol_id
) WHERE n_periods IS NOT NULL"""
    for k in schemas.STATEMENT_KINDS
)
