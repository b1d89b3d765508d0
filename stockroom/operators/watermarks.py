"""Load watermarks: how far each registered symbol is already stored.

Facts are aggregated to one row per symbol before they meet the registry, so
the join sees one row per id; the aggregation is partial (map-side), so a fact
table of any size shuffles only a few rows per symbol and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.dates import default_watermark, in_calendar, key_to_date


def latest_dates(facts: DataFrame) -> DataFrame:
    """Per stored symbol_id: newest ``date_actual`` and, independently, greatest ``date_id``."""
    return facts.groupBy("symbol_id").agg(
        F.max("date_actual").alias("last_date"), F.max("date_id").alias("last_date_id")
    )


def price_watermarks(registry: DataFrame, prices: DataFrame,
                     latest: DataFrame | None = None) -> DataFrame:
    """``symbol, id, last_price_date``: newest stored bar per registered id, else 1900-01-01.

    Repeated stored rows change nothing; bars of unregistered ids fall out of the
    join. ``latest`` (``symbol_id, last_date``, e.g. ``Warehouse.latest_by_symbol``)
    replaces the aggregation over the stored bars when given.
    """
    if latest is None:
        latest = prices.groupBy("symbol_id").agg(F.max("date_actual").alias("last_date"))
    latest = latest.select("symbol_id", "last_date")
    return registry.select("id", "symbol").join(
        latest, F.col("id") == F.col("symbol_id"), "left"
    ).select("symbol", "id", default_watermark(F.col("last_date")).alias("last_price_date"))


def statement_watermarks(registry: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per registered id and statement table: newest ``date_actual`` and greatest ``date_id``."""
    out = None
    for table, df in facts.items():
        latest = latest_dates(df)
        part = registry.select("id", "symbol").join(
            latest, F.col("id") == F.col("symbol_id"), "left"
        ).select(
            F.lit(table).alias("table_name"), F.col("id").alias("symbol_id"), "symbol",
            F.col("last_date").alias("date_actual"), F.col("last_date_id").alias("date_id"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def statement_freshness(registry: DataFrame, income: DataFrame) -> DataFrame:
    """Latest stored income-statement period per registered symbol and its calendar quarter.

    The quarter comes from the day named by the greatest stored ``date_id``, when
    that day lies inside the calendar (1970-01-01 to 2049-12-31). It is computed
    from the key itself, which is the same as a lookup in the date dimension
    without joining it.
    """
    latest = latest_dates(income)
    day = key_to_date(F.col("last_date_id"))
    day = F.when(in_calendar(day), day)
    return registry.select("id", "symbol").join(
        latest, F.col("id") == F.col("symbol_id"), "left"
    ).select(
        F.col("id").alias("symbol_id"), "symbol", F.col("last_date").alias("date_actual"),
        F.year(day).alias("year_actual"), F.quarter(day).alias("quarter_actual"),
    )


def current_period(as_of_df: DataFrame) -> DataFrame:
    """Calendar year and quarter of each ``as_of`` date; NULL outside the calendar."""
    d = F.col("as_of")
    inside = in_calendar(d)
    return as_of_df.select(
        d.alias("as_of"),
        F.when(inside, F.year(d)).alias("year_actual"),
        F.when(inside, F.quarter(d)).alias("quarter_actual"),
    )


STATEMENT_TABLES = [k.table for k in schemas.STATEMENT_KINDS]

# Reference SQL for the statement watermarks of the three statement tables.
STATEMENT_WATERMARKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, s.id AS symbol_id, s.symbol, m.date_actual, m.date_id
FROM all_symbols s
LEFT JOIN (SELECT symbol_id, max(date_actual) AS date_actual, max(date_id) AS date_id
           FROM {t} GROUP BY symbol_id) m ON s.id = m.symbol_id"""
    for t in STATEMENT_TABLES
)

# Reference SQL for the latest income-statement period and its calendar quarter.
STATEMENT_FRESHNESS_SQL = """
WITH m AS (
  SELECT symbol_id, max(date_actual) AS date_actual, max(date_id) AS date_id
  FROM fact_income_statement GROUP BY symbol_id
), d AS (
  SELECT m.symbol_id, m.date_actual,
         try_strptime(lpad(CAST(m.date_id AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS day
  FROM m
)
SELECT s.id AS symbol_id, s.symbol, d.date_actual,
       CASE WHEN d.day BETWEEN DATE '1970-01-01' AND DATE '2049-12-31'
            THEN CAST(year(d.day) AS INTEGER) END AS year_actual,
       CASE WHEN d.day BETWEEN DATE '1970-01-01' AND DATE '2049-12-31'
            THEN CAST(quarter(d.day) AS INTEGER) END AS quarter_actual
FROM all_symbols s LEFT JOIN d ON s.id = d.symbol_id
"""
