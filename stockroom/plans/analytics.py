"""Analytical jobs: macro series views and financial ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import ratios
from stockroom.plans import loaders
from stockroom.plans.common import DEFAULT_AS_OF, open_warehouse


# ---------------------------------------------------------------- macro
def latest_values(economic: DataFrame) -> DataFrame:
    """Per metric with a non-NULL value: its latest such date and value."""
    return economic.filter(F.col("value").isNotNull()).groupBy("metric").agg(
        F.max(F.struct("date", "value")).alias("v")
    ).select("metric", F.col("v.date").alias("date"), F.col("v.value").alias("value"))


def macro_latest_values(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest non-NULL value of each catalogued macro metric as of a date."""
    wh = open_warehouse(spark, source_dir)
    rows = loaders.macro_rows(wh.read("macro_observations"), loaders.macro_catalog(spark), as_of)
    return latest_values(rows)


def vintages(observations: DataFrame) -> DataFrame:
    """One row per (series, date, publication date): the greater value when a vintage
    holds two (NULL only when all are NULL); identical rows count once."""
    return observations.groupBy("series_id", "date", "realtime_start").agg(
        F.max("value").alias("value")
    )


def revisions(observations: DataFrame) -> DataFrame:
    """Observations published more than once: first and latest published values."""
    v = vintages(observations)
    return v.groupBy("series_id", "date").agg(
        F.min_by("value", "realtime_start").alias("first_value"),
        F.max_by("value", "realtime_start").alias("latest_value"),
        F.count(F.lit(1)).cast("bigint").alias("vintages"),
    ).filter(F.col("vintages") > 1)


def macro_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Macro observations revised after first publication, with first and latest values."""
    return revisions(open_warehouse(spark, source_dir).read("macro_observations"))


def coverage(observations: DataFrame) -> DataFrame:
    """Per series: span, number of dates, dates whose latest value is NULL, and
    whether the series is catalogued."""
    latest = vintages(observations).groupBy("series_id", "date").agg(
        F.max_by("value", "realtime_start").alias("value"))
    catalogued = [s for _, s in schemas.MACRO_CATALOG]
    return latest.groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("missing"),
    ).withColumn("catalogued", F.col("series_id").isin(*catalogued))


def macro_series_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Span and completeness of each macro series, counting each date's latest vintage."""
    return coverage(open_warehouse(spark, source_dir).read("macro_observations"))


# ---------------------------------------------------------------- ratios
def _figures(spark: SparkSession, source_dir: str):
    wh = open_warehouse(spark, source_dir)
    figures = ratios.quarter_figures(
        wh.read("fact_income_statement"), wh.read("fact_balance_sheet"),
        wh.read("fact_cash_flow_statement"))
    return figures, wh.read("all_symbols")


def quarterly_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial ratios per symbol and fiscal quarter from the stored statements."""
    figures, registry = _figures(spark, source_dir)
    return ratios.quarterly_ratios(figures, registry)


def annual_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial ratios per symbol and fiscal year (flows of four quarters, levels at year end)."""
    figures, registry = _figures(spark, source_dir)
    return ratios.annual_ratios(figures, registry)


def ttm_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing-twelve-month financial ratios per symbol and period end."""
    figures, registry = _figures(spark, source_dir)
    return ratios.ttm_ratios(figures, registry)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Latest non-NULL value per catalogued metric, as of 2024-06-28.
MACRO_LATEST_VALUES_SQL = f"""
WITH e AS ({loaders.LOAD_MACRO_SERIES_SQL})
SELECT metric, date, value FROM e WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY date DESC) = 1
"""

# Observations published in more than one vintage.
MACRO_REVISIONS_SQL = """
WITH v AS (
  SELECT series_id, date, realtime_start, max(value) AS value
  FROM macro_observations GROUP BY ALL
)
SELECT series_id, date, arg_min_null(value, realtime_start) AS first_value,
       arg_max_null(value, realtime_start) AS latest_value, CAST(count(*) AS BIGINT) AS vintages
FROM v GROUP BY series_id, date HAVING count(*) > 1
"""

# Span and completeness per macro series, counting each date's latest vintage.
MACRO_SERIES_COVERAGE_SQL = """
WITH v AS (
  SELECT series_id, date, realtime_start, max(value) AS value
  FROM macro_observations GROUP BY ALL
), latest AS (
  SELECT series_id, date, arg_max_null(value, realtime_start) AS value FROM v GROUP BY ALL
)
SELECT series_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing,
       series_id IN ('AWHAEMAN', 'ICSA', 'DGORDER', 'ANDENO', 'PERMIT', 'WM2NS', 'T10Y2Y',
                     'UMCSENT') AS catalogued
FROM latest GROUP BY series_id
"""
