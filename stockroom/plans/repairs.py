"""Jobs that correct what is stored: late bars, restated statements, companies with several ids.

Each table is replaced in one commit, after its new rows are written, so a failed run leaves the old
table in place, and running a job again finishes what is left and then changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.naming import camel_case
from stockroom.operators import corrections
from stockroom.plans.common import open_warehouse, stored_once
from stockroom.plans.loaders import stage_current_records
from stockroom.sources.landing import RESPONSE_STATUS_CTES
from stockroom.sources.warehouse import Warehouse

#: Tables with rows of registered ids, and the column that names the id.
ID_COLUMNS = {"dim_stock_profile": "id", **dict.fromkeys(schemas.FACT_TABLES, "symbol_id")}


def _registered(rows: DataFrame, registry: DataFrame) -> DataFrame:
    return rows.join(registry.select(F.col("id").alias("symbol_id")), "symbol_id", "left_semi")


def correct_prices(wh: Warehouse) -> DataFrame:
    """Merge corrected and missing older bars into ``fact_price_history``; returns the bars that changed."""
    records = stage_current_records(wh, [schemas.PRICE_ENDPOINT], "delivered_prices")
    stored = wh.read("fact_price_history")
    changes = stored_once(wh, "price_corrections", corrections.corrected_bars(
        stored, wh.latest_by_symbol("fact_price_history"), _registered(records, wh.read("all_symbols"))))
    if not changes.isEmpty():
        wh.replace("fact_price_history", corrections.with_changes(stored, changes))
    return changes


def correct_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars up to each id's latest stored day that the provider corrected or filled in since they were loaded."""
    return correct_prices(open_warehouse(spark, source_dir))


def restate_statements(wh: Warehouse) -> DataFrame:
    """Bring stored statements to the best delivered version, kind by kind; returns the periods that changed."""
    records = stage_current_records(wh, [kind.endpoint for kind in schemas.STATEMENT_KINDS], "delivered_statements")
    registry, out = wh.read("all_symbols"), None
    for kind in schemas.STATEMENT_KINDS:
        stored = wh.read(kind.table)
        delivered = records.filter(F.col("endpoint") == kind.endpoint)
        changes = stored_once(wh, f"restated_{kind.table}", corrections.restated_periods(_registered(stored, registry), delivered, kind))
        if not changes.isEmpty():
            wh.replace(kind.table, corrections.with_changes(stored, changes))
        part = changes.select(
            F.lit(kind.table).alias("table_name"), "symbol_id", "date_id", "old_accepted_date", "old_link",
            F.col("accepted_date").alias("new_accepted_date"), F.col("link").alias("new_link"))
        out = part if out is None else out.unionByName(part)
    return out


def apply_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored statement periods replaced by a restated version, with the old and new filing."""
    return restate_statements(open_warehouse(spark, source_dir))


def merge_table(wh: Warehouse, table: str, retired: DataFrame) -> DataFrame:
    """Move a table's rows of retired ids to the kept ones; returns how many moved and were dropped, by retired id.

    The counts are stored before the table changes. A run that finds no rows left to move takes the
    counts that an interrupted run stored for the same registry.
    """
    column = ID_COLUMNS[table]
    rows = wh.read(table)
    merged = corrections.merge_ids(rows, retired, column, [] if table == "dim_stock_profile" else ["date_id"])
    counts = merged.groupBy(F.col(column).alias("retired_id")).agg(
        F.count_if("survives").alias("moved"), F.count_if(~F.col("survives")).alias("dropped"))
    name, registry_version = f"merged_{table}", wh.version("all_symbols")
    report = stored_once(wh, f"{name}_now", retired.join(counts, "retired_id", "left").select(
        F.lit(table).alias("table_name"), "retired_id", "kept_id", "symbol",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("moved", "dropped")],
        F.lit(registry_version).alias("registry_version")))
    wh.tables[name] = report.schema
    if report.filter("moved + dropped > 0").isEmpty():
        saved = wh.read(name).filter(F.col("registry_version") == registry_version)
        return report if saved.isEmpty() else saved
    report = wh.replace(name, report)
    untouched = rows.join(merged.select(column).distinct(), column, "left_anti")
    wh.replace(table, untouched.unionByName(
        merged.filter("survives").withColumn(column, F.col("kept_id")).select(*rows.columns)))
    return report


def merge_companies(wh: Warehouse) -> DataFrame:
    """Give each ticker one id in all tables; returns what became of each retired id's rows.

    The registry says which ids retire, and it changes last. So a run that stopped half-way finds
    the same ids again, and goes on with the tables that still have their rows.
    """
    registry = wh.read("all_symbols")
    retired = stored_once(wh, "retired_ids", corrections.retired_ids(registry))
    out = None
    for table in ID_COLUMNS:
        part = merge_table(wh, table, retired).drop("registry_version")
        out = part if out is None else out.unionByName(part)
    if not retired.isEmpty():
        wh.replace("all_symbols", registry.join(retired, F.col("id") == F.col("retired_id"), "left_anti"))
    return out


def merge_duplicate_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickers registered under several ids, merged into the smallest, with the rows that moved and were dropped."""
    return merge_companies(open_warehouse(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Delivered bars that are missing or differ, up to each id's latest stored day.
CORRECT_PRICE_HISTORY_SQL = f"WITH {RESPONSE_STATUS_CTES}," + """
delivered AS (
  SELECT symbol_id, TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE) AS date_actual, """ + ", ".join(
      f"TRY_CAST(json_extract_string(jrecord, '$.{camel_case(m)}') AS DOUBLE) AS {m}" for m in schemas.PRICE_MEASURES) + """
  FROM current_rows
  WHERE status = 'ok' AND endpoint = 'historical-price-full' AND seq IS NOT NULL AND symbol_id IN (SELECT id FROM all_symbols)
  QUALIFY row_number() OVER (PARTITION BY symbol_id, date_actual ORDER BY fetched_at DESC, batch_id DESC, key DESC, seq, record DESC) = 1
)
SELECT CASE WHEN EXISTS (FROM fact_price_history f WHERE f.symbol_id = d.symbol_id AND f.date_id = CAST(strftime(d.date_actual, '%Y%m%d') AS BIGINT))
            THEN 'replaced' ELSE 'inserted' END AS action,
       symbol_id, CAST(strftime(date_actual, '%Y%m%d') AS BIGINT) AS date_id, date_actual, """ + ", ".join(schemas.PRICE_MEASURES) + """
FROM delivered d
WHERE date_actual <= (SELECT max(date_actual) FROM fact_price_history f WHERE f.symbol_id = d.symbol_id)
  AND (action = 'inserted' OR EXISTS (
    FROM fact_price_history f WHERE f.symbol_id = d.symbol_id AND f.date_id = CAST(strftime(d.date_actual, '%Y%m%d') AS BIGINT)
     AND NOT (""" + " AND ".join(f"f.{m} IS NOT DISTINCT FROM d.{m}" for m in schemas.PRICE_MEASURES) + ")))"

# Delivered statement versions that beat the stored one.
APPLY_RESTATEMENTS_SQL = f"WITH {RESPONSE_STATUS_CTES}," + """
versions AS (
  SELECT endpoint, symbol_id, CAST(strftime(TRY_CAST(json_extract_string(jrecord, '$.date') AS DATE), '%Y%m%d') AS BIGINT) AS date_id,
         max([coalesce('1' || json_extract_string(jrecord, '$.link'), '0'), coalesce('1' || json_extract_string(jrecord, '$.acceptedDate'), '0'),
              coalesce('1' || json_extract_string(jrecord, '$.finalLink'), '0')]) AS best
  FROM current_rows WHERE status = 'ok' AND seq IS NOT NULL GROUP BY ALL
)""" + "\nUNION ALL".join(f"""
SELECT '{kind.table}' AS table_name, f.symbol_id, f.date_id, f.accepted_date AS old_accepted_date, f.link AS old_link,
       nullif(best[2], '0')[2:] AS new_accepted_date, nullif(best[1], '0')[2:] AS new_link
FROM {kind.table} f JOIN versions v ON v.symbol_id = f.symbol_id AND v.date_id = f.date_id AND v.endpoint = '{kind.endpoint}'
WHERE f.symbol_id IN (SELECT id FROM all_symbols)
  AND best > [coalesce('1' || f.link, '0'), coalesce('1' || f.accepted_date, '0'), coalesce('1' || f.final_link, '0')]
""" for kind in schemas.STATEMENT_KINDS)

# Rows of each retired id that move to the kept one, or give way to a smaller id's.
MERGE_DUPLICATE_SYMBOLS_SQL = """
WITH c AS (SELECT id, symbol, min(id) OVER (PARTITION BY symbol) AS kept_id FROM all_symbols)""" + "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, r.id AS retired_id, r.kept_id, r.symbol, count(t.one) FILTER (NOT t.taken) AS moved, count(t.one) FILTER (t.taken) AS dropped
FROM c r LEFT JOIN (
  SELECT f.{column} AS id, 1 AS one, EXISTS (
    FROM {table} g JOIN c b ON g.{column} = b.id WHERE b.kept_id = a.kept_id AND b.id < a.id{" AND g.date_id = f.date_id" if "fact" in table else ""}) AS taken
  FROM {table} f JOIN c a ON f.{column} = a.id
) t USING (id) WHERE r.id > r.kept_id GROUP BY ALL""" for table, column in ID_COLUMNS.items())
