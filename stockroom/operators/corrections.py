"""Corrections of stored facts: what later deliveries and the registry say should change.

Each function returns only the keys that change. ``with_changes`` puts them in place and leaves
every other stored row as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.dates import date_key
from stockroom.functions.payload import record_date
from stockroom.operators.incremental import statement_heads
from stockroom.sources.payloads import parse_bars, parse_statements

KEY = ["symbol_id", "date_id"]


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` with all rows of each changed key replaced by its row in ``changes``."""
    return stored.join(changes.select(*KEY), KEY, "left_anti").unionByName(changes.select(*stored.columns))


def corrected_bars(stored: DataFrame, latest: DataFrame, records: DataFrame) -> DataFrame:
    """Delivered bars, up to each id's latest stored day, that are missing or differ: ``action`` and the bar.

    ``records`` are the price records of current ok responses, and ``latest`` has ``last_date`` by
    symbol_id. Of several bars of a day, that of the newest response counts.
    """
    newest = F.struct("fetched_at", "batch_id", "key", (-F.col("seq")).alias("from_end"), "record")
    chosen = (
        records.withColumn("day", record_date(F.col("record"))).join(latest.select("symbol_id", "last_date"), "symbol_id")
        .filter(F.col("day") <= F.col("last_date")).groupBy("symbol_id", "day").agg(F.max(newest).alias("v")))
    bars = parse_bars(chosen.select("symbol_id", "v.record")).drop("label")
    measures = schemas.PRICE_MEASURES
    old = stored.select(*KEY, F.struct(*measures).alias("old"))
    differs = ~F.struct(*measures).eqNullSafe(F.col("old"))
    compared = bars.join(old, KEY).groupBy(*KEY).agg(F.max(differs).alias("differs"))
    action = F.when(F.col("differs").isNull(), "inserted").when(F.col("differs"), "replaced")
    return bars.join(compared, KEY, "left").select(action.alias("action"), *stored.columns).filter("action is not null")


def restated_periods(stored: DataFrame, records: DataFrame, kind: schemas.StatementKind) -> DataFrame:
    """Stored periods of which a better version was delivered: the new row, ``old_link`` and ``old_accepted_date``.

    ``records`` are the kind's records of current ok responses. Stored and delivered versions compete in
    one aggregation: the greatest link wins, then the greatest acceptance time, then the greatest final link,
    NULL being lowest, and the stored version wins what is left equal.
    """
    order = ["link", "accepted_date", "final_link"]
    held = stored.select(*KEY, *order, F.lit(True).alias("is_stored"))
    heads = statement_heads(records).withColumn("date_id", date_key(F.col("date_actual")))
    versions = held.unionByName(heads.select(*KEY, *order, F.lit(False).alias("is_stored"), "key", "record"), allowMissingColumns=True)
    best = versions.groupBy(*KEY).agg(
        F.max(F.struct(*order, "is_stored", "key", "record")).alias("v"),
        F.max(F.when(F.col("is_stored"), F.struct("link", "accepted_date"))).alias("old"))
    won = best.filter(F.col("old").isNotNull() & ~F.col("v.is_stored"))
    parsed = parse_statements(won.select("symbol_id", "v.record", F.col("old.link").alias("old_link"),
                                         F.col("old.accepted_date").alias("old_accepted_date")), kind)
    return parsed.select(*stored.columns, "old_link", "old_accepted_date")


# ---------------------------------------------------------------- one id for each company
def retired_ids(registry: DataFrame) -> DataFrame:
    """Ids whose ticker is also registered under a smaller id: retired_id, kept_id, symbol."""
    kept = registry.groupBy("symbol").agg(F.min("id").alias("kept_id"))
    return registry.select(F.col("id").alias("retired_id"), "symbol").join(kept, "symbol").filter(
        F.col("retired_id") > F.col("kept_id")).select("retired_id", "kept_id", "symbol")


def merge_ids(rows: DataFrame, retired: DataFrame, id_column: str, per: list[str]) -> DataFrame:
    """Rows of the companies in ``retired``, with ``kept_id`` and whether each ``survives``.

    Where several ids of a company have rows of the same ``per`` columns, those of the smallest survive.
    """
    companies = retired.select(F.col("retired_id").alias(id_column), "kept_id").unionByName(
        retired.select(F.col("kept_id").alias(id_column), "kept_id").distinct())
    alike = Window.partitionBy("kept_id", *per)  # one day of one company
    return rows.join(companies, id_column).withColumn("survives", F.col(id_column) == F.min(id_column).over(alike))
