"""Statements as they were known on a day: an as-of join by the time a statement was accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_iso_date


def published_statements(days: DataFrame, tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``days`` (symbol_id, date_actual, ...) with the newest statement of each table that was public before the day.

    ``tables`` maps a new column to a statement table and the columns to take; the column is a
    struct of them, NULL while none of the symbol's statements is public. A statement is public after the day
    it was accepted on, and never if that day is unknown. The one with the greatest ``date_id`` counts.

    Days and statements are stacked and sorted once for each symbol, and the greatest statement
    so far is carried along, so nothing is joined by range.
    """
    kept = [F.col(c) for c in days.columns]
    stacked = days.select("symbol_id", F.col("date_actual").alias("at"), F.lit(0).alias("turn"), F.struct(*kept).alias("day"))
    for name, (facts, columns) in tables.items():
        accepted = parse_iso_date(F.substring("accepted_date", 1, 10))
        known = facts.select("symbol_id", accepted.alias("at"), F.lit(1).alias("turn"), F.struct("date_id", *columns).alias(name))
        stacked = stacked.unionByName(known.filter("at is not null"), allowMissingColumns=True)
    # On one day the day's own row comes first: what is accepted on it isn't known yet.
    so_far = Window.partitionBy("symbol_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    carried = [F.max(name).over(so_far).alias(name) for name in tables]
    return stacked.select("day", *carried).filter("day is not null").select("day.*", *tables)


def fundamentals(registry: DataFrame, prices: DataFrame, income: DataFrame, balance: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Each stored day of a registered symbol with the figures that were public before it."""
    from stockroom.operators.price_series import finite

    days = (prices.join(registry.select(F.col("id").alias("symbol_id")), "symbol_id", "left_semi")
            .groupBy("symbol_id", "date_actual").agg(F.max(finite("close")).alias("close")))
    joined = published_statements(days, {
        "income": (income, ["revenue", "net_income", "epsdiluted", "weighted_average_shs_out"]),
        "balance": (balance, ["total_assets", "total_stockholders_equity"]),
        "cash_flow": (cash_flow, ["free_cash_flow"])})
    return joined.select(
        "symbol_id", "date_actual", "close", (F.col("close") * F.col("income.weighted_average_shs_out")).alias("market_cap"),
        F.col("income.date_id").alias("income_date_id"), "income.revenue", "income.net_income", "income.epsdiluted",
        F.col("balance.date_id").alias("balance_date_id"), "balance.total_assets", "balance.total_stockholders_equity",
        F.col("cash_flow.date_id").alias("cash_flow_date_id"), "cash_flow.free_cash_flow")


def value_buckets(registry: DataFrame, closes: DataFrame, income: DataFrame, buckets: int = 5) -> DataFrame:
    """Next month's mean return of companies by how cheap they are against published earnings.

    ``closes`` are ``price_series.split_adjusted``. A month's registered companies are ranked by earnings over
    price at its end and dealt into ``buckets`` of nearly equal size, the dearest first.
    """
    from stockroom.operators.price_series import finite, month_ends

    ends = (month_ends(closes.join(registry.select(F.col("id").alias("symbol_id")), "symbol_id", "left_semi"), "close", "split_close")
            .select("symbol_id", "month", "end.date_actual", "end.close",
                    (F.col("following.split_close") / F.col("end.split_close") - 1).alias("next_return")))
    signal = finite(F.col("income.epsdiluted") / F.col("close"))
    taking_part = (published_statements(ends, {"income": (income, ["epsdiluted"])})
                   .select("symbol_id", "month", "next_return", signal.alias("signal")).filter("signal is not null and next_return is not null"))
    month = Window.partitionBy("month")  # at most one row for each registered company
    rank = F.row_number().over(month.orderBy("signal", "symbol_id"))
    bucket = F.floor((rank - 1) * buckets / F.count("*").over(month)) + 1
    return taking_part.withColumn("bucket", bucket.cast("int")).groupBy("month", "bucket").agg(
        F.count("*").alias("companies"), F.avg("signal").alias("mean_signal"), F.avg("next_return").alias("mean_next_return"))
