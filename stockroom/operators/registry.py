"""Symbol registration: new constituents get consecutive ids in feed order.

Consecutive ids need a global ordinal. A ``row_number`` over an unpartitioned
window would put every row in one task, so ordinals are built in two levels:
rows are bucketed by position, bucket sizes (a small table) are turned into
running offsets, and each row adds its rank inside its bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.components import connected_components

# Positions per bucket when numbering rows in order.
BUCKET_SIZE = 1 << 16


def dense_ordinal(df: DataFrame, order_col: str, out: str = "ordinal",
                  bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Add ``out`` = 1-based rank of ``order_col`` (unique, non-negative integers), with no gaps."""
    b = F.floor(F.col(order_col) / F.lit(bucket_size)).alias("__bucket")
    with_bucket = df.withColumn("__bucket", b)
    sizes = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__bucket", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy("__bucket").orderBy(order_col)
    return (
        with_bucket.withColumn("__rn", F.row_number().over(inner))
        .join(offsets, "__bucket")
        .withColumn(out, (F.col("__offset") + F.col("__rn")).cast("bigint"))
        .drop("__bucket", "__rn", "__offset")
    )


def new_symbols(feed: DataFrame, registry: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Rows to append to the registry: ``id, symbol, load_date``.

    ``feed`` has ``seq`` and ``symbol`` (exact text). NULL symbols are skipped, a
    repeated symbol counts at its first position, and symbols registered under
    any id are skipped. Ids continue from the largest existing id.
    """
    firsts = (
        feed.filter(F.col("symbol").isNotNull())
        .groupBy("symbol").agg(F.min("seq").alias("pos"))
        .join(registry.select("symbol").distinct(), "symbol", "left_anti")
    )
    numbered = dense_ordinal(firsts, "pos")
    base = registry.agg(F.max("id")).first()[0] or 0
    return numbered.select(
        (F.lit(base).cast("bigint") + F.col("ordinal")).alias("id"),
        "symbol",
        F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("load_date"),
    )


def company_groups(registry: DataFrame, profiles: DataFrame, statements: list[DataFrame]) -> DataFrame:
    """One row per registered id: ``id, symbol, company_id, members``.

    Ids that share a symbol, a CIK (of the profile or any statement, without leading zeros) or an
    ISIN are one company, also through others. Its ``company_id`` is the smallest of its ``members``
    ids. Null and empty identifiers, and CIKs of zeros alone, link nothing.
    """
    def identifiers(df: DataFrame, id_col: str, name: str) -> DataFrame:
        value = F.regexp_replace(name, "^0+", "") if name == "cik" else F.col(name)
        return df.select(F.col(id_col).alias("id"), F.lit(name).alias("name"), value.alias("value")).distinct()

    held = identifiers(registry, "id", "symbol")
    for part in (identifiers(profiles, "id", "cik"), identifiers(profiles, "id", "isin"),
                 *[identifiers(s, "symbol_id", "cik") for s in statements]):
        held = held.union(part.join(registry.select("id"), "id", "left_semi"))
    held = held.filter("value <> ''")
    # Each id hangs under the smallest that shares an identifier, so pairs of ids are never listed.
    least = held.groupBy("name", "value").agg(F.min("id").alias("least"))
    groups = connected_components(held.join(least, ["name", "value"]).select(F.col("id").alias("a"), F.col("least").alias("b")))
    company = F.coalesce("component", "id")
    grouped = registry.select("id", "symbol").join(groups, F.col("id") == F.col("node"), "left").select("id", "symbol", company.alias("company_id"))
    return grouped.join(grouped.groupBy("company_id").agg(F.count("*").alias("members")), "company_id").select(
        "id", "symbol", "company_id", "members")
