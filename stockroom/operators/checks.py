"""Constraint checks that Parquet does not enforce: keys, references and column rules.

Each returns the violations as rows; a loader refuses to write when there are any.
All are aggregations or anti joins over the table itself, with partial
aggregation, so they scale with the table and not with the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import schemas


def key_text(keys: list[str]):
    """Key parts as decimal text joined by '|', 'null' for a NULL part."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part: ``key_value, rows``.

    NULL parts compare equal (``groupBy`` groups NULLs together).
    """
    has_null = None
    for k in keys:
        t = F.col(k).isNull()
        has_null = t if has_null is None else has_null | t
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter((F.col("rows") > 1) | has_null).select(
        key_text(keys).alias("key_value"), F.col("rows").cast("bigint")
    )


def orphans(facts: DataFrame, registry: DataFrame, ref: str = "symbol_id") -> DataFrame:
    """Per unregistered, non-NULL ``ref`` value: ``symbol_id, rows`` (repeated rows counted)."""
    counted = facts.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("symbol_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = registry.select(F.col("id").alias("symbol_id")).distinct()
    return counted.join(ids, "symbol_id", "left_anti").select(
        "symbol_id", F.col("rows").cast("bigint")
    )


def column_rules(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Per column: rows where it is NULL and rows whose text exceeds its declared length."""
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if c in lengths:
            aggs.append(F.count_if(F.length(F.col(c)) > lengths[c]).alias(f"l__{c}"))
    row = df.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n__{c}").cast("bigint").alias("nulls"),
            (F.col(f"l__{c}") if c in lengths else F.lit(0)).cast("bigint").alias("too_long"),
        )
        for c in df.columns
    ]
    return row.select(F.inline(F.array(*pairs)))


class IntegrityError(ValueError):
    """Raised when rows about to be written violate a key or a reference."""


def violations(delta: DataFrame, table: str, registry: DataFrame | None) -> DataFrame:
    """Rows about to be written that repeat a key, have a NULL key part, or name an
    unregistered symbol: ``problem, detail``."""
    keys = schemas.KEYS[table]
    out = duplicate_keys(delta, keys).select(
        F.lit("repeated or NULL key").alias("problem"),
        F.concat(F.col("key_value"), F.lit(" x"), F.col("rows").cast("string")).alias("detail"))
    ref = schemas.SYMBOL_REF.get(table)
    if ref is not None and registry is not None:
        out = out.unionByName(orphans(delta, registry, ref).select(
            F.lit("unregistered symbol_id").alias("problem"),
            F.col("symbol_id").cast("string").alias("detail")))
    return out


def assert_writable(delta: DataFrame, table: str, registry: DataFrame | None) -> None:
    """Refuse a write whose rows repeat a key or name an unregistered symbol.

    Runs on the staged delta alone, in one job: appended keys were already
    excluded from the stored ones by the loader.
    """
    bad = violations(delta, table, registry).limit(10).collect()
    if bad:
        raise IntegrityError(f"{table}: {[(r.problem, r.detail) for r in bad]}")


def guarded(delta: DataFrame, table: str, registry: DataFrame | None) -> DataFrame:
    """The delta with its write checks inside the plan: writing it fails, before
    anything is committed, if a key repeats, has a NULL part, or names an
    unregistered symbol. Saves a separate checking job per write.

    Each key group of a delta holds one row unless it is broken, so the window
    count below never gathers a large group.
    """
    from pyspark.sql import Window

    keys = schemas.KEYS[table]
    cols = delta.columns
    bad = None
    for k in keys:
        t = F.col(k).isNull()
        bad = t if bad is None else bad | t
    checked = delta.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    bad = bad | (F.col("__n") > 1)
    ref = schemas.SYMBOL_REF.get(table)
    message = F.concat(F.lit(f"{table}: repeated or NULL key "), key_text(keys))
    if ref is not None and registry is not None:
        ids = registry.select(F.col("id").alias(ref)).distinct().withColumn("__known", F.lit(True))
        checked = checked.join(ids, ref, "left")
        orphan = F.col(ref).isNotNull() & F.col("__known").isNull()
        message = F.when(orphan, F.concat(F.lit(f"{table}: unregistered symbol_id "),
                                           F.col(ref).cast("string"))).otherwise(message)
        bad = bad | orphan
    ok = F.when(bad, F.raise_error(message)).otherwise(F.lit(True))
    return checked.filter(ok).select(*cols)


def integrity_row(table: str, df: DataFrame, registry: DataFrame) -> DataFrame:
    """One health line: rows, repeated rows, duplicate and NULL keys, orphan rows.

    The table is read once: equal rows are counted, then the rows of each key, then all.
    """
    keys, ref = schemas.KEYS[table], schemas.SYMBOL_REF.get(table)
    by_key = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
              .groupBy(*keys).agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("different")))
    orphan = F.lit(False)
    if ref is not None:  # part of the key
        ids = registry.select(F.col("id").alias(ref)).distinct().withColumn("known", F.lit(True))
        by_key = by_key.join(ids, ref, "left")
        orphan = F.col(ref).isNotNull() & F.col("known").isNull()
    no_key = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return by_key.agg(
        total(F.col("n")).alias("rows"), total(F.col("n") - F.col("different")).alias("repeated_rows"),
        F.count_if(~no_key & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        total(F.when(no_key, F.col("n"))).alias("null_keys"),
        total(F.when(orphan, F.col("n"))).alias("orphan_rows"),
    ).select(F.lit(table).alias("table_name"), "*")
