"""Catching up on many landed batches in one plan.

Applying the loads of batches b1 < b2 < ... one after another gives the same
rows as this one-pass plan, because a later load depends on the earlier ones
only through each symbol's watermark W (the newest stored date) and through the
keys they stored:

* prices - a batch appends bars only when its newest in-range bar M is after W,
  and then W becomes M; otherwise W stays. So the watermark before batch b is
  ``max(W0, M of every earlier batch)``: a running maximum, one window per
  symbol over its batches;
* statements - whether a batch is asked at all depends on W (no request in W's
  own calendar quarter), so W follows a short fold over the symbol's batches,
  computed in a Spark higher-order ``aggregate`` over the batch list of each
  symbol (one element per run, so the list stays small);
* a key that several batches would keep is stored by the first of them; later
  batches then find it stored, so the first batch wins.

Every per-batch rule (clipping, gates, versions, exclusion of stored keys) is
the one the single-batch loaders use; tests check both give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.dates import DEFAULT_WATERMARK, periods_between, same_quarter
from stockroom.operators.incremental import bars_by_symbol, drop_stored_days, exclude_stored
from stockroom.operators.planning import FIRST_LOAD_PERIODS
from stockroom.sources.landing import batch_date
from stockroom.sources.payloads import parse_statements, statement_head

RESPONSE = ["batch_id", "endpoint", "key", "symbol_id", "fetched_at"]
KEY = ["symbol_id", "date_id"]


def _first_batch_wins(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    agg = rows.groupBy(*keys).agg(F.min_by(F.struct(*values), "batch_id").alias("v"),
                                  F.min("batch_id").alias("batch_id"))
    return agg.select("batch_id", *keys, *[F.col(f"v.`{v}`").alias(v) for v in values])


def price_catchup(registry: DataFrame, prices: DataFrame, records: DataFrame,
                  latest: DataFrame | None = None) -> DataFrame:
    """Rows every landed batch appends when price loads run in batch order, each
    tagged with the ``batch_id`` that appends it (as-of date = the batch's date).

    ``records`` are price records of current ok responses of all batches;
    ``latest`` is the stored table's per-symbol summary (see ``incremental.drop_stored_days``).
    """
    ids = registry.select(F.col("id").alias("symbol_id")).distinct()
    if latest is None:
        w0 = prices.groupBy("symbol_id").agg(F.max("date_actual").alias("w0"))
    else:
        w0 = latest.select("symbol_id", F.col("last_date").alias("w0"))
    bars = bars_by_symbol(records.join(ids, "symbol_id"), ["batch_id", "symbol_id"]).filter(
        F.col("date_actual") <= batch_date(F.col("batch_id")))
    newest = bars.groupBy("symbol_id", "batch_id").agg(F.max("date_actual").alias("m"))
    earlier = Window.partitionBy("symbol_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = newest.join(w0, "symbol_id", "left").withColumn(
        "watermark",
        F.greatest(F.coalesce("w0", F.lit(DEFAULT_WATERMARK)),
                   F.coalesce(F.max("m").over(earlier), F.lit(DEFAULT_WATERMARK))),
    ).filter(F.col("m") > F.col("watermark")).select("symbol_id", "batch_id", "watermark")
    kept = bars.join(marks, ["symbol_id", "batch_id"]).filter(
        F.col("date_actual") >= F.col("watermark"))
    measures = schemas.PRICE_MEASURES
    if latest is None:
        fresh = exclude_stored(kept.drop("watermark"), prices, KEY)
    else:
        fresh = drop_stored_days(kept.drop("watermark"), latest)
    return _first_batch_wins(fresh, KEY, ["date_actual", *measures])


def _fold_watermarks(events: Column, start: Column) -> Column:
    """Fold a symbol's batches (sorted structs of batch_id, as_of, newest) into each
    batch's watermark and period count; NULL count means no request."""
    init = F.struct(start.alias("w"), F.array().cast(
        "array<struct<batch_id:string,watermark:date,n_periods:int>>").alias("out"))

    def step(acc, e):
        w = acc["w"]
        asked = w.isNull() | ~same_quarter(w, e["as_of"])
        n = F.when(w.isNull(), F.lit(FIRST_LOAD_PERIODS)).when(
            asked, F.greatest(F.lit(1), periods_between(w, e["as_of"]))).cast("int")
        new_w = F.when(asked, F.greatest(w, e["newest"])).otherwise(w)
        row = F.struct(e["batch_id"].alias("batch_id"), w.alias("watermark"), n.alias("n_periods"))
        return F.struct(new_w.alias("w"), F.array_append(acc["out"], row).alias("out"))

    return F.aggregate(events, init, step)["out"]


def statement_catchup(registry: DataFrame, facts: DataFrame, records: DataFrame,
                      kind: schemas.StatementKind) -> DataFrame:
    """Rows every landed batch appends to one statement table when the loads run
    in batch order, each tagged with the appending ``batch_id``."""
    ids = registry.select(F.col("id").alias("symbol_id")).distinct()
    heads = statement_head(records).filter(F.col("date_actual").isNotNull()).join(ids, "symbol_id")
    newest = heads.groupBy("symbol_id", "batch_id").agg(F.max("date_actual").alias("newest"))
    w0 = facts.groupBy("symbol_id").agg(F.max("date_actual").alias("w0"))
    events = newest.groupBy("symbol_id").agg(F.sort_array(F.collect_list(F.struct(
        "batch_id", batch_date(F.col("batch_id")).alias("as_of"), "newest"))).alias("events"))
    folded = events.join(w0, "symbol_id", "left").select(
        "symbol_id", F.inline(_fold_watermarks(F.col("events"), F.col("w0"))))
    targets = folded.filter(F.col("n_periods").isNotNull())
    tagged = heads.join(targets, ["symbol_id", "batch_id"])
    periods = tagged.select(*RESPONSE, "date_actual", "watermark", "n_periods").distinct()
    w = Window.partitionBy(*RESPONSE).orderBy(F.col("date_actual").desc())
    ranked = periods.withColumn("rank", F.dense_rank().over(w)).filter(
        F.col("rank") <= F.col("n_periods"))
    gate = ranked.groupBy(*RESPONSE, "watermark").agg(F.max("date_actual").alias("top")).filter(
        ~F.col("top").eqNullSafe(F.col("watermark"))).select(*RESPONSE)
    keep = ranked.join(gate, RESPONSE, "left_semi").select(*RESPONSE, "date_actual")
    chosen = tagged.join(keep, RESPONSE + ["date_actual"], "left_semi")
    order = F.struct("link", "accepted_date", "final_link", "key", "record")
    versions = chosen.groupBy("batch_id", "symbol_id", "date_actual").agg(
        F.max(order).alias("v")).select("batch_id", "symbol_id", F.col("v.record").alias("record"))
    rows = parse_statements(versions, kind)
    fresh = exclude_stored(rows, facts, KEY)
    values = [f.name for f in kind.schema.fields if f.name not in KEY]
    return _first_batch_wins(fresh, KEY, values)

