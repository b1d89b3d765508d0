"""Streaming loaders end where the in-order replay ends, whatever order the
landed files arrive in, and a restart repeats nothing."""

import os

import pytest
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans import load_jobs
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming.streams import PRICE_ENDPOINTS, OrderedBatchLoader, landing_stream, price_plan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_prices_equal_replay(spark, small):
    from stockroom.streaming.streams import stream_price_bars

    assert _rows(stream_price_bars(spark, small)) == _rows(load_jobs.replay_price_batches(spark, small))


def test_stream_statements_equal_replay(spark, small):
    from stockroom.streaming.streams import stream_statement_records

    assert _rows(stream_statement_records(spark, small)) == \
        _rows(load_jobs.replay_statement_batches(spark, small))


def test_stream_status_counts_equal_batch_summary(spark, small):
    from stockroom.plans.landing_reports import batch_landing_summary
    from stockroom.streaming.streams import stream_response_status

    want = batch_landing_summary(spark, small).select("batch_id", "endpoint", "responses", "ok",
                                                      "empty", "failed")
    assert _rows(stream_response_status(spark, small)) == _rows(want)


def test_late_files_and_restart(spark, small, scratch):
    """Landed rows arrive one batch per file, newest first (so every older batch is
    late); a second start on the same checkpoint finds nothing new to add."""
    landed = spark.read.parquet(os.path.join(small, "landed_records.parquet"))
    batches = sorted(r.batch_id for r in landed.select("batch_id").distinct().collect())
    inbox = os.path.join(scratch, "inbox")
    for i, b in enumerate(reversed(batches)):
        landed.filter(F.col("batch_id") == b).coalesce(1).write.parquet(
            os.path.join(inbox, f"part{i:03d}"))
    files = sorted(
        os.path.join(root, f) for root, _, names in os.walk(inbox) for f in names
        if f.endswith(".parquet"))
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"landed-{i:03d}.parquet"))

    root = os.path.join(scratch, "wh")
    checkpoint = os.path.join(scratch, "checkpoint")

    def run(max_files):
        wh = Warehouse(spark, root, seed=small)
        loader = OrderedBatchLoader(wh, "price_stream", ["fact_price_history"], PRICE_ENDPOINTS,
                                    price_plan)
        loader.start_versions = {"fact_price_history": wh.segments_at("fact_price_history", 0)}
        stream = landing_stream(spark, flat, "landed-*.parquet", max_files=max_files)
        q = (stream.writeStream.foreachBatch(loader.handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
        return loader

    loader = run(max_files=1)
    got = _rows(loader.appended("fact_price_history"))
    loader = run(max_files=1)
    assert _rows(loader.appended("fact_price_history")) == got
    assert got == _rows(load_jobs.replay_price_batches(spark, small))
    assert loader.wh.read("fact_price_history").groupBy("symbol_id", "date_id").count() \
        .filter("count > 1").join(
            spark.read.parquet(os.path.join(small, "fact_price_history.parquet"))
            .groupBy("symbol_id", "date_id").count().filter("count > 1"),
            ["symbol_id", "date_id"], "left_anti").count() == 0
    assert schemas.FACT_PRICE_HISTORY.fieldNames() == loader.appended("fact_price_history").columns
