"""Commit log of the warehouse tables: versions, restore, compaction, seeds."""

import datetime as dt

from stockroom import schemas
from stockroom.sources.warehouse import Warehouse

from helpers import stored_bar


def _ids(wh):
    return sorted(r.symbol_id for r in wh.read("fact_price_history").collect())


def test_versions_restore_and_compact(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.version("fact_price_history") == 0 and wh.read("fact_price_history").count() == 0
    wh.append("fact_price_history", spark.createDataFrame([stored_bar(1, dt.date(2024, 1, 2))],
                                                          schemas.FACT_PRICE_HISTORY))
    v1 = wh.version("fact_price_history")
    wh.append("fact_price_history", spark.createDataFrame([stored_bar(2, dt.date(2024, 1, 2))],
                                                          schemas.FACT_PRICE_HISTORY))
    assert _ids(wh) == [1, 2]
    wh.restore("fact_price_history", v1)
    assert _ids(wh) == [1]
    wh.append("fact_price_history", spark.createDataFrame([stored_bar(3, dt.date(2024, 1, 3))],
                                                          schemas.FACT_PRICE_HISTORY))
    assert len(wh.segments("fact_price_history")) == 2
    wh.compact("fact_price_history", files=1)
    assert len(wh.segments("fact_price_history")) == 1 and _ids(wh) == [1, 3]
    latest = {r.symbol_id: r.last_date for r in wh.latest_by_symbol("fact_price_history").collect()}
    assert latest == {1: dt.date(2024, 1, 2), 3: dt.date(2024, 1, 3)}


def test_seed_is_read_until_first_commit(spark, scratch):
    seed = f"{scratch}/seed"
    spark.createDataFrame([stored_bar(7, dt.date(2024, 1, 2))], schemas.FACT_PRICE_HISTORY) \
        .write.parquet(f"{seed}/fact_price_history.parquet")
    wh = Warehouse(spark, f"{scratch}/wh", seed=seed)
    assert _ids(wh) == [7]
    wh.append("fact_price_history", spark.createDataFrame([stored_bar(8, dt.date(2024, 1, 2))],
                                                          schemas.FACT_PRICE_HISTORY))
    assert _ids(wh) == [7, 8]
    wh.create_empty("fact_price_history")
    assert _ids(wh) == []
    assert sorted(r.symbol_id for r in spark.read.parquet(f"{seed}/fact_price_history.parquet")
                  .collect()) == [7]
