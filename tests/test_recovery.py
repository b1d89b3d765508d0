"""Loads after an interrupted run, fetches of several days, and unusual records.

All tickers, figures and provider bodies here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from helpers import bar, filing, landed, make_warehouse, stored_bar
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.payload import is_json_object, whole_number
from stockroom.operators import ratios
from stockroom.plans import load_jobs, loaders
from stockroom.plans.landing_reports import infer_schema
from stockroom.sources.fetch import record_texts
from stockroom.sources.payloads import DECIMAL
from stockroom.streaming import streams

T0 = dt.datetime(2020, 1, 1)
B = "20230515"


def test_load_after_an_interrupted_summary_write_adds_no_stored_bar(spark, scratch):
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", T0)],
                        fact_price_history=[stored_bar(1, dt.date(2023, 5, 11)), stored_bar(1, dt.date(2023, 5, 12))],
                        landed_records=landed(B, "historical-price-full", "AAA", 1,
                                              records=[bar("2023-05-12"), bar("2023-05-11")]))
    os.makedirs(wh._summary_path("fact_price_history", wh.segments("fact_price_history")[0]))
    assert loaders.load_prices(wh, B).count() == 0


def test_each_fetch_plans_for_its_day_and_lands_records_as_sent(spark, scratch):
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", T0)])

    def fetch(endpoint, path):
        if endpoint != schemas.PRICE_ENDPOINT:
            return "[]", None
        return '{"symbol": "AAA", "historical": [{"date": "2023-05-15", "close": 12345678901234567.25, "low": 1e2} ]}', None

    for batch in ("20230516", "20230517"):
        rows = load_jobs.fetch_batch(wh, batch, fetch, partitions=1)
        got = [r.record for r in rows.filter(F.col("endpoint") == schemas.PRICE_ENDPOINT).collect()]
        assert got == ['{"date": "2023-05-15", "close": 12345678901234567.25, "low": 1e2}']
    paths = [r.path for r in wh.read("raw_responses").filter(F.col("endpoint") == schemas.PRICE_ENDPOINT)
             .orderBy("batch_id").collect()]
    assert "2023-05-16" in paths[0] and "2023-05-17" in paths[1]


@pytest.mark.parametrize("endpoint,body,records", [
    ("profile", ' [ {"a": 1.50} , {"b": "x]"} ] ', ['{"a": 1.50}', '{"b": "x]"}']),
    ("profile", "[]", None), ("profile", "{}", None), ("profile", "<html>", None), ("profile", None, None),
    ("profile", "[1] x", None),
    (schemas.PRICE_ENDPOINT, '{"x": {"historical": [0]}, "historical": [1, 2]}', ["1", "2"]),
    (schemas.PRICE_ENDPOINT, '{"historical": []}', None), (schemas.PRICE_ENDPOINT, "{}", None),
])
def test_record_texts(endpoint, body, records):
    assert record_texts(endpoint, body) == records


def test_text_after_an_object_is_no_object(spark):
    texts = ['{"a":1}', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1}{', "[1]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[1] for r in df.select("i", is_json_object(F.col("t"))).orderBy("i").collect()] == [True] + [False] * 6


def test_whole_numbers_are_rounded_once(spark):
    df = spark.createDataFrame([("12.4999999",), ("12.5",), ("-12.5",), ("9007199254740993",)], "t string")
    assert [r[0] for r in df.select(whole_number(F.col("t").cast(DECIMAL))).collect()] == [12, 13, -13, 9007199254740993]


def test_field_missing_in_one_of_two_records_of_a_position_is_nullable(spark):
    rows = [(B, "profile", "AAA", 1, T0, 0, '{"a": 1, "b": 2}'), (B, "profile", "AAA", 1, T0, 0, '{"a": 1}')]
    df = spark.createDataFrame(rows, "batch_id string, endpoint string, key string, symbol_id long, "
                                     "fetched_at timestamp, seq long, record string")
    assert {r.column_name: r.nullable for r in infer_schema(df, ["endpoint"]).collect()} == {"a": False, "b": True}


def test_yearly_ratios_need_every_figure(spark):
    dates = [dt.date(2022, 3, 31), dt.date(2022, 6, 30), dt.date(2022, 9, 30), dt.date(2022, 12, 31)]
    rows = []
    for symbol, revenues in ((1, [10, 20, 30, 40]), (2, [10, None, 30, 40])):
        for d, revenue in zip(dates, revenues):
            values = {c: 5.0 for c in [*ratios.LEVELS, *ratios.FLOWS]} | {"revenue": revenue, "total_assets": 200.0}
            rows.append((symbol, int(d.strftime("%Y%m%d")), d, *[None if v is None else float(v) for v in values.values()]))
    names = list(dict.fromkeys([*ratios.LEVELS, *ratios.FLOWS]))
    figures = spark.createDataFrame(rows, "symbol_id long, date_id long, date_actual date, "
                                    + ", ".join(f"{n} double" for n in names))
    registry = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "id long, symbol string")
    for ratio in (ratios.ttm_ratios, ratios.annual_ratios):
        got = {r.symbol_id: r.asset_turnover for r in ratio(figures, registry)
               .filter(F.col("date_actual") == dates[-1]).collect()}
        assert got == {1: 0.5, 2: None}


def test_statement_replay_resumes_each_kind_from_its_own_batches(spark, scratch):
    kind = schemas.STATEMENT_KINDS[0]
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", T0)],
                        landed_records=landed(B, kind.endpoint, "AAA", 1, records=[filing("2023-03-31", "AAA", "x")]))
    wh.mark(f"replay_{kind.table}", B)
    assert load_jobs.replay_statements(wh).count() == 0
    assert all(B in wh.marked(f"replay_{k.table}") for k in schemas.STATEMENT_KINDS)


def test_stream_stopped_between_commits_takes_a_later_attempt(spark, scratch, monkeypatch):
    """A stop right after the rows are committed, then a restart and a corrected response."""
    def rows(close, hour):
        return spark.createDataFrame(landed(B, "historical-price-full", "AAA", 1, records=[bar("2023-05-12", close)],
                                            fetched_at=dt.datetime(2023, 5, 15, hour)), schemas.LANDED_RECORDS)

    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", T0)])

    def loader():
        return streams.OrderedBatchLoader(wh, "prices", ["fact_price_history"], streams.PRICE_ENDPOINTS, streams.price_plan)

    append = wh.commit_append

    def stop(table, path):
        append(table, path)
        if table == "fact_price_history":
            raise RuntimeError("stopped")

    monkeypatch.setattr(wh, "commit_append", stop)
    with pytest.raises(RuntimeError):
        loader().handle(rows(1.0, 20), 0)
    monkeypatch.setattr(wh, "commit_append", append)
    loader().handle(rows(1.0, 20), 0)
    loader().handle(rows(2.0, 22), 1)
    assert [r.close for r in wh.read("fact_price_history").collect()] == [2.0]
