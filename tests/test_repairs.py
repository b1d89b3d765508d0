"""Repair jobs over small warehouses: second runs change nothing, and stopped runs are finished (all rows are made up)."""

import datetime as dt

import pytest

from stockroom import schemas
from stockroom.plans import repairs
from stockroom.sources.warehouse import Warehouse

from helpers import bar, filing, landed, make_warehouse, stored_bar, stored_filing

DAYS = [dt.date(2023, 5, n) for n in (8, 9, 10, 11)]
REGISTERED = dt.datetime(2020, 1, 1)


def keys(df):
    return sorted(tuple(r) for r in df.select("symbol_id", "date_id", "close").collect())


def test_late_bars_replace_and_fill_only_what_differs(spark, scratch):
    records = [bar("2023-05-11", 9.0), bar("2023-05-10", 3.5), bar("2023-05-09", 2.0), bar("2023-05-08", 1.0, vwap=None)]
    wh = make_warehouse(
        spark, scratch, all_symbols=[(1, "AAA", REGISTERED), (2, "BBB", REGISTERED)],
        landed_records=landed("20230511", "historical-price-full", "AAA", 1, records=records)
        + landed("20230511", "historical-price-full", "BBB", 2, records=records)
        + landed("20230511", "historical-price-full", "XXX", 7, records=records),
        fact_price_history=[
            (1, 20230508, DAYS[0], *[1.0] * 5, 100.0, 100.0, 0.0, 0.0, None, 0.0), stored_bar(1, DAYS[2], 3.0), stored_bar(1, DAYS[2], 3.0),
            stored_bar(7, DAYS[3]), stored_bar(7, DAYS[3])])
    changed = {(r.action, r.symbol_id, r.date_id, r.close) for r in repairs.correct_prices(wh).collect()}
    assert changed == {("inserted", 1, 20230509, 2.0), ("replaced", 1, 20230510, 3.5)}
    assert keys(wh.read("fact_price_history")) == [
        (1, 20230508, 1.0), (1, 20230509, 2.0), (1, 20230510, 3.5), (7, 20230511, 1.0), (7, 20230511, 1.0)]
    before = wh.version("fact_price_history")
    assert repairs.correct_prices(wh).count() == 0 and wh.version("fact_price_history") == before


def test_a_failed_write_leaves_the_old_history(spark, scratch, monkeypatch):
    wh = make_warehouse(
        spark, scratch, all_symbols=[(1, "AAA", REGISTERED)], fact_price_history=[stored_bar(1, DAYS[1])],
        landed_records=landed("20230511", "historical-price-full", "AAA", 1, records=[bar("2023-05-08", 5.0)]))
    commit = Warehouse._commit

    def fail(self, name, *rest):
        if name == "fact_price_history":
            raise OSError("disk full")
        return commit(self, name, *rest)

    monkeypatch.setattr(Warehouse, "_commit", fail)
    with pytest.raises(OSError):
        repairs.correct_prices(wh)
    monkeypatch.undo()
    assert keys(wh.read("fact_price_history")) == [(1, 20230509, 1.0)]
    assert repairs.correct_prices(wh).count() == 1


def test_only_better_versions_of_stored_periods_replace_them(spark, scratch):
    day = dt.date(2023, 3, 31)
    versions = [filing("2023-03-31", "AAA", "doc/2", revenue=7), filing("2022-12-31", "AAA", "doc/9", revenue=8)]
    same = [filing("2023-03-31", "BBB", "doc/1", revenue=9), filing("2023-03-31", "BBB", None, revenue=9)]
    wh = make_warehouse(
        spark, scratch, all_symbols=[(1, "AAA", REGISTERED), (2, "BBB", REGISTERED)],
        landed_records=landed("20230511", "income-statement", "AAA", 1, records=versions)
        + landed("20230511", "income-statement", "BBB", 2, records=same),
        fact_income_statement=[stored_filing(schemas.INCOME, 1, "AAA", day), stored_filing(schemas.INCOME, 2, "BBB", day)])
    rows = [tuple(r) for r in repairs.restate_statements(wh).collect()]
    assert rows == [("fact_income_statement", 1, 20230331, "2023-01-01 10:00:00", "doc/1", "2023-01-01 10:00:00", "doc/2")]
    stored = {(r.symbol_id, r.date_id): r.revenue for r in wh.read("fact_income_statement").collect()}
    assert stored == {(1, 20230331): 7, (2, 20230331): None}
    assert repairs.restate_statements(wh).count() == 0


@pytest.mark.parametrize("stopped_at", [None, "dim_stock_profile", "fact_price_history", "merged_fact_price_history"])
def test_companies_get_one_id_even_after_a_stop(spark, scratch, monkeypatch, stopped_at):
    wh = make_warehouse(
        spark, scratch, all_symbols=[(1, "AAA", REGISTERED), (5, "AAA", REGISTERED), (6, "AAA", REGISTERED), (2, "BBB", REGISTERED)],
        dim_stock_profile=[(i, s, *[None] * (len(schemas.DIM_STOCK_PROFILE) - 2)) for i, s in ((5, "AAA"), (6, "AAA"), (2, "BBB"))],
        fact_price_history=[
            stored_bar(1, DAYS[0], 1.0), stored_bar(5, DAYS[0], 5.0), stored_bar(5, DAYS[1], 5.0), stored_bar(5, DAYS[1], 5.0),
            stored_bar(6, DAYS[1], 6.0), stored_bar(6, DAYS[2], 6.0), stored_bar(2, DAYS[0], 2.0), stored_bar(9, DAYS[0], 9.0)])
    replace = Warehouse.replace

    def stop(self, name, df):
        out = replace(self, name, df)
        if name == stopped_at:
            raise OSError("stopped")
        return out

    if stopped_at:
        monkeypatch.setattr(Warehouse, "replace", stop)
        with pytest.raises(OSError):
            repairs.merge_companies(wh)
        monkeypatch.undo()
    got = {(r.table_name, r.retired_id): (r.kept_id, r.symbol, r.moved, r.dropped) for r in repairs.merge_companies(wh).collect()}
    assert len(got) == 10
    assert got["fact_price_history", 5] == (1, "AAA", 2, 1) and got["fact_price_history", 6] == (1, "AAA", 1, 1)
    assert got["dim_stock_profile", 5] == (1, "AAA", 1, 0) and got["dim_stock_profile", 6] == (1, "AAA", 0, 1)
    assert keys(wh.read("fact_price_history")) == [
        (1, 20230508, 1.0), (1, 20230509, 5.0), (1, 20230509, 5.0), (1, 20230510, 6.0), (2, 20230508, 2.0), (9, 20230508, 9.0)]
    assert sorted(r.id for r in wh.read("dim_stock_profile").collect()) == [1, 2]
    assert sorted(r.id for r in wh.read("all_symbols").collect()) == [1, 2]
    assert repairs.merge_companies(wh).count() == 0
