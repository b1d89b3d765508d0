"""Reports over small warehouses, with the expected rows written out (all rows are made up)."""

import datetime as dt
import math

from stockroom import schemas
from stockroom.operators import price_series
from stockroom.operators.checks import integrity_row
from stockroom.plans import warehouse_reports

from helpers import landed, make_warehouse, stored_bar, stored_filing

DAY = dt.date(2023, 5, 15)
REGISTERED = dt.datetime(2020, 1, 1)


def test_returns_by_hand(spark, scratch):
    days = [DAY + dt.timedelta(n) for n in range(5)]
    wh = make_warehouse(spark, scratch, fact_price_history=[
        stored_bar(1, days[0], 10.0), stored_bar(1, days[1], 12.0), stored_bar(1, days[1], 12.0),
        stored_bar(1, days[2], None), stored_bar(1, days[3], 6.0), stored_bar(1, days[4], 0.0),
        stored_bar(2, days[0], 5.0)])
    got = {(r.symbol_id, r.date_actual): (r.simple_return, r.log_return)
           for r in price_series.returns(wh.read("fact_price_history")).collect()}
    assert got.keys() == {(1, days[1]), (1, days[3])}
    assert math.isclose(got[1, days[1]][0], 0.2) and math.isclose(got[1, days[1]][1], math.log(1.2))
    assert math.isclose(got[1, days[3]][0], -0.5) and math.isclose(got[1, days[3]][1], math.log(0.5))


def test_periods_that_some_kinds_lack(spark, scratch):
    second = dt.date(2023, 6, 30)
    wh = make_warehouse(
        spark, scratch,
        fact_income_statement=[stored_filing(schemas.INCOME, 1, "AAA", d) for d in (DAY, second)],
        fact_balance_sheet=[stored_filing(schemas.BALANCE, 1, "AAA", DAY)],
        fact_cash_flow_statement=[stored_filing(schemas.CASH_FLOW, i, s, DAY) for i, s in ((1, "AAA"), (2, "BBB"))])
    facts = {kind.table: wh.read(kind.table) for kind in schemas.STATEMENT_KINDS}
    got = {tuple(r) for r in warehouse_reports.kind_alignment(facts).collect()}
    assert got == {(1, 20230630, True, False, False), (2, 20230515, False, False, True)}


def test_integrity_counts_in_one_read(spark, scratch):
    no_key = (None, *stored_bar(1, DAY)[1:])
    wh = make_warehouse(
        spark, scratch, all_symbols=[(1, "AAA", REGISTERED)],
        fact_price_history=[stored_bar(1, DAY), stored_bar(1, DAY), stored_bar(1, DAY, 2.0), no_key, no_key,
                            stored_bar(9, DAY), stored_bar(9, DAY + dt.timedelta(1))])
    row = integrity_row("fact_price_history", wh.read("fact_price_history"), wh.read("all_symbols"))
    assert row.collect()[0].asDict() == {
        "table_name": "fact_price_history", "rows": 7, "repeated_rows": 2, "duplicate_keys": 1,
        "null_keys": 2, "orphan_rows": 2}
    plan = row._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2  # the table and the registry, once each
    empty = integrity_row("fact_income_statement", wh.read("fact_income_statement"), wh.read("all_symbols"))
    assert empty.collect()[0][1:] == (0, 0, 0, 0, 0)


def test_dropped_constituents_need_an_ok_feed(spark, scratch):
    feed = landed("20230515", "sp500_constituent", "sp500", None, records=[{"symbol": "AAA"}])
    failed = landed("20230516", "sp500_constituent", "sp500", None, body="<html>502</html>")
    wh = make_warehouse(spark, scratch, landed_records=feed + failed,
                        all_symbols=[(1, "AAA", REGISTERED), (2, "BBB", REGISTERED)])
    found = warehouse_reports.dropped(wh, "20230515")
    assert [tuple(r) for r in found.collect()] == [(2, "BBB")]
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert warehouse_reports.dropped(wh, "20230516").count() == 0
