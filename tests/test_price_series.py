"""Price series and as-of joins over made-up days."""

import datetime as dt

from stockroom import schemas
from stockroom.operators import as_of, price_series

from helpers import make_warehouse, stored_bar, stored_filing

MONDAY = dt.date(2023, 5, 1)
REGISTERED = dt.datetime(2020, 1, 1)


def with_adjusted(row, adj_close):
    names = [f.name for f in schemas.FACT_PRICE_HISTORY.fields]
    return tuple(adj_close if n == "adj_close" else v for n, v in zip(names, row))


def test_a_split_is_found_once_and_dividends_are_not(spark, scratch):
    bars = [(100.0, 24.0), (104.0, 25.0), (26.0, 25.5), (27.0, 27.0)]  # 4:1 after the second day, small dividends
    wh = make_warehouse(spark, scratch, fact_price_history=[
        with_adjusted(stored_bar(1, MONDAY + dt.timedelta(n), close), adjusted) for n, (close, adjusted) in enumerate(bars)])
    rows = price_series.split_adjusted(wh.read("fact_price_history")).orderBy("date_actual").collect()
    assert [round(r.split, 2) for r in rows] == [1.0, 1.0, 4.08, 1.0]
    assert [round(r.split_close, 1) for r in rows] == [24.5, 25.5, 26.0, 27.0]


def test_holidays_are_told_from_gaps(spark, scratch):
    days = [MONDAY + dt.timedelta(n) for n in range(12)]
    rows = [stored_bar(i, d) for i in range(6) for d in days if d != days[2] and (i, d) != (3, days[4])]
    found = {r.date_actual: (r.active, r.traded, r.day_type, r.gaps) for r in
             price_series.trading_days(make_warehouse(spark, scratch, fact_price_history=rows).read("fact_price_history")).collect()}
    assert len(found) == 10 and found[days[2]] == (6, 0, "closed", 0) and found[days[4]] == (6, 5, "open", 1)
    assert all(v == (6, 6, "open", 0) for d, v in found.items() if d not in (days[2], days[4]))


def test_all_periods_count_the_same_days(spark, data_root):
    prices = spark.read.parquet(f"{data_root}/sf0.001/fact_price_history.parquet")
    totals = price_series.periodic_bars(prices).groupBy("symbol_id", "period").sum("trading_days").collect()
    by_symbol = {}
    for symbol, _, days in totals:
        by_symbol.setdefault(symbol, []).append(days)
    assert by_symbol and all(len(v) == 4 and len(set(v)) == 1 for v in by_symbol.values())


def test_statements_count_from_the_day_after_they_were_accepted(spark, scratch):
    quarters = [dt.date(2022, 12, 31), dt.date(2023, 3, 31)]
    accepted = ["2023-05-02 16:00:00", "2023-05-03 08:00:00"]
    names = [f.name for f in schemas.INCOME.schema.fields]
    filings = [tuple(dict(zip(names, stored_filing(schemas.INCOME, 1, "AAA", q)), accepted_date=a).values()) for q, a in zip(quarters, accepted)]
    unknown = tuple(dict(zip(names, stored_filing(schemas.INCOME, 1, "AAA", dt.date(2023, 4, 30))), accepted_date="soon").values())
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", REGISTERED)], fact_income_statement=[*filings, unknown],
                        fact_price_history=[stored_bar(i, MONDAY + dt.timedelta(n)) for n in range(5) for i in (1, 9)])

    def known(income):
        rows = as_of.fundamentals(*[wh.read(t) for t in ("all_symbols", "fact_price_history")], income,
                                  *[wh.read(t) for t in ("fact_balance_sheet", "fact_cash_flow_statement")])
        return {r.date_actual.day: r.income_date_id for r in rows.collect()}

    income = wh.read("fact_income_statement")
    everything = known(income)
    assert everything == {1: None, 2: None, 3: 20221231, 4: 20230331, 5: 20230331}
    earlier = known(income.filter("date_id = 20221231"))  # as if the later one had not come yet
    assert {d: v for d, v in everything.items() if d <= 3} == {d: v for d, v in earlier.items() if d <= 3}
