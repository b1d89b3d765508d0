"""Hand-written cases for each loader branch (all inputs are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators.checks import IntegrityError, assert_writable
from stockroom.operators.planning import plan_statement_kind
from stockroom.plans import loaders
from stockroom.plans.load_jobs import rerun_check

from helpers import bar, filing, landed, make_warehouse, stored_bar, stored_filing

B = "20230515"
AS_OF = dt.date(2023, 5, 15)
T0 = dt.datetime(2023, 5, 15)


def _feed(*symbols):
    return landed(B, "sp500_constituent", "sp500", None, records=[{"symbol": s} for s in symbols])


# ---------------------------------------------------------------- symbols
def test_register_into_empty_registry(spark, scratch):
    wh = make_warehouse(spark, scratch, landed_records=_feed("CCC", "AAA", "BBB"))
    rows = loaders.register_symbols(wh, B, T0).orderBy("id").collect()
    assert [(r.id, r.symbol) for r in rows] == [(1, "CCC"), (2, "AAA"), (3, "BBB")]
    assert all(r.load_date == T0 for r in rows)


def test_register_skips_known_null_and_repeated(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    wh = make_warehouse(
        spark, scratch,
        all_symbols=[(7, "BBB", t), (2, "AAA", t)],
        landed_records=_feed("AAA", "DDD", None, "DDD", "CCC"),
    )
    rows = loaders.register_symbols(wh, B, T0).orderBy("id").collect()
    assert [(r.id, r.symbol) for r in rows] == [(8, "DDD"), (9, "CCC")]
    assert wh.read("all_symbols").count() == 4
    assert loaders.register_symbols(wh, B, T0).count() == 0


def test_register_nothing_when_feed_failed(spark, scratch):
    wh = make_warehouse(spark, scratch,
                        landed_records=landed(B, "sp500_constituent", "sp500", None,
                                              body="<html>502</html>"))
    assert loaders.register_symbols(wh, B, T0).count() == 0


def test_register_many_ids_are_dense(spark, scratch):
    from stockroom.operators.registry import dense_ordinal

    df = spark.range(0, 5000, 3).withColumnRenamed("id", "pos")
    got = dense_ordinal(df, "pos", bucket_size=64).orderBy("pos").select("ordinal").collect()
    assert [r.ordinal for r in got] == list(range(1, len(got) + 1))


# ---------------------------------------------------------------- profiles
def test_refresh_profiles_cases(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    old = [None] * len(schemas.PROFILE_FIELDS)
    old_ddd = list(old)
    old_ddd[[n for n, _ in schemas.PROFILE_FIELDS].index("company_name")] = "Old"
    rows = (
        landed(B, "profile", "AAA", 1, records=[{"symbol": "AAA", "companyName": "One"},
                                                 {"symbol": "AAA", "companyName": "Two"}])
        + landed(B, "profile", "BBB", 2, body="[]")
        + landed(B, "profile", "CCC", 3, records=[{"symbol": "ZZZ", "companyName": "Other"}])
        + landed(B, "profile", "DDD", 4, body='{"error":"quota"}')
    )
    wh = make_warehouse(
        spark, scratch,
        all_symbols=[(1, "AAA", t), (2, "BBB", t), (3, "CCC", t), (4, "DDD", t)],
        dim_stock_profile=[(4, "DDD", *old_ddd)],
        landed_records=rows,
    )
    snap = {r.id: (r.symbol, r.company_name) for r in loaders.refresh_profiles(wh, B).collect()}
    assert snap == {1: ("AAA", "One"), 2: ("BBB", None), 3: ("CCC", None), 4: ("DDD", "Old")}
    status = {r.id: r.status for r in wh.read("profile_refresh_status").collect()}
    assert status == {1: "ok", 2: "empty", 3: "ok", 4: "failed"}


# ---------------------------------------------------------------- prices
def test_price_cases(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    reg = [(i, s, t) for i, s in enumerate(["NEW", "OVER", "SAME", "CUR", "EMP", "ERR", "HTML"], 1)]
    stored = [
        stored_bar(2, dt.date(2023, 5, 10)), stored_bar(2, dt.date(2023, 5, 11)),
        stored_bar(3, dt.date(2023, 5, 12)), stored_bar(4, dt.date(2023, 5, 15)),
        stored_bar(5, dt.date(2023, 5, 11)), stored_bar(6, dt.date(2023, 5, 11)),
        stored_bar(7, dt.date(2023, 5, 11)),
    ]
    two = [bar("2023-05-12", 12.0), bar("2023-05-11", 11.0)]
    rows = (
        landed(B, "historical-price-full", "NEW", 1, records=two)
        + landed(B, "historical-price-full", "OVER", 2, records=two)
        + landed(B, "historical-price-full", "SAME", 3, records=[bar("2023-05-12")])
        + landed(B, "historical-price-full", "CUR", 4, records=[bar("2023-05-15")])
        + landed(B, "historical-price-full", "EMP", 5, body="{}")
        + landed(B, "historical-price-full", "ERR", 6, body='{"error":"quota"}')
        + landed(B, "historical-price-full", "HTML", 7, body="<html></html>")
    )
    wh = make_warehouse(spark, scratch, all_symbols=reg, fact_price_history=stored, landed_records=rows)
    added = sorted((r.symbol_id, r.date_actual, r.close) for r in loaders.load_prices(wh, B).collect())
    assert added == [(1, dt.date(2023, 5, 11), 11.0), (1, dt.date(2023, 5, 12), 12.0),
                     (2, dt.date(2023, 5, 12), 12.0)]
    assert wh.read("fact_price_history").count() == len(stored) + 3
    assert loaders.load_prices(wh, B).count() == 0


def test_price_repeated_date_takes_smallest_seq_and_clips(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    recs = [bar("2023-05-12", 1.0), bar("2023-05-12", 2.0), bar("2023-05-16", 3.0),
            bar("2023-05-01", 4.0)]
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                        fact_price_history=[stored_bar(1, dt.date(2023, 5, 10))],
                        landed_records=landed(B, "historical-price-full", "AAA", 1, records=recs))
    added = [(r.date_actual, r.close) for r in loaders.load_prices(wh, B).collect()]
    assert added == [(dt.date(2023, 5, 12), 1.0)]


def test_price_bad_date_fails_whole_response(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    recs = [bar("2023-05-12"), bar("N/A")]
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                        landed_records=landed(B, "historical-price-full", "AAA", 1, records=recs))
    assert loaders.load_prices(wh, B).count() == 0


def test_superseded_attempt_is_ignored(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    first = landed(B, "historical-price-full", "AAA", 1, records=[bar("2023-05-12", 1.0)],
                   fetched_at=dt.datetime(2023, 5, 15, 20))
    retry = landed(B, "historical-price-full", "AAA", 1, records=[bar("2023-05-12", 2.0)],
                   fetched_at=dt.datetime(2023, 5, 15, 21))
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                        landed_records=first + retry + retry)
    assert [r.close for r in loaders.load_prices(wh, B).collect()] == [2.0]


# ---------------------------------------------------------------- statements
@pytest.mark.parametrize("last,n", [
    (None, 400), (dt.date(2022, 5, 15), 4), (dt.date(2022, 11, 16), 2), (dt.date(2022, 11, 17), 1),
    (dt.date(2023, 3, 31), 1), (dt.date(2023, 4, 1), None), (dt.date(2023, 9, 30), 1),
    (dt.date(1969, 12, 31), 216),
])
def test_statement_request_size(spark, last, n):
    t = dt.datetime(2020, 1, 1)
    reg = spark.createDataFrame([(1, "AAA", t)], schemas.ALL_SYMBOLS)
    facts = [] if last is None else [stored_filing(schemas.INCOME, 1, "AAA", last)]
    fdf = spark.createDataFrame(facts, schemas.FACT_INCOME_STATEMENT)
    rows = plan_statement_kind(reg, fdf, schemas.INCOME, AS_OF).collect()
    assert [r.n_periods for r in rows] == ([] if n is None else [n])


def _statement_wh(spark, scratch, stored, records, body=None):
    t = dt.datetime(2020, 1, 1)
    rows = landed(B, "income-statement", "AAA", 1, records=records, body=body)
    return make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                          fact_income_statement=stored, landed_records=rows)


def test_statement_batch_with_newest_equal_to_watermark_is_dropped(spark, scratch):
    stored = [stored_filing(schemas.INCOME, 1, "AAA", dt.date(2022, 12, 31))]
    wh = _statement_wh(spark, scratch, stored, [
        filing("2022-12-31", "AAA", "doc/2", revenue=999), filing("2022-09-30", "AAA", "doc/1")])
    assert loaders.load_statements(wh, schemas.INCOME, B).count() == 0


def test_statement_new_and_stored_period(spark, scratch):
    stored = [stored_filing(schemas.INCOME, 1, "AAA", dt.date(2022, 9, 30))]
    wh = _statement_wh(spark, scratch, stored, [
        filing("2022-12-31", "AAA", "doc/2"), filing("2022-09-30", "AAA", "doc/1")])
    got = [r.date_actual for r in loaders.load_statements(wh, schemas.INCOME, B).collect()]
    assert got == [dt.date(2022, 12, 31)]
    assert loaders.load_statements(wh, schemas.INCOME, B).count() == 0


def test_statement_version_choice(spark, scratch):
    wh = _statement_wh(spark, scratch, [], [
        filing("2022-12-31", "AAA", "doc/10"), filing("2022-12-31", "AAA", "doc/9"),
        filing("2022-12-31", "AAA", None),
        filing("2022-09-30", "AAA", "doc/5", accepted="2022-10-01 10:00:00"),
        filing("2022-09-30", "AAA", "doc/5", accepted="2022-11-01 10:00:00"),
    ])
    got = {r.date_actual: (r.link, r.accepted_date)
           for r in loaders.load_statements(wh, schemas.INCOME, B).collect()}
    assert got == {dt.date(2022, 12, 31): ("doc/9", "2023-01-01 10:00:00"),
                   dt.date(2022, 9, 30): ("doc/5", "2022-11-01 10:00:00")}


def test_statement_numbers_and_text(spark, scratch):
    wh = _statement_wh(spark, scratch, [], [
        filing("2022-12-31", "AAA", "a", revenue=12.0),
        filing("2022-09-30", "AAA", "b", revenue=12.5),
        filing("2022-06-30", "AAA", "c", revenue=9007199254740993),
    ])
    got = {r.date_actual: (r.revenue, r.cik) for r in loaders.load_statements(wh, schemas.INCOME, B).collect()}
    assert got == {dt.date(2022, 12, 31): (12, "0000000042"), dt.date(2022, 9, 30): (13, "0000000042"),
                   dt.date(2022, 6, 30): (9007199254740993, "0000000042")}


def test_statement_empty_body(spark, scratch):
    wh = _statement_wh(spark, scratch, [], None, body="[]")
    assert loaders.load_statements(wh, schemas.INCOME, B).count() == 0


def test_statement_keeps_only_newest_periods(spark, scratch):
    stored = [stored_filing(schemas.INCOME, 1, "AAA", dt.date(2022, 11, 16))]
    wh = _statement_wh(spark, scratch, stored, [
        filing("2023-03-31", "AAA", "d"), filing("2022-12-31", "AAA", "c"),
        filing("2022-09-30", "AAA", "b"), filing("2022-06-30", "AAA", "a")])
    got = sorted(r.date_actual for r in loaders.load_statements(wh, schemas.INCOME, B).collect())
    assert got == [dt.date(2022, 12, 31), dt.date(2023, 3, 31)]


# ---------------------------------------------------------------- checks and writes
def test_unregistered_symbol_refused(spark):
    t = dt.datetime(2020, 1, 1)
    reg = spark.createDataFrame([(1, "AAA", t)], schemas.ALL_SYMBOLS)
    delta = spark.createDataFrame([stored_bar(5, dt.date(2023, 5, 1))], schemas.FACT_PRICE_HISTORY)
    with pytest.raises(IntegrityError):
        assert_writable(delta, "fact_price_history", reg)


def test_repeated_key_refused(spark):
    delta = spark.createDataFrame([stored_bar(1, dt.date(2023, 5, 1))] * 2, schemas.FACT_PRICE_HISTORY)
    with pytest.raises(IntegrityError):
        assert_writable(delta, "fact_price_history", None)


def test_failed_replace_leaves_old_rows(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)])
    bad = spark.range(3).select(F.col("id"), F.lit("X").alias("symbol"),
                                F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                                .cast("timestamp_ntz").alias("load_date"))
    with pytest.raises(Exception):
        wh.replace("all_symbols", bad)
    assert [(r.id, r.symbol) for r in wh.read("all_symbols").collect()] == [(1, "AAA")]


def test_missing_tables_read_as_empty(spark, scratch):
    wh = make_warehouse(spark, scratch, landed_records=_feed("AAA"))
    assert wh.read("fact_price_history").count() == 0
    assert loaders.register_symbols(wh, B, T0).count() == 1


def test_rerun_adds_nothing(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    rows = (_feed("AAA", "NEW")
            + landed(B, "historical-price-full", "AAA", 1, records=[bar("2023-05-12")])
            + landed(B, "income-statement", "AAA", 1, records=[filing("2022-12-31", "AAA", "x")]))
    counter = iter(range(100))

    def fresh():
        return make_warehouse(spark, f"{scratch}/wh{next(counter)}",
                              all_symbols=[(1, "AAA", t)], landed_records=rows)

    got = {r.loader: (r.first_run, r.second_run) for r in rerun_check(fresh, B).collect()}
    assert got["register_new_symbols"] == (1, 0)
    assert got["load_price_history"] == (1, 0)
    assert got["load_income_statements"] == (1, 0)
    assert all(second == 0 for _, second in got.values())


def test_checked_write_refuses_and_commits_nothing(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                        fact_price_history=[stored_bar(1, dt.date(2023, 5, 1))])
    before = wh.version("fact_price_history")
    orphan = spark.createDataFrame([stored_bar(5, dt.date(2023, 5, 2))], schemas.FACT_PRICE_HISTORY)
    with pytest.raises(IntegrityError):
        wh.stage_checked("fact_price_history", orphan, wh.read("all_symbols"))
    twice = spark.createDataFrame([stored_bar(1, dt.date(2023, 5, 2))] * 2, schemas.FACT_PRICE_HISTORY)
    with pytest.raises(IntegrityError):
        wh.stage_checked("fact_price_history", twice, wh.read("all_symbols"))
    assert wh.version("fact_price_history") == before
    assert wh.read("fact_price_history").count() == 1


def test_price_load_respects_a_stored_key_that_does_not_spell_its_date(spark, scratch):
    """A stored row whose date_id does not spell its date_actual (made up for the
    test) still blocks the new bar with that key."""
    t = dt.datetime(2020, 1, 1)
    odd = list(stored_bar(1, dt.date(2023, 5, 10)))
    odd[1] = 20230512
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                        fact_price_history=[tuple(odd)],
                        landed_records=landed(B, "historical-price-full", "AAA", 1,
                                              records=[bar("2023-05-12"), bar("2023-05-11")]))
    added = sorted(r.date_actual for r in loaders.load_prices(wh, B).collect())
    assert added == [dt.date(2023, 5, 11)]


def test_price_summary_is_reused_and_follows_appends(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    wh = make_warehouse(spark, scratch, all_symbols=[(1, "AAA", t)],
                        fact_price_history=[stored_bar(1, dt.date(2023, 5, 10))],
                        landed_records=landed(B, "historical-price-full", "AAA", 1,
                                              records=[bar("2023-05-12"), bar("2023-05-11")]))
    assert loaders.load_prices(wh, B).count() == 2
    latest = {r.symbol_id: r.last_date for r in wh.latest_by_symbol("fact_price_history").collect()}
    assert latest == {1: dt.date(2023, 5, 12)}
    assert loaders.load_prices(wh, B).count() == 0
