"""Column functions: naming rule, dates, calendar, period counts, URL encoding, numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.functions.dates import (
    CALENDAR_DAYS, CALENDAR_START, calendar_columns, date_key, key_to_date, parse_iso_date,
    periods_between, same_quarter,
)
from stockroom.functions.naming import camel_case, snake_case_col
from stockroom.functions.paths import url_encode
from stockroom.functions.payload import is_empty_body, is_json_object, whole_number


@pytest.mark.parametrize("provider,stored", [
    ("adjClose", "adj_close"), ("Symbol", "symbol"), ("reportedEPS", "reported_e_p_s"),
    ("othertotalStockholdersEquity", "othertotal_stockholders_equity"),
    ("ebitdaratio", "ebitdaratio"), ("weightedAverageShsOutDil", "weighted_average_shs_out_dil"),
])
def test_naming_rule(spark, provider, stored):
    got = spark.range(1).select(snake_case_col(F.lit(provider))).first()[0]
    assert got == stored


@pytest.mark.parametrize("stored,provider", [
    ("final_link", "finalLink"), ("ebitdaratio", "ebitdaratio"), ("change_over_time", "changeOverTime"),
    ("othertotal_stockholders_equity", "othertotalStockholdersEquity"),
])
def test_provider_name_of_a_stored_column(stored, provider):
    assert camel_case(stored) == provider


def _py_calendar(d: dt.date) -> dict:
    iso = d.isocalendar()
    day = d.day
    suffix = "st" if day in (1, 21, 31) else "nd" if day in (2, 22) else "rd" if day in (3, 23) else "th"
    q = (d.month - 1) // 3 + 1
    q_start = dt.date(d.year, 3 * q - 2, 1)
    q_end = (dt.date(d.year + (q == 4), (3 * q) % 12 + 1, 1) - dt.timedelta(days=1))
    m_end = (dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1) - dt.timedelta(days=1))
    return {
        "date_dim_id": d.year * 10000 + d.month * 100 + d.day,
        "epoch": (d - dt.date(1970, 1, 1)).days * 86400,
        "day_suffix": f"{day}{suffix}",
        "day_name": d.strftime("%A"),
        "day_of_week": iso[2],
        "day_of_quarter": (d - q_start).days + 1,
        "day_of_year": d.timetuple().tm_yday,
        "week_of_month": (day - 1) // 7 + 1,
        "week_of_year": iso[1],
        "week_of_year_iso": f"{iso[0]}-W{iso[1]:02d}-{iso[2]}",
        "month_name": d.strftime("%B"),
        "month_name_abbreviated": d.strftime("%b"),
        "quarter_actual": q,
        "quarter_name": ["First", "Second", "Third", "Fourth"][q - 1],
        "first_day_of_week": d - dt.timedelta(days=iso[2] - 1),
        "last_day_of_week": d + dt.timedelta(days=7 - iso[2]),
        "last_day_of_month": m_end,
        "first_day_of_quarter": q_start,
        "last_day_of_quarter": q_end,
        "mmyyyy": d.strftime("%m%Y"),
        "mmddyyyy": d.strftime("%m%d%Y"),
        "weekend_indr": iso[2] >= 6,
    }


def test_whole_calendar_matches_python(spark):
    d = F.date_add(F.lit(CALENDAR_START), F.col("id").cast("int"))
    rows = spark.range(CALENDAR_DAYS).select(*calendar_columns(d)).collect()
    assert len(rows) == 29220
    assert sum(r.weekend_indr for r in rows) == 8348
    for r in rows:
        expected = _py_calendar(r.date_actual)
        got = {k: r[k] for k in expected}
        assert got == expected, r.date_actual
        assert all(v is not None for v in r)


def test_calendar_fixture_rows(spark):
    want = {
        19700101: (0, "1st", 4, 1, 1, "1970-W01-4", dt.date(1969, 12, 29)),
        20000229: (951782400, "29th", 2, 60, 5, "2000-W09-2", dt.date(2000, 2, 28)),
        20210101: (1609459200, "1st", 5, 1, 1, "2020-W53-5", dt.date(2020, 12, 28)),
        20230312: (1678579200, "12th", 7, 71, 2, "2023-W10-7", dt.date(2023, 3, 6)),
        20241230: (1735516800, "30th", 1, 91, 5, "2025-W01-1", dt.date(2024, 12, 30)),
        20380120: (2147558400, "20th", 3, 20, 3, "2038-W03-3", dt.date(2038, 1, 18)),
        20491231: (2524521600, "31st", 5, 92, 5, "2049-W52-5", dt.date(2049, 12, 27)),
    }
    days = [dt.datetime.strptime(str(k), "%Y%m%d").date() for k in want]
    df = spark.createDataFrame([(x,) for x in days], "d date").select(*calendar_columns(F.col("d")))
    for r in df.collect():
        assert (r.epoch, r.day_suffix, r.day_of_week, r.day_of_quarter, r.week_of_month,
                r.week_of_year_iso, r.first_day_of_week) == want[r.date_dim_id]


def test_calendar_does_not_depend_on_session_zone(spark):
    d = F.date_add(F.lit(CALENDAR_START), F.col("id").cast("int"))
    before = spark.range(0, CALENDAR_DAYS, 97).select(*calendar_columns(d)).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = spark.range(0, CALENDAR_DAYS, 97).select(*calendar_columns(d)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize("last,periods", [
    (dt.date(2022, 5, 15), 4), (dt.date(2022, 11, 16), 2), (dt.date(2022, 11, 17), 1),
    (dt.date(2023, 3, 31), 0), (dt.date(2023, 9, 30), -2), (dt.date(1969, 12, 31), 216),
])
def test_periods_between(spark, last, periods):
    got = spark.range(1).select(periods_between(F.lit(last), F.lit(dt.date(2023, 5, 15)))).first()[0]
    assert got == periods


def test_same_quarter(spark):
    as_of = F.lit(dt.date(2023, 5, 15))
    row = spark.range(1).select(
        same_quarter(F.lit(dt.date(2023, 4, 1)), as_of).alias("a"),
        same_quarter(F.lit(dt.date(2022, 5, 15)), as_of).alias("b"),
        same_quarter(F.lit(None).cast("date"), as_of).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (True, False, False)


def test_dates_and_keys(spark):
    row = spark.range(1).select(
        parse_iso_date(F.lit("2024-06-28")).alias("ok"),
        parse_iso_date(F.lit("N/A")).alias("na"),
        parse_iso_date(F.lit("2024-02-30")).alias("impossible"),
        parse_iso_date(F.lit("2024-6-1")).alias("short"),
        date_key(F.lit(dt.date(2024, 6, 28))).alias("key"),
        key_to_date(F.lit(20240631)).alias("bad_key"),
        key_to_date(F.lit(20240628)).alias("good_key"),
    ).first()
    assert row.ok == dt.date(2024, 6, 28)
    assert row.na is None and row.impossible is None and row.short is None
    assert row.key == 20240628
    assert row.bad_key is None and row.good_key == dt.date(2024, 6, 28)


def test_url_encode(spark):
    rows = spark.createDataFrame([("^QXT",), ("BRK.B",), ("A B",), ("É~-_",)], "s string")
    got = [r[0] for r in rows.select(url_encode(F.col("s"))).collect()]
    assert got == ["%5EQXT", "BRK.B", "A%20B", "%C3%89~-_"]


def test_whole_numbers_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [('{"v": 12.0}',), ('{"v": 12.5}',), ('{"v": -12.5}',), ('{"v": 9007199254740993}',),
         ('{"v": null}',)], "r string")
    parsed = df.select(F.from_json("r", "v decimal(38,6)").alias("j"))
    got = [x[0] for x in parsed.select(whole_number(F.col("j.v"))).collect()]
    assert got == [12, 13, -13, 9007199254740993, None]


def test_json_shapes(spark):
    df = spark.createDataFrame(
        [("[]",), ("{}",), ('{"symbol":"A","historical":[]}',), ('{"historical":[{"a":1}]}',),
         ("<html></html>",), ('{"Error Message":"x"}',), (None,), ("[1]",)], "r string")
    got = [(r[0], r[1]) for r in df.select(is_empty_body(F.col("r")), is_json_object(F.col("r"))).collect()]
    assert got == [(True, False), (True, True), (True, True), (False, True), (False, False),
                   (False, True), (False, False), (False, False)]


def test_flatten_records(spark):
    from stockroom.functions.naming import flatten_records

    df = spark.createDataFrame(
        [(1, (2, (3, "x")), [1, 2])],
        "id int, a struct<b:int, c:struct<d:int, e:string>>, arr array<int>")
    out = flatten_records(df)
    assert out.columns == ["id", "a_b", "a_c_d", "a_c_e", "arr"]
    assert tuple(out.first()) == (1, 2, 3, "x", [1, 2])


def test_payload_size(spark):
    from stockroom.functions.payload import payload_size

    df = spark.createDataFrame([("[1,2,3]",), ('{"a":1,"b":2}',), ("[]",), ("x",)], "b string")
    assert [r[0] for r in df.select(payload_size(F.col("b"))).collect()] == [3, 2, 0, None]


def test_warehouse_sql(spark, scratch):
    import datetime as dt

    from stockroom.sources.warehouse import Warehouse
    from stockroom import schemas

    wh = Warehouse(spark, scratch)
    wh.append("all_symbols", spark.createDataFrame(
        [(1, "AAA", dt.datetime(2020, 1, 1)), (2, "BBB", dt.datetime(2020, 1, 1))], schemas.ALL_SYMBOLS))
    got = wh.sql("SELECT max(id) AS m FROM all_symbols", ["all_symbols"]).first().m
    assert got == 2
