"""Response classification on made-up landed rows, checked by hand and against
the reference SQL run by DuckDB on the same rows."""

import datetime as dt

import duckdb

from stockroom import schemas
from stockroom.sources.landing import RESPONSE_STATUS_SQL, response_status

from helpers import bar, landed

B = "20230515"
T1 = dt.datetime(2023, 5, 15, 20, 0)
T2 = dt.datetime(2023, 5, 15, 21, 0)


def _rows():
    # Every body below is made up for the test, including the broken ones.
    return (
        landed(B, "historical-price-full", "OK", 1, records=[bar("2023-05-12"), bar("2023-05-11")])
        + landed(B, "historical-price-full", "OK", 1, records=[bar("2023-05-12")])  # landed twice
        + landed(B, "historical-price-full", "EMPTY", 2, body="{}")
        + landed(B, "historical-price-full", "HIST", 3, body='{"symbol":"HIST","historical":[]}')
        + landed(B, "historical-price-full", "ERR", 4, body='{"Error Message":"limit"}')
        + landed(B, "historical-price-full", "TIMEOUT", 5, error="read timeout")
        + landed(B, "historical-price-full", "NADATE", 6, records=[bar("2023-05-12"), bar("N/A")])
        + landed(B, "historical-price-full", "RETRY", 7, error="HTTP 429", fetched_at=T1)
        + landed(B, "historical-price-full", "RETRY", 7, records=[bar("2023-05-12")], fetched_at=T2)
        + landed(B, "profile", "PRO", 8, body="[]")
        + landed(B, "profile", "HTML", 9, body="<html><body>502</body></html>")
        + landed(B, "income-statement", "NOTOBJ", 10, records=[[1, 2]])
        + landed(B, "sp500_constituent", "sp500", None, records=[{"symbol": "A"}, {"symbol": None}])
        + [(B, "profile", "NULLBODY", 11, None, None, None, T1)]
    )


def test_status_by_hand(spark):
    df = spark.createDataFrame(_rows(), schemas.LANDED_RECORDS)
    got = {r.key: (r.status, r.records, r.attempts) for r in response_status(df).collect()}
    assert got == {
        "OK": ("ok", 2, 1), "EMPTY": ("empty", 0, 1), "HIST": ("empty", 0, 1),
        "ERR": ("failed", 0, 1), "TIMEOUT": ("failed", 0, 1), "NADATE": ("failed", 2, 1),
        "RETRY": ("ok", 1, 2), "PRO": ("empty", 0, 1), "HTML": ("failed", 0, 1),
        "NOTOBJ": ("failed", 1, 1), "sp500": ("ok", 2, 1), "NULLBODY": ("failed", 0, 1),
    }


def test_status_matches_reference_sql(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, schemas.LANDED_RECORDS)
    got = sorted((r.key, r.status, r.records, r.attempts) for r in response_status(df).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE landed_records (batch_id VARCHAR, endpoint VARCHAR, key VARCHAR, "
                "symbol_id BIGINT, seq BIGINT, record VARCHAR, error VARCHAR, fetched_at TIMESTAMPTZ)")
    con.executemany("INSERT INTO landed_records VALUES (?, ?, ?, ?, ?, ?, ?, ?)", rows)
    want = sorted((r[2], r[5], r[6], r[7]) for r in con.execute(RESPONSE_STATUS_SQL).fetchall())
    assert got == want
