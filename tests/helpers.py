"""Small warehouses built from rows written in the tests.

All tickers, companies, figures and provider bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from stockroom import schemas
from stockroom.sources.warehouse import Warehouse

FETCHED = dt.datetime(2023, 5, 15, 21, 0, 0)


def make_warehouse(spark, root: str, **tables) -> Warehouse:
    wh = Warehouse(spark, root)
    for name, rows in tables.items():
        wh.append(name, spark.createDataFrame(rows, wh.schema(name)))
    return wh


def landed(batch, endpoint, key, symbol_id, records=None, body=None, error=None,
           fetched_at=FETCHED):
    """Rows of one landed response: one per record, or one unparsed body/error row."""
    if records is not None:
        return [(batch, endpoint, key, symbol_id, i, json.dumps(r), None, fetched_at)
                for i, r in enumerate(records)]
    return [(batch, endpoint, key, symbol_id, None, body, error, fetched_at)]


def bar(date, close=10.0, **extra):
    r = {"date": date, "open": close, "high": close, "low": close, "close": close,
         "adjClose": close, "volume": 100, "unadjustedVolume": 100, "change": 0.0,
         "changePercent": 0.0, "vwap": None, "label": "made up", "changeOverTime": 0.0}
    r.update(extra)
    return r


def filing(date, symbol, link, accepted="2023-01-01 10:00:00", revenue=100, **extra):
    r = {"date": date, "symbol": symbol, "reportedCurrency": "USD", "cik": "0000000042",
         "fillingDate": date, "acceptedDate": accepted, "calendarYear": date[:4], "period": "Q1",
         "revenue": revenue, "link": link, "finalLink": None if link is None else link + "/f"}
    r.update(extra)
    return r


def stored_bar(symbol_id, date: dt.date, close=1.0):
    key = date.year * 10000 + date.month * 100 + date.day
    return (symbol_id, key, date, close, close, close, close, close, 1.0, 1.0, 0.0, 0.0, None, 0.0)


def stored_filing(kind: schemas.StatementKind, symbol_id, symbol, date: dt.date, link="doc/1"):
    key = date.year * 10000 + date.month * 100 + date.day
    n = len(kind.measures)
    return (symbol_id, key, symbol, date, "USD", "0000000042", str(date), "2023-01-01 10:00:00",
            *([None] * n), link, link + "/f")
