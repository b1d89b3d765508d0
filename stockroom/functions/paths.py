"""Provider request paths, built as Spark expressions from plan rows.

Paths carry no host, key or token; the fetch job adds those from its own
configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.dates import iso_date


def url_encode(text: Column) -> Column:
    """Percent-encode text: ASCII letters, digits and ``-._~`` stay; every other
    byte of the UTF-8 form becomes ``%XX`` in upper-case hex (``^`` gives ``%5E``)."""
    chars = F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)
    encoded = F.transform(
        chars,
        lambda ch: F.when(ch.rlike("^[A-Za-z0-9._~-]$"), ch).otherwise(
            F.regexp_replace(F.hex(F.encode(ch, "UTF-8")), "(..)", "%$1")
        ),
    )
    return F.array_join(encoded, "")


def price_request_path(symbol: Column, date_from: Column, date_to: Column) -> Column:
    """Path of a price request: symbol and inclusive date range."""
    return F.concat(
        F.lit("historical-price-full/"), url_encode(symbol),
        F.lit("?from="), iso_date(date_from), F.lit("&to="), iso_date(date_to),
    )


def statement_request_path(endpoint: Column, symbol: Column, n_periods: Column) -> Column:
    """Path of a statement request: symbol and number of quarterly periods."""
    return F.concat(
        endpoint, F.lit("/"), url_encode(symbol),
        F.lit("?period=quarter&limit="), n_periods.cast("string"),
    )
