"""Fetching planned provider responses on executors and landing them.

The request plan is a table, so fetching is a fan-out over its rows: the plan is
hash-partitioned into ``partitions`` tasks (which also caps how many requests
run at once against the provider), and each task calls the caller's ``fetch``
function for its rows inside ``mapInPandas``. The function gets a request path
that carries no credential (see ``functions.paths``) and returns ``(body,
error)``; host and key stay in the caller's closure and never reach a column or
an error text written here.

Spark may run a task twice, so responses are landed once: the raw responses are
written, then split into landing rows (one per JSON record; one unparsed row for
anything else) and appended to the landing table as one commit.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas

RAW_SCHEMA = ("batch_id string, endpoint string, key string, symbol_id bigint, path string, "
              "body string, items array<string>, error string, fetched_at timestamp")

Fetch = Callable[[str, str], tuple]


def array_items(text: str, at: int = 0) -> tuple[list[str], int]:
    """The exact text of each element of the JSON array at ``at``, and where it ends."""
    decoder, blank = json.JSONDecoder(), json.decoder.WHITESPACE
    at, items = blank.match(text, at + 1).end(), []
    while text[at] != "]":
        _, end = decoder.raw_decode(text, at)
        items.append(text[at:end])
        at = blank.match(text, end).end()
        if text[at] == ",":
            at = blank.match(text, at + 1).end()
        elif text[at] != "]":
            raise ValueError("no array")
    return items, at + 1


def record_texts(endpoint: str, body: str | None) -> list[str] | None:
    """The records of a body as they were sent: the elements of its array, or for prices
    of its object's ``historical`` array. None for any other body."""
    try:
        decoder, blank = json.JSONDecoder(), json.decoder.WHITESPACE
        parsed, at = json.loads(body), blank.match(body, 0).end()
        if endpoint != schemas.PRICE_ENDPOINT:
            return array_items(body, at)[0] if isinstance(parsed, list) and parsed else None
        if not isinstance(parsed, dict) or not isinstance(parsed.get("historical"), list):
            return None
        items: list[str] = []
        while body[at] != "}":
            name, at = decoder.raw_decode(body, blank.match(body, at + 1).end())
            at = blank.match(body, blank.match(body, at).end() + 1).end()  # past the colon
            if name == "historical" and body[at] == "[":
                items, at = array_items(body, at)
            else:
                _, at = decoder.raw_decode(body, at)
            at = blank.match(body, at).end()
        return items or None
    except (TypeError, ValueError, IndexError):
        return None


def fetch_fanout(plan: DataFrame, fetch: Fetch, batch_id: str, partitions: int) -> DataFrame:
    """One raw response per plan row (``endpoint, key, symbol_id, path``)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            bodies, errors, times = [], [], []
            for endpoint, path in zip(pdf["endpoint"], pdf["path"]):
                try:
                    body, error = fetch(endpoint, path)
                except Exception as ex:  # a failed request is landed, not fatal
                    body, error = None, type(ex).__name__
                bodies.append(body)
                errors.append(error)
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame({
                "batch_id": batch_id, "endpoint": pdf["endpoint"], "key": pdf["key"],
                "symbol_id": pdf["symbol_id"], "path": pdf["path"], "body": bodies,
                "items": [None if error else record_texts(endpoint, body)
                          for endpoint, body, error in zip(pdf["endpoint"], bodies, errors)],
                "error": errors, "fetched_at": times,
            })

    cols = plan.select("endpoint", "key", F.col("symbol_id").cast("bigint"), "path")
    return cols.repartition(partitions, "endpoint", "key").mapInPandas(run, RAW_SCHEMA)


def landing_rows(raw: DataFrame) -> DataFrame:
    """Raw responses to landing rows: one row per element of a JSON array (for
    prices, of the object's ``historical`` array) with its position as ``seq``;
    an empty array, any other body or a transport error gives one row with NULL seq."""
    base = raw.select("batch_id", "endpoint", "key", "symbol_id", "body", "error", "fetched_at", "items")
    records = base.filter(F.col("items").isNotNull()).select(
        "batch_id", "endpoint", "key", "symbol_id",
        F.posexplode("items").alias("seq", "record"), F.lit(None).cast("string").alias("error"),
        "fetched_at",
    )
    bodies = base.filter(F.col("items").isNull()).select(
        "batch_id", "endpoint", "key", "symbol_id", F.lit(None).cast("bigint").alias("seq"),
        F.col("body").alias("record"), "error", "fetched_at",
    )
    cols = [f.name for f in schemas.LANDED_RECORDS.fields]
    return records.select(*cols).unionByName(bodies.select(*cols))
