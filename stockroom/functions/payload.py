"""JSON payload tests and conversions used on landed records.

Each is a built-in expression over the record text; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_iso_date


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def is_empty_body(text: Column) -> Column:
    """An empty provider answer: ``[]``, ``{}`` or an object whose ``historical`` array is empty."""
    empty_array = F.json_array_length(text) == 0
    empty_object = F.size(F.json_object_keys(text)) == 0
    empty_history = is_json_object(text) & (
        F.json_array_length(F.get_json_object(text, "$.historical")) == 0
    )
    return F.coalesce(empty_array | empty_object | empty_history, F.lit(False))


def record_date(text: Column) -> Column:
    """The record's ``date`` field as a date; NULL when missing or not a valid yyyy-mm-dd day."""
    return parse_iso_date(F.get_json_object(text, "$.date"))


def whole_number(value: Column) -> Column:
    """A JSON number parsed as decimal(38,18) to bigint, rounding half away from zero.

    Parsing as a decimal keeps 64-bit integers above 2^53 exact; values that do
    not fit a bigint become NULL instead of failing the whole job.
    """
    return F.round(value, 0).try_cast("bigint")


def payload_size(body: Column) -> Column:
    """Number of elements of a JSON array body, or of keys of a JSON object body."""
    return F.coalesce(F.json_array_length(body), F.size(F.json_object_keys(body)))
