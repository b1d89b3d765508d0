"""Typed rows from landed JSON records.

Records are parsed with declared schemas that use the provider's camelCase
names (JSON field matching is case-sensitive), then renamed by the naming rule.
Whole-number fields are parsed as ``decimal(38,18)`` and rounded half away from
zero, so ``12.5`` gives 13 and integers above 2^53 stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schemas
from stockroom.functions.dates import date_key, parse_iso_date
from stockroom.functions.naming import camel_case
from stockroom.functions.payload import whole_number

DECIMAL = T.DecimalType(38, 18)


def _json_type(t: T.DataType) -> T.DataType:
    return DECIMAL if isinstance(t, T.LongType) else t


def _json_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(camel_case(n), _json_type(t), True) for n, t in fields])


def _typed(struct_col: str, name: str, t: T.DataType):
    value = F.col(f"{struct_col}.`{camel_case(name)}`")
    if isinstance(t, T.LongType):
        return whole_number(value).alias(name)
    return value.cast(t).alias(name)


# ---------------------------------------------------------------- price bars
BAR_FIELDS: list[tuple[str, T.DataType]] = [("date", T.StringType())] + [
    (m, T.DoubleType()) for m in schemas.PRICE_MEASURES
] + [("label", T.StringType())]
BAR_JSON = _json_schema(BAR_FIELDS)


def parse_bars(records: DataFrame) -> DataFrame:
    """Price records to typed bars: response columns, ``seq``, ``date_actual``,
    ``date_id``, the eleven measures and ``label``."""
    keep = [c for c in records.columns if c not in ("record",)]
    parsed = records.select(*keep, F.from_json("record", BAR_JSON).alias("b"))
    d = parse_iso_date(F.col("b.date"))
    return parsed.select(
        *keep,
        d.alias("date_actual"),
        date_key(d).alias("date_id"),
        *[_typed("b", m, T.DoubleType()) for m in schemas.PRICE_MEASURES],
        F.col("b.label").alias("label"),
    )


def first_per_date(bars: DataFrame, group: list[str]) -> DataFrame:
    """One bar per ``group`` + date: the one with the smallest seq.

    An aggregation (not a window), so a very long response is combined map-side
    and never held by one task.
    """
    value_cols = [c for c in bars.columns if c not in group + ["date_actual", "date_id", "seq"]]
    agg = bars.groupBy(*group, "date_actual", "date_id").agg(
        F.min_by(F.struct("seq", *value_cols), "seq").alias("v")
    )
    return agg.select(*group, "date_actual", "date_id", "v.seq",
                      *[F.col(f"v.`{c}`").alias(c) for c in value_cols])


# ---------------------------------------------------------------- statements
STATEMENT_HEAD_JSON = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("acceptedDate", T.StringType()),
    T.StructField("finalLink", T.StringType()),
])

_HEADER_TEXT = [
    ("symbol", T.StringType()), ("reported_currency", T.StringType()),
    ("cik", T.StringType()), ("filling_date", T.StringType()),
    ("accepted_date", T.StringType()),
]


def statement_head(records: DataFrame) -> DataFrame:
    """The few fields that pick versions: date, symbol, link, acceptedDate, finalLink."""
    keep = list(records.columns)
    h = records.select(*keep, F.from_json("record", STATEMENT_HEAD_JSON).alias("h"))
    return h.select(
        *keep,
        parse_iso_date(F.col("h.date")).alias("date_actual"),
        F.col("h.symbol").alias("rec_symbol"),
        F.col("h.link").alias("link"),
        F.col("h.acceptedDate").alias("accepted_date"),
        F.col("h.finalLink").alias("final_link"),
    )


def statement_json_schema(kind: schemas.StatementKind) -> T.StructType:
    """JSON schema of a statement record of one kind, in the provider's names."""
    fields = [("date", T.StringType())] + _HEADER_TEXT + [
        ("calendar_year", T.StringType()), ("period", T.StringType())
    ] + kind.measures + schemas.STATEMENT_TRAILER
    return _json_schema(fields)


def parse_statements(records: DataFrame, kind: schemas.StatementKind) -> DataFrame:
    """Statement records to rows of the kind's stored schema (without ``symbol_id``).

    ``calendarYear`` and ``period`` are dropped; ``date`` becomes ``date_actual``
    and ``date_id``; text such as ``cik`` keeps leading zeros.
    """
    keep = [c for c in records.columns if c != "record"]
    parsed = records.select(*keep, F.from_json("record", statement_json_schema(kind)).alias("s"))
    d = parse_iso_date(F.col("s.date"))
    typed = [_typed("s", n, t) for n, t in _HEADER_TEXT + kind.measures + schemas.STATEMENT_TRAILER]
    return parsed.select(*keep, d.alias("date_actual"), date_key(d).alias("date_id"), *typed)


# ---------------------------------------------------------------- profiles
PROFILE_JSON = _json_schema([("symbol", T.StringType())] + schemas.PROFILE_FIELDS)


def parse_profiles(records: DataFrame) -> DataFrame:
    """Profile records to ``rec_symbol`` and the snake_case profile fields."""
    keep = [c for c in records.columns if c != "record"]
    parsed = records.select(*keep, F.from_json("record", PROFILE_JSON).alias("p"))
    return parsed.select(
        *keep, F.col("p.symbol").alias("rec_symbol"),
        *[_typed("p", n, t) for n, t in schemas.PROFILE_FIELDS],
    )


def drop_empty_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows whose record names no symbol carry nothing to store."""
    return profiles.filter(F.col("rec_symbol").isNotNull())


# ---------------------------------------------------------------- feed
def parse_constituents(records: DataFrame) -> DataFrame:
    """Constituent feed records to their ``symbol`` (exact text, possibly NULL)."""
    keep = [c for c in records.columns if c != "record"]
    return records.select(*keep, F.get_json_object("record", "$.symbol").alias("symbol"))
