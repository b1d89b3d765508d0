"""Date expressions: parsing, yyyymmdd keys, the 90-day period count and the
29 calendar attributes of the date dimension.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load watermark of a symbol that has nothing stored yet.
DEFAULT_WATERMARK = dt.date(1900, 1, 1)
# First day and number of days of the date dimension (1970-01-01 to 2049-12-31).
CALENDAR_START = dt.date(1970, 1, 1)
CALENDAR_DAYS = 29220
CALENDAR_END = CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` string to a date; NULL for anything else, including impossible days."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def date_key(d: Column) -> Column:
    """Date to its integer ``yyyymmdd`` key (bigint)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def iso_date(d: Column) -> Column:
    """A date as ``yyyy-mm-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def default_watermark(d: Column) -> Column:
    """NULL watermark (nothing stored) becomes 1900-01-01."""
    return F.coalesce(d, F.lit(DEFAULT_WATERMARK))


def periods_between(d: Column, as_of: Column) -> Column:
    """Elapsed days over 90, floored (not fiscal or calendar quarters)."""
    return F.floor(F.datediff(as_of, d) / F.lit(90)).cast("int")


def in_calendar(d: Column) -> Column:
    """True for dates inside the date dimension's range."""
    return d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def same_quarter(d: Column, as_of: Column) -> Column:
    """True when both dates fall in the same calendar year and quarter; false on NULL."""
    return F.coalesce(
        (F.year(d) == F.year(as_of)) & (F.quarter(d) == F.quarter(as_of)), F.lit(False)
    )


def key_to_date(key: Column) -> Column:
    """A ``yyyymmdd`` number back to a date; NULL when it names no real day."""
    k = key.cast("bigint")
    return F.when(
        k.between(101, 99991231),
        F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd"),
    )


def calendar_columns(d: Column) -> list[Column]:
    """The 29 attributes of the date dimension for day ``d``, in table order."""
    wd = F.weekday(d)  # Monday 0 .. Sunday 6
    day = F.dayofmonth(d)
    suffix = (
        F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd").otherwise("th")
    )
    q_start = F.trunc(d, "quarter")
    return [
        date_key(d).cast("int").alias("date_dim_id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("epoch"),
        F.concat(day.cast("string"), suffix).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        (wd + 1).alias("day_of_week"),
        day.alias("day_of_month"),
        (F.datediff(d, q_start) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((day - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string(
            "%d-W%02d-%d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d), wd + 1
        ).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        F.element_at(F.array(*[F.lit(x) for x in ("First", "Second", "Third", "Fourth")]),
                     F.quarter(d)).alias("quarter_name"),
        F.year(d).alias("year_actual"),
        F.date_sub(d, wd).alias("first_day_of_week"),
        F.date_add(d, 6 - wd).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        q_start.alias("first_day_of_quarter"),
        F.date_sub(F.add_months(q_start, 3), 1).alias("last_day_of_quarter"),
        F.make_date(F.year(d), F.lit(1), F.lit(1)).alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        (wd >= 5).alias("weekend_indr"),
    ]
