"""Time series over stored daily bars: returns, longer bars, splits, trading days and risk.

Each starts from one row per symbol and day, so days stored twice never count twice, and that
aggregation is combined before its shuffle. Windows run over the days of one symbol, or over the
days of the calendar, both of which stay small however much is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A day-to-day change of close over adjusted close beyond this is a split; smaller ones are dividends.
SPLIT_STEP = 1.2
#: Share of active symbols that must have traded on an open day, and the fewest active ones that tell.
OPEN_SHARE, LEAST_ACTIVE = 0.1, 5
#: Trading days by which daily volatility becomes yearly.
YEAR_DAYS = 252


def finite(value: Column | str) -> Column:
    """The number where it is finite, else NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def positive(column: str) -> Column:
    return F.when(F.col(column) > 0, finite(column))


def by_date(*extra: str) -> Window:
    return Window.partitionBy("symbol_id", *extra).orderBy("date_actual")


# ---------------------------------------------------------------- returns
def returns(prices: DataFrame) -> DataFrame:
    """Simple and log return of each close over the symbol's nearest earlier one.

    Only finite positive closes count, the greatest of a day; days without one are skipped,
    and a symbol's first close has no row.
    """
    closes = prices.groupBy("symbol_id", "date_actual").agg(F.max(positive("close")).alias("close")).filter("close is not null")
    before = F.lag(F.struct("date_actual", "close")).over(by_date())
    ratio = F.col("close") / F.col("before.close")
    return closes.withColumn("before", before).filter("before is not null").select(
        "symbol_id", "date_actual", F.col("before.date_actual").alias("previous_date"), "close",
        (ratio - 1).alias("simple_return"), F.ln(ratio).alias("log_return"))


# ---------------------------------------------------------------- longer bars
def calendar_periods(day: Column) -> Column:
    """The week, month, quarter and year of a day, each with its first and last day."""
    def period(name: str, end) -> Column:
        start = F.trunc(day, name)
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"), end(start).alias("period_end"))

    return F.array(
        period("week", lambda start: F.date_add(start, 6)), period("month", F.last_day),
        period("quarter", lambda start: F.date_sub(F.add_months(start, 3), 1)),
        period("year", lambda start: F.date_sub(F.add_months(start, 12), 1)))


def periodic_bars(prices: DataFrame) -> DataFrame:
    """Bars of weeks, months, quarters and years, all from one pass over the stored days.

    A day stored twice counts once, with the greatest of each value (the smallest low).
    NULL and NaN are skipped column by column.
    """
    def known(column: str) -> Column:
        return F.when(~F.isnan(column), F.col(column))

    days = prices.groupBy("symbol_id", "date_actual").agg(
        *[F.max(known(c)).alias(c) for c in ("open", "high", "close", "adj_close", "volume")], F.min(known("low")).alias("low"))

    def when_known(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("date_actual"))

    return (
        days.withColumn("p", F.explode(calendar_periods(F.col("date_actual"))))
        .groupBy("symbol_id", "p.period", "p.period_start", "p.period_end").agg(
            F.count("*").alias("trading_days"), F.min_by("open", when_known("open")).alias("open"),
            F.max("high").alias("high"), F.min("low").alias("low"),
            *[F.max_by(c, when_known(c)).alias(c) for c in ("close", "adj_close")], F.sum("volume").alias("volume")))


# ---------------------------------------------------------------- splits
def split_adjusted(prices: DataFrame) -> DataFrame:
    """Closes on the scale of each symbol's newest one, with splits taken out and dividends left in.

    A split shows as a jump of close over adjusted close from one counting day to the next. Days
    need a finite positive close and adjusted close; the greatest pair of a day counts.
    """
    days = (prices.filter(positive("close").isNotNull() & positive("adj_close").isNotNull())
            .groupBy("symbol_id", "date_actual").agg(F.max(F.struct("close", "adj_close")).alias("v")))
    ratio = F.col("v.close") / F.col("v.adj_close")
    step = F.col("before") / F.col("ratio")
    split = F.when((step > SPLIT_STEP) | (step < 1 / SPLIT_STEP), step).otherwise(1.0)
    later = Window.partitionBy("symbol_id").orderBy(F.desc("date_actual")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.select("symbol_id", "date_actual", "v.close", ratio.alias("ratio"))
        .withColumn("before", F.lag("ratio").over(by_date())).withColumn("split", split)
        .withColumn("split_factor", F.coalesce(F.product("split").over(later), F.lit(1.0)))
        .select("symbol_id", "date_actual", "close", "split", "split_factor", (F.col("close") / F.col("split_factor")).alias("split_close")))


# ---------------------------------------------------------------- months
def month_ends(closes: DataFrame, *columns: str) -> DataFrame:
    """Each symbol's latest row of a calendar month, with the row of the month just before or after
    as ``previous`` and ``following`` (NULL where that month has none)."""
    month = F.trunc("date_actual", "month")
    ends = closes.groupBy("symbol_id", month.alias("month")).agg(F.max(F.struct("date_actual", *columns)).alias("end"))
    order = Window.partitionBy("symbol_id").orderBy("month")
    near = F.struct("month", "end")
    return (
        ends.withColumn("a", F.lag(near).over(order)).withColumn("b", F.lead(near).over(order))
        .select("symbol_id", "month", "end",
                F.when(F.col("a.month") == F.add_months("month", -1), F.col("a.end")).alias("previous"),
                F.when(F.col("b.month") == F.add_months("month", 1), F.col("b.end")).alias("following")))


def sector_returns(registry: DataFrame, profiles: DataFrame, prices: DataFrame) -> DataFrame:
    """Per sector and month: registered companies with a return, those that rose, and the mean return."""
    closes = prices.filter(positive("close").isNotNull()).select("symbol_id", "date_actual", "close")
    change = F.col("end.close") / F.col("previous.close") - 1
    sectors = registry.select(F.col("id").alias("symbol_id")).join(
        profiles.select(F.col("id").alias("symbol_id"), "sector"), "symbol_id", "left")
    return (
        month_ends(closes, "close").filter("previous is not null")
        .select("symbol_id", "month", change.alias("change")).join(sectors, "symbol_id")
        .groupBy("sector", "month").agg(
            F.count("*").alias("companies"), F.count_if(F.col("change") > 0).alias("advancing"), F.avg("change").alias("mean_return")))


# ---------------------------------------------------------------- trading days
def trading_days(prices: DataFrame) -> DataFrame:
    """For each weekday on which a symbol is active: whether the market was open, and how many bars are missing.

    A symbol is active from its first to its last stored day. Symbols vote: a weekday
    without bars of nearly all active ones was a holiday.
    """
    spans = prices.groupBy("symbol_id").agg(F.min("date_actual").alias("first"), F.max("date_actual").alias("last"))
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))).alias("c")).groupBy("c.day").agg(F.sum("c.change").alias("change"))
    days = spans.agg(F.min("first").alias("a"), F.max("last").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    traded = prices.select("symbol_id", "date_actual").distinct().groupBy(F.col("date_actual").alias("day")).agg(F.count("*").alias("traded"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day of the calendar
    traded_or_none = F.coalesce("traded", F.lit(0))
    kind = (F.when(F.col("traded") > F.col("active") * OPEN_SHARE, "open")
            .when(F.col("active") >= LEAST_ACTIVE, "closed").otherwise("unknown"))
    return (
        days.join(changes, "day", "left").withColumn("active", F.sum(F.coalesce("change", F.lit(0))).over(so_far))
        .filter((F.weekday("day") < 5) & (F.col("active") > 0)).join(traded, "day", "left")
        .select(F.col("day").alias("date_actual"), "active", traded_or_none.alias("traded")).withColumn("day_type", kind)
        .withColumn("gaps", F.when(F.col("day_type") == "open", F.col("active") - F.col("traded")).otherwise(F.lit(0)).cast("long")))


# ---------------------------------------------------------------- risk
def yearly_risk(prices: DataFrame) -> DataFrame:
    """Volatility, sensitivity to the market and deepest fall of each symbol and year, by split-adjusted closes.

    The market's return of a day is the mean of all symbols' returns. Years with fewer than two returns have no row.
    """
    change = F.ln(F.col("split_close") / F.lag("split_close").over(by_date()))
    year = F.year("date_actual").alias("year")
    days = split_adjusted(prices).select("symbol_id", "date_actual", "split_close", year, change.alias("change"))
    fall = 1 - F.col("split_close") / F.max("split_close").over(by_date("year"))
    market = days.groupBy("date_actual").agg(F.avg("change").alias("market"))
    both = F.when(F.col("change").isNotNull(), F.col("market"))
    return (
        days.withColumn("fall", fall).join(market, "date_actual")
        .groupBy("symbol_id", "year").agg(
            F.count("change").alias("returns"), (F.stddev_samp("change") * YEAR_DAYS ** 0.5).alias("volatility"),
            F.when(F.min(both) < F.max(both), F.covar_pop("change", both) / F.var_pop(both)).alias("beta"),
            F.max("fall").alias("max_drawdown"))
        .filter(F.col("returns") >= 2))
