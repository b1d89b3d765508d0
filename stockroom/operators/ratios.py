"""Financial ratios from the stored quarterly statements.

Income-statement and cash-flow figures are flows over a period; balance-sheet
figures are levels at its end. Quarterly ratios use one quarter's flows;
trailing-twelve-month (TTM) ratios sum the flows of the latest four quarters,
and annual ratios sum the four quarters whose period ends fall in one year.
Levels always come from the last period end in the span.

Stored rows that share a key are copies, so each table is de-duplicated first.
The rolling sums run over a window per symbol ordered by period end; a symbol
has at most a few hundred quarters, so each window partition stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Flows summed over a span (income statement and cash-flow statement).
FLOWS = [
    "revenue", "gross_profit", "operating_income", "net_income", "ebitda",
    "operating_cash_flow", "capital_expenditure", "free_cash_flow", "dividends_paid",
    "interest_expense",
]
# Levels taken at the span's last period end (balance sheet).
LEVELS = [
    "total_assets", "total_current_assets", "total_current_liabilities", "total_liabilities",
    "total_stockholders_equity", "total_debt", "cash_and_cash_equivalents", "inventory",
]

RATIO_NAMES = [
    "gross_margin", "operating_margin", "net_margin", "ebitda_margin", "free_cash_flow_margin",
    "return_on_assets", "return_on_equity", "asset_turnover", "current_ratio", "quick_ratio",
    "debt_to_equity", "debt_to_assets", "cash_conversion", "interest_coverage", "payout_ratio",
]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or the denominator is zero."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def quarter_figures(income: DataFrame, balance: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """One row per (symbol_id, date_id) stored in any statement table, with the
    flows and levels the ratios use (NULL where a statement is missing)."""
    inc = income.select("symbol_id", "date_id", "date_actual", "revenue", "gross_profit",
                        "operating_income", "net_income", "ebitda", "interest_expense").distinct()
    bal = balance.select("symbol_id", "date_id", F.col("date_actual").alias("b_date"),
                         *LEVELS).distinct()
    cf = cash_flow.select("symbol_id", "date_id", F.col("date_actual").alias("c_date"),
                          "operating_cash_flow", "capital_expenditure", "free_cash_flow",
                          "dividends_paid").distinct()
    j = inc.join(bal, ["symbol_id", "date_id"], "full").join(cf, ["symbol_id", "date_id"], "full")
    return j.withColumn("date_actual", F.coalesce("date_actual", "b_date", "c_date")).drop(
        "b_date", "c_date")


def ratio_columns() -> list[Column]:
    """The ratio expressions, over columns named as in ``FLOWS`` and ``LEVELS``."""
    c = F.col
    return [
        ratio(c("gross_profit"), c("revenue")).alias("gross_margin"),
        ratio(c("operating_income"), c("revenue")).alias("operating_margin"),
        ratio(c("net_income"), c("revenue")).alias("net_margin"),
        ratio(c("ebitda"), c("revenue")).alias("ebitda_margin"),
        ratio(c("free_cash_flow"), c("revenue")).alias("free_cash_flow_margin"),
        ratio(c("net_income"), c("total_assets")).alias("return_on_assets"),
        ratio(c("net_income"), c("total_stockholders_equity")).alias("return_on_equity"),
        ratio(c("revenue"), c("total_assets")).alias("asset_turnover"),
        ratio(c("total_current_assets"), c("total_current_liabilities")).alias("current_ratio"),
        ratio(c("total_current_assets") - F.coalesce(c("inventory"), F.lit(0)),
              c("total_current_liabilities")).alias("quick_ratio"),
        ratio(c("total_debt"), c("total_stockholders_equity")).alias("debt_to_equity"),
        ratio(c("total_liabilities"), c("total_assets")).alias("debt_to_assets"),
        ratio(c("operating_cash_flow"), c("net_income")).alias("cash_conversion"),
        ratio(c("operating_income"), c("interest_expense")).alias("interest_coverage"),
        ratio(-c("dividends_paid"), c("net_income")).alias("payout_ratio"),
    ]


def quarterly_ratios(figures: DataFrame, registry: DataFrame) -> DataFrame:
    """Ratios of each stored fiscal quarter: ``symbol_id, symbol, date_id, date_actual, ...``."""
    reg = registry.select(F.col("id").alias("symbol_id"), "symbol").dropDuplicates(["symbol_id"])
    return figures.join(reg, "symbol_id", "left").select(
        "symbol_id", "symbol", "date_id", "date_actual", *ratio_columns())


def ttm_ratios(figures: DataFrame, registry: DataFrame) -> DataFrame:
    """Trailing-twelve-month ratios per symbol and period end.

    Flows are summed over the period and the three before it, provided the four
    period ends span less than a year (about 12 months of quarters); otherwise
    the TTM figures are NULL, as is one that a quarter lacks. ``quarters`` tells how many periods were summed.
    """
    w = Window.partitionBy("symbol_id").orderBy("date_actual").rowsBetween(-3, 0)
    first = F.min("date_actual").over(w)
    n = F.count(F.lit(1)).over(w)
    complete = (n == 4) & (F.months_between(F.col("date_actual"), first) <= 10)
    rolled = figures.select(
        "symbol_id", "date_id", "date_actual", *LEVELS,
        *[F.when(complete & (F.count(f).over(w) == 4), F.sum(f).over(w)).alias(f) for f in FLOWS],
        n.cast("int").alias("quarters"),
    )
    reg = registry.select(F.col("id").alias("symbol_id"), "symbol").dropDuplicates(["symbol_id"])
    return rolled.join(reg, "symbol_id", "left").select(
        "symbol_id", "symbol", "date_id", "date_actual", "quarters", *ratio_columns())


def annual_ratios(figures: DataFrame, registry: DataFrame) -> DataFrame:
    """Ratios per symbol and fiscal year, the year being that of the period end.

    Flows are the sum of the year's quarters (NULL unless all four have the figure);
    levels are those of the year's last period end.
    """
    fy = figures.withColumn("fiscal_year", F.year("date_actual"))
    agg = fy.groupBy("symbol_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.max("date_actual").alias("date_actual"),
        F.max_by(F.struct(*LEVELS), "date_actual").alias("lv"),
        *[F.when(F.count(f) == 4, F.sum(f)).alias(f) for f in FLOWS],
    )
    full = F.col("quarters") == 4
    year = agg.select(
        "symbol_id", "fiscal_year", "date_actual", F.col("quarters").cast("int"),
        *[F.col(f"lv.{lv}").alias(lv) for lv in LEVELS],
        *[F.when(full, F.col(f)).alias(f) for f in FLOWS],
    )
    reg = registry.select(F.col("id").alias("symbol_id"), "symbol").dropDuplicates(["symbol_id"])
    return year.join(reg, "symbol_id", "left").select(
        "symbol_id", "symbol", "fiscal_year", "date_actual", "quarters", *ratio_columns())
