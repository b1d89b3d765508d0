"""Declared schemas of the warehouse tables and of the inputs the loaders read.

Every stored table has a fixed schema here; loaders conform their output to it
before writing, and readers apply it so that a missing table reads as empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Symbol registry: surrogate id, ticker as the feed spells it, registration time.
ALL_SYMBOLS = struct(("id", LONG), ("symbol", STRING), ("load_date", TS_NTZ))

# Company profile snapshot: registry id and symbol, then the provider's profile
# fields in snake_case, in the provider's order.
PROFILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("price", DOUBLE), ("beta", DOUBLE), ("vol_avg", LONG), ("mkt_cap", LONG),
    ("last_div", DOUBLE), ("range", STRING), ("changes", DOUBLE), ("company_name", STRING),
    ("currency", STRING), ("cik", STRING), ("isin", STRING), ("cusip", STRING),
    ("exchange", STRING), ("exchange_short_name", STRING), ("industry", STRING),
    ("website", STRING), ("description", STRING), ("ceo", STRING), ("sector", STRING),
    ("country", STRING), ("full_time_employees", STRING), ("phone", STRING),
    ("address", STRING), ("city", STRING), ("state", STRING), ("zip", STRING),
    ("dcf_diff", DOUBLE), ("dcf", DOUBLE), ("image", STRING), ("ipo_date", STRING),
    ("default_image", BOOL), ("is_etf", BOOL), ("is_actively_trading", BOOL),
    ("is_adr", BOOL), ("is_fund", BOOL),
]
DIM_STOCK_PROFILE = struct(("id", LONG), ("symbol", STRING), *PROFILE_FIELDS)

# Daily bars: key, date, then the provider's bar measures as doubles.
PRICE_MEASURES = [
    "open", "high", "low", "close", "adj_close", "volume", "unadjusted_volume",
    "change", "change_percent", "vwap", "change_over_time",
]
FACT_PRICE_HISTORY = struct(
    ("symbol_id", LONG), ("date_id", LONG), ("date_actual", DATE),
    *[(m, DOUBLE) for m in PRICE_MEASURES],
)

# Header and trailer columns shared by the three quarterly statement tables.
STATEMENT_HEADER: list[tuple[str, T.DataType]] = [
    ("symbol_id", LONG), ("date_id", LONG), ("symbol", STRING), ("date_actual", DATE),
    ("reported_currency", STRING), ("cik", STRING), ("filling_date", STRING),
    ("accepted_date", STRING),
]
STATEMENT_TRAILER: list[tuple[str, T.DataType]] = [("link", STRING), ("final_link", STRING)]

# Income statement measures, in table order; ratios and per-share figures are doubles.
INCOME_MEASURES: list[tuple[str, T.DataType]] = [
    ("revenue", LONG), ("cost_of_revenue", LONG), ("gross_profit", LONG),
    ("gross_profit_ratio", DOUBLE), ("research_and_development_expenses", LONG),
    ("general_and_administrative_expenses", LONG), ("selling_and_marketing_expenses", LONG),
    ("selling_general_and_administrative_expenses", LONG), ("other_expenses", LONG),
    ("operating_expenses", LONG), ("cost_and_expenses", LONG), ("interest_income", LONG),
    ("interest_expense", LONG), ("depreciation_and_amortization", LONG), ("ebitda", LONG),
    ("ebitdaratio", DOUBLE), ("operating_income", LONG), ("operating_income_ratio", DOUBLE),
    ("total_other_income_expenses_net", LONG), ("income_before_tax", LONG),
    ("income_before_tax_ratio", DOUBLE), ("income_tax_expense", LONG), ("net_income", LONG),
    ("net_income_ratio", DOUBLE), ("eps", DOUBLE), ("epsdiluted", DOUBLE),
    ("weighted_average_shs_out", LONG), ("weighted_average_shs_out_dil", LONG),
]

# Balance sheet measures, in table order; all whole numbers.
BALANCE_MEASURES: list[tuple[str, T.DataType]] = [(n, LONG) for n in [
    "cash_and_cash_equivalents", "short_term_investments", "cash_and_short_term_investments",
    "net_receivables", "inventory", "other_current_assets", "total_current_assets",
    "property_plant_equipment_net", "goodwill", "intangible_assets",
    "goodwill_and_intangible_assets", "long_term_investments", "tax_assets",
    "other_non_current_assets", "total_non_current_assets", "other_assets", "total_assets",
    "account_payables", "short_term_debt", "tax_payables", "deferred_revenue",
    "other_current_liabilities", "total_current_liabilities", "long_term_debt",
    "deferred_revenue_non_current", "deferred_tax_liabilities_non_current",
    "other_non_current_liabilities", "total_non_current_liabilities", "other_liabilities",
    "capital_lease_obligations", "total_liabilities", "preferred_stock", "common_stock",
    "retained_earnings", "accumulated_other_comprehensive_income_loss",
    "othertotal_stockholders_equity", "total_stockholders_equity", "total_equity",
    "total_liabilities_and_stockholders_equity", "minority_interest",
    "total_liabilities_and_total_equity", "total_investments", "total_debt", "net_debt",
]]

# Cash-flow statement measures, in table order; all whole numbers.
CASH_FLOW_MEASURES: list[tuple[str, T.DataType]] = [(n, LONG) for n in [
    "net_income", "depreciation_and_amortization", "deferred_income_tax",
    "stock_based_compensation", "change_in_working_capital", "accounts_receivables",
    "inventory", "accounts_payables", "other_working_capital", "other_non_cash_items",
    "net_cash_provided_by_operating_activities", "investments_in_property_plant_and_equipment",
    "acquisitions_net", "purchases_of_investments", "sales_maturities_of_investments",
    "other_investing_activites", "net_cash_used_for_investing_activites", "debt_repayment",
    "common_stock_issued", "common_stock_repurchased", "dividends_paid",
    "other_financing_activites", "net_cash_used_provided_by_financing_activities",
    "effect_of_forex_changes_on_cash", "net_change_in_cash", "cash_at_end_of_period",
    "cash_at_beginning_of_period", "operating_cash_flow", "capital_expenditure",
    "free_cash_flow",
]]


def statement_schema(measures: list[tuple[str, T.DataType]]) -> T.StructType:
    """Stored schema of a statement table with the given measures."""
    return struct(*STATEMENT_HEADER, *measures, *STATEMENT_TRAILER)


FACT_INCOME_STATEMENT = statement_schema(INCOME_MEASURES)
FACT_BALANCE_SHEET = statement_schema(BALANCE_MEASURES)
FACT_CASH_FLOW_STATEMENT = statement_schema(CASH_FLOW_MEASURES)


class StatementKind:
    """One quarterly statement kind: provider endpoint, stored table and measures."""

    def __init__(self, endpoint: str, table: str, measures: list[tuple[str, T.DataType]]):
        self.endpoint = endpoint
        self.table = table
        self.measures = measures
        self.schema = statement_schema(measures)

    @property
    def measure_names(self) -> list[str]:
        return [n for n, _ in self.measures]

    def __repr__(self) -> str:
        return f"StatementKind({self.endpoint!r}, {self.table!r})"


INCOME = StatementKind("income-statement", "fact_income_statement", INCOME_MEASURES)
BALANCE = StatementKind("balance-sheet-statement", "fact_balance_sheet", BALANCE_MEASURES)
CASH_FLOW = StatementKind("cash-flow-statement", "fact_cash_flow_statement", CASH_FLOW_MEASURES)
STATEMENT_KINDS = [INCOME, BALANCE, CASH_FLOW]
KIND_BY_ENDPOINT = {k.endpoint: k for k in STATEMENT_KINDS}
KIND_BY_TABLE = {k.table: k for k in STATEMENT_KINDS}

# Calendar dimension, one row per day; every column is declared NOT NULL.
DIM_DATE = T.StructType([T.StructField(n, t, False) for n, t in [
    ("date_dim_id", INT), ("date_actual", DATE), ("epoch", LONG), ("day_suffix", STRING),
    ("day_name", STRING), ("day_of_week", INT), ("day_of_month", INT),
    ("day_of_quarter", INT), ("day_of_year", INT), ("week_of_month", INT),
    ("week_of_year", INT), ("week_of_year_iso", STRING), ("month_actual", INT),
    ("month_name", STRING), ("month_name_abbreviated", STRING), ("quarter_actual", INT),
    ("quarter_name", STRING), ("year_actual", INT), ("first_day_of_week", DATE),
    ("last_day_of_week", DATE), ("first_day_of_month", DATE), ("last_day_of_month", DATE),
    ("first_day_of_quarter", DATE), ("last_day_of_quarter", DATE),
    ("first_day_of_year", DATE), ("last_day_of_year", DATE), ("mmyyyy", STRING),
    ("mmddyyyy", STRING), ("weekend_indr", BOOL),
]])

# Declared maximum lengths of the calendar's text columns (VARCHAR/CHAR sizes).
DIM_DATE_LABEL_LENGTHS = {
    "day_suffix": 4, "day_name": 9, "week_of_year_iso": 10, "month_name": 9,
    "month_name_abbreviated": 3, "quarter_name": 9, "mmyyyy": 6, "mmddyyyy": 10,
}

# Long-form macroeconomic series.
ECONOMIC_DATA = struct(("metric", STRING), ("date", DATE), ("value", DOUBLE))

# Raw macro observations with their publication (vintage) date.
MACRO_OBSERVATIONS = struct(
    ("series_id", STRING), ("date", DATE), ("value", DOUBLE), ("realtime_start", DATE),
)

# Metric names of the eight catalogued macro series, keyed by their series id.
# The label 'initail_claims' keeps the original spelling on purpose.
MACRO_CATALOG: list[tuple[str, str]] = [
    ("man_hours", "AWHAEMAN"),
    ("initail_claims", "ICSA"),
    ("new_manufacturing_orders", "DGORDER"),
    ("new_orders_capgoods", "ANDENO"),
    ("residential_permits", "PERMIT"),
    ("money_supply", "WM2NS"),
    ("int_rate_spread", "T10Y2Y"),
    ("cons_sentiment", "UMCSENT"),
]

# Landed provider responses, one row per record (or one row per unparsed body).
LANDED_RECORDS = struct(
    ("batch_id", STRING), ("endpoint", STRING), ("key", STRING), ("symbol_id", LONG),
    ("seq", LONG), ("record", STRING), ("error", STRING), ("fetched_at", TS),
)

# Provider endpoints, as they appear in the landing table.
FEED_ENDPOINT = "sp500_constituent"
PROFILE_ENDPOINT = "profile"
PRICE_ENDPOINT = "historical-price-full"
DATED_ENDPOINTS = [PRICE_ENDPOINT] + [k.endpoint for k in STATEMENT_KINDS]

# Stored warehouse tables and their declared schemas.
TABLES: dict[str, T.StructType] = {
    "all_symbols": ALL_SYMBOLS,
    "dim_stock_profile": DIM_STOCK_PROFILE,
    "fact_price_history": FACT_PRICE_HISTORY,
    "fact_income_statement": FACT_INCOME_STATEMENT,
    "fact_balance_sheet": FACT_BALANCE_SHEET,
    "fact_cash_flow_statement": FACT_CASH_FLOW_STATEMENT,
    "dim_date": DIM_DATE,
    "economic_data": ECONOMIC_DATA,
}

# Raw inputs the loaders read next to the stored tables.
INPUTS: dict[str, T.StructType] = {
    "landed_records": LANDED_RECORDS,
    "macro_observations": MACRO_OBSERVATIONS,
}

# Primary keys of the stored tables (not enforced by Parquet; checked before writes).
KEYS: dict[str, list[str]] = {
    "all_symbols": ["id"],
    "dim_stock_profile": ["id"],
    "fact_price_history": ["symbol_id", "date_id"],
    "fact_income_statement": ["symbol_id", "date_id"],
    "fact_balance_sheet": ["symbol_id", "date_id"],
    "fact_cash_flow_statement": ["symbol_id", "date_id"],
    "dim_date": ["date_dim_id"],
    "economic_data": ["metric", "date"],
}

FACT_TABLES = ["fact_price_history"] + [k.table for k in STATEMENT_KINDS]

# Column of each table that refers to a registered symbol id.
SYMBOL_REF: dict[str, str] = {
    "dim_stock_profile": "id",
    "fact_price_history": "symbol_id",
    "fact_income_statement": "symbol_id",
    "fact_balance_sheet": "symbol_id",
    "fact_cash_flow_statement": "symbol_id",
}
