"""Research jobs over the stored tables: fundamentals without look-ahead, longer bars, sectors, risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom import schemas
from stockroom.operators import as_of, history, price_series, registry
from stockroom.plans.common import batch_status, open_warehouse
from stockroom.sources.landing import current_records


def _prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).read("fact_price_history")


def price_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily simple and log returns of every symbol in the stored price history."""
    return price_series.returns(_prices(spark, source_dir))


def periodic_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars of every stored symbol."""
    return price_series.periodic_bars(_prices(spark, source_dir))


def split_adjusted_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closes that stay comparable across stock splits, with each split found."""
    return price_series.split_adjusted(_prices(spark, source_dir))


def yearly_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volatility, market sensitivity and deepest fall of every symbol and year."""
    return price_series.yearly_risk(_prices(spark, source_dir))


def trading_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays on which the market was open or closed, with missing bars; written as a table."""
    wh = open_warehouse(spark, source_dir)
    days = price_series.trading_days(wh.read("fact_price_history"))
    wh.tables["trading_calendar"] = days.schema
    return wh.replace("trading_calendar", days)


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that each profile field had, with the batches it held in; written as a table."""
    wh = open_warehouse(spark, source_dir)
    landed = wh.read("landed_records")
    status = batch_status(landed, None, [schemas.PROFILE_ENDPOINT])
    answers = history.profile_answers(wh.read("all_symbols"), status, current_records(landed, status, schemas.PROFILE_ENDPOINT))
    intervals = history.field_intervals(answers)
    wh.tables["profile_history"] = intervals.schema
    return wh.replace("profile_history", intervals)


def company_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company behind every registered id, as several ids may stand for one after a ticker change."""
    wh = open_warehouse(spark, source_dir)
    return registry.company_groups(wh.read("all_symbols"), wh.read("dim_stock_profile"),
                                   [wh.read(kind.table) for kind in schemas.STATEMENT_KINDS])


def sector_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly price return of each sector's registered companies."""
    wh = open_warehouse(spark, source_dir)
    return price_series.sector_returns(wh.read("all_symbols"), wh.read("dim_stock_profile"), wh.read("fact_price_history"))


def point_in_time_fundamentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trading day of a registered symbol with the statement figures that were public before it."""
    wh = open_warehouse(spark, source_dir)
    return as_of.fundamentals(*[wh.read(t) for t in (
        "all_symbols", "fact_price_history", "fact_income_statement", "fact_balance_sheet", "fact_cash_flow_statement")])


def value_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's return of companies in five groups, from dear to cheap against their published earnings."""
    wh = open_warehouse(spark, source_dir)
    closes = price_series.split_adjusted(wh.read("fact_price_history"))
    return as_of.value_buckets(wh.read("all_symbols"), closes, wh.read("fact_income_statement"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Returns over the nearest earlier finite positive close.
PRICE_RETURNS_SQL = """
WITH c AS (
  SELECT symbol_id, date_actual, max(close) AS close FROM fact_price_history
  WHERE isfinite(close) AND close > 0 GROUP BY ALL
)
SELECT symbol_id, date_actual, lag(date_actual) OVER w AS previous_date, close,
       close / lag(close) OVER w - 1 AS simple_return, ln(close / lag(close) OVER w) AS log_return
FROM c WINDOW w AS (PARTITION BY symbol_id ORDER BY date_actual) QUALIFY previous_date IS NOT NULL
"""

# Bars of each calendar period, one scan for each kind of period.
PERIODIC_PRICE_BARS_SQL = "WITH d AS (" + """
  SELECT symbol_id, date_actual, max(open) FILTER (NOT isnan(open)) AS open, max(high) FILTER (NOT isnan(high)) AS high,
         min(low) FILTER (NOT isnan(low)) AS low, max(close) FILTER (NOT isnan(close)) AS close,
         max(adj_close) FILTER (NOT isnan(adj_close)) AS adj_close, max(volume) FILTER (NOT isnan(volume)) AS volume
  FROM fact_price_history GROUP BY ALL
)""" + "\nUNION ALL".join(f"""
SELECT symbol_id, '{period}' AS period, CAST(date_trunc('{period}', date_actual) AS DATE) AS period_start,
       CAST(period_start + INTERVAL 1 {period} - INTERVAL 1 DAY AS DATE) AS period_end, count(*) AS trading_days,
       arg_min(open, date_actual) AS open, max(high) AS high, min(low) AS low, arg_max(close, date_actual) AS close,
       arg_max(adj_close, date_actual) AS adj_close, sum(volume) AS volume
FROM d GROUP BY symbol_id, period_start""" for period in ("week", "month", "quarter", "year"))

# Splits found by jumps of close over adjusted close, multiplied over all later days.
SPLIT_ADJUSTED_PRICES_SQL = """
WITH d AS (
  SELECT symbol_id, date_actual, close, close / adj_close AS ratio FROM fact_price_history
  WHERE isfinite(close) AND isfinite(adj_close) AND close > 0 AND adj_close > 0
  QUALIFY row_number() OVER (PARTITION BY symbol_id, date_actual ORDER BY close DESC, adj_close DESC) = 1
), s AS (
  SELECT *, lag(ratio) OVER (PARTITION BY symbol_id ORDER BY date_actual) / ratio AS step FROM d
), j AS (
  SELECT *, CASE WHEN step > 1.2 OR step < 1 / 1.2 THEN step ELSE 1.0::DOUBLE END AS split FROM s
), f AS (
  SELECT *, coalesce(exp(sum(ln(split)) OVER (PARTITION BY symbol_id ORDER BY date_actual
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)), 1.0) AS split_factor FROM j
)
SELECT symbol_id, date_actual, close, split, split_factor, close / split_factor AS split_close FROM f
"""

# Active and traded symbols of each weekday, counted by joining days with the symbols' spans.
TRADING_CALENDAR_SQL = """
WITH s AS (SELECT symbol_id, min(date_actual) AS a, max(date_actual) AS b FROM fact_price_history GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(a) FROM s), (SELECT max(b) FROM s), INTERVAL 1 DAY)) AS DATE) AS date_actual),
active AS (SELECT date_actual, count(*) AS active FROM days JOIN s ON date_actual BETWEEN a AND b WHERE isodow(date_actual) < 6 GROUP BY ALL),
traded AS (SELECT date_actual, count(DISTINCT symbol_id) AS traded FROM fact_price_history GROUP BY ALL),
both_counts AS (SELECT date_actual, active, coalesce(traded, 0) AS traded FROM active LEFT JOIN traded USING (date_actual))
SELECT *, CASE WHEN traded > active / 10 THEN 'open' WHEN active >= 5 THEN 'closed' ELSE 'unknown' END AS day_type,
       CASE WHEN traded > active / 10 THEN active - traded ELSE 0 END AS gaps
FROM both_counts
"""

# Mean month-end to month-end return of each sector.
SECTOR_PERFORMANCE_SQL = """
WITH m AS (
  SELECT symbol_id, CAST(date_trunc('month', date_actual) AS DATE) AS month, date_actual, close FROM fact_price_history
  WHERE isfinite(close) AND close > 0 AND symbol_id IN (SELECT id FROM all_symbols)
  QUALIFY row_number() OVER (PARTITION BY symbol_id, month ORDER BY date_actual DESC, close DESC) = 1
), r AS (
  SELECT n.symbol_id, n.month, n.close / o.close - 1 AS change
  FROM m n JOIN m o ON n.symbol_id = o.symbol_id AND o.month = n.month - INTERVAL 1 MONTH
)
SELECT sector, month, count(*) AS companies, count(*) FILTER (change > 0) AS advancing, avg(change) AS mean_return
FROM r LEFT JOIN dim_stock_profile p ON p.id = r.symbol_id GROUP BY sector, month
"""

# The newest statement accepted before each day, looked up day by day.
POINT_IN_TIME_FUNDAMENTALS_SQL = """
WITH d AS (
  SELECT symbol_id, date_actual, max(close) FILTER (isfinite(close)) AS close FROM fact_price_history
  WHERE symbol_id IN (SELECT id FROM all_symbols) GROUP BY ALL
)
""" + "SELECT d.symbol_id, d.date_actual, close, close * i.weighted_average_shs_out AS market_cap," + """
       i.date_id AS income_date_id, i.revenue, i.net_income, i.epsdiluted, b.date_id AS balance_date_id, b.total_assets,
       b.total_stockholders_equity, c.date_id AS cash_flow_date_id, c.free_cash_flow
FROM d""" + "".join(f"""
LEFT JOIN LATERAL (
  SELECT * FROM {table} f
  WHERE f.symbol_id = d.symbol_id AND TRY_CAST(accepted_date[:10] AS DATE) < d.date_actual
  ORDER BY date_id DESC LIMIT 1) {name} ON true""" for name, table in (
      ("i", "fact_income_statement"), ("b", "fact_balance_sheet"), ("c", "fact_cash_flow_statement")))

# Yearly risk from the split-adjusted closes above.
YEARLY_RISK_SQL = f"""
WITH p AS ({SPLIT_ADJUSTED_PRICES_SQL}), r AS (
  SELECT symbol_id, date_actual, split_close, year(date_actual) AS y,
         ln(split_close / lag(split_close) OVER (PARTITION BY symbol_id ORDER BY date_actual)) AS change
  FROM p
), m AS (SELECT date_actual, avg(change) AS market FROM r GROUP BY ALL), j AS (
  SELECT *, 1 - split_close / max(split_close) OVER (PARTITION BY symbol_id, y ORDER BY date_actual) AS fall
  FROM r JOIN m USING (date_actual)
)
SELECT symbol_id, CAST(y AS INTEGER) AS year, count(change) AS returns, stddev_samp(change) * sqrt(252) AS volatility,
       CASE WHEN min(market) FILTER (change IS NOT NULL) < max(market) FILTER (change IS NOT NULL)
            THEN covar_pop(change, market) / var_pop(market) FILTER (change IS NOT NULL) END AS beta,
       max(fall) AS max_drawdown
FROM j GROUP BY symbol_id, y HAVING count(change) >= 2
"""

# Companies ranked by published earnings over price at each month's end.
VALUE_BACKTEST_SQL = f"""
WITH m AS (
  SELECT *, CAST(date_trunc('month', date_actual) AS DATE) AS month FROM ({SPLIT_ADJUSTED_PRICES_SQL})
  WHERE symbol_id IN (SELECT id FROM all_symbols)
  QUALIFY row_number() OVER (PARTITION BY symbol_id, month ORDER BY date_actual DESC) = 1
), s AS (
  SELECT n.symbol_id, n.month, o.split_close / n.split_close - 1 AS next_return,
         (SELECT epsdiluted FROM fact_income_statement f
          WHERE f.symbol_id = n.symbol_id AND TRY_CAST(accepted_date[:10] AS DATE) < n.date_actual
          ORDER BY date_id DESC LIMIT 1) / n.close AS signal
  FROM m n JOIN m o ON n.symbol_id = o.symbol_id AND o.month = n.month + INTERVAL 1 MONTH
), b AS (
  SELECT *, CAST(floor((row_number() OVER (PARTITION BY month ORDER BY signal, symbol_id) - 1) * 5
                       / count(*) OVER (PARTITION BY month)) + 1 AS INTEGER) AS bucket
  FROM s WHERE isfinite(signal)
)
SELECT month, bucket, count(*) AS companies, avg(signal) AS mean_signal, avg(next_return) AS mean_next_return
FROM b GROUP BY month, bucket
"""

# Ids reachable through shared identifiers, found by walking from every id.
COMPANY_GROUPS_SQL = """
WITH RECURSIVE held AS (
  SELECT id, 'symbol' AS name, symbol AS value FROM all_symbols WHERE symbol <> ''
  UNION SELECT id, 'isin', isin FROM dim_stock_profile WHERE isin <> '' AND id IN (SELECT id FROM all_symbols)
  UNION SELECT id, 'cik', ltrim(cik, '0') FROM (
    SELECT id, cik FROM dim_stock_profile
    UNION SELECT symbol_id, cik FROM fact_income_statement
    UNION SELECT symbol_id, cik FROM fact_balance_sheet
    UNION SELECT symbol_id, cik FROM fact_cash_flow_statement
  ) WHERE ltrim(cik, '0') <> '' AND id IN (SELECT id FROM all_symbols)
), links AS (
  SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (name, value)
), reached AS (
  SELECT id, id AS other FROM all_symbols
  UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT s.id, s.symbol, min(r.other) AS company_id, count(*) AS members
FROM all_symbols s JOIN reached r USING (id) GROUP BY s.id, s.symbol
"""
