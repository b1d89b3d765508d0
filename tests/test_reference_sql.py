"""Each job with reference SQL gives the same rows as the SQL run by DuckDB over
the same tables (sf0.01 and the odd-rows copy)."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from stockroom.operators import planning, watermarks
from stockroom.plans import analytics, landing_reports, load_jobs, loaders, repairs, research, warehouse_reports
from stockroom.sources import landing

CASES = {
    "statement_freshness": (warehouse_reports.statement_freshness, watermarks.STATEMENT_FRESHNESS_SQL),
    "statement_watermarks": (warehouse_reports.statement_watermarks, watermarks.STATEMENT_WATERMARKS_SQL),
    "plan_statement_requests": (warehouse_reports.plan_statement_requests,
                                planning.PLAN_STATEMENT_REQUESTS_SQL),
    "trial_statement_plan": (warehouse_reports.trial_statement_plan,
                             warehouse_reports.TRIAL_STATEMENT_PLAN_SQL),
    "current_period": (warehouse_reports.current_period, warehouse_reports.CURRENT_PERIOD_SQL),
    "response_status": (load_jobs.response_status_table, landing.RESPONSE_STATUS_SQL),
    "load_price_history": (load_jobs.load_price_history, loaders.LOAD_PRICE_HISTORY_SQL),
    "first_load_prices": (load_jobs.first_load_prices, loaders.FIRST_LOAD_PRICES_SQL),
    "load_income_statements": (load_jobs.load_income_statements, loaders.LOAD_INCOME_STATEMENTS_SQL),
    "load_balance_sheets": (load_jobs.load_balance_sheets, loaders.LOAD_BALANCE_SHEETS_SQL),
    "load_cash_flow_statements": (load_jobs.load_cash_flow_statements,
                                  loaders.LOAD_CASH_FLOW_STATEMENTS_SQL),
    "refresh_profiles": (load_jobs.refresh_profiles, loaders.REFRESH_PROFILES_SQL),
    "register_new_symbols": (load_jobs.register_new_symbols, loaders.REGISTER_NEW_SYMBOLS_SQL),
    "load_macro_series": (load_jobs.load_macro_series, loaders.LOAD_MACRO_SERIES_SQL),
    "macro_latest_values": (analytics.macro_latest_values, analytics.MACRO_LATEST_VALUES_SQL),
    "macro_revisions": (analytics.macro_revisions, analytics.MACRO_REVISIONS_SQL),
    "macro_series_coverage": (analytics.macro_series_coverage, analytics.MACRO_SERIES_COVERAGE_SQL),
    "batch_landing_summary": (landing_reports.batch_landing_summary,
                              landing_reports.BATCH_LANDING_SUMMARY_SQL),
    "compact_landed_records": (landing_reports.compact_landed_records,
                               landing_reports.COMPACT_LANDED_RECORDS_SQL),
    "quarantine_bad_records": (landing_reports.quarantine_bad_records,
                               landing_reports.QUARANTINE_BAD_RECORDS_SQL),
    "stage_price_bars": (landing_reports.stage_price_bars, landing_reports.STAGE_PRICE_BARS_SQL),
    "late_price_records": (landing_reports.late_price_records, landing_reports.LATE_PRICE_RECORDS_SQL),
    "feed_changes": (landing_reports.feed_changes, landing_reports.FEED_CHANGES_SQL),
    "restated_filings": (landing_reports.restated_filings, landing_reports.RESTATED_FILINGS_SQL),
    "heavy_hitter_keys": (landing_reports.heavy_hitter_keys, landing_reports.HEAVY_HITTER_KEYS_SQL),
    "infer_profile_schema": (landing_reports.infer_profile_schema,
                             landing_reports.INFER_PROFILE_SCHEMA_SQL),
    "infer_statement_schemas": (landing_reports.infer_statement_schemas,
                                landing_reports.INFER_STATEMENT_SCHEMAS_SQL),
    "duplicate_key_report": (warehouse_reports.duplicate_key_report,
                             warehouse_reports.DUPLICATE_KEY_REPORT_SQL),
    "orphan_facts": (warehouse_reports.orphan_facts, warehouse_reports.ORPHAN_FACTS_SQL),
    "integrity_summary": (warehouse_reports.integrity_summary, warehouse_reports.INTEGRITY_SUMMARY_SQL),
    "registry_duplicates": (warehouse_reports.registry_duplicates,
                            warehouse_reports.REGISTRY_DUPLICATES_SQL),
    "statement_kind_alignment": (warehouse_reports.statement_kind_alignment,
                                 warehouse_reports.STATEMENT_KIND_ALIGNMENT_SQL),
    "price_gaps": (warehouse_reports.price_gaps, warehouse_reports.PRICE_GAPS_SQL),
    "symbol_overview": (warehouse_reports.symbol_overview, warehouse_reports.SYMBOL_OVERVIEW_SQL),
    "dropped_constituents": (warehouse_reports.dropped_constituents,
                             warehouse_reports.DROPPED_CONSTITUENTS_SQL),
    "symbol_freshness_board": (warehouse_reports.symbol_freshness_board,
                               warehouse_reports.SYMBOL_FRESHNESS_BOARD_SQL),
    "load_financial_statements": (load_jobs.load_financial_statements,
                                  loaders.LOAD_FINANCIAL_STATEMENTS_SQL),
    "dedupe_stored_prices": (warehouse_reports.dedupe_stored_prices,
                             warehouse_reports.DEDUPE_STORED_PRICES_SQL),
    "stored_restatement_conflicts": (landing_reports.stored_restatement_conflicts,
                                     landing_reports.STORED_RESTATEMENT_CONFLICTS_SQL),
    "schema_drift_report": (landing_reports.schema_drift_report,
                            landing_reports.SCHEMA_DRIFT_REPORT_SQL),
    "correct_price_history": (repairs.correct_price_history, repairs.CORRECT_PRICE_HISTORY_SQL),
    "apply_restatements": (repairs.apply_restatements, repairs.APPLY_RESTATEMENTS_SQL),
    "merge_duplicate_symbols": (repairs.merge_duplicate_symbols, repairs.MERGE_DUPLICATE_SYMBOLS_SQL),
    "price_returns": (research.price_returns, research.PRICE_RETURNS_SQL),
    "periodic_price_bars": (research.periodic_price_bars, research.PERIODIC_PRICE_BARS_SQL),
    "split_adjusted_prices": (research.split_adjusted_prices, research.SPLIT_ADJUSTED_PRICES_SQL),
    "trading_calendar": (research.trading_calendar, research.TRADING_CALENDAR_SQL),
    "sector_performance": (research.sector_performance, research.SECTOR_PERFORMANCE_SQL),
    "point_in_time_fundamentals": (research.point_in_time_fundamentals, research.POINT_IN_TIME_FUNDAMENTALS_SQL),
    "company_groups": (research.company_groups, research.COMPANY_GROUPS_SQL),
    "yearly_risk": (research.yearly_risk, research.YEARLY_RISK_SQL),
    "value_backtest": (research.value_backtest, research.VALUE_BACKTEST_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


_CONNECTIONS = {}


def _duck(folder):
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, path)
    rel = _duck(path).execute(sql)
    assert df.columns == [c[0] for c in rel.description]
    assert _sorted(df.collect()) == _sorted(rel.fetchall())
