"""Queries without reference SQL, checked against plain Python/pandas versions
computed from the same tables (the sf0.01 and odd-rows folders are small)."""

import datetime as dt
import math
import os
import urllib.parse

import pandas as pd
import pytest

from stockroom import schemas
from stockroom.plans import analytics, landing_reports, load_jobs, warehouse_reports

FOLDERS = ["sf0.01", "odd"]


def _pdf(data_root, folder, table):
    return pd.read_parquet(os.path.join(data_root, folder, f"{table}.parquet"))


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def _figures(data_root, folder):
    inc = _pdf(data_root, folder, "fact_income_statement").drop_duplicates()
    bal = _pdf(data_root, folder, "fact_balance_sheet").drop_duplicates()
    cf = _pdf(data_root, folder, "fact_cash_flow_statement").drop_duplicates()
    keys = ["symbol_id", "date_id"]
    j = inc[keys + ["date_actual", "revenue", "gross_profit", "net_income", "operating_income"]].merge(
        bal[keys + ["date_actual", "total_assets", "total_stockholders_equity", "total_current_assets",
                    "total_current_liabilities"]], on=keys, how="outer", suffixes=("", "_b")).merge(
        cf[keys + ["date_actual", "free_cash_flow"]], on=keys, how="outer", suffixes=("", "_c"))
    j["date_actual"] = j["date_actual"].fillna(j["date_actual_b"]).fillna(j["date_actual_c"])
    return j


def _ratio(n, d):
    if pd.isna(n) or pd.isna(d) or d == 0:
        return None
    return float(n) / float(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarterly_ratios(spark, data_root, folder):
    f = _figures(data_root, folder)
    want = {}
    for r in f.itertuples():
        want[(r.symbol_id, r.date_id)] = (
            _ratio(r.gross_profit, r.revenue), _ratio(r.net_income, r.total_assets),
            _ratio(r.total_current_assets, r.total_current_liabilities),
            _ratio(r.free_cash_flow, r.revenue))
    got = analytics.quarterly_ratios(spark, os.path.join(data_root, folder)).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.symbol_id, r.date_id)]
        assert all(_close(a, b) for a, b in zip(
            (r.gross_margin, r.return_on_assets, r.current_ratio, r.free_cash_flow_margin), w))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ttm_and_annual_ratios(spark, data_root, folder):
    f = _figures(data_root, folder).sort_values(["symbol_id", "date_actual"])
    ttm = {}
    for sid, g in f.groupby("symbol_id"):
        rows = list(g.itertuples())
        for i, r in enumerate(rows):
            window = rows[max(0, i - 3): i + 1]
            first = pd.Timestamp(window[0].date_actual)
            months = (pd.Timestamp(r.date_actual).year - first.year) * 12 + \
                (pd.Timestamp(r.date_actual).month - first.month)
            complete = len(window) == 4 and months <= 10
            rev = sum(w.revenue for w in window) if complete and all(
                not pd.isna(w.revenue) for w in window) else None
            gp = sum(w.gross_profit for w in window) if complete and all(
                not pd.isna(w.gross_profit) for w in window) else None
            ttm[(sid, r.date_id)] = (len(window), _ratio(gp, rev) if rev is not None and gp is not None else None)
    got = analytics.ttm_ratios(spark, os.path.join(data_root, folder)).collect()
    assert len(got) == len(ttm)
    for r in got:
        n, margin = ttm[(r.symbol_id, r.date_id)]
        assert r.quarters == n
        if n < 4:
            assert r.gross_margin is None
        elif margin is not None:
            assert _close(r.gross_margin, margin)
    years = {}
    for r in f.itertuples():
        fy = None if pd.isna(r.date_actual) else pd.Timestamp(r.date_actual).year
        years[(r.symbol_id, fy)] = years.get((r.symbol_id, fy), 0) + 1
    annual = analytics.annual_ratios(spark, os.path.join(data_root, folder)).collect()
    assert {(r.symbol_id, r.fiscal_year): r.quarters for r in annual} == years


@pytest.mark.parametrize("folder", FOLDERS)
def test_staleness_percentiles_within_rank_tolerance(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    as_of = dt.date(2024, 6, 28)
    ids = set(_pdf(data_root, folder, "all_symbols")["id"])
    got = {r.table_name: r for r in warehouse_reports.staleness_percentiles(spark, path, as_of).collect()}
    for table in schemas.FACT_TABLES:
        facts = _pdf(data_root, folder, table)
        facts = facts[facts["symbol_id"].isin(ids)]
        latest = facts.groupby("symbol_id")["date_actual"].max()
        lags = sorted((as_of - d).days for d in latest if not pd.isna(d))
        r = got[table]
        assert r.ids == len(latest)
        tol = max(1, 0.01 * len(lags))
        for p, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(p * len(lags))
            ranks = [i + 1 for i, v in enumerate(lags) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketches_against_exact_counts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    landed = _pdf(data_root, folder, "landed_records")
    exact = landed.assign(sid=landed["symbol_id"].astype("string").fillna("<null>")).groupby(
        ["batch_id", "endpoint"]).apply(lambda g: (len(g), len(set(zip(g["key"], g["sid"])))),
                                        include_groups=False)
    got = {(r.batch_id, r.endpoint): (r.rows, r.approx_keys)
           for r in landing_reports.distinct_keys_per_endpoint(spark, path).collect()}
    assert set(got) == set(exact.index)
    for k, (rows, keys) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - keys) <= (1 if keys < 20 else 0.05 * keys)
    n = len(landed)
    counts = landed.groupby("key").size()
    hitters = {r.key: r.approx_rows for r in landing_reports.heavy_hitter_keys(spark, path).collect()}
    for key, c in counts.items():
        if c > 0.011 * n:
            assert key in hitters
        if c <= 0.009 * n:
            assert key not in hitters
    for key, approx in hitters.items():
        assert abs(approx - counts[key]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_paths_encode_symbols(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    symbols = dict(_pdf(data_root, folder, "all_symbols")[["id", "symbol"]].itertuples(index=False))
    for r in warehouse_reports.request_paths(spark, path, dt.date(2024, 6, 28)).collect():
        encoded = urllib.parse.quote(symbols[r.symbol_id], safe="-._~")
        assert f"/{encoded}?" in r.path
        assert "apikey" not in r.path.lower()
        if r.endpoint == schemas.PRICE_ENDPOINT:
            assert r.path.startswith(f"historical-price-full/{encoded}?from=") and "&to=2024-06-28" in r.path
        else:
            assert r.path.startswith(f"{r.endpoint}/{encoded}?period=quarter&limit=")


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcomes_agree_with_loads(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    prices = warehouse_reports.price_load_outcomes(spark, path).collect()
    loaded = load_jobs.load_price_history(spark, path)
    per_id = {r.symbol_id: r["count"] for r in loaded.groupBy("symbol_id").count().collect()}
    assert {r.symbol_id: r.rows_added for r in prices if r.rows_added} == per_id
    assert all((r.outcome == "loaded") == (r.rows_added > 0) for r in prices)
    statements = warehouse_reports.statement_load_outcomes(spark, path).collect()
    appended = load_jobs.load_financial_statements(spark, path)
    by_kind = {}
    for r in appended.groupBy("table_name", "symbol_id").count().collect():
        by_kind[(schemas.KIND_BY_TABLE[r.table_name].endpoint, r.symbol_id)] = r["count"]
    assert {(r.endpoint, r.symbol_id): r.rows_added for r in statements if r.rows_added} == by_kind


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_changes_by_hand(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stored = {r.id: r.asDict() for r in spark.read.parquet(os.path.join(path, "dim_stock_profile.parquet")).collect()}
    refreshed = {r.id: r.asDict() for r in load_jobs.refresh_profiles(spark, path).collect()}
    fields = [n for n, _ in schemas.PROFILE_FIELDS]
    want = set()
    for i in set(stored) | set(refreshed):
        a, b = refreshed.get(i, {}), stored.get(i, {})
        for f in fields:
            if a.get(f) != b.get(f):
                want.add((i, f))
    got = {(r.id, r.field) for r in warehouse_reports.profile_changes(spark, path).collect()}
    assert got == want


def test_initialize_declares_every_table(spark, data_root):
    rows = warehouse_reports.initialize_warehouse(spark, os.path.join(data_root, "sf0.001")).collect()
    declared = [(t, i + 1, f.name, f.dataType.simpleString())
                for t in ["all_symbols", "dim_stock_profile", "fact_price_history",
                          "fact_income_statement", "fact_balance_sheet", "fact_cash_flow_statement",
                          "dim_date", "economic_data"]
                for i, f in enumerate(schemas.TABLES[t].fields)]
    assert [tuple(r) for r in rows] == declared
