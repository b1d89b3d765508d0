"""The daily run: loaders in dependency order, and a rerun of the same batch adds nothing."""

import os

from stockroom.plans import load_jobs
from stockroom.sources.warehouse import Warehouse


def test_daily_run_then_rerun(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed=path)
    first = {r.table_name: r.rows_written for r in load_jobs.daily_run(wh, "20240628").collect()}
    assert first["fact_price_history"] == load_jobs.load_price_history(spark, path).count()
    assert first["fact_income_statement"] == load_jobs.load_income_statements(spark, path).count()
    assert first["all_symbols"] == load_jobs.register_new_symbols(spark, path).count()
    registry = wh.read("all_symbols").count()
    assert first["dim_stock_profile"] == registry
    again = {r.table_name: r.rows_written for r in load_jobs.daily_run(wh, "20240628").collect()}
    for table in ["all_symbols", "fact_price_history", "fact_income_statement",
                  "fact_balance_sheet", "fact_cash_flow_statement"]:
        assert again[table] == 0, table
    assert again["dim_stock_profile"] == registry
    assert again["economic_data"] == first["economic_data"]
    assert wh.read("response_status").count() > 0
