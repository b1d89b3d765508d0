"""Plan checks: no Python UDFs, no cartesian products, filters reach the scan."""

import os

import pytest

from stockroom.plans import landing_reports, warehouse_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [
    warehouse_reports.statement_freshness, warehouse_reports.price_gaps,
    warehouse_reports.integrity_summary, warehouse_reports.symbol_freshness_board,
    landing_reports.batch_landing_summary, landing_reports.stage_price_bars,
    landing_reports.schema_drift_report, warehouse_reports.staleness_percentiles,
])
def test_no_python_udf_or_cartesian(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_loader_filters_reach_the_scan(spark, small):
    from stockroom.plans.common import open_warehouse
    from stockroom.plans.loaders import batch_records
    from stockroom import schemas

    wh = open_warehouse(spark, small)
    df = batch_records(wh, schemas.PRICE_ENDPOINT, "20240628")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(endpoint), IsNotNull(batch_id), EqualTo(endpoint," in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "= 20240628)" in optimized
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_price_load_runs_without_unbounded_windows(spark, small):
    from stockroom.plans.common import open_warehouse
    from stockroom.plans.loaders import price_rows
    import datetime as dt

    plan = _plan(price_rows(open_warehouse(spark, small), "20240628", dt.date(2024, 6, 28)))
    assert "Window" not in plan
