"""Results do not depend on the number of shuffle partitions or on the session
time zone."""

import os

import pytest

from stockroom.plans import landing_reports, load_jobs, warehouse_reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [
    load_jobs.load_price_history, load_jobs.load_income_statements, load_jobs.register_new_symbols,
    landing_reports.batch_landing_summary, warehouse_reports.symbol_freshness_board,
])
def test_independent_of_partitions_and_zone(spark, data_root, job):
    path = os.path.join(data_root, "odd")
    base = _rows(job(spark, path))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _rows(job(spark, path)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
