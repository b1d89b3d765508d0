"""The one-plan catch-up gives the rows of running the single-batch loaders in
batch order, one after another."""

import os

import pytest

from stockroom import schemas
from stockroom.plans import load_jobs, loaders
from stockroom.plans.common import batch_date, batches, open_warehouse


def _rows(dfs):
    out = []
    for df in dfs:
        out += [tuple(r) for r in df.collect()]
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_catchup_equals_sequential_loads(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    wh = open_warehouse(spark, path)
    sequential = [loaders.load_prices(wh, b, batch_date(b)) for b in batches(wh)]
    assert _rows([load_jobs.replay_price_batches(spark, path)]) == _rows(sequential)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statement_catchup_equals_sequential_loads(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    wh = open_warehouse(spark, path)
    sequential = [
        loaders.appended_statement_keys(k, loaders.load_statements(wh, k, b, batch_date(b)))
        for b in batches(wh) for k in schemas.STATEMENT_KINDS
    ]
    assert _rows([load_jobs.replay_statement_batches(spark, path)]) == _rows(sequential)


def test_replay_resumes_after_a_stop(spark, data_root, scratch):
    """Marking a batch done and replaying again adds only the rest."""
    path = os.path.join(data_root, "sf0.001")
    from stockroom.sources.warehouse import Warehouse

    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed=path)
    all_batches = batches(wh)
    first = all_batches[0]
    part = loaders.load_prices(wh, first, batch_date(first))
    wh.mark("replay_prices", first)
    rest = load_jobs.replay_prices(wh)
    full = load_jobs.replay_price_batches(spark, path)
    assert _rows([part, rest]) == _rows([full])
    assert load_jobs.replay_prices(wh).count() == 0
