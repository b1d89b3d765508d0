"""Profile history and overdue requests, against plain versions (all rows are made up)."""

import datetime as dt
import json
import os
from itertools import groupby

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import registry
from stockroom.plans import research
from stockroom.plans.common import open_warehouse
from stockroom.streaming import overdue

from helpers import landed

REGISTERED = dt.datetime(2020, 1, 1)


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        schema = {**schemas.TABLES, **schemas.INPUTS}[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_profile_history_equals_a_plain_fold(spark, scratch):
    def profile(**fields):
        return [{"symbol": "AAA", "sector": "Tech", "beta": 1.5, "isEtf": False, "mktCap": 10} | fields]

    answers = {  # batch: the profile's records, an empty body or a failure
        "20230501": profile(), "20230502": profile(), "20230503": "<html>502</html>", "20230504": profile(sector="Energy", isEtf=True),
        "20230505": "[]", "20230508": profile(symbol="BBB"), "20230509": profile(beta=None), "20230510": profile(beta=None, mktCap=11)}
    rows = [row for batch, answer in answers.items() for row in landed(
        batch, "profile", "AAA", 1, **({"body": answer} if isinstance(answer, str) else {"records": answer}))]
    folder = write_tables(spark, scratch, all_symbols=[(1, "AAA", REGISTERED)], landed_records=rows + rows)

    told = {b: {} if isinstance(a, str) or a[0]["symbol"] != "AAA" else a[0] for b, a in answers.items() if a != "<html>502</html>"}
    expected = set()
    for name, key in (("sector", "sector"), ("beta", "beta"), ("is_etf", "isEtf"), ("mkt_cap", "mktCap"), ("ceo", "ceo")):
        runs = [(value, list(group)[0]) for value, group in groupby(told, lambda b: told[b].get(key))]
        for (value, start), end in zip(runs, [*[b for _, b in runs[1:]], None]):
            text = json.dumps(value) if isinstance(value, bool) else value if isinstance(value, str) else None
            number = float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
            expected.add((1, name, start, end, number, text))
    got = research.profile_history(spark, folder)
    fields = {e[1] for e in expected}
    assert {tuple(r) for r in got.collect() if r.field in fields} == expected
    assert got.groupBy("field", "from_batch").count().filter("count > 1").isEmpty()
    assert got.select("field").distinct().count() == len(schemas.PROFILE_FIELDS)


def plain_overdue(wh, rows):
    newest, out = max(r.fetched_at for r in rows), set()
    for batch in {r.batch_id for r in rows}:
        due = dt.datetime.strptime(batch, "%Y%m%d") + dt.timedelta(1)
        in_time = {(r.endpoint, r.symbol_id) for r in rows if r.batch_id == batch and r.fetched_at < due}
        if due <= newest:
            out |= {(batch, r.endpoint, r.symbol_id) for r in overdue.planned_requests(wh, batch).collect()
                    if (r.endpoint, r.symbol_id) not in in_time}
    return out


def test_overdue_requests_in_any_order_and_after_a_restart(spark, data_root, scratch):
    seed = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{seed}/landed_records.parquet").filter(F.col("symbol_id") % 3 > 0)
    wh = open_warehouse(spark, seed, "overdue-test")
    expected = plain_overdue(wh, rows.select("batch_id", "endpoint", "symbol_id", "fetched_at").distinct().collect())
    assert expected
    halves = [rows.filter("symbol_id % 2 = 0"), rows.filter("symbol_id % 2 = 1")]
    for n, order in enumerate((halves, halves[::-1])):
        inbox, wh = os.path.join(scratch, f"inbox{n}"), open_warehouse(spark, seed, "overdue-test")
        for half in [*order, order[0]]:  # the last one lands twice; the watcher restarts for each
            half.coalesce(1).write.mode("append").parquet(inbox)
            found = overdue.OverdueWatcher(wh).run(overdue.landing_stream(spark, inbox, None), os.path.join(scratch, f"checkpoint{n}"))
        got = [(r.batch_id, r.endpoint, r.symbol_id) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_company_groups_follow_chains_of_identifiers(spark):
    registry_rows = spark.createDataFrame(
        [(5, "NEW"), (3, "OLD"), (9, "OLD"), (4, "ALONE"), (6, ""), (7, ""), (8, None), (2, "PART")], "id long, symbol string")
    profiles = spark.createDataFrame(
        [(9, "0012", "X1"), (4, "000", ""), (6, "0", None), (7, None, "12"), (2, "77", "X2"), (1, "12", "X2")],
        "id long, cik string, isin string")
    statements = spark.createDataFrame([(5, "12"), (5, "012"), (5, "77"), (1, "77")], "symbol_id long, cik string")
    found = registry.company_groups(registry_rows, profiles, [statements, statements.limit(0)])
    assert {r.id: (r.company_id, r.members) for r in found.collect()} == {
        2: (2, 4), 3: (2, 4), 5: (2, 4), 9: (2, 4), 4: (4, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1)}
