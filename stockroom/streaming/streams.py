"""Structured Streaming loaders over the landing table.

Landed rows are read as a file stream and handled per micro-batch with
``foreachBatch``, which writes through the warehouse's atomic commits.

Ordered loads (prices, statements). Each micro-batch is appended to the
stream's own copy of the landing table (copies are harmless: every rule counts
identical rows once). Then the loads of the batch ids it touched are applied in
ascending batch order, each against the fact tables as the earlier batches
left them. A response arriving late for a batch that was already applied
rewinds the fact tables to their commits from before that batch and re-applies
from there; rewinding is a commit naming earlier segments, so it moves no data.
The end state therefore equals applying every batch once, in order.

Progress (the applied batches with the table versions before each) is a
warehouse table, handled micro-batch ids are marked in the warehouse, and
Spark's checkpoint records the stream offsets, so a restart neither loses nor
repeats rows.

Live status counts. Per micro-batch, the per-(response, seq) flags of the new
rows are appended to a state table; only the (batch, endpoint) groups the
micro-batch touched are recounted, and their rows in the counts table are
replaced.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import catchup
from stockroom.operators.checks import guarded
from stockroom.plans import loaders
from stockroom.plans.common import open_warehouse
from stockroom.sources.landing import REQUEST_KEY, attempt_status, record_rows
from stockroom.sources.warehouse import Warehouse

LANDING_FILE = "landed_records.parquet"


def landing_stream(spark: SparkSession, folder: str, file_glob: str | None = LANDING_FILE,
                   max_files: int = 1) -> DataFrame:
    """The landing table's Parquet files under ``folder`` as a stream of rows."""
    reader = spark.readStream.schema(schemas.LANDED_RECORDS).option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _declare(wh: Warehouse, name: str, ddl: str) -> None:
    wh.tables.setdefault(name, wh.spark.createDataFrame([], ddl).schema)


class OrderedBatchLoader:
    """Applies per-batch loads in batch order as landed rows stream in.

    ``plan(wh, records)`` returns, per fact table, the rows that the batches of
    ``records`` append when loaded in order (tagged with ``batch_id``; see
    ``operators.catchup``); they are committed one batch at a time.
    """

    def __init__(self, wh: Warehouse, name: str, tables: list[str], endpoints: list[str],
                 plan: Callable[[Warehouse, DataFrame], dict[str, DataFrame]]):
        self.wh = wh
        self.name = name
        self.tables = tables
        self.endpoints = endpoints
        self.plan = plan
        self.progress = f"{name}_progress"
        self.epochs = f"{name}_epochs"
        _declare(wh, self.progress, "batch_id string, versions string")
        if not wh.exists("landed_records") or wh.version("landed_records") == 0:
            wh.create_empty("landed_records")
        self.start_versions = {t: wh.segments(t) for t in tables}

    def handle(self, rows: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch (skipped when its id was already applied)."""
        wh = self.wh
        if str(epoch_id) in wh.marked(self.epochs):
            return
        touched = sorted(r.batch_id for r in rows.select("batch_id").distinct().collect())
        if touched:
            wh.append("landed_records", rows)
            first = touched[0]
            applied = sorted((r.batch_id, r.versions) for r in wh.read(self.progress).collect())
            redo = [a for a in applied if a[0] >= first]
            if redo:
                for table, version in json.loads(redo[0][1]).items():
                    wh.restore(table, version)
                applied = [a for a in applied if a[0] < first]
            records = loaders.stage_current_records(
                wh, self.endpoints, f"{self.name}_records", since=first)
            pending = sorted(r.batch_id for r in wh.read("landed_records")
                             .filter(F.col("batch_id") >= first).select("batch_id").distinct().collect())
            registry = wh.read("all_symbols")
            staged = {}
            for table, out in self.plan(wh, records).items():
                staged[table] = wh.stage_by(table, guarded(out, table, registry), "batch_id")
            # The versions to rewind to are written first, so a stop between the commits
            # below leaves nothing that a restart cannot undo.
            versions = {t: wh.version(t) for t in self.tables}
            commits = []
            for b in pending:
                applied.append((b, json.dumps(versions)))
                for table, path in staged.items():
                    if wh.fs.exists(f"{path}/batch_id={b}"):
                        commits.append((table, f"{path}/batch_id={b}"))
                        versions[table] += 1
            wh.replace(self.progress, wh.spark.createDataFrame(applied, wh.tables[self.progress]))
            for table, path in commits:
                wh.commit_append(table, path)
        wh.mark(self.epochs, str(epoch_id))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Run the stream over everything landed so far, then stop."""
        query = (stream.writeStream.foreachBatch(self.handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def appended(self, table: str) -> DataFrame:
        """Rows the stream appended to ``table`` since it started on this warehouse."""
        start = set(self.start_versions[table])
        return self.wh.read_paths(table, [p for p in self.wh.segments(table) if p not in start])


PRICE_ENDPOINTS = [schemas.PRICE_ENDPOINT]
STATEMENT_ENDPOINTS = [k.endpoint for k in schemas.STATEMENT_KINDS]


def price_plan(wh: Warehouse, records: DataFrame) -> dict[str, DataFrame]:
    """Catch-up rows of the price table for the streamed batches."""
    return {"fact_price_history": catchup.price_catchup(
        wh.read("all_symbols"), wh.read("fact_price_history"), records,
        wh.latest_by_symbol("fact_price_history"))}


def statement_plan(wh: Warehouse, records: DataFrame) -> dict[str, DataFrame]:
    """Catch-up rows of the three statement tables for the streamed batches."""
    registry = wh.read("all_symbols")
    return {
        k.table: catchup.statement_catchup(
            registry, wh.read(k.table), records.filter(F.col("endpoint") == k.endpoint), k)
        for k in schemas.STATEMENT_KINDS
    }


def stream_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load prices from the landing table read as a stream; returns the appended bars."""
    wh = open_warehouse(spark, source_dir, "stream-prices")
    loader = OrderedBatchLoader(wh, "price_stream", ["fact_price_history"], PRICE_ENDPOINTS,
                                price_plan)
    loader.run(landing_stream(spark, source_dir), f"{wh.root}/_checkpoint")
    return loader.appended("fact_price_history")


def stream_statement_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three statement kinds from the landing table read as a stream;
    returns ``table_name, symbol_id, date_id, date_actual, link, accepted_date``."""
    wh = open_warehouse(spark, source_dir, "stream-statements")
    tables = [k.table for k in schemas.STATEMENT_KINDS]
    loader = OrderedBatchLoader(wh, "statement_stream", tables, STATEMENT_ENDPOINTS,
                                statement_plan)
    loader.run(landing_stream(spark, source_dir), f"{wh.root}/_checkpoint")
    out = None
    for kind in schemas.STATEMENT_KINDS:
        part = loaders.appended_statement_keys(kind, loader.appended(kind.table))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- live status counts
COUNTS = "status_counts"
STATE = "status_state"


class StatusCounter:
    """Keeps counts of current responses by status per batch and endpoint."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        _declare(wh, COUNTS, "batch_id string, endpoint string, responses bigint, ok bigint, "
                             "empty bigint, failed bigint")

    def handle(self, rows: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch (skipped when its id was already applied)."""
        wh = self.wh
        if str(epoch_id) in wh.marked("status_epochs"):
            return
        flags = record_rows(rows)
        if STATE not in wh.tables:
            wh.tables[STATE] = flags.schema
        wh.append(STATE, flags)
        touched = rows.select("batch_id", "endpoint").distinct()
        state = wh.read(STATE).join(touched, ["batch_id", "endpoint"], "left_semi")
        merged = state.groupBy(*REQUEST_KEY, "fetched_at", "seq").agg(F.max("bad").alias("bad"))
        attempts = attempt_status(merged)
        current = attempts.groupBy(*REQUEST_KEY).agg(
            F.max_by("status", "fetched_at").alias("status"))
        fresh = counts_by_status(current)
        kept = wh.read(COUNTS).join(touched, ["batch_id", "endpoint"], "left_anti")
        wh.replace(COUNTS, kept.unionByName(fresh))
        wh.mark("status_epochs", str(epoch_id))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Run the stream over everything landed so far, then stop."""
        query = (stream.writeStream.foreachBatch(self.handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def counts_by_status(current: DataFrame) -> DataFrame:
    """Per batch and endpoint, numbers of current responses by status."""
    return current.groupBy("batch_id", "endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(F.col("status") == "ok").cast("bigint").alias("ok"),
        F.count_if(F.col("status") == "empty").cast("bigint").alias("empty"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
    )


def stream_response_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live per-(batch, endpoint) counts of current responses by status; returns the
    counts after the whole landing table has streamed in."""
    wh = open_warehouse(spark, source_dir, "stream-status")
    counter = StatusCounter(wh)
    counter.run(landing_stream(spark, source_dir), f"{wh.root}/_checkpoint")
    return wh.read(COUNTS)
