"""Watches a running fetch for planned requests that nothing answered in time.

Landed rows arrive as a stream. The first row of a batch plans its requests, and each micro-batch
adds when requests were first answered. A request is overdue once the newest landed row is past its due
time and no answer from before that time has landed. An answer that was in time but lands late
still counts, so the final report doesn't depend on the order of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans.common import batch_date, open_warehouse
from stockroom.plans.warehouse_reports import price_plan, statement_plan
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming.streams import landing_stream

REQUEST = ["batch_id", "endpoint", "symbol_id"]
#: Tables of the watcher: requests by batch, when each was first answered, and the report.
PLANNED, ANSWERED, OVERDUE = "planned_requests", "answered_requests", "overdue_requests"


def planned_requests(wh: Warehouse, batch: str) -> DataFrame:
    """Price and statement requests of a batch, due at midnight UTC after its day."""
    day = batch_date(batch)
    due = F.timestamp_seconds(F.lit((day + dt.timedelta(1) - dt.date(1970, 1, 1)).days * 86_400))
    prices = price_plan(wh, day).withColumn("endpoint", F.lit(schemas.PRICE_ENDPOINT))
    columns = ["endpoint", "symbol_id", "symbol"]
    return prices.select(*columns).unionByName(statement_plan(wh, day).select(*columns)).select(
        F.lit(batch).alias("batch_id"), *columns, due.alias("due_at"))


class OverdueWatcher:
    """Keeps the table of overdue requests while landed rows stream in."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        request = "batch_id string, endpoint string, symbol_id bigint"
        for name, more in ((PLANNED, "symbol string, due_at timestamp"), (OVERDUE, "symbol string, due_at timestamp"),
                           (ANSWERED, "first_answer timestamp, last_answer timestamp")):
            wh.tables[name] = wh.spark.createDataFrame([], f"{request}, {more}").schema

    def handle(self, rows: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch. Doing so twice, as after a stop half-way, changes nothing."""
        wh = self.wh
        wh.append(ANSWERED, rows.groupBy(*REQUEST).agg(
            F.min("fetched_at").alias("first_answer"), F.max("fetched_at").alias("last_answer")))
        answers = wh.read(ANSWERED)
        known = wh.read(PLANNED).select("batch_id").distinct()
        for row in answers.select("batch_id").distinct().join(known, "batch_id", "left_anti").collect():  # one for each run
            wh.append(PLANNED, planned_requests(wh, row.batch_id))
        newest = answers.agg(F.max("last_answer")).first()[0]
        first = answers.groupBy(*REQUEST).agg(F.min("first_answer").alias("first_answer"))
        planned = wh.read(PLANNED).filter(F.col("due_at") <= F.lit(newest))
        wh.replace(OVERDUE, planned.join(first, REQUEST, "left").filter(
            F.col("first_answer").isNull() | (F.col("first_answer") >= F.col("due_at"))).drop("first_answer"))

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Watch everything landed so far, then stop; returns the report."""
        (stream.writeStream.foreachBatch(self.handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        return self.wh.read(OVERDUE)


def overdue_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned requests that nothing answered by the end of their batch's day, from the landing table as a stream."""
    wh = open_warehouse(spark, source_dir, "stream-overdue")
    return OverdueWatcher(wh).run(landing_stream(spark, source_dir), f"{wh.root}/_checkpoint").select(
        *REQUEST, "symbol", "due_at")
