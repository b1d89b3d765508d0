"""Shared plumbing of the jobs: opening a warehouse, batch ids and as-of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.sources.landing import response_status
from stockroom.sources.warehouse import Warehouse, scratch_root

#: As-of date of plans and reports where none is given, so that they need no landed batch.
DEFAULT_AS_OF = dt.date(2024, 6, 28)


def open_warehouse(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> Warehouse:
    """A writable warehouse under the shared checkpoint folder whose tables start as
    the ``<table>.parquet`` files of ``source_dir`` (which are only read)."""
    return Warehouse(spark, scratch_root(spark, purpose), seed=source_dir)


def stored_once(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as table ``name`` and read back, so that plans which use it several
    times do not classify or parse the landing table again."""
    wh.tables[name] = df.schema
    return wh.replace(name, df)


def batch_date(batch: str) -> dt.date:
    """The as-of date of a batch: its id read as yyyymmdd."""
    return dt.datetime.strptime(batch, "%Y%m%d").date()


def latest_batch(wh: Warehouse) -> str:
    """The greatest batch id in the landing table (the latest run)."""
    value = wh.read("landed_records").agg(F.max("batch_id")).first()[0]
    if value is None:
        raise ValueError("the landing table holds no batch")
    return value


def batches(wh: Warehouse) -> list[str]:
    """Distinct batch ids of the landing table, ascending (a handful per year of runs)."""
    rows = wh.read("landed_records").select("batch_id").distinct().orderBy("batch_id").collect()
    return [r.batch_id for r in rows]


def batch_status(landed: DataFrame, batch: str | None, endpoints: list[str]) -> DataFrame:
    """Response status restricted to one batch and some endpoints.

    A request's status depends only on its own rows, so filtering first is exact,
    and the filter reaches the Parquet scan.
    """
    cond = F.col("endpoint").isin(*endpoints)
    if batch is not None:
        cond = cond & (F.col("batch_id") == F.lit(batch))
    return response_status(landed.filter(cond))


ALL_ENDPOINTS = [schemas.FEED_ENDPOINT, schemas.PROFILE_ENDPOINT, *schemas.DATED_ENDPOINTS]
