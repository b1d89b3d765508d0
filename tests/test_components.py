"""Stored steps: what they leave on disk."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from stockroom.operators.components import connected_components, materialized


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in Path(folder).rglob("shuffle_*.data")}


def test_stored_steps_leave_no_shuffle_files(spark):
    counted = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count()
    before = shuffle_files(spark)
    stored = materialized(counted)
    links = connected_components(spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - F.col("id") % 2).alias("b")))
    until = time.time() + 20  # files are removed in the background
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert {tuple(r) for r in stored.collect()} == {(key, 100) for key in range(10)}
    assert links.count() == 40 and links.filter("component <> node - node % 2").isEmpty()
