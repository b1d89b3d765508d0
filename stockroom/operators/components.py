"""Connected components of a graph given as an edge table, all in Spark."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Spark's setting that removes the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in here leave no shuffle files, which otherwise stay until the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the session's ``spark.checkpoint.dir``.

    Only a local session may lack it; a temporary one is made then.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return folder or tempfile.mkdtemp()


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the folder that all executors share; its shuffle files are removed."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()  # a query of its own: those that ran ``df`` before keep their files


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node reachable.

    Alternates large-star and small-star steps, which hang nodes under ever smaller
    neighbours, until each node hangs under the root of its component. Both steps group by
    node with a plain minimum, so a node with very many neighbours needs no single task.
    """
    def star(pairs: DataFrame) -> DataFrame:
        """Links all neighbours of a node, and itself, to the smallest of them."""
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")

    def unfinished(pairs: DataFrame) -> bool:
        """Whether some node hangs under two others, or under one that hangs itself."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
            pairs.select("b", F.lit(0), F.lit(1)))
        with shuffles_removed(pairs.sparkSession):
            return not (ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
                        .filter("hangs + holds > 1 and hangs > 0").isEmpty())

    links = materialized(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while unfinished(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (star(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        down = star(large)
        links = materialized(
            down.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(down.select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
