"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches the threshold are at most ``epsilon`` apart. Vectors of a
label are sorted by their grid cells (of side epsilon) on the leading principal axes and
cut into blocks. The join then works down intervals of that order: an interval pair whose
bounding boxes are more than epsilon apart holds no link and is skipped whole, the others
are split until blocks remain, which are compared exactly in double precision.

A block pair returns link counts and one edge per linked vector, never its pairs, and equal
vectors are compared once, so large groups of copies stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.operators.components import connected_components, materialized

#: Principal axes that make the grid. They steer the search only and never change results,
#: so they are fitted on a bounded sample of vectors.
AXES, AXES_SAMPLE = 8, 10_000
#: Vectors in a block, and intervals that one interval of the next level holds.
BLOCK, FAN_OUT = 1024, 16


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes by number of dimensions, from a sample drawn by hash."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(AXES_SAMPLE).select("unit").toPandas()["unit"]
    axes = {}
    for size in {len(v) for v in sample}:
        rows = np.array([v for v in sample if len(v) == size])
        axes[size] = np.linalg.eigh(np.atleast_2d(np.cov(rows, rowvar=False, bias=True)))[1][:, ::-1][:, :AXES]
    return axes


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (label, size, unit vector) with the smallest id and the number of copies.

    Rows without a label, and vectors that are null, zero or hold null or non-finite
    components, take no part.
    """
    def normalize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for vector in batch:
                values = np.array([] if vector is None else vector, dtype="float64")
                length = math.sqrt(values @ values) if len(values) else 0.0
                if math.isinf(length) or 0 < length < 1e-100:  # squares out of range
                    values = values / np.abs(values).max()
                    length = math.sqrt(values @ values)
                out.append(values / length if 0 < length < math.inf else None)
            yield pd.Series(out, dtype=object)

    return (
        vectors.filter("label is not null and embedding is not null")
        .groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("unit", F.pandas_udf(normalize, "array<double>")("embedding"))
        .filter("unit is not null").withColumn("size", F.size("unit"))
    )


def in_blocks(units: DataFrame, epsilon: float) -> DataFrame:
    """Blocks in grid order: label, size, block, the box around it, and its vectors."""
    axes = units.sparkSession.sparkContext.broadcast(principal_axes(units))

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([list(np.asarray(v) @ axes.value[len(v)]) if len(v) in axes.value else [0.0]
                             for v in batch], dtype=object)

    cells = F.transform("place", lambda x: F.floor(x / epsilon))
    placed = materialized(
        units.withColumn("place", F.pandas_udf(place, "array<double>")("unit"))
        .select("label", "size", "vec_id", "copies", "unit", "place", cells.alias("cells"))
        .repartitionByRange("label", "size", "cells", "vec_id")
        .sortWithinPartitions("label", "size", "cells", "vec_id")
        .withColumn("nth", F.monotonically_increasing_id()))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(rows: pd.DataFrame) -> dict:
            places = np.array(rows["place"].tolist())
            return {"label": rows["label"].iloc[0], "size": rows["size"].iloc[0], "first": rows["nth"].iloc[0],
                    "low": places.min(0), "high": places.max(0), "ids": rows["vec_id"].to_numpy(),
                    "copies": rows["copies"].to_numpy(),
                    "units": np.array(rows["unit"].tolist(), "<f8").tobytes()}

        open_rows = None
        for batch in batches:
            rows = batch if open_rows is None else pd.concat([open_rows, batch])
            groups = [g for _, g in rows.groupby(["label", "size"], sort=False)]
            done = []
            for g in groups:
                cuts = [g.iloc[i:i + BLOCK] for i in range(0, len(g), BLOCK)]
                if g is groups[-1]:
                    open_rows = cuts.pop()  # may go on in the next batch
                done += map(block, cuts)
            if done:
                yield pd.DataFrame(done)
        if open_rows is not None and len(open_rows):
            yield pd.DataFrame([block(open_rows)])

    label = units.schema["label"].dataType.simpleString()
    made = placed.mapInPandas(blocks, f"label {label}, size int, first long, low array<double>, "
                              "high array<double>, ids array<long>, copies array<long>, units binary")
    order = Window.partitionBy("label", "size").orderBy("first")
    numbered = materialized(made)
    return numbered.join(
        numbered.select("label", "size", "first", (F.row_number().over(order) - 1).alias("block")),
        ["label", "size", "first"])


def near(a: str, b: str, epsilon: float) -> Column:
    """Whether two boxes are at most epsilon apart (with some room for rounding)."""
    apart = F.zip_with(
        F.zip_with(f"{a}.low", f"{b}.high", lambda x, y: F.greatest(x - y, F.lit(0.0))),
        F.zip_with(f"{b}.low", f"{a}.high", lambda x, y: F.greatest(x - y, F.lit(0.0))),
        lambda x, y: x * x + y * y)
    return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x) <= epsilon ** 2 + 1e-9


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """(label, size, left, right) of block pairs that may hold a link, left <= right."""
    boxes = materialized(blocks.select("label", "size", "block", "low", "high"))
    most = boxes.agg(F.max("block")).first()[0] or 0
    levels = max(1, math.ceil(math.log(most + 1, FAN_OUT)))

    def level(n: int) -> DataFrame:
        def edge(column: str, of) -> Column:
            axis = [of(F.get(column, F.lit(i))) for i in range(AXES)]
            return F.filter(F.array(*axis), lambda x: x.isNotNull()).alias(column)

        return (boxes.withColumn("at", F.floor(F.col("block") / FAN_OUT ** n)).groupBy("label", "size", "at")
                .agg(edge("low", F.min), edge("high", F.max)))

    pairs = None
    for n in reversed(range(levels)):
        boxed = level(n)
        left = boxed.select("label", "size", F.col("at").alias("left"), F.struct("low", "high").alias("a"))
        right = boxed.select("label", "size", F.col("at").alias("right"), F.struct("low", "high").alias("b"))
        if pairs is None:  # the top has at most FAN_OUT intervals of each label
            pairs = left.join(right, ["label", "size"])
        else:
            inner = F.sequence(F.lit(0), F.lit(FAN_OUT - 1))
            pairs = (pairs.withColumn("i", F.explode(inner)).withColumn("j", F.explode(inner))
                     .select("label", "size", (F.col("left") * FAN_OUT + F.col("i")).alias("left"),
                             (F.col("right") * FAN_OUT + F.col("j")).alias("right"))
                     .join(left, ["label", "size", "left"]).join(right, ["label", "size", "right"]))
        pairs = pairs.filter("left <= right").filter(near("a", "b", epsilon)).select("label", "size", "left", "right")
    return pairs


def linked_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A group number for each row and column of a link matrix, the same where links connect."""
    rows, columns = np.arange(linked.shape[0]), np.full(linked.shape[1], linked.shape[0])
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], linked.shape[0]).min(0))
        new_rows = np.minimum(rows, np.where(linked, new_columns[None, :], linked.shape[0]).min(1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def compare_blocks(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """For each vector of a block pair that has links: how many, and one vector it connects to."""
    for batch in batches:
        for pair in batch.itertuples():
            a = np.frombuffer(pair.units_a, "<f8").reshape(len(pair.ids_a), -1)
            b = np.frombuffer(pair.units_b, "<f8").reshape(len(pair.ids_b), -1)
            linked = a @ b.T >= threshold
            same = pair.left == pair.right
            if same:
                np.fill_diagonal(linked, True)  # a vector's row and column are one
            rows, columns = linked_groups(linked)
            if same:
                np.fill_diagonal(linked, False)
            found = [(pair.ids_a, linked @ pair.copies_b, rows)]
            if not same:
                found.append((pair.ids_b, pair.copies_a @ linked, columns))
            for ids, links, groups in found:
                some = links > 0
                yield pd.DataFrame({"vec_id": ids[some], "links": links[some], "near_id": pair.ids_a[groups[some]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other
    vectors of its label at ``threshold`` or more), component_id (smallest id reachable by
    links, itself included) and kept (whether it is that one).

    Vectors that cannot be compared have no links. A null id stays null. Other columns are
    ignored.
    """
    epsilon = math.sqrt(2 - 2 * threshold)
    vectors = vectors.select("vec_id", "embedding", "label")
    units = materialized(unit_vectors(vectors))
    blocks = materialized(in_blocks(units, epsilon))
    pairs = near_blocks(blocks, epsilon)
    side = {s: blocks.select("label", "size", F.col("block").alias(name),
                             *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "units")])
            for s, name in (("a", "left"), ("b", "right"))}
    found = materialized(
        pairs.join(side["a"], ["label", "size", "left"]).join(side["b"], ["label", "size", "right"])
        .select("left", "right", "ids_a", "copies_a", "units_a", "ids_b", "copies_b", "units_b")
        .mapInPandas(lambda batches: compare_blocks(batches, threshold), "vec_id long, links long, near_id long"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near_id").alias("b")))
    groups = (units.select("label", "embedding", "vec_id", "copies")
              .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
              .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("label", "embedding", F.coalesce("component", "vec_id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "vec_id")
    return vectors.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def document_vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all ``embeddings`` at cosine 0.93."""
    return near_duplicate_vectors(table(spark, source_dir, "embeddings"))
