"""Whitening of embeddings by spectral divide-and-conquer.

The eigenvectors of the covariance come from polar decompositions: the polar factor of the
covariance less a shift is 1 on the eigenvectors above the shift and -1 on those below. It
gives the projector that splits the space in two, and each part is split again.

The covariance itself is added up in Spark over all distinct vectors. Only sums over pairs of
dimensions reach the Spark driver, so what it holds depends on the dimensions alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.operators.components import materialized

#: Steps of a component: entries are counted in 256ths.
SCALE = 256
#: Most steps of the polar iteration, which needs six or seven from any start, and most shifts tried.
POLAR_STEPS, SHIFTS = 30, 20
#: A component with less than this share of the largest variance has none.
LEAST_SHARE = 1e-12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Unitary polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # at most the smallest singular value
    except np.linalg.LinAlgError:
        low = 0.0
    low = min(max(low, 1e-17), 1.0)
    for _ in range(POLAR_STEPS):
        gap = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = math.sqrt(1 + gap)
        a = root + math.sqrt(max(8 - 4 * gap + 8 * (2 - low ** 2) / (low ** 2 * root), 0.0)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(low * (a + b * low ** 2) / (1 + c * low ** 2), 1.0)
        moved = np.linalg.norm(new - x)
        x = new
        if moved < 1e-10 and 1 - low < 1e-10:
            break
    return x


def split_space(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, that of larger eigenvalues first; None if all are equal."""
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / math.sqrt(size)
    if spread <= 4e-16 * np.linalg.norm(matrix):
        return None
    best = None
    for attempt in range(SHIFTS):
        # An eigenvalue at the shift belongs to neither side: then the shift moves a little.
        shift = mean + spread * 0.618 * attempt / SHIFTS * (-1) ** attempt
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        start = np.random.default_rng(attempt).normal(size=(size, rank))
        basis = np.linalg.qr(projector @ np.linalg.qr(projector @ start)[0], mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(upper.T @ matrix @ lower)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 1e-14 * np.linalg.norm(matrix):
            break
    return best and best[1:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    values, vectors = [], []
    parts = [np.eye(len(matrix))]
    while parts:
        basis = parts.pop()
        inner = basis.T @ matrix @ basis
        halves = split_space((inner + inner.T) / 2) if len(inner) > 1 else None
        if halves:
            parts += [basis @ half for half in halves]
        else:
            values.append(np.diag(inner))
            vectors.append(basis)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): rows whose vector has only finite entries, as whole 256ths."""
    good = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & good).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def dense(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(-1, size)


def covariance(distinct: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``distinct`` (x), centred before multiplying, with divisor ``n``."""
    size = len(mean)
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = dense(batch, size) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), pa.array(total[upper])], ["i", "j", "product"])

    sums = (distinct.mapInArrow(products, "i long, j long, product double")
            .groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow())
    out = np.zeros((size, size))
    i, j, product = (sums[c].to_numpy() for c in ("i", "j", "product"))
    out[i, j] = out[j, i] = product / n
    return out


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Leading whitened components of each row of ``vectors`` (vec_id, embedding).

    A row for each vector and component, numbered from 1: vec_id, component, n (distinct
    vectors fitted on), deviation (n squared times the squared distance from the mean; null
    beyond the range of a long), whitened, explained (share of all variance) and identity_error (how
    far the covariance of the whitened vectors is from the identity).

    Entries count in whole 256ths, and copies of a vector are fitted on once. Vectors that are
    null, empty, or hold null or non-finite entries are left out, as are those of another
    length than most distinct ones (the longer of equally many). A component without variance has
    null for whitened. Null ids stay; other columns are ignored.
    """
    whole = whole_vectors(vectors.select("vec_id", "embedding"))
    distinct = materialized(whole.select("x").distinct())
    sums = (distinct.select(F.size("x").alias("size"), F.posexplode("x"))
            .groupBy("size", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).collect())
    n, size = max(((r["n"], r["size"]) for r in sums), default=(0, 0))
    total = np.array([r["sum"] for r in sorted(sums, key=lambda r: r["pos"]) if r["size"] == size], "i8")
    mean = total / max(n, 1)
    spread = covariance(distinct.filter(F.size("x") == size), mean, n) if n else np.zeros((0, 0))
    values, axes = eigenvectors(spread) if n else (np.zeros(0), np.zeros((0, 0)))
    shown = min(components, size)
    varied = [k for k in range(shown) if values[k] > LEAST_SHARE * max(values[0], 0.0)]
    axes = axes[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(axes.T @ spread @ axes - np.eye(len(varied))).max()) if varied else None
    explained = [float(values[k] / np.trace(spread)) if varied else None for k in range(shown)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = dense(batch, size)
            rows = len(x)
            # Exact in 64 bits where no sum can leave them, else with Python's integers.
            far = float(np.abs(x.astype("f8") * n).max(initial=0)) + float(np.abs(total.astype("f8")).max(initial=0))
            whole_type = "i8" if far ** 2 * size < 2.0 ** 62 else object
            apart = (x.astype(whole_type) * n - total.astype(whole_type)) ** 2
            deviation = [d if d < 2 ** 63 else None for d in apart.sum(axis=1).tolist()]
            scores = np.full((rows, shown), np.nan)
            scores[:, varied] = (x - mean) @ axes
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), shown))),
                pa.array(np.tile(np.arange(1, shown + 1, dtype="i4"), rows)), pa.array(np.full(rows * shown, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(rows), shown))),
                pa.array(scores.ravel(), from_pandas=True),
                pa.array(explained * rows, pa.float64()), pa.array([error] * (rows * shown), pa.float64()),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return whole.filter((F.size("x") == size) & (F.size("x") > 0)).mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
                 "identity_error double")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of all ``embeddings``."""
    return whitened_vectors(table(spark, source_dir, "embeddings"))
