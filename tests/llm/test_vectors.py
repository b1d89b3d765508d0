"""Whitening and hard negatives, against plain versions on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import hard_negatives, whitening


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 1.0, 1.0, 0.0]), np.zeros((3, 3)), np.eye(5), np.ones((4, 4)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).normal(size=(40, 12)).T)])
def test_eigenvectors_by_polar_splits(matrix):
    values, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_whitened_vectors_equal_numpy(spark):
    pick = np.random.default_rng(3)
    good = (pick.normal(size=(60, 5)) * [4, 3, 2, 1, 0.5]).tolist()
    odd = [None, [], [1.0, 2.0], [math.nan] * 5, [1.0, None, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0, 0.0]]
    rows = good + odd + [good[0]] * 30
    vectors = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<double>, x string")
    got = whitening.whitened_vectors(vectors).toPandas().sort_values(["vec_id", "component"])

    kept = [i for i, r in enumerate(rows) if r in good]
    x = np.floor(256 * np.array([rows[i] for i in kept])).astype("i8")
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert got["vec_id"].tolist() == list(np.repeat(kept, 4)) and got["component"].tolist() == [1, 2, 3, 4] * len(kept)
    assert got["deviation"].tolist() == list(np.repeat(((n * x - total) ** 2).sum(axis=1), 4))
    whitened = got["whitened"].to_numpy().reshape(-1, 4)
    expected = (x - total / n) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(whitened), np.abs(expected))
    assert np.allclose(np.sign(whitened[0] * expected[0]) * whitened, expected)  # one sign for all rows
    assert np.allclose(got["explained"][:4], values / np.trace(np.cov(distinct.T, bias=True)))
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whitened_vectors(one).collect()] == [
        (1, 1, 0, None, None), (2, 1, 0, None, None)] * 2
    assert whitening.whitened_vectors(one.filter("false")).count() == 0


def plain_negatives(rows):
    """Hard negatives of every tenth id, by scores of all pairs."""
    whole = [(i, np.floor(256 * np.array(v)), n) for i, v, n in rows
             if i is not None and n is not None and v and None not in v and np.isfinite(v).all()]
    found = set()
    for anchor, vector, label in whole:
        if anchor % 10:
            continue
        scores = sorted((-int(v @ vector), i, n) for i, v, n in whole if i != anchor and len(v) == len(vector))
        for own, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and -80 * own <= -100 * s[0] <= -100 * own][:5]
            found |= {(anchor, positive, rank, i, -own, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 0.4, 2.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + pick.normal(size=8) * spread).round(1).tolist(), int(pick.integers(3))) for i in range(200)]
    rows += [(200 + i, rows[0][1], i % 3) for i in range(12)]  # ties
    rows += [(300, None, 1), (310, [], 1), (320, [math.nan] * 8, 1), (330, rows[1][1], None), (340, [1.0, 2.0], 0),
             (350, [0.0] * 8, 0), (None, rows[2][1], 0), (360, [1.0, None] * 4, 0), (370, [1.0, 1.5], 1), (341, [1.0, 2.0], 0)]
    vectors = spark.createDataFrame([("x", *r, 1) for r in rows], "x string, vec_id long, embedding array<double>, label int, low int")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(vectors.filter("false"), F.col("vec_id") % 10 == 0).count() == 0
