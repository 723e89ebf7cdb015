"""Whitened vectors against an eigendecomposition of their covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quadrangle.llm.whitening import whitened_vectors

VECTORS = "vec_id bigint, embedding array<float>, x string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "c") for i, v in vectors], VECTORS)


@pytest.mark.parametrize("scale", [1.0, 1000.0])
def test_components_match_an_eigendecomposition(spark, scale):
    """With one wide direction, copies, short vectors, and rows that can't take part."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 6)) * [scale, 5, 4, 3, 2, 1]
    points[:, 5] = points[:, 4] - points[:, 3]  # no direction of its own
    vectors = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors += [(900 + i, points[0].tolist()) for i in range(50)] + [(3, [1.0, 2.0]), (None, [])]
    odd = [(801, None), (802, [1.0, None]), (803, [math.nan] * 6), (804, [math.inf] + [0.0] * 5)]
    got = whitened_vectors(frame(spark, vectors + odd)).toPandas()
    x = np.floor(np.array([np.float32(v + [0.0] * (6 - len(v))) for _, v in vectors], np.float64) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(vectors) and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    for k in range(1, 5):
        rows = got[got["component"] == k]
        want = (x - sums / n) @ directions[:, -k] / math.sqrt(variance[-k])
        assert np.allclose(np.sort(np.abs(rows["whitened"])), np.sort(np.abs(want)), atol=1e-9)
        assert np.allclose(rows["explained"], variance[-k] / variance.sum(), rtol=1e-9)
        assert sorted(rows["deviation"]) == sorted(((n * x - sums) ** 2).sum(1).tolist())


def test_few_or_equal_vectors(spark):
    assert whitened_vectors(frame(spark, [])).count() == 0
    assert whitened_vectors(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)])).count() == 0
    line = whitened_vectors(frame(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [3.0, 6.0])])).toPandas()
    assert sorted(line["vec_id"]) == [1, 2, 3] and np.allclose(line["explained"], 1)


def test_deviation_beyond_a_long_is_null(spark):
    got = whitened_vectors(frame(spark, [(1, [3e38, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])])).toPandas()
    assert got["deviation"].isna().any() and got["whitened"].notna().all()
