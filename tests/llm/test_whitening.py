"""Whitened vectors against a full eigendecomposition, on vectors made here."""

from __future__ import annotations

import numpy as np
import pytest
from puckworks.llm.whitening import leading_components, whiten

VECTORS = "vec_id long, embedding array<float>, vector string"


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((700, 12)) * np.linspace(0.2, 0.4, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), None), (None, vectors[5].tolist(), "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [float("nan")] * 12, "x"), (903, [None] * 12, "x"), (904, [1.0] * 5, "x")]
    found = whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(4)).toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ components[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-12
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for component, own in found.groupby("component"):
        own = own.drop_duplicates("vec_id").dropna().sort_values("vec_id")
        assert own["deviation"].tolist() == deviation[:700].tolist()
        sign = np.sign(own["whitened"].iloc[0] * want[0, component - 1])
        assert np.allclose(own["whitened"] * sign, want[:700, component - 1], atol=1e-10)
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-12)


def test_equal_vectors_have_no_components(spark):
    rows = [(i, [0.5, 0.25], "x") for i in range(5)]
    assert whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


@pytest.mark.parametrize("width, space", [(1, 96), (64, 96), (300, 40), (300, 96)])
def test_components_of_a_flat_spectrum(width, space):
    sample = np.random.default_rng(4).standard_normal((width, 3000))
    matrix = sample @ sample.T
    values, vectors = leading_components(lambda x: matrix @ x, width, 8, space)
    want, directions = np.linalg.eigh(matrix)
    assert np.allclose(values, want[::-1][:8], rtol=1e-12)
    assert np.abs(np.abs((directions[:, ::-1][:, :8] * vectors).sum(axis=0)) - 1).max() < 1e-10
