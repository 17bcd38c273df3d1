"""Whitened embeddings against numpy's eigenvectors and exact whole-number sums."""

import numpy as np
import pytest

from tillsight.llm.whitening import leading_components, whiten

VECTORS = "vec_id long, embedding array<float>, component int, n string"


@pytest.mark.parametrize("size", [1, 2, 3, 9, 70])
def test_components_equal_a_full_decomposition(size):
    draw = np.random.default_rng(size)
    mixed = draw.standard_normal((size, size))
    turned, _ = np.linalg.qr(mixed)
    close = np.concatenate([[5, 5 + 1e-9, 5, 3e-3], np.full(size, 1e-3)])[:size]
    for covariance in (mixed @ mixed.T, np.outer(mixed[0], mixed[0]), turned * close @ turned.T):
        covariance = (covariance + covariance.T) / 2
        values, vectors = leading_components(covariance, 8)
        expected = np.linalg.eigvalsh(covariance)[::-1][:8]
        expected = expected[expected > 1e-12 * expected[0]]
        assert np.allclose(values, expected, rtol=1e-11, atol=0)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-11)
        assert np.allclose(covariance @ vectors.T, vectors.T * values, atol=1e-12 * expected[0])
    assert len(leading_components(np.zeros((size, size)), 8)[0]) == 0


def whitened(spark, rows, count=8):
    return whiten(spark.createDataFrame([(i, v, 5, "x") for i, v in rows], VECTORS), count).collect()


def test_every_usable_vector_is_whitened(spark):
    draw = np.random.default_rng(2)
    made = (draw.standard_normal((300, 12)) * np.linspace(3, 0.1, 12)).astype("float32").tolist()
    bad = [None, [], [None] * 12, [float("nan")] * 12, made[0][:11] + [float("inf")], [1.0] * 5]
    rows = list(enumerate(made + [made[0]])) + [(1000 + i, v) for i, v in enumerate(bad)] + [(None, made[1])]
    found = whitened(spark, rows)
    x = np.array([[int(np.floor(1024 * np.float64(np.float32(c)))) + 100_000 for c in v] for v in made + [made[0], made[1]]])
    n, total = len(x), x.sum(axis=0)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 8 * n and {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    for component in range(8):
        got = {r.vec_id: r for r in found if r.component == component + 1}
        column = [got[i].whitened for i in range(301)]
        sign = np.sign(column[0] * expected[0, component])
        assert np.allclose(np.array(column) * sign, expected[:301, component], atol=1e-9)
        assert got[None].whitened == pytest.approx(got[1].whitened)
        assert got[0].explained == pytest.approx(values[::-1][component] / values.sum())
    deviation = {r.vec_id: int(r.deviation) for r in found}
    assert all(deviation[i] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], total)) for i in range(301))


def test_without_variance_nothing_returns(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, [1.0, 2.0])] * 3) == []
    assert {r.component for r in whitened(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])} == {1}
