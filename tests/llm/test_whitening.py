"""Components and whitened vectors against numpy's own decomposition."""

import numpy as np
import pytest

from podium.llm.whitening import count_below, main_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def check(matrix, most=32):
    values, vectors = main_components(matrix, most)
    every = np.linalg.eigvalsh(matrix)[::-1]
    n = min(most, int((every > 1e-12 * every[0] * len(every)).sum()))
    assert len(values) == n
    assert np.allclose(values, every[:n], rtol=0, atol=1e-12 * every[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * every[0]
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)


@pytest.mark.parametrize("size,rank", [(1, 1), (5, 5), (64, 64), (64, 10), (90, 90)])
def test_components(size, rank):
    rng = np.random.default_rng(size + rank)
    a = rng.normal(size=(400, rank)) @ rng.normal(size=(rank, size))
    check(a.T @ a / 400)


def test_equal_eigenvalues():
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))
    check(q @ np.diag(np.repeat([5.0, 3.0, 1.0, 1.0], 10)) @ q.T)
    check(np.eye(12))


def test_inertia():
    a = np.random.default_rng(4).normal(size=(30, 30))
    a = a + a.T
    for shift in (-5.0, 0.0, 0.3, 7.0):
        assert count_below(a, shift) == (np.linalg.eigvalsh(a) < shift).sum()
    assert count_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_vectors(spark):
    rng = np.random.default_rng(8)
    good = rng.normal(size=(500, 6)).astype(np.float32) @ rng.normal(size=(6, 6)).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(good)]
    bad = [(900, None, "x", 1), (901, [], "x", 1), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", 1), (903, [float("nan")] * 6, "x", 1), (904, [float("inf")] * 6, "x", 1)]
    got = whiten(spark.createDataFrame(rows + bad, SCHEMA).repartition(5)).toPandas()
    assert len(got) == 500 * 6 and set(got.vec_id) == set(range(500)) and (got.n == 500).all()
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    far = ((500 * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate(far))
    centred = (500 * x - x.sum(axis=0)) / 500
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1]
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign(table[0]), want * np.sign(want[0]), atol=1e-9)
    shares = got.drop_duplicates("component").sort_values("component").explained
    assert np.allclose(shares, values[::-1] / values.sum()) and (got.identity_error < 1e-9).all()


def test_vectors_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten(empty).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)], SCHEMA)).collect() == []


def test_short_vectors_are_filled_up(spark):
    rows = [(1, [1.0], "x", 1), (2, [1.0, 0.0], "x", 1), (3, [0.0, 1.0], "x", 1), (4, [2.0, 0.5], "x", 1)]
    got = {(r.vec_id, r.component): r.whitened for r in whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(got) == 8 and all(got[1, c] == pytest.approx(got[2, c]) for c in (1, 2))
