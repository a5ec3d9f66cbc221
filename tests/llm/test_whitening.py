"""Whitening against NumPy's eigenvectors and exact integer sums."""

import numpy as np
import pytest

from riskframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x string"


def _rows(seed, count=300, size=6):
    rng = np.random.default_rng(seed)
    mix = rng.normal(size=(size, size)) * np.array([1, 0.5, 0.3, 0.2, 0.1, 0.05])[:size]
    return [[float(np.float32(v)) for v in row] for row in rng.normal(size=(count, size)) @ mix.T]


def test_components_equal_the_eigenvectors(spark):
    vectors = _rows(1)
    table = [(i, v, "clash", None) for i, v in enumerate(vectors)]
    table += [(1000, vectors[0], None, None), (1001, vectors[0], None, None), (None, vectors[1], None, None)]
    unusable = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1e30] * 6]
    table += [(2000 + i, v, None, None) for i, v in enumerate(unusable)]
    grid = whitening.grid_vectors(spark.createDataFrame(table, SCHEMA))
    rows = whitening.whitened(grid, 4).collect()
    assert len(rows) == 4 * 303

    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    values, parts = values[::-1][:4], parts[:, ::-1][:, :4]
    want = (x - total / n) @ parts / np.sqrt(values)
    by_id = {(r.id, r.component): r for r in rows}
    for k in range(4):
        got = np.array([by_id[i, k + 1].whitened for i in range(300)])
        assert np.allclose(got, want[:, k], atol=1e-9) or np.allclose(got, -want[:, k], atol=1e-9)
        assert by_id[1000, k + 1].whitened == by_id[0, k + 1].whitened
        assert by_id[0, k + 1].explained == pytest.approx(values[k] / (centred ** 2).sum() * n, rel=1e-9)
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1
    assert rows[0].identity_error < 1e-10
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total)) for i in range(300)}
    assert all(by_id[i, 1].deviation == exact[i] for i in range(300))


def test_dependent_and_constant_columns_have_no_component(spark):
    vectors = [[v[0], v[0], 1.0, v[1]] for v in _rows(2, 50)]
    grid = whitening.grid_vectors(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA))
    rows = whitening.whitened(grid).collect()
    assert {r.component for r in rows} == {1, 2}
    assert rows[0].identity_error < 1e-9
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(1)


def test_empty_and_single_vectors_give_no_rows(spark):
    assert whitening.whitened(whitening.grid_vectors(spark.createDataFrame([], SCHEMA))).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)], SCHEMA)
    assert whitening.whitened(whitening.grid_vectors(same)).count() == 0


def test_distances_beyond_a_long_are_null():
    far = whitening.Whitening(1 << 40, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    assert far.deviation(np.array([[0, 0], [1 << 20, 1]])) == [0, None]


def test_small_eigenvalues_stay_accurate():
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(8, 8)))
    sizes = 10.0 ** -np.arange(8)
    rotated = whitening.orthogonal_columns(whitening.pivoted_cholesky(turn * sizes @ turn.T))
    assert np.allclose(np.sort((rotated ** 2).sum(axis=0))[::-1], sizes, rtol=1e-6)


def test_registered_query_covers_all_embeddings(spark, data_dir):
    rows = whitening.whitened_embeddings(spark, f"{data_dir}/sf0.001")
    vectors = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    assert rows.count() == 16 * vectors.count()
    assert rows.first().identity_error < 1e-4
