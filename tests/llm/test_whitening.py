"""Whitened components against a library's eigenvectors and exact sums."""

import math

import numpy as np

from claimcast.llm.whitening import leading_components, polar_factor, whitened_components


def test_components_equal_a_library():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((500, 40)) * np.linspace(1, 3, 40)
    for matrix in (np.cov(rows.T), np.cov(rows[:, :3].T), np.cov(np.repeat(rows[:, :5], 4, axis=1).T), np.diag([1.0, 1, 4, 4, 4]), np.eye(3), np.zeros((3, 3))):
        values, vectors = leading_components(matrix, 8)
        expected = np.linalg.eigvalsh(matrix)[::-1][:8]
        assert np.abs(values - expected).max() <= 1e-13 * max(expected[0], 1)
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * max(expected[0], 1)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_polar_factor_has_signs_as_eigenvalues():
    factor = polar_factor(np.array([[1.0, 2], [2, -3]]))
    assert np.allclose(factor @ factor, np.eye(2)) and abs(np.trace(factor)) < 1e-14


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((200, 10)) @ rng.standard_normal((10, 10)) / 7).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (501, [None] + [0.0] * 9, 1), (502, [math.nan] * 10, 1), (503, [math.inf] + [0.0] * 9, 1), (504, [], 1), (505, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, embedding array<float>, n int").repartition(5)
    found = whitened_components(table).toPandas()
    x = np.floor(1024 * np.concatenate([vectors, vectors[:20]]).astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    assert len(found) == 8 * n and set(found.vec_id) == set(range(200)) and set(found.n) == {n}
    exact = {i: sum(int(n * a - s)**2 for a, s in zip(x[i], total, strict=True)) for i in range(200)}
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == exact
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - x.mean(0)) @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1]))[:200]
    measured = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(measured), expected, atol=1e-9)
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values[:-9:-1] / values.sum())


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])], [(1, [math.nan])]):
        assert whitened_components(spark.createDataFrame(rows, schema)).count() == 0
    line = whitened_components(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [3e38, 1.0])], schema)).collect()
    assert {r.component for r in line} == {1} and len(line) == 3
