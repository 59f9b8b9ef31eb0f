"""Whitening against plain numpy, with odd vectors; the eigenvalue solver on hard matrices."""

import numpy as np
import pytest

from twinflow.llm.whitening import components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_matches_numpy(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 8)) * np.arange(1, 9)).astype(np.float32)
    good[100:150] = good[0]  # repeated rows
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]
    rows = whiten(frame(spark, [*good.tolist(), *odd]), count=5).collect()
    assert len(rows) == 300 * 5 and {r["vec_id"] for r in rows} == set(range(300))
    x = np.floor(good.astype(float) * 64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.zeros((300, 5))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
    signs = np.sign((got * want).sum(0))
    assert np.allclose(got * signs, want, atol=1e-9)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(5), atol=1e-9)
    whole = [[int(c) for c in v] for v in x]
    totals = [sum(c) for c in zip(*whole)]
    for r in rows:
        assert r["n"] == 300 and r["deviation"] == sum((300 * c - t) ** 2 for c, t in zip(whole[r["vec_id"]], totals))
        assert r["explained"] == pytest.approx(values[::-1][r["component"] - 1] / values.sum()) and r["identity_error"] < 1e-10


def test_no_variance_and_no_rows(spark):
    assert whiten(frame(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(frame(spark, [None])).count() == 0
    rows = whiten(frame(spark, [[0.0, 1.0], [1.0, 1.0]])).collect()  # only one direction varies
    assert {r["component"] for r in rows} == {1} and sorted(abs(r["whitened"]) for r in rows) == pytest.approx([1.0, 1.0])


def test_far_entries_keep_exact_deviations(spark):
    rows = whiten(frame(spark, [[2.0 ** 22], [-2.0 ** 22], [0.0]])).collect()
    assert {r["vec_id"]: r["deviation"] for r in rows} == {0: (3 * 2 ** 28) ** 2, 1: (3 * 2 ** 28) ** 2, 2: 0}


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 1, 1, 0, 0]), np.eye(6) * 3, np.zeros((4, 4)), np.ones((5, 5)), np.diag(10.0 ** -np.arange(12)),
    np.array([[2.0, 1], [1, 2]]), np.cov(np.random.default_rng(2).normal(size=(9, 40)).T)])
def test_solver_on_ties_and_low_rank(matrix):
    values, vectors = components(matrix, len(matrix))
    scale = max(np.linalg.norm(matrix), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
