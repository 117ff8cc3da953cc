"""Whitening against plain numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np

from tablekit.llm import whitening


def test_components_match_numpy(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5))).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(300, None, "x"), (301, [1.0, None, 0.0, 0.0, 0.0], "x"), (302, [float("nan")] * 5, "x"), (303, [float("inf")] * 5, "x"), (304, [], "x"), (305, [1.0], "x"), (None, rows[0][1], None), (0, rows[0][1], "x")]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string")
    got = whitening.whiten(data, "vec_id", "n").collect()
    assert len(got) == 302
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    own = {r.row.vec_id: r for r in got}
    made = np.array([own[k].whitened for k in range(300)])
    assert np.allclose(made * np.sign((made * want).sum(axis=0)), want, atol=1e-6)
    assert [own[k].deviation for k in range(300)] == [int(((n * row - sums) ** 2).sum()) for row in x]
    assert np.allclose(own[0].explained, values[::-1] / values.sum()) and own[0].identity_error < 1e-9 and own[0].n == n
    assert own[None].whitened == own[0].whitened


def test_large_entries_stay_exact():
    draw = np.random.default_rng(1)
    y = draw.integers(-(2**45), 2**45, size=(50, 3))
    exact = y.astype(object)
    squares = whitening.squares_of_sums(y)
    assert squares[0, 2] == ((exact[:, 0] + exact[:, 2]) ** 2).sum() and squares[1, 1] == (exact[:, 1] ** 2).sum()
    assert np.allclose(whitening.covariance(50, exact.sum(axis=0), squares), np.cov(y.T.astype(float), bias=True))


def test_no_vector_one_vector_and_no_variance(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(empty, "vec_id").count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], empty.schema), "vec_id").collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, [None, None], [None, None])] * 2
    flat = whitening.whiten(spark.createDataFrame([(k, [float(k), 2.0]) for k in range(4)], empty.schema), "vec_id").collect()
    assert all(r.whitened[0] is not None and r.whitened[1] is None and r.identity_error < 1e-9 for r in flat)
