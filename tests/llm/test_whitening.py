"""Whitened embeddings equal those of a library's eigenvectors, odd and degenerate vectors included."""

import numpy as np
import pytest

from rillet.llm import jobs, whitening


def test_leading_components_equal_the_library():
    rng = np.random.default_rng(3)
    turned, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    # Two equal eigenvalues, two that nearly are, and a matrix of rank 5.
    for values in ([9, 9, 4, 4 - 1e-9, 1, *[0.5] * 7], [5, 4, 3, 2, 1, *[0] * 7]):
        matrix = turned @ np.diag(values) @ turned.T
        found, vectors = whitening.leading_components(matrix, 6)
        kept = [v for v in values[:6] if v]
        assert found == pytest.approx(kept, abs=1e-12)
        assert np.abs(vectors @ vectors.T - np.eye(len(kept))).max() < 1e-12
        assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-8


def _whitened(spark, rows, k):
    frame = spark.createDataFrame(rows, "vec_id long, vector array<float>, x string")
    grid = whitening.on_grid(frame.drop("x"), "vector")
    fitted, off = whitening.fit(grid, k)
    return grid, fitted, off


def test_copies_and_unusable_vectors_do_not_bend_the_components(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 5)) * [4, 3, 2, 1, 0.5] + 1000).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], "x") for i in range(500)]
    rows += [(2000, None, "x"), (2001, [1.0, None, 1.0, 1.0, 1.0], "x"), (2002, [], "x"),
             (2003, [float("nan")] * 5, "x"), (2004, [float("inf")] * 5, "x")]
    grid, fitted, off = _whitened(spark, rows, 4)
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    got = {r.vec_id: r for r in whitening.whiten(grid, fitted).collect()}
    assert fitted.n == 300 and fitted.sums.tolist() == x.sum(axis=0).tolist() and off < 1e-9
    assert sorted(got) == [*range(300), *range(1000, 1500)]
    want = (x - x.mean(axis=0)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    found = np.array([got[i].whitened for i in range(300)])
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-8
    assert [got[i].deviation for i in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[1000].whitened == got[0].whitened


def test_vectors_without_spread_have_no_components(spark):
    grid, fitted, off = _whitened(spark, [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], 4)
    assert [(r.vec_id, r.whitened, r.deviation) for r in whitening.whiten(grid, fitted).collect()] == [
        (1, [], 0), (2, [], 0)]
    assert _whitened(spark, [(1, None, "x")], 4)[1] is None


def test_deviations_beyond_64_bits_are_null():
    fitted = whitening.Whitening(2, np.array([0]), np.eye(1), np.ones(1), 1.0)
    assert fitted.deviations(np.array([[1 << 29], [1 << 40]])) == [1 << 60, None]


def test_job_answers_every_usable_row_of_odd_tables(spark, odd):
    rows = jobs.whitened_embeddings(spark, odd).collect()
    usable = whitening.on_grid(spark.read.parquet(f"{odd}/embeddings.parquet"), "embedding").count()
    assert len(rows) == 4 * usable and {r.component for r in rows} == {1, 2, 3, 4}
    assert rows[0].identity_error < 1e-9 and all(0 < r.explained < 1 for r in rows)
