"""Tree-reduced decompositions against NumPy, on matrices and images built here."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from civicflow.operators import factors


def test_tiny_singular_values_survive(spark):
    rng = np.random.default_rng(4)
    u, v = (np.linalg.qr(rng.normal(size=(n, 8)))[0] for n in (500, 8))
    s = 10.0 ** -np.array([0, 1, 3, 5, 7, 9, 11, 12])
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate((u * s) @ v.T)], "row_id long, values array<double>")
    got, vectors = factors.thin_svd(rows.repartition(7), 8)
    assert np.allclose(got, s, rtol=1e-2, atol=0) and np.allclose(got[:6], s[:6], rtol=1e-6, atol=0)
    assert np.allclose(np.abs(vectors[:, :6].T @ v[:, :6]), np.eye(6), atol=1e-6)
    assert np.array_equal(factors.thin_svd(rows.limit(0), 8)[0], np.zeros(8))


@pytest.mark.parametrize("slice_cells", [1 << 20, 40])
def test_shared_basis_equals_one_decomposition_per_size(spark, monkeypatch, slice_cells):
    monkeypatch.setattr(factors, "SLICE_CELLS", slice_cells)
    rng = np.random.default_rng(5)
    rows = []
    # More images than pixels, fewer, one image, and copies of one image only.
    for m, n, count, depth in ((2, 3, 40, 8), (7, 9, 12, 16), (4, 4, 1, 8), (3, 5, 4, 8)):
        first = rng.integers(0, 1 << depth, (m, n))
        for i in range(count):
            pixels = first if (m, n) == (3, 5) else rng.integers(0, 1 << depth, (m, n))
            rows.append((f"{m}x{n}/{i:02d}", m, n, depth, pixels.ravel().tolist()))
    images = spark.createDataFrame(rows, "path string, n_rows int, n_cols int, bit_depth int, pixels array<int>").repartition(5)
    got = {r["path"]: r for r in factors.project_images(images, factors.shared_bases(images, 5)).collect()}
    assert len(got) == len(rows)
    for m, n in {(r[1], r[2]) for r in rows}:
        mine = [r for r in rows if (r[1], r[2]) == (m, n)]
        a = np.array([r[4] for r in mine]) / [[2.0 ** r[3] - 1] for r in mine]
        u, s, _ = np.linalg.svd(a, full_matrices=False)
        k = min(5, *a.shape)
        c = np.array([got[r[0]]["coefficients"] for r in mine])
        assert c.shape == (len(mine), k) and {got[r[0]]["k"] for r in mine} == {k}
        assert np.allclose(np.abs(c), np.abs(u[:, :k] * s[:k]), atol=1e-9)
        errors = [got[r[0]]["squared_error"] for r in mine]
        assert np.isclose(sum(errors), (s[k:] ** 2).sum(), atol=1e-9)
        if (m, n) in ((4, 4), (3, 5)):
            assert errors == [0.0] * len(mine)


def test_a_wide_matrix_takes_little_more_than_its_triangle(monkeypatch):
    monkeypatch.setattr(factors, "PANEL", 128, raising=False)
    width = 1600
    rng = np.random.default_rng(6)
    blocks = [rng.normal(size=(200, width)) for _ in range(18)]
    blocks[3][:, :700] = 0
    tracemalloc.start()
    triangle = factors.Triangle()
    for block in blocks:
        triangle.add(block.copy())
    got = triangle.reduced()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    a = np.concatenate(blocks)
    assert got.shape == (width, width) and np.allclose(got.T @ got, a.T @ a, atol=1e-8)
    assert np.array_equal(got, np.triu(got))
    assert peak < 3 * got.nbytes
