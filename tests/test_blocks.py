"""Block products against NumPy on matrices built here."""

from __future__ import annotations

import numpy as np

from civicflow.operators import blocks


def pieces(spark, matrix):
    """The matrix as row pieces of random length, without pieces of zeros."""
    r, rows = np.random.default_rng(1), []
    for i, row in enumerate(matrix):
        col = 0
        while col < len(row):
            length = int(r.integers(1, 9))
            if row[col:col + length].any():
                rows.append((i, col, row[col:col + length].tolist()))
            col += length
    return spark.createDataFrame(rows, "row long, col long, values array<double>")


def test_product_of_matrices_of_any_shape(spark):
    r = np.random.default_rng(2)
    a, b = r.normal(size=(23, 17)), r.normal(size=(17, 30))
    a[4:12, :9], b[:, 8:16], a[20] = 0, 0, 0
    for size in (4, 7, 64):
        product = blocks.multiply(pieces(spark, a), pieces(spark, b), size)
        got = np.zeros((32 * size, 32 * size))
        for row in product.collect():
            assert not got[row["row"], row["col"]:row["col"] + size].any()
            got[row["row"], row["col"]:row["col"] + size] = row["values"]
        assert np.allclose(got[:23, :30], a @ b) and not got[23:].any() and not got[:, 30:].any()
    ranges = spark.createDataFrame([(0, 0, 30), (3, 5, 1), (20, 2, 9), (7, 25, 12)], "row long, col long, length int")
    read = {(row["row"], row["col"]): row["values"] for row in blocks.read_ranges(product, ranges, 5).collect()}
    padded = np.pad(a @ b, ((0, 0), (0, 20)))
    assert len(read) == 4 and all(np.allclose(v, padded[i, j:j + len(v)]) for (i, j), v in read.items())
    assert len(read[7, 25]) == 12


def test_no_rows_give_no_product(spark):
    none = spark.createDataFrame([], "row long, col long, values array<double>")
    assert blocks.multiply(none, none).count() == 0
