"""Distributed matrix operators against NumPy on matrices built by the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from civicflow.operators import matrices as mx
from civicflow.operators import runs
from civicflow.operators.factors import thin_svd


def rows_df(spark, a):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(a)], "row_id long, values array<double>")


def test_multiply_worked_example(spark):
    a = rows_df(spark, [[1, 2], [3, 4]])
    b = np.array([[1, 0, 2], [0, 1, 3]], dtype=float)
    got = {r["row_id"]: r["values"] for r in mx.multiply(a, 2, b).collect()}
    assert got == {0: [1.0, 2.0, 8.0], 1: [3.0, 4.0, 18.0]}
    blocked = {r["row_id"]: r["values"] for r in mx.multiply(a, 2, b, broadcast_cells=2).collect()}
    assert blocked == got


def test_thin_svd_matches_numpy_even_when_rank_deficient(spark):
    rng = np.random.default_rng(1)
    for a in (rng.random((300, 12)), rng.random((7, 12))):
        s, v = thin_svd(rows_df(spark, a), 12)
        ref = np.linalg.svd(a, compute_uv=False)
        k = min(a.shape)
        assert np.allclose(s[:k], ref, rtol=1e-9)
        assert np.allclose(v.T @ v, np.eye(12), atol=1e-9)
        assert np.allclose(a.T @ a @ v[:, :k], v[:, :k] * s[:k] ** 2, atol=1e-8 * ref[0] ** 2)
        proj = {r["row_id"]: r["values"] for r in mx.project_rows(rows_df(spark, a), 12, v, 3).collect()}
        u_, s_, vt_ = np.linalg.svd(a, full_matrices=False)
        best = (u_[:, :3] * s_[:3]) @ vt_[:3]
        assert np.allclose(np.array([proj[i] for i in range(len(a))]), best, atol=1e-9)


def test_complete_rows_filter(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [float("nan"), 1.0])], "row_id long, values array<float>")
    assert [r["row_id"] for r in mx.complete_rows(df, 2).collect()] == [0]
    assert sorted(r["row_id"] for r in mx.complete_rows(df, 2, finite=False).collect()) == [0, 2]


def test_run_checks_against_brute_force(spark):
    rows = [(0, "cpu", 1), (0, "gpu", 1), (1, "cpu", 1), (1, "gpu", 3), (2, "cpu", 1), (3, "gpu", 1), (4, "cpu", 2), (4, "gpu", None)]
    df = spark.createDataFrame(rows, "idx long, run string, value long")
    m = runs.mismatch(df).first()
    assert (m["total_abs_error"], m["unmatched"], m["equal"]) == (2, 3, False)
    assert {r["idx"]: r["squared_difference"] for r in runs.squared_differences(df).collect()} == {0: 0.0, 1: 4.0}
    assert {r["run"]: (r["total"], r["elements"]) for r in runs.vector_sums(df).collect()} == {"cpu": (5, 4), "gpu": (5, 3)}
    empty = runs.mismatch(df.limit(0)).first()
    assert (empty["total_abs_error"], empty["unmatched"], empty["equal"]) == (0, 0, True)
    ones = spark.range(1 << 20).selectExpr("id AS idx", "'cpu' AS run", "1L AS value")
    assert runs.vector_sums(ones).first()["total"] == 1_048_576


def test_stretches_of_differences_across_ranges_and_chunks(spark):
    changed = {3, 4, 5, 6, 7, 8, 20, 22, 23, 39}  # made-up faults; ranges of 4 indexes, chunks of 3 rows
    rows = [(i, run, 7 + (run == "gpu" and i in changed)) for i in range(-5, 40) for run in ("cpu", "gpu", "other") if (i, run) != (21, "gpu")]
    rows += [(100, "cpu", None), (100, "gpu", None), rows[0], rows[9]]
    df = spark.createDataFrame(rows, "idx long, run string, value long").repartition(3)
    got = sorted(tuple(r) for r in runs.difference_ranges(df, size=4, chunk_rows=3).collect())
    assert got == [(3, 8, 6, 0, 6), (20, 23, 4, 1, 3), (39, 39, 1, 0, 1), (100, 100, 1, 1, 0)]
    assert sorted(tuple(r) for r in runs.difference_ranges(df, "gpu", "cpu", 4).collect()) == got


def test_equal_runs_are_settled_by_their_digests(spark):
    same = spark.range(100_000).selectExpr("id AS idx", "id % 7 AS value").crossJoin(
        spark.createDataFrame([("cpu",), ("gpu",)], "run string"))
    assert runs.differing_ranges(same, "cpu", "gpu", 1000).count() == runs.difference_ranges(same, size=1000).count() == 0
    value = F.when((F.col("idx") == 54_321) & (F.col("run") == "gpu"), 99).otherwise(F.col("value"))
    one = same.withColumn("value", value)
    assert [r[0] for r in runs.differing_ranges(one, "cpu", "gpu", 1000).collect()] == [54]
    assert [tuple(r)[:3] for r in runs.difference_ranges(one, size=1000).collect()] == [(54_321, 54_321, 1)]
