"""Matrix and run-comparison jobs over the tall matrix, weights and run outputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import matrices as mx
from civicflow.operators import runs
from civicflow.operators.factors import thin_svd
from civicflow.session import new_work_dir
from civicflow.sources.tables import read_table

WIDTH = 50
WEIGHT_ROWS = 50


def tall_matrix(spark: SparkSession, data_dir: str, finite: bool = True) -> DataFrame:
    return mx.complete_rows(read_table(spark, data_dir, "tall_rows"), WIDTH, finite)


def _check_k(k: int) -> int:
    if k < 0:
        raise ValueError("k must be >= 0")
    return min(k, WIDTH)


def factorize_tall_matrix(spark: SparkSession, data_dir: str, k: int = WIDTH,
                          u_dir: str | None = None) -> DataFrame:
    """Top-k singular values and right singular vectors; the left singular
    vectors are written per row_id as a side table."""
    k = _check_k(k)
    a = tall_matrix(spark, data_dir)
    s, v = thin_svd(a, WIDTH)
    mx.left_vectors(a, WIDTH, s, v, k).withColumnRenamed("values", "u").write.mode("overwrite").parquet(
        u_dir or new_work_dir(spark, "factorize_tall_matrix") + "/u")
    rows = [(i, float(s[i]), [float(x) for x in v[:, i]]) for i in range(k)]
    return spark.createDataFrame(rows, "i int, singular_value double, v array<double>")


def reconstruct_tall_matrix(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    k = _check_k(k)
    a = tall_matrix(spark, data_dir)
    _, v = thin_svd(a, WIDTH)
    return mx.project_rows(a, WIDTH, v, k)


def weight_matrix(spark: SparkSession, data_dir: str, max_cells: int = mx.BROADCAST_CELLS * 4) -> np.ndarray:
    """Rows 0 to 49 of the weight table as a dense array (missing rows are zero).

    The table's size is checked before it is brought to the driver.
    """
    w = read_table(spark, data_dir, "weight_rows").filter(F.col("row_id").between(0, WEIGHT_ROWS - 1))
    stats = w.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("values")).alias("m")).first()
    if not stats["n"]:
        raise ValueError("weight table has no rows 0 to 49")
    if stats["n"] * stats["m"] > max_cells:
        raise ValueError("weight matrix too large to collect")
    b = np.zeros((WEIGHT_ROWS, stats["m"]))
    for r in w.collect():
        b[r["row_id"], :len(r["values"])] = r["values"]
    return b


def multiply_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    a = tall_matrix(spark, data_dir, finite=False)
    return mx.multiply(a, WIDTH, weight_matrix(spark, data_dir))


def run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_outputs")


def vector_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.vector_sums(run_outputs(spark, data_dir))


def squared_difference(spark: SparkSession, data_dir: str, run_a: str = "cpu", run_b: str = "gpu") -> DataFrame:
    return runs.squared_differences(run_outputs(spark, data_dir), run_a, run_b)


def run_output_mismatch(spark: SparkSession, data_dir: str, run_a: str = "cpu", run_b: str = "gpu") -> DataFrame:
    return runs.mismatch(run_outputs(spark, data_dir), run_a, run_b)


def run_difference_ranges(spark: SparkSession, data_dir: str, run_a: str = "cpu", run_b: str = "gpu") -> DataFrame:
    """Where two runs differ, to find the faulty block of a computation."""
    return runs.difference_ranges(run_outputs(spark, data_dir), run_a, run_b)


# Reference SQL (DuckDB), used by the tests.

VECTOR_SUM_SQL = """SELECT run, CAST(sum(value) AS BIGINT) AS total, count(value) AS elements FROM run_outputs GROUP BY run"""

_ALIGNED_SQL = """SELECT idx, sum(value) FILTER (WHERE run = 'cpu') AS a, sum(value) FILTER (WHERE run = 'gpu') AS b
FROM run_outputs WHERE run IN ('cpu', 'gpu') GROUP BY idx"""

SQUARED_DIFFERENCE_SQL = f"""SELECT idx, CAST((a - b) AS DOUBLE) * CAST((a - b) AS DOUBLE) AS squared_difference
FROM ({_ALIGNED_SQL}) WHERE a IS NOT NULL AND b IS NOT NULL"""

RUN_MISMATCH_SQL = f"""SELECT CAST(coalesce(sum(abs(a - b)) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0) AS BIGINT) AS total_abs_error,
       count(*) FILTER (WHERE a IS NULL OR b IS NULL) AS unmatched,
       coalesce(sum(abs(a - b)) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0) = 0
         AND count(*) FILTER (WHERE a IS NULL OR b IS NULL) = 0 AS equal
FROM ({_ALIGNED_SQL})"""

RUN_DIFFERENCE_RANGES_SQL = """WITH i AS (SELECT idx, max(value) FILTER (WHERE run = 'cpu') AS a, max(value) FILTER (WHERE run = 'gpu') AS b
  FROM run_outputs WHERE run IN ('cpu', 'gpu') GROUP BY idx),
d AS (SELECT idx, abs(a - b) AS error, idx - row_number() OVER (ORDER BY idx) AS stretch FROM i WHERE a IS NULL OR b IS NULL OR a <> b)
SELECT min(idx) AS first_idx, max(idx) AS last_idx, count(*) AS elements, count(*) - count(error) AS unmatched,
       CAST(coalesce(sum(error), 0) AS BIGINT) AS total_abs_error FROM d GROUP BY stretch"""
