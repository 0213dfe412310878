"""Distributed dense-matrix operators over row tables ``(row_id, values)``.

- singular values and right singular vectors come from ``operators.factors``.
- ``project_rows``: each row times V_k V_k^T, i.e. the row of the best rank-k
  approximation, with the small V broadcast in the task closure.
- ``multiply``: A x B with B broadcast when its checked size allows, else B is
  split into column blocks that are broadcast one at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.session import ship_package

# Largest number of cells of a right-hand matrix broadcast in one piece.
BROADCAST_CELLS = 8_000_000


def complete_rows(rows: DataFrame, width: int, finite: bool = True) -> DataFrame:
    """Rows whose ``values`` hold exactly ``width`` numbers (all finite if asked), as doubles."""
    vals = F.transform("values", lambda x: x.cast("double"))
    out = rows.filter(F.size("values") == width).withColumn("values", vals)
    if finite:
        out = out.filter(F.forall("values", lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))))
    return out


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    col = batch.column("values")
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(col), width)


def _map_rows(rows: DataFrame, width: int, out_width: int, fn) -> DataFrame:
    """Apply ``fn`` (n x width -> n x out_width) to Arrow batches of rows."""
    schema = T.StructType([T.StructField("row_id", T.LongType()),
                           T.StructField("values", T.ArrayType(T.DoubleType()))])
    arrow = pa.schema([("row_id", pa.int64()), ("values", pa.list_(pa.float64()))])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            out = fn(_matrix(batch, width))
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(0, out.size + 1, out_width, dtype=np.int32)),
                pa.array(np.ascontiguousarray(out).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), values], schema=arrow)

    ship_package(rows.sparkSession)
    return rows.select("row_id", "values").mapInArrow(run, schema)


def project_rows(rows: DataFrame, width: int, v: np.ndarray, k: int) -> DataFrame:
    """Rows of U_k diag(s_k) V_k^T, computed as a V_k V_k^T."""
    vk = v[:, :k]
    return _map_rows(rows, width, width, lambda a: (a @ vk) @ vk.T)


def left_vectors(rows: DataFrame, width: int, s: np.ndarray, v: np.ndarray, k: int) -> DataFrame:
    """Rows of U_k = A V_k diag(1 / s_k); columns with a zero singular value are NaN."""
    inv = np.where(s[:k] > 0, 1.0 / np.where(s[:k] > 0, s[:k], 1.0), np.nan)
    vk = v[:, :k]
    return _map_rows(rows, width, k, lambda a: (a @ vk) * inv)


def multiply(rows: DataFrame, width: int, b: np.ndarray,
             broadcast_cells: int = BROADCAST_CELLS) -> DataFrame:
    """A x B for a row table A and a dense B (width x m).

    B travels in the task closure when it is small; a larger B is cut into
    column blocks of at most ``broadcast_cells`` cells, each block multiplied
    in its own pass, and the blocks of a row are put back together with one
    aggregation by row_id.
    """
    m = b.shape[1]
    if b.size <= broadcast_cells:
        return _map_rows(rows, width, m, lambda a: a @ b)
    cols = max(1, broadcast_cells // max(1, b.shape[0]))
    parts = None
    for block, start in enumerate(range(0, m, cols)):
        piece = np.ascontiguousarray(b[:, start:start + cols])
        out = _map_rows(rows, width, piece.shape[1], lambda a, p=piece: a @ p).withColumn("block", F.lit(block))
        parts = out if parts is None else parts.unionByName(out)
    return (parts.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("block", "values"))).alias("_b"))
            .select("row_id", F.flatten(F.transform("_b", lambda x: x.getField("values"))).alias("values")))
