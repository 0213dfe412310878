"""Singular value decompositions of matrices whose rows are spread over the cluster.

Rows are reduced by QR: the triangle R of a stack of rows has the same singular values and
right singular vectors, but at most as many rows as columns. Every task reduces its own
rows, and the triangles are stacked and reduced again until one is left. Unlike sums
of squares, this keeps small singular values right down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.session import cut_lineage, ship_package

#: Triangles of one matrix are reduced in this many tasks, step by step, before the last one.
FAN_IN = (32, 4)
#: Rows and columns that are reduced at a time.
PANEL = 256
#: Squared errors below this are rounding.
ROUNDING = 1e-9
#: Numbers in one slice of all images of a size.
SLICE_CELLS = 1 << 20


class Triangle:
    """The rows added so far: as they are, or reduced to a triangle once they are more than the columns.

    Rows are rotated into the triangle in place, ``PANEL`` of them and of its columns at a time, so that a wide
    matrix takes little more memory than the triangle.
    """

    def __init__(self):
        self.square: np.ndarray | None = None
        self.parts: list[np.ndarray] = []
        self.rows = 0

    def add(self, rows: np.ndarray) -> None:
        self.parts.append(rows)
        self.rows += len(rows)
        if self.rows > max(PANEL, rows.shape[1] if self.square is None else 0):
            self._reduce(rows.shape[1])

    def reduced(self) -> np.ndarray:
        if self.parts and (self.square is not None or self.rows > self.parts[0].shape[1]):
            self._reduce(self.parts[0].shape[1])
        return np.concatenate(self.parts) if self.square is None else self.square

    def _reduce(self, width: int) -> None:
        if self.square is None:
            self.square = np.zeros((width, width))
        block: list[np.ndarray] = []
        while self.parts:
            block.append(self.parts.pop())
            if not self.parts or sum(map(len, block)) >= PANEL:
                rows, block = np.concatenate(block), []
                step = PANEL if width > PANEL else len(rows)
                for at in range(0, len(rows), step):
                    self._rotate(rows[at:at + step])
        self.rows = 0

    def _rotate(self, rows: np.ndarray) -> None:
        # Rows of another triangle begin with zeros, which need no work.
        first = int(rows.any(axis=0).argmax()) // PANEL * PANEL
        rows = rows[:, first:]
        for at in range(first, len(self.square), PANEL):
            panel = self.square[at:at + PANEL, at:]
            stack = np.concatenate([panel, rows])
            if stack.shape[1] <= PANEL:
                panel[:] = np.linalg.qr(stack, mode="r")
            else:
                q, r = np.linalg.qr(stack[:, :PANEL], mode="complete")
                rest = q.T @ stack[:, PANEL:]
                panel[:, :PANEL], panel[:, PANEL:], rows = r[:PANEL], rest[:PANEL], rest[PANEL:]


def right_vectors(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(s descending, V by columns), one for every column; the largest entry of each vector is positive."""
    width = triangle.shape[1]
    if len(triangle) < width:
        triangle = np.concatenate([triangle, np.zeros((width - len(triangle), width))])
    s, vt = np.linalg.svd(triangle, full_matrices=False)[1:]
    flip = np.sign(vt[np.arange(width), np.abs(vt).argmax(axis=1)])
    return s, (vt * np.where(flip == 0, 1, flip)[:, None]).T


def _matrix(values: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(values), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix, np.float64).ravel()))


def blocks_of(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(number, up to ``PANEL`` positions at which it stands) until all are named."""
    for number in np.unique(matrix):
        at = np.flatnonzero(matrix == number)
        for start in range(0, len(at), PANEL):
            yield number, at[start:start + PANEL]


def reduce_rows(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]] | None = None) -> DataFrame:
    """One triangle per task and matrix, as rows of ``matrix`` (a number) and ``values``.

    ``read`` turns a batch into (matrix, rows of it); by default ``rows`` has these columns.
    A task holds little more than the triangle, or twice its own rows if they are fewer.
    """
    schema = pa.schema([("matrix", pa.int64()), ("values", pa.list_(pa.float64()))])

    def by_matrix(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        matrix = batch["matrix"].to_numpy()
        for number, at in blocks_of(matrix):
            yield number, _matrix(batch["values"].take(pa.array(at)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangles: dict[int, Triangle] = {}
        for batch in batches:
            if batch.num_rows:
                for number, part in (read or by_matrix)(batch):
                    triangles.setdefault(int(number), Triangle()).add(part)
        for number in list(triangles):
            out = triangles.pop(number).reduced()
            step = max(1, SLICE_CELLS // out.shape[1])
            for at in range(0, len(out), step):
                part = out[at:at + step]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), number)), _lists(part)], schema=schema)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, "matrix long, values array<double>")


def combine(triangles: DataFrame) -> DataFrame:
    """Reduce the triangles of each matrix to one, first in ``FAN_IN`` groups."""
    for groups in FAN_IN:
        spread = triangles.withColumn("part", F.spark_partition_id() % groups)
        triangles = reduce_rows(spread.repartition("matrix", "part").select("matrix", "values"))
    return reduce_rows(triangles.repartition("matrix"))


def thin_svd(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(s descending, V by columns) of the matrix with rows ``values``, each ``width`` numbers.

    Only one triangle of ``width`` rows reaches the driver. Missing ranks, and a table without rows, have s = 0.
    """
    found = combine(reduce_rows(rows.select(F.lit(0).cast("long").alias("matrix"), "values"))).select("values").collect()
    return right_vectors(np.array([row["values"] for row in found], np.float64).reshape(-1, width))


def _size() -> Column:
    return F.shiftleft(F.col("n_rows").cast("long"), 32).bitwiseOR(F.col("n_cols").cast("long"))


def shared_bases(images: DataFrame, k: int) -> DataFrame:
    """The first ``k`` right singular vectors of all images of each size, one image a row of the matrix.

    ``images`` has ``path``, ``n_rows``, ``n_cols``, ``bit_depth`` and ``pixels``. The smaller side of the
    matrix is reduced: the pixels if there are more images than pixels, else the images, for
    which slices of all images are brought together. Its square must fit into one task. Returns
    ``matrix`` (the size as one number), ``k`` (at most images and pixels) and ``basis``, pixels times k by
    rows. Vectors beyond the rank are zero.
    """
    spark = images.sparkSession
    ship_package(spark)
    images = images.withColumn("matrix", _size())
    sizes = images.groupBy("matrix").agg(F.count("*").alias("images"), F.first(F.size("pixels")).alias("cells"))
    images = images.join(sizes, "matrix")

    def by_image(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        matrix, depth = batch["matrix"].to_numpy(), batch["bit_depth"].to_numpy()
        for number, at in blocks_of(matrix):
            yield number, _matrix(batch["pixels"].take(pa.array(at))) / (2.0 ** depth[at] - 1)[:, None]

    def slices_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """(row, pixels times images) of every slice."""
        for row, images in enumerate(batch["images"]):
            depth, pixels = (images.values.field(name) for name in ("bit_depth", "pixels"))
            yield row, (_matrix(pixels) / (2.0 ** depth.to_numpy() - 1)[:, None]).T

    step = F.greatest(F.lit(1), F.floor(F.lit(SLICE_CELLS) / F.col("images"))).cast("int")
    wide = images.where("images <= cells").select("matrix", "path", "bit_depth", "pixels", step.alias("step"), F.explode(
        F.sequence(F.lit(0), F.floor((F.col("cells") - 1) / step).cast("int"))).alias("slice"))
    piece = F.slice("pixels", F.col("slice") * F.col("step") + 1, F.col("step"))
    slices = cut_lineage(spark, wide.groupBy("matrix", "slice").agg(
        F.sort_array(F.collect_list(F.struct("path", "bit_depth", piece.alias("pixels")))).alias("images")), "image-slices")
    triangles = reduce_rows(images.where("images > cells").select("matrix", "bit_depth", "pixels"), by_image).union(
        reduce_rows(slices, lambda batch: ((batch["matrix"][row].as_py(), part) for row, part in slices_of(batch))))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, values in zip(batch["matrix"].to_pylist(), batch["values"]):
                rows.setdefault(number, []).append(values.values.to_numpy())
        for number in list(rows):
            s, v = right_vectors(np.stack(rows.pop(number)))
            kept = min(k, len(s))
            yield pa.RecordBatch.from_pydict({"matrix": [number], "k": pa.array([kept], pa.int32()), "s": [s[:kept]],
                                              "vectors": [v[:, :kept].ravel()]})

    # The last reduction leaves all rows of a matrix in one task.
    vectors = cut_lineage(spark, combine(triangles).mapInArrow(
        decompose, "matrix long, k int, s array<double>, vectors array<double>"), "singular-vectors")

    def to_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From vectors over images to vectors over the pixels of a slice."""
        for batch in batches:
            for row, part in slices_of(batch) if batch.num_rows else ():
                s = batch["s"][row].values.to_numpy()
                u = batch["vectors"][row].values.to_numpy().reshape(part.shape[1], len(s))
                real = s > s.max(initial=0) * max(part.shape) * np.finfo(float).eps
                basis = np.where(real, part @ u / np.where(real, s, 1), 0)
                yield pa.RecordBatch.from_arrays([batch[c].slice(row, 1) for c in ("matrix", "slice", "k")] + [
                    pa.array([basis.ravel()], pa.list_(pa.float64()))], ["matrix", "slice", "k", "basis"])

    over_pixels = slices.join(vectors, "matrix").mapInArrow(to_pixels, "matrix long, slice int, k int, basis array<double>")
    joined = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("slice", "basis"))), lambda x: x["basis"]))
    return over_pixels.groupBy("matrix", "k").agg(joined.alias("basis")).union(
        vectors.join(sizes.where("images > cells"), "matrix").select("matrix", "k", "vectors"))


def project_images(images: DataFrame, bases: DataFrame) -> DataFrame:
    """Every image as its products with its size's basis, and the squared error of the image rebuilt from them.

    The bases are brought to the tasks whole: k numbers for each pixel of each image size.
    """
    spark = images.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast({row["matrix"]: np.array(row["basis"]).reshape(-1, row["k"]) if row["k"] else None
                                         for row in bases.toLocalIterator()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coefficients, errors = [], []
            for matrix, depth, pixels in zip(batch["matrix"].to_pylist(), batch["bit_depth"].to_pylist(), batch["pixels"]):
                x, basis = pixels.values.to_numpy() / (2.0 ** depth - 1), held.value[matrix]
                basis = np.zeros((len(x), 0)) if basis is None else basis
                c = x @ basis
                rest = x - basis @ c
                coefficients.append(c)
                errors.append(float(rest @ rest))
            columns = [batch[c] for c in ("path", "n_rows", "n_cols")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(c) for c in coefficients], pa.int32()), pa.array(coefficients, pa.list_(pa.float64())),
                 pa.array([e if e >= ROUNDING else 0.0 for e in errors], pa.float64())],
                ["path", "n_rows", "n_cols", "k", "coefficients", "squared_error"])

    return images.withColumn("matrix", _size()).select("path", "n_rows", "n_cols", "bit_depth", "pixels", "matrix").mapInArrow(
        run, "path string, n_rows int, n_cols int, k int, coefficients array<double>, squared_error double")
