"""Products of matrices of which neither fits on one machine.

A matrix is a table of row pieces: ``row``, ``col`` and ``values``, the numbers of that row
from that column on. All others are zero, and pieces of a row don't overlap. For a product
both matrices are cut into square blocks, joined on the inner block number, multiplied
block by block, and the products added up, first within each task. Blocks of zeros don't exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import ship_package

#: Rows and columns of a block: half a megabyte of numbers.
BLOCK = 256


def cut_at_blocks(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` cut wherever a block of columns ends, with the number ``block`` of their columns."""
    end = F.expr("col + size(values)")
    cut = pieces.where(F.size("values") > 0).withColumn("block", F.explode(F.sequence(
        F.expr(f"col DIV {size}"), F.expr(f"(col + size(values) - 1) DIV {size}"))))
    first = F.greatest(F.col("col"), F.col("block") * size)
    length = F.least(end, (F.col("block") + 1) * size) - first
    return cut.select("row", "block", first.alias("col"), F.slice(
        "values", (first - F.col("col") + 1).cast("int"), length.cast("int")).alias("values"))


def to_blocks(pieces: DataFrame, size: int = BLOCK) -> DataFrame:
    """``i``, ``j`` and the row by row ``cells`` of every block that has a piece."""
    parts = cut_at_blocks(pieces, size).select(F.expr(f"row DIV {size}").alias("i"), F.col("block").alias("j"), F.struct(
        F.expr(f"(row % {size}) * {size} + col % {size}").cast("int").alias("at"), "values").alias("part"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, parts in enumerate(batch["parts"]):
                cells = np.zeros(size * size)
                at, values = (parts.values.field(name) for name in ("at", "values"))
                for start, numbers in zip(at.to_pylist(), values):
                    cells[start:start + len(numbers)] = numbers.values.to_numpy()
                yield pa.RecordBatch.from_arrays([batch["i"].slice(row, 1), batch["j"].slice(row, 1), pa.array(
                    [cells], pa.list_(pa.float64()))], ["i", "j", "cells"])

    ship_package(pieces.sparkSession)
    # A block has at most size * size numbers, so it fits into one row.
    return parts.groupBy("i", "j").agg(F.collect_list("part").alias("parts")).mapInArrow(fill, "i long, j long, cells array<double>")


def multiply(a: DataFrame, b: DataFrame, size: int = BLOCK) -> DataFrame:
    """The product of two matrices of row pieces, as row pieces of up to ``size`` columns.

    Rows and columns are numbered from 0. Pieces that are all zero are left out.
    """
    left = to_blocks(a, size).select("i", F.col("j").alias("inner_block"), F.col("cells").alias("a"))
    right = to_blocks(b, size).select(F.col("i").alias("inner_block"), "j", F.col("cells").alias("b"))

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = (batch[c][row].values.to_numpy().reshape(size, size) for c in ("a", "b"))
                yield pa.RecordBatch.from_arrays([batch["i"].slice(row, 1), batch["j"].slice(row, 1), pa.array(
                    [(x @ y).ravel()], pa.list_(pa.float64()))], ["i", "j", "cells"])

    products = left.join(right, "inner_block").select("i", "j", "a", "b").mapInArrow(product, "i long, j long, cells array<double>")
    blocks = products.groupBy("i", "j").agg(vector_to_array(Summarizer.sum(array_to_vector("cells"))).alias("cells"))
    # Rows are cut out before they are dealt out, so that none carries its whole block along.
    rows = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda r: F.slice("cells", r * size + 1, F.lit(size)))
    return blocks.select("i", "j", F.posexplode(rows).alias("r", "values")).select(
        (F.col("i") * size + F.col("r")).alias("row"), (F.col("j") * size).alias("col"), "values").where(
        F.exists("values", lambda x: x != 0))


def read_ranges(matrix: DataFrame, ranges: DataFrame, size: int = BLOCK) -> DataFrame:
    """``row``, ``col`` and all ``length`` numbers from there on, zeros included, for every row of ``ranges``."""
    touched = ranges.select("row", "col", "length", F.explode(F.sequence(
        F.expr(f"col DIV {size}"), F.expr(f"(col + length - 1) DIV {size}"))).alias("block"))
    pieces = cut_at_blocks(matrix, size).select("row", "block", F.struct(F.col("col").alias("at"), "values").alias("piece"))
    found = touched.join(pieces, ["row", "block"], "left").groupBy("row", "col", "length").agg(
        F.collect_list("piece").alias("pieces"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for col, length, pieces in zip(batch["col"].to_pylist(), batch["length"].to_pylist(), batch["pieces"]):
                values = np.zeros(length)
                for piece in pieces:
                    numbers, at = piece["values"].values.to_numpy(), piece["at"].as_py() - col
                    values[max(at, 0):max(at + len(numbers), 0)] = numbers[max(-at, 0):max(length - at, 0)]
                rows.append(values)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["col"], pa.array(rows, pa.list_(pa.float64()))], ["row", "col", "values"])

    return found.mapInArrow(fill, "row long, col long, values array<double>")
