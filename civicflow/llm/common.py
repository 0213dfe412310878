"""Helpers shared by the document operators."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.session import ship_package
from civicflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and whole texts of the documents table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch | None], Iterable[dict]]],
                schema: str, at_end: bool = False) -> DataFrame:
    """Apply a per-task function to Arrow batches of ``df``.

    ``start`` runs once in each task and returns a function from a batch to
    dictionaries of columns; every dictionary becomes one output batch. With
    ``at_end`` the function gets None after the task's last batch.
    """
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema)
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in chain(batches, [None] * at_end):
            if batch is None or batch.num_rows:
                for columns in work(batch):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type, from_pandas=False) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The batch's texts one at a time; null counts as empty."""
    for value in batch.column(column):
        yield value.as_py() or ""


def fold(doc_id, folds: int) -> int:
    """Stable fold of a document: CRC-32 of its id as text."""
    return zlib.crc32(str(doc_id).encode()) % folds


def fold_column(folds: int, column: str = "doc_id"):
    """``fold`` as a column; a null id is in no fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
