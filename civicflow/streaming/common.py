"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def dedup_stream(stream: DataFrame, key: str = "seq", arrival: str = "received_at",
                 delay: str | None = None) -> DataFrame:
    """Drop redelivered copies without losing late messages.

    All keys seen are kept in the state store, which the session keeps in
    RocksDB. With ``delay`` the state is cleared that far behind the newest
    arrival time, and messages that come later than that are dropped.
    """
    if delay is None:
        return stream.dropDuplicates([key])
    return stream.withWatermark(arrival, delay).dropDuplicatesWithinWatermark([key])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Write one micro-batch to ``root/batch_id=<id>``, replacing a previous attempt."""
    writer = df.write.mode("overwrite")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(f"{root}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All written micro-batches under ``root`` (optionally only ids < ``before``)."""
    if not path_exists(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the micro-batch folders under ``root`` that hold a finished write.

    A directory listing (file-system metadata only, no Spark job); a folder
    counts once its writer's ``_SUCCESS`` marker exists, unless the committer
    is set not to write markers. Folders below the running micro-batch's id
    are complete either way: a micro-batch is committed only after its sink.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    markers = conf.get("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").lower() != "false"
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    prefix = f"{BATCH_COL}="
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if not markers or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)


def latest_batch(spark: SparkSession, root: str, before: int, fmt: str = "parquet",
                 schema=None) -> DataFrame | None:
    """The newest complete micro-batch output under ``root`` with id < ``before``."""
    ids = [i for i in batch_ids(spark, root) if i < before]
    if not ids:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.format(fmt).load(f"{root}/{BATCH_COL}={ids[-1]}")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
