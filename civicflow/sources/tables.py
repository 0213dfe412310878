"""Reading the telemetry tables and removing redelivered messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_messages(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per message: redelivered copies share ``key`` and are identical.

    Deduplication shuffles on the message offset, which is spread evenly, so a
    hot bus or location does not skew it; the map side already drops copies
    that land in the same partition.
    """
    return df.dropDuplicates([key])


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table, one file or a folder of files, as a stream (stands in for the topic)."""
    schema, table = read_table(spark, data_dir, name).schema, table_path(data_dir, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_folder(spark, table, schema, max_files_per_trigger)
    # File streams read folders only, so a single file is picked out of its folder by name.
    return stream_folder(spark, data_dir, schema, max_files_per_trigger, f"{name}.parquet")


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None, names: str | None = None) -> DataFrame:
    """Read the Parquet files of ``folder`` as a stream, oldest files first; ``names`` is a pattern for them."""
    reader = spark.readStream.format("parquet").schema(schema)
    if names:
        reader = reader.option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
