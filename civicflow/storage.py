"""Small files on the session's shared storage, written so that readers see all of a file or nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _rename(spark: SparkSession, draft, target, files, replace: bool) -> None:
    rename = spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE if replace else rename.NONE
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        files.makeQualified(draft), files.makeQualified(target), options)


def write_file(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Write ``text`` under a temporary name and rename it; an existing file is an error unless ``replace``."""
    target, files = _path(spark, path)
    draft, _ = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = files.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    _rename(spark, draft, target, files, replace)


def replace_table_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as the one Parquet file ``path``; readers find the old file or the new one, whole."""
    spark = df.sparkSession
    target, files = _path(spark, path)
    folder = f"{path}.{uuid.uuid4().hex}.tmp"
    df.repartition(1).write.parquet(folder)  # Only the writing is left to one task.
    part = next(name for name in names_in(spark, folder) if name.startswith("part-"))
    _rename(spark, _path(spark, f"{folder}/{part}")[0], target, files, True)
    files.delete(_path(spark, folder)[0], True)


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a file, or None if there is none."""
    target, files = _path(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    target, files = _path(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(target)) if files.exists(target) else []
