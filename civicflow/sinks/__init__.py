"""Writers: quarantine tables, text topics, CSV and JSON-lines logs, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: How CSV files are written and read: quotes are doubled, only line feeds end a row.
CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Quarantine rows that could not be decoded, as Parquet."""
    rejects.write.mode("append").parquet(path)


def write_lines(df: DataFrame, line: F.Column, path: str) -> None:
    """Publish one text line per row (a folder standing in for a topic).

    Line breaks become blanks: JSON has them only between its parts, where they mean the same.
    """
    df.select(F.translate(line, "\r\n", "  ").alias("value")).write.mode("append").text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON lines that keep null fields as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV files that each start with a header line. Text is kept verbatim; an
    empty text is a quoted empty field, a null an unquoted one."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str):
    """Read CSV files written with ``CSV_OPTIONS``.

    Text may hold line breaks, so a file is read by one task; it was also
    written by one.
    """
    # Unquoted empty fields become this value and thereby null; quoted ones stay empty text.
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", nullValue="\0").csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "append") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
