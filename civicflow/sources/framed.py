"""Topic-framed text lines: '<topic> <json>'.

A subscriber keeps the lines that start with its prefix (byte for byte, so the
prefix 'BusData' also takes 'BusDataV2' lines; the empty prefix takes all) and
splits each at its first space. A kept line without a space is a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_frames(df: DataFrame, prefix: str = "", line: str = "line",
                 keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """(kept lines as ``keep`` + topic + payload, rejects as ``keep`` + line)."""
    text = F.col(line)
    subscribed = df if prefix == "" else df.filter(text.startswith(prefix))
    space = F.instr(text, " ")
    kept = (subscribed.filter(space > 0)
            .select(*keep, F.substring_index(text, " ", 1).alias("topic"),
                    F.expr(f"substring({line}, instr({line}, ' ') + 1)").alias("payload")))
    rejects = subscribed.filter(space == 0).select(*keep, text.alias("line"))
    return kept, rejects


def frame(topic: F.Column, payload: F.Column) -> F.Column:
    """'<topic> <payload>'."""
    return F.concat(topic, F.lit(" "), payload)
