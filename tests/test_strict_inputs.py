"""Payloads, keys and streams at the edges: bad JSON, line breaks in keys, late files of a folder table."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from civicflow.functions import keys
from civicflow.sources.air_json import parse_air_messages
from civicflow.sources.tables import stream_table
from civicflow.streaming.common import dedup_stream, run_to_end

# Made-up payloads: one good reading, then text that only looks like one.
GOOD = '{"location": "Park", "timestamp": 1.0, "pm2_5": 2, "pm10": 3, "o3": 4}'
BAD = [GOOD.replace("2,", '"NaN",'), GOOD.replace("2,", "NaN,"), GOOD.replace("2,", '"Infinity",'),
       GOOD.replace('"', "'"), GOOD + " and more", GOOD + "," + GOOD, "", None]


def test_only_whole_json_objects_are_readings(spark):
    df = spark.createDataFrame(list(enumerate([GOOD, *BAD])), "seq long, value string")
    readings, rejects = parse_air_messages(df)
    assert [r.seq for r in readings.collect()] == [0]
    assert sorted(r.seq for r in rejects.collect()) == list(range(1, len(BAD) + 1))


def test_a_final_line_break_belongs_to_the_key(spark):
    df = spark.createDataFrame([("bus/Bus7",), ("bus/Bus7\n",)], "key string")
    assert [r.key for r in df.where(keys.matches(F.col("key"), "bus/Bus7")).collect()] == ["bus/Bus7"]


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_keep_late_rows_of_any_table(spark, tmp_path, as_folder):
    """Newest file first, one file per micro-batch, each row delivered twice."""
    hours = 6 if as_folder else 1
    target = tmp_path / "t.parquet"
    for hour in range(hours):
        part = spark.range(hour * 10, hour * 10 + 10).select(
            F.col("id").alias("seq"), F.timestamp_seconds(F.lit(3600 * 2 * hour)).alias("received_at"))
        part.union(part).coalesce(1).write.parquet(str(tmp_path / f"part{hour}"))
    if as_folder:
        target.mkdir()
    for i, hour in enumerate(reversed(range(hours))):
        source = next((tmp_path / f"part{hour}").glob("part-*.parquet"))
        copy = target / f"{hour}.parquet" if as_folder else target
        copy.write_bytes(source.read_bytes())
        os.utime(copy, (time.time() - 1000 + i, time.time() - 1000 + i))
    rows = dedup_stream(stream_table(spark, str(tmp_path), "t", 1))
    run_to_end(rows.writeStream.format("parquet").option("path", str(tmp_path / "out")).option(
        "checkpointLocation", str(tmp_path / "chk")).trigger(availableNow=True).start())
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(10 * hours))
