"""Ingest jobs of the binary and framed transports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow import sinks
from civicflow.session import cut_lineage, new_work_dir
from civicflow.sources import bus_protobuf
from civicflow.sources.framed import split_frames
from civicflow.sources.tables import read_table


def bus_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary bus messages by their dialect; undecodable payloads are
    quarantined with their seq, bytes and the decoder's reason."""
    payloads = read_table(spark, data_dir, "bus_payloads")
    decoded = cut_lineage(spark, bus_protobuf.decode_payloads(payloads, keep=["seq", "value"]),
                          "bus_payload_ingest_decoded")
    readings, rejects = bus_protobuf.split_decoded(decoded, keep=["seq", "value"])
    sinks.write_rejects(rejects, new_work_dir(spark, "bus_payload_ingest") + "/rejects")
    return readings.drop("value")


def framed_message_ingest(spark: SparkSession, data_dir: str, prefix: str = "BusData") -> DataFrame:
    """Subscribe to framed lines by prefix and split them into topic and payload;
    kept lines without a space are quarantined."""
    kept, rejects = split_frames(read_table(spark, data_dir, "bus_frames"), prefix)
    sinks.write_rejects(rejects, new_work_dir(spark, "framed_message_ingest") + "/rejects")
    return kept


FRAMED_INGEST_SQL = """SELECT line_id, split_part(line, ' ', 1) AS topic, substr(line, strpos(line, ' ') + 1) AS payload
FROM bus_frames WHERE starts_with(line, 'BusData') AND strpos(line, ' ') > 0"""

