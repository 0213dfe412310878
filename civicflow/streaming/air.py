"""Air-quality streams: processor with two destinations, broker processor, archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import sinks
from civicflow.operators import air as air_ops
from civicflow.sources.air_json import READING_COLUMNS, READING_SCHEMA, parse_air_payload
from civicflow.streaming.common import dedup_stream, read_batches, write_batch

BROKER_MESSAGE = ("seq long, kind string, location string, timestamp double, airquality_index double, "
                  "restricted boolean, message string")
ARCHIVE_COLUMNS = ["seq", *READING_COLUMNS]


def parse_stream(stream: DataFrame) -> DataFrame:
    """Deduplicated messages with the parsed payload in ``_p`` and the raw ``value``."""
    return dedup_stream(stream).select("seq", "value", parse_air_payload(F.col("value")).alias("_p"))


def _readings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_p._valid")).select("seq", *[F.col("_p." + c).alias(c) for c in READING_COLUMNS])


def start_alert_processor(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Enriched readings to ``out_root/processed``, alerts to ``out_root/alert``,
    unreadable messages to ``out_root/rejects``; one folder per micro-batch."""
    parsed = parse_stream(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readings = _readings(batch)
        routed = air_ops.route(readings, "processed", "alert", dest_col="destination")
        write_batch(routed.filter(F.col("destination") == "processed"), f"{out_root}/processed", batch_id)
        write_batch(routed.filter(F.col("destination") == "alert"), f"{out_root}/alert", batch_id)
        write_batch(batch.filter(~F.col("_p._valid")).select("seq", "value"), f"{out_root}/rejects", batch_id)
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def alert_processor_output(spark: SparkSession, out_root: str) -> DataFrame:
    cols = ["seq", "destination", "location", "timestamp", "airquality_index", "restricted", "message"]
    parts = [read_batches(spark, f"{out_root}/{d}") for d in ("processed", "alert")]
    parts = [p.select(*cols) for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "seq long, destination string, location string, timestamp double, "
                                         "airquality_index double, restricted boolean, message string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_broker_processor(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Every reading and every closed-down alert to one output topic (JSON),
    invalid messages to rejects."""
    parsed = parse_stream(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        out = air_ops.broker_outputs(_readings(batch))
        write_batch(out, f"{out_root}/topic", batch_id, fmt="json", ignoreNullFields="false")
        write_batch(batch.filter(~F.col("_p._valid")).select("seq", "value"), f"{out_root}/rejects", batch_id)
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_broker_topic(spark: SparkSession, out_root: str) -> DataFrame:
    """The JSON messages that the broker processor published."""
    return spark.read.schema(BROKER_MESSAGE).json(f"{out_root}/topic").select(*(c.split()[0] for c in BROKER_MESSAGE.split(", ")))


def start_csv_archive(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Append each valid reading once to CSV files with a header (exactly-once file sink)."""
    readings = _readings(parse_stream(stream)).select(*ARCHIVE_COLUMNS)
    return (readings.writeStream.format("csv").options(**sinks.CSV_OPTIONS)
            .option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    schema = "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA.fields)
    return sinks.read_csv(spark, folder, schema)


def start_table_archive(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Append each valid reading once to a Parquet table partitioned by UTC date."""
    readings = _readings(parse_stream(stream)).withColumn(
        "date", F.to_date(F.timestamp_seconds(F.col("timestamp"))))
    return (readings.select("seq", "date", *READING_COLUMNS).writeStream.format("parquet")
            .partitionBy("date").option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

