"""Passenger statistics on a stream of bus readings.

Per bus the stream keeps the all-time total and the smallest non-zero and
largest running total. Each micro-batch computes its running totals with the
chunk-parallel scan (``operators.passengers.running_totals``), so a bus with
most of the messages is spread over many tasks, offsets them by the bus's
total saved after the previous micro-batch, and merges one aggregation per
bus into the saved table. Every micro-batch that brought valid data also
writes one fleet-average emission (sum of all totals over the number of buses
so far); crowding alerts of every message go to their own sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators import bus as bus_ops
from civicflow.operators import passengers as pax
from civicflow.operators import scan
from civicflow.streaming.common import BATCH_COL, dedup_stream, latest_batch, write_batch

STATS_SCHEMA = T.StructType([
    T.StructField("bus_id", T.StringType()), T.StructField("total_passengers", T.LongType()),
    T.StructField("min_running_total", T.LongType()), T.StructField("max_running_total", T.LongType())])
# Larger than any micro-batch id: "the newest batch".
LAST = 1 << 62


# How often the fleet average is published while messages arrive.
FLEET_TRIGGER = {"processingTime": "20 seconds"}


def update_statistics(batch: DataFrame, previous: DataFrame | None,
                      chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per-bus statistics after ``batch`` (valid messages), continuing from
    ``previous`` (the table after the earlier messages, ``STATS_SCHEMA``).

    A ``min_running_total`` of 0 means the running total never left 0, since
    0 is never a non-zero minimum.
    """
    run = pax.running_totals(batch, chunk_rows)
    if previous is not None:
        base = previous.select("bus_id", F.col("total_passengers").alias("_base"))
        run = (scan.join_summary(run, base, ["bus_id"])
               .withColumn("running_total", F.col("running_total") + F.coalesce("_base", F.lit(0).cast("long"))))
    now = run.groupBy("bus_id").agg(
        F.max_by("running_total", F.struct(*pax.ORDER)).alias("_total"),
        F.min(F.when(F.col("running_total") != 0, F.col("running_total"))).alias("_min"),
        F.max("running_total").alias("_max"))
    if previous is None:
        merged = now.select("bus_id", F.col("_total").alias("total_passengers"), F.col("_min").alias("min_nz"),
                            F.col("_max").alias("max_running_total"))
    else:
        prev_min = F.when(F.col("min_running_total") != 0, F.col("min_running_total"))
        merged = (previous.join(now, "bus_id", "full")
                  .select("bus_id", F.coalesce("_total", "total_passengers").alias("total_passengers"),
                          F.least(prev_min, F.col("_min")).alias("min_nz"),
                          F.greatest("max_running_total", "_max").alias("max_running_total")))
    return merged.select("bus_id", "total_passengers",
                         F.coalesce("min_nz", F.lit(0).cast("long")).alias("min_running_total"),
                         "max_running_total")


def start_statistics(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict = FLEET_TRIGGER,
                     chunk_rows: int = scan.DEFAULT_CHUNK_ROWS):
    """Per-bus statistics, crowding alerts and fleet averages under ``out_root``.

    Each trigger that brings messages publishes one fleet average, one without publishes none.
    """
    spark = stream.sparkSession
    valid = bus_ops.valid_readings(dedup_stream(stream))
    tagged = valid.select("seq", "bus_id", "received_at", "timestamp", "people_in_bus", "bus_capacity")

    def stats_sink(batch: DataFrame, batch_id: int) -> None:
        rows = f"{out_root}/input"
        write_batch(batch.select("seq", "bus_id", "received_at", "people_in_bus"), rows, batch_id)
        batch = spark.read.parquet(f"{rows}/batch_id={batch_id}")
        prev = latest_batch(spark, f"{out_root}/buses", batch_id)
        write_batch(update_statistics(batch, prev, chunk_rows), f"{out_root}/buses", batch_id)
        if not batch.isEmpty():
            current = spark.read.parquet(f"{out_root}/buses/batch_id={batch_id}")
            write_batch(pax.fleet_average(current), f"{out_root}/fleet_average", batch_id)

    alerts_query = (bus_ops.high_density_alerts(tagged).writeStream.format("parquet")
                    .option("path", f"{out_root}/high_density_alerts")
                    .option("checkpointLocation", checkpoint + "/alerts")
                    .trigger(**trigger).start())
    stats_query = (tagged.writeStream.foreachBatch(stats_sink).option("checkpointLocation", checkpoint + "/stats")
                   .trigger(**trigger).start())
    return stats_query, alerts_query


def start_window_average(stream: DataFrame, out_root: str, checkpoint: str, lateness: str = "6 hours",
                         trigger: dict | None = None):
    """Average passengers per bus of each twenty-minute window, published to
    ``out_root/average_passengers`` whenever a micro-batch changes it.

    Windows stay open until ``lateness`` behind the newest event time; an open
    window keeps its total and its set of bus ids, so its size is the fleet's.
    """
    rows = (bus_ops.valid_readings(dedup_stream(stream)).filter(F.col("people_in_bus").isNotNull())
            .withColumn("event_time", F.timestamp_seconds(F.col("timestamp"))).withWatermark("event_time", lateness))
    averages = (rows.groupBy(F.window("event_time", pax.WINDOW).alias("w"))
                .agg(F.sum("people_in_bus").cast("long").alias("total_passengers"),
                     F.size(F.collect_set("bus_id")).cast("long").alias("buses"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "total_passengers", "buses",
                        (F.col("total_passengers") / F.col("buses")).alias("average_passengers")))
    return (averages.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_root}/average_passengers", batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def window_averages(spark: SparkSession, out_root: str) -> DataFrame:
    """Every window as last published."""
    published = spark.read.parquet(f"{out_root}/average_passengers")
    columns = [c for c in published.columns if c != BATCH_COL]
    return (published.groupBy("window_start").agg(F.max_by(F.struct(*columns), BATCH_COL).alias("_last"))
            .select("_last.*"))


def current_statistics(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The per-bus table written by the newest micro-batch."""
    return latest_batch(spark, f"{out_root}/buses", LAST)


def last_fleet_average(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The newest fleet-average emission."""
    return latest_batch(spark, f"{out_root}/fleet_average", LAST)
