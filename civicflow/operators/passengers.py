"""Passenger statistics per bus and for the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators import scan

ORDER = ["received_at", "seq"]
WINDOW = "20 minutes"


def totals(valid: DataFrame) -> DataFrame:
    """All-time passengers and messages per bus (partial aggregation, so a hot bus is cheap)."""
    return (valid.groupBy("bus_id")
            .agg(F.coalesce(F.sum("people_in_bus"), F.lit(0)).cast("long").alias("total_passengers"),
                 F.count(F.lit(1)).alias("messages")))


def fleet_average(bus_totals: DataFrame) -> DataFrame:
    """Mean of the per-bus totals; no row at all when there is no bus."""
    return (bus_totals.agg(F.sum("total_passengers").alias("_sum"), F.count(F.lit(1)).alias("buses"))
            .filter(F.col("buses") > 0)
            .select((F.col("_sum").cast("double") / F.col("buses")).alias("average_passengers"), "buses"))


def reading_extremes(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("bus_id")
            .agg(F.min("people_in_bus").alias("min_passengers"), F.max("people_in_bus").alias("max_passengers")))


def running_totals(valid: DataFrame, chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each message's bus total so far (null counts add 0), chunk-parallel per bus."""
    chunked = scan.assign_chunks(valid, ["bus_id"], ORDER, chunk_rows)
    out = scan.running(chunked, ["bus_id"], ORDER, F.coalesce(F.col("people_in_bus").cast("long"), F.lit(0).cast("long")),
                       "sum", include_current=True, out="running_total")
    return out.drop(scan.CHUNK)


def running_extremes(running: DataFrame) -> DataFrame:
    """Smallest non-zero (0 if none) and largest running total per bus."""
    return (running.groupBy("bus_id")
            .agg(F.coalesce(F.min(F.when(F.col("running_total") != 0, F.col("running_total"))),
                            F.lit(0).cast("long")).alias("min_running_total"),
                 F.max("running_total").alias("max_running_total")))


def windowed_average(valid: DataFrame, window: str = WINDOW) -> DataFrame:
    """Passengers per bus in tumbling event-time windows aligned to the epoch."""
    rows = valid.filter(F.col("people_in_bus").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.col("timestamp")))
    return (rows.groupBy(F.window("event_time", window).alias("w"))
            .agg(F.sum("people_in_bus").cast("long").alias("total_passengers"),
                 F.count_distinct("bus_id").alias("buses"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_passengers", "buses",
                    (F.col("total_passengers") / F.col("buses")).alias("average_passengers")))
