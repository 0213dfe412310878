"""Topic streams: arrival estimates, consumer-group replay and the live map feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import bus as bus_ops
from civicflow.plans.bus import arrival_estimates
from civicflow.streaming.common import dedup_stream


def start_arrivals(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Estimate every position's arrival and append one nested record per
    estimate to the arrivals table (exactly-once file sink)."""
    est = arrival_estimates(dedup_stream(stream))
    return (est.writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_group_reader(stream: DataFrame, group_id: str, out: str, checkpoint: str,
                       trigger: dict | None = None):
    """One consumer group: its own checkpoint, so a new group starts from the
    earliest message and a restarted group resumes where it stopped."""
    rows = dedup_stream(stream).select(F.lit(group_id).alias("group_id"), "seq", "bus_id", "timestamp")
    return (rows.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_map_feed(stream: DataFrame, feed: str, checkpoint: str, trigger: dict | None = None):
    """Publish every message's map JSON to the feed (with its arrival order)."""
    msgs = dedup_stream(stream)
    out = msgs.select("seq", "received_at", bus_ops.map_json(msgs).alias("json"))
    return (out.writeStream.format("parquet").option("path", feed)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_position_feed(stream: DataFrame, connected_at: str, feed: str, checkpoint: str, trigger: dict | None = None):
    """Send the text of every bus position that arrives from ``connected_at`` (UTC) on to one client's feed.

    A client sees nothing that arrived before it connected, and all that comes later, however
    old its own timestamp. Each client has its own feed and checkpoint.
    """
    new = dedup_stream(stream.where(F.col("received_at") >= F.lit(connected_at).cast("timestamp")))
    text = F.to_json(F.struct("bus_id", "timestamp", "location", "speed"), {"ignoreNullFields": "false"})
    return (new.select("seq", text.alias("json")).writeStream.format("parquet").option("path", feed)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def map_contents(spark: SparkSession, feed: str) -> DataFrame:
    """What the self-clearing map currently shows, from the published feed."""
    return bus_ops.recent_positions(spark.read.parquet(feed)).select("seq", "json")
