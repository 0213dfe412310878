"""Stateless bus-message operators: validation, scores, crowding, map feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import service as S

# Load above which a bus is crowded (strictly above).
HIGH_DENSITY_LOAD = 0.8
# The live map clears itself when it holds this many positions.
MAP_CAPACITY = 100


def valid_readings(df: DataFrame) -> DataFrame:
    """Messages that carry a bus id: null and empty ids are dropped, others kept as sent."""
    return df.filter(F.col("bus_id").isNotNull() & (F.col("bus_id") != F.lit("")))


def technical_scores(df: DataFrame) -> DataFrame:
    tech = S.technical()
    return df.select("seq", "bus_id", tech.alias("technical"),
                     (F.lit(0.5) * tech).alias("service_probability_at_zero"))


def high_density_alerts(df: DataFrame) -> DataFrame:
    """One alert per message whose load exceeds 80% of capacity (no alert at capacity 0)."""
    load = F.try_divide(F.col("people_in_bus"), F.col("bus_capacity"))
    return (df.select("seq", "bus_id", "timestamp", load.alias("load"))
            .filter(F.col("load") > F.lit(HIGH_DENSITY_LOAD)))


def _num(col: str, kind: str = "double") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast(kind))


def map_json(df: DataFrame) -> F.Column:
    """The live map's JSON: nulls become '' or 0, power source is always empty."""
    loc = F.col("location")
    bb = F.col("black_box")
    location = F.struct(F.coalesce(loc.getField("lat"), F.lit(0.0)).alias("lat"),
                        F.coalesce(loc.getField("lon"), F.lit(0.0)).alias("lon"))
    black_box = F.struct(*[F.coalesce(bb.getField(f), F.lit(0.0)).alias(f)
                           for f in ["acceleration", "braking", "fuel_consumption", "tire_pressure"]],
                         F.coalesce(bb.getField("error_codes"), F.array().cast("array<int>")).alias("error_codes"))
    return F.to_json(F.struct(
        F.coalesce(F.col("bus_id"), F.lit("")).alias("bus_id"),
        F.coalesce(F.col("bus_type"), F.lit("")).alias("bus_type"),
        location.alias("location"),
        _num("bus_capacity", "int").alias("bus_capacity"),
        _num("people_in_bus", "int").alias("people_in_bus"),
        _num("driving_time").alias("driving_time"),
        _num("driving_speed").alias("driving_speed"),
        _num("engine_temperature").alias("engine_temperature"),
        _num("timestamp").alias("timestamp"),
        black_box.alias("black_box"),
        F.create_map().cast("map<string,string>").alias("power_source"),
    ))


def map_messages(df: DataFrame) -> DataFrame:
    return df.select("seq", map_json(df).alias("json"))


def recent_positions(df: DataFrame, capacity: int = MAP_CAPACITY,
                     order: tuple[str, ...] = ("received_at", "seq")) -> DataFrame:
    """What the self-clearing map shows after all messages: the last
    (n - 1) % capacity + 1 messages in arrival order.

    A distributed top-``capacity`` (no global sort; the window then ranks at
    most ``capacity`` rows) plus the count as a scalar subquery.
    """
    last = df.orderBy(*[F.col(c).desc() for c in order]).limit(capacity)
    ranked = last.withColumn("_from_end", F.row_number().over(Window.orderBy(*[F.col(c).desc() for c in order])))
    keep = df.agg((F.count(F.lit(1)) - 1) % capacity + 1).scalar()
    return ranked.filter(F.col("_from_end") <= keep).drop("_from_end")


def crowding_by_hour(valid: DataFrame) -> DataFrame:
    """Per bus and UTC hour of event time: messages, crowded messages (load
    above 80%), their share and the highest load (capacity 0 gives no load)."""
    load = F.try_divide(F.col("people_in_bus"), F.col("bus_capacity"))
    hour = F.date_trunc("hour", F.timestamp_seconds(F.col("timestamp")))
    return (valid.select("bus_id", hour.alias("hour"), load.alias("_load"))
            .groupBy("bus_id", "hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("_load") > F.lit(HIGH_DENSITY_LOAD), True)).alias("crowded"),
                 F.max("_load").alias("max_load"))
            .withColumn("crowded_share", F.col("crowded") / F.col("messages")))
