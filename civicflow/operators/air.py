"""Air-quality enrichment, alerts and routing.

All operators here are stateless column expressions over typed readings (see
``sources.air_json``), so the same code runs on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import air as A


def enrich(readings: DataFrame) -> DataFrame:
    """Add ``processed`` (true), ``airquality_index`` and ``restricted`` (true or null)."""
    index = A.air_index()
    return readings.withColumns({
        "processed": F.lit(True),
        "airquality_index": index,
        "restricted": A.is_restricted(index),
    })


def restricted_alerts(readings: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One drivers' alert per reading whose index is above the limit."""
    index = A.air_index()
    return (readings.filter(index > F.lit(A.RESTRICTED_INDEX))
            .select(*keep, "location", "timestamp", F.lit(True).alias("restricted"),
                    A.restricted_message().alias("message")))


def closed_area_alerts(readings: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The broker variant's alert: fires on a true ``closed_down`` flag only."""
    return (readings.filter(F.col("closed_down") == F.lit(True))
            .select(*keep, "location", "timestamp", F.lit(True).alias("closed_down"),
                    A.closed_down_message().alias("message")))


def route(readings: DataFrame, processed_dest: str, alert_dest: str,
          dest_col: str = "topic", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Every enriched reading for ``processed_dest`` plus its alert, if any, for ``alert_dest``.

    One scan: each reading yields an array of one or two output structs that is
    exploded, instead of a union that would read the input twice.
    """
    index = A.air_index()
    over = index > F.lit(A.RESTRICTED_INDEX)
    processed = F.struct(F.lit(processed_dest).alias(dest_col), A.is_restricted(index).alias("restricted"),
                         F.lit(None).cast("string").alias("message"))
    alert = F.when(over, F.struct(F.lit(alert_dest).alias(dest_col), F.lit(True).alias("restricted"),
                                  A.restricted_message().alias("message")))
    return (readings
            .select(*keep, "location", "timestamp", index.alias("airquality_index"),
                    F.explode(F.array_compact(F.array(processed, alert))).alias("_o"))
            .select(*keep, F.col("_o." + dest_col).alias(dest_col), "location", "timestamp",
                    "airquality_index", "_o.restricted", "_o.message"))


def broker_outputs(readings: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The broker processor: each reading (kind 'reading') and, for a true
    ``closed_down`` flag, a closed-down alert (kind 'closed_down') on one topic."""
    index = A.air_index()
    reading = F.struct(F.lit("reading").alias("kind"), A.is_restricted(index).alias("restricted"),
                       F.lit(None).cast("string").alias("message"))
    closed = F.when(F.col("closed_down") == F.lit(True),
                    F.struct(F.lit("closed_down").alias("kind"), F.lit(None).cast("boolean").alias("restricted"),
                             A.closed_down_message().alias("message")))
    return (readings
            .select(*keep, "location", "timestamp", index.alias("airquality_index"),
                    F.explode(F.array_compact(F.array(reading, closed))).alias("_o"))
            .select(*keep, "_o.kind", "location", "timestamp", "airquality_index", "_o.restricted", "_o.message"))


def restricted_hours(readings: DataFrame) -> DataFrame:
    """Readings, restricted readings and the largest index per location and UTC hour."""
    index = A.air_index()
    hour = F.date_trunc("hour", F.timestamp_seconds(F.col("timestamp")))
    return (readings.select("location", hour.alias("hour"), index.alias("_i"))
            .groupBy("location", "hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("_i") > F.lit(A.RESTRICTED_INDEX), True)).alias("restricted_readings"),
                 F.max("_i").alias("max_index")))


def enriched_json(raw: str = "value") -> F.Column:
    """The raw JSON object with processed, airquality_index and restricted appended.

    Every input key and its text stay as they were; ``restricted`` is left out
    when the reading is not restricted (``to_json`` drops null fields).
    """
    index = A.air_index()
    added = F.to_json(F.struct(F.lit(True).alias("processed"), index.alias("airquality_index"),
                               A.is_restricted(index).alias("restricted")))
    body = F.regexp_replace(F.col(raw), r"\}\s*$", "")
    return F.concat(body, F.lit(", "), F.substring(added, 2, 1 << 30))


def alert_json() -> F.Column:
    """JSON of a restricted-area alert as published to drivers."""
    return F.to_json(F.struct("location", "timestamp", F.lit(True).alias("restricted"),
                              A.restricted_message().alias("message")))


POLLUTANTS = ["pm2_5", "pm10", "o3", "no2", "so2", "co2"]


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per location and UTC day: readings, mean and maximum of each pollutant
    (missing values skipped), the largest index and the restricted count."""
    index = A.air_index()
    day = F.to_date(F.timestamp_seconds(F.col("timestamp")))
    aggs = [F.count(F.lit(1)).alias("readings")]
    for p in POLLUTANTS:
        aggs += [F.avg(p).alias(f"mean_{p}"), F.max(p).alias(f"max_{p}")]
    aggs += [F.max("_i").alias("max_index"),
             F.count(F.when(F.col("_i") > F.lit(A.RESTRICTED_INDEX), True)).alias("restricted_readings")]
    return (readings.select("location", day.alias("day"), index.alias("_i"), *POLLUTANTS)
            .groupBy("location", "day").agg(*aggs))
