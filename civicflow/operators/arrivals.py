"""How good the arrival estimates are: estimated minutes against the time the
bus actually reached the station next.

A report counts as an arrival when its position is within ``radius_km`` of the
station (0: exactly at it). Every other report with a finite estimate is
matched with the same bus's next arrival in event time (timestamp, then seq),
found as a running minimum over the bus's later reports, if that arrival comes
within ``horizon_minutes`` (a later one belongs to another trip). The running minimum
uses the chunk-parallel scan of ``operators.scan`` in reverse event order, so
a bus that sends most of the reports is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import service as S
from civicflow.operators import scan

EVENT_ORDER = ["timestamp", "seq"]
# An arrival more than this many minutes after a report does not match it.
HORIZON_MINUTES = 120.0


def next_arrivals(estimates: DataFrame, radius_km: float = 0.0,
                  chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``at_station`` and ``next_arrival``: the event time of the bus's
    first arrival at or after each report (null if it never arrives again).

    Needs ``seq``, ``bus_id``, ``timestamp``, ``distance_km``; rows with a null
    ``bus_id`` are left out.
    """
    rows = (estimates.filter(F.col("bus_id").isNotNull())
            .withColumn("at_station", F.coalesce(F.col("distance_km") <= F.lit(float(radius_km)), F.lit(False)))
            .withColumn("_arr_us", F.when(F.col("at_station"), S.micros(F.col("timestamp")))))
    # Latest first: a running max of the negated arrival time over the rows
    # "before" in this order is the earliest arrival at or after each row.
    reverse = [F.col(c).desc() for c in EVENT_ORDER]
    chunked = scan.assign_chunks(rows, ["bus_id"], reverse, chunk_rows)
    out = scan.running(chunked, ["bus_id"], reverse, -F.col("_arr_us"), "max", include_current=True, out="_neg")
    return (out.withColumn("next_arrival", -F.col("_neg") / F.lit(1e6))
            .drop("_neg", "_arr_us", scan.CHUNK))


def estimate_quality(estimates: DataFrame, radius_km: float = 0.0, horizon_minutes: float = HORIZON_MINUTES,
                     chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per bus: reports with a finite estimate away from the station, how many
    were followed by an arrival within the horizon, and the mean, mean
    absolute and largest absolute error (estimated minus actual minutes) over
    those."""
    rows = next_arrivals(estimates, radius_km, chunk_rows)
    scored = rows.filter(~F.col("at_station") & F.col("arrival_minutes").isNotNull()
                         & ~F.isnan("arrival_minutes") & (F.col("arrival_minutes") != F.lit(float("inf"))))
    actual = (F.col("next_arrival") - F.col("timestamp")) / F.lit(60.0)
    error = F.when(actual <= F.lit(float(horizon_minutes)), F.col("arrival_minutes") - actual)
    return (scored.withColumn("_err", error)
            .groupBy("bus_id")
            .agg(F.count(F.lit(1)).alias("estimates"),
                 F.count("_err").alias("matched"),
                 F.avg("_err").alias("mean_error_minutes"),
                 F.avg(F.abs("_err")).alias("mean_abs_error_minutes"),
                 F.max(F.abs("_err")).alias("max_abs_error_minutes")))
