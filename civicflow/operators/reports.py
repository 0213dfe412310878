"""Fleet reports: recurring faults, trips, delivery latency, drives through restricted areas.

Anything "per bus (or location) in event order" uses the chunk-parallel scans
of ``operators.scan``, so a key with a third of all rows is spread over many
tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import geo
from civicflow.operators import scan
from civicflow.session import ship_package

# Side of a map cell, about a kilometre.
CELL_DEGREES = 0.01
EVENT_ORDER = ["timestamp", "seq"]
# Slopes nearer to 0 are rounding.
LEAST_SLOPE = 1e-6
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99, "p999_ms": 0.999}


def _hour(micros) -> F.Column:
    return F.date_trunc("hour", F.timestamp_micros(micros))


def fault_codes(valid: DataFrame) -> DataFrame:
    """How often and when each bus reported each error code; a message counts once per code."""
    per_day = (valid.select("bus_id", "timestamp", F.explode(F.array_distinct(F.array_compact(
                   F.col("black_box.error_codes")))).alias("error_code"))
               .groupBy("bus_id", "error_code", F.to_date(F.timestamp_seconds("timestamp")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    return (per_day.groupBy("bus_id", "error_code")
            .agg(F.sum("n").alias("messages"), F.count("day").alias("days"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


def trips(valid: DataFrame, max_gap_seconds: float = 300.0,
          chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cut each bus's readings, in event order, where a gap exceeds ``max_gap_seconds``.

    The distance follows successive positions of a trip; readings without a
    position are skipped.
    """
    key = ["bus_id"]
    rows = scan.assign_chunks(valid.select(*key, *EVENT_ORDER, "location", "people_in_bus"), key, EVENT_ORDER, chunk_rows)
    rows = scan.running(rows, key, EVENT_ORDER, F.col("timestamp"), "max", False, "_before")
    starts = F.col("_before").isNull() | (F.col("timestamp") - F.col("_before") > F.lit(float(max_gap_seconds)))
    rows = scan.running(rows, key, EVENT_ORDER, starts.cast("long"), "sum", True, "trip")
    placed = F.col("location.lat").isNotNull() & F.col("location.lon").isNotNull()
    # The largest (time, seq) so far is the latest reading that has a position.
    rows = scan.running(rows, key, EVENT_ORDER, F.when(placed, F.struct(*EVENT_ORDER, "trip", "location")),
                        "max", False, "_last")
    step = F.when(placed & (F.col("_last.trip") == F.col("trip")),
                  F.sqrt(F.pow(F.col("location.lat") - F.col("_last.location.lat"), 2)
                         + F.pow(F.col("location.lon") - F.col("_last.location.lon"), 2)) * F.lit(geo.KM_PER_DEGREE))
    return (rows.withColumn("_km", step).groupBy("bus_id", "trip")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"),
                 F.avg("people_in_bus").alias("mean_passengers"), F.max("people_in_bus").alias("max_passengers"))
            .drop("trip"))


def delivery_latency(messages: DataFrame, chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Latency per ``topic`` and arrival hour; needs ``received_at`` and ``timestamp``.

    A percentile is the smallest latency that at least that share of the
    messages does not exceed. It is read off a running count over the distinct
    latencies, so no task holds all latencies of an hour.
    """
    group = ["topic", "hour"]
    arrived = F.unix_micros("received_at")
    counts = (messages.select("topic", _hour(arrived).alias("hour"),
                              (arrived - F.round(F.col("timestamp") * 1e6).cast("long")).alias("us"))
              .groupBy(*group, "us").agg(F.count(F.lit(1)).alias("n")))
    chunked = scan.assign_chunks(counts, group, ["us"], chunk_rows)
    upto = scan.running(chunked, group, ["us"], F.col("n"), "sum", True, "_upto")
    totals = counts.groupBy(*group).agg(F.sum("n").alias("messages"), F.sum(F.col("us") * F.col("n")).alias("_sum"))
    ms = F.col("us") / F.lit(1000.0)
    return (scan.join_summary(upto, totals, group).groupBy(*group)
            .agg(F.first("messages").alias("messages"),
                 (F.first("_sum") / F.first("messages") / F.lit(1000.0)).alias("mean_ms"), F.max(ms).alias("max_ms"),
                 *[F.min(F.when(F.col("_upto") >= F.ceil(F.col("messages") * F.lit(share)), ms)).alias(name)
                   for name, share in PERCENTILES.items()]))


def inside_areas(points: DataFrame, areas: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """``points`` (``lat``, ``lon``) with the ``location`` of every area rectangle they are in.

    The map is cut into square cells: a point meets only rectangles that reach into its own
    cell, however many there are elsewhere. Edges count as in ``min <= x < max``.
    """
    number = lambda degrees: F.floor(F.col(degrees) / cell)
    cells = areas.where("lat_min < lat_max AND lon_min < lon_max").select(
        "location", "lat_min", "lat_max", "lon_min", "lon_max",
        F.explode(F.sequence(number("lat_min"), number("lat_max"))).alias("_row"), number("lon_min").alias("_from"), number("lon_max").alias("_to"))
    cells = cells.withColumn("_column", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
    placed = points.where("lat IS NOT NULL AND lon IS NOT NULL").withColumns({"_row": number("lat"), "_column": number("lon")})
    return placed.join(cells, ["_row", "_column"]).where(
        "lat >= lat_min AND lat < lat_max AND lon >= lon_min AND lon < lon_max").drop(
        "_row", "_column", "lat_min", "lat_max", "lon_min", "lon_max")


def restricted_exposure(valid: DataFrame, air: DataFrame, areas: DataFrame,
                        chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Reports per bus and hour, and how many of them were made inside an area
    whose latest air reading (``location``, ``timestamp``, ``seq``,
    ``restricted``) was restricted."""
    reports = valid.select("seq", "bus_id", "timestamp", "location.lat", "location.lon",
                           _hour(F.floor(F.col("timestamp") * 1e6).cast("long")).alias("hour"))
    inside = inside_areas(reports, areas)
    # Air readings stand before reports of the same time.
    events = (air.select("location", "timestamp", F.lit(0).alias("kind"), "seq", "restricted")
              .unionByName(inside.select("location", "timestamp", F.lit(1).alias("kind"), "seq", "bus_id", "hour"),
                           allowMissingColumns=True))
    order = ["timestamp", "kind", "seq"]
    events = scan.assign_chunks(events, ["location"], order, chunk_rows)
    state = F.when(F.col("kind") == 0, F.struct("timestamp", "seq", "restricted"))
    # A report in two rectangles of one location stands twice, hence the distinct.
    exposed = (scan.running(events, ["location"], order, state, "max", True, "_state")
               .filter((F.col("kind") == 1) & F.col("_state.restricted")).select("seq", "bus_id", "hour").distinct())
    return (reports.select("bus_id", "hour", F.lit(1).alias("all"), F.lit(0).alias("exposed"))
            .unionByName(exposed.select("bus_id", "hour", F.lit(0).alias("all"), F.lit(1).alias("exposed")))
            .groupBy("bus_id", "hour")
            .agg(F.sum("all").alias("reports"), F.sum("exposed").alias("restricted_reports")))


def line_waits(stops: DataFrame, chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Gaps between a line's successive arrivals, by the UTC hour of day of the later one.

    ``mean_wait`` is how long a passenger waits who comes at a random moment of these gaps:
    long gaps catch more passengers than short ones.
    """
    key, order = ["line"], ["arrived_at", "stop_id"]
    rows = scan.assign_chunks(stops.where("line <> ''").select(*key, *order), key, order, chunk_rows)
    rows = scan.running(rows, key, order, F.col("arrived_at"), "max", False, "before").where("before IS NOT NULL")
    gaps = rows.select("line", F.hour(F.timestamp_seconds("arrived_at")).alias("hour"), (F.col("arrived_at") - F.col("before")).alias("gap"))
    total = F.sum("gap")
    return gaps.groupBy("line", "hour").agg(
        F.count("*").alias("gaps"), F.avg("gap").alias("mean_gap"), F.max("gap").alias("longest_gap"),
        F.when(total > 0, F.sum(F.col("gap") * F.col("gap")) / (2 * total)).alias("mean_wait"))


def median_trends(daily: DataFrame, keys: list[str]) -> DataFrame:
    """The median slope over all pairs of days of each series (``keys``, ``day``, ``value``).

    Single bad days hardly move it. A series has one value a day, so its days fit into one
    row and their pairs into one array; a series of one day has no trend.
    """
    series = daily.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        F.unix_date("day").alias("day"), "value"))).alias("days")).where(F.size("days") > 1)

    def run(batches):
        for batch in batches:
            slopes = []
            for days in batch["days"]:
                day, value = (days.values.field(name).to_numpy().astype(float) for name in ("day", "value"))
                a, b = np.triu_indices(len(day), 1)
                slope = float(np.median((value[b] - value[a]) / (day[b] - day[a])))
                slopes.append(slope if abs(slope) >= LEAST_SLOPE else 0.0)
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array([len(d) for d in batch["days"]], pa.int64()),
                                              pa.array(slopes, pa.float64())], [*keys, "days", "slope_per_day"])

    ship_package(daily.sparkSession)
    return series.mapInArrow(run, ", ".join(f"{k} string" for k in keys) + ", days long, slope_per_day double")
