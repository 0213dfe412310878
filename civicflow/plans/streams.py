"""Streaming jobs run over a table folder until it is exhausted.

Each job reads its table as a file stream (standing in for the topic), runs
with an ``availableNow`` trigger into a fresh folder under the checkpoint
root, and returns what its sinks hold afterwards. The same ``start_*``
functions run against a Kafka stream with a processing-time trigger in
production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import new_work_dir
from civicflow.sources.tables import stream_table
from civicflow.streaming import air as air_stream
from civicflow.streaming import passengers as pax_stream
from civicflow.streaming import service as svc_stream
from civicflow.streaming import topics
from civicflow.streaming.common import run_to_end

TO_THE_END = {"availableNow": True}


def air_quality_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "air_quality_alert_stream")
    run_to_end(air_stream.start_alert_processor(stream_table(spark, data_dir, "air_messages"),
                                                work + "/out", work + "/checkpoint"))
    return air_stream.alert_processor_output(spark, work + "/out")


def air_quality_broker_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "air_quality_broker_processor")
    run_to_end(air_stream.start_broker_processor(stream_table(spark, data_dir, "air_messages"),
                                                 work + "/out", work + "/checkpoint"))
    return air_stream.read_broker_topic(spark, work + "/out")


def air_quality_archive_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "air_quality_archive_csv")
    run_to_end(air_stream.start_csv_archive(stream_table(spark, data_dir, "air_messages"),
                                            work + "/archive", work + "/checkpoint"))
    return air_stream.read_csv_archive(spark, work + "/archive")


def air_quality_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "air_quality_archive_table")
    run_to_end(air_stream.start_table_archive(stream_table(spark, data_dir, "air_messages"),
                                              work + "/table", work + "/checkpoint"))
    return spark.read.parquet(work + "/table").select(*["seq", "date"] + air_stream.READING_COLUMNS)


def _tracking(spark: SparkSession, data_dir: str, clock: str, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    run_to_end(svc_stream.start_tracking(stream_table(spark, data_dir, "bus_readings"),
                                         work + "/out", work + "/checkpoint", clock))
    return svc_stream.tracking_events(spark, work + "/out")


def bus_service_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tracking(spark, data_dir, "per_bus", "bus_service_tracking")


def bus_service_tracking_shared_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tracking(spark, data_dir, "shared", "bus_service_tracking_shared_clock")


def passenger_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "passenger_statistics_stream")
    for q in pax_stream.start_statistics(stream_table(spark, data_dir, "bus_readings"),
                                         work + "/out", work + "/checkpoint", TO_THE_END):
        run_to_end(q)
    stats = pax_stream.current_statistics(spark, work + "/out")
    if stats is None:
        return spark.createDataFrame([], pax_stream.STATS_SCHEMA)
    return stats.select(*pax_stream.STATS_SCHEMA.fieldNames())


def fleet_average_emitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fleet-average stream and return its last emission.

    In service an average is published every 20 seconds; here the stream runs
    until the table is exhausted.
    """
    work = new_work_dir(spark, "fleet_average_emitter")
    for q in pax_stream.start_statistics(stream_table(spark, data_dir, "bus_readings"),
                                         work + "/out", work + "/checkpoint", TO_THE_END):
        run_to_end(q)
    avg = pax_stream.last_fleet_average(spark, work + "/out")
    if avg is None:
        return spark.createDataFrame([], "average_passengers double, buses long")
    return avg.select("average_passengers", "buses")


def passenger_average_stream(spark: SparkSession, data_dir: str, lateness: str = "6 hours") -> DataFrame:
    """Average passengers per bus of each twenty-minute window, as last published."""
    work = new_work_dir(spark, "passenger_average_stream")
    run_to_end(pax_stream.start_window_average(stream_table(spark, data_dir, "bus_readings"),
                                               work + "/out", work + "/checkpoint", lateness))
    return pax_stream.window_averages(spark, work + "/out")


def bus_arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "bus_arrival_estimates")
    run_to_end(topics.start_arrivals(stream_table(spark, data_dir, "station_positions"),
                                     work + "/bus_arrivals", work + "/checkpoint"))
    return spark.read.parquet(work + "/bus_arrivals")


def consumer_group_replay(spark: SparkSession, data_dir: str,
                          groups: tuple[str, ...] = ("group1", "group2", "group3")) -> DataFrame:
    work = new_work_dir(spark, "consumer_group_replay")
    for group in groups:
        run_to_end(topics.start_group_reader(stream_table(spark, data_dir, "bus_readings"), group,
                                             f"{work}/{group}/out", f"{work}/{group}/checkpoint"))
    parts = [spark.read.parquet(f"{work}/{g}/out") for g in groups]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_map_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "live_map_feed")
    run_to_end(topics.start_map_feed(stream_table(spark, data_dir, "bus_readings"),
                                     work + "/feed", work + "/checkpoint"))
    return topics.map_contents(spark, work + "/feed")


def live_position_feed(spark: SparkSession, data_dir: str, connected_at: str = "2025-03-17 00:00:00Z") -> DataFrame:
    """What a web client that connects at ``connected_at`` has been sent in the end."""
    work = new_work_dir(spark, "live_position_feed")
    run_to_end(topics.start_position_feed(stream_table(spark, data_dir, "station_positions"), connected_at,
                                          work + "/feed", work + "/checkpoint"))
    return spark.read.parquet(work + "/feed")


# Reference SQL (DuckDB) for the final results of the streams, used by the tests.

def _sql():
    from civicflow.plans import air, bus, service

    archive_table = air.AIR_INGEST_SQL.replace(
        "SELECT v.seq, v.location,",
        "SELECT v.seq, CAST(make_timestamp(CAST(trunc(v.timestamp * 1e6) AS BIGINT)) AS DATE) AS date, v.location,")
    stats = f"""SELECT t.bus_id, t.total_passengers, e.min_running_total, e.max_running_total
FROM ({bus.PASSENGER_TOTALS_SQL}) t JOIN ({bus.RUNNING_EXTREMES_SQL}) e USING (bus_id)"""
    arrivals = """WITH d AS (SELECT DISTINCT ON (seq) *, sqrt((location.lat - 47.560e0) ** 2 + (location.lon - 7.590e0) ** 2) * 111.32e0 AS km
FROM station_positions ORDER BY seq),
m AS (SELECT *, CASE WHEN km IS NULL OR speed IS NULL THEN NULL WHEN speed <= 0 THEN 'inf'::DOUBLE
      ELSE km / speed * 60e0 END AS minutes FROM d)
SELECT seq, bus_id, location, {'lat': 47.560e0, 'lon': 7.590e0} AS destination, km AS distance_km, minutes AS arrival_minutes,
       CASE WHEN minutes IS NOT NULL THEN 'Bus ' || coalesce(bus_id, 'None') || ' will arrive in approximately '
            || CASE WHEN isinf(minutes) THEN 'inf' ELSE printf('%.2f', minutes) END || ' minutes.' END AS notice
FROM m"""
    replay = """SELECT g.group_id, d.seq, d.bus_id, d.timestamp
FROM (SELECT DISTINCT ON (seq) seq, bus_id, timestamp FROM bus_readings ORDER BY seq) d,
     (VALUES ('group1'), ('group2'), ('group3')) g(group_id)"""
    return {
        "air_quality_alert_stream": air.routed_air_sql("processed", "alert", "destination"),
        "air_quality_archive_table": archive_table,
        "bus_service_tracking": f"SELECT bus_id, seq, timestamp FROM ({service.SERVICE_SCORES_PER_BUS_SQL}) WHERE reset",
        "bus_service_tracking_shared_clock":
            f"SELECT bus_id, seq, timestamp FROM ({service.SERVICE_SCORES_SHARED_SQL}) WHERE reset",
        "passenger_statistics_stream": stats,
        "fleet_average_emitter": bus.FLEET_AVERAGE_SQL,
        "passenger_average_stream": bus.WINDOWED_AVERAGE_SQL,
        "bus_arrival_estimates": arrivals,
        "consumer_group_replay": replay,
    }


STREAM_RESULTS_SQL = _sql()
