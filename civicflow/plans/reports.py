"""Fleet report jobs for workshop, timetable, operations and air-quality staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import air as A
from civicflow.operators import reports
from civicflow.plans.air import VALID_AIR_SQL, air_readings
from civicflow.plans.bus import DISTINCT_VALID_BUS_SQL, valid_bus_messages
from civicflow.sources.air_json import is_one_json_value, parse_air_payload, strict_json
from civicflow.sources.tables import distinct_messages, read_table

POLLUTANTS = ["pm2_5", "pm10", "no2", "co2", "o3", "so2"]


def fault_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which faults keep coming back: per bus and error code, how often and when."""
    return reports.fault_codes(valid_bus_messages(spark, data_dir))


def bus_trips(spark: SparkSession, data_dir: str, max_gap_seconds: float = 300.0) -> DataFrame:
    """Times, distance and passengers of every trip, to refine routes and timetables."""
    return reports.trips(valid_bus_messages(spark, data_dir), max_gap_seconds)


def delivery_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far delivery lags behind per topic and hour, to decide when to add consumers."""
    times = ["seq", "received_at", "timestamp"]
    air = read_table(spark, data_dir, "air_messages").select(
        "seq", "received_at", strict_json(F.col("value"), "timestamp double").getField("timestamp").alias("timestamp"))
    topics = {"bus_data": read_table(spark, data_dir, "bus_readings").select(*times),
              "bus_locations": read_table(spark, data_dir, "station_positions").select(*times),
              "air_quality_data": air.filter(F.col("timestamp").isNotNull())}
    messages = None
    for topic, rows in topics.items():
        rows = distinct_messages(rows).withColumn("topic", F.lit(topic))
        messages = rows if messages is None else messages.unionByName(rows)
    return reports.delivery_latency(messages)


def restricted_area_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often buses still drive through areas they should avoid."""
    readings, _ = air_readings(spark, data_dir)
    air = readings.select("seq", "location", "timestamp", (A.air_index() > F.lit(A.RESTRICTED_INDEX)).alias("restricted"))
    return reports.restricted_exposure(valid_bus_messages(spark, data_dir), air,
                                       read_table(spark, data_dir, "air_areas"))


def line_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long passengers wait at the station for each line, by hour of day, to improve the timetable."""
    return reports.line_waits(distinct_messages(read_table(spark, data_dir, "station_stops"), "stop_id"))


def air_quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the air gets better or worse: the lasting daily change of each pollutant at each location.

    A reading counts for the pollutants it has, so it need not be complete.
    """
    messages = distinct_messages(read_table(spark, data_dir, "air_messages").select("seq", "value"))
    readings = messages.where(is_one_json_value(F.col("value"))).select(parse_air_payload(F.col("value")).alias("p")).select("p.*").where(
        "location IS NOT NULL AND timestamp IS NOT NULL")
    values = readings.select("location", F.to_date(F.timestamp_seconds("timestamp")).alias("day"), F.explode(F.create_map(
        *(x for name in POLLUTANTS for x in (F.lit(name), F.col(name))))).alias("pollutant", "value"))
    daily = values.where("value IS NOT NULL").groupBy("location", "pollutant", "day").agg(F.avg("value").alias("value"))
    return reports.median_trends(daily, ["location", "pollutant"])


# Reference SQL (DuckDB), used by the tests.

FAULT_CODES_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
c AS (SELECT bus_id, timestamp, unnest(list_distinct(black_box.error_codes)) AS error_code FROM valid_bus)
SELECT bus_id, error_code, count(*) AS messages,
       count(DISTINCT CAST(make_timestamp(CAST(trunc(timestamp * 1e6) AS BIGINT)) AS DATE)) AS days,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM c WHERE error_code IS NOT NULL GROUP BY bus_id, error_code"""

BUS_TRIPS_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
g AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w > 300, true) AS starts FROM valid_bus
      WINDOW w AS (PARTITION BY bus_id ORDER BY timestamp, seq)),
t AS (SELECT *, sum(starts::INT) OVER (PARTITION BY bus_id ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING) AS trip FROM g),
p AS (SELECT bus_id, trip, sqrt((location.lat - lag(location.lat) OVER w) ** 2
                                + (location.lon - lag(location.lon) OVER w) ** 2) * 111.32e0 AS km
      FROM t WHERE location.lat IS NOT NULL AND location.lon IS NOT NULL
      WINDOW w AS (PARTITION BY bus_id, trip ORDER BY timestamp, seq)),
d AS (SELECT bus_id, trip, sum(km) AS km FROM p GROUP BY ALL)
SELECT t.bus_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       coalesce(any_value(km), 0e0) AS distance_km, avg(people_in_bus) AS mean_passengers, max(people_in_bus) AS max_passengers
FROM t LEFT JOIN d ON d.bus_id = t.bus_id AND d.trip = t.trip GROUP BY t.bus_id, t.trip"""

DELIVERY_LATENCY_SQL = """WITH m AS (
  SELECT DISTINCT 'bus_data' AS topic, seq, received_at, timestamp FROM bus_readings
  UNION ALL SELECT DISTINCT 'bus_locations', seq, received_at, timestamp FROM station_positions
  UNION ALL SELECT DISTINCT 'air_quality_data', seq, received_at, CAST(json_extract(value, '$.timestamp') AS DOUBLE)
  FROM air_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
l AS (SELECT topic, date_trunc('hour', received_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS hour,
             (epoch_us(received_at) - CAST(round(timestamp * 1e6) AS BIGINT)) / 1e3 AS ms FROM m)
SELECT topic, hour, count(*) AS messages, avg(ms) AS mean_ms, max(ms) AS max_ms,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms,
       quantile_disc(ms, 0.99) AS p99_ms, quantile_disc(ms, 0.999) AS p999_ms
FROM l GROUP BY topic, hour"""

RESTRICTED_EXPOSURE_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
{VALID_AIR_SQL},
inside AS (SELECT DISTINCT b.seq, b.timestamp, a.location FROM valid_bus b JOIN air_areas a
           ON b.location.lat >= lat_min AND b.location.lat < lat_max AND b.location.lon >= lon_min AND b.location.lon < lon_max),
exposed AS (SELECT DISTINCT seq FROM (
  SELECT i.seq, last((v.pm2_5 + v.pm10) + v.o3 > 180 ORDER BY v.timestamp, v.seq) AS restricted
  FROM inside i JOIN valid_air v ON v.location = i.location AND v.timestamp <= i.timestamp
  GROUP BY i.seq, i.location) WHERE restricted)
SELECT bus_id, date_trunc('hour', make_timestamp(CAST(floor(timestamp * 1e6) AS BIGINT))) AS hour,
       count(*) AS reports, count(e.seq) AS restricted_reports
FROM valid_bus b LEFT JOIN exposed e ON e.seq = b.seq GROUP BY ALL"""


LINE_WAITS_SQL = """WITH s AS (SELECT DISTINCT stop_id, line, arrived_at FROM station_stops WHERE line <> ''),
g AS (SELECT line, CAST(hour(make_timestamp(CAST(floor(arrived_at * 1e6) AS BIGINT))) AS INT) AS hour,
             arrived_at - lag(arrived_at) OVER (PARTITION BY line ORDER BY arrived_at, stop_id) AS gap FROM s)
SELECT line, hour, count(*) AS gaps, avg(gap) AS mean_gap, max(gap) AS longest_gap,
       CASE WHEN sum(gap) > 0 THEN sum(gap * gap) / (2 * sum(gap)) END AS mean_wait FROM g WHERE gap IS NOT NULL GROUP BY ALL"""

AIR_TRENDS_SQL = f"""WITH m AS (SELECT DISTINCT seq, value FROM air_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.location') = 'VARCHAR' AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
v AS (SELECT value, unnest({POLLUTANTS}) AS pollutant FROM m),
d AS (SELECT json_extract_string(value, '$.location') AS location, pollutant,
             CAST(make_timestamp(CAST(floor(CAST(json_extract(value, '$.timestamp') AS DOUBLE) * 1e6) AS BIGINT)) AS DATE) AS day,
             avg(CAST(json_extract(value, '$.' || pollutant) AS DOUBLE)) AS value
      FROM v WHERE json_type(value, '$.' || pollutant) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY ALL),
p AS (SELECT a.location, a.pollutant, median((b.value - a.value) / (b.day - a.day)) AS slope
      FROM d a JOIN d b ON a.location = b.location AND a.pollutant = b.pollutant AND a.day < b.day GROUP BY ALL)
SELECT location, pollutant, (SELECT count(*) FROM d WHERE d.location = p.location AND d.pollutant = p.pollutant) AS days,
       CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS slope_per_day FROM p"""
