"""Bus and station jobs: validation, crowding, live map, arrivals, passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import sinks
from civicflow.functions import geo
from civicflow.functions import keys as K
from civicflow.operators import arrivals
from civicflow.operators import bus as bus_ops
from civicflow.operators import passengers as pax
from civicflow.operators import scan
from civicflow.session import new_work_dir
from civicflow.sources import bus_protobuf
from civicflow.sources.tables import distinct_messages, read_table

BUS_COLUMNS = ["seq", "bus_id", "bus_type", "location", "bus_capacity", "people_in_bus", "driving_time",
               "driving_speed", "engine_temperature", "timestamp", "black_box", "fuel_level",
               "battery_level", "received_at"]


def bus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus readings, one row per message offset."""
    return distinct_messages(read_table(spark, data_dir, "bus_readings"))


def valid_bus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bus messages with a bus id. The id filter runs before the
    deduplication shuffle, so it reaches the Parquet scan."""
    return distinct_messages(bus_ops.valid_readings(read_table(spark, data_dir, "bus_readings")))


def valid_bus_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_bus_messages(spark, data_dir).select(*BUS_COLUMNS)


def technical_condition_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_ops.technical_scores(valid_bus_messages(spark, data_dir))


def high_density_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_ops.high_density_alerts(valid_bus_messages(spark, data_dir))


def bus_map_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_ops.map_messages(bus_messages(spark, data_dir))


def recent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = bus_messages(spark, data_dir).select("seq", "bus_id", "location", "timestamp", "received_at")
    return bus_ops.recent_positions(msgs).select("seq", "bus_id", "location", "timestamp")


def passenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pax.totals(valid_bus_messages(spark, data_dir))


def fleet_average_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pax.fleet_average(pax.totals(valid_bus_messages(spark, data_dir)))


def passenger_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pax.reading_extremes(valid_bus_messages(spark, data_dir))


def running_passenger_total(spark: SparkSession, data_dir: str,
                            chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    valid = valid_bus_messages(spark, data_dir).select("seq", "bus_id", "people_in_bus", "received_at")
    return pax.running_totals(valid, chunk_rows).select("seq", "bus_id", "running_total")


def running_total_extremes(spark: SparkSession, data_dir: str,
                           chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    valid = valid_bus_messages(spark, data_dir).select("seq", "bus_id", "people_in_bus", "received_at")
    return pax.running_extremes(pax.running_totals(valid, chunk_rows))


def windowed_average_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pax.windowed_average(valid_bus_messages(spark, data_dir))


def crowding_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How crowded each bus was, hour by hour, to plan extra vehicles."""
    return bus_ops.crowding_by_hour(valid_bus_messages(spark, data_dir))


def station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(read_table(spark, data_dir, "station_positions"))


def distance_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_messages(spark, data_dir).select("seq", "bus_id", geo.distance_km().alias("distance_km"))


def arrival_estimates(positions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distance, minutes and notice for each position (stateless; batch or
    stream), plus the input columns named in ``keep``."""
    dist = geo.distance_km()
    minutes = geo.arrival_minutes(dist)
    return positions.select("seq", "bus_id", "location", geo.destination().alias("destination"),
                            dist.alias("distance_km"), minutes.alias("arrival_minutes"),
                            geo.arrival_notice(minutes).alias("notice"), *keep)


def arrival_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    est = arrival_estimates(station_messages(spark, data_dir))
    return est.select("seq", "bus_id", F.col("arrival_minutes").alias("minutes"), "notice")


def arrival_records(estimates: DataFrame) -> DataFrame:
    """The nested record stored per estimate."""
    return estimates.select("seq", "bus_id", "location", F.col("arrival_minutes").alias("arrival_time"),
                            "destination")


def store_arrivals(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append one arrival record per position to the arrivals table and read it back."""
    path = table_dir or new_work_dir(spark, "store_arrivals") + "/bus_arrivals"
    sinks.write_table(arrival_records(arrival_estimates(station_messages(spark, data_dir))), path)
    return spark.read.parquet(path)


def bus_arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the arrival stream (see ``streaming.arrivals``)."""
    return arrival_estimates(station_messages(spark, data_dir))


def arrival_estimate_quality(spark: SparkSession, data_dir: str, radius_km: float = 0.0,
                             horizon_minutes: float = arrivals.HORIZON_MINUTES) -> DataFrame:
    """Per bus, estimated minutes against the next actual arrival at the
    station, to check the flat-distance estimate (see ``operators.arrivals``)."""
    estimates = arrival_estimates(station_messages(spark, data_dir), keep=("timestamp",))
    return arrivals.estimate_quality(estimates, radius_km, horizon_minutes)


def publish_bus_readings(spark: SparkSession, data_dir: str, dialect: str = "double",
                         topic_dir: str | None = None) -> DataFrame:
    """Every bus reading as a binary bus message in the bus topic folder."""
    path = topic_dir or new_work_dir(spark, "publish_bus_readings")
    sinks.write_table(bus_protobuf.encode_readings(bus_messages(spark, data_dir), dialect), path)
    return spark.read.parquet(path)


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_messages(spark, data_dir).select("seq", K.position_key().alias("key"))


# Reference SQL (DuckDB), used by the tests.

DISTINCT_VALID_BUS_SQL = """valid_bus AS (
  SELECT DISTINCT ON (seq) * FROM bus_readings WHERE bus_id IS NOT NULL AND bus_id <> '' ORDER BY seq
)"""

VALID_BUS_READINGS_SQL = f"WITH {DISTINCT_VALID_BUS_SQL} SELECT * FROM valid_bus"

TECHNICAL_SCORE_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL}
SELECT seq, bus_id, (engine_temperature / 120e0 + (1e0 - driving_speed / 100e0)) / 2e0 AS technical,
       0.5e0 * ((engine_temperature / 120e0 + (1e0 - driving_speed / 100e0)) / 2e0) AS service_probability_at_zero
FROM valid_bus"""

HIGH_DENSITY_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL}
SELECT seq, bus_id, timestamp, people_in_bus / nullif(bus_capacity, 0) AS load
FROM valid_bus WHERE people_in_bus / nullif(bus_capacity, 0) > 0.8e0"""

PASSENGER_TOTALS_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL}
SELECT bus_id, CAST(coalesce(sum(people_in_bus), 0) AS BIGINT) AS total_passengers, count(*) AS messages
FROM valid_bus GROUP BY bus_id"""

FLEET_AVERAGE_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
t AS (SELECT bus_id, coalesce(sum(people_in_bus), 0) AS total FROM valid_bus GROUP BY bus_id)
SELECT CAST(sum(total) AS DOUBLE) / count(*) AS average_passengers, count(*) AS buses FROM t HAVING count(*) > 0"""

PASSENGER_EXTREMES_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL}
SELECT bus_id, min(people_in_bus) AS min_passengers, max(people_in_bus) AS max_passengers
FROM valid_bus GROUP BY bus_id"""

RUNNING_TOTAL_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL}
SELECT seq, bus_id, CAST(sum(coalesce(people_in_bus, 0)) OVER (PARTITION BY bus_id ORDER BY received_at, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM valid_bus"""

RUNNING_EXTREMES_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
r AS ({RUNNING_TOTAL_SQL.split("WITH " + DISTINCT_VALID_BUS_SQL)[1]})
SELECT bus_id, CAST(coalesce(min(running_total) FILTER (WHERE running_total <> 0), 0) AS BIGINT) AS min_running_total,
       max(running_total) AS max_running_total
FROM r GROUP BY bus_id"""

WINDOWED_AVERAGE_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
w AS (SELECT *, time_bucket(INTERVAL 20 MINUTE, make_timestamp(CAST(trunc(timestamp * 1e6) AS BIGINT))) AS ws
      FROM valid_bus WHERE people_in_bus IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 20 MINUTE AS window_end, CAST(sum(people_in_bus) AS BIGINT) AS total_passengers,
       count(DISTINCT bus_id) AS buses, CAST(sum(people_in_bus) AS DOUBLE) / count(DISTINCT bus_id) AS average_passengers
FROM w GROUP BY ws"""

RECENT_POSITIONS_SQL = """WITH d AS (SELECT DISTINCT ON (seq) * FROM bus_readings ORDER BY seq),
n AS (SELECT count(*) AS n FROM d),
r AS (SELECT seq, bus_id, location, timestamp, row_number() OVER (ORDER BY received_at DESC, seq DESC) AS k FROM d)
SELECT seq, bus_id, location, timestamp FROM r, n WHERE k <= (n.n - 1) % 100 + 1"""

DISTANCE_SQL = """SELECT seq, bus_id, sqrt((location.lat - 47.560) ** 2 + (location.lon - 7.590) ** 2) * 111.32 AS distance_km
FROM (SELECT DISTINCT ON (seq) * FROM station_positions ORDER BY seq)"""

ARRIVAL_NOTICES_SQL = """WITH d AS (SELECT DISTINCT ON (seq) *, sqrt((location.lat - 47.560e0) ** 2 + (location.lon - 7.590e0) ** 2) * 111.32e0 AS km
FROM station_positions ORDER BY seq),
m AS (SELECT seq, bus_id, CASE WHEN km IS NULL OR speed IS NULL THEN NULL WHEN speed <= 0 THEN 'inf'::DOUBLE
      ELSE km / speed * 60e0 END AS minutes FROM d)
SELECT seq, bus_id, minutes,
       CASE WHEN minutes IS NOT NULL THEN 'Bus ' || coalesce(bus_id, 'None') || ' will arrive in approximately '
            || CASE WHEN isinf(minutes) THEN 'inf' ELSE printf('%.2f', minutes) END || ' minutes.' END AS notice
FROM m"""

SAMPLE_KEYS_SQL = """SELECT seq, 'bus/' || bus_id || '/location/' || printf('%.6f', timestamp) AS key
FROM (SELECT DISTINCT ON (seq) * FROM station_positions ORDER BY seq)"""

STORE_ARRIVALS_SQL = """SELECT seq, bus_id, location,
       CASE WHEN location IS NULL OR speed IS NULL THEN NULL WHEN speed <= 0 THEN 'inf'::DOUBLE
            ELSE sqrt((location.lat - 47.560e0) ** 2 + (location.lon - 7.590e0) ** 2) * 111.32e0 / speed * 60e0 END
         AS arrival_time,
       {'lat': 47.560e0, 'lon': 7.590e0} AS destination
FROM (SELECT DISTINCT ON (seq) * FROM station_positions ORDER BY seq)"""

CROWDING_BY_HOUR_SQL = f"""WITH {DISTINCT_VALID_BUS_SQL},
l AS (SELECT bus_id, date_trunc('hour', make_timestamp(CAST(trunc(timestamp * 1e6) AS BIGINT))) AS hour,
             people_in_bus / nullif(bus_capacity, 0) AS load FROM valid_bus)
SELECT bus_id, hour, count(*) AS messages, count(*) FILTER (WHERE load > 0.8e0) AS crowded, max(load) AS max_load,
       count(*) FILTER (WHERE load > 0.8e0) / count(*) AS crowded_share
FROM l GROUP BY bus_id, hour"""

ARRIVAL_QUALITY_SQL = """WITH d AS (SELECT DISTINCT ON (seq) *, sqrt((location.lat - 47.560e0) ** 2 + (location.lon - 7.590e0) ** 2) * 111.32e0 AS km
FROM station_positions ORDER BY seq),
m AS (SELECT seq, bus_id, timestamp, coalesce(km <= 0e0, false) AS at_station,
             CASE WHEN km IS NULL OR speed IS NULL THEN NULL WHEN speed <= 0 THEN 'inf'::DOUBLE ELSE km / speed * 60e0 END AS minutes
      FROM d WHERE bus_id IS NOT NULL),
a AS (SELECT *, min(CASE WHEN at_station THEN CAST(round(timestamp * 1e6) AS BIGINT) END)
             OVER (PARTITION BY bus_id ORDER BY timestamp, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / 1e6 AS next_arrival
      FROM m),
e AS (SELECT bus_id, CASE WHEN (next_arrival - timestamp) / 60e0 <= 120e0 THEN minutes - (next_arrival - timestamp) / 60e0 END AS err FROM a
      WHERE NOT at_station AND minutes IS NOT NULL AND NOT isnan(minutes) AND NOT isinf(minutes))
SELECT bus_id, count(*) AS estimates, count(err) AS matched, avg(err) AS mean_error_minutes,
       avg(abs(err)) AS mean_abs_error_minutes, max(abs(err)) AS max_abs_error_minutes
FROM e GROUP BY bus_id"""
