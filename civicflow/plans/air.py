"""Air-quality jobs: ingest, enrichment, alerts, routing, publishing, hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import sinks
from civicflow.functions import air as A
from civicflow.functions import keys as K
from civicflow.operators import air as air_ops
from civicflow.operators import keyed
from civicflow.session import cut_lineage, new_work_dir
from civicflow.sources.air_json import READING_COLUMNS, parse_air_messages, parse_air_payload
from civicflow.sources.framed import split_frames
from civicflow.sources.tables import distinct_messages, read_table

# Store of air data and the keys it holds.
AIR_STORE = {"air": "environment/air_quality/**"}


def air_readings(spark: SparkSession, data_dir: str, keep_raw: bool = False):
    """(readings, rejects) of the air topic, one row per message offset.

    Payloads are parsed before deduplication so the shuffle carries typed
    columns rather than raw text.
    """
    raw = read_table(spark, data_dir, "air_messages")
    keep = ["seq", "value"] if keep_raw else ["seq"]
    parsed = raw.select("seq", "value", parse_air_payload(F.col("value")).alias("_p"))
    readings = distinct_messages(
        parsed.filter(F.col("_p._valid")).select(*keep, *[F.col("_p." + c).alias(c) for c in READING_COLUMNS]))
    rejects = distinct_messages(parsed.filter(~F.col("_p._valid")).select("seq", "value"))
    return readings, rejects


def air_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed air readings; undecodable payloads are written to a rejects table."""
    readings, rejects = air_readings(spark, data_dir)
    sinks.write_rejects(rejects, new_work_dir(spark, "air_json_ingest") + "/rejects")
    return readings.select("seq", *READING_COLUMNS)


def air_quality_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, _ = air_readings(spark, data_dir)
    return air_ops.enrich(readings).select("seq", "location", "timestamp", "processed",
                                           "airquality_index", "restricted")


def restricted_area_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, _ = air_readings(spark, data_dir)
    return air_ops.restricted_alerts(readings)


def closed_area_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, _ = air_readings(spark, data_dir)
    return air_ops.closed_area_alerts(readings)


def route_air_messages(spark: SparkSession, data_dir: str,
                       processed_topic: str = A.TOPIC_PROCESSED,
                       alert_topic: str = A.TOPIC_ALERTS) -> DataFrame:
    readings, _ = air_readings(spark, data_dir)
    return air_ops.route(readings, processed_topic, alert_topic, dest_col="topic")


def restricted_area_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which areas must buses avoid, and when: restricted readings per location and hour."""
    readings, _ = air_readings(spark, data_dir)
    return air_ops.restricted_hours(readings)


def pollutant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pollutant levels per location, beyond the restriction flag."""
    readings, _ = air_readings(spark, data_dir)
    return air_ops.daily_summary(readings)


def publish_air_json(spark: SparkSession, data_dir: str, framed: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Enriched readings as JSON text (optionally topic-framed), written to a folder."""
    readings, _ = air_readings(spark, data_dir, keep_raw=True)
    text = air_ops.enriched_json("value")
    if framed:
        text = F.concat(F.lit(A.TOPIC_PROCESSED + " "), text)
    # The lines carry no seq, so what is returned is kept beside them.
    out = cut_lineage(spark, readings.select("seq", text.alias("value")), "published_air")
    sinks.write_lines(out, F.col("value"), out_dir or new_work_dir(spark, "publish_air_json"))
    return out


def publish_air_samples(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every valid air reading under the key of its location and time, as the
    sensors publish it; the store keeps the last payload of each key."""
    readings, _ = air_readings(spark, data_dir, keep_raw=True)
    samples = cut_lineage(spark, readings.select(
        "seq", K.air_reading_key(F.col("location"), F.col("value")).alias("key"), F.col("value").alias("payload")),
        "air_samples")
    keyed.merge_samples(spark, store_dir or new_work_dir(spark, "publish_air_samples"), samples, AIR_STORE)
    return samples


def air_quality_request_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to each reading request with the enriched reading; keep the last
    processed reply and the last alert under their fixed store keys."""
    readings, rejects = air_readings(spark, data_dir, keep_raw=True)
    replies = readings.select("seq", air_ops.enriched_json("value").alias("reply"),
                              (A.air_index() > F.lit(A.RESTRICTED_INDEX)).alias("_restricted"),
                              air_ops.alert_json().alias("_alert"))
    work = new_work_dir(spark, "air_quality_request_reply")
    store = (replies.select(F.lit(A.KEY_PROCESSED).alias("key"), "seq", F.col("reply").alias("payload"))
             .unionByName(replies.filter("_restricted")
                          .select(F.lit(A.KEY_ALERTS).alias("key"), "seq", F.col("_alert").alias("payload")))
             .groupBy("key").agg(F.max_by(F.struct("seq", "payload"), "seq").alias("_last"))
             .select("key", "_last.seq", "_last.payload"))
    sinks.write_table(store, work + "/store", mode="overwrite")
    sinks.write_rejects(rejects, work + "/rejects")
    return replies.select("seq", "reply")


def framed_air_lines(spark: SparkSession, data_dir: str, prefix: str = A.TOPIC_AIR):
    """(readings with line_id, rejects) from the framed transport."""
    frames = read_table(spark, data_dir, "bus_frames")
    kept, bad_lines = split_frames(frames, prefix)
    readings, bad_payloads = parse_air_messages(kept, value="payload", keep=["line_id"])
    rejects = (bad_lines.select("line_id", "line")
               .unionByName(bad_payloads.select("line_id", F.col("payload").alias("line"))))
    return readings, rejects


def framed_air_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed air lines in; framed processed readings and alerts out."""
    readings, rejects = framed_air_lines(spark, data_dir)
    out = cut_lineage(spark, air_ops.route(readings, A.TOPIC_PROCESSED, A.TOPIC_ALERTS, dest_col="topic",
                                           keep=("line_id",)), "framed_air")
    work = new_work_dir(spark, "framed_air_processing")
    payload = F.to_json(F.struct("location", "timestamp", F.lit(True).alias("processed"),
                                 "airquality_index", "restricted", "message"))
    sinks.write_lines(out, F.concat_ws(" ", F.col("topic"), payload), work + "/out")
    sinks.write_rejects(rejects, work + "/rejects")
    return out


def keyed_air_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published samples in; processed data and alerts under their store keys."""
    samples = distinct_messages(read_table(spark, data_dir, "key_samples"))
    published = samples.filter(K.matches(F.col("key"), "environment/air_quality/publish/**"))
    readings, rejects = parse_air_messages(published, value="payload", keep=["seq"])
    out = air_ops.route(readings, A.KEY_PROCESSED, "alert", dest_col="out_key")
    out = out.withColumn("out_key", F.when(F.col("out_key") == "alert", K.alert_key()).otherwise(F.col("out_key")))
    out = cut_lineage(spark, out, "keyed_air")
    work = new_work_dir(spark, "keyed_air_processing")
    payload = F.to_json(F.struct("location", "timestamp", "airquality_index", "restricted", "message"))
    keyed.merge_samples(spark, work + "/store", out.select("seq", F.col("out_key").alias("key"), payload.alias("payload")),
                        AIR_STORE)
    sinks.write_rejects(rejects, work + "/rejects")
    return out


def air_quality_broker_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the broker processor; see ``streaming.air`` for the stream."""
    readings, _ = air_readings(spark, data_dir)
    return air_ops.broker_outputs(readings)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

def valid_air_sql(source: str, key: str = "seq", value: str = "value") -> str:
    """CTE ``valid_air`` of the valid payloads of ``source`` (columns ``key``, ``value``)."""
    number = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    checks = "\n".join(f"    AND coalesce(json_type({value}, '$.{n}') {number}, false)"
                       for n in ["timestamp", "pm2_5", "pm10", "o3"])
    return f"""
valid_air AS (
  SELECT {key}, {value} AS value,
         json_extract_string({value}, '$.location') AS location,
         CAST(json_extract({value}, '$.timestamp') AS DOUBLE) AS timestamp,
         CAST(json_extract({value}, '$.pm2_5') AS DOUBLE) AS pm2_5,
         CAST(json_extract({value}, '$.pm10') AS DOUBLE) AS pm10,
         CAST(json_extract({value}, '$.o3') AS DOUBLE) AS o3,
         CASE WHEN json_type({value}, '$.ClosedDown') = 'BOOLEAN'
              THEN CAST(json_extract({value}, '$.ClosedDown') AS BOOLEAN) END AS closed_down
  FROM ({source})
  WHERE json_valid({value}) AND json_type({value}) = 'OBJECT'
    AND coalesce(json_type({value}, '$.location') = 'VARCHAR', false)
{checks}
)"""


VALID_AIR_SQL = valid_air_sql("SELECT DISTINCT seq, value FROM air_messages")

AIR_SAMPLES_SQL = f"""WITH {VALID_AIR_SQL}
SELECT seq, 'environment/air_quality/publish/' || location || '/'
            || CAST(CAST(json_extract_string(value, '$.timestamp') AS DECIMAL(38, 6)) AS VARCHAR) AS key, value AS payload
FROM valid_air"""

AIR_ENRICHMENT_SQL = f"""WITH {VALID_AIR_SQL}
SELECT seq, location, timestamp, true AS processed, (pm2_5 + pm10) + o3 AS airquality_index,
       CASE WHEN (pm2_5 + pm10) + o3 > 180 THEN true END AS restricted
FROM valid_air"""

RESTRICTED_ALERTS_SQL = f"""WITH {VALID_AIR_SQL}
SELECT seq, location, timestamp, true AS restricted,
       'Air quality at ' || location || ' is too bad, the area is restricted. Find alternative routes.' AS message
FROM valid_air WHERE (pm2_5 + pm10) + o3 > 180"""

CLOSED_ALERTS_SQL = f"""WITH {VALID_AIR_SQL}
SELECT seq, location, timestamp, true AS closed_down,
       'Air quality at ' || location || ' is too bad, the area is closed down. Find alternative routes.' AS message
FROM valid_air WHERE closed_down"""

def routed_air_sql(processed: str, alert: str, dest_col: str, key: str = "seq", valid: str | None = None,
                   alert_dest: str | None = None) -> str:
    """Reference SQL of ``operators.air.route``; ``alert_dest`` may be an SQL
    expression for the alert destination instead of the literal ``alert``."""
    alert_dest = alert_dest or f"'{alert}'"
    return f"""WITH {valid or VALID_AIR_SQL}
SELECT {key}, '{processed}' AS {dest_col}, location, timestamp, (pm2_5 + pm10) + o3 AS airquality_index,
       CASE WHEN (pm2_5 + pm10) + o3 > 180 THEN true END AS restricted, CAST(NULL AS VARCHAR) AS message
FROM valid_air
UNION ALL
SELECT {key}, {alert_dest}, location, timestamp, (pm2_5 + pm10) + o3, true,
       'Air quality at ' || location || ' is too bad, the area is restricted. Find alternative routes.'
FROM valid_air WHERE (pm2_5 + pm10) + o3 > 180"""


ROUTED_AIR_SQL = routed_air_sql(A.TOPIC_PROCESSED, A.TOPIC_ALERTS, "topic")

RESTRICTED_HOURS_SQL = f"""WITH {VALID_AIR_SQL}
SELECT location, date_trunc('hour', make_timestamp(CAST(trunc(timestamp * 1e6) AS BIGINT))) AS hour,
       count(*) AS readings, count(*) FILTER (WHERE (pm2_5 + pm10) + o3 > 180) AS restricted_readings,
       max((pm2_5 + pm10) + o3) AS max_index
FROM valid_air GROUP BY ALL"""

BROKER_OUTPUTS_SQL = f"""WITH {VALID_AIR_SQL}
SELECT seq, 'reading' AS kind, location, timestamp, (pm2_5 + pm10) + o3 AS airquality_index,
       CASE WHEN (pm2_5 + pm10) + o3 > 180 THEN true END AS restricted, CAST(NULL AS VARCHAR) AS message
FROM valid_air
UNION ALL
SELECT seq, 'closed_down', location, timestamp, (pm2_5 + pm10) + o3, CAST(NULL AS BOOLEAN),
       'Air quality at ' || location || ' is too bad, the area is closed down. Find alternative routes.'
FROM valid_air WHERE closed_down"""

AIR_INGEST_SQL = f"""WITH {VALID_AIR_SQL}
SELECT v.seq, v.location, v.timestamp, v.pm2_5, v.pm10, v.o3,
       {", ".join(f"CASE WHEN json_type(v.value, '$.{n}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v.value, '$.{n}') AS DOUBLE) END AS {n}" for n in ["no2", "so2", "co2", "temperature", "humidity", "pressure", "wind_speed"])},
       v.closed_down
FROM valid_air v"""

FRAMED_AIR_SQL = routed_air_sql(
    A.TOPIC_PROCESSED, A.TOPIC_ALERTS, "topic", key="line_id",
    valid=valid_air_sql("SELECT line_id, substr(line, strpos(line, ' ') + 1) AS payload FROM bus_frames "
                        "WHERE starts_with(line, 'AirQualityData') AND strpos(line, ' ') > 0", "line_id", "payload"))

KEYED_AIR_SQL = routed_air_sql(
    A.KEY_PROCESSED, "", "out_key",
    valid=valid_air_sql("SELECT DISTINCT seq, key, payload FROM key_samples WHERE key IS NOT NULL "
                        "AND regexp_full_match(key, '[^/]+(/[^/]+)*') "
                        "AND regexp_full_match('/' || key, '/environment/air_quality/publish(?:/[^/]+)*')",
                        "seq", "payload"),
    alert_dest="'environment/air_quality/restricted_areas/' || printf('%.6f', timestamp)")

_POLLUTANT_SQL = ", ".join(
    f"avg({p}) AS mean_{p}, max({p}) AS max_{p}" for p in ["pm2_5", "pm10", "o3", "no2", "so2", "co2"])

POLLUTANT_DAILY_SQL = f"""WITH i AS ({AIR_INGEST_SQL})
SELECT location, CAST(make_timestamp(CAST(trunc(timestamp * 1e6) AS BIGINT)) AS DATE) AS day, count(*) AS readings,
       {_POLLUTANT_SQL}, max((pm2_5 + pm10) + o3) AS max_index,
       count(*) FILTER (WHERE (pm2_5 + pm10) + o3 > 180) AS restricted_readings
FROM i GROUP BY ALL"""
