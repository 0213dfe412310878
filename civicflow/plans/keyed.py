"""Keyed-store jobs: pattern filter, store routing, store queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import keys as K
from civicflow.operators import keyed
from civicflow.session import new_work_dir
from civicflow.sources.tables import read_table


def key_pattern_filter(spark: SparkSession, data_dir: str, pattern: str = "bus/*/location/**") -> DataFrame:
    samples = read_table(spark, data_dir, "key_samples")
    return keyed.filter_by_key(samples, pattern).select("seq", "key", "payload")


def key_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_samples").select("seq", "key", "payload")


def keyed_sample_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all samples into the alert and bus stores and return what these hold."""
    path = store_dir or new_work_dir(spark, "keyed_sample_store")
    keyed.merge_samples(spark, path, key_samples(spark, data_dir))
    return keyed.read_store(spark, path)


def keyed_store_query(spark: SparkSession, data_dir: str, pattern: str = "bus/Bus7/**",
                      store_dir: str | None = None) -> DataFrame:
    """Merge all samples into the stores, then answer a key-pattern query against them."""
    path = store_dir or new_work_dir(spark, "keyed_store_query")
    keyed.merge_samples(spark, path, key_samples(spark, data_dir))
    return keyed.read_store(spark, path, pattern).select("store", "key", "payload")


def keyed_store_updates(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge each day's samples into the stores, oldest day first, and report what each day changed.

    A store without a sample on a day has no row for it. Days already merged can be merged again.
    """
    path = store_dir or new_work_dir(spark, "keyed_store_updates")
    samples = read_table(spark, data_dir, "key_samples").withColumn("day", F.to_date("received_at"))
    merges = spark.createDataFrame([], f"day date, {keyed.MERGE_COUNTS}")
    for row in samples.select("day").distinct().orderBy("day").collect():
        merges = merges.union(keyed.merge_samples(spark, path, samples.where(F.col("day") == row.day)).select(
            F.lit(row.day).alias("day"), "*"))
    return merges.select("store", "day", "inserted", "updated", "total_keys")


def _sql_match(pattern: str) -> str:
    whole = lambda regex: regex.removeprefix("^").removesuffix(r"\z").replace("'", "''")
    return (f"(key IS NOT NULL AND regexp_full_match(key, '{whole(K.VALID_KEY_REGEX)}') "
            f"AND regexp_full_match('/' || key, '{whole(K.pattern_regex(pattern))}'))")


KEY_PATTERN_FILTER_SQL = f"SELECT seq, key, payload FROM key_samples WHERE {_sql_match('bus/*/location/**')}"

_STORE_ROWS_SQL = f"""WITH d AS (SELECT DISTINCT seq, key, payload FROM key_samples),
r AS (SELECT CASE WHEN {_sql_match(keyed.STORES['alerts'])} THEN 'alerts'
                  WHEN {_sql_match(keyed.STORES['bus'])} THEN 'bus' END AS store, * FROM d)
SELECT store, key, arg_max(payload, seq) AS payload, max(seq) AS seq FROM r WHERE store IS NOT NULL GROUP BY store, key"""

KEYED_STORE_SQL = _STORE_ROWS_SQL

KEYED_STORE_QUERY_SQL = f"""SELECT store, key, payload FROM ({_STORE_ROWS_SQL}) WHERE {_sql_match('bus/Bus7/**')}"""

# Keys known before a day, and after it, by the samples received so far.
KEYED_STORE_UPDATES_SQL = f"""WITH d AS (SELECT DISTINCT seq, key, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM key_samples),
r AS (SELECT CASE WHEN {_sql_match(keyed.STORES['alerts'])} THEN 'alerts'
                  WHEN {_sql_match(keyed.STORES['bus'])} THEN 'bus' END AS store, * FROM d),
k AS (SELECT store, key, day, max(seq) AS seq FROM r WHERE store IS NOT NULL GROUP BY ALL),
c AS (SELECT *, max(seq) OVER (PARTITION BY store, key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held FROM k),
n AS (SELECT store, day, count(*) FILTER (WHERE held IS NULL) AS inserted, count(*) FILTER (WHERE seq > held) AS updated FROM c GROUP BY ALL)
SELECT store, day, inserted, updated, CAST(sum(inserted) OVER (PARTITION BY store ORDER BY day) AS BIGINT) AS total_keys FROM n"""
