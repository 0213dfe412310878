"""Keyed publish/subscribe store: routing by key pattern, last write wins, merges and queries.

A store folder holds Parquet folders, each with the keys of one store that share their
first two chunks, and numbered manifests that say which of these folders are current. A
merge writes new folders for the partitions that change and then one new manifest, so a
reader always sees the state before or after a merge. Queries whose pattern starts with
literal chunks, such as one bus's track ('bus/Bus7/**'), read only their partitions.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import keys as K
from civicflow.session import cut_lineage
from civicflow.storage import names_in, read_file, write_file

# Store name -> key pattern of the keys it holds.
STORES = {
    "alerts": "environment/air_quality/restricted_areas/**",
    "bus": "bus/**",
}
PARTITION_CHUNKS = 2
STORED = "store string, key string, payload string, seq long"
MERGE_COUNTS = "store string, inserted long, updated long, total_keys long"


def filter_by_key(samples: DataFrame, pattern: str, key: str = "key") -> DataFrame:
    """Samples whose key matches ``pattern`` (``*`` one chunk, ``**`` any number)."""
    return samples.filter(K.matches(F.col(key), pattern))


def route_to_stores(samples: DataFrame, stores: dict[str, str] | None = None) -> DataFrame:
    """Tag each sample with the first store whose pattern its key matches; drop the rest."""
    stores = stores or STORES
    store = None
    for name, pattern in stores.items():
        cond = K.matches(F.col("key"), pattern)
        store = F.when(cond, F.lit(name)) if store is None else store.when(cond, F.lit(name))
    return samples.withColumn("store", store).filter(F.col("store").isNotNull())


def latest_per_key(routed: DataFrame) -> DataFrame:
    """One row per (store, key): the payload of the highest seq.

    ``max_by`` aggregates partially on the map side, so a key written very
    often (a constant key) does not pile up in one task.
    """
    return (routed.groupBy("store", "key")
            .agg(F.max_by(F.struct("payload", "seq"), "seq").alias("_last"))
            .select("store", "key", "_last.payload", "_last.seq"))


def _manifest(spark: SparkSession, path: str) -> tuple[int, list[dict]]:
    """Number and partitions of the current manifest; (0, []) before the first merge."""
    numbers = [int(name[9:-5]) for name in names_in(spark, path) if name.startswith("manifest-") and name.endswith(".json")]
    if not numbers:
        return 0, []
    return max(numbers), json.loads(read_file(spark, f"{path}/manifest-{max(numbers)}.json"))


def _read(spark: SparkSession, path: str, partitions: list[dict]) -> DataFrame:
    if not partitions:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(*(f"{path}/{p['folder']}" for p in partitions))


def merge_samples(spark: SparkSession, path: str, samples: DataFrame, stores: dict[str, str] | None = None) -> DataFrame:
    """Merge ``samples`` (``seq``, ``key``, ``payload``) into the store at ``path``.

    A key keeps the payload of its highest seq, so samples merged again, or late ones, change
    nothing. Only partitions with a new or newer key are written. Returns, for each store that a
    sample belongs to, how many keys were inserted and updated and how many it now holds.
    Of two merges at the same time, the one that ends last fails and leaves the store as it was.
    """
    number, partitions = _manifest(spark, path)
    prefix = F.slice(F.split("key", "/"), 1, PARTITION_CHUNKS)
    partition = F.sha1(F.concat_ws("/", "store", prefix))
    latest = latest_per_key(route_to_stores(samples, stores)).withColumns({"partition": partition, "prefix": prefix})
    held = _read(spark, path, partitions).select("store", "key", F.col("seq").alias("held_seq"))
    change = F.when(F.col("held_seq").isNull(), "inserted").when(F.col("seq") > F.col("held_seq"), "updated")
    latest = cut_lineage(spark, latest.join(held, ["store", "key"], "left").withColumn("change", change), "keyed-changes")
    # One row for each partition that the samples touch.
    touched = latest.groupBy("store", "prefix", "partition").agg(
        F.count_if(F.col("change") == "inserted").alias("inserted"), F.count_if(F.col("change") == "updated").alias("updated")).collect()
    current = {p["partition"]: p for p in partitions}
    changed = [row for row in touched if row.inserted or row.updated]
    if changed:
        folder = f"data/{uuid.uuid4().hex}"
        changes = latest.where("change IS NOT NULL")
        old = _read(spark, path, [current[row.partition] for row in changed if row.partition in current])
        rows = old.join(changes, ["store", "key"], "left_anti").withColumn("partition", partition).unionByName(
            changes.select("store", "key", "payload", "seq", "partition"))
        # Rows of a partition are written together; adaptive execution splits the large ones.
        rows.hint("rebalance", "partition").write.partitionBy("partition").parquet(f"{path}/{folder}")
        for row in changed:
            keys = current.get(row.partition, {"keys": 0})["keys"] + row.inserted
            current[row.partition] = {"partition": row.partition, "store": row.store, "prefix": row.prefix, "keys": keys,
                                      "folder": f"{folder}/partition={row.partition}"}
        write_file(spark, f"{path}/manifest-{number + 1}.json", json.dumps(list(current.values())))
    counts = {row.store: [0, 0] for row in touched}
    for row in touched:
        counts[row.store][0] += row.inserted
        counts[row.store][1] += row.updated
    total = lambda store: sum(p["keys"] for p in current.values() if p["store"] == store)
    return spark.createDataFrame([(store, *n, total(store)) for store, n in counts.items()], MERGE_COUNTS)


def read_store(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Stored keys, or those that match ``pattern``; partitions that its first chunks rule out are not read."""
    _, partitions = _manifest(spark, path)
    if pattern is None:
        return _read(spark, path, partitions)
    literal = K.literal_prefix(pattern)[:PARTITION_CHUNKS]
    return filter_by_key(_read(spark, path, [p for p in partitions if p["prefix"][:len(literal)] == literal]), pattern)
