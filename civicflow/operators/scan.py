"""Ordered scans per key that stay parallel when one key holds most rows.

A running aggregate "per bus in arrival order" is usually written as a window
partitioned by the bus. That puts every message of a bus in one task, and a
bus that sends a third of all messages then serialises a third of the job.
Here the rows are cut into chunks of about ``chunk_rows`` rows along key and
order; a window runs inside each chunk, and the total of all earlier chunks of
the same key (a small table, one row per chunk) is added back. The result
equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

# Default number of rows per chunk.
DEFAULT_CHUNK_ROWS = 2_000_000

CHUNK = "_chunk"
GLOBAL_KEY = "_all"


def with_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Use a constant key when the scan runs over all rows together."""
    if keys:
        return df, keys
    return df.withColumn(GLOBAL_KEY, F.lit(0)), [GLOBAL_KEY]


def join_summary(df: DataFrame, summary: DataFrame, on: list[str]) -> DataFrame:
    """Left-join a per-key or per-chunk summary; a null key matches the null
    group's summary, as in ``groupBy``.

    No broadcast hint: adaptive execution measures the summary at run time
    and broadcasts it only when it is under the broadcast threshold, else it
    stays a shuffle join. Null-safe equality is still planned as a hash join.
    """
    renamed = summary.select(*[F.col(c).alias(f"_sk_{c}") for c in on],
                             *[c for c in summary.columns if c not in on])
    cond = [F.col(c).eqNullSafe(F.col(f"_sk_{c}")) for c in on]
    return df.join(renamed, cond, "left").drop(*[f"_sk_{c}" for c in on])


def assign_chunks(df: DataFrame, keys: list[str], order: list[str | Column],
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk``: consecutive pieces of about ``chunk_rows`` rows in ``order`` per key.

    Spark's range partitioning places the cuts by sampled row counts, so a
    burst of messages is split like any other stretch. Chunk numbers grow with
    the order within a key. The chunked rows are written to the checkpoint
    folder: another evaluation may sample other cuts, and all readers of
    ``_chunk`` must see the same ones.
    """
    pieces = -(-df.count() // chunk_rows)
    if pieces <= 1:
        return df.withColumn(CHUNK, F.lit(0))
    ranged = df.repartitionByRange(pieces, *keys, *order).withColumn(CHUNK, F.spark_partition_id())
    return cut_lineage(df.sparkSession, ranged, "chunks")


def running(df: DataFrame, keys: list[str], order: list[str | Column], value: Column, how: str,
            include_current: bool, out: str) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per key in ``order``, chunk-parallel.

    Needs ``_chunk`` (see ``assign_chunks``). With ``include_current`` false the
    aggregate covers only earlier rows and is null for a key's first row.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    df = df.withColumn("_v", value)
    end = Window.currentRow if include_current else -1
    local_w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local", agg("_v").over(local_w))
    totals = df.groupBy(*keys, CHUNK).agg(agg("_v").alias("_tot"))
    carry_w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, CHUNK, agg("_tot").over(carry_w).alias("_carry"))
    joined = join_summary(local, carries, [*keys, CHUNK])
    if how == "sum":
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, combined).drop("_v", "_local", "_carry")


def positions(df: DataFrame, order: list[str], chunk_rows: int = DEFAULT_CHUNK_ROWS,
              out: str = "_pos") -> DataFrame:
    """1-based position of every row in ``order`` over all rows.

    A running count over chunks of the order, so no single task sorts every
    row; ``order`` must not tie.
    """
    df, keys = with_key(df, [])
    chunked = assign_chunks(df, keys, order, chunk_rows)
    ranked = running(chunked, keys, order, F.lit(1).cast("long"), "sum", True, out)
    return ranked.drop(CHUNK, GLOBAL_KEY)
