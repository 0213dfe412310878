"""Checks of two runs of one vector computation (for example CPU against GPU)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators import scan

#: Indexes in a range that is compared by its digest.
RANGE = 65_536


def vector_sums(outputs: DataFrame) -> DataFrame:
    """Per run, the sum of its values (partial then final aggregation) and the non-null count."""
    return (outputs.groupBy("run")
            .agg(F.sum("value").cast("long").alias("total"), F.count("value").alias("elements")))


def aligned(outputs: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """One row per idx with each run's summed value and whether the run has the idx.

    A single aggregation on idx aligns the runs; no join is needed.
    """
    in_a = F.col("run") == F.lit(run_a)
    in_b = F.col("run") == F.lit(run_b)
    return (outputs.filter(in_a | in_b).groupBy("idx")
            .agg(F.sum(F.when(in_a, F.col("value"))).alias("a"),
                 F.sum(F.when(in_b, F.col("value"))).alias("b")))


def squared_differences(outputs: DataFrame, run_a: str = "cpu", run_b: str = "gpu") -> DataFrame:
    diff = (F.col("a") - F.col("b")).cast("double")
    return (aligned(outputs, run_a, run_b)
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
            .select("idx", (diff * diff).alias("squared_difference")))


def mismatch(outputs: DataFrame, run_a: str = "cpu", run_b: str = "gpu") -> DataFrame:
    """Total |a - b| over indexes present in both, count of unmatched indexes, and agreement."""
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    summary = aligned(outputs, run_a, run_b).agg(
        F.coalesce(F.sum(F.when(both, F.abs(F.col("a") - F.col("b")))), F.lit(0)).cast("long").alias("total_abs_error"),
        F.count(F.when(~both, True)).alias("unmatched"))
    return summary.select("total_abs_error", "unmatched",
                          ((F.col("total_abs_error") == 0) & (F.col("unmatched") == 0)).alias("equal"))


def differing_ranges(outputs: DataFrame, run_a: str, run_b: str, size: int = RANGE) -> DataFrame:
    """Numbers (``range``) of the stretches of ``size`` indexes in which two runs are not surely equal.

    A run's digest of a range is the sum of the hashes of its rows, added up first within each
    task, so only digests are shuffled. A null result never counts as equal.
    """
    digest = lambda run: F.struct(*(F.coalesce(F.sum(F.when(F.col("run") == run, x)), F.lit(0)) for x in (
        F.xxhash64("idx", "value").cast("decimal(20,0)"), F.lit(1))))
    return outputs.where(F.col("run").isin(run_a, run_b)).groupBy(F.floor(F.col("idx") / size).alias("range")).agg(
        (digest(run_a) == digest(run_b)).alias("same"), F.count_if(F.col("value").isNull()).alias("nulls")).where(
        "NOT same OR nulls > 0").select("range")


def difference_ranges(outputs: DataFrame, run_a: str = "cpu", run_b: str = "gpu", size: int = RANGE,
                      chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The longest stretches of neighbouring indexes at which two runs differ.

    They differ at an index that either lacks, or has no value for, or at which their values
    are unequal. Only ranges whose digests differ are compared index by index. Repeated rows count once.
    """
    suspects = differing_ranges(outputs, run_a, run_b, size)
    rows = outputs.where(F.col("run").isin(run_a, run_b)).withColumn("range", F.floor(F.col("idx") / size)).join(suspects, "range")
    value = lambda run: F.max(F.when(F.col("run") == run, F.col("value")))
    both = rows.groupBy("idx").agg(value(run_a).alias("a"), value(run_b).alias("b")).withColumn(
        "error", F.abs(F.col("a") - F.col("b")))
    differing, key = scan.with_key(both.where("error IS NULL OR error > 0").select("idx", "error"), [])
    # A stretch begins where the index before is not there; counting beginnings numbers the stretches.
    differing = scan.assign_chunks(differing, key, ["idx"], chunk_rows)
    differing = scan.running(differing, key, ["idx"], F.col("idx"), "max", False, "before")
    begins = F.coalesce(F.col("idx") - F.col("before") > 1, F.lit(True)).cast("long")
    return scan.running(differing, key, ["idx"], begins, "sum", True, "stretch").groupBy("stretch").agg(
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"), F.count("*").alias("elements"),
        F.count_if(F.col("error").isNull()).alias("unmatched"),
        F.coalesce(F.sum("error"), F.lit(0)).alias("total_abs_error")).drop("stretch")
