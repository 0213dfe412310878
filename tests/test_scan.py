"""Chunk-parallel ordered scans equal the plain per-key window."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.operators import scan


def _rows(spark):
    rng = random.Random(3)
    # One key holds most rows; a null key and repeated order values included.
    keys = ["a"] * 60 + ["b"] * 15 + ["c"] * 5 + [None] * 9
    data = [(i, k, rng.choice([0, 1, 1, 2, 5, 40]) + i // 2, rng.randint(-3, 9)) for i, k in enumerate(keys)]
    return spark.createDataFrame(data, "seq long, k string, t long, v long")


def test_chunks_follow_row_counts_through_a_burst(spark):
    # Half of all rows arrive within one of a thousand seconds.
    times = [500] * 200 + [5 * i for i in range(200)]
    df = spark.createDataFrame(list(enumerate(times)), "seq long, t long").withColumn("k", F.lit("a"))
    chunked = scan.assign_chunks(df, ["k"], ["t", "seq"], chunk_rows=40).collect()
    sizes = Counter(r["_chunk"] for r in chunked)
    assert len(sizes) >= 8 and max(sizes.values()) <= 80
    in_order = [r["_chunk"] for r in sorted(chunked, key=lambda r: (r["t"], r["seq"]))]
    assert in_order == sorted(in_order)


def test_running_sum_and_max_equal_plain_window(spark):
    df = _rows(spark)
    plain = Window.partitionBy("k").orderBy("t", "seq")
    ref = {r["seq"]: (r["s"], r["m"]) for r in df.select(
        "seq", F.sum("v").over(plain.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(plain.rowsBetween(Window.unboundedPreceding, -1)).alias("m")).collect()}
    for chunk_rows in (4, 1000):
        chunked = scan.assign_chunks(df, ["k"], ["t", "seq"], chunk_rows)
        out = scan.running(chunked, ["k"], ["t", "seq"], F.col("v"), "sum", True, "s")
        out = scan.running(out, ["k"], ["t", "seq"], F.col("v"), "max", False, "m")
        got = {r["seq"]: (r["s"], r["m"]) for r in out.collect()}
        assert got == ref
