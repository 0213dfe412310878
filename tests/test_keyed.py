"""Key patterns, store routing and partition pruning on made-up samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow.functions import keys as K
from civicflow.operators import keyed


@pytest.mark.parametrize("pattern,key,hit", [
    ("bus/Bus7/**", "bus/Bus7", True),
    ("bus/Bus7/**", "bus/Bus7/location/1.5", True),
    ("bus/Bus7/**", "bus/Bus70/location/1.5", False),
    ("bus/*/location/**", "bus/Bus3/location/1741000000.123456", True),
    ("bus/*/location/**", "bus/location/1", False),
    ("bus/*/location/**", "Bus/Bus3/location/1", False),
    ("bus/*/location/**", "bus//location/1", False),
    ("bus/*/location/**", "bus/Bus3/location/1/", False),
    ("bus/*/location/**", "/bus/Bus3/location/1", False),
    ("a/**/b", "a/b", True),
    ("a/**/b", "a/x/y/b", True),
    ("a/*", "a/x/y", False),
    ("a.b/*", "aXb/c", False),
])
def test_pattern_matching(spark, pattern, key, hit):
    df = spark.createDataFrame([(key,)], "key string")
    assert df.select(K.matches(F.col("key"), pattern).alias("m")).first()["m"] is hit


SAMPLES = [(1, "bus/Bus7/location/1.000000", "a"), (5, "bus/Bus7/location/1.000000", "b"),
           (3, "bus/Bus70/location/2.000000", "c"), (4, "environment/air_quality/restricted_areas/9.000000", "d"),
           (6, "environment/air_quality/processed_data", "e"), (7, "bus//x", "f"), (8, "bus/1/x", "g"), (9, "bus/2", "h")]


def samples(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, payload string")


def test_store_keeps_last_write_and_reads_few_folders(spark, tmp_path):
    path = str(tmp_path / "store")
    counts = {r["store"]: tuple(r)[1:] for r in keyed.merge_samples(spark, path, samples(spark, SAMPLES)).collect()}
    assert counts == {"alerts": (1, 0, 1), "bus": (4, 0, 4)}
    assert sorted(r["payload"] for r in keyed.read_store(spark, path).collect()) == ["b", "c", "d", "g", "h"]
    for pattern, found in (("bus/Bus7/**", ["b"]), ("bus/1/**", ["g"]), ("bus/*", ["h"]), ("bus/2/x", []), ("none/**", [])):
        result = keyed.read_store(spark, path, pattern)
        assert [r["payload"] for r in result.collect()] == found
        assert len(result.inputFiles()) <= (1 if pattern != "bus/*" else 4)


def test_a_merge_writes_only_partitions_that_change(spark, tmp_path):
    path = str(tmp_path / "store")
    many = [(i, f"bus/Bus{i % 10}/location/{i}", "x") for i in range(1000)]
    keyed.merge_samples(spark, path, samples(spark, many).repartition(8))
    before = set(keyed.read_store(spark, path).inputFiles())
    assert len(before) == 10  # one file for each bus, however many tasks brought samples
    reader = keyed.read_store(spark, path)
    new = [(2000, "bus/Bus3/location/3", "newer"), (1, "bus/Bus4/location/4", "late"), (2001, "bus/Bus3/location/new", "y")]
    assert [tuple(r) for r in keyed.merge_samples(spark, path, samples(spark, new)).collect()] == [("bus", 1, 1, 1001)]
    after = set(keyed.read_store(spark, path).inputFiles())
    assert len(before - after) == len(after - before) == 1
    assert reader.count() == 1000 and keyed.read_store(spark, path, "bus/Bus3/location/3").first()["payload"] == "newer"
    assert [tuple(r) for r in keyed.merge_samples(spark, path, samples(spark, new)).collect()] == [("bus", 0, 0, 1001)]
    assert set(keyed.read_store(spark, path).inputFiles()) == after


def test_an_unfinished_merge_is_not_seen(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    keyed.merge_samples(spark, path, samples(spark, SAMPLES[:1]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        def lost(*_):
            raise OSError("lost before the switch")
        patch.setattr(keyed, "write_file", lost)
        keyed.merge_samples(spark, path, samples(spark, SAMPLES))
    assert [r["payload"] for r in keyed.read_store(spark, path).collect()] == ["a"]
    keyed.merge_samples(spark, path, samples(spark, SAMPLES))
    assert keyed.read_store(spark, path).count() == 5
