"""Protocol-buffer dialects and framed lines on made-up messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources import bus_protobuf as pb
from civicflow.sources.framed import split_frames


def message(dialect, **fields):
    cls = pb.message_class(dialect)
    m = cls(**{k: v for k, v in fields.items() if k not in ("location", "black_box")})
    if "location" in fields:
        m.location.lat, m.location.lon = fields["location"]
    if "black_box" in fields:
        m.black_box.acceleration = fields["black_box"]
        m.black_box.error_codes.extend([3, 4])
    return m.SerializeToString()


@pytest.mark.parametrize("dialect", ["double", "float"])
def test_round_trip_and_rejects(spark, dialect):
    good = message(dialect, bus_id="Bus1", bus_type="electric", location=(47.5, 7.5), bus_capacity=40,
                   people_in_bus=12, driving_speed=0.1, timestamp=1741000000.25, black_box=1.5, battery_level=-3.5)
    rows = [(0, dialect, good), (1, dialect, good[:-3]), (2, dialect, b""), (3, dialect, b"\xff\xff\xff\xff")]
    df = spark.createDataFrame(rows, "seq long, dialect string, value binary")
    readings, rejects = pb.split_decoded(pb.decode_payloads(df))
    got = {r["seq"]: r for r in readings.collect()}
    assert set(got) == {0, 2} and {r["seq"] for r in rejects.collect()} == {1, 3}
    r = got[0]
    assert r["bus_id"] == "Bus1" and r["people_in_bus"] == 12 and r["timestamp"] == 1741000000.25
    expected_speed = 0.1 if dialect == "double" else float(__import__("numpy").float32(0.1))
    assert r["driving_speed"] == expected_speed
    assert r["battery_level"] == -3.5 and r["fuel_level"] is None
    assert r["black_box"]["error_codes"] == [3, 4] and r["location"]["lat"] == 47.5
    empty = got[2]
    assert empty["bus_id"] == "" and empty["location"] is None and empty["black_box"] is None


def test_event_encoding_has_only_id_and_time(spark):
    df = spark.createDataFrame([(7, "Bus3 ", 1741000000.5)], "seq long, bus_id string, timestamp double")
    row = pb.encode_events(df).first()
    assert row["key"] == "Bus3 ".encode()
    m = pb.message_class("double")()
    m.ParseFromString(row["value"])
    assert [f.name for f, _ in m.ListFields()] == ["bus_id", "timestamp"] and m.timestamp == 1741000000.5


def test_framed_lines_split_at_first_space(spark):
    lines = [(0, 'BusData {"a": 1}'), (1, 'BusDataV2 {"b": "x y"}'), (2, "BusData"), (3, ""), (4, "AirQualityData {}")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    kept, rejects = split_frames(df, "BusData")
    assert sorted((r["line_id"], r["topic"], r["payload"]) for r in kept.collect()) == [
        (0, "BusData", '{"a": 1}'), (1, "BusDataV2", '{"b": "x y"}')]
    assert {r["line_id"] for r in rejects.collect()} == {2}
    everything, bad = split_frames(df, "")
    assert everything.count() == 3 and {r["line_id"] for r in bad.collect()} == {2, 3}


@pytest.mark.parametrize("dialect", pb.DIALECTS)
def test_published_reading_decodes_to_itself(spark, dialect):
    box = (1.5, None, 0.0, 2.0, [3, None, 0])
    rows = [(1, "Bus1", "conventional", (47.5, 7.5), 40, None, 1.0, 0.0, 90.0, 1741000000.5, box, 0.0, None),
            (2, None, "electric", None, 0, 3, None, 50.0, None, 1.0, None, None, -2.5)]
    schema = T.StructType([T.StructField("seq", T.LongType()), *pb.BUS_FIELDS_SCHEMA])
    out = pb.encode_readings(spark.createDataFrame(rows, schema), dialect)
    back = {r["seq"]: r for r in pb.decode_payloads(out.withColumn("dialect", F.lit(dialect))).collect()}
    assert back[1]["fuel_level"] == 0.0 and back[1]["battery_level"] is None and back[1]["people_in_bus"] == 0
    assert back[1]["location"].asDict() == {"lat": 47.5, "lon": 7.5} and back[1]["timestamp"] == 1741000000.5
    assert tuple(back[1]["black_box"]) == (1.5, 0.0, 0.0, 2.0, [3, 0, 0])
    assert back[2]["bus_id"] == "" and back[2]["location"] is None and back[2]["black_box"] is None
    assert back[2]["battery_level"] == -2.5 and back[2]["fuel_level"] is None
