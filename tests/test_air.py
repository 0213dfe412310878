"""Air payload validation and alert texts on made-up payloads."""

from __future__ import annotations

import datetime as dt

from civicflow.operators import air as air_ops
from civicflow.sources.air_json import parse_air_messages

BASE = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def parse(spark, values):
    df = spark.createDataFrame([(i, v, BASE) for i, v in enumerate(values)], "seq long, value string, received_at timestamp")
    good, bad = parse_air_messages(df)
    return {r["seq"]: r for r in good.collect()}, {r["seq"] for r in bad.collect()}


def test_only_json_numbers_and_string_locations_are_valid(spark):
    values = [
        '{"location": "Park", "timestamp": 1.5, "pm2_5": 100, "pm10": 60, "o3": 20.0}',
        '{"location": "Park", "timestamp": 1.5, "pm2_5": "100", "pm10": 60, "o3": 20}',
        '{"location": "Park", "timestamp": null, "pm2_5": 1, "pm10": 1, "o3": 1}',
        '{"location": "Park", "pm2_5": 1, "pm10": 1, "o3": 1}',
        '{"location": 7, "timestamp": 1, "pm2_5": 1, "pm10": 1, "o3": 1}',
        '{"location": "Park", "timestamp": 1, "pm2_5": 1, "pm1',
        'not json',
        '[{"location": "Park", "timestamp": 1, "pm2_5": 1, "pm10": 1, "o3": 1}]',
        '{"location": " Zürich ", "timestamp": 2, "pm2_5": 1, "pm10": 1, "o3": 1, "so2": "3", "ClosedDown": true, "x": "' + "y" * 5000 + '"}',
    ]
    good, bad = parse(spark, values)
    assert set(good) == {0, 8}
    assert bad == {1, 2, 3, 4, 5, 6, 7}
    assert good[8]["location"] == " Zürich " and good[8]["so2"] is None and good[8]["closed_down"] is True


def test_restriction_is_strictly_above_180_and_never_false(spark):
    values = ['{"location": "A", "timestamp": 1, "pm2_5": 100, "pm10": 60, "o3": 20}',
              '{"location": "B", "timestamp": 1, "pm2_5": 100, "pm10": 60, "o3": 20.5}']
    df = spark.createDataFrame([(i, v, BASE) for i, v in enumerate(values)], "seq long, value string, received_at timestamp")
    readings, _ = parse_air_messages(df)
    enriched = {r["seq"]: r for r in air_ops.enrich(readings).collect()}
    assert enriched[0]["airquality_index"] == 180.0 and enriched[0]["restricted"] is None
    assert enriched[1]["restricted"] is True
    alerts = air_ops.restricted_alerts(readings).collect()
    assert [a["message"] for a in alerts] == [
        "Air quality at B is too bad, the area is restricted. Find alternative routes."]
    routed = air_ops.route(readings, "P", "R").collect()
    assert sorted((r["seq"], r["topic"]) for r in routed) == [(0, "P"), (1, "P"), (1, "R")]


def test_closed_down_alert_needs_json_true(spark):
    values = ['{"location": "A", "timestamp": 1, "pm2_5": 1, "pm10": 1, "o3": 1, "ClosedDown": true}',
              '{"location": "A", "timestamp": 1, "pm2_5": 1, "pm10": 1, "o3": 1, "ClosedDown": false}',
              '{"location": "A", "timestamp": 1, "pm2_5": 1, "pm10": 1, "o3": 1, "ClosedDown": "true"}']
    df = spark.createDataFrame([(i, v, BASE) for i, v in enumerate(values)], "seq long, value string, received_at timestamp")
    readings, _ = parse_air_messages(df)
    out = air_ops.closed_area_alerts(readings).collect()
    assert [r["seq"] for r in out] == [0]
    assert out[0]["message"] == "Air quality at A is too bad, the area is closed down. Find alternative routes."


def test_enriched_json_keeps_every_key(spark):
    import json
    raw = '{"location": "A", "timestamp": 1, "pm2_5": 100, "pm10": 60, "o3": 30, "extra": [1, 2]}'
    df = spark.createDataFrame([(0, raw)], "seq long, value string")
    readings, _ = parse_air_messages(df, keep=["seq", "value"])
    text = readings.select(air_ops.enriched_json("value").alias("j")).first()["j"]
    obj = json.loads(text)
    assert obj["extra"] == [1, 2] and obj["processed"] is True and obj["restricted"] is True
    assert obj["airquality_index"] == 190.0
