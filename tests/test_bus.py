"""Bus and station operators on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civicflow.operators import bus as bus_ops
from civicflow.plans.bus import arrival_estimates

BASE = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("n,kept", [(0, 0), (100, 100), (101, 1), (250, 50)])
def test_recent_positions_clear_at_one_hundred(spark, n, kept):
    rows = [(i, "Bus1", BASE + dt.timedelta(seconds=i)) for i in range(n)]
    df = spark.createDataFrame(rows, "seq long, bus_id string, received_at timestamp")
    got = sorted(r["seq"] for r in bus_ops.recent_positions(df).collect())
    assert got == list(range(n - kept, n))


def test_arrival_examples(spark):
    rows = [(0, "Bus1", (47.557, 7.586), 30.0), (1, None, (47.56, 7.59), 0.0), (2, "Bus2", None, 30.0),
            (3, "Bus3", (47.557, 7.586), None), (4, "Bus4", (47.557, 7.586), -1.0)]
    df = spark.createDataFrame(rows, "seq long, bus_id string, location struct<lat:double,lon:double>, speed double")
    got = {r["seq"]: r for r in arrival_estimates(df).collect()}
    assert round(got[0]["distance_km"], 4) == 0.5566 and round(got[0]["arrival_minutes"], 4) == 1.1132
    assert got[0]["notice"] == "Bus Bus1 will arrive in approximately 1.11 minutes."
    assert got[1]["arrival_minutes"] == float("inf")
    assert got[1]["notice"] == "Bus None will arrive in approximately inf minutes."
    assert got[2]["arrival_minutes"] is None and got[2]["notice"] is None
    assert got[3]["arrival_minutes"] is None and got[4]["arrival_minutes"] == float("inf")


def test_map_json_fills_nulls(spark):
    schema = ("seq long, bus_id string, bus_type string, location struct<lat:double,lon:double>, bus_capacity int, "
              "people_in_bus int, driving_time double, driving_speed double, engine_temperature double, "
              "timestamp double, black_box struct<acceleration:double,braking:double,fuel_consumption:double,"
              "tire_pressure:double,error_codes:array<int>>")
    df = spark.createDataFrame([(0, None, "electric", None, 40, None, 1.0, None, 70.0, 5.0, None)], schema)
    obj = json.loads(bus_ops.map_messages(df).first()["json"])
    assert obj["bus_id"] == "" and obj["location"] == {"lat": 0.0, "lon": 0.0} and obj["people_in_bus"] == 0
    assert obj["black_box"]["error_codes"] == [] and obj["power_source"] == {}


def test_high_density_boundaries(spark):
    rows = [(0, "B", 40, 50, 1.0), (1, "B", 41, 50, 1.0), (2, "B", 5, 0, 1.0), (3, "B", None, 50, 1.0)]
    df = spark.createDataFrame(rows, "seq long, bus_id string, people_in_bus int, bus_capacity int, timestamp double")
    assert [r["seq"] for r in bus_ops.high_density_alerts(df).collect()] == [1]


def _quality_reference(rows):
    """Brute force: for each report, scan the same bus's reports for the
    first arrival at or after it in (timestamp, seq) order."""
    import math
    out = {}
    for seq, bus, loc, speed, ts in rows:
        if bus is None:
            continue
        km = None if loc is None else math.sqrt((loc[0] - 47.560) ** 2 + (loc[1] - 7.590) ** 2) * 111.32
        if km is None or speed is None or km == 0.0:
            minutes = None
        else:
            minutes = math.inf if speed <= 0 else km / speed * 60.0
        stats = out.setdefault(bus, [0, []])
        if minutes is None or math.isinf(minutes):
            continue
        later = [t for s, b, lc, _, t in rows if b == bus and lc == (47.560, 7.590) and (t, s) >= (ts, seq)]
        stats[0] += 1
        actual = (round(min(later) * 1e6) / 1e6 - ts) / 60.0 if later else None
        if actual is not None and actual <= 120.0:
            stats[1].append(minutes - actual)
    return {b: (n, len(e), (sum(e) / len(e)) if e else None, (sum(map(abs, e)) / len(e)) if e else None,
                max(map(abs, e)) if e else None) for b, (n, e) in out.items() if n}


@pytest.mark.parametrize("chunk_rows", [2, 1_000_000])
def test_arrival_estimate_quality_equals_brute_force(spark, chunk_rows):
    from civicflow.operators import arrivals

    station = (47.560, 7.590)
    rows = []
    for i in range(30):  # a hot bus: arrives every tenth report
        rows.append((i, "Bus7", station if i % 10 == 9 else (47.55 + i * 1e-4, 7.58), 30.0 + i, 1000.0 + 60 * i))
    rows += [
        (100, "Bus1", (47.557, 7.586), 30.0, 500.0),
        (101, "Bus1", station, 0.0, 560.0),          # arrival while stopped
        (102, "Bus1", (47.550, 7.580), 0.0, 600.0),  # stopped: infinite estimate
        (103, "Bus1", None, 40.0, 610.0),            # no location
        (104, "Bus1", (47.565, 7.595), 40.0, 590.0),  # reported late: earlier event time
        (105, "Bus1", station, 10.0, 700.0),
        (106, "Bus2", (47.540, 7.570), 50.0, 100.0),  # arrives only after the horizon
        (111, "Bus2", station, 50.0, 100.0 + 121 * 60),
        (112, "Bus4", (47.540, 7.570), 50.0, 100.0),  # never arrives
        (107, None, (47.540, 7.570), 50.0, 100.0),
        (108, "Bus3", station, 20.0, 50.0),
        (109, "Bus3", (47.561, 7.589), None, 40.0),  # no speed
        (110, "Bus3", (47.561, 7.589), 25.0, 50.0),   # same time as the arrival, earlier seq
    ]
    df = spark.createDataFrame(
        [(s, b, None if loc is None else {"lat": loc[0], "lon": loc[1]}, spd, float(ts)) for s, b, loc, spd, ts in rows],
        "seq long, bus_id string, location struct<lat:double,lon:double>, speed double, timestamp double")
    got = arrivals.estimate_quality(arrival_estimates(df, keep=("timestamp",)), chunk_rows=chunk_rows).collect()
    got = {r["bus_id"]: (r["estimates"], r["matched"], r["mean_error_minutes"], r["mean_abs_error_minutes"],
                         r["max_abs_error_minutes"]) for r in got}
    ref = _quality_reference(rows)
    assert got.keys() == ref.keys()
    for bus, row in ref.items():
        assert got[bus][:2] == row[:2]
        for a, b in zip(got[bus][2:], row[2:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9
