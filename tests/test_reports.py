"""Fleet reports give the same rows whatever the chunks of their ordered scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.operators import reports
from civicflow.plans import reports as jobs
from civicflow.plans.air import air_readings
from civicflow.plans.bus import valid_bus_messages
from civicflow.sources.tables import read_table
from compare import assert_same
from conftest import duck


def test_trips_across_chunks(spark, small_dir):
    out = reports.trips(valid_bus_messages(spark, small_dir), chunk_rows=60)
    assert_same(out, duck(small_dir), jobs.BUS_TRIPS_SQL, ["bus_id", "started_at"])


def test_exposure_across_chunks(spark, small_dir):
    air = air_readings(spark, small_dir)[0].withColumn("restricted", F.col("pm2_5") + F.col("pm10") + F.col("o3") > 180)
    out = reports.restricted_exposure(valid_bus_messages(spark, small_dir), air,
                                      read_table(spark, small_dir, "air_areas"), chunk_rows=60)
    assert_same(out, duck(small_dir), jobs.RESTRICTED_EXPOSURE_SQL, ["bus_id", "hour"])


def test_points_meet_only_areas_around_them(spark):
    areas = [("a", 0.0, 0.03, -0.015, 0.005), ("b", 0.02, 0.02, 0.0, 1.0), ("c", -0.005, 0.01, -0.005, 0.01), ("c", 0.0, 1.0, 0.0, 1.0)]
    points = [(0.0, 0.0), (0.03, 0.0), (0.01, 0.0049), (-0.005, -0.005), (0.5, 0.999), (1.0, 0.5), (None, 0.0), (float("nan"), 0.0)]
    got = reports.inside_areas(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(
        areas, "location string, lat_min double, lat_max double, lon_min double, lon_max double"))
    expected = [(lat, lon, name) for lat, lon in points if lat is not None for name, a, b, c, d in areas if a <= lat < b and c <= lon < d]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
