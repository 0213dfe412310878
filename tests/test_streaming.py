"""Streams equal their batch jobs, also across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from civicflow.plans import air as air_plans
from civicflow.plans import bus as bus_plans
from civicflow.sources.tables import distinct_messages, read_table, stream_folder
from civicflow.streaming import air as air_stream
from civicflow.streaming import passengers as pax_stream
from civicflow.streaming.common import run_to_end

PARTS = 4


def split_by_arrival(spark, data_dir, name, folder, parts=PARTS):
    """Write the table as ``parts`` files in arrival order (one file per batch)."""
    df = read_table(spark, data_dir, name).orderBy("received_at", "seq").toPandas()
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(df.iloc[i * size:(i + 1) * size], read_table(spark, data_dir, name).schema
                              ).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths, read_table(spark, data_dir, name).schema


def feed(src, paths, upto):
    """Expose the first ``upto`` parts in the source folder (files appear over time)."""
    for p in paths[:upto]:
        name = os.path.basename(p)
        target = os.path.join(src, name + ".parquet")
        if not os.path.exists(target):
            part = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, part), target)


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_air_streams_are_exactly_once_across_restart(spark, sf, tmp_path):
    paths, schema = split_by_arrival(spark, sf, "air_messages", str(tmp_path / "parts"))
    src = str(tmp_path / "src")
    os.makedirs(src)
    csv_dir, table_dir = str(tmp_path / "csv"), str(tmp_path / "table")
    for upto in (1, PARTS):
        feed(src, paths, upto)
        run_to_end(air_stream.start_csv_archive(stream_folder(spark, src, schema, 1), csv_dir, str(tmp_path / "c1")))
        run_to_end(air_stream.start_table_archive(stream_folder(spark, src, schema, 1), table_dir, str(tmp_path / "c2")))
    readings, _ = air_plans.air_readings(spark, sf)
    expected = sorted(r["seq"] for r in readings.select("seq").collect())
    assert sorted(r["seq"] for r in air_stream.read_csv_archive(spark, csv_dir).collect()) == expected
    table = spark.read.parquet(table_dir)
    assert sorted(r["seq"] for r in table.select("seq").collect()) == expected
    bad = table.filter(F.col("date") != F.to_date(F.timestamp_seconds("timestamp"))).count()
    assert bad == 0


def test_passenger_statistics_stream_equals_batch(spark, sf, tmp_path):
    paths, schema = split_by_arrival(spark, sf, "bus_readings", str(tmp_path / "parts"))
    src = str(tmp_path / "src")
    os.makedirs(src)
    out = str(tmp_path / "out")
    for upto in (2, PARTS):
        feed(src, paths, upto)
        for q in pax_stream.start_statistics(stream_folder(spark, src, schema, 1), out, str(tmp_path / "chk"), {"availableNow": True}):
            run_to_end(q)
    got = {r["bus_id"]: tuple(r)[1:] for r in pax_stream.current_statistics(spark, out).collect()}
    totals = {r["bus_id"]: r["total_passengers"] for r in bus_plans.passenger_totals(spark, sf).collect()}
    ext = {r["bus_id"]: (r["min_running_total"], r["max_running_total"])
           for r in bus_plans.running_total_extremes(spark, sf).collect()}
    assert got == {b: (totals[b], *ext[b]) for b in totals}
    avg = pax_stream.last_fleet_average(spark, out).first()
    ref = bus_plans.fleet_average_passengers(spark, sf).first()
    assert avg["buses"] == ref["buses"] and abs(avg["average_passengers"] - ref["average_passengers"]) < 1e-9


def test_dedup_within_watermark_drops_redelivered_copies(spark, sf):
    n = distinct_messages(read_table(spark, sf, "bus_readings")).count()
    assert read_table(spark, sf, "bus_readings").count() > n


def test_batch_listing_needs_markers_only_when_the_committer_writes_them(spark, tmp_path):
    from civicflow.streaming.common import batch_ids

    for i, marked in ((0, True), (1, False), (2, True)):
        folder = tmp_path / f"batch_id={i}"
        folder.mkdir()
        if marked:
            (folder / "_SUCCESS").write_text("")
    (tmp_path / "other").mkdir()
    assert batch_ids(spark, str(tmp_path)) == [0, 2]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    before = conf.get(key)
    conf.set(key, "false")
    try:
        assert batch_ids(spark, str(tmp_path)) == [0, 1, 2]
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
    assert batch_ids(spark, str(tmp_path / "missing")) == []


def test_fleet_average_is_published_every_twenty_seconds_with_messages_only(spark, sf, tmp_path):
    paths, schema = split_by_arrival(spark, sf, "bus_readings", str(tmp_path / "parts"))
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    feed(src, paths, 1)
    queries = pax_stream.start_statistics(stream_folder(spark, src, schema), out, str(tmp_path / "chk"))
    try:
        queries[0].processAllAvailable()
        emitted = lambda: len([name for name in os.listdir(out + "/fleet_average") if name.startswith("batch_id=")])
        assert emitted() == 1
        feed(src, paths, PARTS)
        queries[0].processAllAvailable()
        assert emitted() == 2 and queries[0].lastProgress["timestamp"][17:19] in ("00", "20", "40")
    finally:
        for query in queries:
            query.stop()


def test_broker_topic_is_json_lines_and_equals_the_batch_job(spark, sf, tmp_path):
    from civicflow.plans import streams
    got = sorted(map(tuple, streams.air_quality_broker_processor(spark, sf).collect()), key=str)
    assert got == sorted(map(tuple, air_plans.air_quality_broker_processor(spark, sf).collect()), key=str)


def test_each_client_gets_positions_from_its_connection_on(spark, sf):
    import json
    from civicflow.plans import streams
    positions = {r["seq"]: r for r in read_table(spark, sf, "station_positions").collect()}
    for since in ("2025-03-17 00:00:00Z", "2025-03-20 12:00:00Z"):
        expected = {seq for seq, r in positions.items() if r["received_at"].isoformat(" ") >= since[:-1]}
        got = streams.live_position_feed(spark, sf, since).collect()
        assert len(got) == len(expected) and {r["seq"] for r in got} == expected
        for row in got[:200]:
            text, p = json.loads(row["json"]), positions[row["seq"]]
            assert (text["bus_id"], text["timestamp"], text["speed"]) == (p["bus_id"], p["timestamp"], p["speed"])
            assert text["location"] == (p["location"] and p["location"].asDict())
