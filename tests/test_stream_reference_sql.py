"""Final results of the streaming jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from civicflow.plans import streams
from compare import assert_same
from conftest import duck

KEYS = {
    "air_quality_alert_stream": ["seq", "destination"],
    "air_quality_archive_table": ["seq"],
    "bus_service_tracking": ["seq"],
    "bus_service_tracking_shared_clock": ["seq"],
    "passenger_statistics_stream": ["bus_id"],
    "fleet_average_emitter": ["buses"],
    "passenger_average_stream": ["window_start"],
    "bus_arrival_estimates": ["seq"],
    "consumer_group_replay": ["group_id", "seq"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_stream_matches_reference_sql(spark, data_dir, name):
    job = getattr(streams, name)
    assert_same(job(spark, data_dir), duck(data_dir), streams.STREAM_RESULTS_SQL[name], KEYS[name])
