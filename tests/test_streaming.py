"""Test that streaming jobs match batch results despite out-of-order files, restarts and crashes."""

import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spatecast.runtime import scratch_path
from spatecast.sinks.output import Output
from spatecast.streaming import gauge, weather
from tests import awkward_network as net
from tests.builders import NOON, write_raw_tables, payload, make_river_readings
from tests.compare import assert_same_rows

# (job, source table, sink table). A crash is injected after the sink table is updated.
STREAMS = [
    (gauge.stream_gauge_daily, "gauge_readings", "live_gauge_days"),
    (gauge.stream_gauge_uploads, "gauge_uploads", "live_uploaded_days"),
    (gauge.stream_current_stage, "gauge_readings", "live_stages"),
    (gauge.stream_latest_features, "gauge_readings", "live_features_days"),
    (weather.stream_basin_rain, "weather_responses", "live_basin_rain"),
    (weather.stream_forecast_refresh, "weather_responses", "live_forecast_20260615"),
]


def test_micro_batch_cleans_up_scratch_tables(spark, tmp_path):
    for watershed_id in (1, 2, 3):
        data_dir = write_raw_tables(
            tmp_path / "data", gauge_readings=make_river_readings(watershed_id, 3)
        )
    scratch_dir = Path(urlsplit(scratch_path(spark, "any")).path).parent
    tables_before = set(scratch_dir.glob("table-*"))
    assert (
        gauge.stream_latest_features(
            spark, data_dir, out_dir=tmp_path, files_per_batch=1
        ).count()
        == 3
    )
    assert set(scratch_dir.glob("table-*")) == tables_before


def test_bad_input_is_quarantined(spark, awkward_dir, tmp_path):
    gauge.stream_gauge_uploads(spark, awkward_dir, out_dir=tmp_path)
    weather.stream_basin_rain(spark, awkward_dir, out_dir=tmp_path)
    assert (
        Output(spark, tmp_path)
        .report_table("live_quarantined_gauge_files")
        .read()
        .count()
        == 5
    )
    assert (
        Output(spark, tmp_path)
        .report_table("live_quarantined_responses")
        .read()
        .count()
        == 16
    )


def test_newer_incomplete_response_retracts_only_its_watershed_forecast(
    spark, tmp_path
):
    data_dir = net.write(tmp_path / "data")
    before_df = weather.stream_forecast_refresh(spark, data_dir, out_dir=tmp_path)
    assert before_df.filter(f"watershed_id = {net.AHEAD}").count() == 14
    incomplete_response = (
        900,
        net.AHEAD,
        "forecast",
        NOON + timedelta(hours=2),
        payload(0, 5),
    )
    superseded_response = (
        901,
        net.HEALTHY,
        "forecast",
        NOON - timedelta(hours=2),
        payload(0, 5),
    )
    write_raw_tables(
        data_dir,
        weather_responses=[
            incomplete_response,
            superseded_response,
            net.weather_responses()[0],
        ],
    )
    after_df = weather.stream_forecast_refresh(spark, data_dir, out_dir=tmp_path)
    assert_same_rows(after_df, before_df.filter(f"watershed_id != {net.AHEAD}"))
    latest_update = pq.read_table(
        max((tmp_path / "tables" / "live_forecast_20260615").iterdir())
    )
    assert latest_update["watershed_id"].to_pylist() == [net.AHEAD]
