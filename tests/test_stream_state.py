"""Test that streaming state stays bounded as records arrive, without losing data."""

import random
from datetime import timedelta

import pyarrow.compute as pc

from spatecast.plans.inputs import Inputs
from spatecast.sinks.output import Output
from spatecast.streaming.gauge import stream_gauge_daily
from spatecast.streaming.silences import (
    SILENCE_TIMEOUT,
    StaleGaugeMonitor,
    stream_gauge_silences,
)
from tests.builders import (
    NOON,
    day,
    write_raw_tables,
    make_readings_with_gaps,
    make_reading,
    make_river_readings,
)
from tests.compare import assert_same_rows, run_reference_sql


def test_daily_state_is_evicted_and_readings_ten_years_late_are_merged(
    spark, tmp_path, crash, periods_read
):
    def run_stream(*readings: tuple):
        data_dir = write_raw_tables(tmp_path / "data", gauge_readings=list(readings))
        start_time = NOON - timedelta(days=3620)
        return stream_gauge_daily(
            spark,
            data_dir,
            out_dir=tmp_path,
            lateness=timedelta(days=20),
            run_at=start_time,
        )

    def count_state_rows() -> int:
        return spark.read.load(
            str(tmp_path / "checkpoints" / "live_gauge_days"), "statestore"
        ).count()

    misdated_reading = (1, "2206-06-01", "1", "1", NOON - timedelta(days=3700))
    state_sizes = []
    for end_offset in (-3600, -2400, -1200, -1):
        run_stream(
            *make_river_readings(1, 100, end_offset),
            *make_river_readings(2, 100, end_offset),
            misdated_reading,
        )
        state_sizes.append(count_state_rows())
    assert state_sizes == [2 * 19 + 1] * 4

    periods_read.clear()
    boundary_readings = [
        make_reading(1, offset, 9, 9, delay_days=-offset) for offset in range(-22, -17)
    ]
    with crash("live_gauge_days"):
        run_stream(
            *(make_reading(1, -age, 9, 9, age) for age in (3653, 3610)),
            (2, "1969-12-31", "1", "1", NOON),
            *boundary_readings,
        )
    assert periods_read["live_gauge_days"] == {"2016", "2026"}
    assert_same_rows(
        run_stream(*boundary_readings),
        run_reference_sql("stream_gauge_daily", tmp_path / "data"),
    )


def make_reading_event(
    watershed_id: int, arrival_hours: float, offset: int = -30, level: str = "1"
) -> tuple:
    return (
        watershed_id,
        str(day(offset)),
        level,
        "0",
        NOON + timedelta(hours=arrival_hours),
    )


def test_alert_opens_on_event_time_timeout_and_closes_on_next_reading(spark, tmp_path):
    monitor = StaleGaugeMonitor(
        Output(spark, tmp_path), SILENCE_TIMEOUT, NOON + timedelta(hours=300)
    )

    def process_and_get_alerts(*readings: tuple) -> list[tuple]:
        batch_dir = write_raw_tables(
            tmp_path / f"batch {monitor.state.label}", gauge_readings=list(readings)
        )
        monitor.take(Inputs(spark, batch_dir).table("gauge_readings"))
        return (
            monitor.alerts.read()
            .select("watershed_id", "status", "last_observed")
            .collect()
        )

    assert (
        process_and_get_alerts(
            make_reading_event(1, 0),
            make_reading_event(2, 0),
            make_reading_event(2, 192),
        )
        == []
    )
    assert process_and_get_alerts(
        make_reading_event(1, 0, offset=-20), make_reading_event(1, 192.01, level="Ice")
    ) == [(1, "open", day(-20))]
    assert process_and_get_alerts(
        make_reading_event(1, 250, offset=-1), make_reading_event(2, 380)
    ) == [(1, "closed", day(-20))]
    assert dict(monitor.state.read().groupBy("kind").count().collect()) == {
        "latest": 2,
        "held": 1,
        "news": 1,
    }

    # The reading that arrived after the first run's cutoff is deferred to the next run, so only gauge 1 is stale.
    next_monitor = StaleGaugeMonitor(
        Output(spark, tmp_path), SILENCE_TIMEOUT, NOON + timedelta(hours=500)
    )
    next_monitor.finish()
    assert sorted(
        next_monitor.alerts.read().select("watershed_id", "status").collect()
    ) == [(1, "closed"), (1, "open")]


def test_stale_gauge_alerts_match_reference_after_out_of_order_files_and_crash(
    spark, tmp_path, crash
):
    readings = sum(make_readings_with_gaps(), [])
    random.Random(0).shuffle(readings)
    data_dir = write_raw_tables(tmp_path / "data", gauge_readings=readings[0::3])
    stream_gauge_silences(spark, data_dir, out_dir=tmp_path)
    for part in (1, 2):
        write_raw_tables(data_dir, gauge_readings=readings[part::3])
    with crash("gauge_silences", after_writing=False):
        stream_gauge_silences(spark, data_dir, out_dir=tmp_path, files_per_batch=1)
    expected = run_reference_sql("stream_gauge_silences", data_dir)
    assert 0 < pc.count(expected["resumed_at"]).as_py() < len(expected)
    assert_same_rows(
        stream_gauge_silences(spark, data_dir, out_dir=tmp_path, files_per_batch=1),
        expected,
    )
