"""Test fetching weather responses. The service is stubbed with files named after the expected requests."""

import io
from urllib.error import HTTPError, URLError

import pytest
from spatecast.plans import weather
from spatecast.sources import weather_service
from spatecast.sources.weather_service import WeatherService
from tests.builders import (
    write_raw_tables,
    payload,
    make_river_readings,
    make_watershed,
)

LOCATION_QUERY = "latitude=1.0000,2.0000&longitude=1.0000,2.0000&daily=precipitation_sum&timezone=America/New_York"


@pytest.fixture
def data_dir(tmp_path):
    """Write one watershed whose latest level reading is 20 days old, so both endpoints are required."""
    return write_raw_tables(
        tmp_path / "data",
        watersheds=[make_watershed(1)],
        gauge_readings=make_river_readings(1, 80, last=-20),
    )


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([503, 429, b"{}"], "{}"),
        ([URLError("no route"), b"{}"], "{}"),
        ([400], "HTTP Error 400: refused"),
        ([TimeoutError(), 500, TimeoutError()], "TimeoutError"),
    ],
)
def test_only_transient_errors_are_retried(monkeypatch, outcomes, expected):
    pending, backoff_delays = list(outcomes), []

    def fake_urlopen(url, timeout):
        outcome = pending.pop(0)
        if isinstance(outcome, bytes):
            return io.BytesIO(outcome)
        raise (
            HTTPError(url, outcome, "refused", {}, io.BytesIO())
            if isinstance(outcome, int)
            else outcome
        )

    monkeypatch.setattr(weather_service, "urlopen", fake_urlopen)
    monkeypatch.setattr(weather_service, "sleep", backoff_delays.append)
    assert WeatherService("forecast", "archive").ask("address") == expected
    assert (pending, backoff_delays) == ([], [2, 4][: len(outcomes) - 1])
