"""Python reference implementations for parsing gauge readings and weather responses, using rows from tests.builders."""

import json
import math
import re
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean
from zoneinfo import ZoneInfo

import pandas as pd

from tests.builders import TODAY


def readable_date(text) -> date | None:
    match = isinstance(text, str) and re.fullmatch(
        r" *(\d{4}-\d\d-\d\d)([ T].*)?", text
    )
    try:
        return (
            date.fromisoformat(match[1])
            if match and "1678" <= match[1] < "2262"
            else None
        )
    except ValueError:
        return None


def readable_number(value) -> float | None:
    is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value))
    return float(value) if is_decimal and math.isfinite(float(value)) else None


def gauge_days(readings: list[tuple]) -> pd.DataFrame:
    parsed_rows = [
        (row[0], readable_date(row[1]), *map(readable_number, row[2:4]))
        for row in readings
    ]
    readings_df = pd.DataFrame(
        parsed_rows, columns=["watershed_id", "date", "wl_m", "precip_mm"]
    )
    return readings_df.groupby(["watershed_id", "date"], as_index=False).agg(
        {"wl_m": "mean", "precip_mm": "sum"}
    )


def parse_rain_values(payload: str | None) -> dict[date, list[float]]:
    """Return valid rainfall values from all points by date, or an empty dict if the response is malformed."""
    values_by_date = defaultdict(list)
    try:
        document = json.loads(payload)
        for point in document if isinstance(document, list) else [document]:
            for raw_date, value in zip(
                point["daily"]["time"], point["daily"]["precipitation_sum"], strict=True
            ):
                values_by_date[readable_date(raw_date)] += [
                    number for number in [readable_number(value)] if number is not None
                ]
    except (TypeError, KeyError, ValueError):
        return {}
    return {} if None in values_by_date else values_by_date


def _deduplicate_valid_responses(responses: list[tuple]) -> list[tuple]:
    """Return distinct valid responses sorted by run date, endpoint and fetch time, highest precedence last."""
    return sorted(
        (
            fetched_at.astimezone(ZoneInfo("America/New_York")).date(),
            endpoint,
            fetched_at,
            response_id,
            watershed_id,
            values,
        )
        for response_id, watershed_id, endpoint, fetched_at, payload in set(responses)
        if endpoint in ("archive", "forecast")
        and (values := parse_rain_values(payload))
    )


def reference_latest_rain(responses: list[tuple]) -> list[dict]:
    rows = {}
    for (
        _,
        endpoint,
        _,
        response_id,
        watershed_id,
        values_by_date,
    ) in _deduplicate_valid_responses(responses):
        for day, values in values_by_date.items():
            rows[watershed_id, day] = {
                "watershed_id": watershed_id,
                "date": day,
                "precip_mm": fmean(values) if values else None,
                "point_count": len(values),
                "endpoint": endpoint,
                "response_id": response_id,
                "versions": 1 + rows.get((watershed_id, day), {}).get("versions", 0),
            }
    return list(rows.values())


def future_rain(
    watershed: tuple,
    daily_df: pd.DataFrame,
    responses: list[tuple],
    scenario_kind: str,
    amount: float,
) -> pd.DataFrame:
    """Return one scenario's rainfall for a forecast-ready watershed, from after its last level to the forecast end."""
    watershed_id, *_, start_mode, _, _ = watershed
    daily_df = daily_df[daily_df.watershed_id == watershed_id]
    first_date = daily_df.dropna().date.max() + timedelta(1)
    forecast_start = max(
        TODAY + timedelta(start_mode.lower() == "tomorrow"), first_date
    )
    dates, rain_by_date = pd.date_range(
        first_date, forecast_start + timedelta(13)
    ).date, dict(zip(daily_df.date, daily_df.precip_mm))
    if daily_df.date.max() < dates[-1]:
        latest_by_endpoint = {
            response[1]: response[5]
            for response in _deduplicate_valid_responses(responses)
            if (response[0], response[4]) == (TODAY, watershed_id)
        }
        rain_by_date = {
            day: fmean(values)
            for response in latest_by_endpoint.values()
            for day, values in response.items()
        }
    rain_df = pd.DataFrame(
        {"date": dates, "precip_mm": [rain_by_date.get(day, 0.0) for day in dates]}
    )
    adjusted_rain = (
        rain_df.precip_mm * amount
        if scenario_kind == "multiply"
        else (rain_df.precip_mm - amount).clip(lower=0)
    )
    return rain_df.assign(
        precip_mm=adjusted_rain.where(rain_df.date >= forecast_start, rain_df.precip_mm)
    )
