"""Builders for small raw test tables. All names, readings and files are synthetic."""

import json
import struct
import uuid
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TODAY = date(2026, 6, 15)
NOON = datetime(2026, 6, 15, 16, tzinfo=UTC)

_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_THRESHOLDS = ("action", "minor", "moderate", "major")
TABLE_SCHEMAS = {
    "watersheds": {
        "watershed_id": _ID,
        **dict.fromkeys(["slug", "short_name", "full_name", "start_mode"], _TEXT),
        "stage_thresholds_m": pa.struct(dict.fromkeys(_THRESHOLDS, _REAL)),
        "forecast_points": pa.list_(pa.struct({"lat": _REAL, "lon": _REAL})),
    },
    "rain_scenarios": {
        "column_prefix": _TEXT,
        "scenario_name": _TEXT,
        "kind": _TEXT,
        "amount": _REAL,
    },
    "job_runs": {"run_id": _ID, "started_at": _INSTANT, "started_by": _TEXT},
    "gauge_readings": {
        "watershed_id": _ID,
        **dict.fromkeys(["reading_date", "daily_water_level_m", "precip_mm"], _TEXT),
        "landed_at": _INSTANT,
    },
    "gauge_uploads": {
        "upload_id": _ID,
        "watershed_id": _ID,
        "landed_at": _INSTANT,
        "csv_text": _TEXT,
    },
    "climate_readings": {
        "watershed_id": _ID,
        **dict.fromkeys(
            ["climate_period", "reading_date", "precip_mm_day", "tmean_c"], _TEXT
        ),
    },
    "climate_uploads": {
        "upload_id": _ID,
        "watershed_id": _ID,
        "climate_period": _TEXT,
        "landed_at": _INSTANT,
        "csv_text": _TEXT,
    },
    "weather_responses": {
        "response_id": _ID,
        "watershed_id": _ID,
        "endpoint": _TEXT,
        "fetched_at": _INSTANT,
        "payload": _TEXT,
    },
    "boundary_files": {
        "file_id": _ID,
        "watershed_id": _ID,
        "file_kind": _TEXT,
        "file_bytes": pa.binary(),
    },
}


def write_raw_tables(folder: Path | str, **tables: list[tuple]) -> str:
    """Append the given rows to each named table as one Parquet file, and create any other missing tables empty."""
    for name, columns in TABLE_SCHEMAS.items():
        path = Path(folder) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = [
                dict(zip(columns, row, strict=True)) for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(folder)


def day(offset: int) -> date:
    return TODAY + timedelta(offset)


def make_watershed(
    watershed_id,
    start_mode="today",
    thresholds=(1.6, 1.9, 2.2, 2.6),
    points=((1, 1), (2, 2)),
    slug=None,
    name=None,
):
    name = name or f"River {watershed_id}, Upper Basin"
    return (
        watershed_id,
        slug or f"river-{watershed_id}",
        f"River {watershed_id}",
        name,
        start_mode,
        thresholds,
        list(points),
    )


def make_reading(
    watershed_id: int, offset: int, level, rain, delay_days: int = 1
) -> tuple:
    raw_values = [None if value is None else str(value) for value in (level, rain)]
    return (
        watershed_id,
        str(day(offset)),
        *raw_values,
        datetime.combine(day(offset + delay_days), time(4), UTC),
    )


def make_river_readings(
    watershed_id: int, num_days: int, last: int = -1, skip=()
) -> list[tuple]:
    """Generate ``num_days`` readings up to day offset ``last``, excluding ``skip``. Water levels depend on rainfall."""
    rng = np.random.default_rng(watershed_id)
    level = 1.3
    rows = []
    offsets = [
        offset
        for offset in range(last - num_days - len(skip), last + 1)
        if offset not in skip
    ][-num_days:]
    for offset in offsets:
        rain = round(rng.exponential(9) * (rng.random() < 0.4), 1)
        level = 0.3 + 0.7 * level + 0.04 * rain + rng.normal(0, 0.01)
        rows.append(make_reading(watershed_id, offset, round(level, 3), rain))
    return rows


def make_readings_with_gaps() -> tuple[list[tuple], list[tuple]]:
    """Return four years of readings with outages of varying length, and late readings that arrive in the last week.

    The late readings extend series, backfill gaps and revise existing days, mostly near year boundaries.
    They also include one new watershed.
    """
    rng = np.random.default_rng(0)
    initial_rows = []
    late_rows = []
    year_starts = [(date(year, 1, 1) - TODAY).days for year in range(2023, 2027)]
    for watershed_id in range(1, 15):
        outages = [
            range(start, start + int(rng.choice([5, 60, 500])))
            for start in rng.integers(-1500, -100, 3)
        ]
        offsets = [
            offset
            for offset in range(-1500, -9)
            if not any(offset in outage for outage in outages)
        ]
        # Some gauges are so sparse that a year has fewer readings than the feature lookback window.
        offsets = offsets[:: 20 if watershed_id % 4 == 0 else 2]
        initial_rows += [
            make_reading(watershed_id, offset, *row[2:4])
            for offset, row in zip(
                offsets, make_river_readings(watershed_id, len(offsets))
            )
        ]
        late_offsets = [
            *range(-7, -watershed_id % 7 - 7),
            *(rng.choice(year_starts, 2) + rng.integers(-40, 20, 2)).tolist(),
        ]
        for offset in late_offsets if watershed_id % 5 else []:
            level = None if offset % 4 == 0 else round(rng.uniform(1, 2), 3)
            late_rows.append(
                make_reading(
                    watershed_id, offset, level, 2.5, delay_days=-offset - offset % 5
                )
            )
    new_watershed_rows = [
        (99, *row[1:4], NOON - timedelta(days=2)) for row in make_river_readings(99, 60)
    ]
    return initial_rows, late_rows + new_watershed_rows


def point(first: int, values: list) -> dict:
    return {
        "daily": {
            "time": [str(day(first + step)) for step in range(len(values))],
            "precipitation_sum": values,
        }
    }


def payload(first: int, last: int, points: int = 2, seed: int = 0) -> str:
    rng = np.random.default_rng(seed)
    return json.dumps(
        [
            point(first, rng.exponential(5, last - first + 1).round(1).tolist())
            for _ in range(points)
        ]
    )


def make_shapefile(*records: bytes) -> bytes:
    return bytes(100) + b"".join(
        struct.pack(">ii", i + 1, len(record) // 2) + record
        for i, record in enumerate(records)
    )


def make_point_record(x: float, y: float) -> bytes:
    return struct.pack("<idd", 1, x, y)


def make_polygon_record(*rings: list) -> bytes:
    offsets = np.cumsum([0, *map(len, rings)], dtype="<i4")
    vertices = np.array([vertex for ring in rings for vertex in ring], "<f8")
    return (
        struct.pack("<i32xii", 5, len(rings), offsets[-1])
        + offsets[:-1].tobytes()
        + vertices.tobytes()
    )


def geojson(*geometries: tuple | None) -> bytes:
    features = [
        {"geometry": shape and {"type": shape[0], "coordinates": shape[1]}}
        for shape in geometries
    ]
    return json.dumps({"type": "FeatureCollection", "features": features}).encode()


def make_square_ring(low: float, high: float) -> list[list[float]]:
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]
