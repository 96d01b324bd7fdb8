"""Edge-case test data for a watershed network. All data is synthetic, and malformed values are intentional."""

import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.builders import (
    NOON,
    day,
    geojson,
    write_raw_tables,
    payload,
    point,
    make_reading,
    make_river_readings,
    make_point_record,
    make_polygon_record,
    make_shapefile,
    make_square_ring,
    make_watershed,
)

(
    HEALTHY,
    OWN_RAIN,
    JUST_ENOUGH,
    ONE_SHORT,
    ONE_MODEL_ROW,
    NO_MODEL_ROW,
    CONSTANT,
    SILENT,
) = range(1, 9)
(
    NO_LEVELS,
    PADDED_MODE,
    RAIN_SHORT,
    RAIN_NULL,
    LONG_BRIDGE,
    AHEAD,
    UNDATED,
    BRAND_NEW,
    TWO_MODEL_ROWS,
) = range(9, 18)
UNLISTED_WATERSHED_ID = 9_000_000_099

EXPECTED_STATUS = {
    **dict.fromkeys(
        [HEALTHY, OWN_RAIN, JUST_ENOUGH, CONSTANT, LONG_BRIDGE, AHEAD], "ok"
    ),
    **dict.fromkeys([ONE_SHORT, ONE_MODEL_ROW, TWO_MODEL_ROWS], "too_few_sequences"),
    **dict.fromkeys([NO_MODEL_ROW, BRAND_NEW], "no_model_rows"),
    **dict.fromkeys([SILENT, UNDATED], "no_readings"),
    NO_LEVELS: "no_levels",
    PADDED_MODE: "bad_start_mode",
    RAIN_SHORT: "rain_short",
    RAIN_NULL: "rain_missing",
}
READY_WATERSHED_IDS = sorted(
    watershed_id for watershed_id, status in EXPECTED_STATUS.items() if status == "ok"
)
MARKUP_NAME = 'Côte "d\'Or" <b>& Co</b> 100%s , Nord'

_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_WATERSHED_OVERRIDES = {
    HEALTHY: {
        "name": MARKUP_NAME,
        "points": [(1, 1), (5, 5), (4, 5), (0, 0), (10, 3), (11, 3), (1, 1)],
    },
    OWN_RAIN: {"start_mode": "ToMoRrow", "name": "No comma", "slug": "../up one/é%20"},
    JUST_ENOUGH: {
        "thresholds": (None, 1.5, None, None),
        "points": [(None, 1), (1, 1)],
        "slug": "_hidden",
    },
    CONSTANT: {"thresholds": (1.23, 2, 3, 4), "points": []},
    PADDED_MODE: {"start_mode": "today "},
    AHEAD: {"start_mode": "tomorrow", "points": [(21, 21), (-3.25, -70.5)]},
}

SCENARIOS = [
    ("runoff_reduction_10pct", "A tenth less", "multiply", 0.9),
    ("storage_2_5mm", "Unknown kind", "Storage", 2.5),
    ("storage_5mm", "Ponds", "storage", 5.0),
    ("same_rain", "Nothing built", "multiply", 1.0),
    ("baseline", "Reserved name", "multiply", 0.0),
]


def gauge_readings() -> list[tuple]:
    healthy = make_river_readings(
        HEALTHY, 150, last=-4, skip={-100, -99, -98, -60, -20, -12}
    )
    date_cases = [
        None,
        "",
        "date",
        "2026-02-30",
        "06/14/2026",
        "9999-12-31",
        "1677-12-31",
        "2026-6-1",
        "2026-06-01x",
    ]
    number_cases = [
        "NaN",
        "inf",
        "1,25",
        "1.2 m",
        "−0.4",
        "Ice",
        "1e999",
        "1d",
        "0x1p1",
        " +125e-2 ",
        "1.",
        ".9",
        ".",
    ]
    return [
        *healthy,
        *healthy[40:43],
        *[(HEALTHY, text, "1.0", "1.0", NOON) for text in date_cases],
        *[
            (HEALTHY, f" {day(-70)}T10:{minute:02}", text, text, NOON)
            for minute, text in enumerate(number_cases)
        ],
        make_reading(HEALTHY, -99, None, 30.0),
        make_reading(HEALTHY, -60, 1.9, 2.0, delay_days=58),
        make_reading(HEALTHY, -12, None, 4.0),
        make_reading(HEALTHY, -12, 1.6, None, delay_days=11),
        make_reading(HEALTHY, -2, "", 8.0),
        *make_river_readings(OWN_RAIN, 100, last=-3),
        *[
            make_reading(OWN_RAIN, offset, None, rain, -offset - 1)
            for offset, rain in [(0, 3), (2, 40), (3, ""), (20, 9)]
        ],
        *make_river_readings(JUST_ENOUGH, 47),
        *make_river_readings(ONE_SHORT, 46),
        *make_river_readings(ONE_MODEL_ROW, 30),
        *make_river_readings(TWO_MODEL_ROWS, 31),
        *make_river_readings(NO_MODEL_ROW, 29),
        *[
            make_reading(CONSTANT, offset, 1.23, 0)
            for offset in range(-80, 0)
            for _ in range(1 + offset % 3)
        ],
        *[make_reading(NO_LEVELS, offset, "Ice", 1) for offset in range(-5, 0)],
        *make_river_readings(PADDED_MODE, 50),
        *make_river_readings(RAIN_SHORT, 50),
        *make_river_readings(RAIN_NULL, 50, last=-30),
        *make_river_readings(LONG_BRIDGE, 130, last=-600),
        *make_river_readings(AHEAD, 90, last=2),
        (UNDATED, "n/a", "1", "1", NOON),
        (UNDATED, "n/a", "1", "1", NOON),
        make_reading(BRAND_NEW, -1, -0.5, -1),
        *make_river_readings(UNLISTED_WATERSHED_ID, 60),
    ]


def weather_responses() -> list[tuple]:
    later = NOON + timedelta(hours=1)
    midnight = datetime(2026, 6, 15, 4, tzinfo=UTC)
    valid = payload(-14, 15)
    malformed = [
        None,
        "",
        valid[:-9],
        valid + " x",
        valid.replace('"', "'"),
        "<html>",
        "[]",
        '"busy"',
        "null",
        "[1]",
    ]
    malformed += [
        json.dumps(document)
        for document in (
            {"error": True},
            [point(0, [1]), {"Daily": point(0, [1])["daily"]}],
            {"daily": {"time": str(day(0)), "precipitation_sum": [1]}},
            {"daily": {"time": [str(day(0))], "precipitation_sum": [1, 2]}},
            {"daily": {"time": ["2026-02-30"], "precipitation_sum": [1]}},
            {"daily": {"time": [None], "precipitation_sum": [1]}},
        )
    ]
    covered_ids = [
        JUST_ENOUGH,
        ONE_SHORT,
        ONE_MODEL_ROW,
        TWO_MODEL_ROWS,
        NO_MODEL_ROW,
        CONSTANT,
        BRAND_NEW,
        UNLISTED_WATERSHED_ID,
    ]
    rows = [
        *[
            (watershed_id, "forecast", NOON, payload(-14, 15, seed=watershed_id))
            for watershed_id in covered_ids
        ],
        (HEALTHY, "archive", NOON, payload(-9, 1, seed=1)),
        (HEALTHY, "forecast", NOON, payload(0, 15, seed=2)),
        (HEALTHY, "forecast", NOON, payload(0, 14, seed=3)),
        (HEALTHY, "radar", later, payload(0, 20)),
        (
            HEALTHY,
            "forecast",
            midnight - timedelta(seconds=1),
            payload(-30, 30, seed=4),
        ),
        (HEALTHY, "forecast", NOON - timedelta(days=9), payload(-10, 5, seed=5)),
        *[(HEALTHY, "forecast", later, text) for text in malformed],
        (OWN_RAIN, "forecast", midnight + timedelta(days=1), payload(0, 3)),
        (
            RAIN_SHORT,
            "forecast",
            midnight,
            json.dumps([point(0, [1] * 4), point(5, [1] * 20)]),
        ),
        (RAIN_NULL, "archive", NOON, payload(-29, -10)),
        (RAIN_NULL, "forecast", NOON, json.dumps(point(-25, [None, "2.5", *[1] * 40]))),
        (LONG_BRIDGE, "archive", NOON, payload(-599, -15)),
        (LONG_BRIDGE, "forecast", NOON, json.dumps(json.loads(valid), indent=1)),
        (AHEAD, "forecast", NOON, payload(0, 16)),
        (
            SILENT,
            "forecast",
            NOON,
            json.dumps(point(0, [True, "x", [1], {"mm": 1}, " 2e0 ", -1, "NaN"])),
        ),
        (NO_LEVELS, "forecast", NOON - timedelta(days=9), payload(0, 2)),
        (NO_LEVELS, "forecast", NOON, json.dumps(point(0, []))),
        (
            UNDATED,
            "archive",
            NOON,
            json.dumps(
                {
                    "daily": {
                        "time": [f"{day(0)}T00:00"] * 2,
                        "precipitation_sum": [1, 3],
                    }
                }
            ),
        ),
    ]
    rows_with_ids = [(100 + i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::5]


def gauge_uploads() -> list[tuple]:
    csv_texts = [
        None,
        "",
        _BOM + "\r\n\n",
        "date;level;rain\n2026-06-01;1;2\n",
        'day,"stage, m"\n2026-06-01,1\n',
        "date,daily_water_level_m,precip_mm",
        _BOM
        + "\r\n PRECIP_MM ,Date,daily_water_level_m,date\r\n1,2026-06-01,2,x\r\n\r\n3,2026-06-01,4\r\n5\r\n",
        'note,"date",daily_water_level_m,precip_mm\n"gate ""B"", open",2026-06-05,"1,5","2"\n,2026-06-01,,,extra\n',
        "Tag,Höhe,Regen\n2026-06-05,9\n2026-06-02,bad,1.5\n2026-06-31,1,1\n \n",
        ",,\n2026-07-01,1,1",
    ]
    rows = [
        (i, HEALTHY, NOON + timedelta(hours=i % 2), text)
        for i, text in enumerate(csv_texts)
    ]
    return [
        *rows,
        (20, UNLISTED_WATERSHED_ID + 1, NOON, csv_texts[8]),
        (21, HEALTHY, NOON, csv_texts[8]),
    ]


def climate_readings() -> list[tuple]:
    def make_cell_rows(
        watershed_id: int, period: str, years: list[int], months: list[int]
    ) -> list[tuple]:
        return [
            (
                watershed_id,
                period,
                f"{year}-{month:02}-{1 + step // 2:02}",
                str(step * month % 7),
                str(year % 17 + step),
            )
            for year in years
            for month in months
            for step in range(1 + year % 5)
        ]

    return [
        *make_cell_rows(
            HEALTHY, "historical", [1969, 1970, 1993, 2010, 2011], [1, 2, 7]
        ),
        *make_cell_rows(HEALTHY, "future", [2025, 2026, 2059, 2100, 2101], [2, 7, 12]),
        *make_cell_rows(HEALTHY, "Future", [2030], [2]),
        *make_cell_rows(OWN_RAIN, "future", [2031], [3]),
        *make_cell_rows(OWN_RAIN, "historical", [1962], [3]),
        *make_cell_rows(UNLISTED_WATERSHED_ID, "historical", [1980], [3]),
        (UNLISTED_WATERSHED_ID, "future", "2040-03-01T12:00:00", "masked", None),
        (UNLISTED_WATERSHED_ID, "future", "2041-03-01", None, "4"),
        (SILENT, "future", "date", "1", "1"),
    ]


def climate_uploads() -> list[tuple]:
    csv_texts = [
        None,
        "\n",
        "date,precip_mm_day,tmean_c\n2030-01-01,1,1",
        "date, precip_mm_day, tmean_C\n2030-01-01,1,1",
        "day\n",
        'cell,tmean_C,date,"precip_mm_day",tmean_C\r\n"1,2",3,2030-01-01,1,9\r\n'
        '"1,3",,2030-01-01,2,9\r\nx,4,2030-01-05\r\nx\r\n',
    ]
    return [(i, HEALTHY, "future", NOON, text) for i, text in enumerate(csv_texts)]


def boundary_files() -> list[tuple]:
    outline = make_polygon_record(
        make_square_ring(0, 10)[:-1], [], [[1, 1], [2, 2]], [[4, 4], [6, 4], [5, 6]]
    )
    mixed_geojson = geojson(
        None,
        ("LineString", make_square_ring(0, 1)),
        ("Polygon", make_square_ring(0, 1)),
        ("Point", [3]),
        ("Point", [12, -1, 250]),
        ("Polygon", [make_square_ring(0, 10)[:-1], make_square_ring(4, 6)]),
    )
    rows = [
        (HEALTHY, "geojson", mixed_geojson),
        (
            HEALTHY,
            "polygon_shp",
            make_shapefile(make_polygon_record(make_square_ring(-50, 50))),
        ),
        (
            AHEAD,
            "geojson",
            geojson(
                (
                    "MultiPolygon",
                    [
                        [make_square_ring(0, 1)],
                        [make_square_ring(20, 30), make_square_ring(24, 26)],
                    ],
                )
            ),
        ),
        (
            JUST_ENOUGH,
            "outlet_shp",
            make_shapefile(
                make_point_record(-2, 30),
                struct.pack("<i", 0),
                make_point_record(1, 1)[:12],
            ),
        ),
        (
            JUST_ENOUGH,
            "polygon_shp",
            make_shapefile(
                outline[:-16],
                outline,
                make_polygon_record([[1, 1]]),
                make_point_record(7, 7),
            ),
        ),
        (CONSTANT, "geojson", mixed_geojson[:-5]),
        (CONSTANT, "polygon_shp", make_shapefile(outline)),
        (
            ONE_SHORT,
            "outlet_shp",
            make_shapefile(make_point_record(1, 1))
            + struct.pack(">ii", 2, -4)
            + make_point_record(2, 2),
        ),
        (ONE_SHORT, "polygon_shp", b"short"),
        (SILENT, "geojson", b'{"features": [], "name": "\xff"}'),
        (NO_LEVELS, "geojson", geojson(("Polygon", []))),
        (UNLISTED_WATERSHED_ID, "polygon_shp", make_shapefile(outline, outline)[:-3]),
        (
            LONG_BRIDGE,
            "kml",
            b"<kml><Placemark><Point><coordinates>1,2</coordinates></Point></Placemark></kml>",
        ),
    ]
    return [(500 - i, *row) for i, row in enumerate(rows)]


def tables() -> dict[str, list[tuple]]:
    run_starts = [
        (1, 5, 5),
        (6, 10, 3),
        (6, 10, 4),
        (6, 10, 4),
        (6, 14, 23),
        (6, 16, 2),
    ]
    return {
        "watersheds": [
            make_watershed(watershed_id, **_WATERSHED_OVERRIDES.get(watershed_id, {}))
            for watershed_id in EXPECTED_STATUS
        ],
        "rain_scenarios": SCENARIOS,
        "job_runs": [
            (i, datetime(2026, *start, tzinfo=UTC), "schedule")
            for i, start in enumerate(run_starts)
        ],
        "gauge_readings": gauge_readings(),
        "gauge_uploads": gauge_uploads(),
        "climate_readings": climate_readings(),
        "climate_uploads": climate_uploads(),
        "weather_responses": weather_responses(),
        "boundary_files": boundary_files(),
    }


def write(folder: Path, **overrides: list[tuple]) -> str:
    return write_raw_tables(folder, **tables() | overrides)
