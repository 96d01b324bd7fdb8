"""Tests for the daily run's row count audit, using input small enough to verify by hand."""

from datetime import timedelta
from spatecast.sinks.output import Output
from tests import awkward_network as net
from tests.builders import (
    NOON,
    geojson,
    write_raw_tables,
    payload,
    make_river_readings,
    make_point_record,
    make_shapefile,
    make_watershed,
)

# Row counts per step: (input, dropped, rejected, output).
EXPECTED_COUNTS = {
    "gauge_days": (63, 2, 0, 62),
    "model_rows": (62, 31, 0, 31),
    "climate_days": (4, 1, 0, 2),
    "basin_rain": (5, 3, 1, 16),
    "boundaries": (4, 2, 0, 3),
    "scenarios": (5, 0, 2, 3),
    "validation": (2, 0, 1, 1),
}


def network(data_dir) -> str:
    readings = make_river_readings(1, 60, skip=(-5, -6))
    outlet = make_shapefile(make_point_record(1, 1))
    latest_response = (2, 1, "forecast", NOON, payload(-1, 14))
    return write_raw_tables(
        data_dir,
        watersheds=[make_watershed(1), make_watershed(2)],
        rain_scenarios=net.SCENARIOS,
        gauge_readings=[
            *readings,
            readings[0],
            (1, "date", "1", "1", NOON),
            (3, None, "1", "1", NOON),
        ],
        climate_readings=[
            (1, "future", raw_date, "1", "1")
            for raw_date in ("2030-01-01", "2030-01-01", "2030-01-03", "")
        ],
        weather_responses=[
            (0, 1, "forecast", NOON - timedelta(days=1), payload(-1, 14)),
            (1, 1, "forecast", NOON - timedelta(hours=1), payload(-9, 14)),
            *[latest_response] * 2,
            (3, 1, "forecast", NOON + timedelta(hours=1), "{"),
            (4, 1, "elsewhere", NOON, payload(0, 1)),
        ],
        boundary_files=[
            (1, 1, "geojson", geojson(("Point", [1, 1]), ("Point", [2, 2]))),
            (2, 1, "outlet_shp", outlet),
            (3, 2, "outlet_shp", outlet),
            (4, 2, "kml", b""),
        ],
    )


def counts(audit_df) -> dict[str, tuple]:
    return {row.step: row[2:] for row in audit_df.collect()}


def test_writing_report_logs_row_count_unless_empty(spark, tmp_path, caplog):
    Output(spark, tmp_path).report(
        "nothing", spark.range(9).distinct().filter("id < 0")
    )
    Output(spark, tmp_path).report(
        "odd_numbers", spark.range(9).distinct().filter("id % 2 = 1")
    )
    assert [message.partition(";")[0] for message in caplog.messages] == [
        "The report of odd numbers has 4 rows"
    ]
