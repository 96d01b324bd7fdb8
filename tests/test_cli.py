"""End-to-end CLI tests using synthetic landing files."""

import json
import os

import pytest

from spatecast.cli import main
from spatecast.sinks.output import Output
from tests.builders import (
    NOON,
    payload,
    make_river_readings,
    make_polygon_record,
    make_shapefile,
    make_square_ring,
)


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    data_dir = tmp_path_factory.mktemp("imported")
    watershed_config = {
        "watershed_id": 1,
        "slug": "river-1",
        "short_name": "River 1",
        "full_name": "River 1, Upper Basin",
        "start_mode": "today",
        "stage_thresholds_m": {
            "action": 1.6,
            "minor": 1.9,
            "moderate": 2.2,
            "major": 2.6,
        },
        "forecast_points": [{"lat": 1, "lon": 1}, {"lat": 2, "lon": 2}],
    }
    gauge_lines = (
        f"{rain},{date},{level}"
        for _, date, level, rain, _ in make_river_readings(1, 80)
    )
    files = {
        "watersheds.json": json.dumps([watershed_config], indent=2),
        "river-1/gauge.csv": "\n".join(
            ["precip_mm,Date,daily_water_level_m", *gauge_lines]
        ),
        "river-1/gauge-old.csv": "date,level\n2020-01-01,1",
        "river-1/future.csv": "date,precip_mm_day,tmean_C\n2030-01-01,1,5\n2030-01-01,3,7\n2030-01-02,4,9",
        "river-1/forecast-1.json": payload(-3, 15),
        "unlisted/gauge.csv": "a,b,c\n2020-01-01,1,1",
    }
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (NOON.timestamp(), NOON.timestamp()))
    (landing_dir / "river-1" / "polygon.shp").write_bytes(
        make_shapefile(make_polygon_record(make_square_ring(0, 3)))
    )
    main(["import", "--landing", str(landing_dir), "--data", str(data_dir)])
    return str(data_dir)


@pytest.fixture
def run(spark, imported, tmp_path):
    def run_job(job: str, *options: str):
        main(
            [
                "run",
                job,
                "--data",
                imported,
                "--out",
                str(tmp_path),
                "--run-at",
                "2026-06-16T02:30",
                *options,
            ]
        )
        return Output(spark, tmp_path).table(job).read()

    return run_job


def test_lists_superseded_table_versions_without_deleting_them(spark, tmp_path, capsys):
    for name in ("kept", "run_1/ledger", "run_1/ledger"):
        Output(spark, tmp_path).table(name).replace(spark.range(1))
    main(["superseded", "--out", str(tmp_path)])
    superseded_dir = tmp_path / "tables/run_1/ledger/0000000001-full"
    assert (
        capsys.readouterr().out == f"file:{superseded_dir}\n"
        and superseded_dir.exists()
    )
