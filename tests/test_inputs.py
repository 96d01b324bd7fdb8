"""Tests for the input jobs: hand-checked results on the edge-case network, reports and strict modes."""

import json
from pathlib import Path

import numpy as np
import pytest
from spatecast.plans import climate, gauge, uploads, weather
from spatecast.sinks.output import Output
from tests import awkward_network as net
from tests.builders import day, write_raw_tables, make_river_readings, make_watershed


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, *columns: sorted(
        map(
            tuple,
            Output(spark, tmp_path)
            .report_table(name)
            .read()
            .select(*columns)
            .collect(),
        )
    )


def lines(out_dir: Path, file_name: str) -> list[str]:
    return (out_dir / "files" / file_name).read_text().splitlines()


def test_cleaning_reports_undated_rows_and_overwrites_table(
    spark, awkward_dir, tmp_path, report
):
    gauge.gauge_daily_clean(spark, awkward_dir, out_dir=tmp_path)
    assert report("undated_gauge_lines", "watershed_id", "dropped_rows") == [
        (net.HEALTHY, 9),
        (net.UNDATED, 2),
    ]
    gauge.gauge_daily_clean(
        spark,
        write_raw_tables(tmp_path / "next", gauge_readings=make_river_readings(1, 5)),
        out_dir=tmp_path,
    )
    assert Output(spark, tmp_path).table("gauge_daily").read().count() == 5
    assert report("undated_gauge_lines", "watershed_id") == []


def test_invalid_files_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path, report
):
    uploads.gauge_upload_ingest(spark, awkward_dir, out_dir=tmp_path)
    uploads.climate_upload_ingest(spark, awkward_dir, out_dir=tmp_path)
    reasons = ["missing", "empty", "empty", "too_few_columns", "too_few_columns"]
    assert report("quarantined_gauge_files", "upload_id", "status") == list(
        enumerate(reasons)
    )
    assert report("quarantined_climate_files", "upload_id", "missing_names") == [
        (1, []),
        (2, ["tmean_C"]),
        (3, ["precip_mm_day", "tmean_C"]),
        (4, ["date", "precip_mm_day", "tmean_C"]),
    ]


def test_rain_refresh_quarantines_invalid_responses_and_exports_csv(
    spark, awkward_dir, tmp_path, report
):
    weather.basin_rain_refresh(spark, awkward_dir, out_dir=tmp_path)
    reasons = [
        status for _, status in report("quarantined_responses", "response_id", "status")
    ]
    assert (
        reasons
        == ["not_json"] * 6 + ["bad_shape"] * 7 + ["unequal_lengths"] + ["bad_date"] * 2
    )
    header, *rows = lines(
        tmp_path, f"watershed-{net.RAIN_NULL}_basin_average_precipitation.csv"
    )
    assert header == "date,precip_mm,point_count"
    assert rows == sorted(rows)
    assert rows[4:6] == [f"{day(-25)},,0", f"{day(-24)},2.50,1"]


def test_climate_jobs_export_annual_and_monthly_csv(spark, awkward_dir, tmp_path):
    climate.climate_annual_summary(spark, awkward_dir, out_dir=tmp_path)
    climate.climate_monthly_comparison(spark, awkward_dir, out_dir=tmp_path)
    prefix = f"watershed-{net.UNLISTED_WATERSHED_ID}"
    assert lines(tmp_path, f"{prefix}_future_annual_precip_temperature.csv") == [
        "year,annual_precip_mm,avg_tmean_c",
        "2040,0.00,",
        "2041,0.00,4.00",
    ]
    header, march_row = lines(
        tmp_path, f"{prefix}_monthly_historical_future_climate_summary.csv"
    )
    assert header.split(",")[6:9] == [
        "tmean_max_historical",
        "month_name",
        "precip_mean_future",
    ]
    assert march_row == "3,0.00,0.00,0.00,8.00,8.00,8.00,March,,,,4.00,4.00,4.00"
