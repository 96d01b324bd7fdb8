"""Test that approximate aggregates match the exact results within their stated error bounds."""

import pandas as pd
import pytest

from spatecast.operators import sketches
from spatecast.plans import climate, gauge
from tests import by_hand
from tests.compare import assert_same_rows


def assert_rank_error_within_bounds(
    values: pd.Series,
    probabilities: pd.Series,
    estimates: pd.Series,
    relative_error: float,
) -> None:
    assert estimates.is_monotonic_increasing
    for probability, estimate in zip(probabilities, estimates):
        assert (values - estimate).abs().min() <= 1e-9
        assert (values <= estimate + 1e-9).sum() >= (
            probability - relative_error
        ) * len(values) - 1
        assert (values < estimate - 1e-9).sum() <= (probability + relative_error) * len(
            values
        ) + 1


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_level_quantiles(spark, data_dir):
    level_groups = (
        by_hand.table("gauge_typed_readings", data_dir)
        .dropna(subset="wl_m")
        .groupby("watershed_id")
        .wl_m
    )
    actual = (
        gauge.approx_level_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("percentile")
        .groupby("watershed_id")
    )
    assert set(actual.groups) == set(level_groups.groups)
    for watershed_id, group in actual:
        assert list(group.percentile) == [5, 50, 90, 95, 99]
        assert set(group.reading_count) == {len(level_groups.get_group(watershed_id))}
        assert_rank_error_within_bounds(
            level_groups.get_group(watershed_id),
            group.percentile / 100,
            group.level_m,
            0.005,
        )


def test_rain_extremes(spark, data_dir):
    daily_pdf = by_hand.table("climate_daily_means", data_dir).dropna(
        subset="precip_mm_day"
    )
    year = pd.to_datetime(daily_pdf.date).dt.year
    group_keys = ["watershed_id", "climate_period"]
    is_historical, is_future = (
        daily_pdf.climate_period == period for period in ("historical", "future")
    )
    rain_groups = (
        daily_pdf[
            is_historical & year.between(1970, 2010)
            | is_future & year.between(2026, 2100)
        ]
        .groupby(group_keys)
        .precip_mm_day
    )
    actual = (
        climate.approx_climate_rain_extremes(spark, data_dir)
        .toPandas()
        .sort_values("per_mille")
        .groupby(group_keys)
    )
    assert set(actual.groups) == set(rain_groups.groups)
    for key, group in actual:
        assert list(group.per_mille) == [900, 950, 990, 995]
        assert set(group.day_count) == {len(rain_groups.get_group(key))}
        assert_rank_error_within_bounds(
            rain_groups.get_group(key),
            group.per_mille / 1000,
            group.precip_mm_day,
            0.001,
        )


def test_network_coverage(spark, data_dir):
    readings_pdf = by_hand.table("gauge_typed_readings", data_dir).dropna(subset="wl_m")
    month_groups = readings_pdf.groupby(
        readings_pdf.date.map(lambda day: day.replace(day=1))
    )
    actual = (
        gauge.approx_network_coverage(spark, data_dir)
        .toPandas()
        .set_index("month_start")
    )
    assert sorted(actual.index) == sorted(month_groups.groups)
    for month, group in month_groups:
        exact_counts = group.watershed_id.nunique(), len(
            group.drop_duplicates(["watershed_id", "date"])
        )
        assert actual.reading_count[month] == len(group)
        assert (
            actual.reporting_watersheds[month],
            actual.observed_days[month],
        ) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    spark,
):
    daily_df = spark.range(300_000).selectExpr(
        "id div 6 AS watershed_id",
        "DATE'2026-01-01' + int(id % 6) AS date",
        "1D AS wl_m",
    )
    baseline_df, with_duplicates_df = (
        sketches.network_coverage(df).drop("reading_count")
        for df in (daily_df.coalesce(1), daily_df.union(daily_df).repartition(7))
    )
    assert baseline_df.first()[1:] == pytest.approx((50_000, 300_000), rel=0.05)
    assert_same_rows(baseline_df, with_duplicates_df)
