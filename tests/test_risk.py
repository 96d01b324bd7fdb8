"""Test flood probabilities and climate projections against a step-by-step reference model."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from spatecast.models.response import apply_autoregression
from spatecast.plans import risk
from spatecast.sinks.output import Output
from tests import by_hand, plain_rules
from tests.builders import (
    write_raw_tables,
    payload,
    make_reading,
    make_river_readings,
    make_watershed,
)


def predict_levels_autoregressively(
    model: by_hand.ReferenceRidge, daily_pdf: pd.DataFrame, start_index: int
) -> list[float]:
    """Predict levels from row ``start_index`` onward, feeding each prediction back into the features."""
    feature_rows = by_hand.features(daily_pdf)
    levels = daily_pdf.wl_m.tolist()[:start_index]
    for row in feature_rows[start_index:]:
        lags = np.array(levels[:-15:-1])
        row[19:30] = (
            *lags[:7],
            *(lags[:window].mean() for window in (3, 7, 14)),
            lags[0] - lags[1],
        )
        levels.append(model.predict([row]))
    return levels[start_index:]


@pytest.mark.parametrize("steps", [1, 128, 129, 700])
def test_blockwise_autoregression_matches_stepwise_reference(steps):
    rng = np.random.default_rng(steps)
    weights = rng.normal(0, 0.15, 14)
    levels = rng.normal(size=14).tolist()
    forcing = rng.normal(size=steps)
    actual = apply_autoregression(weights, np.array(levels), forcing)
    for forcing_term in forcing:
        levels.append(forcing_term + weights @ levels[-14:])
    np.testing.assert_allclose(actual, levels[14:], atol=1e-12)


def climate(watershed_id: int, period: str, steps: int) -> list[tuple]:
    """Build climate readings for every third day, plus a masked reading. Days with no rain value are not steps."""
    daily_rain = [
        (str(date(2030, 9, 1) + timedelta(3 * i)), row[3])
        for i, row in enumerate(make_river_readings(steps, steps))
    ]
    return [
        (watershed_id, period, day, rain, "9")
        for day, rain in [*daily_rain, ("2030-09-02", "masked")]
    ]


def test_climate_projection_matches_reference_and_reports_unusable_series(
    spark, tmp_path
):
    rising_readings = [
        make_reading(4, step - 200, 1.03**step, step % 7) for step in range(200)
    ]
    series_specs = [
        (1, "future", 600),
        (1, "historical", 29),
        (2, "future", 40),
        (3, "future", 40),
        (4, "future", 600),
    ]
    data_dir = write_raw_tables(
        tmp_path,
        watersheds=[make_watershed(watershed_id) for watershed_id in (1, 2, 4)],
        gauge_readings=[
            *make_river_readings(1, 300),
            *make_river_readings(2, 29),
            *make_river_readings(3, 60),
            *rising_readings,
        ],
        climate_readings=[row for spec in series_specs for row in climate(*spec)],
    )
    actual = sorted(
        risk.climate_flood_projection(spark, data_dir, out_dir=tmp_path).collect()
    )

    model = by_hand.ReferenceRidge(plain_rules.gauge_days(make_river_readings(1, 300)))
    daily_pdf = plain_rules.gauge_days(
        [(1, row[2], model.intercept, row[3]) for row in climate(*series_specs[0])[:-1]]
    )
    levels = pd.Series(
        predict_levels_autoregressively(model, daily_pdf, 29),
        [day.year for day in daily_pdf.date[29:]],
    )
    for row, (year, year_levels) in zip(actual, levels.groupby(level=0), strict=True):
        stage_counts = np.bincount(
            np.searchsorted([1.6, 1.9, 2.2, 2.6], year_levels, "right"), minlength=5
        ).tolist()
        assert (*row[:4], *row[6:]) == (
            1,
            "future",
            year,
            len(year_levels),
            stage_counts,
            271,
        )
        assert row[4:6] == pytest.approx(
            (year_levels.mean(), year_levels.max()), abs=1e-9
        )
    assert sorted(
        Output(spark, tmp_path)
        .report_table("climate_series_without_a_projection")
        .read()
        .collect()
    ) == [
        (1, "historical", "too_few_rain_days"),
        (2, "future", "no_model"),
        (3, "future", "not_configured"),
        (4, "future", "level_out_of_range"),
    ]


@pytest.mark.parametrize(
    "job", [risk.flood_probability_forecast, risk.climate_flood_projection]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_raw_tables(tmp_path)).collect() == []
