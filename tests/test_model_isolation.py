"""Tests that predictions depend only on a watershed's own history, not on row order, other watersheds or future levels."""

import random

import pytest

from spatecast.plans import training
from tests.builders import write_raw_tables, make_reading, make_river_readings
from tests.compare import assert_same_rows

PER_WATERSHED_JOBS = [
    training.linear_holdout_predictions,
    training.linear_sequence_holdout,
    training.forest_holdout_predictions,
    training.boosted_sequence_holdout,
    training.lstm_holdout_predictions,
    training.gru_holdout_predictions,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    baseline_rows = make_river_readings(1, 160) + [
        make_reading(1, -90, 1 + step / 7, 0.1) for step in range(9)
    ]
    # Synthetic faults: numbers that parse but are large enough to overflow in arithmetic.
    overflow_rows = [
        make_reading(2, -50, "1e308", "1e308"),
        make_reading(2, -50, "1e308", "1e308"),
        make_reading(3, -40, "-1e200", "1e200"),
    ]
    perturbed_rows = [
        *baseline_rows,
        make_reading(1, -1, 50, None),
        *make_river_readings(2, 120),
        *make_river_readings(3, 120),
        *overflow_rows,
    ]
    random.Random(0).shuffle(perturbed_rows)
    return [
        write_raw_tables(tmp_path_factory.mktemp("rivers"), gauge_readings=rows)
        for rows in (baseline_rows, perturbed_rows)
    ]


@pytest.mark.parametrize("job", PER_WATERSHED_JOBS)
def test_predictions_are_independent_of_other_watersheds_row_order_and_last_level(
    spark, folders, job
):
    baseline, perturbed = (
        job(spark, data_dir).drop("wl_m", "precip_mm").toArrow() for data_dir in folders
    )
    assert baseline.num_rows == 27
    is_linear = job.__name__.startswith("linear")
    assert_same_rows(
        perturbed.filter(perturbed["watershed_id"].to_numpy() == 1),
        baseline,
        tolerance=1e-9 if is_linear else 0,
    )
