"""Tests for feature drift computed from stored moments. The gauge faults are synthetic."""

import numpy as np
import pytest

from spatecast.operators.drift import with_prior_scaler
from spatecast.plans.refit import feature_drift_report

SOUND, MOVED_DATUM, STUCK, BLOCKED_RAIN = range(1, 5)
FAULTS = {
    SOUND: lambda level, rain: (level, rain),
    MOVED_DATUM: lambda level, rain: (str(float(level) + 2), rain),
    STUCK: lambda level, rain: ("1.5", rain),
    BLOCKED_RAIN: lambda level, rain: (level, "0"),
}


def test_merged_scaler_is_numerically_stable_with_large_offset(spark):
    yearly_values = np.split(
        np.random.default_rng(0).normal(1e6, 0.01, 900), [1, 300, 700]
    )
    moment_rows = [
        (
            1,
            "wl_m",
            period,
            len(values),
            float(values.mean()),
            float(values.var() * len(values)),
        )
        for period, values in enumerate(yearly_values)
    ]
    moments_df = spark.createDataFrame(
        moment_rows,
        ["watershed_id", "column_name", "period", "row_count", "mean", "squares"],
    )
    first_scaler, *later_scalers = (
        row[-3:] for row in sorted(with_prior_scaler(moments_df).collect())
    )
    assert first_scaler == (0, None, None)
    for period, scaler in enumerate(later_scalers, 1):
        prior_values = np.concatenate(yearly_values[:period])
        assert scaler == pytest.approx(
            (len(prior_values), prior_values.mean(), prior_values.std()),
            rel=0,
            abs=1e-9,
        )
