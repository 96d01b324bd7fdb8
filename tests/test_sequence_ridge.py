"""Test ridge regression on overlapping sequences against a fit on flattened sliding windows."""

import numpy as np
import pytest

from spatecast.models.groups import Scaler, sliding_windows
from spatecast.models.linear import _fit_ridge, _fit_sequence_ridge


@pytest.mark.parametrize("count", [1, 2, 461, 462, 5000])
def test_sequence_ridge_matches_ridge_on_flattened_windows(count):
    rng = np.random.default_rng(count)
    features = rng.normal(size=(count + 13, 33)).cumsum(axis=0)
    features[:, 4], features[0, 5], features[-1, 6] = 7, 1e6, -1e6
    scaled = Scaler.of(features).apply(features)
    target = 50 + features[13:, 0] + rng.normal(size=count)
    for actual, expected in zip(
        _fit_sequence_ridge(scaled, target), _fit_ridge(sliding_windows(scaled), target)
    ):
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)
