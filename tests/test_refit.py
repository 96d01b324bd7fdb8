"""Tests that models refitted from stored moments match models fitted on the full history."""

import numpy as np
import pyarrow as pa
import pytest

from spatecast.models.moments import Moments
from spatecast.plans.refit import incremental_model_refit
from tests.builders import write_raw_tables

TERM_COLUMNS = ["watershed_id", "term", "center", "scale", "weight"]


def test_merged_moments_match_full_dataset_and_keep_constant_column_exact():
    values = np.random.default_rng(0).normal(1e6, 1, (500, 34))
    values[:, 5] = 1234.567
    partial_moments = [
        Moments.of(chunk, np.ones(len(chunk)))
        for chunk in np.split(values, [1, 40, 333])
    ]
    packed_rows = [
        moments._replace(products=moments.products[np.triu_indices(34)])._asdict()
        for moments in partial_moments
    ]
    merged = Moments.merged(
        pa.Table.from_pylist(packed_rows).append_column("last_date", [[3, 1, 0, 2]])
    )
    np.testing.assert_allclose(
        merged.products, 500 * np.cov(values.T, ddof=0), atol=1e-6
    )
    assert (merged.row_count, merged.means[5], merged.feature_scaler.scale[5]) == (
        500,
        1234.567,
        1,
    )
    assert not merged.products[5].any()


def test_refit_returns_no_models_for_empty_input(spark, tmp_path):
    assert incremental_model_refit(spark, write_raw_tables(tmp_path)).collect() == []
