"""Yearly walk-forward validation of ridge regressions using only precomputed moments.

A single holdout may be unrepresentative, so each year is evaluated with a model trained on all prior years. A linear
model's squared error can be derived from the test set's moments, so neither fitting nor scoring reads individual rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spatecast.models.groups import reduce_groups
from spatecast.models.moments import Moments
from spatecast.operators.features import FEATURE_NAMES
from spatecast.settings import TOLERANCE

_PERSISTENCE_WEIGHTS = np.isin(FEATURE_NAMES, "wl_lag_1").astype(float)
_FOLDS_SCHEMA = """folds array<struct<period: date, penalty: double, fitted_rows: bigint, test_rows: bigint, bias_m: double,
    squared_error: double, persistence_error: double, variation: double>>"""


def _score_folds(moments: pa.Table, penalties: Sequence[float]) -> Iterator[dict]:
    moments = moments.sort_by("period")
    for test_idx in range(1, len(moments)):
        train = Moments.merged(moments.slice(0, test_idx))
        test = Moments.merged(moments.slice(test_idx, 1))
        fold = {
            "period": moments["period"][test_idx].as_py(),
            "fitted_rows": train.row_count,
            "test_rows": test.row_count,
            "persistence_error": test.errors(_PERSISTENCE_WEIGHTS, 0)[1],
            "variation": test.products[-1, -1],
        }
        for penalty in penalties:
            weights = train.ridge_weights(penalty) / train.feature_scaler.scale
            bias, squared_error = test.errors(
                weights, train.means[-1] - weights @ train.means[:-1]
            )
            yield fold | {
                "penalty": penalty,
                "bias_m": bias,
                "squared_error": squared_error,
            }


def score_periods(moments: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Compute one-step error metrics per ``period`` of ``moments`` and penalty, skipping each watershed's first period.

    ``is_chosen`` flags the penalty with the lowest error over prior test periods, with ties going to the larger penalty.
    The flagged rows therefore show the performance of penalty tuning without look-ahead bias.
    """
    if not penalties or min(penalties) <= 0:
        raise ValueError("Give at least one penalty, and only positive ones.")
    scores = reduce_groups(
        moments,
        lambda group: {"folds": list(_score_folds(group, sorted(set(penalties))))},
        _FOLDS_SCHEMA,
    )
    squared_error = F.col("squared_error")
    test_rows = F.col("test_rows")
    variation = F.col("variation")
    prior_window = (
        Window.partitionBy("watershed_id", "penalty")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("watershed_id", "period").orderBy(
        "earlier_error", F.desc("penalty")
    )
    folds = scores.select("watershed_id", F.inline("folds")).withColumn(
        "earlier_error", F.sum(squared_error).over(prior_window)
    )
    return folds.select(
        "watershed_id",
        "period",
        "penalty",
        "fitted_rows",
        "test_rows",
        "bias_m",
        F.sqrt(squared_error / test_rows).alias("rmse_m"),
        F.sqrt(F.col("persistence_error") / test_rows).alias("persistence_rmse_m"),
        F.when(
            F.sqrt(variation / test_rows) >= TOLERANCE, 1 - squared_error / variation
        ).alias("nse"),
        (F.row_number().over(rank_window) == 1).alias("is_chosen"),
    )
