"""Linear model simulation over decades of rainfall, and error propagation over the forecast horizon.

The predicted level is an exogenous *forcing* term from rain and season, plus a weighted sum of earlier predictions.
The forcing is a convolution, so it needs no recursion. The autoregression is the same linear map in every block of steps.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from spatecast.functions.lists import collect_sorted_structs
from spatecast.models.recursion import seasonal_features
from spatecast.operators.features import LEVEL_LOOKBACK, RAIN_LOOKBACK
from spatecast.operators.joins import join_by_watershed
from spatecast.runtime import spread

SERIES_KEYS = ["watershed_id", "climate_period"]

_BLOCK_STEPS = 128


def apply_autoregression(
    level_weights: np.ndarray, initial_levels: np.ndarray, forcing: np.ndarray
) -> np.ndarray:
    """Compute the level at each step of ``forcing``. ``initial_levels`` and ``level_weights`` are ordered oldest first."""
    num_lags = len(level_weights)
    block_size = min(len(forcing), _BLOCK_STEPS)
    # Each row expresses one level of a block in terms of the levels before the block and the block's forcing.
    response = np.eye(num_lags + block_size)
    levels = np.concatenate([initial_levels, forcing])
    with np.errstate(all="ignore"):
        for step in range(block_size):
            response[num_lags + step] += (
                level_weights @ response[step : num_lags + step]
            )
        for start in range(0, len(forcing), _BLOCK_STEPS):
            block = levels[start : start + num_lags + block_size]
            block[num_lags:] = response[num_lags : len(block), : len(block)] @ block
    return levels[num_lags:]


def _simulate_levels(series: pa.StructScalar) -> np.ndarray:
    array_fields = "dates", "rain", "rain_weights", "season_weights", "level_weights"
    dates, rain, rain_weights, season_weights, level_weights = (
        np.array(series[name].values) for name in array_fields
    )
    with np.errstate(all="ignore"):
        forcing = series["constant"].as_py() + np.correlate(rain, rain_weights)
        forcing += seasonal_features(dates[RAIN_LOOKBACK:]) @ season_weights
    return apply_autoregression(
        level_weights, np.full(LEVEL_LOOKBACK, series["intercept"].as_py()), forcing
    )


def simulate(models: DataFrame, daily_rain: DataFrame) -> DataFrame:
    """Run each climate series' ``precip_mm_day`` through its watershed's model, returning ``dates`` and ``levels``.

    The simulation starts at the mean level. Warm-up days that only fill the rain lookback window are excluded.
    """

    def simulate_batch(series: pa.Array) -> pa.Array:
        return pa.array(map(_simulate_levels, series), pa.list_(pa.float64()))

    rain_series = (
        join_by_watershed(spread(daily_rain, "watershed_id"), models, "left_semi")
        .groupBy(*SERIES_KEYS)
        .agg(collect_sorted_structs("date", "precip_mm_day").alias("steps"))
        .filter(F.size("steps") > RAIN_LOOKBACK)
    )
    model_cols = (
        "intercept",
        "constant",
        "rain_weights",
        "season_weights",
        "level_weights",
    )
    series = F.struct(
        F.col("steps.date").alias("dates"),
        F.col("steps.precip_mm_day").alias("rain"),
        *model_cols
    )
    levels = (
        F.arrow_udf(simulate_batch, "array<double>")
        .asNondeterministic()(series)
        .alias("levels")
    )
    dates = F.slice("steps.date", RAIN_LOOKBACK + 1, F.size("steps")).alias("dates")
    return join_by_watershed(rain_series, models).select(*SERIES_KEYS, dates, levels)


def _with_errors(days: pa.Table, holdout: pa.Table) -> pa.Table:
    if not (len(days) and len(holdout)):
        return days[:0].append_column("errors", pa.array([], pa.list_(pa.float64())))
    residuals, weights = (
        holdout[name][0].values.to_numpy() for name in ("one_step", "level_weights")
    )
    leads = days["lead_step"].to_pylist()
    impulse = np.eye(1, min(max(leads), len(residuals)))[0]
    impulse_response = apply_autoregression(weights, np.zeros(LEVEL_LOOKBACK), impulse)
    errors = [
        (
            np.convolve(residuals, impulse_response[:lead], "valid")
            if lead <= len(residuals)
            else []
        )
        for lead in leads
    ]
    return days.append_column("errors", pa.array(errors, pa.list_(pa.float64())))


def replay_errors(models: DataFrame, days: DataFrame) -> DataFrame:
    """Add the ``errors`` (observed minus predicted) of all holdout backtests at each row's ``lead_step`` to ``days``.

    A multi-step error is the convolution of the one-step residuals with the model's impulse response. That response is
    computed once per watershed, so no backtest runs step by step. A task holds one watershed's errors at a time.
    """
    residuals = F.zip_with(
        "test_levels", "estimates", lambda level, estimate: level - estimate
    )
    holdouts = models.select(
        "watershed_id", "level_weights", residuals.alias("one_step")
    )
    output_schema = StructType(
        [*days.schema, StructField("errors", ArrayType(DoubleType()))]
    )
    grouped_days, grouped_holdouts = (
        spread(df, "watershed_id").groupBy("watershed_id") for df in (days, holdouts)
    )
    return grouped_days.cogroup(grouped_holdouts).applyInArrow(
        _with_errors, output_schema
    )
