"""Recursive forecasting: each predicted level is fed back as a lagged input for the next day.

A forecast needs only the tail of the series, so the cost per step is independent of the history length.
Scenarios differ only inside the forecast window, so the days leading up to it are predicted once for all scenarios.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from spatecast.functions.lists import tail
from spatecast.functions.stages import stage_name
from spatecast.models.groups import first_row, group_by_watershed, to_matrix
from spatecast.operators.features import (
    DAYS_PER_YEAR,
    FEATURE_NAMES,
    HISTORY_FEATURES,
    LEVEL,
    LEVEL_LOOKBACK,
    RAIN,
    RAIN_LOOKBACK,
)
from spatecast.operators.joins import join_by_watershed
from spatecast.settings import HORIZON_DAYS, SEQUENCE_STEPS

# Maps unscaled sequences (batch x steps x features) to the predicted level at the last step of each.
Predictor = Callable[[np.ndarray], np.ndarray]

SEASONAL = slice(len(HISTORY_FEATURES), None)

_START_COLUMNS = ("rain_tail", "level_tail", "date_tail", "future_rain")
_CARRIED_COLUMNS = (
    "watershed_id",
    "scenario",
    "forecast_start",
    "stage_thresholds_m",
    "window_rain",
)


def _build_tap_matrix(source: str, max_lag: int, min_lag: int) -> np.ndarray:
    """Build the weight matrix that maps a window of ``source`` values, oldest first, to the features derived from it."""
    taps = np.zeros((max_lag - min_lag + 1, len(FEATURE_NAMES)))
    for feature_idx, feature in enumerate(HISTORY_FEATURES):
        if feature.source == source:
            for lag, weight in feature.weights.items():
                taps[max_lag - lag, feature_idx] = weight
    return taps


RAIN_TAPS = _build_tap_matrix(RAIN, RAIN_LOOKBACK, 0)
LEVEL_TAPS = _build_tap_matrix(LEVEL, LEVEL_LOOKBACK, 1)


def seasonal_features(dates: np.ndarray) -> np.ndarray:
    """Compute the seasonal features for each date."""
    day_of_year = (dates - dates.astype("datetime64[Y]")).astype(int) + 1
    angle = 2 * np.pi * day_of_year / DAYS_PER_YEAR
    return np.column_stack(
        [
            np.sin(angle),
            np.cos(angle),
            dates.astype("datetime64[M]").astype(int) % 12 + 1,
        ]
    )


def forecast_recursively(predict: Predictor, initial_states: pa.Table) -> np.ndarray:
    """Predict the levels in the forecast window for each scenario row of a single watershed."""
    known_levels, future_rain, known_dates = (
        to_matrix(initial_states[name])
        for name in ("level_tail", "future_rain", "date_tail")
    )
    known_steps = known_dates.shape[1]
    future_steps = future_rain.shape[1]
    rain = np.hstack([to_matrix(initial_states["rain_tail"]), future_rain])
    levels = np.hstack([known_levels, np.zeros_like(future_rain)])

    features = sliding_window_view(rain, len(RAIN_TAPS), axis=1) @ RAIN_TAPS
    features[..., SEASONAL] = seasonal_features(
        np.append(known_dates[0], known_dates[0, -1] + np.arange(1, future_steps + 1))
    )
    window_start = features.shape[1] - HORIZON_DAYS
    for step in range(features.shape[1]):
        features[:, step] += levels[:, step : step + LEVEL_LOOKBACK] @ LEVEL_TAPS
        if step >= known_steps:
            batch = features if step >= window_start else features[:1]
            levels[:, step + LEVEL_LOOKBACK] = predict(
                batch[:, step + 1 - SEQUENCE_STEPS : step + 1]
            )
    return levels[:, -HORIZON_DAYS:]


def forecast_days(forecasts: DataFrame, *keys: str) -> DataFrame:
    """Explode each scenario's ``window_levels`` and ``window_rain`` into one row per day, with its water level stage."""
    return forecasts.select(
        "*", F.posexplode("window_levels").alias("step", "predicted_wl_m")
    ).select(
        "watershed_id",
        *keys,
        "scenario",
        F.date_add("forecast_start", "step").alias("date"),
        (F.col("step") + 1).alias("forecast_day"),
        F.get("window_rain", "step").alias("forecast_precip_mm"),
        "predicted_wl_m",
        stage_name("predicted_wl_m").alias("water_level_stage"),
    )


def with_initial_states(
    model_inputs: DataFrame, initial_states: DataFrame, index_col: str = "row_pos"
) -> DataFrame:
    """Attach ``initial_states`` (one row per scenario) as the array column ``starts``, dropping unmatched watersheds.

    The array is populated only on each watershed's first input row, where ``index_col`` is 0.
    """
    collected_states = (
        initial_states.withColumn("window_rain", tail("future_rain", HORIZON_DAYS))
        .groupBy("watershed_id")
        .agg(
            F.collect_list(F.struct(*_CARRIED_COLUMNS, *_START_COLUMNS)).alias("starts")
        )
    )
    return join_by_watershed(model_inputs, collected_states).withColumn(
        "starts", F.when(F.col(index_col) == 0, F.col("starts"))
    )


def forecast_groups(
    model_inputs: DataFrame, build_predictor: Callable[..., Predictor], *keys: str
) -> DataFrame:
    """Forecast each watershed and ``keys`` group using the model returned by ``build_predictor(group, **keys)``.

    ``model_inputs`` contains the ``starts`` column and the data to build the model from: training rows or fitted trees.
    """
    scenario_schema = model_inputs.schema["starts"].dataType.elementType
    output_schema = StructType([scenario_schema[name] for name in _CARRIED_COLUMNS])
    for name in keys:
        output_schema.add(model_inputs.schema[name])
    output_schema.add("window_levels", ArrayType(DoubleType()))

    def forecast_group(group: pa.Table) -> pa.Table:
        initial_states = pa.Table.from_struct_array(pc.list_flatten(group["starts"]))
        key_values = first_row(group, *keys)
        return pa.table(
            {name: initial_states[name] for name in _CARRIED_COLUMNS}
            | {
                name: [value] * len(initial_states)
                for name, value in key_values.items()
            }
            | {
                "window_levels": list(
                    forecast_recursively(
                        build_predictor(group, **key_values), initial_states
                    )
                )
            }
        )

    return forecast_days(
        group_by_watershed(model_inputs, *keys).applyInArrow(
            forecast_group, output_schema
        ),
        *keys,
    )
