"""Per-watershed ridge regression. The solution is unique, so results can be checked value by value."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once, dot, tail
from spatecast.models.groups import (
    HOLDOUT_SCHEMA,
    Record,
    Scaler,
    fit_groups,
    replicate_per_model,
    explode_holdout,
    reduce_groups,
    sliding_windows,
    select_record_columns,
)
from spatecast.models.moments import Moments
from spatecast.models.recursion import (
    LEVEL_TAPS,
    RAIN_TAPS,
    SEASONAL,
    Predictor,
    forecast_days,
    forecast_groups,
    with_initial_states,
)
from spatecast.operators.features import (
    LEVEL_LOOKBACK,
    RAIN_LOOKBACK,
    feature_names,
    seasonal_features,
)
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.scenarios import baseline_only, apply_scenarios
from spatecast.operators.splits import filter_watersheds_with_sequences
from spatecast.runtime import spread
from spatecast.settings import HORIZON_DAYS, SEQUENCE_STEPS

RIDGE_PENALTY = 1.0

_BLOCK_ROWS = 4096
_TERMS_SCHEMA = """intercept double, centers array<double>, scales array<double>, weights array<double>,
    constant double, rain_weights array<double>, level_weights array<double>, season_weights array<double>"""
_MODEL_SCHEMA = f"{_TERMS_SCHEMA}, last_train_level double, {HOLDOUT_SCHEMA}"


def _fit_ridge(inputs: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Return ridge weights, shaped like one sample, and the unpenalized intercept.

    Overlapping sequences are copied one block at a time.
    """
    mean_input = inputs.mean(axis=0)
    mean_target = Scaler.of(target).center
    gram = RIDGE_PENALTY * np.eye(mean_input.size)
    xty = np.zeros(mean_input.size)
    for start in range(0, len(inputs), _BLOCK_ROWS):
        block = (inputs[start : start + _BLOCK_ROWS] - mean_input).reshape(
            -1, mean_input.size
        )
        gram += block.T @ block
        xty += block.T @ (target[start : start + _BLOCK_ROWS] - mean_target)
    weights = np.linalg.solve(gram, xty).reshape(mean_input.shape)
    return weights, float(mean_target - np.vdot(mean_input, weights))


def _build_terms(scaler: Scaler, weights: np.ndarray, intercept: float) -> dict:
    unscaled_weights = weights / scaler.scale
    return {
        "intercept": intercept,
        "centers": scaler.center,
        "scales": scaler.scale,
        "weights": weights,
        "constant": intercept - unscaled_weights @ scaler.center,
        "rain_weights": RAIN_TAPS @ unscaled_weights,
        "level_weights": LEVEL_TAPS @ unscaled_weights,
        "season_weights": unscaled_weights[SEASONAL],
    }


def _fit_record(record: Record) -> dict:
    scaler = Scaler.of(record.features[record.train])
    scaled = scaler.apply(record.features)
    weights, intercept = _fit_ridge(scaled[record.train], record.levels[record.train])
    return {
        **_build_terms(scaler, weights, intercept),
        "last_train_level": record.levels[record.train_rows - 1],
        **record.holdout(scaled[record.test] @ weights + intercept),
    }


def _solve_from_moments(pieces: pa.Table) -> dict:
    moments = Moments.merged(pieces)
    scaler = moments.feature_scaler
    weights = moments.ridge_weights(RIDGE_PENALTY)
    fit_metadata = {
        "fitted_rows": moments.row_count,
        "fitted_through": pc.max(pieces["last_date"]).as_py(),
    }
    return _build_terms(scaler, weights, moments.means[-1]) | fit_metadata


def fit_from_moments(pieces: DataFrame) -> DataFrame:
    """Fit each watershed's model from the partial moments in ``pieces``, without rescanning the source rows.

    The result has the same terms as ``fit_models``, plus the row count ``fitted_rows`` and last date ``fitted_through``.
    """
    return reduce_groups(
        pieces,
        _solve_from_moments,
        f"{_TERMS_SCHEMA}, fitted_rows bigint, fitted_through date",
    )


def fit_models(df: DataFrame) -> DataFrame:
    """Fit one model per watershed that has training rows, and return it with its holdout predictions.

    Every feature is a weighted sum of recent rain and levels, so the model is one as well. It is also
    returned in that form (``constant`` and the three weight arrays), which Spark can evaluate natively.
    """
    return fit_groups(
        select_record_columns(df.filter("train_rows > 0")), _fit_record, _MODEL_SCHEMA
    )


def evaluate_and_refit(df: DataFrame) -> DataFrame:
    """Fit each watershed's model on its training rows for holdout predictions, then refit it on all its rows."""

    def fit_and_refit(record: Record) -> dict:
        predictions = _fit_record(record)["estimates"]
        return _fit_record(
            record._replace(train_rows=len(record.days))
        ) | record.holdout(predictions)

    return fit_groups(
        select_record_columns(df.filter("train_rows > 0")), fit_and_refit, _MODEL_SCHEMA
    )


def term_weights() -> Column:
    """Return a model's weights with its intercept appended."""
    return F.array_append("weights", F.col("intercept"))


def explode_model_terms(
    models: DataFrame, *extra_columns: str, **term_arrays: Column
) -> DataFrame:
    """Return one row per feature and one for the intercept. Each non-null ``term_arrays`` entry adds a value per term."""
    terms = {
        "term": F.array_append(feature_names(), "intercept"),
        "center": F.array_append("centers", 0.0),
        "scale": F.array_append("scales", 1.0),
        "weight": term_weights(),
    }
    extra_arrays = (F.coalesce(values, F.array()) for values in term_arrays.values())
    exploded = F.inline(F.arrays_zip(*terms.values(), *extra_arrays)).alias(
        *terms, *term_arrays
    )
    return models.select("watershed_id", *extra_columns, exploded).select(
        "watershed_id", *terms, *extra_columns, *term_arrays
    )


def _predict_next_day(state: Column, todays_rain: Column) -> Column:
    """Predict the next day with the model in the same row. ``state`` holds the latest day, rain and levels."""
    day = F.date_add(state["day"], 1)
    rain = F.array_append(tail(state["rain"], RAIN_LOOKBACK), todays_rain)
    level = (
        F.col("constant")
        + dot("rain_weights", rain)
        + dot("level_weights", tail(state["levels"], LEVEL_LOOKBACK))
        + dot("season_weights", F.array(*seasonal_features(day)))
    )
    levels = F.array_append(
        tail(state["levels"], max(LEVEL_LOOKBACK, HORIZON_DAYS)), level
    )
    return F.struct(day.alias("day"), rain.alias("rain"), levels.alias("levels"))


@cache
def _advance_state() -> Column:
    """Advance the row's ``state`` through all the days in its ``coming_rain``."""
    return F.aggregate("coming_rain", "state", _predict_next_day)


def forecast(
    models: DataFrame, forecast_inputs: DataFrame, scenarios: DataFrame | None = None
) -> DataFrame:
    """Forecast recursively by folding over each watershed's rain: once for ``bridge_days``, then per scenario."""
    initial_state = F.expr(
        "struct(last_observed AS day, rain_tail AS rain, level_tail AS levels)"
    )
    bridged = (
        join_by_watershed(forecast_inputs, spread(models, "watershed_id"))
        .withColumns(
            {
                "state": initial_state,
                "coming_rain": F.slice("future_rain", 1, F.col("bridge_days")),
            }
        )
        .select("*", evaluate_once(after_bridge=_advance_state()))
    )
    scenario_inputs = (
        baseline_only(bridged)
        if scenarios is None
        else apply_scenarios(bridged, scenarios)
    )
    trajectories = (
        scenario_inputs.withColumns(
            {
                "state": F.col("after_bridge"),
                "coming_rain": tail("future_rain", HORIZON_DAYS),
            }
        )
        .select("*", evaluate_once(after_window=_advance_state()))
        .withColumns(
            {
                "window_rain": F.col("coming_rain"),
                "window_levels": tail("after_window.levels", HORIZON_DAYS),
            }
        )
    )
    return forecast_days(trajectories)


def _hindcast_errors(origin: Column) -> Column:
    """Compute errors by lead step for the recursive and persistence forecasts starting at test row ``origin``.

    In a linear model, a recursive forecast's error is that row's one-step error plus the forecast's earlier
    errors propagated through the level weights, so the features do not need to be recomputed.
    """
    recursive_errors = F.aggregate(
        F.slice("one_step_errors", origin + 1, HORIZON_DAYS),
        F.array_repeat(F.lit(0.0), LEVEL_LOOKBACK),
        lambda acc, error: F.array_append(
            acc, error + dot("level_weights", tail(acc, LEVEL_LOOKBACK))
        ),
    )
    last_level = F.coalesce(F.get("test_levels", origin - 1), "last_train_level")
    persistence_errors = F.transform(
        F.slice("test_levels", origin + 1, HORIZON_DAYS),
        lambda level: last_level - level,
    )
    return F.struct(
        F.slice(recursive_errors, LEVEL_LOOKBACK + 1, HORIZON_DAYS).alias("errors"),
        persistence_errors.alias("persistence"),
    )


def hindcast_skill(models: DataFrame) -> DataFrame:
    """Compute error metrics by lead step for recursive forecasts starting at every test row."""
    one_step_errors = F.zip_with(
        "estimates", "test_levels", lambda predicted, observed: predicted - observed
    )
    error = F.col("error")
    persistence_error = F.get("persistence", "step")
    return (
        models.select("*", evaluate_once(one_step_errors=one_step_errors))
        .select(
            "watershed_id",
            F.inline(
                F.transform("test_days", lambda _, origin: _hindcast_errors(origin))
            ),
        )
        .select(
            "watershed_id", "persistence", F.posexplode("errors").alias("step", "error")
        )
        .groupBy("watershed_id", (F.col("step") + 1).alias("lead_step"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(error)).alias("mae_m"),
            F.sqrt(F.avg(error * error)).alias("rmse_m"),
            F.sqrt(F.avg(persistence_error * persistence_error)).alias(
                "persistence_rmse_m"
            ),
        )
    )


def _fit_sequence_ridge(
    rows: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the ``_fit_ridge`` model on sequences of standardized rows, reusing products where sequences overlap.

    The cross-products of two steps equal those of the preceding steps, minus one pair of rows and plus another,
    so only the first step's are summed in full. With fewer sequences than weights, the smaller dual system is
    solved instead.
    """
    num_samples = len(target)
    width = rows.shape[1]
    sequences = sliding_windows(rows)
    mean_input = sequences.mean(axis=0).ravel()
    mean_target = Scaler.of(target).center
    if num_samples < mean_input.size:
        centered = sequences.reshape(num_samples, -1) - mean_input
        weights = (
            np.linalg.solve(
                centered @ centered.T + RIDGE_PENALTY * np.eye(num_samples),
                target - mean_target,
            )
            @ centered
        )
    else:
        rows_by_step = [
            rows[step : step + num_samples] for step in range(SEQUENCE_STEPS)
        ]
        gram = np.empty((mean_input.size,) * 2)
        products = np.hstack(
            [rows_by_step[0].T @ step_rows for step_rows in rows_by_step]
        )
        boundary_rows = np.stack(
            [rows[num_samples:].ravel(), rows[: SEQUENCE_STEPS - 1].ravel()]
        )
        for start in range(0, len(gram), width):
            centered = products - np.outer(
                num_samples * mean_input[start : start + width], mean_input[start:]
            )
            gram[start : start + width, start:], gram[start:, start : start + width] = (
                centered,
                centered.T,
            )
            if start + width < len(gram):
                products = (
                    products[:, :-width]
                    + (boundary_rows[:, start : start + width].T * [1, -1])
                    @ boundary_rows[:, start:]
                )
        gram[np.diag_indices_from(gram)] += RIDGE_PENALTY
        centered_target = target - mean_target
        xty = (
            np.concatenate([centered_target @ step_rows for step_rows in rows_by_step])
            - centered_target.sum() * mean_input
        )
        weights = np.linalg.solve(gram, xty)
    return weights.reshape(SEQUENCE_STEPS, width), float(
        mean_target - mean_input @ weights
    )


def _fit_sequence_predictor(record: Record) -> Predictor:
    train_features = record.features[record.train]
    scaler = Scaler.of(train_features)
    weights, intercept = _fit_sequence_ridge(
        scaler.apply(train_features), record.sequence_targets
    )
    return lambda sequences: np.tensordot(scaler.apply(sequences), weights) + intercept


def _sequence_holdout(record: Record) -> dict:
    can_train = record.train_rows >= SEQUENCE_STEPS
    return record.holdout(
        _fit_sequence_predictor(record)(record.test_sequences) if can_train else None
    )


def sequence_holdout(df: DataFrame) -> DataFrame:
    """Return holdout predictions from a regression on all steps of the standardized sequences."""
    return explode_holdout(
        fit_groups(
            select_record_columns(filter_watersheds_with_sequences(df)),
            _sequence_holdout,
            HOLDOUT_SCHEMA,
        )
    )


def sequence_forecast(df: DataFrame, forecast_inputs: DataFrame) -> DataFrame:
    """Fit the sequence regression on ``df`` and forecast the baseline scenario recursively."""

    def build_predictor(group: pa.Table) -> Predictor:
        return _fit_sequence_predictor(Record.of(group))

    return forecast_groups(
        select_record_columns(
            with_initial_states(df, baseline_only(forecast_inputs)), "starts"
        ),
        build_predictor,
    )


def predict_both_holdouts(df: DataFrame) -> DataFrame:
    """Return holdout predictions of both regressions in one pass; null where a record is too short for sequences."""
    fit_fns = {"linear": _fit_record, "linear_sequence": _sequence_holdout}
    replicated = replicate_per_model(
        select_record_columns(df.filter("train_rows > 0")), list(fit_fns)
    )
    return explode_holdout(
        fit_groups(
            replicated,
            lambda record, model: fit_fns[model](record),
            HOLDOUT_SCHEMA,
            "model",
        ),
        "model",
    )
