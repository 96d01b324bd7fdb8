"""Check whether each watershed can be forecast today and select its rain input.

The gauge record and the weather rain are each aggregated to one row per watershed and joined once.
All checks are column expressions on that row, so no input is scanned twice.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once, collect_sorted_structs
from spatecast.operators.features import (
    MAX_LOOKBACK,
    add_features,
    feature_names,
    feature_vector,
)
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.splits import model_row_count, train_row_count
from spatecast.settings import SEQUENCE_STEPS


@cache
def _coverage() -> dict[str, Column]:
    """Build coverage metrics comparing the ``usable`` weather days with the needed days and configured points."""
    available_days = F.size("usable")
    expected_points = F.size("forecast_points")
    min_point_count = F.array_min("usable.point_count")
    is_short = available_days < F.col("needed_days")
    status = (
        F.when(is_short, "short")
        .when(min_point_count < expected_points, "partial_points")
        .otherwise("ok")
    )
    # Until the first gap, the n-th usable day is n days after the last observed one.
    consecutive_days = F.expr(
        "size(filter(usable, (day, index) -> datediff(day.date, last_observed) = index + 1))"
    )
    return {
        "first_available": F.array_min("offered.date"),
        "last_available": F.array_max("offered.date"),
        "available_days": available_days.cast("bigint"),
        "first_missing_date": F.when(
            is_short, F.date_add("last_observed", consecutive_days + 1)
        ),
        "min_point_count": min_point_count,
        "expected_points": expected_points,
        "coverage": F.when(F.col("rain_source") == "weather", status),
    }


@cache
def _future_rain() -> Column:
    """Build a date-ordered rain array for the needed days, or null if the weather source is missing a day."""

    def zero_fill_gap(day: Column, index: Column) -> Column:
        prev_date = F.coalesce(
            F.get("rain_only_days", index - 1)["date"], "last_observed"
        )
        return F.array_append(
            F.array_repeat(F.lit(0.0), F.datediff(day["date"], prev_date) - 1),
            day["precip_mm"],
        )

    gauge_rain = F.slice(
        F.flatten(F.transform("rain_only_days", zero_fill_gap)), 1, F.col("needed_days")
    )
    weather_rain = F.when(
        F.size("usable") == F.col("needed_days"), F.col("usable.precip_mm")
    )
    return F.when(F.col("rain_source") == "gauge", gauge_rain).otherwise(weather_rain)


@cache
def _status() -> Column:
    model_rows = model_row_count(F.col("observed_days"))
    return (
        F.when(F.isnull("last_date"), "no_readings")
        .when(F.isnull("last_observed"), "no_levels")
        .when(F.isnull("forecast_start"), "bad_start_mode")
        .when(F.col("coverage") == "short", "rain_short")
        .when(model_rows == 0, "no_model_rows")
        .when(train_row_count(model_rows) < SEQUENCE_STEPS, "too_few_sequences")
        .when(F.isnotnull("coverage") & (F.col("min_point_count") == 0), "rain_missing")
        .otherwise("ok")
    )


def assess_readiness(windows: DataFrame, basin_rain: DataFrame) -> DataFrame:
    """Add the weather ``coverage``, the ``future_rain`` of every needed day, and the watershed's ``status``.

    The status is ``ok`` or the name of the first failed check. Coverage is null when
    the rain source is the gauge record.
    """
    weather = basin_rain.groupBy("watershed_id").agg(
        collect_sorted_structs("date", "precip_mm", "point_count").alias("offered")
    )
    usable_days = F.expr(
        "filter(offered, day -> day.date > last_observed AND day.date <= forecast_end)"
    )
    return (
        join_by_watershed(windows, weather, "left")
        .select("*", evaluate_once(usable=F.coalesce(usable_days, F.array())))
        .withColumns({**_coverage(), "future_rain": _future_rain()})
        .withColumns(
            {
                "status": _status(),
                "point_warning": F.col("coverage").eqNullSafe("partial_points"),
            }
        )
        .drop("offered", "usable", "rain_only_days", "forecast_points")
    )


def pooled_status(warmup_rows: int = 0) -> Column:
    """Return an assessed watershed's ``status`` for a pooled model, which needs no training rows from it.

    A sequence model still requires ``warmup_rows`` complete rows as initial context.
    """
    lacks_training_rows = F.col("status").isin("no_model_rows", "too_few_sequences")
    return (
        F.when(~lacks_training_rows, F.col("status"))
        .when(F.col("observed_days") < MAX_LOOKBACK + warmup_rows, "too_few_days")
        .when(F.exists("future_rain", F.isnull), "rain_missing")
        .otherwise("ok")
    )


def validation_report(assessed: DataFrame) -> DataFrame:
    """Report each configured watershed's status and whether its rain uses fewer points than configured."""
    return assessed.select("watershed_id", "observed_days", "status", "point_warning")


def coverage_report(assessed: DataFrame, *extra_cols: str) -> DataFrame:
    """Report rain coverage for the watersheds that depend on the weather service."""
    return assessed.filter("rain_source = 'weather'").select(
        "watershed_id",
        "needed_days",
        "available_days",
        "first_missing_date",
        "min_point_count",
        "expected_points",
        F.col("coverage").alias("status"),
        *extra_cols,
    )


def needed_rain(assessed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``future_rain`` into one row per day. ``forecast_day`` is null for bridge days."""
    days_ahead = F.col("step") + 1
    forecast_day = days_ahead - F.col("bridge_days")
    return assessed.select(
        "*", F.posexplode("future_rain").alias("step", "precip_mm")
    ).select(
        "watershed_id",
        F.date_add("last_observed", days_ahead).alias("date"),
        F.when(forecast_day > 0, forecast_day).alias("forecast_day"),
        "precip_mm",
        *extra_cols,
    )


def missing_features(assessed: DataFrame) -> DataFrame:
    """List the features that would be null on each needed day, assuming every earlier day has a level."""
    # Only the order of the observed days matters here, so they are assigned consecutive dates.
    steps = assessed.select(
        "*",
        F.posexplode(F.concat("rain_tail", "future_rain")).alias("step", "precip_mm"),
    ).select(
        "watershed_id",
        "last_observed",
        F.date_add("last_observed", F.col("step") + 1 - F.size("rain_tail")).alias(
            "date"
        ),
        F.lit(0.0).alias("wl_m"),
        "precip_mm",
    )
    missing_names = F.zip_with(
        feature_names(),
        feature_vector(),
        lambda name, value: F.when(value.isNull(), name),
    )
    return (
        add_features(steps)
        .filter("date > last_observed")
        .select(
            "watershed_id",
            "date",
            F.array_compact(missing_names).alias("missing_features"),
        )
        .withColumn("is_complete", F.size("missing_features") == 0)
    )
