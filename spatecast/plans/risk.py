"""Jobs that estimate flood risk for the next two weeks and under historical and projected climates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.models import linear, moments, response
from spatecast.models.response import SERIES_KEYS
from spatecast.operators import risk, splits
from spatecast.operators.floods import with_thresholds
from spatecast.operators.joins import join_by_watershed
from spatecast.plans.inputs import Inputs
from spatecast.runtime import concurrently, materialize, materialize_bucketed, spread
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sinks.output import Output

# A simulation has diverged if its absolute water level exceeds this limit.
PLAUSIBLE_LEVEL_M = 1000


def flood_probability_forecast(
    spark: SparkSession, data_dir: str, *, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Estimate daily prediction intervals and flood probabilities from holdout errors by watershed and lead time."""
    data = Inputs(spark, data_dir, run_at).share("gauge_days").share("assessed")
    refitted_models = linear.fit_models(splits.without_holdout(data.ready_rows))
    origins = data.ready.select("watershed_id", "last_observed", "stage_thresholds_m")
    days = join_by_watershed(
        linear.forecast(refitted_models, data.ready), origins
    ).select(
        "watershed_id",
        "date",
        "forecast_day",
        F.datediff("date", "last_observed").alias("lead_step"),
        "predicted_wl_m",
        "stage_thresholds_m",
    )
    return risk.exceedance_probabilities(
        response.replay_errors(linear.fit_models(data.ready_rows), materialize(days))
    )


def climate_flood_projection(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Simulate annual peak levels and days per flood stage with each linear model on historical and projected rain.

    Reports the climate series that produce no rows, with the rejection reason.
    """
    data = Inputs(spark, data_dir)
    fitted = linear.fit_from_moments(
        spread(moments.compute_moments(data.model_rows), "watershed_id")
    )
    rain = data.climate_days.select(*SERIES_KEYS, "date", "precip_mm_day")
    daily_rain, models = concurrently(
        spark,
        lambda: materialize_bucketed(rain, *SERIES_KEYS, "date"),
        lambda: materialize_bucketed(
            with_thresholds(fitted, data.watersheds), "watershed_id"
        ),
    )
    simulated = response.simulate(
        models, daily_rain.filter("precip_mm_day IS NOT NULL")
    )
    is_plausible = F.forall("levels", lambda level: F.abs(level) <= PLAUSIBLE_LEVEL_M)
    series = materialize_bucketed(
        simulated.withColumn("is_plausible", is_plausible), "watershed_id"
    )

    reason = (
        F.when(F.isnull("slug"), "not_configured")
        .when(F.isnull("fitted_rows"), "no_model")
        .when(F.isnull("is_plausible"), "too_few_rain_days")
        .when(~F.col("is_plausible"), "level_out_of_range")
    )
    input_series = (
        daily_rain.select(*SERIES_KEYS).distinct().join(series, SERIES_KEYS, "left")
    )
    enriched = input_series.join(models, "watershed_id", "left").join(
        data.watersheds, "watershed_id", "left"
    )
    rejected = enriched.select(*SERIES_KEYS, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    Output(spark, out_dir).report("climate_series_without_a_projection", rejected)

    years = risk.summarise_simulated_years(
        join_by_watershed(series.filter("is_plausible"), models),
        *SERIES_KEYS,
        "fitted_rows"
    )
    return years.select(*years.drop("fitted_rows").columns, "fitted_rows")
