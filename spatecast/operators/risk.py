"""Flood risk metrics: forecast uncertainty and annual summaries of climate simulations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatecast.functions.stages import STAGES, THRESHOLDS, stage_rank, threshold
from spatecast.settings import TOLERANCE

# Lower bound, median and upper bound of the prediction interval.
QUANTILES = {"low_wl_m": 0.05, "median_wl_m": 0.5, "high_wl_m": 0.95}


def exceedance_probabilities(days: DataFrame) -> DataFrame:
    """Compute each forecast day's prediction interval and exceedance probabilities, or null without any ``errors``.

    Each ensemble member is the predicted level plus one of the errors.
    """
    keys = days.drop("errors", "stage_thresholds_m").columns
    member_level = F.col("predicted_wl_m") + F.col("error")
    probabilities = {
        f"{name}_probability": F.avg(
            (member_level >= threshold(name) - TOLERANCE).cast("double")
        )
        for name in THRESHOLDS
    }
    summary = (
        days.withColumn("error", F.explode_outer("errors"))
        .groupBy(*keys)
        .agg(
            F.count("error").alias("members"),
            F.percentile(member_level, list(QUANTILES.values())).alias("range"),
            *(probability.alias(name) for name, probability in probabilities.items()),
        )
    )
    quantile_cols = (F.col("range")[i].alias(name) for i, name in enumerate(QUANTILES))
    return summary.select(*keys, "members", *quantile_cols, *probabilities)


def summarise_simulated_years(series: DataFrame, *keys: str) -> DataFrame:
    """Compute the annual mean level, peak level and days per stage from the ``dates`` and ``levels`` arrays."""
    days = series.select(
        "*", F.inline(F.arrays_zip("dates", "levels")).alias("date", "wl_m")
    )
    stage_counts = (
        F.count_if(stage_rank("wl_m") == rank) for rank in range(len(STAGES))
    )
    return days.groupBy(*keys, F.year("date").alias("year")).agg(
        F.count("*").alias("simulated_days"),
        F.avg("wl_m").alias("mean_wl_m"),
        F.max("wl_m").alias("peak_wl_m"),
        F.array(*stage_counts).alias("days_by_stage"),
    )
