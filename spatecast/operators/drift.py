"""Yearly data drift detection for gauges.

A datum change shifts the levels, and a stuck sensor or blocked rain gauge reduces the variance. A model trained on
the full history then mixes two regimes. Each year is compared with a scaler fitted on all prior years. The scaler is
computed by merging their moments, so no daily rows are read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spatecast.settings import TOLERANCE


@dataclass(frozen=True)
class DriftThresholds:
    """The mean may move by ``shift`` prior standard deviations, and the deviation may change by a factor of ``spread``.

    A partial year can differ through seasonality alone, so both the period and its baseline need ``least_rows`` rows.
    """

    shift: float = 1.0
    spread: float = 2.0
    least_rows: int = 300


def with_prior_scaler(column_stats: DataFrame) -> DataFrame:
    """Add each column's ``earlier_rows``, ``center`` and ``earlier_deviation``, computed over all prior periods."""
    period_window = Window.partitionBy("watershed_id", "column_name").orderBy("period")
    prior_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    count = F.col("row_count")
    offset = F.col("offset")
    prior_count = F.sum(count).over(prior_window)
    mean_offset = F.sum(count * offset).over(prior_window) / prior_count
    variance = (
        F.sum(F.col("squares") + count * offset**2).over(prior_window) / prior_count
        - mean_offset**2
    )
    # Center on the first period's mean, so a constant column is exactly zero and a large datum causes no precision loss.
    with_reference_mean = column_stats.withColumn(
        "anchor", F.first("mean").over(period_window)
    )
    prior_stats = {
        "earlier_rows": F.zeroifnull(prior_count),
        "center": F.col("anchor") + mean_offset,
        "earlier_deviation": F.sqrt(F.abs(variance)),
    }
    return (
        with_reference_mean.withColumn("offset", F.col("mean") - F.col("anchor"))
        .withColumns(prior_stats)
        .drop("anchor", "offset")
    )


def drift_report(column_stats: DataFrame, thresholds: DriftThresholds) -> DataFrame:
    """Compare each period's column statistics with the scaler from prior periods and flag drift in ``is_drifted``.

    ``shift`` is the period's mean standardized by that scaler. A watershed's first period has no scaler,
    and ``is_drifted`` is null when there are too few rows.
    """
    current_std = F.sqrt(F.col("squares") / F.col("row_count"))
    prior_std = F.col("earlier_deviation")
    mean_shift = F.col("mean") - F.col("center")
    scale = F.when(prior_std < TOLERANCE, 1.0).otherwise(prior_std)
    std_excess = F.greatest(current_std, prior_std) - thresholds.spread * F.least(
        current_std, prior_std
    )
    max_excess = F.greatest(
        F.abs(mean_shift) - thresholds.shift * prior_std, std_excess
    )
    return with_prior_scaler(column_stats).select(
        "watershed_id",
        "period",
        "column_name",
        "row_count",
        "mean",
        current_std.alias("deviation"),
        "earlier_rows",
        "center",
        scale.alias("scale"),
        (mean_shift / scale).alias("shift"),
        F.when(
            F.least("row_count", "earlier_rows") >= thresholds.least_rows,
            max_excess > TOLERANCE,
        ).alias("is_drifted"),
    )
