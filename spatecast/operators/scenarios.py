"""Flood-prevention scenarios: rules that reduce the rain reaching the river during the forecast window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.operators.joins import join_on_skewed_key

BASELINE = "baseline"

# ``multiply`` scales daily rain by ``amount``; ``storage`` subtracts up to ``amount`` millimetres per day.
KINDS = ["multiply", "storage"]


def _rejection_reason() -> Column:
    return F.when(~F.col("kind").isin(KINDS), "unknown_kind").when(
        F.col("column_prefix") == BASELINE, "reserved_name"
    )


def _remaining_rain(rain: Column, step: Column) -> Column:
    """Apply a scenario to one day's rain. Nulls and bridge days, which are in the past, are left unchanged."""
    amount = F.col("amount")
    return (
        F.when((step < F.col("bridge_days")) | rain.isNull(), rain)
        .when(F.col("kind") == "multiply", rain * amount)
        .otherwise(F.greatest(rain - amount, F.lit(0.0)))
    )


def rejected_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the scenarios that have an unknown kind or the reserved baseline name, with the rejection ``reason``."""
    return scenarios.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def accepted_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the scenarios that pass validation."""
    return scenarios.filter(_rejection_reason().isNull())


def apply_scenarios(assessed: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one row per watershed and ``scenario``, including the baseline, with the adjusted ``future_rain``.

    Each watershed is exploded over the supported kinds so that this is an equi-join rather than a cross join.
    """
    accepted = accepted_scenarios(scenarios).select(
        F.col("column_prefix").alias("scenario"), "kind", "amount"
    )
    baseline = scenarios.sparkSession.sql(
        "SELECT ? AS scenario, 'multiply' AS kind, 1D AS amount", [BASELINE]
    )
    exploded = assessed.withColumn("kind", F.explode(F.lit(KINDS)))
    joined = join_on_skewed_key(exploded, accepted.unionByName(baseline), "kind")
    return joined.withColumn(
        "future_rain", F.transform("future_rain", _remaining_rain)
    ).drop("kind", "amount")


def baseline_only(assessed: DataFrame) -> DataFrame:
    """Label every row as the baseline, equivalent to ``apply_scenarios`` with no scenarios."""
    return assessed.withColumn("scenario", F.lit(BASELINE))
