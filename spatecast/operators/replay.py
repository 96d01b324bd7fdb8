"""Point-in-time replay of past run dates and verification of their forecasts.

``watershed_id`` is replaced with a composite key of run date and watershed. Operators and models only group
and join by that column, so they process all run dates in a single plan. Nearly all of a record is identical across
run dates, so only the date ranges revised by late-arriving readings are replicated per run.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.dates import get_day_start, run_zone_date
from spatecast.functions.stages import STAGES
from spatecast.functions.windows import oldest_first
from spatecast.operators.features import (
    MAX_LOOKBACK,
    add_features,
    filter_complete_rows,
)
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.merging import (
    DAY_KEYS,
    SUMS,
    day_sums,
    days_from_sums,
    observed_from_sums,
)
from spatecast.operators.records import LEVEL_TAIL, RAIN_TAIL, gauge_records
from spatecast.runtime import spread

_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


def _date_array(dates: Sequence[date]) -> Column:
    return F.lit(sorted(set(dates))).cast("array<date>")


def replicate_per_run_date(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Replicate each row once per ``run_date``."""
    return df.withColumn("run_date", F.explode(_date_array(run_dates)))


def pack_run_key(df: DataFrame) -> DataFrame:
    """Pack ``run_date`` into ``watershed_id`` to form a composite key."""
    return df.withColumn("watershed_id", F.struct("run_date", "watershed_id")).drop(
        "run_date"
    )


def unpack_run_key(df: DataFrame) -> DataFrame:
    """Split the key built by ``pack_run_key`` back into ``run_date`` and ``watershed_id``."""
    return df.select(
        "watershed_id.*", *(name for name in df.columns if name != "watershed_id")
    )


def arrival_sums(readings: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute daily sums by landing date (``known_from``) for run dates from ``start_date`` to ``end_date``.

    ``is_open`` flags days whose features can differ between those runs. ``is_copied`` flags days to replicate
    per run: the open days, their lookback days, and the end of the record, where forecasts start.
    """
    landed = readings.filter(
        F.col("landed_at") < F.lit(get_day_start(end_date + timedelta(days=1)))
    )
    known_from = F.greatest(run_zone_date("landed_at"), F.lit(start_date))
    sums = day_sums(landed.withColumn("known_from", known_from), "known_from")
    # Distances count the days observed as of the first run date. Later runs can only add days in between.
    step = F.col("step")
    is_revision = F.col("is_revision")
    step_window = Window.partitionBy("watershed_id").orderBy(step)
    is_in_tail = F.max(step).over(
        step_window.rowsBetween(*_UNBOUNDED_FRAME)
    ) - step < max(RAIN_TAIL, LEVEL_TAIL)

    def is_near_revision(lookahead: int) -> Column:
        # An expanding frame processes each day once, whereas a sliding frame is recomputed for every row.
        latest = F.max(F.when(is_revision, step)).over(
            step_window.rangeBetween(Window.unboundedPreceding, lookahead)
        )
        return F.coalesce(latest >= step - MAX_LOOKBACK, F.lit(False))

    flags = {
        "is_open": is_near_revision(0),
        "is_copied": is_near_revision(MAX_LOOKBACK) | is_in_tail,
    }
    return (
        spread(sums, "watershed_id")
        .withColumn("is_revision", F.col("known_from") > F.lit(start_date))
        .withColumn(
            "step",
            F.count_if(~is_revision & (F.col("level_count") > 0)).over(oldest_first()),
        )
        .withColumns(flags)
        .drop("step")
    )


def replicated_days_as_of_runs(sums: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute level and rain for each watershed's replicated days from the readings landed by each run date."""
    landed = replicate_per_run_date(sums.filter("is_copied"), run_dates).filter(
        "known_from <= run_date"
    )
    totals = landed.groupBy("run_date", *DAY_KEYS, "is_open").agg(
        *(F.sum(name).alias(name) for name in SUMS)
    )
    return pack_run_key(days_from_sums(totals, "run_date", "is_open"))


def records_as_of_runs(
    sums: DataFrame, replicated: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each watershed's record as of each run date. Non-replicated days only add to ``observed_days``."""
    base_counts = (
        sums.filter("NOT is_copied AND level_count > 0")
        .groupBy("watershed_id")
        .agg(F.count("*").alias("others"))
    )
    records = join_by_watershed(
        gauge_records(replicated),
        pack_run_key(replicate_per_run_date(base_counts, run_dates)),
        "left",
    )
    with_totals = records.withColumn(
        "observed_days", F.col("observed_days") + F.zeroifnull("others")
    )
    return with_totals.drop("others", "first_observed")


def run_invariant_rows(sums: DataFrame) -> DataFrame:
    """Return the model rows that are identical across all run dates."""
    observed = observed_from_sums(sums.filter("NOT is_revision"), "is_open")
    return filter_complete_rows(add_features(observed)).filter("NOT is_open")


def run_dependent_rows(replicated: DataFrame) -> DataFrame:
    """Return the model rows that can vary between runs, per watershed and run date."""
    return filter_complete_rows(
        add_features(replicated.filter("wl_m IS NOT NULL"))
    ).filter("is_open")


def verify_forecasts(archive: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute error metrics and high-water contingency counts for archived forecasts, by watershed and forecast day."""
    actuals = observed.select(*DAY_KEYS, "wl_m", "stage")
    error = F.col("predicted_wl_m") - F.col("wl_m")
    persistence_error = F.col("last_wl_m") - F.col("wl_m")
    observed_high = F.col("stage") != STAGES[0]
    predicted_high = F.col("water_level_stage") != STAGES[0]
    return (
        archive.join(actuals.hint("merge"), DAY_KEYS, "left")
        .groupBy("watershed_id", "forecast_day")
        .agg(
            F.count("*").alias("issued"),
            F.count("wl_m").alias("verified"),
            F.avg(error).alias("bias_m"),
            F.avg(F.abs(error)).alias("mae_m"),
            F.sqrt(F.avg(error * error)).alias("rmse_m"),
            F.sqrt(F.avg(persistence_error * persistence_error)).alias(
                "persistence_rmse_m"
            ),
            F.count_if(observed_high & predicted_high).alias("hits"),
            F.count_if(observed_high & ~predicted_high).alias("misses"),
            F.count_if(~observed_high & predicted_high).alias("false_alarms"),
        )
    )
