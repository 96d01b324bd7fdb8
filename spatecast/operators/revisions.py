"""Version history (SCD Type 2) of daily gauge values revised by late-arriving readings.

A day has one version per landing date, so the version count is bounded by the days elapsed. Each version
stores the sums of its own readings, so a landing date can be loaded out of order or reprocessed idempotently.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.dates import run_zone_date
from spatecast.functions.stages import stage_rank
from spatecast.operators.floods import with_thresholds
from spatecast.operators.merging import DAY_KEYS, SUMS, day_sums, days_from_sums
from spatecast.settings import TOLERANCE

_VALUE_COLUMNS = ("wl_m", "precip_mm", "reading_count")


def sums_by_landing_date(readings: DataFrame) -> DataFrame:
    """Compute each gauge day's sums per landing date (``valid_from``)."""
    return day_sums(
        readings.withColumn("valid_from", run_zone_date("landed_at")), "valid_from"
    )


def versions(sums: DataFrame) -> DataFrame:
    """Compute each day's values as of each landing date. A version expires at ``valid_to``, null for the latest."""
    version_window = Window.partitionBy(*DAY_KEYS).orderBy("valid_from")
    totals = sums.select(
        *DAY_KEYS,
        F.row_number().over(version_window).alias("version"),
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        F.struct(*SUMS).alias("landed"),
        *(F.sum(name).over(version_window).alias(name) for name in SUMS),
    )
    scd_cols = "version", "valid_from", "valid_to"
    return days_from_sums(totals, *scd_cols, "reading_count", "landed").select(
        *DAY_KEYS, *scd_cols, *_VALUE_COLUMNS, "landed"
    )


def apply_revisions(stored: DataFrame, sums: DataFrame) -> DataFrame:
    """Upsert ``sums`` into ``stored`` by watershed, day and landing date, and rebuild all versions of those days."""
    keys = [*DAY_KEYS, "valid_from"]
    return versions(
        stored.select(*keys, "landed.*").join(sums, keys, "left_anti").unionByName(sums)
    )


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return a snapshot of the daily values as of the end of ``day``."""
    is_active = (F.col("valid_from") <= F.lit(day)) & (
        F.isnull("valid_to") | (F.col("valid_to") > F.lit(day))
    )
    return history.filter(is_active).select(*DAY_KEYS, *_VALUE_COLUMNS, "version")


def compare_first_to_latest(history: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Compare each day's first reported level with its latest, aggregated by configured watershed and year.

    A day counts as raised or lowered if the revision changes its flood stage. Days without a level are excluded.
    """
    days = (
        history.filter("wl_m IS NOT NULL")
        .groupBy(*DAY_KEYS)
        .agg(
            F.min_by("wl_m", "version").alias("first_wl_m"),
            F.max_by("wl_m", "version").alias("wl_m"),
            F.datediff(F.min("valid_from"), "date").alias("first_delay"),
            F.datediff(F.max("valid_from"), "date").alias("last_delay"),
        )
    )
    abs_change = F.abs(F.col("wl_m") - F.col("first_wl_m"))
    stage_delta = stage_rank("wl_m") - stage_rank("first_wl_m")
    return (
        with_thresholds(days, watersheds)
        .groupBy("watershed_id", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if(abs_change > TOLERANCE).alias("revised_days"),
            F.count_if(stage_delta > 0).alias("raised_days"),
            F.count_if(stage_delta < 0).alias("lowered_days"),
            F.max(abs_change).alias("largest_revision_m"),
            F.avg("first_delay").alias("mean_days_to_first_level"),
            F.max("last_delay").alias("most_days_to_last_reading"),
        )
    )
