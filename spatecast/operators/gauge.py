"""Aggregate raw gauge readings into daily time series.

The number of raw rows per watershed is unbounded, but the number of days is not. Aggregating by watershed
and date first avoids skew by distributing a hot gauge across its dates. Only the resulting daily rows,
at most one per calendar date, are ever shuffled by watershed alone.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.dates import utc_date
from spatecast.functions.parsing import readable_date, readable_number
from spatecast.functions.windows import later_days
from spatecast.runtime import group_by_high_cardinality


@cache
def _typed_fields() -> tuple[Column, ...]:
    return (
        readable_date(F.col("reading_date")).alias("date"),
        readable_number(F.col("daily_water_level_m")).alias("wl_m"),
        readable_number(F.col("precip_mm")).alias("precip_mm"),
    )


def parse_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the date, level and rainfall strings. Unparseable values, including dates, become null."""
    return readings.select(*extra_cols, "watershed_id", *_typed_fields())


def count_undated_lines(readings: DataFrame) -> DataFrame:
    """Count the rows dropped per watershed due to a missing or unparseable date. Only two columns are read."""
    undated = readings.filter(readable_date(F.col("reading_date")).isNull())
    return undated.groupBy("watershed_id").agg(F.count("*").alias("dropped_rows"))


def aggregate_lines_by_day(readings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate like ``reported_days``, adding ``line_count`` and grouping rows with unparseable dates under a null date."""
    total_rain = F.sum("precip_mm")
    return group_by_high_cardinality(
        parse_readings(readings, *keys), *keys, "watershed_id", "date"
    ).agg(
        F.avg("wl_m").alias("wl_m"),
        F.coalesce(total_rain, F.lit(0.0)).alias("precip_mm"),
        total_rain.isNull().alias("precip_was_filled"),
        F.count("date").alias("reading_count"),
        F.count("*").alias("line_count"),
    )


def drop_null_dates(daily_aggregates: DataFrame) -> DataFrame:
    """Drop the aggregated rows that have a null date."""
    # A filter on the date itself would be pushed down to the scan and parse every date twice.
    return daily_aggregates.filter("reading_count > 0").drop("line_count")


def reported_days(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute mean level and total rainfall per ``keys``, watershed and day. Days with a level are *observed* days."""
    return drop_null_dates(aggregate_lines_by_day(readings, *keys))


def observed_days(days: DataFrame) -> DataFrame:
    """Keep the days with a non-null level. Rainfall on the other days is discarded."""
    return days.filter("wl_m IS NOT NULL").select(
        "watershed_id", "date", "wl_m", "precip_mm"
    )


def fill_calendar(days: DataFrame, *keys: str) -> DataFrame:
    """Fill in missing dates between reported days, with zero rainfall and a null level.

    Each row is exploded to cover the gap that follows it, which avoids a join with a calendar table.
    """
    partition_cols = [*keys, "watershed_id"]
    next_date = F.lead("date").over(Window.partitionBy(*partition_cols).orderBy("date"))
    is_reported = F.col("step") == 0
    return (
        days.withColumn("gap", F.coalesce(F.datediff(next_date, "date") - 1, F.lit(0)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            *partition_cols,
            F.date_add("date", "step").alias("date"),
            F.when(is_reported, F.col("wl_m")).alias("wl_m"),
            F.when(is_reported, F.col("precip_mm")).otherwise(0.0).alias("precip_mm"),
            (~is_reported | F.col("precip_was_filled")).alias("precip_was_filled"),
            F.when(is_reported, F.col("reading_count"))
            .otherwise(0)
            .alias("reading_count"),
        )
    )


def observation_gaps(days: DataFrame) -> DataFrame:
    """Find the gaps between observed days, with the total rainfall during each gap."""
    is_observed = F.col("wl_m").isNotNull()
    # An observed day and the null-level days after it share the same next observation, which serves as the group key.
    next_observation = F.last(
        F.when(is_observed, F.struct("date", "wl_m")), ignorenulls=True
    ).over(later_days())
    intervals = (
        days.withColumn("upcoming", next_observation)
        .groupBy("watershed_id", "upcoming")
        .agg(
            F.max(F.when(is_observed, F.col("date"))).alias("observed_on"),
            F.max("wl_m").alias("level_before_m"),
            F.count_if(~is_observed).alias("reported_days"),
            F.sum(F.when(is_observed, 0.0).otherwise(F.col("precip_mm"))).alias(
                "skipped_rain_mm"
            ),
        )
        .withColumn(
            "missing_days",
            (F.datediff("upcoming.date", "observed_on") - 1).cast("bigint"),
        )
    )
    return intervals.filter("missing_days > 0").select(
        "watershed_id",
        F.date_add("observed_on", 1).alias("gap_start"),
        F.date_sub("upcoming.date", 1).alias("gap_end"),
        "missing_days",
        (F.col("missing_days") - F.col("reported_days")).alias("absent_days"),
        "skipped_rain_mm",
        "level_before_m",
        F.col("upcoming.wl_m").alias("level_after_m"),
    )


def quality_profile(readings: DataFrame) -> DataFrame:
    """Profile each watershed's duplicate, unparseable and late-arriving rows and its missing days in a single scan."""
    has_date = F.col("date").isNotNull()
    occurrences = F.col("copies")
    row_count = F.col("rows")
    distinct_rows = readings.groupBy(*readings.columns).agg(
        F.count("*").alias("copies")
    )
    daily_counts = (
        parse_readings(distinct_rows, "copies", "landed_at")
        .groupBy("watershed_id", "date")
        .agg(
            F.sum(occurrences).alias("rows"),
            F.sum(occurrences - 1).alias("repeated"),
            F.sum(F.when(has_date & F.isnull("wl_m"), occurrences).otherwise(0)).alias(
                "no_level"
            ),
            F.sum(
                F.when(has_date & F.isnull("precip_mm"), occurrences).otherwise(0)
            ).alias("no_rain"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    calendar_days = F.datediff(F.max("date"), F.min("date")) + 1
    return daily_counts.groupBy("watershed_id").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum("repeated").alias("repeated_rows"),
        F.sum(F.when(has_date, 0).otherwise(row_count)).alias("bad_date_rows"),
        F.sum("no_level").alias("no_level_rows"),
        F.sum("no_rain").alias("no_rain_rows"),
        F.max(F.datediff(utc_date("last_landed"), "date")).alias("max_delay_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(has_date & (row_count > 1)).alias("multi_reading_days"),
        F.coalesce(calendar_days - F.count("date"), F.lit(0)).alias("absent_days"),
    )
