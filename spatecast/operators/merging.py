"""Incremental aggregates that let streams and refreshes merge new rows without rescanning history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.windows import later_days
from spatecast.operators.gauge import parse_readings
from spatecast.runtime import group_by_high_cardinality, repartition_by_size

DAY_KEYS = ["watershed_id", "date"]

SUMS = ("level_sum", "level_count", "rain_sum", "reading_count")
DAY_SUMS_SCHEMA = """watershed_id bigint, date date, level_sum double, level_count bigint, rain_sum double,
    reading_count bigint"""

# When uploads overlap on a day, the one that sorts highest on these columns takes precedence.
UPLOAD_PRECEDENCE = ("landed_at", "upload_id")


def reading_sums() -> dict[str, Column]:
    """Return expressions for a parsed reading's contribution to each daily sum."""
    return {
        "level_sum": F.col("wl_m"),
        "level_count": F.isnotnull("wl_m").cast("bigint"),
        "rain_sum": F.col("precip_mm"),
        "reading_count": F.isnotnull("date").cast("bigint"),
    }


def day_sums(readings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate readings by watershed, day and ``keys`` into the sums needed for mean level and total rain."""
    sums = (F.sum(expr).alias(name) for name, expr in reading_sums().items())
    return (
        group_by_high_cardinality(parse_readings(readings, *keys), *DAY_KEYS, *keys)
        .agg(*sums)
        .filter("reading_count > 0")
    )


def merge_day_sums(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add incoming daily sums to the stored ones. Other columns are dropped."""
    combined = incoming.select(*DAY_KEYS, *SUMS).unionByName(
        stored.select(*DAY_KEYS, *SUMS)
    )
    # Both inputs already have one row per day, so one shuffle covers this aggregation and downstream windows.
    return (
        repartition_by_size(combined, "watershed_id")
        .groupBy(*DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in SUMS))
    )


def days_from_sums(sums: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute daily mean level and total rain from daily sums."""
    return sums.select(
        *DAY_KEYS,
        F.try_divide("level_sum", "level_count").alias("wl_m"),
        F.coalesce("rain_sum", F.lit(0.0)).alias("precip_mm"),
        *extra_cols,
    )


def observed_from_sums(sums: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute daily values for days with at least one level reading."""
    return days_from_sums(sums.filter("level_count > 0"), *extra_cols)


def retain_recent_days(sums: DataFrame, lookback: int) -> DataFrame:
    """Keep the days that are, or can still become, one of a watershed's last ``lookback`` observed days.

    An observed day always stays observed, so a day is safe to drop once that many later days have a level.
    """
    later_observed_count = F.count_if(F.col("level_count") > 0).over(later_days())
    return (
        sums.withColumn("later", later_observed_count)
        .filter(F.col("later") < lookback)
        .drop("later")
    )


def deduplicate_days(candidates: DataFrame, *precedence: Column | str) -> DataFrame:
    """Keep the row with the highest ``precedence`` per watershed and day, summing ``versions`` across duplicates.

    Unlike a ranking window, this aggregates partially before the shuffle, so it scales to any number of duplicates.
    """
    values = F.struct(
        *(name for name in candidates.columns if name not in (*DAY_KEYS, "versions"))
    )
    return (
        candidates.groupBy(*DAY_KEYS)
        .agg(
            F.max_by(values, F.struct(*precedence)).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        .select(*DAY_KEYS, "winner.*", "versions")
    )


def latest_upload_days(upload_days: DataFrame) -> DataFrame:
    """Return the latest upload's values and the upload count for each watershed and day."""
    candidates = upload_days.select(
        *DAY_KEYS, "wl_m", "precip_mm", *UPLOAD_PRECEDENCE, F.lit(1).alias("versions")
    )
    return deduplicate_days(candidates, *UPLOAD_PRECEDENCE)
