"""Aggregate a stream of readings into daily sums, with bounded state and without dropping late data.

Spark's state store holds the totals for recent days, which overwrite the stored rows without a lookup. A watermark
evicts older days. Spark would drop late readings for those days, so every reading also goes through a stateless
branch, and readings for days that are not in the state are added to the stored sums instead.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatecast.functions.dates import utc_date, utc_midnight
from spatecast.functions.parsing import date_sort_key
from spatecast.operators.gauge import parse_readings
from spatecast.operators.merging import (
    DAY_KEYS,
    SUMS,
    merge_day_sums,
    days_from_sums,
    reading_sums,
)
from spatecast.runtime import materialize
from spatecast.sinks.tables import StoredTable


def build_daily_totals_stream(
    readings: DataFrame, lateness: timedelta, first_day: date
) -> DataFrame:
    """Build a stream of updated totals for the days in state (``is_total``), unioned with per-reading increments.

    Spark uses the minimum of the two watermarks, so a mistyped future date does not evict state. Days before
    ``first_day`` never enter the state, which keeps years of backlog out of it. ``first_day`` must never decrease.
    """
    delay = f"{lateness // timedelta(seconds=1)} seconds"
    recent_readings = parse_readings(
        readings.filter(date_sort_key("reading_date") >= str(first_day)), "landed_at"
    )
    # A reading without a date does not contribute to the sums, but still needs an event time for state eviction.
    timestamped = recent_readings.withColumn(
        "day", utc_midnight(F.coalesce("date", utc_date("landed_at")))
    )
    sum_exprs = (F.sum(expr).alias(name) for name, expr in reading_sums().items())
    totals = (
        timestamped.withWatermark("day", delay)
        .groupBy(*DAY_KEYS, "day")
        .agg(*sum_exprs)
    )
    increments = (
        parse_readings(readings, "landed_at")
        .withWatermark("landed_at", delay)
        .withColumns(reading_sums())
    )
    return totals.select(*DAY_KEYS, *SUMS, F.lit(True).alias("is_total")).unionByName(
        increments.select(*DAY_KEYS, *SUMS, F.lit(False).alias("is_total"))
    )


def store_batch(table: StoredTable, batch: DataFrame, label: str) -> None:
    """Upsert the days changed by a ``build_daily_totals_stream`` batch, reading only partitions with late data."""
    is_total = F.col("is_total")
    # Prefer the day's total when present, since it already includes this batch's readings.
    sum_exprs = (
        F.coalesce(
            F.sum(F.when(is_total, F.col(name))), F.sum(F.when(~is_total, F.col(name)))
        ).alias(name)
        for name in SUMS
    )
    # A replayed batch must still be evaluated so that Spark rebuilds the state.
    days = (
        batch.groupBy(*DAY_KEYS)
        .agg(*sum_exprs, F.bool_or(is_total).alias("is_total"))
        .filter("reading_count > 0")
    )
    days = materialize(days)
    if table.label is None:
        table.upsert(days_from_sums(days, *SUMS), label)
    elif not days.isEmpty():
        stored_days = table.read(days.filter(~is_total).select(*DAY_KEYS))
        table.upsert(days_from_sums(merge_day_sums(days, stored_days), *SUMS), label)
