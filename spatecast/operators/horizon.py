"""Forecast windows and rain sources for each watershed.

The *window* is the published date range. The *bridge* is the gap between the last observed level
and the window start. Bridge days must also be predicted, so the *needed* days include both.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import explode_rows
from spatecast.functions.parsing import ascii_lower
from spatecast.operators.joins import join_by_watershed
from spatecast.settings import HORIZON_DAYS

# Maximum lookback of the weather service's forecast endpoint. Older days come from the archive endpoint.
FORECAST_ENDPOINT_PAST_DAYS = 14

WINDOW_COLUMNS = (
    "last_observed",
    "forecast_start",
    "forecast_end",
    "needed_days",
    "bridge_days",
    "rain_source",
)


def add_window(records: DataFrame, today: Column) -> DataFrame:
    """Add the ``WINDOW_COLUMNS`` as of ``today``. They are null without a level or a valid ``start_mode``.

    The rain source is the gauge record if it extends to the window end, otherwise the weather service.
    """
    mode = ascii_lower("start_mode")
    last_date = F.col("last_date")
    requested_start = F.when(mode == "today", today).when(
        mode == "tomorrow", F.date_add(today, 1)
    )
    days_between = F.datediff(requested_start, "last_observed") - 1
    bridge_days = F.col("bridge_days")
    end = F.date_add("last_observed", bridge_days + HORIZON_DAYS)
    return records.withColumn(
        "bridge_days", F.when(days_between < 0, 0).otherwise(days_between)
    ).withColumns(
        {
            "forecast_start": F.date_add("last_observed", bridge_days + 1),
            "forecast_end": end,
            "needed_days": bridge_days + HORIZON_DAYS,
            "rain_source": F.when(last_date >= end, "gauge").when(
                last_date < end, "weather"
            ),
        }
    )


def forecast_windows(
    watersheds: DataFrame, records: DataFrame, today: date | Column
) -> DataFrame:
    """Return every configured watershed with its gauge record and forecast window."""
    joined = join_by_watershed(watersheds, records, "left").fillna({"observed_days": 0})
    return add_window(joined, F.lit(today))


def window_rejections(windows: DataFrame) -> DataFrame:
    """Return the configured watersheds that have no forecast window, with the rejection reason."""
    reason = F.when(F.isnull("last_observed"), "no_levels").otherwise("bad_start_mode")
    return windows.filter("forecast_start IS NULL").select(
        "watershed_id", "start_mode", reason.alias("reason")
    )


def _coordinate_list(axis: str) -> Column:
    valid_points = F.filter(
        "forecast_points",
        lambda point: point["lat"].isNotNull() & point["lon"].isNotNull(),
    )
    return F.array_join(
        F.transform(valid_points, lambda point: F.format_string("%.4f", point[axis])),
        ",",
    )


def weather_requests(windows: DataFrame, today: date) -> DataFrame:
    """Build the archive and forecast requests for rain data that the gauge records do not cover."""
    first_needed = F.date_add("last_observed", 1)
    archive_cutoff = F.lit(today - timedelta(days=FORECAST_ENDPOINT_PAST_DAYS))
    forecast_request_start = F.greatest(first_needed, archive_cutoff)
    null_int = F.lit(None).cast("int")
    archive = {
        "endpoint": F.lit("archive"),
        "start_date": first_needed,
        "end_date": F.date_sub(archive_cutoff, 1),
        "past_days": null_int,
        "forecast_days": null_int,
    }
    forecast = {
        "endpoint": F.lit("forecast"),
        "start_date": forecast_request_start,
        "end_date": F.col("forecast_end"),
        "past_days": F.greatest(
            F.datediff(F.lit(today), forecast_request_start), F.lit(0)
        ),
        "forecast_days": F.datediff("forecast_end", F.lit(today)) + 1,
    }
    return (
        windows.filter("rain_source = 'weather'")
        .select(
            "watershed_id",
            explode_rows(archive, forecast),
            _coordinate_list("lat").alias("latitudes"),
            _coordinate_list("lon").alias("longitudes"),
        )
        .filter("start_date <= end_date")
    )
