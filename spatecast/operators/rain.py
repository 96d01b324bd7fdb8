"""Compute basin rain, the mean over a watershed's forecast points, from parsed weather responses."""

from datetime import date
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.dates import is_on_run_date, run_zone_date
from spatecast.functions.lists import explode_rows
from spatecast.functions.parsing import date_sort_key
from spatecast.operators.joins import join_by_watershed
from spatecast.sources.weather import point_rain

# In ascending precedence: when both cover a day, the forecast endpoint has the fresher data.
ENDPOINTS = ["archive", "forecast"]


@cache
def endpoint_rank() -> Column:
    """Return the 1-based precedence of the row's ``endpoint``."""
    return F.array_position(F.lit(ENDPOINTS), F.col("endpoint")).cast("int")


def filter_by_run_date(responses: DataFrame, run_date: date) -> DataFrame:
    """Keep the responses fetched on ``run_date``."""
    return responses.filter(is_on_run_date(F.col("fetched_at"), run_date))


def filter_known_endpoints(responses: DataFrame) -> DataFrame:
    """Keep the responses from endpoints that can contribute to a watershed's rain series."""
    return responses.filter(F.col("endpoint").isin(ENDPOINTS))


def _basin_means(valid_responses: DataFrame, *keys: str) -> DataFrame:
    return (
        point_rain(valid_responses, *keys)
        .groupBy(*keys, "date")
        .agg(
            F.avg("precip_mm").alias("precip_mm"),
            F.count("precip_mm").alias("point_count"),
        )
    )


def response_basin_rain(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute basin rain per response and day. ``parsed`` must not contain duplicate responses."""
    return _basin_means(
        parsed.filter("status = 'ok'"),
        "response_id",
        "watershed_id",
        "endpoint",
        "run_date",
        *extra_cols
    )


def latest_responses(parsed: DataFrame, *keys: str) -> DataFrame:
    """Return one row per watershed and ``keys`` with each endpoint's latest valid response, or null if it has none.

    Partial aggregation keeps only each task's latest responses, so bursts of retries never reach the shuffle.
    """
    response = F.struct("fetched_at", "response_id", "points")
    return (
        filter_known_endpoints(parsed)
        .filter("status = 'ok'")
        .groupBy("watershed_id", *keys)
        .agg(
            *(
                F.max(F.when(F.col("endpoint") == name, response)).alias(name)
                for name in ENDPOINTS
            )
        )
    )


def changed_responses(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest responses for watersheds where ``incoming`` has a newer one than ``current``."""
    joined = join_by_watershed(
        incoming,
        current.select("watershed_id", F.struct(*ENDPOINTS).alias("old")),
        "left",
    )
    old = F.col("old")
    latest = {name: F.greatest(name, old[name]) for name in ENDPOINTS}
    is_unchanged = (
        response["response_id"].eqNullSafe(old[name]["response_id"])
        for name, response in latest.items()
    )
    return joined.filter(~reduce(and_, is_unchanged)).withColumns(latest).drop("old")


def merged_basin_rain(responses: DataFrame) -> DataFrame:
    """Merge each row of latest responses into one rain series, reusing the input partitioning to avoid a shuffle."""
    keys = [name for name in responses.columns if name not in ENDPOINTS]
    rank = endpoint_rank()
    per_endpoint = explode_rows(
        *(
            {"endpoint": F.lit(name), "points": F.col(name)["points"]}
            for name in ENDPOINTS
        )
    )
    return (
        _basin_means(responses.select(*keys, per_endpoint), *keys, "endpoint")
        .groupBy(*keys, "date")
        .agg(
            F.max_by("precip_mm", rank).alias("precip_mm"),
            F.max_by("point_count", rank).alias("point_count"),
            F.element_at(F.lit(ENDPOINTS), F.max(rank)).alias("endpoint"),
        )
    )


def filter_since_first_response(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Drop raw gauge readings that predate every stored forecast. This prunes nearly all of a long record."""
    first_run_date = responses.agg(
        run_zone_date(F.min("fetched_at")).cast("string")
    ).scalar()
    return readings.filter(date_sort_key("reading_date") >= first_run_date)


def forecast_skill(response_rain: DataFrame, gauge_days: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of forecast rain against gauge measurements, by watershed and lead time."""
    # Pre-aggregate identical forecasts so that bursts of retries do not skew the join.
    forecasts = (
        response_rain.filter(
            "endpoint = 'forecast' AND precip_mm IS NOT NULL AND date >= run_date"
        )
        .withColumns(
            {
                "lead_days": F.datediff("date", "run_date"),
                "forecast_mm": F.col("precip_mm"),
            }
        )
        .groupBy("watershed_id", "date", "lead_days", "forecast_mm")
        .agg(F.count("*").alias("responses"))
    )
    measured = gauge_days.filter("wl_m IS NOT NULL AND NOT precip_was_filled")
    error = F.col("forecast_mm") - F.col("precip_mm")
    pair_count = F.sum("responses")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("responses") * value) / pair_count

    return (
        forecasts.join(measured.hint("merge"), ["watershed_id", "date"])
        .groupBy("watershed_id", "lead_days")
        .agg(
            pair_count.alias("pairs"),
            weighted_mean(error).alias("bias_mm"),
            weighted_mean(F.abs(error)).alias("mae_mm"),
            F.sqrt(weighted_mean(error * error)).alias("rmse_mm"),
        )
    )
