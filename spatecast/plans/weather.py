"""Jobs that process stored weather service responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spatecast.operators import gauge, horizon, rain
from spatecast.plans import exports
from spatecast.plans.inputs import Inputs
from spatecast.runtime import concurrently, materialize
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sinks.output import Output
from spatecast.sources import weather
from spatecast.sources.tables import table_path
from spatecast.sources.weather_service import WeatherService, fetch_responses


def fetch_weather(data: Inputs, service: WeatherService) -> DataFrame:
    """Fetch missing rainfall for today's forecasts, append the responses to the raw table, and return their status.

    The ``weather_responses`` table must be a directory, as written by ``import``.
    """
    responses = fetch_responses(
        horizon.weather_requests(data.windows, data.today), service, data.run_at
    )
    responses.write.parquet(
        table_path(data.data_dir, "weather_responses"), mode="append"
    )
    return weather.response_report(weather.parse_responses(responses))


def weather_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored response with its status: ``ok`` or the rejection reason."""
    return weather.response_report(
        weather.parse_responses(Inputs(spark, data_dir).documents("weather_responses"))
    )


def weather_point_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rainfall at each forecast point for every valid response."""
    valid_responses = Inputs(spark, data_dir).distinct_responses.filter("status = 'ok'")
    return weather.point_rain(
        valid_responses, "response_id", "watershed_id", "endpoint"
    )


def basin_average_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rainfall averaged across forecast points for every valid response."""
    return rain.response_basin_rain(Inputs(spark, data_dir).distinct_responses)


def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored rainfall forecasts against observed rainfall, by lead time."""
    data = Inputs(spark, data_dir)
    recent_readings = rain.filter_since_first_response(
        data.table("gauge_readings"), data.table("weather_responses")
    )
    return rain.forecast_skill(
        rain.response_basin_rain(data.distinct_responses),
        gauge.reported_days(recent_readings),
    )


def basin_rain_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    out_dir: str | None = None
) -> DataFrame:
    """Write a rainfall series and CSV per watershed from today's latest valid responses; quarantine malformed ones."""
    data = Inputs(spark, data_dir, run_at).share("todays_responses")
    output = Output(spark, out_dir)
    stored, _ = concurrently(
        spark,
        lambda: output.table("basin_rain").replace(data.basin_rain),
        lambda: output.report(
            "quarantined_responses", weather.malformed_responses(data.todays_responses)
        ),
    )
    exports.basin_rain(output, stored)
    return stored


def daily_rerun_overwrite(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish basin rainfall for each run date in order, overwriting only the watersheds refreshed on that date.

    Responses for all dates are parsed in one pass. Each upsert then reads only its own run date's partition.
    """
    parsed = weather.parse_responses(
        Inputs(spark, data_dir).documents("weather_responses")
    )
    basin_rain = materialize(
        rain.merged_basin_rain(rain.latest_responses(parsed, "run_date")),
        partition_by="run_date",
    )
    table = Output(spark, out_dir).table(
        "published_basin_rain", ["watershed_id"], basin_rain.schema
    )
    for (run_date,) in sorted(basin_rain.select("run_date").distinct().collect()):
        table.upsert(basin_rain.filter(basin_rain["run_date"] == run_date))
    return table.read()
