"""Send the planned requests to the weather service. Spark builds the URLs and the executors make the HTTP calls."""

from dataclasses import dataclass
from datetime import datetime
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.runtime import materialize
from spatecast.settings import RUN_ZONE


@dataclass(frozen=True)
class WeatherService:
    """HTTP client with endpoint URLs and concurrency, timeout and retry settings. Retries use exponential backoff."""

    forecast_url: str
    archive_url: str
    connections: int = 8
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 2

    def ask(self, url: str) -> str | None:
        """Fetch ``url`` and return the response body, or the last error on failure. Retry only transient errors."""
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    return response.read().decode(errors="replace")
            except HTTPError as exc:
                last_error = str(exc)
                if (
                    exc.code < HTTPStatus.INTERNAL_SERVER_ERROR
                    and exc.code != HTTPStatus.TOO_MANY_REQUESTS
                ):
                    break
            except (OSError, HTTPException) as exc:
                # Omit the exception message: it may include the URL, which can contain an API key.
                last_error = type(exc).__name__
        return last_error


def query_string() -> Column:
    """Build the query string: a date range for archive requests, or day counts relative to today for forecasts."""
    is_archive = F.col("endpoint") == "archive"
    parameters = {
        "latitude": F.coalesce("latitudes", F.lit("")),
        "longitude": F.coalesce("longitudes", F.lit("")),
        "daily": F.lit("precipitation_sum"),
        "timezone": F.lit(RUN_ZONE),
        "start_date": F.when(is_archive, F.col("start_date")),
        "end_date": F.when(is_archive, F.col("end_date")),
        "forecast_days": F.col("forecast_days"),
        "past_days": F.nullifzero("past_days"),
    }
    pairs = (
        F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
        for name, value in parameters.items()
    )
    return F.concat_ws("&", *pairs)


def _request_url(service: WeatherService) -> Column:
    base_url = F.when(F.col("endpoint") == "archive", service.archive_url).otherwise(
        service.forecast_url
    )
    return F.concat(
        base_url, F.when(base_url.contains("?"), "&").otherwise("?"), query_string()
    )


def fetch_responses(
    requests: DataFrame, service: WeatherService, fetched_at: datetime
) -> DataFrame:
    """Send the requests and return one ``weather_responses`` row for each.

    A failed request also produces a row, which validation quarantines like any malformed response.
    Responses are materialized before they are returned, so downstream actions do not resend requests.
    """

    def fetch_batch(urls: pa.Array) -> pa.Array:
        return pa.array([service.ask(url) for url in urls.to_pylist()], pa.string())

    payload = F.arrow_udf(fetch_batch, "string").asNondeterministic()(
        _request_url(service)
    )
    responses = requests.repartition(service.connections, "watershed_id").select(
        "watershed_id",
        "endpoint",
        F.lit(fetched_at).alias("fetched_at"),
        payload.alias("payload"),
    )
    return materialize(responses).select(
        F.xxhash64(*responses.columns).alias("response_id"), "*"
    )
