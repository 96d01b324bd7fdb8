"""Streaming jobs for weather service responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.dates import run_zone_date
from spatecast.models import linear
from spatecast.operators import rain, readiness
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.merging import DAY_KEYS, deduplicate_days
from spatecast.plans.inputs import Inputs
from spatecast.runtime import materialize
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sinks.output import Output
from spatecast.sources.tables import stream_table
from spatecast.sources.weather import malformed_responses, parse_responses
from spatecast.streaming.batches import (
    FILES_PER_BATCH,
    consume_stream,
    upsert_days_by_precedence,
)

# Duplicates of a response share a run date, so deduplication only needs to read that date's partition.
_RESPONSE_KEYS = ["response_id", "run_date"]
_LATEST_RAIN_SCHEMA = """watershed_id bigint, date date, response_id bigint, endpoint string, run_date date,
    fetched_at timestamp_ltz, precip_mm double, point_count bigint, versions bigint"""


def stream_basin_rain(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest basin precipitation for each day, deduplicating redelivered responses."""
    output = Output(spark, out_dir)
    table = output.table("live_basin_rain", DAY_KEYS, _LATEST_RAIN_SCHEMA)
    seen_ids = output.table(
        "live_basin_rain_seen",
        _RESPONSE_KEYS,
        "response_id bigint, run_date date",
        period="month",
    )
    quarantine = output.report_table("live_quarantined_responses", ["response_id"])

    def process_batch(batch: DataFrame, label: str) -> None:
        duplicates = seen_ids.read(
            matching=batch.select(
                "response_id", run_zone_date("fetched_at").alias("run_date")
            )
        )
        new_responses = batch.dropDuplicates(["response_id"]).join(
            duplicates, "response_id", "left_anti"
        )
        parsed_responses = materialize(parse_responses(new_responses))
        quarantine.upsert(malformed_responses(parsed_responses), label)
        days = rain.response_basin_rain(
            rain.filter_known_endpoints(parsed_responses), "fetched_at"
        )
        precedence = ("run_date", rain.endpoint_rank(), "fetched_at", "response_id")
        upsert_days_by_precedence(
            table,
            deduplicate_days(days.withColumn("versions", F.lit(1)), *precedence),
            label,
            *precedence,
        )
        seen_ids.upsert(parsed_responses.select(*_RESPONSE_KEYS), label)

    consume_stream(
        stream_table(spark, data_dir, "weather_responses", files_per_batch),
        output,
        "live_basin_rain",
        process_batch,
    )
    return table.read().select(
        *DAY_KEYS, "precip_mm", "point_count", "endpoint", "response_id", "versions"
    )


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Recompute or withdraw a watershed's linear forecast when a newer response arrives for the run date.

    Each run date has its own checkpoint and tables. Watersheds whose gauge data includes precipitation are excluded.
    """
    inputs = (
        Inputs(spark, data_dir, run_at)
        .share("gauge_days")
        .share("windows", "linear_models")
    )
    windows = inputs.windows.filter("rain_source = 'weather'")
    output = Output(spark, out_dir)

    def recompute_forecasts(responses: DataFrame) -> DataFrame:
        """Recompute forecasts. A withdrawn one is a tombstone row (null date) that replaces the watershed's rows."""
        assessed = readiness.assess_readiness(
            windows.join(responses, "watershed_id", "left_semi"),
            rain.merged_basin_rain(responses),
        )
        forecasts = linear.forecast(
            inputs.linear_models, assessed.filter("status = 'ok'")
        ).drop("scenario")
        return join_by_watershed(responses.select("watershed_id"), forecasts, "left")

    name = f"live_forecast_{inputs.today:%Y%m%d}"
    raw_responses = stream_table(spark, data_dir, "weather_responses", files_per_batch)
    parsed_responses = parse_responses(
        rain.filter_by_run_date(raw_responses, inputs.today)
    )
    state = output.table(
        f"{name}_answers",
        ["watershed_id"],
        rain.latest_responses(parsed_responses).schema,
    )
    table = output.table(
        name, ["watershed_id"], recompute_forecasts(state.read()).schema
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming = materialize(rain.latest_responses(batch))
        changed = materialize(
            rain.changed_responses(
                incoming, state.read(matching=incoming.select("watershed_id"))
            )
        )
        table.upsert(recompute_forecasts(changed), label)
        state.upsert(changed, label)

    consume_stream(parsed_responses, output, name, process_batch)
    return table.read().filter("date IS NOT NULL")
