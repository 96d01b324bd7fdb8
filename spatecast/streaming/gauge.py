"""Streaming jobs for gauge readings and uploaded gauge files."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.dates import get_run_date
from spatecast.functions.windows import oldest_first
from spatecast.operators import floods, merging
from spatecast.operators.features import MAX_LOOKBACK, add_features
from spatecast.plans.uploads import parse_upload_days
from spatecast.runtime import materialize
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sinks.output import Output
from spatecast.sources import uploads
from spatecast.sources.tables import read_table, stream_table
from spatecast.streaming.batches import (
    FILES_PER_BATCH,
    consume_stream,
    upsert_days_by_precedence,
)
from spatecast.streaming.sums import store_batch, build_daily_totals_stream

EXPECTED_LATENESS = timedelta(days=45)

_UPLOADED_DAYS_SCHEMA = """watershed_id bigint, date date, wl_m double, precip_mm double, landed_at timestamp_ltz,
    upload_id bigint, versions bigint"""


def stream_gauge_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lateness: timedelta = EXPECTED_LATENESS,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Maintain daily water level and precipitation aggregates, including arbitrarily late readings.

    A day stays in the streaming state for ``lateness``, unless it was already older than that at the first run's
    ``run_at``. These two parameters only affect how often the table is looked up, never its contents.
    """
    output = Output(spark, out_dir)
    start_date_table = output.table("live_gauge_days_beginning")
    if start_date_table.label is None:
        start_date_table.replace(
            spark.sql("SELECT ? AS first_day", [get_run_date(run_at - lateness)])
        )
    readings = stream_table(spark, data_dir, "gauge_readings", files_per_batch)
    sums = build_daily_totals_stream(
        readings, lateness, start_date_table.read().first().first_day
    )
    table = output.table(
        "live_gauge_days",
        merging.DAY_KEYS,
        merging.days_from_sums(sums, *merging.SUMS).schema,
    )
    consume_stream(sums, output, "live_gauge_days", partial(store_batch, table))
    return table.read().select(*merging.DAY_KEYS, "wl_m", "precip_mm", "reading_count")


def stream_gauge_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest uploaded values for each day and quarantine files that fail validation."""
    output = Output(spark, out_dir)
    table = output.table("live_uploaded_days", merging.DAY_KEYS, _UPLOADED_DAYS_SCHEMA)
    quarantine = output.report_table("live_quarantined_gauge_files", ["upload_id"])

    def process_batch(batch: DataFrame, label: str) -> None:
        files = uploads.inspect_gauge_files(batch)
        quarantine.upsert(uploads.rejected_files(files), label)
        latest_days = merging.latest_upload_days(
            parse_upload_days(files, *merging.UPLOAD_PRECEDENCE)
        )
        upsert_days_by_precedence(table, latest_days, label, *merging.UPLOAD_PRECEDENCE)

    consume_stream(
        stream_table(spark, data_dir, "gauge_uploads", files_per_batch),
        output,
        "live_uploaded_days",
        process_batch,
    )
    return table.read().drop("landed_at")


def _track_latest_day(
    readings: DataFrame,
    output: Output,
    name: str,
    window_days: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain the output row of ``transform`` for each watershed's latest observed day.

    That row depends on ``window_days`` days. Only days that can still affect it are retained, so state stays bounded.
    """
    state = output.table(f"{name}_days", ["watershed_id"], merging.DAY_SUMS_SCHEMA)

    def compute_latest_rows(sums: DataFrame) -> DataFrame:
        days = transform(merging.observed_from_sums(sums))
        return (
            days.withColumn("later", F.lead("date").over(oldest_first()))
            .filter("later IS NULL")
            .drop("later")
        )

    table = output.table(
        name, ["watershed_id"], compute_latest_rows(state.read()).schema
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        sums = merging.merge_day_sums(
            merging.day_sums(batch),
            state.read(matching=batch.select("watershed_id").distinct()),
        )
        recent_sums = materialize(merging.retain_recent_days(sums, window_days))
        table.upsert(compute_latest_rows(recent_sums), label)
        state.upsert(recent_sums, label)

    consume_stream(readings, output, name, process_batch)
    return table.read()


def stream_current_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each watershed's latest water level and flood stage, and whether the stage rose or fell."""
    readings = stream_table(spark, data_dir, "gauge_readings", files_per_batch)
    watersheds = read_table(spark, data_dir, "watersheds")
    current_stages = _track_latest_day(
        readings,
        Output(spark, out_dir),
        "live_stages",
        2,
        lambda days: floods.stage_moves(days, watersheds),
    )
    return current_stages.withColumnRenamed("date", "last_observed")


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each watershed's latest feature row for scoring."""
    readings = stream_table(spark, data_dir, "gauge_readings", files_per_batch)
    return _track_latest_day(
        readings,
        Output(spark, out_dir),
        "live_features",
        MAX_LOOKBACK + 1,
        add_features,
    )
