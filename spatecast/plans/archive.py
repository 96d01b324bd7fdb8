"""Jobs that backfill and verify forecasts for past run dates."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.dates import get_day_start, run_zone_date
from spatecast.functions.parsing import date_sort_key
from spatecast.models import linear, moments
from spatecast.operators import floods, gauge, horizon, rain, readiness, replay, splits
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.merging import DAY_KEYS
from spatecast.plans.inputs import Inputs
from spatecast.runtime import (
    concurrently,
    materialize,
    materialize_bucketed,
    short_lived_copies,
    spread,
)
from spatecast.sinks.output import Output
from spatecast.sinks.tables import StoredTable
from spatecast.sources.weather import parse_responses

_KEYS = ["watershed_id", "run_date"]
_ARCHIVE_SCHEMA = """run_date date, watershed_id bigint, date date, forecast_day int, forecast_precip_mm double,
    predicted_wl_m double, water_level_stage string, last_observed date, last_wl_m double, fitted_rows bigint,
    status string"""
_FINGERPRINTS_SCHEMA = "run_date date, stamp string"


def _checksums(df: DataFrame, date_col: Column) -> dict[date, int]:
    """Compute a checksum of each date's rows. Only one row per date is collected to the driver."""
    totals = (
        df.groupBy(date_col)
        .agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38)")))
        .dropna()
    )
    return {day: int(total) for day, total in totals.collect()}


def _input_fingerprints(
    inputs: Inputs, run_days: Sequence[date] | None
) -> dict[date, str]:
    """Fingerprint the forecast inputs of each run date, without parsing text or reading payloads."""
    config_checksums, reading_checksums, weather_checksums = concurrently(
        inputs.spark,
        lambda: _checksums(inputs.watersheds, F.lit(inputs.today)),
        lambda: _checksums(inputs.table("gauge_readings"), run_zone_date("landed_at")),
        lambda: _checksums(
            inputs.table("weather_responses").drop("payload"),
            run_zone_date("fetched_at"),
        ),
    )

    def build_fingerprint(run_day: date) -> str:
        cumulative_checksum = sum(
            total for day, total in reading_checksums.items() if day <= run_day
        )
        return f"{sum(config_checksums.values())} {cumulative_checksum} {weather_checksums.get(run_day)}"

    return {
        day: build_fingerprint(day)
        for day in (weather_checksums if run_days is None else run_days)
    }


def _basin_rain(inputs: Inputs, run_days: Sequence[date]) -> DataFrame:
    # Only the first predicate is pushed down to the file scan.
    predicate = (
        F.col("fetched_at") >= F.lit(get_day_start(min(run_days)))
    ) & run_zone_date("fetched_at").isin(run_days)
    responses = rain.latest_responses(
        parse_responses(inputs.documents("weather_responses").filter(predicate)),
        "run_date",
    )
    return replay.pack_run_key(rain.merged_basin_rain(responses))


def _forecasts_and_rejections(inputs: Inputs, run_days: Sequence[date]) -> DataFrame:
    """Return forecasts, plus one ``status`` row per rejected watershed to overwrite any stored forecast for that date.

    Moments of run-invariant rows are computed once. Each run date adds the moments of its few run-dependent rows.
    """
    arrivals = replay.arrival_sums(
        inputs.table("gauge_readings"), min(run_days), max(run_days)
    )
    sums = materialize_bucketed(arrivals, *DAY_KEYS)
    basin_rain = _basin_rain(inputs, run_days)
    replicated_df = materialize_bucketed(
        replay.replicated_days_as_of_runs(sums, run_days), *DAY_KEYS
    )
    watersheds = replay.pack_run_key(
        replay.replicate_per_run_date(inputs.watersheds, run_days)
    )
    records = replay.records_as_of_runs(sums, replicated_df, run_days)
    windows = horizon.forecast_windows(
        watersheds, records, F.col("watershed_id.run_date")
    )
    readiness_df = materialize(readiness.assess_readiness(windows, basin_rain))
    ready_df = readiness_df.filter("status = 'ok'")

    base_moments = replay.pack_run_key(
        replay.replicate_per_run_date(
            moments.compute_moments(replay.run_invariant_rows(sums)), run_days
        )
    )
    moments_df = base_moments.unionByName(
        moments.compute_moments(replay.run_dependent_rows(replicated_df))
    ).join(ready_df, "watershed_id", "left_semi")
    forecasts = linear.forecast(
        linear.fit_from_moments(spread(moments_df, "watershed_id")), ready_df
    ).drop("scenario")
    run_metadata = readiness_df.select(
        "watershed_id",
        "last_observed",
        F.try_element_at("level_tail", F.lit(-1)).alias("last_wl_m"),
        splits.model_row_count(F.col("observed_days")).alias("fitted_rows"),
        "status",
    )
    return replay.unpack_run_key(join_by_watershed(forecasts, run_metadata, "right"))


def _replay(
    inputs: Inputs, archive: StoredTable, fingerprints: DataFrame, run_days: list[date]
) -> None:
    with short_lived_copies():
        df = _forecasts_and_rejections(inputs, run_days)
        if archive.label is not None:
            existing_keys = (
                archive.read(fingerprints.select("run_date")).select(*_KEYS).distinct()
            )
            stale_keys = existing_keys.join(
                inputs.watersheds, "watershed_id", "left_anti"
            )
            df = df.unionByName(
                stale_keys.withColumn("status", F.lit("not_configured")),
                allowMissingColumns=True,
            )
        archive.upsert(df)


def forecast_archive_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    run_days: Sequence[date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill point-in-time linear forecasts for past run dates, and return the full archive.

    Run dates are the dates on which weather was fetched. By default, only missing dates and those whose inputs have
    changed are computed; ``run_days`` overrides this selection. Rejected watersheds are reported per run date.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    archive = output.table("forecast_archive", _KEYS, _ARCHIVE_SCHEMA, period="month")
    # Written after the archive, so an interrupted run date is recomputed.
    fingerprint_table = output.table(
        "forecast_archive_days", ["run_date"], _FINGERPRINTS_SCHEMA
    )
    processed = dict(fingerprint_table.read().collect()) if run_days is None else {}
    pending = {
        day: fp
        for day, fp in _input_fingerprints(inputs, run_days).items()
        if processed.get(day) != fp
    }
    if pending:
        fingerprints = spark.createDataFrame(
            pa.table({"run_date": list(pending), "stamp": list(pending.values())})
        )
        _replay(inputs, archive, fingerprints, list(pending))
        fingerprint_table.upsert(fingerprints)
    stored_df = archive.read()
    output.report(
        "refused_on_run_days",
        stored_df.filter("status != 'ok'").select("run_date", "watershed_id", "status"),
    )
    return stored_df.filter("status = 'ok'").drop("status")


def forecast_verification(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score archived forecasts against observed levels by forecast day, and write the result.

    Up-to-date forecasts from an existing archive in ``out_dir`` are reused.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    archive = forecast_archive_replay(spark, data_dir, out_dir=output.folder)
    min_date = archive.agg(F.min("date").cast("string")).scalar()
    recent_days = gauge.reported_days(
        inputs.table("gauge_readings").filter(date_sort_key("reading_date") >= min_date)
    )
    scores = replay.verify_forecasts(
        archive, floods.classify_days(recent_days, inputs.watersheds)
    )
    return output.table("forecast_verification").replace(scores)
