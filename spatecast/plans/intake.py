"""Shared helpers for jobs that incrementally update a stored result from new gauge readings."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatecast.operators.merging import (
    DAY_KEYS,
    DAY_SUMS_SCHEMA,
    merge_day_sums,
    day_sums,
    observed_from_sums,
)
from spatecast.operators.periods import (
    PERIOD_KEYS,
    period_summaries,
    find_affected_periods,
)
from spatecast.plans.inputs import Inputs
from spatecast.runtime import materialize, materialize_bucketed, short_lived_copies
from spatecast.sinks.output import Output
from spatecast.sources import arrivals
from spatecast.sources.tables import table_path

_REBUILD_SUFFIX = "-anew"


class IncrementalStore(Protocol):
    """An incrementally updated result. Retrying a complete or partial batch under the same label is idempotent."""

    @property
    def label(self) -> str | None:
        """The label of the last completed batch."""

    def start(self, readings: DataFrame, label: str) -> None:
        """Rebuild the result from these readings only."""

    def update(self, readings: DataFrame, label: str) -> None:
        """Merge new readings into the existing result."""


class DayStore:
    """Stores period summaries and daily gauge sums, which are used in place of already ingested readings."""

    def __init__(self, output: Output, name: str):
        self.sums = output.table(f"{name}_day_sums", DAY_KEYS, DAY_SUMS_SCHEMA)
        self.periods = output.table(f"{name}_periods", PERIOD_KEYS)

    def start(self, readings: DataFrame, label: str) -> DataFrame:
        """Overwrite the stored aggregates, and return all observed days."""
        sums = materialize_bucketed(day_sums(readings), *DAY_KEYS)
        self.sums.replace(sums, label)
        self.periods.replace(period_summaries(observed_from_sums(sums)), label)
        return observed_from_sums(sums)

    def add(self, readings: DataFrame, label: str) -> DataFrame:
        """Merge new readings, and return the observed days needed to recompute the affected results.

        Returns the days of periods whose features may change (``in_affected_period``), plus the preceding lookback
        days. ``is_changed`` flags days with new readings. Daily sums for other periods are not read.
        """
        new_sums = materialize(day_sums(readings))
        changed_keys = new_sums.select(*DAY_KEYS)
        self.sums.upsert(merge_day_sums(new_sums, self.sums.read(changed_keys)), label)

        periods = materialize(
            find_affected_periods(
                changed_keys, self.periods.read(changed_keys.select("watershed_id"))
            )
        )
        affected_keys, lookback_keys = (
            periods.filter(F.col("is_affected") == flag).select(*PERIOD_KEYS)
            for flag in (True, False)
        )
        affected_df = observed_from_sums(
            self.sums.read(affected_keys.toDF(*DAY_KEYS), whole_periods=True)
        )
        affected_df = affected_df.join(
            changed_keys.withColumn("is_changed", F.lit(True)), DAY_KEYS, "left"
        )
        lookback_df = self.periods.read(lookback_keys).select(
            "watershed_id", F.inline("tail")
        )
        daily_df = affected_df.withColumn(
            "in_affected_period", F.lit(True)
        ).unionByName(lookback_df, allowMissingColumns=True)
        daily_df = materialize_bucketed(daily_df.fillna(False), *DAY_KEYS)
        self.periods.upsert(
            period_summaries(daily_df.filter("in_affected_period")), label
        )
        return daily_df


def ingest_new_readings(
    inputs: Inputs,
    output: Output,
    name: str,
    store: IncrementalStore,
    landed_before: datetime | None,
) -> None:
    """Ingest unprocessed readings into ``store``, tracking files in the ledger table ``name``.

    The ledger acts as a write-ahead log, so an interrupted batch is retried without double counting.
    If a previously ingested file was modified or deleted, the store is fully rebuilt.
    """
    ledger = output.table(name, schema=arrivals.LEDGER_SCHEMA)
    # List files before reading the table, so a file that arrives in between is deferred to the next batch.
    files = arrivals.list_files(
        inputs.spark, table_path(inputs.data_dir, "gauge_readings")
    )
    readings = inputs.table("gauge_readings")
    last_label = ledger.label

    def process_batch(label: str) -> None:
        ingest_fn = store.start if label.endswith(_REBUILD_SUFFIX) else store.update
        ingest_fn(arrivals.filter_latest_ingestion(readings, ledger.read()), label)

    with short_lived_copies():
        is_rebuild = (
            last_label is None
            or not ledger.read().join(files, "file", "left_anti").isEmpty()
        )
        if not is_rebuild and store.label != last_label:
            process_batch(last_label)
        plan_df = arrivals.plan_ingestion(
            files,
            ledger.read().limit(0) if is_rebuild else ledger.read(),
            landed_before,
        )
        if is_rebuild or not plan_df.filter("since < until").isEmpty():
            label = str(int((last_label or "0").removesuffix(_REBUILD_SUFFIX)) + 1) + (
                _REBUILD_SUFFIX if is_rebuild else ""
            )
            ledger.replace(plan_df, label)
            process_batch(label)
