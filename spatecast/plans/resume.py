"""A resumable forecast run that can be interrupted at any point.

Watersheds are published in batches (waves). Each wave writes its forecast rows before recording its
watersheds in the ledger, so the ledger never lists incomplete output. Partial output from an interrupted
wave is overwritten when its watersheds are published again.
"""

import math
from datetime import datetime
from itertools import islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.models import linear
from spatecast.operators import features, gauge, splits
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.scenarios import BASELINE
from spatecast.plans.inputs import Inputs
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sinks.output import Output

_FORECAST_SCHEMA = """watershed_id bigint, scenario string, date date, forecast_day int, forecast_precip_mm double,
    predicted_wl_m double, water_level_stage string"""


class ResumableRun:
    """Persisted state of the run for one ``run_at`` timestamp. Each attempt relies only on this state."""

    def __init__(self, data: Inputs, output: Output):
        self.data = data
        run_id = f"run_{int(data.run_at.timestamp())}"
        self.gauge_days, self.assessed = (
            output.table(f"{run_id}/{name}") for name in ("gauge_days", "assessed")
        )
        self.forecast = output.table(
            f"{run_id}/forecast", ["watershed_id"], _FORECAST_SCHEMA
        )
        self.ledger = output.table(
            f"{run_id}/ledger",
            ["watershed_id"],
            "watershed_id bigint, status string, attempt int",
        )

    def attempt(self, waves: int = 1, stop_after: int | None = None) -> int:
        """Publish the pending watersheds in up to ``waves`` waves and return the number of waves published."""
        if self.ledger.label is None:
            self._begin()
        attempt_number = int(self.ledger.label.partition("-")[0]) + 1
        pending = self.assessed.read().join(
            self.ledger.read(), "watershed_id", "left_anti"
        )
        # Split on ranges of the watershed ID hash so that waves are similar in size.
        id_hash = F.hash("watershed_id")
        quantiles = [(wave + 1) / waves for wave in range(waves)]
        (upper_bounds,) = pending.agg(F.percentile_approx(id_hash, quantiles)).first()
        hash_ranges = list(
            islice(pairwise([-math.inf, *sorted(set(upper_bounds or []))]), stop_after)
        )
        for wave, (lower, upper) in enumerate(hash_ranges):
            watersheds = pending.filter((id_hash > lower) & (id_hash <= upper))
            self.forecast.upsert(self._forecast(watersheds))
            completed = watersheds.select(
                "watershed_id", "status", F.lit(attempt_number).alias("attempt")
            )
            self.ledger.upsert(completed, label=f"{attempt_number}-{wave}")
        return len(hash_ranges)

    def summary(self) -> DataFrame:
        """Return each completed or rejected watershed with its published row count and peak baseline level."""
        baseline_level = F.when(F.col("scenario") == BASELINE, F.col("predicted_wl_m"))
        forecast_stats = (
            self.forecast.read()
            .groupBy("watershed_id")
            .agg(
                F.count("*").alias("published_rows"),
                F.max(baseline_level).alias("peak_wl_m"),
            )
        )
        entries = join_by_watershed(self.ledger.read(), forecast_stats, "left").fillna(
            {"published_rows": 0}
        )
        return entries.select(
            "watershed_id", "status", "published_rows", "peak_wl_m", "attempt"
        )

    def _begin(self) -> None:
        """Snapshot the cleaned inputs for all attempts to share, and record rejected watersheds in the ledger."""
        self.data.gauge_days = self.gauge_days.replace(self.data.gauge_days)
        rejected = self.assessed.replace(self.data.assessed).filter("status != 'ok'")
        self.ledger.replace(
            rejected.selectExpr("watershed_id", "status", "int(NULL) AS attempt"),
            label="0",
        )

    def _forecast(self, watersheds: DataFrame) -> DataFrame:
        observed_days = gauge.observed_days(
            self.gauge_days.read(matching=watersheds.select("watershed_id"))
        )
        training_rows = splits.without_holdout(
            splits.model_rows(features.add_features(observed_days))
        )
        return linear.forecast(
            linear.fit_models(training_rows), watersheds, self.data.scenarios
        )


def publish_forecast_in_waves(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    waves: int = 8,
) -> DataFrame:
    """Publish the linear scenario forecast, resuming any earlier attempt with the same ``run_at``."""
    run = ResumableRun(Inputs(spark, data_dir, run_at), Output(spark, out_dir))
    run.attempt(waves)
    return run.summary()


def forecast_run_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop publishing the forecast halfway, then resume from persisted state only."""
    output = Output(spark, out_dir)
    ResumableRun(Inputs(spark, data_dir, run_at), output).attempt(waves=2, stop_after=1)
    return publish_forecast_in_waves(
        spark, data_dir, out_dir=output.folder, run_at=run_at, waves=1
    )
