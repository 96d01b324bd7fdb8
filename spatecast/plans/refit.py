"""Incrementally refit each watershed's ridge regression without reprocessing its full history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.models import linear, moments, walk_forward
from spatecast.operators.drift import DriftThresholds, drift_report
from spatecast.operators.features import add_features, filter_complete_rows
from spatecast.operators.joins import join_by_watershed
from spatecast.operators.periods import PERIOD_KEYS, period_of
from spatecast.plans.inputs import Inputs
from spatecast.plans.intake import DayStore, ingest_new_readings
from spatecast.runtime import materialize, short_lived_copies, spread
from spatecast.settings import DEFAULT_CUTOFF
from spatecast.sinks.output import Output

CANDIDATE_PENALTIES = (0.1, linear.RIDGE_PENALTY, 10.0, 100.0)


def _period_moments(features: DataFrame) -> DataFrame:
    return moments.compute_moments(
        filter_complete_rows(features).withColumn("period", period_of()), "period"
    )


def _previous_model_struct() -> Column:
    return F.struct("fitted_rows", linear.term_weights().alias("weights")).alias(
        "previous"
    )


class ModelStore:
    """Stores the models, the per-period moments needed to refit them, and the daily sums needed to update those.

    Each batch reads only the store and its own readings. The models are written last, and retrying a complete or
    partial batch under the same ``label`` is idempotent.
    """

    def __init__(self, output: Output):
        self.days = DayStore(output, "model")
        self.moments = output.table("model_moments", PERIOD_KEYS)
        self.models = output.table("linear_models", ["watershed_id"])

    @property
    def label(self) -> str | None:
        return self.models.label

    def start(self, readings: DataFrame, label: str) -> None:
        """Fit models on ``readings`` and overwrite any stored models."""
        with short_lived_copies():
            moments_df = self.moments.replace(
                _period_moments(add_features(self.days.start(readings, label))), label
            )
        models = linear.fit_from_moments(spread(moments_df, "watershed_id"))
        self.models.replace(
            models.select(
                "*", _previous_model_struct(), F.lit(label).alias("fitted_in")
            ),
            label,
        )

    def update(self, readings: DataFrame, label: str) -> None:
        """Recompute moments for the periods affected by ``readings``, and refit those watersheds' models."""
        if self.label == label:
            return
        with short_lived_copies():
            features = add_features(self.days.add(readings, label)).filter(
                "in_affected_period"
            )
            updated_moments = materialize(_period_moments(features))
            self.moments.upsert(updated_moments, label)
            watersheds = updated_moments.select("watershed_id")
            refitted_models = linear.fit_from_moments(
                spread(self.moments.read(watersheds), "watershed_id")
            )
            previous_models = self.models.read(watersheds).select(
                "watershed_id", _previous_model_struct()
            )
            joined_df = join_by_watershed(refitted_models, previous_models, "left")
            self.models.upsert(joined_df.withColumn("fitted_in", F.lit(label)), label)

    def weight_changes(self) -> DataFrame:
        """Return each model term with its current weight and its weight before the last update."""
        previous = F.when(
            F.col("fitted_in") == self.label, F.col("previous")
        ).otherwise(_previous_model_struct())
        models = self.models.read().withColumn(
            "previous_rows", F.zeroifnull(previous["fitted_rows"])
        )
        metadata_cols = "fitted_rows", "fitted_through", "previous_rows"
        return linear.explode_model_terms(
            models, *metadata_cols, previous_weight=previous["weights"]
        )


def refresh_models(
    inputs: Inputs, output: Output, landed_before: datetime | None = None
) -> ModelStore:
    """Update the stored models with readings that have not been ingested yet."""
    store = ModelStore(output)
    ingest_new_readings(inputs, output, "model_files_taken", store, landed_before)
    return store


def incremental_model_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None
) -> DataFrame:
    """Store the linear models as of ``cutoff``, update them with later readings, and return the weight changes."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    refresh_models(inputs, output, landed_before=cutoff)
    return refresh_models(inputs, output).weight_changes()


def walk_forward_skill(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    out_dir: str | None = None
) -> DataFrame:
    """Run walk-forward validation for each ridge penalty, scoring every year with a model fitted on prior years.

    Shares the moments in ``out_dir`` with ``incremental_model_refit``, and reads only unprocessed readings.
    """
    store = refresh_models(Inputs(spark, data_dir), Output(spark, out_dir))
    return walk_forward.score_periods(
        spread(store.moments.read(), "watershed_id"), penalties
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: DriftThresholds = DriftThresholds(),
    out_dir: str | None = None
) -> DataFrame:
    """Flag drift by comparing each year's features and water level with the scaler fitted on prior years.

    Shares the moments in ``out_dir`` with ``incremental_model_refit``, and reads only unprocessed readings.
    """
    store = refresh_models(Inputs(spark, data_dir), Output(spark, out_dir))
    return drift_report(
        moments.explode_column_moments(store.moments.read(), "period"), limits
    )
