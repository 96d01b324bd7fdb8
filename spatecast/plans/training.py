"""Jobs that train models and evaluate them on each watershed's holdout set."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.models import boosted, forest, linear, pooled, recurrent
from spatecast.models.boosted import BoostingSettings
from spatecast.models.forest import ForestSettings
from spatecast.models.groups import explode_holdout
from spatecast.models.pooled import PooledSettings
from spatecast.models.recurrent import NetworkSettings
from spatecast.operators import charts, floods, gauge, metrics, splits
from spatecast.plans import exports
from spatecast.plans.inputs import Inputs
from spatecast.runtime import concurrently, materialize
from spatecast.settings import SEQUENCE_STEPS
from spatecast.sinks.output import Output


class Evaluation(NamedTuple):
    """Persisted evaluation results for the random forest, LSTM and GRU."""

    predictions: DataFrame
    metrics: DataFrame
    importances: DataFrame


def benchmark_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the three naive baselines used to benchmark the trained models."""
    return metrics.error_metrics(
        metrics.benchmark_predictions(Inputs(spark, data_dir).model_rows), "algorithm"
    )


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each watershed's ridge regression on all its model rows and return the model terms."""
    return linear.explode_model_terms(
        linear.fit_models(splits.without_holdout(Inputs(spark, data_dir).model_rows))
    )


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead holdout predictions from a ridge regression fitted on the earlier rows."""
    return explode_holdout(linear.fit_models(Inputs(spark, data_dir).model_rows))


def linear_sequence_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a ridge regression on the flattened 14-step sequences."""
    return linear.sequence_holdout(Inputs(spark, data_dir).model_rows)


def hindcast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's error by lead time, using recursive forecasts from every holdout day."""
    return linear.hindcast_skill(linear.fit_models(Inputs(spark, data_dir).model_rows))


def model_score_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's four holdout metrics with their dashboard text."""
    return metrics.score_cards(
        metrics.error_metrics(linear_holdout_predictions(spark, data_dir))
    )


def holdout_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed vs. predicted holdout levels for both linear models, with the range of the 1:1 line."""
    return charts.scatter_points(
        linear.predict_both_holdouts(Inputs(spark, data_dir).model_rows)
    )


def holdout_stage_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood stage confusion matrix on the holdout set, showing missed floods and false alarms."""
    return floods.stage_confusion(
        linear_holdout_predictions(spark, data_dir), Inputs(spark, data_dir).watersheds
    )


def forest_holdout_predictions(
    spark: SparkSession, data_dir: str, *, forests: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return holdout predictions from one random forest per watershed."""
    model_rows = Inputs(spark, data_dir).share("gauge_days").model_rows
    return forest.holdout(forest.grow_forests(model_rows, forests, keep_trees=False))


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    forests: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ranked feature importances of each watershed's forest and export one CSV per watershed."""
    output = Output(spark, out_dir).checked()
    shards = forest.grow_forests(
        Inputs(spark, data_dir).share("gauge_days").model_rows,
        forests,
        keep_trees=False,
    )
    importances = output.table("feature_importances").replace(
        forest.importances(shards)
    )
    exports.feature_importances(output, importances)
    return importances


def store_forests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    forests: ForestSettings = ForestSettings(),
    landed_before: datetime | None = None,
) -> DataFrame:
    """Fit each watershed's forest on all its model rows and save it.

    If ``landed_before`` is set, the training rows are built only from readings that landed before that timestamp.
    """
    data = Inputs(spark, data_dir)
    if landed_before:
        data.gauge_days = gauge.reported_days(
            data.table("gauge_readings").filter(F.col("landed_at") < landed_before)
        )
    training_rows = splits.without_holdout(data.share("gauge_days").model_rows)
    return (
        Output(spark, out_dir)
        .table("forests")
        .replace(forest.fit_models(training_rows, forests))
        .drop("nodes")
    )


def score_stored_forests(
    spark: SparkSession, data_dir: str, *, out_dir: str
) -> DataFrame:
    """Write a prediction for every complete feature row using the forests saved in ``out_dir``, without retraining."""
    output = Output(spark, out_dir)
    predictions = forest.score(
        output.table("forests").read(), Inputs(spark, data_dir).model_rows
    )
    return output.table("forest_scores").replace(predictions)


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    forests: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save the forests, then score each watershed's history with the saved models."""
    out_dir = Output(spark, out_dir).folder
    store_forests(spark, data_dir, out_dir=out_dir, forests=forests)
    return score_stored_forests(spark, data_dir, out_dir=out_dir)


def lstm_holdout_predictions(
    spark: SparkSession, data_dir: str, *, networks: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Return holdout predictions from one LSTM per watershed, with early stopping on the trailing validation split."""
    return recurrent.holdout(
        Inputs(spark, data_dir).share("gauge_days").model_rows, networks, ["lstm"]
    ).drop("model")


def gru_holdout_predictions(
    spark: SparkSession, data_dir: str, *, networks: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Return holdout predictions from one GRU per watershed, with early stopping on the trailing validation split."""
    return recurrent.holdout(
        Inputs(spark, data_dir).share("gauge_days").model_rows, networks, ["gru"]
    ).drop("model")


def boosted_sequence_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return holdout predictions from gradient-boosted trees trained on each watershed's sequences."""
    return boosted.holdout(Inputs(spark, data_dir).model_rows, boosting)


def pooled_forest_holdout(
    spark: SparkSession, data_dir: str, *, pooling: PooledSettings = PooledSettings()
) -> DataFrame:
    """Return holdout predictions from one pooled forest, which also covers watersheds with too little history."""
    return pooled.holdout(Inputs(spark, data_dir).model_rows, pooling)


def score_models(
    rows: DataFrame, forests: ForestSettings, networks: NetworkSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the union of the forest, LSTM and GRU holdout predictions, and the forest's feature importances."""
    rows = splits.filter_watersheds_with_sequences(rows)
    shards, network_predictions = concurrently(
        rows.sparkSession,
        partial(materialize, forest.grow_forests(rows, forests, keep_trees=False)),
        partial(materialize, recurrent.holdout(rows, networks)),
    )
    all_predictions = (
        forest.holdout(shards)
        .withColumn("model", F.lit(exports.MAIN_MODEL))
        .unionByName(network_predictions, allowMissingColumns=True)
        .withColumn("algorithm", exports.algorithm())
    )
    return all_predictions, forest.importances(shards)


def evaluate(
    rows: DataFrame, output: Output, forests: ForestSettings, networks: NetworkSettings
) -> Evaluation:
    """Evaluate the forest, LSTM and GRU on the holdout set and write the four evaluation files per watershed."""
    spark = rows.sparkSession
    all_predictions, ranked_features = score_models(rows, forests, networks)
    predictions, importances = concurrently(
        spark,
        lambda: output.table("test_predictions").replace(all_predictions),
        lambda: output.table("feature_importances").replace(ranked_features),
    )
    scores = output.table("model_metrics").replace(
        metrics.error_metrics(predictions, "algorithm")
    )
    concurrently(
        spark,
        lambda: exports.model_metrics(output, scores),
        lambda: exports.holdout_predictions(output, predictions),
        lambda: exports.feature_importances(output, importances),
        lambda: exports.feature_list(output, importances),
    )
    return Evaluation(predictions, scores, importances)


def train_evaluate_models(
    spark: SparkSession,
    data_dir: str,
    *,
    forests: ForestSettings = ForestSettings(),
    networks: NetworkSettings = NetworkSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate a forest, an LSTM and a GRU per watershed, and report watersheds with too little history."""
    data = Inputs(spark, data_dir).share("gauge_days")
    output = Output(spark, out_dir).checked()
    too_short = splits.period_summary(data.gauge_days).filter(
        f"train_rows < {SEQUENCE_STEPS}"
    )
    output.report(
        "watersheds_too_short_to_train",
        too_short.select("watershed_id", "observed_days", "train_rows"),
    )
    return evaluate(
        data.share("model_rows").model_rows, output, forests, networks
    ).metrics
