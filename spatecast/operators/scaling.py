"""Per-watershed statistics of the training rows: standardisation and correlation.

Spark ML's scaler is global, uses the sample standard deviation and zeroes constant columns. This module uses
each watershed's population standard deviation and gives constant columns a scale of 1.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spatecast.functions.lists import collect_sorted_structs
from spatecast.operators.features import (
    FEATURE_NAMES,
    LEVEL,
    feature_names,
    feature_vector,
)
from spatecast.operators.joins import join_by_watershed
from spatecast.settings import TOLERANCE

_SCALED_COLUMNS = (*FEATURE_NAMES, LEVEL)


def _unpivot_and_group(df: DataFrame, values: Column) -> GroupedData:
    """Unpivot the training rows' ``values`` array and group by watershed and array ``position``.

    Unpivoting needs no shuffle and keeps the aggregate narrow enough for whole-stage codegen.
    """
    train_df = df.filter("split = 'train'")
    unpivoted = train_df.select(
        "watershed_id", "wl_m", F.posexplode(values).alias("position", "value")
    )
    return unpivoted.groupBy("watershed_id", "position")


def fit_scalers(df: DataFrame) -> DataFrame:
    """Fit ``center`` and ``scale`` for each feature and the level, indexed in that order by ``position``."""
    stddev = F.stddev_pop("value")
    return _unpivot_and_group(df, F.array(*_SCALED_COLUMNS)).agg(
        F.get(F.array_append(feature_names(), LEVEL), "position").alias("column_name"),
        F.count("*").alias("train_rows"),
        F.avg("value").alias("center"),
        F.when(stddev < TOLERANCE, 1.0).otherwise(stddev).alias("scale"),
    )


def standardise(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Apply each watershed's scalers to its training and test rows."""
    scaler_arrays = (
        scalers.groupBy("watershed_id")
        .agg(collect_sorted_structs("position", "center", "scale").alias("fit"))
        .select("watershed_id", "fit.center", "fit.scale")
    )
    center, scale = F.col("center"), F.col("scale")
    *features, level = (
        (F.col(name) - center[i]) / scale[i] for i, name in enumerate(_SCALED_COLUMNS)
    )
    return join_by_watershed(df, scaler_arrays).select(
        "watershed_id",
        "date",
        "split",
        F.array(*features).alias("scaled_values"),
        level.alias("scaled_wl"),
    )


def level_correlations(df: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with the level, or null if either is constant."""
    feature_stddev = F.stddev_pop("value")
    level_stddev = F.stddev_pop("wl_m")
    both_vary = F.least(feature_stddev, level_stddev) >= TOLERANCE
    pearson = F.covar_pop("value", "wl_m") / feature_stddev / level_stddev
    return (
        _unpivot_and_group(df, feature_vector())
        .agg(
            F.get(feature_names(), "position").alias("feature"),
            F.count("*").alias("train_rows"),
            F.when(
                both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
            ).alias("correlation"),
        )
        .drop("position")
    )
