"""Group and partition model rows by watershed for training, and convert the results back to rows.

There is one model row per day, so the date range bounds the group size regardless of data skew: under 2 MB
for a twenty-year record and 60 MB for the longest possible one.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spatecast.operators.features import feature_vector
from spatecast.operators.splits import validation_count
from spatecast.runtime import task_count
from spatecast.settings import SEQUENCE_STEPS, TOLERANCE

HOLDOUT_SCHEMA = "test_days array<int>, test_levels array<double>, test_rain array<double>, estimates array<double>"

_QUANTIZATION_STEP = 2.0**-32
_TRAINING_TASKS_PER_CORE = 8
# About 10 MB, which takes from a few seconds to a minute to train on.
_TRAINING_ROWS_PER_TASK = 32_000


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to the nearest multiple of ``_QUANTIZATION_STEP``.

    The last bit of a daily mean depends on the order in which Spark summed the readings. Quantizing removes
    that noise, so training is reproducible and sums of the quantized values are independent of order.
    """
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a two-dimensional array."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_column), -1)
    )


def sliding_windows(rows: np.ndarray) -> np.ndarray:
    """Return a sliding window view of the rows, with shape (sequences, steps, features)."""
    return sliding_window_view(rows, SEQUENCE_STEPS, axis=0).swapaxes(1, 2)


class Scaler(NamedTuple):
    """Standard scaler using the mean and population standard deviation. Constant columns have a scale of 1."""

    center: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Scaler":
        # Subtract the first row so that constant columns become exactly zero.
        shifted = values - values[0]
        std = shifted.std(axis=0)
        return cls(
            values[0] + shifted.mean(axis=0), np.where(std < TOLERANCE, 1.0, std)
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        return (values - self.center) / self.scale

    def undo(self, values: np.ndarray) -> np.ndarray:
        return values * self.scale + self.center


class Record(NamedTuple):
    """One watershed's model rows in date order. Dates are stored as days since 1970-01-01."""

    days: np.ndarray
    levels: np.ndarray
    rain: np.ndarray
    features: np.ndarray
    train_rows: int
    validation_rows: int

    @classmethod
    def of(cls, group: pa.Table) -> "Record":
        rows = group.sort_by("day")
        days, levels, rain = (
            rows[name].to_numpy() for name in ("day", "wl_m", "precip_mm")
        )
        return cls(
            days,
            levels,
            rain,
            to_matrix(rows["features"]),
            **first_row(rows, "train_rows", "validation_rows"),
        )

    @property
    def train(self) -> slice:
        return slice(self.train_rows)

    @property
    def test(self) -> slice:
        return slice(self.train_rows, None)

    @property
    def sequence_targets(self) -> np.ndarray:
        """The water level at the end of each training sequence."""
        return self.levels[SEQUENCE_STEPS - 1 : self.train_rows]

    @property
    def test_sequences(self) -> np.ndarray:
        """The sequence ending at each test row. Its earlier steps may be training rows."""
        return sliding_windows(self.features)[len(self.sequence_targets) :]

    def holdout(self, predictions: np.ndarray | None) -> dict:
        """Build the ``HOLDOUT_SCHEMA`` columns from one prediction per test row."""
        days = self.days[self.test]
        levels = self.levels[self.test]
        rain = self.rain[self.test]
        return {
            "test_days": days,
            "test_levels": levels,
            "test_rain": rain,
            "estimates": predictions,
        }


def select_record_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed to build a ``Record``, plus ``extra_columns``."""
    return df.select(
        "watershed_id",
        "wl_m",
        "precip_mm",
        "train_rows",
        F.unix_date("date").alias("day"),
        feature_vector().alias("features"),
        validation_count(F.col("train_rows")).alias("validation_rows"),
        *extra_columns,
    )


def replicate_per_model(df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Replicate the rows for each model, named in the ``model`` column, so that models train in separate tasks."""
    return df.withColumn("model", F.explode(F.lit(list(model_names))))


def balance_partitions(
    df: DataFrame, replica_offset: Column | None = None
) -> DataFrame:
    """Repartition groups for expensive training, balancing row counts and scheduling the longest records first.

    Records of equal length share a range of partitions and are assigned within it by hash. If a record is replicated
    across groups, ``replica_offset`` spaces the replicas evenly from 0 to 1. The date range bounds the number of
    distinct lengths, and counting them does not require computing features. Larger inputs get more tasks rather
    than longer ones, because stragglers leave cores idle.
    """
    spark = df.sparkSession
    lengths = (
        df.groupBy("train_rows")
        .count()
        .toArrow()
        .sort_by([("train_rows", "descending")])
    )
    row_counts = lengths["count"].to_numpy()
    num_partitions = max(
        task_count(spark, _TRAINING_TASKS_PER_CORE),
        int(row_counts.sum()) // _TRAINING_ROWS_PER_TASK,
    )
    widths = row_counts * num_partitions / max(row_counts.sum(), 1)
    partition_ranges = pa.table(
        {
            "train_rows": lengths["train_rows"],
            "first": widths.cumsum() - widths,
            "width": widths,
        }
    )
    hash_fraction = F.pmod(
        F.hash("watershed_id") / 2**32
        + (0 if replica_offset is None else replica_offset),
        F.lit(1),
    )
    partition_id = F.least(
        F.col("first") + hash_fraction * F.col("width"), F.lit(num_partitions - 1)
    ).cast("int")
    assigned = df.join(
        F.broadcast(spark.createDataFrame(partition_ranges)), "train_rows"
    ).withColumn("task", partition_id)
    return assigned.drop("first", "width").repartitionById(num_partitions, "task")


def group_by_watershed(df: DataFrame, *keys: str) -> GroupedData:
    """Group by watershed and ``keys``, plus ``task`` if present to keep the partitioning from ``balance_partitions``."""
    return df.groupBy(*({"task"} & set(df.columns)), "watershed_id", *keys)


def first_row(group: pa.Table, *columns: str) -> dict:
    """Return the first row's values for ``columns``, which are assumed constant within the group."""
    return {name: group[name][0].as_py() for name in columns}


def reduce_groups(
    df: DataFrame, reduce_fn: Callable[..., dict], schema: str, *keys: str
) -> DataFrame:
    """Call ``reduce_fn(group, **keys)`` once per watershed and ``keys``. Each call returns one row of ``schema``."""
    result_schema = StructType(
        [*df.select("watershed_id", *keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def reduce_group(group: pa.Table) -> pa.Table:
        reduced = reduce_fn(group, **first_row(group, *keys))
        return pa.Table.from_pylist(
            [first_row(group, "watershed_id", *keys) | reduced], arrow_schema
        )

    return group_by_watershed(df, *keys).applyInArrow(reduce_group, result_schema)


def fit_groups(
    df: DataFrame, fit_fn: Callable[..., dict], schema: str, *keys: str
) -> DataFrame:
    """Call ``fit_fn(record, **keys)`` once per watershed and ``keys``. Each call returns one row of ``schema``."""
    return reduce_groups(
        df,
        lambda group, **key_values: fit_fn(Record.of(group), **key_values),
        schema,
        *keys,
    )


def explode_holdout(fitted: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the holdout arrays into one row per test day."""
    return fitted.select(
        "*", F.posexplode("test_days").alias("position", "day")
    ).select(
        "watershed_id",
        F.date_from_unix_date("day").alias("date"),
        F.get("test_levels", "position").alias("wl_m"),
        F.get("test_rain", "position").alias("precip_mm"),
        F.get("estimates", "position").alias("predicted_wl_m"),
        *extra_columns,
    )
