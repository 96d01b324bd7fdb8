"""Chronological training, validation and test splits that prevent leakage from future data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.windows import oldest_first, whole_record
from spatecast.operators.features import MAX_LOOKBACK, feature_vector
from spatecast.settings import SEQUENCE_STEPS

TEST_PERCENT = 20
VALIDATION_PERCENT = 15
MIN_SEQUENCES_TO_VALIDATE = 40

_WARMUP_ROWS = SEQUENCE_STEPS - 1


def model_row_count(observed_days: Column) -> Column:
    """Return the number of days with complete features, which excludes the initial lookback period."""
    return F.greatest(observed_days - MAX_LOOKBACK, F.lit(0))


def train_row_count(row_count: Column) -> Column:
    """Return the number of training rows. The test set size is rounded up."""
    return F.floor(row_count * (100 - TEST_PERCENT) / 100)


def sequence_count(row_count: Column) -> Column:
    """Return the number of full sliding-window sequences in ``row_count`` consecutive rows."""
    return F.greatest(row_count - _WARMUP_ROWS, F.lit(0))


def validation_count(train_rows: Column) -> Column:
    """Return the number of trailing training sequences held out for early stopping."""
    sequences = sequence_count(train_rows)
    return F.when(
        sequences >= MIN_SEQUENCES_TO_VALIDATE,
        F.floor(sequences * VALIDATION_PERCENT / 100),
    ).otherwise(0)


def model_rows(features: DataFrame) -> DataFrame:
    """Return complete feature rows with ``row_pos``, ``split``, and per-watershed ``row_count`` and ``train_rows``."""
    numbered_df = features.withColumns(
        {
            "row_pos": F.row_number().over(oldest_first()).cast("bigint")
            - (MAX_LOOKBACK + 1),
            "row_count": model_row_count(F.count("*").over(whole_record())),
        }
    )
    train_rows = train_row_count(F.col("row_count"))
    split = F.when(F.col("row_pos") < train_rows, "train").otherwise("test")
    return numbered_df.filter("row_pos >= 0").withColumns(
        {"train_rows": train_rows, "split": split}
    )


def without_holdout(df: DataFrame) -> DataFrame:
    """Assign every model row to the training split, for the refit before a forecast."""
    return df.withColumns({"train_rows": F.col("row_count"), "split": F.lit("train")})


def filter_watersheds_with_sequences(df: DataFrame) -> DataFrame:
    """Keep the model rows of watersheds that have at least one training sequence."""
    return df.filter(F.col("train_rows") >= SEQUENCE_STEPS)


def sequence_role() -> Column:
    """Label the sequence ending at each model row as ``fit``, ``validation`` or ``test``."""
    position = F.col("row_pos")
    train_rows = F.col("train_rows")
    return (
        F.when(position >= train_rows, "test")
        .when(position >= train_rows - validation_count(train_rows), "validation")
        .otherwise("fit")
    )


def sequence_windows(
    df: DataFrame, *extra_cols: str, vector: Column | None = None
) -> DataFrame:
    """Build a sliding window of vectors, oldest first, ending at each model row with enough history.

    ``vector`` defaults to the row's feature vector.
    """
    vector = feature_vector() if vector is None else vector
    window = oldest_first()
    position = F.col("row_pos")
    role = sequence_role()
    steps = (
        F.lag("vector", offset).over(window)
        for offset in reversed(range(SEQUENCE_STEPS))
    )
    return (
        df.select(
            "watershed_id",
            "date",
            "wl_m",
            "row_pos",
            role.alias("role"),
            vector.alias("vector"),
            *extra_cols
        )
        .withColumns(
            {
                "start_date": F.lag("date", _WARMUP_ROWS).over(window),
                "feature_steps": F.array(*steps),
            }
        )
        .filter(position >= _WARMUP_ROWS)
        .select(
            "watershed_id",
            "date",
            "start_date",
            "role",
            "wl_m",
            "feature_steps",
            *extra_cols
        )
    )


def period_summary(daily_df: DataFrame) -> DataFrame:
    """Summarise date ranges and sizes of each watershed's history and its training, validation and test splits.

    The splits are derived from counts of observed days, so no features are computed.
    """
    numbered_df = daily_df.withColumns(
        {
            "row_pos": F.when(
                F.isnotnull("wl_m"),
                F.count("wl_m").over(oldest_first()) - (MAX_LOOKBACK + 1),
            ),
            "first_test_pos": train_row_count(
                model_row_count(F.count("wl_m").over(whole_record()))
            ),
        }
    )
    position = F.col("row_pos")
    first_test_pos = F.col("first_test_pos")
    train_date = F.when((position >= 0) & (position < first_test_pos), F.col("date"))
    test_date = F.when(position >= first_test_pos, F.col("date"))
    validation_size = validation_count(F.count(train_date))
    return numbered_df.groupBy("watershed_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.datediff(F.max("date"), F.min("date")) + 1)
        .cast("bigint")
        .alias("daily_rows"),
        F.count("wl_m").alias("observed_days"),
        F.count(train_date).alias("train_rows"),
        F.count(test_date).alias("test_rows"),
        F.min(train_date).alias("train_start"),
        F.max(train_date).alias("train_end"),
        F.min(test_date).alias("test_start"),
        F.max(test_date).alias("test_end"),
        (sequence_count(F.count(train_date)) - validation_size).alias("fit_sequences"),
        validation_size.alias("validation_sequences"),
    )
