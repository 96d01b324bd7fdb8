"""Global ordering and running totals without moving the table to a single partition.

``repartitionByRange`` recomputes all columns for sampling and resamples on every action.
Here sampling reads only the keys, and the range boundaries are literals in the plan, so range
assignment is deterministic across jobs and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spatecast.functions.naming import let, unique_column_name
from spatecast.runtime import task_count

_SAMPLES_PER_RANGE = 50


def random_tiebreaker() -> Column:
    """Return a tiebreaker that distinguishes identical rows. Materialise it before use, as a retry may change it."""
    return F.xxhash64(F.monotonically_increasing_id(), F.lit("lot"))


def _sample_range_bounds(
    df: DataFrame, keys: Sequence[str], weight: Column, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` candidate boundaries, half uniformly and half in proportion to weight.

    Rows are sampled independently. A limit would make each partition send ``sample_size`` rows to a single task.
    """
    weighted = df.select(
        F.struct(*keys).alias("key"),
        F.abs(F.zeroifnull(weight)).cast("double").alias("weight"),
    )
    row_count, total_weight = weighted.agg(F.count("*"), F.sum("weight")).first()
    probability = (1 / max(row_count, 1) + F.col("weight") / (total_weight or 1)) / 2
    sampled = weighted.filter(F.rand(0) < sample_size * probability)
    return sampled.select(
        F.struct("key", random_tiebreaker().alias("tie")).alias("place")
    )


def range_number(
    df: DataFrame, keys: Sequence[str], tiebreaker: Column, weight: Column | int = 1
) -> Column:
    """Assign each row to one of ``task_count`` ranges, ordered by ``keys`` and ``tiebreaker`` with nulls first.

    No range has much more than twice its share of the rows or total ``weight``. ``tiebreaker`` is a 64-bit row hash
    that spreads a hot key over several ranges. It is uniformly distributed, so the sample need not compute it.
    """
    num_ranges = task_count(df.sparkSession)
    sample = _sample_range_bounds(
        df, keys, F.lit(weight), num_ranges * _SAMPLES_PER_RANGE
    )
    sample = sample.repartition(1).sortWithinPartitions("place")
    candidates = [row[0] for row in sample.select(F.to_json("place")).collect()]
    json_bounds = [
        candidates[len(candidates) * i // num_ranges]
        for i in range(1, num_ranges)
        if candidates
    ]
    boundaries = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"), ArrayType(sample.schema["place"].dataType)
    )
    steps = F.lit([2**power for power in reversed(range(num_ranges.bit_length()))])

    def binary_search(sort_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(
        F.struct(F.struct(*keys).alias("key"), tiebreaker.alias("tie")), binary_search
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    keys: Sequence[str],
    tiebreaker: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over preceding rows, grouped by the non-null ``within`` columns.

    Each range is summed in its own task, then offset by the totals of the preceding ranges.
    ``df`` is scanned four times, so it should be materialised. Its other columns are shuffled once.
    """
    range_col, offset_col, sum_col = (
        unique_column_name(df, base)
        for base in ("range_number", "earlier_ranges", "in_range")
    )
    ranged = df.withColumn(
        range_col, range_number(df, [*within, *keys], tiebreaker, weight)
    )
    num_partitions = task_count(df.sparkSession)

    def preceding_window(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    # One row per range, plus one wherever ``within`` changes.
    range_totals = ranged.groupBy(range_col, *within).agg(
        F.sum(weight).alias(offset_col)
    )
    offsets = range_totals.withColumn(
        offset_col, F.sum(offset_col).over(preceding_window(within, range_col))
    )
    local_sum = F.sum(weight).over(
        preceding_window([range_col, *within], *keys, tiebreaker)
    )
    summed = ranged.repartitionById(num_partitions, range_col).withColumn(
        sum_col, local_sum
    )
    joined = summed.join(
        offsets.repartitionById(num_partitions, range_col), [range_col, *within]
    )
    return joined.withColumn(
        name, F.zeroifnull(offset_col) + F.zeroifnull(sum_col)
    ).drop(range_col, offset_col, sum_col)
