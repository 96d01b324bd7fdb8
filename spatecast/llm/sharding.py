"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Packing is sequential, but it only needs a histogram of the group sizes. That histogram is small: n distinct sizes
sum to at least n(n - 1)/2, so even 100 TB yields at most 15 million entries. A single task streams it through the
tree of bins and maps rank ranges to bins. Spark then ranks the groups and joins them to those ranges. At any scale,
the result is identical to packing the groups one at a time.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.naming import unique_column_name
from spatecast.llm.best_fit import (
    Histogram,
    BinAssignment,
    best_fit_decreasing,
    fill_evenly,
)
from spatecast.llm.columns import content_digest
from spatecast.llm.tasks import Record, map_records
from spatecast.operators.ordering import random_tiebreaker, with_running_total
from spatecast.runtime import materialize, short_lived_copies, spread

# The range join uses buckets of 2**_RANGE_BITS ranks. A group is compared only with ranges that overlap its bucket.
_RANGE_BITS = 6


def _group_key(group_column: str) -> Column:
    return content_digest(F.to_json(F.array(group_column)))


def _group_sizes(df: DataFrame, group_column: str, size_column: str) -> DataFrame:
    sizes_df = df.select(
        _group_key(group_column),
        F.greatest(F.col(size_column).cast("bigint"), F.lit(0)),
    ).toDF("item", "size")
    return materialize(sizes_df.groupBy("item").agg(F.sum("size").alias("size")))


def _assign_bins(
    groups_df: DataFrame, pack: Callable[[Histogram], Iterator[BinAssignment]]
) -> DataFrame:
    """Return each ``item`` with its assigned ``bin``."""

    def pack_histogram(sizes: Iterator[Record]) -> Iterator[Record]:
        return (
            assignment._asdict()
            for assignment in pack((entry["size"], entry["count"]) for entry in sizes)
        )

    histogram_df = (
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    ranges_df = spread(
        map_records(
            histogram_df, pack_histogram, "first bigint, count bigint, bin bigint"
        ),
        "first",
    )
    rank = F.col("rank")
    first = F.col("first")
    last = F.col("first") + F.col("count") - 1
    buckets = F.sequence(*(F.shiftright(bound, _RANGE_BITS) for bound in (first, last)))
    keyed_df = groups_df.withColumn("falling", -F.col("size"))
    ranked_df = with_running_total(
        keyed_df, "rank", F.lit(1), ["falling", "item"], F.xxhash64("item")
    )
    ranked_df = ranked_df.withColumn("stretch", F.shiftright(rank, _RANGE_BITS))
    candidates_df = ranked_df.join(
        ranges_df.withColumn("stretch", F.explode(buckets)).hint("merge"), "stretch"
    )
    return materialize(
        candidates_df.filter(rank.between(first, last)).select("item", "bin")
    )


def _with_slots(
    df: DataFrame, group_column: str, id_column: str, assignments_df: DataFrame
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, ordered by group and then id."""
    join_key, shard, tiebreaker = (
        unique_column_name(df, base_name)
        for base_name in ("item", "chosen_shard", "lot")
    )
    # Neither side is aggregated here, so adaptive query execution can split a skewed group.
    joined_df = df.withColumn(join_key, _group_key(group_column)).join(
        assignments_df.toDF(join_key, shard), join_key
    )
    sharded_df = materialize(
        joined_df.withColumns(
            {"shard": F.col(shard).cast("int"), tiebreaker: random_tiebreaker()}
        ),
        lasting=True,
    )
    return with_running_total(
        sharded_df,
        "slot",
        F.lit(1),
        [join_key, id_column],
        F.col(tiebreaker),
        ["shard"],
    ).drop(join_key, shard, tiebreaker)


def shard_evenly(
    df: DataFrame,
    num_shards: int,
    group_column: str = "group",
    size_column: str = "size",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a ``shard`` from 0 to ``num_shards - 1``, balancing the shard sizes, and a ``slot`` within the shard.

    Rows with the same ``group_column`` value, including null, share a shard and get consecutive slots in id order.
    Slots are contiguous from 0. A group larger than the mean shard size gets its own shard, and some shards stay
    empty if there are too few groups. Null or negative sizes count as 0, and ties between groups are broken by a
    hash of their key. Duplicate rows get separate slots, other columns are preserved, and empty input gives empty
    output.
    """
    if num_shards < 1:
        raise ValueError("Ask for at least one shard.")
    with short_lived_copies():
        groups_df = _group_sizes(df, group_column, size_column)
        (total,) = groups_df.agg(F.zeroifnull(F.sum("size"))).first()
        return _with_slots(
            df,
            group_column,
            id_column,
            _assign_bins(
                groups_df, lambda sizes: fill_evenly(sizes, total, num_shards)
            ),
        )


def shard_by_capacity(
    df: DataFrame,
    capacity: int,
    group_column: str = "group",
    size_column: str = "size",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a ``shard`` and a ``slot``, packing groups into as few shards of ``capacity`` as the heuristic finds.

    Shard numbers are contiguous. A shard exceeds ``capacity`` only if it holds a single oversized group.
    Otherwise behaves like ``shard_evenly``.
    """
    if capacity < 1:
        raise ValueError("Ask for a positive capacity.")
    with short_lived_copies():
        assignments_df = _assign_bins(
            _group_sizes(df, group_column, size_column),
            lambda sizes: best_fit_decreasing(sizes, capacity),
        )
        return _with_slots(df, group_column, id_column, assignments_df)
