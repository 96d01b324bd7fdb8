"""Test bin packing against a brute-force scan of the bins, and check sharding invariants."""

from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spatecast.llm import queries
from spatecast.llm.best_fit import best_fit_decreasing, fill_evenly
from spatecast.llm.sharding import shard_by_capacity, shard_evenly

SIZES = st.lists(st.integers(0, 120), max_size=150).map(
    lambda sizes: np.array(sizes, np.int64)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def assert_intact_groups_and_contiguous_slots(assignments: pd.DataFrame) -> None:
    assert (assignments.groupby("group", dropna=False).shard.nunique() == 1).all()
    assert (
        assignments.groupby("group", dropna=False)
        .slot.agg(lambda slots: np.ptp(slots) + 1 == len(slots))
        .all()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def network(spark, num_rows: int):
    """Build a skewed DataFrame with a third of the rows in one group and the rest in groups of two."""
    group = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 3))
    size = 1 + F.pmod(F.hash("id"), F.lit(500))
    return spark.range(num_rows).select(
        F.col("id").alias("doc_id"), group.alias("group"), size.alias("size")
    )


def brute_force_bin_packing(
    sizes: np.ndarray, capacity: int, max_bins: int | None = None
) -> list[int]:
    """Return each item's bin in decreasing size order, scanning all bins for the best fit."""
    free_space, assignments = [], []
    for size in sorted(sizes.tolist(), reverse=True):
        if candidates := [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]:
            _, selected_bin = min(candidates)
        elif len(free_space) == max_bins:
            _, selected_bin = max(
                (space, bin_id) for bin_id, space in enumerate(free_space)
            )
        else:
            free_space, selected_bin = [*free_space, capacity], len(free_space)
        free_space[selected_bin] -= size
        assignments.append(selected_bin)
    return assignments


def mean_load(sizes: np.ndarray, num_bins: int) -> int:
    remaining = sorted(sizes.tolist())
    while remaining and remaining[-1] > sum(remaining) / num_bins:
        remaining, num_bins = remaining[:-1], num_bins - 1
    return sum(remaining) // num_bins


def packed(pack_fn, sizes: np.ndarray, *args) -> list[int]:
    runs = pack_fn(sorted(Counter(sizes.tolist()).items(), reverse=True), *args)
    return [run.bin for run in runs for _ in range(run.count)]


@HYPOTHESIS_SETTINGS
@given(sizes=SIZES, max_bins=st.none() | st.integers(1, 12))
def test_best_fit_decreasing_matches_brute_force(sizes, max_bins):
    assert packed(best_fit_decreasing, sizes, 100, max_bins) == brute_force_bin_packing(
        sizes, 100, max_bins
    )


def test_tree_stays_shallow_when_bins_are_inserted_in_sorted_order():
    assert max(packed(best_fit_decreasing, np.arange(1, 20_000), 20_000)) + 1 == 10_000


@HYPOTHESIS_SETTINGS
@given(sizes=SIZES, bins=st.integers(1, 12))
def test_fill_evenly_matches_brute_force_and_bounds_imbalance_by_largest_item(
    sizes, bins
):
    assignments = packed(fill_evenly, sizes, int(sizes.sum()), bins)
    loads = np.bincount(np.array(assignments, int), np.sort(sizes)[::-1], bins)
    assert assignments == brute_force_bin_packing(sizes, mean_load(sizes, bins), bins)
    assert len(loads) == bins and np.ptp(loads) <= sizes.max(initial=0)


@pytest.mark.parametrize(("shards", "spread"), [(10, 0.001), (300, 0.01)])
def test_shard_evenly_balances_remaining_shards_despite_skewed_group(
    spark, shards, spread
):
    assignments = shard_evenly(network(spark, 24_000), shards).toPandas()
    assert sorted(assignments.doc_id) == list(range(24_000)) and set(
        assignments.shard
    ) == set(range(shards))
    assert_intact_groups_and_contiguous_slots(assignments)
    loads = assignments[assignments.group >= 0].groupby("shard")["size"].sum()
    assert len(loads) == shards - 1 and np.ptp(loads) < spread * loads.mean()


def test_shard_by_capacity_uses_near_optimal_shard_count(spark):
    assignments = shard_by_capacity(network(spark, 24_000), 20_000).toPandas()
    assert len(assignments) == 24_000 and set(assignments.shard) == set(
        range(assignments.shard.nunique())
    )
    assert_intact_groups_and_contiguous_slots(assignments)
    loads = assignments[assignments.group >= 0].groupby("shard")["size"].sum()
    assert loads.max() <= 20_000 and len(loads) <= 1.01 * loads.sum() / 20_000


def test_document_shards_matches_brute_force_on_200_000_groups(spark, tmp_path):
    text_expr = "concat(id % 200000, repeat('é', int(pmod(hash(id % 200000), 15) * pmod(hash(id % 200000, 1), 15))))"
    spark.range(210_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assignments = queries.document_shards(spark, tmp_path).toArrow().to_pandas()
    groups = (
        assignments.groupby([assignments.doc_id % 200_000, "shard"])["size"]
        .sum()
        .reset_index()
    )
    sizes = np.sort(groups["size"])[::-1]
    assert len(groups) == 200_000
    assert Counter(zip(groups["size"], groups.shard)) == Counter(
        zip(sizes, brute_force_bin_packing(sizes, mean_load(sizes, 40), 40))
    )


def test_every_edge_case_row_is_assigned_a_slot(spark):
    rows = [
        (1, None, 5),
        (None, None, None),
        (2, "", 7),
        (2, "", 7),
        (3, "null", -4),
        (4, "x" * 100_000, 2**40),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, group string, size bigint")
    docs = docs.withColumns(
        dict.fromkeys(
            ["item", "shard", "Slot", "range_number", "lane", "with.dot"], F.lit("own")
        )
    )
    assignments = shard_evenly(docs, 40).toPandas()
    assert len(assignments) == 6 and (
        assignments[["item", "range_number", "lane", "with.dot"]] == "own"
    ).all(axis=None)
    assert_intact_groups_and_contiguous_slots(assignments)
    assert (
        shard_evenly(docs.limit(0), 3).collect()
        == shard_by_capacity(docs.limit(0), 3).collect()
        == []
    )


def test_document_shards_colocates_duplicate_texts_in_balanced_shards(
    spark, sample_dir
):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
    )
    assignments = (
        queries.document_shards(spark, sample_dir)
        .toPandas()
        .join(texts.rename("group"), "doc_id")
    )
    assert sorted(assignments.doc_id) == sorted(texts.index) and set(
        assignments.law
    ) == {"bytes"}
    assert assignments["size"].tolist() == [
        len(text.encode()) + 16 for text in assignments.group
    ]
    assert assignments.text_crc32.tolist() == [
        crc32(text.encode()) for text in assignments.group
    ]
    assert_intact_groups_and_contiguous_slots(assignments)
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(40)) and np.ptp(loads) < 0.01 * loads.mean()
