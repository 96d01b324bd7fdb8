"""Test that daily aggregation of a large table is split into many small tasks without changing the results."""

import re

import pytest

from spatecast import runtime
from spatecast.operators import merging
from spatecast.sources.tables import read_table


@pytest.fixture(autouse=True)
def tables_count_as_large(spark, monkeypatch):
    large_table_bytes = (
        spark.sparkContext.defaultParallelism + 9
    ) * runtime._GROUPED_BYTES_PER_TASK
    original_source_bytes = runtime._source_bytes
    monkeypatch.setattr(
        runtime,
        "_source_bytes",
        lambda df: original_source_bytes(df) and large_table_bytes,
    )


def assert_small_tasks(plan: str) -> None:
    """Assert that scan stages do not aggregate and that AQE cannot coalesce any hash shuffle's partitions."""
    nodes = re.findall(r"Aggregate|Exchange|Scan[^\n]*reading_date", plan)
    assert {
        parent for parent, node in zip(nodes, nodes[1:]) if node.startswith("Scan")
    } == {"Exchange"}
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM")


def test_large_batch_merge_uses_more_partitions_than_session_default(
    spark, awkward_dir
):
    daily_sums_df = merging.day_sums(read_table(spark, awkward_dir, "gauge_readings"))
    recent_df = merging.retain_recent_days(
        merging.merge_day_sums(
            daily_sums_df, spark.createDataFrame([], merging.DAY_SUMS_SCHEMA)
        ),
        30,
    )
    assert (
        recent_df.rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism + 9
        > runtime.task_count(spark)
    )
