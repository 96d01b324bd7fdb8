"""Tests for global running totals."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spatecast.operators.ordering import range_number, with_running_total
from spatecast.runtime import task_count


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_running_total_follows_sort_order_and_splits_skewed_key_across_partitions(
    spark, rows
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(rows).selectExpr(
        "id", "id % 2 AS side", "IF(id % 3 = 0, NULL, concat('é\"', id % 97)) AS name"
    )
    totals_df = with_running_total(
        df, "before", F.col("id"), ["name"], F.xxhash64("id"), within=["side"]
    )
    actual = totals_df.withColumns(
        {"tie": F.xxhash64("id"), "task": F.spark_partition_id()}
    ).collect()
    assert len(actual) == rows and all(
        count <= 1 + rows / 4 for count in Counter(row.task for row in actual).values()
    )
    for side in (0, 1):
        sorted_rows = sorted(
            (row for row in actual if row.side == side),
            key=lambda row: (row.name or "", row.tie),
        )
        assert [row.before + row.id for row in sorted_rows] == list(
            accumulate(row.id for row in sorted_rows)
        )


def test_consecutive_large_rows_are_balanced_across_ranges(spark):
    df = spark.range(100_000).withColumn(
        "size", F.when(F.col("id").between(40_000, 41_000), 10_000).otherwise(1)
    )
    by_range = df.groupBy(
        range_number(df, ["id"], F.xxhash64("id"), F.col("size")).alias("number")
    )
    range_loads = (
        by_range.agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .drop("number")
        .toPandas()
    )
    assert (range_loads.max() < 3 * range_loads.sum() / task_count(spark)).all()


def test_running_total_handles_null_and_negative_weights(spark):
    df = spark.createDataFrame(
        [(1, None), (2, -4), (3, 4), (4, 0), (5, None)], "id int, weight int"
    )
    totals_df = with_running_total(
        df, "before", F.col("weight"), ["id"], F.xxhash64("id")
    )
    assert [row.before for row in sorted(totals_df.collect())] == [0, 0, -4, 0, 0]
