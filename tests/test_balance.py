"""Tests for balancing watersheds across training partitions."""

from pyspark.sql import functions as F

from spatecast.models.groups import balance_partitions
from spatecast.runtime import task_count


def test_large_table_gets_more_partitions_without_splitting_watersheds(spark):
    row_count = 100_000 * task_count(spark, per_core=8)
    df = spark.range(row_count).selectExpr(
        "id div 500 AS watershed_id", "300 + id div 500 % 7 AS train_rows"
    )
    group_sizes = (
        balance_partitions(df)
        .groupBy(F.spark_partition_id().alias("place"), "watershed_id")
        .count()
        .toPandas()
    )
    assert len(group_sizes) == row_count // 500 and set(group_sizes["count"]) == {500}
    assert group_sizes.groupby("place")["count"].sum().max() < 64_000
