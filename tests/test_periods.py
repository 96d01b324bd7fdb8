"""Tests that date-keyed tables are partitioned by period and updates touch only the affected partitions."""

from collections import Counter
from pathlib import Path

import pytest

from spatecast.operators.merging import DAY_KEYS
from spatecast.sinks.tables import StoredTable
from tests.compare import assert_same_rows


@pytest.fixture
def days(spark):
    def make_daily_df(start_date: str, end_date: str, value: int):
        date_expr = f"explode(sequence(DATE'{start_date}', DATE'{end_date}')) AS date"
        return spark.range(50).selectExpr(
            "id AS watershed_id", date_expr, f"{value} AS value"
        )

    return make_daily_df


def count_part_versions_read(df) -> Counter:
    """Count the versions of each partition that the DataFrame reads."""
    partition_dirs = {Path(file).parent for file in df.inputFiles()}
    return Counter(
        partition_dir.name.partition("=")[2] for partition_dir in partition_dirs
    )


def test_daily_lookup_and_compaction_touch_only_affected_period(spark, days, tmp_path):
    StoredTable(spark, str(tmp_path), DAY_KEYS, buckets=2).replace(
        days("2020-01-01", "2026-06-14", 0)
    )
    table = StoredTable(spark, str(tmp_path), DAY_KEYS, max_updates=2)
    today_df = days("2026-06-14", "2026-06-14", 0)
    old_files = {file for file in table.read().inputFiles() if "=2026_" not in file}
    for value in (1, 2, 3):
        table.upsert(days("2026-06-14", "2026-06-15", value))

    result_df = table.read(today_df.select(*DAY_KEYS))
    assert count_part_versions_read(result_df) == {"2026_0of2": 2, "2026_1of2": 2}
    assert_same_rows(result_df, days("2026-06-14", "2026-06-14", 3))
    assert {
        partition_dir.name[-9:-5] for partition_dir in tmp_path.glob("*-c*/*=*")
    } == {"2026"}
    assert len(old_files) == 12 and old_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(),
        days("2020-01-01", "2026-06-13", 0).union(days("2026-06-14", "2026-06-15", 3)),
    )


def test_lookup_prunes_partitions_on_any_key_column(spark, days, tmp_path):
    StoredTable(spark, str(tmp_path), DAY_KEYS, buckets=2, period="month").replace(
        days("2026-01-30", "2026-03-02", 0)
    )
    table = StoredTable(spark, str(tmp_path), DAY_KEYS)
    table.upsert(days("2026-04-01", "2026-04-01", 1))

    def count_rows_and_partitions(keys_sql: str, **options) -> tuple[int, int]:
        result_df = table.read(spark.sql(f"SELECT {keys_sql}"), **options)
        return result_df.count(), len(count_part_versions_read(result_df))

    assert count_rows_and_partitions("7L AS watershed_id") == (33, 4)
    assert count_rows_and_partitions("DATE'2026-02-03' AS date") == (50, 2)
    assert count_rows_and_partitions(
        "7L AS watershed_id, DATE'2026-02-03' AS date"
    ) == (1, 1)
    assert count_rows_and_partitions(
        "7L AS watershed_id, DATE'2026-02-03' AS date", whole_periods=True
    ) == (28, 1)
    assert count_rows_and_partitions(
        "7L AS watershed_id, DATE'2025-02-03' AS date"
    ) == (0, 0)
    assert count_rows_and_partitions("7L AS watershed_id, date(NULL) AS date") == (0, 0)


def test_table_without_period_partitions_keeps_layout_until_replaced(
    spark, days, tmp_path
):
    StoredTable(spark, str(tmp_path), ["watershed_id"], buckets=1).replace(
        days("2025-12-31", "2026-01-01", 0)
    )
    table = StoredTable(spark, str(tmp_path), DAY_KEYS)
    updates_df = days("2026-01-01", "2026-01-02", 1)
    table.upsert(updates_df)
    assert count_part_versions_read(table.read()) == {"0of1": 2}
    assert_same_rows(
        table.read(updates_df.select(*DAY_KEYS), whole_periods=True), updates_df
    )
    assert count_part_versions_read(table.replace(table.read())) == {
        "2025_0of1": 1,
        "2026_0of1": 1,
    }
    assert table.read().count() == 150
