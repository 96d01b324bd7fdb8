"""Join and union helpers for tables that scale with the gauge network."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT_BUCKETS = 128


def join_by_watershed(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``watershed_id`` using a sort-merge join.

    Spark estimates a derived table's size from its compressed source and can badly underestimate it, so
    automatic broadcasting is unsafe. Most inputs are already partitioned by watershed and need no shuffle.
    """
    return left.join(right.hint("merge"), "watershed_id", how)


def join_on_skewed_key(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a small lookup table on a low-cardinality ``key`` shared across watersheds.

    Spark broadcasts ``lookup`` if its files are under the broadcast threshold. Otherwise, salting by
    watershed prevents the shuffle from sending all rows to a few tasks.
    """
    salted = df.withColumn("salt", F.pmod(F.hash("watershed_id"), F.lit(_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
