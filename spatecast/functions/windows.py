"""Window specs partitioned by watershed and ordered by date.

Use them on daily rows only, where the date range bounds partition size. Raw readings per watershed are unbounded.
"""

from functools import cache

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F


@cache
def oldest_first() -> WindowSpec:
    """Return a per-watershed window ordered by date ascending."""
    return Window.partitionBy("watershed_id").orderBy("date")


@cache
def newest_first() -> WindowSpec:
    """Return a per-watershed window ordered by date descending."""
    return Window.partitionBy("watershed_id").orderBy(F.desc("date"))


@cache
def whole_record() -> WindowSpec:
    """Return an unbounded per-watershed window, ordered like ``oldest_first`` so Spark evaluates both in one pass."""
    return oldest_first().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


@cache
def later_days() -> WindowSpec:
    """Return a window over all later days, sorted descending because an expanding frame runs in linear time."""
    return newest_first().rowsBetween(Window.unboundedPreceding, -1)
