"""Helpers for naming intermediate values without colliding with the caller's columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name not used in ``df``, appending underscores to ``candidate`` as needed."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
