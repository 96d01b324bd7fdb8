"""Helpers for collecting rows into arrays and exploding arrays into rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into one row per dictionary, with the keys as columns. Use in ``select``."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Prevent re-evaluation of expensive columns, such as a parsed document. Use in ``select``.

    The optimizer inlines a regular column's expression into every filter that references it.
    A generator acts as an optimization barrier.
    """
    return explode_rows(columns)


def collect_sorted_structs(
    *fields: Column | str, where: Column | None = None
) -> Column:
    """Collect a bounded group into an array of structs of ``fields``, sorted by those fields."""
    entry = F.struct(*fields)
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )


def concat_ordered(
    text: Column,
    *order_by: Column | str,
    separator: str = "",
    where: Column | None = None
) -> Column:
    """Concatenate a bounded group's ``text`` values, sorted by ``order_by``."""
    return F.array_join(
        collect_sorted_structs(*order_by, text.alias("piece"), where=where)["piece"],
        separator,
    )


def tail(values: Column | str, length: int) -> Column:
    """Return the last ``length`` elements, or all if there are fewer. ``values`` is evaluated twice."""
    return F.slice(values, F.greatest(F.size(values) - (length - 1), F.lit(1)), length)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
