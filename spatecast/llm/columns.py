"""Column functions shared by multiple operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def content_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def nulls_last(value: Column | str, *tiebreakers: Column | str) -> Column:
    """Build a struct sort key that orders by ``value`` with nulls last, then by ``tiebreakers``."""
    return F.struct(F.isnull(value).alias("is_missing"), value, *tiebreakers)
