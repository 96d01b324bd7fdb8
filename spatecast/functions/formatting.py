"""Value formatting for files, tables and charts."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from spatecast.settings import TOLERANCE

_MARKUP_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def round_half_even(number: Column) -> Column:
    """Round half to even at two decimals. Values within tolerance of a tie count as ties, so 2.675 becomes 2.68."""
    scaled = number * 100
    nearest_half = F.rint(number * 200) / 2
    snapped = F.when(
        F.abs(scaled - nearest_half) <= 100 * TOLERANCE, nearest_half
    ).otherwise(scaled)
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(snapped) / 100 + 0.0


def two_decimals(number: Column) -> Column:
    """Round and format a number with exactly two decimals, preserving nulls."""
    return F.when(number.isNotNull(), F.format_string("%.2f", round_half_even(number)))


def format_cell(value: Column, data_type: DataType, exact: bool = False) -> Column:
    """Format a table cell: nulls as empty strings, dates as ISO, and doubles to two decimals unless ``exact``."""
    text = (
        two_decimals(value)
        if data_type == DoubleType() and not exact
        else value.cast("string")
    )
    return F.coalesce(text, F.lit(""))


def quote_csv_field(text: Column) -> Column:
    """Quote a CSV field only if it contains a quote, comma or line break."""
    quoted = F.format_string('"%s"', F.regexp_replace(text, '"', '""'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def escape_markup(text: Column | str) -> Column:
    """Escape text for use in HTML or SVG content and attributes."""
    for character, entity in _MARKUP_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def render_template(template: str, /, **values: Column) -> Column:
    """Fill each ``{name}`` from ``values``, falling back to the named column. Return null if any part is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values.get(name, name))
    return F.concat(*parts)


def lookup_label(key: Column, labels: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``labels``, returning null for unknown keys."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in labels.items() for text in pair)), key
    )
