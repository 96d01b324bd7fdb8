"""Permissive text parsing. Malformed input becomes null and never raises an error or produces NaN."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date in the years 1678 to 2261, optionally followed by a time. The range caps any daily series at
# 213,301 rows, so a single task can safely process a watershed's daily rows.
_DATE_PATTERN = r"^ *+(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])-\d\d-\d\d(?:[ T]|\z)"

# ASCII decimals. A plain cast would also accept NaN, Infinity, hexadecimal and suffixes such as 1d.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# A comma followed by a CSV field, optionally quoted, with embedded quotes doubled.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,]*+)'
_CSV_QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, which is sufficient for keyword matching.

    Spark's ``lower`` handles all of Unicode, and its first call on each executor takes many seconds.
    """
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading date from a string that has already been validated."""
    return F.ltrim(text).substr(1, 10).try_cast("date")


def readable_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces and any trailing time."""
    return F.when(text.rlike(_DATE_PATTERN), parse_date_prefix(text))


def date_sort_key(text: Column | str) -> Column:
    """Return a string key that sorts valid dates chronologically, so rows can be filtered before parsing."""
    return F.ltrim(text)


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinity with null. Unlike a comparison, this evaluates ``number`` only once."""
    return F.nullif(
        F.nullif(F.nanvl(number, F.lit(None)), F.lit(math.inf)), F.lit(-math.inf)
    )


def readable_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent, ignoring surrounding spaces."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text.cast("double")))


def split_csv_lines(text: Column | str) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte order mark."""
    return F.array_remove(
        F.split(F.regexp_replace(text, _BYTE_ORDER_MARK, ""), r"\r?\n"), ""
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _CSV_QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into any number of unquoted fields. Lines without quotes use a plain split."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(line, ",")
    )


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse JSON with Spark's lenient defaults disabled. Fields that do not match ``schema`` become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = parse_strict_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return F.get(elements, 1).eqNullSafe(sentinel)
