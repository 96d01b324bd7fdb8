"""Parse uploaded CSV files whose headers vary from file to file.

Spark's CSV reader applies one schema to all files, so this module resolves column positions from each file's own
header. It handles files whose full text is stored in a table column; ``csv_files`` reads regular CSV files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once
from spatecast.functions.parsing import ascii_lower, csv_fields, split_csv_lines

# Header name in the file -> column of the raw readings table.
GAUGE_COLUMNS = {
    "date": "reading_date",
    "daily_water_level_m": "daily_water_level_m",
    "precip_mm": "precip_mm",
}
CLIMATE_COLUMNS = {
    "date": "reading_date",
    "precip_mm_day": "precip_mm_day",
    "tmean_C": "tmean_c",
}

# Leading or trailing Unicode whitespace, including tabs and non-breaking spaces.
_PADDING_PATTERN = r"(?U)\A\s+|\s+\z"


def _with_header(uploads: DataFrame) -> DataFrame:
    return (
        uploads.select("*", evaluate_once(lines=split_csv_lines("csv_text")))
        .drop("csv_text")
        .select("*", evaluate_once(header=csv_fields(F.get("lines", 0))))
        .withColumn("header_fields", F.coalesce(F.array_size("header"), F.lit(0)))
        .withColumn(
            "data_rows", F.greatest(F.array_size("lines") - 1, F.lit(0)).cast("bigint")
        )
    )


def _positions(header: Column, column_map: dict[str, str]) -> Column:
    """Return the 1-based position of each name's first occurrence in the header, or 0 if it is missing."""
    return F.array(*(F.array_position(header, name) for name in column_map)).cast(
        "array<int>"
    )


def _status_without_header(is_missing: Column) -> Column:
    return F.when(is_missing, "missing").when(F.isnull("header"), "empty")


def gauge_layout(is_missing: Column | bool = False) -> dict[str, Column]:
    """Derive the layout columns from ``header``. ``status`` is ``named``, ``positional`` or the rejection reason.

    Matching ignores case and surrounding whitespace. If any name is missing, the first three columns are used.
    """
    names = F.transform(
        "header", lambda name: ascii_lower(F.regexp_replace(name, _PADDING_PATTERN, ""))
    )
    named_positions = _positions(names, GAUGE_COLUMNS)
    has_missing_name = F.array_contains(named_positions, 0)
    status = (
        _status_without_header(F.lit(is_missing))
        .when(F.col("header_fields") < len(GAUGE_COLUMNS), "too_few_columns")
        .when(has_missing_name, "positional")
        .otherwise("named")
    )
    return {
        "status": status,
        "missing_names": F.array().cast("array<string>"),
        "positions": F.when(has_missing_name, F.lit([1, 2, 3])).otherwise(
            named_positions
        ),
    }


def climate_layout(is_missing: Column | bool = False) -> dict[str, Column]:
    """Derive the layout columns from exact ``header`` matches. ``status`` is ``named`` or the rejection reason."""
    missing = F.array_except(F.lit(list(CLIMATE_COLUMNS)), "header")
    status = (
        _status_without_header(F.lit(is_missing))
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("named")
    )
    return {
        "status": status,
        "missing_names": F.coalesce(missing, F.array()),
        "positions": _positions(F.col("header"), CLIMATE_COLUMNS),
    }


def inspect_gauge_files(uploads: DataFrame) -> DataFrame:
    """Parse each uploaded file's header and add the ``gauge_layout`` columns."""
    return _with_header(uploads).withColumns(gauge_layout(is_missing=F.isnull("lines")))


def inspect_climate_files(uploads: DataFrame) -> DataFrame:
    """Parse each uploaded file's header and add the ``climate_layout`` columns."""
    return _with_header(uploads).withColumns(
        climate_layout(is_missing=F.isnull("lines"))
    )


def is_accepted() -> Column:
    """Return a predicate on ``status`` that is true for files that passed header validation."""
    return F.col("status").isin("named", "positional")


def header_report(files: DataFrame) -> DataFrame:
    """Return the header validation results without the file contents."""
    return files.select(
        "upload_id",
        "watershed_id",
        "header_fields",
        "data_rows",
        "status",
        "missing_names",
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with the rejection reason."""
    return header_report(files.filter(~is_accepted()))


def line_readings(
    lines: DataFrame, column_map: dict[str, str], *keep_cols: str
) -> DataFrame:
    """Parse each ``line`` into string columns using its file's ``positions``. Missing fields are null."""
    reading_cols = (
        F.try_element_at("fields", F.col("positions")[i]).alias(name)
        for i, name in enumerate(column_map.values())
    )
    return lines.select(
        *keep_cols, "positions", evaluate_once(fields=csv_fields(F.col("line")))
    ).select(*keep_cols, *reading_cols)


def file_readings(
    files: DataFrame, column_map: dict[str, str], *keep_cols: str
) -> DataFrame:
    """Explode the accepted files into one untyped reading per data line."""
    data_lines = F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")
    return line_readings(
        files.filter(is_accepted()).select(*keep_cols, "positions", data_lines),
        column_map,
        *keep_cols
    )
