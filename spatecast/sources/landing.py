"""Load the raw tables from a landing directory of plain files.

::

    watersheds.json                      a list of watersheds, with the columns of that table
    rain_scenarios.csv
    <slug>/gauge*.csv                    the gauge record
    <slug>/correction*.csv               gauge corrections that replace individual days
    <slug>/historical*.csv, future*.csv  climate extracts
    <slug>/upload_historical*.csv, ...   climate files stored unparsed, to be loaded later
    <slug>/archive*.json, forecast*.json weather API responses
    <slug>/boundary.geojson, boundary.kml, polygon.shp, outlet.shp

Only the first file is required. A file's modification time is used as its landing time.
Gauge records and climate extracts may be of any size, and may be compressed as ``.csv.gz`` or ``.csv.bz2``.
Every other file is loaded as a single row.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.runtime import materialize
from spatecast.sources import uploads
from spatecast.sources.csv_files import CSV_ENDINGS, CsvFiles, layout_rejections
from spatecast.sources.tables import SCHEMAS

_BOUNDARY_KINDS = {
    "boundary.geojson": "geojson",
    "boundary.kml": "kml",
    "polygon.shp": "polygon_shp",
    "outlet.shp": "outlet_shp",
}


def _glob_alternatives(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"


def _read_matching_files(folder: str, watersheds: DataFrame, pattern: str) -> DataFrame:
    """Read the files matching ``pattern`` in the watershed directories, one row per file."""
    reader = watersheds.sparkSession.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    path_parts = F.split("path", "/")
    files = reader.load(folder).select(
        "content",
        F.xxhash64("path", "modificationTime").alias("id"),
        F.element_at(path_parts, -2).alias("slug"),
        F.element_at(path_parts, -1).alias("name"),
        F.col("modificationTime").alias("landed_at"),
    )
    return files.join(watersheds.select("slug", "watershed_id"), "slug")


def _read_text_files(
    folder: str, watersheds: DataFrame, prefixes: tuple[str, ...], extension: str
) -> DataFrame:
    """Read the text files whose names start with one of ``prefixes``, adding the matched prefix as a column."""
    return _read_matching_files(
        folder, watersheds, f"{_glob_alternatives(prefixes)}*.{extension}"
    ).select(
        "id",
        "watershed_id",
        F.regexp_extract("name", f"^({'|'.join(prefixes)})", 1).alias("prefix"),
        "landed_at",
        F.col("content").cast("string").alias("text"),
    )


def _read_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    schema = SCHEMAS["rain_scenarios"]
    try:
        return spark.read.csv(
            f"{folder}/rain_scenarios.csv",
            schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landing_tables(
    spark: SparkSession, folder: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the raw tables by name, and the rejected gauge and climate files."""
    watersheds = spark.read.json(
        f"{folder}/watersheds.json",
        SCHEMAS["watersheds"],
        multiLine=True,
        mode="FAILFAST",
    )

    def read_uploads(*prefixes: str) -> DataFrame:
        files = _read_text_files(folder, watersheds, prefixes, "csv").withColumn(
            "prefix", F.substring_index("prefix", "_", -1)
        )
        return files.withColumnsRenamed(
            {"id": "upload_id", "prefix": "climate_period", "text": "csv_text"}
        )

    def discover_csv_files(
        prefixes: tuple[str, ...], layout: dict[str, Column]
    ) -> tuple[CsvFiles, DataFrame]:
        reader = CsvFiles(
            spark, folder, f"{_glob_alternatives(prefixes)}*.{CSV_ENDINGS}"
        )
        path_parts = F.split("path", "/")
        period = F.regexp_extract(
            F.element_at(path_parts, -1), f"^({'|'.join(prefixes)})", 1
        )
        files = reader.headers().withColumns(
            {"slug": F.get(F.reverse(path_parts), 1), "climate_period": period}
        )
        return reader, materialize(
            files.join(watersheds.select("slug", "watershed_id"), "slug").withColumns(
                layout
            )
        )

    gauge_reader, gauge_files = discover_csv_files(("gauge",), uploads.gauge_layout())
    climate_reader, climate_files = discover_csv_files(
        ("historical", "future"), uploads.climate_layout()
    )
    responses = _read_text_files(folder, watersheds, ("archive", "forecast"), "json")
    boundary_files = _read_matching_files(
        folder, watersheds, _glob_alternatives(_BOUNDARY_KINDS)
    ).replace(_BOUNDARY_KINDS, subset=["name"])
    tables = {
        "watersheds": watersheds,
        "rain_scenarios": _read_scenarios(spark, folder),
        "job_runs": spark.createDataFrame([], SCHEMAS["job_runs"]),
        "gauge_readings": gauge_reader.readings(
            gauge_files, uploads.GAUGE_COLUMNS, "watershed_id", "landed_at"
        ),
        "gauge_uploads": read_uploads("correction").drop("climate_period"),
        "climate_readings": climate_reader.readings(
            climate_files, uploads.CLIMATE_COLUMNS, "watershed_id", "climate_period"
        ),
        "climate_uploads": read_uploads("upload_historical", "upload_future"),
        "weather_responses": responses.toDF(
            "response_id", "watershed_id", "endpoint", "fetched_at", "payload"
        ),
        "boundary_files": boundary_files.selectExpr(
            "id AS file_id",
            "watershed_id",
            "name AS file_kind",
            "content AS file_bytes",
        ),
    }
    return tables, layout_rejections(
        gauge_files.unionByName(climate_files), "watershed_id"
    )
