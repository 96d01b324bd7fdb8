"""Schemas and readers for the raw input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spatecast.runtime import hadoop_path

SCHEMAS = {
    "watersheds": """watershed_id bigint, slug string, short_name string, full_name string, start_mode string,
        stage_thresholds_m struct<action: double, minor: double, moderate: double, major: double>,
        forecast_points array<struct<lat: double, lon: double>>""",
    "rain_scenarios": "column_prefix string, scenario_name string, kind string, amount double",
    "job_runs": "run_id bigint, started_at timestamp_ltz, started_by string",
    "gauge_readings": """watershed_id bigint, reading_date string, daily_water_level_m string, precip_mm string,
        landed_at timestamp_ltz""",
    "gauge_uploads": "upload_id bigint, watershed_id bigint, landed_at timestamp_ltz, csv_text string",
    "climate_readings": """watershed_id bigint, climate_period string, reading_date string, precip_mm_day string,
        tmean_c string""",
    "climate_uploads": """upload_id bigint, watershed_id bigint, climate_period string, landed_at timestamp_ltz,
        csv_text string""",
    "weather_responses": """response_id bigint, watershed_id bigint, endpoint string, fetched_at timestamp_ltz,
        payload string""",
    "boundary_files": "file_id bigint, watershed_id bigint, file_kind string, file_bytes binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    # Spark infers this filter from joins on only some branches of a plan. Applying it up front keeps the branches
    # identical, so they reuse a single scan and shuffle of the table.
    return (
        df.filter("watershed_id IS NOT NULL") if "watershed_id" in SCHEMAS[name] else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a stream, processing its files in arrival order."""
    fs, path = hadoop_path(spark, table_path(data_dir, name))
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no table at {path}.")
    # Use a glob pattern so the path can match either a single file or a directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
