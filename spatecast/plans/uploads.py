"""Jobs that validate and ingest uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.operators import climate, gauge
from spatecast.operators.merging import DAY_KEYS, UPLOAD_PRECEDENCE, latest_upload_days
from spatecast.plans.inputs import Inputs
from spatecast.runtime import concurrently, materialize, short_lived_copies, spread
from spatecast.sinks.output import Output
from spatecast.sinks.tables import StoredTable
from spatecast.sources import uploads


def parse_upload_days(files: DataFrame, *keys: str) -> DataFrame:
    """Parse inspected gauge files into daily records, cleaning each file independently."""
    return gauge.reported_days(
        uploads.file_readings(files, uploads.GAUGE_COLUMNS, "watershed_id", *keys),
        *keys
    )


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each gauge and climate file will be parsed, or why it is rejected."""
    data = Inputs(spark, data_dir)
    gauge_files = uploads.header_report(
        uploads.inspect_gauge_files(data.table("gauge_uploads"))
    )
    climate_files = uploads.header_report(
        uploads.inspect_climate_files(data.table("climate_uploads"))
    )
    return gauge_files.select(F.lit("gauge").alias("upload_kind"), "*").unionByName(
        climate_files.withColumn("upload_kind", F.lit("climate"))
    )


def gauge_upload_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest each gauge file as a gap-free daily series and quarantine the files that cannot be parsed."""
    output = Output(spark, out_dir)
    files = Inputs(spark, data_dir).table("gauge_uploads")
    # Files are cleaned independently, so repartitioning by upload up front avoids two shuffles of the parsed rows.
    days = parse_upload_days(
        uploads.inspect_gauge_files(spread(files, "upload_id")), "upload_id"
    )
    filled = gauge.fill_calendar(days, "upload_id")
    rejected = uploads.rejected_files(uploads.inspect_gauge_files(files))
    stored, _ = concurrently(
        spark,
        lambda: output.table("gauge_upload_days").replace(filled),
        lambda: output.report("quarantined_gauge_files", rejected),
    )
    return stored


def climate_upload_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest each climate file as one row per day and quarantine files that are empty or missing a column."""
    output = Output(spark, out_dir)
    files = uploads.inspect_climate_files(
        Inputs(spark, data_dir).documents("climate_uploads")
    )
    readings = uploads.file_readings(
        files, uploads.CLIMATE_COLUMNS, "upload_id", "watershed_id", "climate_period"
    )
    # Climate extracts are optional, so a missing file is not an error.
    rejected = uploads.rejected_files(files).filter("status != 'missing'")
    stored, _ = concurrently(
        spark,
        lambda: output.table("climate_upload_days").replace(
            climate.daily_means(readings, "upload_id")
        ),
        lambda: output.report("quarantined_climate_files", rejected),
    )
    return stored.drop("reading_count")


def merge_uploads(table: StoredTable, gauge_uploads: DataFrame) -> None:
    """Upsert the uploaded days that are newer than those in ``table``. Idempotent and independent of upload order."""
    days = parse_upload_days(
        uploads.inspect_gauge_files(gauge_uploads), *UPLOAD_PRECEDENCE
    )
    version = F.struct(*UPLOAD_PRECEDENCE)
    stored_version = F.col("stored")
    with short_lived_copies():
        incoming = materialize(latest_upload_days(days).drop("versions"))
        existing_corrections = table.read(matching=incoming.select(*DAY_KEYS)).filter(
            "upload_id IS NOT NULL"
        )
        joined = incoming.join(
            existing_corrections.select(*DAY_KEYS, version.alias("stored")),
            DAY_KEYS,
            "left",
        )
        table.upsert(
            joined.filter(stored_version.isNull() | (version > stored_version)).drop(
                "stored"
            )
        )


def gauge_upload_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the daily gauge table and upsert the correction files, keeping the latest upload for each day."""
    data = Inputs(spark, data_dir)
    table = Output(spark, out_dir).table("gauge_corrected", DAY_KEYS)
    table.replace(
        data.gauge_days.selectExpr(
            "*", "CAST(NULL AS timestamp_ltz) AS landed_at", "bigint(NULL) AS upload_id"
        )
    )
    merge_uploads(table, data.documents("gauge_uploads"))
    return table.read().drop("landed_at")
