"""Jobs that export and ingest folders of gauge and climate CSV files.

Files are named ``gauge_<upload>_<watershed>.csv`` or ``climate_<upload>_<watershed>_<period>.csv``.
The period is URL-encoded, with ``=`` in place of ``%``. Compressed files add a ``.gz`` or ``.bz2`` suffix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.operators import climate, gauge
from spatecast.operators.joins import union_tables
from spatecast.plans.inputs import Inputs
from spatecast.runtime import (
    concurrently,
    materialize,
    scratch_folder,
    short_lived_copies,
)
from spatecast.sinks.files import write_files
from spatecast.sinks.output import Output
from spatecast.sinks.storage import shared_folder
from spatecast.sources import uploads
from spatecast.sources.csv_files import CsvFiles, layout_rejections

_IDENTITY_COLUMNS = ("upload_kind", "upload_id", "watershed_id", "climate_period")
_DAY_COLUMNS = (
    "date",
    "wl_m",
    "precip_mm",
    "tmean_c",
    "precip_was_filled",
    "reading_count",
)
_FILE_NAME_PATTERN = (
    r"(?:^|/)(gauge|climate)_(-?\d+)_(-?\d+)(?:_([^/]*))?\.csv(?:\.gz|\.bz2)?$"
)


def export_uploads(inputs: Inputs, folder: str) -> None:
    """Export each stored upload to ``folder`` as a CSV file with its original content."""
    dfs = (
        inputs.documents(f"{kind}_uploads").withColumn("upload_kind", F.lit(kind))
        for kind in ("gauge", "climate")
    )
    stem = F.concat_ws(
        "_",
        *_IDENTITY_COLUMNS[:3],
        F.translate(F.url_encode("climate_period"), "%", "="),
    )
    files = (
        union_tables(dfs)
        .filter("csv_text IS NOT NULL")
        .select(F.concat(stem, F.lit(".csv")), "csv_text")
    )
    written_df = write_files(
        files.toDF("file_name", "content"), shared_folder(inputs.spark, folder)
    )
    written_df.write.save(format="noop", mode="append")


def _inspect_headers(headers: DataFrame) -> DataFrame:
    """Add upload identifiers, column layout and validation status based on each file's name and header."""
    kind, upload_id, watershed_id, period = (
        F.regexp_extract("path", _FILE_NAME_PATTERN, i) for i in (1, 2, 3, 4)
    )
    period = F.try_url_decode(F.translate(period, "=", "%"))
    id_cols = dict(
        zip(
            _IDENTITY_COLUMNS,
            [
                kind,
                upload_id.try_cast("bigint"),
                watershed_id.try_cast("bigint"),
                period,
            ],
        )
    )
    gauge_cols = uploads.gauge_layout()
    is_climate = F.col("upload_kind") == "climate"
    layout = {
        name: F.when(is_climate, col).otherwise(gauge_cols[name])
        for name, col in uploads.climate_layout().items()
    }
    has_invalid_name = F.isnull("upload_id") | F.isnull("watershed_id")
    status = F.when(has_invalid_name, "bad_file_name").otherwise(layout["status"])
    return headers.withColumns(id_cols).withColumns(layout | {"status": status})


def ingest_csv_folder(
    spark: SparkSession, folder: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the files in ``folder`` into one table with a row per file and day, and quarantine unreadable files.

    Missing dates are filled in for gauge files, but not for climate files. Rows are aggregated by day on the
    map side, so files can be arbitrarily large and need not be sorted.
    """
    output = Output(spark, out_dir)
    source = CsvFiles(spark, str(folder))
    with short_lived_copies():
        files = materialize(_inspect_headers(source.headers()))

        def read_files(kind: str, columns: dict[str, str]) -> DataFrame:
            return source.readings(
                files.filter(F.col("upload_kind") == kind),
                columns,
                *_IDENTITY_COLUMNS,
                prefix=kind,
            )

        keys = "upload_kind", "upload_id"
        gauge_days = gauge.fill_calendar(
            gauge.reported_days(read_files("gauge", uploads.GAUGE_COLUMNS), *keys),
            *keys,
        )
        climate_days = climate.daily_means(
            read_files("climate", uploads.CLIMATE_COLUMNS), *keys
        ).drop("reading_count")
        daily_df = union_tables(
            [gauge_days, climate_days.withColumnRenamed("precip_mm_day", "precip_mm")]
        )
        stored_df, _ = concurrently(
            spark,
            lambda: output.table("csv_folder_days").replace(
                daily_df.select(*_IDENTITY_COLUMNS, *_DAY_COLUMNS)
            ),
            lambda: output.report(
                "quarantined_csv_files",
                layout_rejections(files, *_IDENTITY_COLUMNS[:3]),
            ),
        )
    return stored_df


def csv_folder_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the stored gauge and climate uploads as CSV files, and ingest them into one daily table."""
    folder = scratch_folder(spark, "uploads")
    export_uploads(Inputs(spark, data_dir), folder)
    return ingest_csv_folder(spark, folder, out_dir=out_dir)
