"""Incremental ingestion: track which rows of a growing raw table a job has not processed yet.

Row timestamps alone are not enough, because a late-arriving file may contain timestamps older than those already
seen. The job therefore keeps a ledger with a watermark per file. A file's rows have been ingested up to ``until``
(exclusive), and the latest ingestion started at ``since`` (inclusive). Timestamps are in microseconds.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "file string, modified_at timestamp_ltz, since bigint, until bigint"

_EPOCH = datetime.fromtimestamp(0, UTC)
_BEGINNING, _END = -(2**63), 2**63 - 1


def _file_id() -> Column:
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", F.unix_micros(_modified_at())
    ).alias("file")


def _modified_at() -> Column:
    return F.col("_metadata.file_modification_time")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files of the table at ``path`` without opening them. A rewritten file is treated as a new file."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(_file_id(), _modified_at().alias("modified_at"))
    )


def plan_ingestion(
    files: DataFrame, ledger: DataFrame, landed_before: datetime | None
) -> DataFrame:
    """Return the ledger advanced over all pending rows, or only those timestamped before ``landed_before``."""
    until = (
        (landed_before - _EPOCH) // timedelta(microseconds=1) if landed_before else _END
    )
    since = F.coalesce("until", F.lit(_BEGINNING))
    return files.join(ledger.select("file", "until"), "file", "left").select(
        "file",
        "modified_at",
        since.alias("since"),
        F.greatest(since, F.lit(until)).alias("until"),
    )


def filter_latest_ingestion(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows in the ledger's latest ingestion. A null timestamp is treated as the latest in its file."""
    batch_files = ledger.filter("since < until")
    (min_mtime,) = batch_files.agg(F.unix_micros(F.min("modified_at"))).first()
    # Spark pushes this filter down to the file listing, so older files are never opened.
    recent_df = df.filter(
        _modified_at() >= F.timestamp_micros(F.lit(min_mtime).cast("bigint"))
    ).select("*", _file_id())
    timestamp = F.coalesce(F.unix_micros("landed_at"), F.lit(_END - 1))
    return (
        recent_df.join(batch_files, "file")
        .filter((F.col("since") <= timestamp) & (timestamp < F.col("until")))
        .select(df.columns)
    )
