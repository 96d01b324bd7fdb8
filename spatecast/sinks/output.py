"""Access to a job's output directory."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spatecast.runtime import (
    arrow_batches_of,
    hadoop_path,
    materialize,
    scratch_path,
    short_lived_copies,
)
from spatecast.settings import STORAGE_PERIOD
from spatecast.sinks.files import (
    BATCH_BYTES,
    read_files,
    withdrawal_notice,
    write_files,
)
from spatecast.sinks.storage import SharedFolder, shared_folder
from spatecast.sinks.tables import StoredTable
from spatecast.sinks.tally import NamedCounters

log = logging.getLogger(__name__)


class Output:
    """Manages ``tables/``, ``reports/``, ``prepared/`` inputs, and published ``files/`` with their listings and claims.

    ``folder`` defaults to a new directory in the cluster's shared scratch storage. File names use the slugs
    from ``watersheds`` if that table is given, and the watershed id otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        watersheds: DataFrame | None = None,
    ):
        self.spark, self.watersheds = spark, watersheds
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_path(spark, "output")
        )

    @cached_property
    def files(self) -> SharedFolder:
        """The directory of published files, accessible from executors."""
        return self.checked().files

    def checked(self) -> "Output":
        """Verify access to ``files/`` up front, so the job fails before any expensive work if it is unreachable."""
        self.files = shared_folder(self.spark, f"{self.folder}/files")
        return self

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        period: str = STORAGE_PERIOD,
    ) -> StoredTable:
        """Return a handle to a result table, which may not exist yet."""
        return StoredTable(
            self.spark, f"{self.folder}/tables/{name}", keys, schema, period=period
        )

    def report_table(self, name: str, keys: Sequence[str] = ()) -> StoredTable:
        """Return a handle to a report table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/reports/{name}", keys)

    def prepared_table(self, name: str) -> StoredTable:
        """Return an input table prepared by the daily run. Unlike results, it is written even for a rejected run."""
        return StoredTable(self.spark, f"{self.folder}/prepared/{name}")

    def superseded(self) -> list[str]:
        """List the superseded directories of all tables in this output, for the storage retention job."""
        table_paths = set()
        for pattern in ("{tables,reports,prepared,listings,claims}/*", "tables/*/*"):
            hadoop_fs, marker_glob = hadoop_path(
                self.spark, f"{self.folder}/{pattern}/[0-9]*/_SUCCESS"
            )
            table_paths |= {
                marker.getPath().getParent().getParent().toString()
                for marker in hadoop_fs.globStatus(marker_glob)
            }
        return [
            folder
            for path in sorted(table_paths)
            for folder in StoredTable(self.spark, path).superseded()
        ]

    def report(self, name: str, findings: DataFrame) -> None:
        """Write rejected or flagged records to a report table, and log a warning if there are any."""
        table = self.report_table(name)
        counters = NamedCounters()
        table.replace(counters.of(findings, found=F.count("*")))
        if row_count := counters.totals()["found"]:
            log.warning(
                "The report of %s has %d rows; see %s",
                name.replace("_", " "),
                row_count,
                table.path,
            )

    def publish(
        self, suffix: str, documents: DataFrame, part_col: str | None = None
    ) -> DataFrame:
        """Write each watershed's ``content`` to ``<slug>_<suffix>`` and return the file listing.

        If a watershed has several documents, ``part_col`` distinguishes them: ``<slug>_<part>_<suffix>``.
        """
        prefix = F.format_string("watershed-%d", "watershed_id")
        if self.watersheds is not None:
            documents = documents.join(
                self.watersheds.select("watershed_id", "slug"), "watershed_id", "left"
            )
            prefix = F.coalesce("slug", prefix)
        file_name = F.concat_ws("_", prefix, part_col or F.lit(None), F.lit(suffix))
        return self.publish_named(
            suffix, documents.withColumn("file_name", file_name).drop("slug")
        )

    def publish_named(self, listing_name: str, documents: DataFrame) -> DataFrame:
        """Write each document to its ``file_name``, replacing the files previously published under ``listing_name``.

        A previous file with no replacement is overwritten with a withdrawal notice, so stale content never
        appears current. File names are recorded in the claims table before writing, so files left by an
        interrupted publish are replaced too.
        """
        listing, claims = (
            StoredTable(self.spark, f"{self.folder}/{kind}/{listing_name}")
            for kind in ("listings", "claims")
        )
        last_claim_label = claims.label
        label = str(int(last_claim_label or 0) + 1)
        with short_lived_copies():
            documents = materialize(documents).withColumn("is_current", F.lit(True))
            if last_claim_label:
                previous_files = (
                    (listing if listing.label == last_claim_label else claims)
                    .read()
                    .select("file_name")
                )
                stale_files = previous_files.join(documents, "file_name", "left_anti")
                notices = stale_files.withColumn(
                    "content", withdrawal_notice("file_name")
                )
                documents = documents.unionByName(notices, allowMissingColumns=True)
            claims.replace(documents.select("file_name"), label)
            written_files = (
                write_files(documents, self.files)
                .filter("is_current")
                .drop("is_current")
            )
            with arrow_batches_of(self.spark, BATCH_BYTES):
                return listing.replace(written_files, label)

    def read_back(self, listing: DataFrame) -> DataFrame:
        """Add the stored ``content`` to a listing of published files."""
        return read_files(listing, self.files)
