"""Reader for plain CSV files of any size, each with its own header.

Only the start of each file is read to find its header. Spark then scans the lines, splitting large files across
tasks, and joins them to their header on the file path. Files may be compressed: bzip2 is splittable like plain
text, while gzip is limited to one task per file.
"""

import codecs
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once
from spatecast.functions.parsing import csv_fields, readable_date
from spatecast.operators.joins import union_tables
from spatecast.runtime import hadoop_path, spread
from spatecast.sinks.storage import SharedFolder, readable_folder
from spatecast.sources.uploads import is_accepted, line_readings

# Maps the file extensions that Spark recognises as compressed to PyArrow codec names.
_CODECS = {"gz": "gzip", "bz2": "bz2"}
CSV_ENDINGS = "{csv," + ",".join(f"csv.{extension}" for extension in _CODECS) + "}"

_HEADER_SCHEMA = "size bigint, header_line binary"
# A longer first line is not treated as a header. Without a limit, a file with no line feeds would be loaded in full.
_MAX_HEADER_BYTES = 64 * 2**20
# If the headers are too large to broadcast, each join key covers about this much of a file, which limits skew.
_SECTION_BYTES = 64 * 2**20


def _first_line(file: pa.NativeFile, codec: str | None) -> bytes | None:
    """Return the first non-empty line, or None if there is none or it exceeds the size limit."""
    reader = io.BufferedReader(
        pa.CompressedInputStream(file, codec) if codec else file, 2**16
    )
    line = reader.readline(_MAX_HEADER_BYTES).removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = reader.readline(_MAX_HEADER_BYTES)
    is_complete = line.endswith(b"\n") or not reader.peek(1)
    return line.removesuffix(b"\n") if line and is_complete else None


def _read_headers(folder: SharedFolder, names: pa.Array) -> pa.Array:
    headers = []
    for name in names.to_pylist():
        with folder.open(name) as file:
            try:
                headers.append(
                    (
                        file.size(),
                        _first_line(file, _CODECS.get(name.rpartition(".")[2])),
                    )
                )
            except OSError as error:
                raise OSError(f"{name} cannot be read: {error}") from error
    return pa.array(
        headers, pa.struct({"size": pa.int64(), "header_line": pa.binary()})
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _section(offset_col: str) -> Column:
    return F.floor(F.col(offset_col) / _SECTION_BYTES)


def _lines_with_headers(text_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return each ``line`` of ``files`` with its input ``split`` and its file's columns and landing time."""
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"),
        _section("_metadata.file_block_start").alias("section"),
        _strip_carriage_return(F.col("value")).alias("line"),
    )
    sections = files.withColumn(
        "section", F.explode(F.sequence(F.lit(0), _section("size")))
    )
    return lines.join(sections, ["file", "section"])


def layout_rejections(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the files that failed layout validation, with the reason and any missing columns."""
    return files.filter(~is_accepted()).select(
        *keep_cols, "path", "header_fields", "status", "missing_names"
    )


class CsvFiles:
    """Reads the files under ``folder`` whose names match ``pattern``, listed recursively at construction time.

    A file that cannot be decompressed fails the job, because partial data could be mistaken for a complete series.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str = f"*.{CSV_ENDINGS}"
    ):
        self.spark, self.folder = spark, folder
        self._text = spark.read.text(
            folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )

    def headers(self) -> DataFrame:
        """Return each ``file`` with its relative ``path``, its ``header`` and the number of ``header_fields``.

        Empty files, which Spark scans skip, are included with a null header.
        """
        listing = self.spark.createDataFrame(
            pa.table({"file": pa.array(self._text.inputFiles(), pa.string())})
        )
        root = hadoop_path(self.spark, self.folder)[1].toUri().getPath().rstrip("/")
        # A plus sign is literal in a path, so escape it to stop form decoding from turning it into a space.
        decoded_path = F.url_decode(
            F.replace(F.parse_url("file", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        folder = readable_folder(self.spark, self.folder)
        header_udf = F.arrow_udf(
            lambda names: _read_headers(folder, names), _HEADER_SCHEMA
        ).asNondeterministic()
        files = (
            spread(listing, "file")
            .withColumn("path", F.substr(decoded_path, F.lit(len(root) + 2)))
            # Normalise the join key: the scan and the listing format an empty URI authority differently.
            .select(
                F.regexp_replace("file", r"^(\w+):///", "$1:/").alias("file"),
                "path",
                header_udf("path").alias("head"),
            )
            .select(
                "file",
                "path",
                "head.size",
                _strip_carriage_return(F.col("head.header_line").cast("string")),
            )
            .toDF("file", "path", "size", "header_line")
            .select("*", evaluate_once(header=csv_fields(F.col("header_line"))))
        )
        return files.withColumn("header_fields", F.zeroifnull(F.array_size("header")))

    def readings(
        self,
        files: DataFrame,
        columns: dict[str, str],
        *keep_cols: str,
        prefix: str = "",
    ) -> DataFrame:
        """Parse the data lines of the accepted ``files`` into untyped readings, with each file's ``keep_cols``.

        ``files`` holds rows from ``headers`` with layout columns, and should be materialized so Spark knows its size.
        Files whose names do not start with ``prefix`` are not opened.
        """
        accepted_files = files.filter(is_accepted())
        text_df = self._text.filter(F.col("_metadata.file_name").startswith(prefix))
        # The file's first line cannot be identified within a split, so drop every line equal to the header.
        lines = _lines_with_headers(text_df, accepted_files).filter(
            "line != header_line AND line != ''"
        )
        return line_readings(
            union_tables([lines, self._repeated_first_lines(accepted_files)]),
            columns,
            *keep_cols,
        )

    def _repeated_first_lines(self, files: DataFrame) -> DataFrame:
        """Recover duplicates of a headerless file's first line, which count as data. Only such files are rescanned."""
        date_field = F.try_element_at(
            csv_fields(F.col("header_line")), F.col("positions")[0]
        )
        # Safe to collect: these paths are a subset of the file listing that the driver already holds.
        paths = [
            path
            for (path,) in files.filter(readable_date(date_field).isNotNull())
            .select("file")
            .collect()
        ]
        lines = _lines_with_headers(
            self._text.filter(F.col("_metadata.file_path").isin(paths)), files
        )
        counts_by_split = (
            lines.filter("line = header_line")
            .groupBy(*files.columns, "line", "split")
            .count()
        )
        is_header_split = (
            F.row_number().over(Window.partitionBy("file").orderBy("split")) == 1
        )
        duplicates = counts_by_split.withColumn(
            "count", (F.col("count") - is_header_split.cast("int")).cast("int")
        )
        return duplicates.withColumn(
            "repeat", F.explode(F.array_repeat(F.lit(True), "count"))
        )
