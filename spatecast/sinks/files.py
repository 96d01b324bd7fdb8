"""Read and write named text files on the executors.

Spark's built-in writers generate their own file names. Forecast consumers expect ``<slug>_<what>.csv``, so
Spark builds each file's content and a task writes it under the expected name.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spatecast.functions.formatting import format_cell, quote_csv_field
from spatecast.functions.lists import concat_ordered
from spatecast.sinks.storage import SharedFolder

# Size in bytes at which a batch of files is flushed between Spark and Python.
BATCH_BYTES = 4 * 2**20

_PERCENT_CODES = {"%": "%25", "/": "%2F", "\\": "%5C"}
_WITHDRAWN_MESSAGE = "Withdrawn: the latest run has no result for this page."
_NOTICES = {
    "csv": "withdrawn\n",
    "json": '{"withdrawn":true}',
    "geojson": '{"type":"FeatureCollection","features":[],"withdrawn":true}',
    "svg": f'<svg xmlns="http://www.w3.org/2000/svg"><text y="20">{_WITHDRAWN_MESSAGE}</text></svg>',
    "html": f'<!DOCTYPE html>\n<html lang="en"><head><title>Withdrawn</title></head><body>{_WITHDRAWN_MESSAGE}</body></html>\n',
}


def stored_name(file_name: Column | str) -> Column:
    """Return the file name used in storage, with separators percent-encoded to prevent path traversal."""
    for character, code in _PERCENT_CODES.items():
        file_name = F.replace(file_name, F.lit(character), F.lit(code))
    return file_name


def csv_documents(
    rows: DataFrame,
    order_by: Column | str,
    *,
    omit: tuple[str, ...] = (),
    exact: bool = False,
) -> DataFrame:
    """Build one CSV string per watershed, with a header. Doubles use two decimal places unless ``exact`` is set.

    ``rows`` must contain at most a few rows per watershed and day to keep the string size bounded.
    """
    schema = rows.drop("watershed_id", *omit).schema
    cells = []
    for field in schema:
        text = format_cell(F.col(field.name), field.dataType, exact)
        cells.append(quote_csv_field(text) if field.dataType == StringType() else text)
    header = F.lit(",".join(schema.names) + "\n")
    line = F.concat(F.concat_ws(",", *cells), F.lit("\n"))
    return rows.groupBy("watershed_id").agg(
        F.concat(header, concat_ordered(line, order_by)).alias("content")
    )


def withdrawal_notice(file_name: Column | str) -> Column:
    """Return the placeholder content that replaces a stale file, in the format matching its extension."""
    extension = F.substring_index(file_name, ".", -1)
    return F.coalesce(
        *(
            F.when(extension == file_type, notice)
            for file_type, notice in _NOTICES.items()
        ),
        F.lit(""),
    )


def _store(
    folder: SharedFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["stored_name"].to_pylist(), batch["content"]):
            with folder.create(name) as file:
                file.write(content.as_buffer())
        yield batch.drop_columns("content")


def write_files(documents: DataFrame, folder: SharedFolder) -> DataFrame:
    """Write each row's ``content`` to its ``file_name``. Nothing is written until an action runs on the result."""
    documents = documents.withColumn("stored_name", stored_name("file_name"))
    return documents.mapInArrow(
        partial(_store, folder), documents.drop("content").schema
    )


def _load_file_contents(
    folder: SharedFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["stored_name"].to_pylist(), 1):
            with folder.open(name) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.string())
                )
                contents, buffered_bytes = [], 0


def read_files(listing: DataFrame, folder: SharedFolder) -> DataFrame:
    """Add each file's ``content`` to a file listing returned by ``write_files``.

    File sizes are unknown from a batch of names, so each task buffers only a few megabytes of content at a time.
    """
    output_schema = StructType([*listing.schema, StructField("content", StringType())])
    return listing.mapInArrow(partial(_load_file_contents, folder), output_schema)
