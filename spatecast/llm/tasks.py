"""Helpers for running Python in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spatecast.llm.arrays import slice_by_size
from spatecast.runtime import task_count

Record = dict[str, Any]

_SLICE_BYTES = 2**20
# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 1024


def iter_row_slices(
    batches: Iterable[pa.Array], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches of string, binary or list values into slices at row boundaries.

    A Spark batch can hold tens of megabytes of text, and the arrays derived from a text are many times
    its size. Small slices bound memory usage and keep the arrays in the CPU cache.
    """
    for batch in batches:
        lengths = (
            pc.list_value_length(batch)
            if pa.types.is_nested(batch.type)
            else pc.binary_length(batch)
        )
        for row_slice in slice_by_size(
            lengths.fill_null(0).to_numpy() + _ROW_BYTES, slice_bytes
        ):
            yield batch[row_slice]
    # Release memory, since this worker may now sit idle while others on the same executor run.
    pa.default_memory_pool().release_unused()


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on each slice from ``iter_row_slices``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_row_slices(batches, slice_bytes))

    return F.arrow_udf(apply, return_type)


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    binary_columns = [field.name for field in schema if pa.types.is_binary(field.type)]
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += _ROW_BYTES + sum(
            len(record[name] or b"") for name in binary_columns
        )
        if buffer_bytes >= 4 * _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries. Output keys not in ``schema`` are ignored."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        return _to_record_batches(
            func(record for chunk in chunks for record in chunk.to_pylist()),
            arrow_schema,
        )

    return df.mapInArrow(apply, result_type)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[list[Record]], Iterable[Record]],
    schema: str,
    turn: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded.

    ``applyInArrow`` opens a stream per group, and that overhead dominates when most groups are tiny.
    Groups are hash-partitioned by default. If given, ``turn`` selects the partition instead, modulo the
    partition count. It must be an integer expression determined by the keys.
    """

    def apply(records: Iterator[Record]) -> Iterator[Record]:
        for _, group in groupby(records, itemgetter(*keys)):
            yield from func(list(group))

    num_partitions = task_count(df.sparkSession)
    if turn is None:
        partitioned_df = df.repartition(num_partitions, *keys)
    else:
        partitioned_df = df.repartitionById(
            num_partitions, F.pmod(turn, F.lit(num_partitions)).cast("int")
        )
    return map_records(partitioned_df.sortWithinPartitions(*keys), apply, schema)
