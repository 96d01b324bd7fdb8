"""Store token sequences as length-delimited binary records, with an offset index for random access.

All numbers are little-endian. The record layout is

    uint64 length | uint32 masked CRC-32 of the length | body | uint32 masked CRC-32 of the body

and the body layout is

    bool has_id | int64 doc_id | uint8 bytes per token id | the token ids

The index is a Parquet table named ``index`` alongside the record files. It is written last, so it also serves as
the folder's completion marker.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.llm.tasks import Record, map_records
from spatecast.operators.ordering import range_number, with_running_total
from spatecast.runtime import hadoop_path, materialize, short_lived_copies, task_count
from spatecast.sinks.storage import SharedFolder, shared_folder

_LENGTH = "<Q"
_CHECKSUM = "<I"
_BODY_HEAD = "<?qB"
_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint"
_SEQUENCE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_READ_BYTES = 4 * 2**20


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def _masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, because the plain CRC of data that ends in its own CRC is a constant."""
    checksum = crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def encode_record(body: bytes) -> bytes:
    """Frame ``body`` with a length prefix and checksums."""
    length = struct.pack(_LENGTH, len(body))
    return b"".join([length, _masked_checksum(length), body, _masked_checksum(body)])


def decode_record(record: bytes) -> bytes:
    """Validate a record's length and checksums and return its body."""
    body = record[
        struct.calcsize(_LENGTH)
        + struct.calcsize(_CHECKSUM) : -struct.calcsize(_CHECKSUM)
    ]
    if encode_record(body) != record:
        raise CorruptRecordError(
            "The length or a checksum does not match the record's body."
        )
    return body


def _write_files(
    folder: SharedFolder, id_bytes: int, rows: Iterator[Record]
) -> Iterator[Record]:
    """Write one file per range and yield index entries with a file-relative ``start``. Task retries write the same file."""
    for range_id, sequences in groupby(rows, itemgetter("range_number")):
        filename = f"part-{range_id:08d}.records"
        offset = 0
        start = 0
        with folder.create(filename) as file:
            for doc_id, ids in map(itemgetter("doc_id", "ids"), sequences):
                length = file.write(
                    encode_record(
                        struct.pack(
                            _BODY_HEAD, doc_id is not None, doc_id or 0, id_bytes
                        )
                        + ids
                    )
                )
                n_tokens = len(ids) // id_bytes
                yield dict(
                    doc_id=doc_id,
                    file=filename,
                    offset=offset,
                    length=length,
                    n_tokens=n_tokens,
                    start=start,
                )
                offset, start = offset + length, start + n_tokens


def write_records(sequences: DataFrame, path: str, id_bytes: int) -> DataFrame:
    """Write each row's ``doc_id`` and binary ``ids`` to a new folder, sorted by ``doc_id``, and return the index.

    The index holds each record's ``doc_id``, ``file``, byte ``offset`` and ``length``, ``n_tokens``, and ``start``
    (its global token offset). Null document ids sort first, and ties are broken by a hash of the tokens. Null ``ids``
    are written as an empty sequence. Each sequence is one record regardless of length, duplicate rows are preserved,
    and other columns are not stored. Empty input produces an empty index and no record files.
    """
    spark = sequences.sparkSession
    fs, index_path = hadoop_path(spark, f"{path}/index")
    if fs.exists(index_path):
        raise FileExistsError(f"{path} already holds records.")
    write_partition = partial(_write_files, shared_folder(spark, path), id_bytes)
    records_df = sequences.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    tiebreaker = F.xxhash64("ids")
    ranged_df = records_df.withColumn(
        "range_number", range_number(records_df, ["doc_id"], tiebreaker)
    )
    sorted_df = ranged_df.repartitionById(
        task_count(spark), "range_number"
    ).sortWithinPartitions("doc_id", tiebreaker)
    with short_lived_copies():
        entries = materialize(map_records(sorted_df, write_partition, _INDEX_SCHEMA))
        token_counts = materialize(
            entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
        )
        base_offsets = with_running_total(
            token_counts, "base", F.col("tokens"), ["file"], F.xxhash64("file")
        ).drop("tokens")
        index = (
            entries.join(base_offsets, "file")
            .withColumn("start", F.col("base") + F.col("start"))
            .drop("base")
        )
        index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the records stored at ``path``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _fetch_records(folder: SharedFolder, entries: Iterator[Record]) -> Iterator[Record]:
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with folder.open(filename) as file:
            for entry in file_entries:
                try:
                    body = decode_record(file.read_at(entry["length"], entry["offset"]))
                except CorruptRecordError as error:
                    raise CorruptRecordError(
                        f"The record at byte {entry['offset']} of {filename} is damaged."
                    ) from error
                has_id, doc_id, id_bytes = struct.unpack_from(_BODY_HEAD, body)
                ids = np.frombuffer(
                    body, f"<u{id_bytes}", offset=struct.calcsize(_BODY_HEAD)
                )
                record = dict(
                    doc_id=doc_id if has_id else None,
                    n_tokens=len(ids),
                    ids=ids.astype("<u4").tobytes(),
                )
                yield record | dict(start=entry["start"])


def read_records(
    index: DataFrame, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the records in ``index`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (widened to four bytes each).

    ``index`` may be any subset of the folder's index. If ``shuffle_seed`` is set, rows are returned in a reproducible
    random order. Only the index is shuffled; each record is then fetched by its offset. A corrupt record
    fails the job.
    """
    spark = index.sparkSession
    if shuffle_seed is None:
        sort_keys = ["file", "offset"]
        partitioned_df = index.repartition(
            task_count(spark), "file", F.floor(F.col("offset") / _READ_BYTES)
        )
    else:
        sort_keys = [F.xxhash64(F.lit(shuffle_seed), "start", "doc_id")]
        partitioned_df = index.repartitionByRange(task_count(spark), *sort_keys)
    return map_records(
        partitioned_df.sortWithinPartitions(*sort_keys),
        partial(_fetch_records, shared_folder(spark, path)),
        _SEQUENCE_SCHEMA,
    )
