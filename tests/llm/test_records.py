"""Test record files: binary format, round trips, shuffled reads and corruption detection."""

import struct
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spatecast.llm import queries, records
from spatecast.llm.tokens import TokenEncoder, get_tokenizer_path, with_token_ids
from tests.llm.corpora import documents, make_edge_case_rows


def masked(data: bytes) -> int:
    crc_bits = f"{crc32(data):032b}"
    return (int(crc_bits[-15:] + crc_bits[:-15], 2) + 0xA282EAD8) % 2**32


def scan_records(data: bytes):
    """Parse a file's records sequentially and verify their checksums, without using the index."""
    while data:
        length, length_crc = struct.unpack_from("<QI", data)
        payload, (payload_crc,) = data[12 : 12 + length], struct.unpack_from(
            "<I", data, 12 + length
        )
        assert (length_crc, payload_crc) == (masked(data[:8]), masked(payload))
        has_id, doc_id, id_bytes = struct.unpack_from("<?qB", payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload[10:], f"<u{id_bytes}"
        ).tolist()
        data = data[16 + length :]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records")
    encoder = TokenEncoder(get_tokenizer_path(queries.BYTE_BPE_FILE), 2)
    docs = documents(
        spark, make_edge_case_rows(), "ids", "file", "offset", "start", "range_number"
    )
    return (
        records.write_records(
            with_token_ids(docs, encoder), str(output_dir), encoder.id_bytes
        ),
        output_dir,
    )


def test_records_are_written_in_id_order_and_round_trip(stored, library_ids):
    index_df, output_dir = stored
    file_records = [
        record
        for file in sorted(output_dir.glob("*.records"))
        for record in scan_records(file.read_bytes())
    ]
    expected = [
        (doc_id, [*library_ids(text), 2]) for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(file_records, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in file_records] == [
        None,
        None,
        -5,
        *range(10),
        50,
        50,
        50,
    ]

    rows = sorted(
        records.read_records(index_df, str(output_dir)).collect(),
        key=lambda row: row.start,
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == file_records
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in file_records[:-1]),
    ]


def test_shuffled_read_order_is_determined_by_seed(stored):
    index_df, output_dir = stored
    first_order, same_seed_order, other_seed_order = (
        [
            row.start
            for row in records.read_records(index_df, str(output_dir), seed).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert first_order == same_seed_order != other_seed_order
    assert (
        first_order
        != sorted(first_order)
        == sorted(other_seed_order)
        == sorted(row.start for row in index_df.collect())
    )


def test_decode_record_detects_corruption_and_truncation():
    record = records.encode_record(b"made-up body")
    assert records.decode_record(record) == b"made-up body"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(records.CorruptRecordError):
                records.decode_record(corrupted)


def test_corrupt_file_fails_read_and_completed_output_is_not_overwritten(
    spark, tmp_path
):
    sequences_df = spark.createDataFrame(
        [(1, b"abcd"), (2, None)], "doc_id bigint, ids binary"
    )
    index_df = records.write_records(sequences_df, str(tmp_path), 2)
    assert sorted(index_df.select("doc_id", "n_tokens").collect()) == [(1, 2), (2, 0)]
    with pytest.raises(FileExistsError):
        records.write_records(sequences_df, str(tmp_path), 2)
    file = min(tmp_path.glob("*.records"))
    file.write_bytes(file.read_bytes().replace(b"abcd", b"abcx"))
    with pytest.raises(PythonException, match=f"byte 0 of {file.name} is damaged"):
        records.read_records(index_df, str(tmp_path)).collect()


def test_write_splits_hot_key_across_files_and_tolerates_task_retries(
    spark, tmp_path, monkeypatch
):
    write_files = records._write_files

    def fail_on_first_attempt(*args):
        for i, entry in enumerate(write_files(*args)):
            if i == 5 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("staged loss of a task")
            yield entry

    monkeypatch.setattr(records, "_write_files", fail_on_first_attempt)
    sequences_df = spark.range(4000).select(
        F.lit(7).alias("doc_id"),
        F.format_string("%04d", "id").cast("binary").alias("ids"),
    )
    index_df = records.write_records(sequences_df, str(tmp_path), 2)
    assert index_df.groupBy("file").count().agg(F.max("count")).first()[0] < 1000
    rows = records.read_records(index_df, str(tmp_path)).collect()
    assert sorted(int(row.ids.replace(b"\0", b"")) for row in rows) == list(range(4000))
    assert sorted(row.start for row in rows) == list(range(0, 8000, 2))


def test_empty_input_writes_no_records(spark, tmp_path):
    index_df = records.write_records(
        spark.createDataFrame([], "doc_id bigint, ids binary"), str(tmp_path), 2
    )
    assert (
        records.read_records(index_df, str(tmp_path)).collect()
        == list(tmp_path.glob("*.records"))
        == []
    )


def test_token_records_reports_offset_length_and_checksum_per_document(
    spark, tiny_dir, library_ids
):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_records(spark, tiny_dir).collect()) == expected
