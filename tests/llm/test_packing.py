"""Test Hilbert curve keys and sequence packing in Hilbert order."""

import math
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spatecast.llm import packing, queries
from spatecast.llm.arrays import splitmix64
from spatecast.llm.tokens import TokenEncoder, get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, make_random_text


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_tokenizer_path(queries.BYTE_BPE_FILE), end_id=1)


def collect_sorted(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_pack_without_gaps_and_round_trip(spark, encoder, library_ids):
    docs = documents(
        spark,
        make_edge_case_rows(),
        "ids",
        "located",
        "position",
        "tie",
        "curve_key",
        "length",
    )
    packed_df = packing.pack_along_curve(docs, encoder, sequence_length=64)
    pieces = collect_sorted(packed_df)
    restored = []
    token_stream = []
    for piece in pieces:
        assert (
            divmod(len(token_stream), 64) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 64
        )
        if piece.start == 0:
            restored.append((piece.doc_id, []))
        ids = np.frombuffer(piece.ids, "<u2").tolist()
        assert (piece.start, piece.length) == (len(restored[-1][1]), len(ids))
        restored[-1][1].extend(ids)
        token_stream += ids
    assert sorted(restored, key=str) == sorted(
        ((i, [*library_ids(text), 1]) for i, text in make_edge_case_rows()), key=str
    )
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )

    sequences = sorted(
        packing.assemble_sequences(packed_df, encoder.id_bytes, 64, pad_id=9).collect()
    )
    assert [token for row in sequences for token in row.input_ids] == token_stream + [
        9
    ] * (-len(token_stream) % 64)


def test_packing_clusters_topics_regardless_of_partitioning(spark, encoder):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]
    rows = [
        (doc_id, make_random_text(doc_id, 400, alphabets[doc_id % 8]))
        for doc_id in range(240)
    ]
    pieces = collect_sorted(packing.pack_along_curve(documents(spark, rows), encoder))
    topics = [piece.doc_id % 8 for piece in pieces if piece.start == 0]
    # In random order, only one in eight adjacent pairs would share a topic.
    assert np.mean([first == second for first, second in pairwise(topics)]) > 0.7
    assert (
        collect_sorted(
            packing.pack_along_curve(
                documents(spark, rows[::-1]).repartition(5), encoder
            )
        )
        == pieces
    )


@pytest.mark.parametrize("ids", [3000, 1])
def test_large_duplicate_group_is_distributed_across_tasks(spark, encoder, ids):
    duplicates_df = spark.range(3000).select(
        (F.col("id") % ids).alias("doc_id"), F.lit("the same").alias("text")
    )
    pieces = collect_sorted(
        packing.pack_along_curve(duplicates_df, encoder).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == sorted(
        i % ids for i in range(3000)
    )
    assert max(Counter(piece.task for piece in pieces).values()) < 750


def test_empty_input_returns_no_pieces(spark, encoder):
    assert packing.pack_along_curve(documents(spark, []), encoder).collect() == []


def test_packing_layout_covers_every_token(spark, tiny_dir, library_ids):
    rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: [*library_ids(row["text"]), 1] for row in rows}
    position = 0
    for piece in collect_sorted(queries.packing_layout(spark, tiny_dir)):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset, piece.doc_tokens) == (
            *divmod(position, 2048),
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        position += piece.length
    assert position == sum(map(len, ids_by_doc.values()))


def reference_embedding(ids: list[int]) -> list[float]:
    weights = {token: math.log(1 + count) for token, count in Counter(ids).items()}
    signs = dict(zip(weights, splitmix64(np.array(list(weights), np.uint64)).tolist()))
    projections = (
        sum(w if signs[token] >> axis & 1 else -w for token, w in weights.items())
        for axis in range(6)
    )
    return [
        1 / (1 + math.exp(-1.7 * projection / math.hypot(*weights.values())))
        for projection in projections
    ]


def test_packing_layout_matches_reference_hilbert_sort(spark, tmp_path, library_ids):
    texts = dict(
        enumerate(
            [
                None,
                "",
                *(make_random_text(i % 70, 200 + 30 * (i % 70)) for i in range(80)),
            ]
        )
    )
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    ids_by_doc = {doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()}
    keys = packing.hilbert_keys(
        np.array(
            [reference_embedding(token_ids) for token_ids in ids_by_doc.values()]
        ).T
        * 1024,
        10,
    )
    token_order = [
        (doc_id, i)
        for _, doc_id in sorted(zip(keys, ids_by_doc))
        for i in range(len(ids_by_doc[doc_id]))
    ]
    expected_starts = [
        (*token, *divmod(pos, 2048))
        for pos, token in enumerate(token_order)
        if 0 in (token[1], pos % 2048)
    ]
    pieces = collect_sorted(queries.packing_layout(spark, tmp_path))
    assert [
        (piece.doc_id, piece.start, piece.sequence_id, piece.offset) for piece in pieces
    ] == expected_starts
