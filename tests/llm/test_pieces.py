"""Test n-best segmentation against exhaustive search and SentencePiece, and check round-trip decoding."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spatecast.llm import pieces, queries
from spatecast.llm.tokens import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_random_text,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


def make_unigram_model_proto(scores: dict[str, float]) -> bytes:
    """Build the serialised protobuf for a unigram model with byte fallback and no normalisation."""

    def encode_message(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_message(
            1,
            encode_message(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    entries = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    entries += [
        encode_piece(text, score, normal_type) for text, score in scores.items()
    ]
    byte_fallback_spec = b"\x98\x02\x01"
    keep_whitespace_spec = b"\x20\x00"
    return b"".join(
        [
            *entries,
            encode_message(2, byte_fallback_spec),
            encode_message(3, keep_whitespace_spec),
        ]
    )


def reference_nbest_scores(model, library, text: str, n: int) -> list[float]:
    """Return the ``n`` best segmentation scores, using dynamic programming over every prefix of the full text."""
    text, best_scores = text and f" {text}", [[0.0]]
    for end in range(1, len(text) + 1):
        scores = []
        for start in range(max(end - 16, 0), end):
            substring = text[start:end]
            piece_id = library.piece_to_id(substring.replace(" ", SPACE_MARKER))
            if not (library.is_unknown(piece_id) or SPACE_MARKER in substring):
                scores += [
                    prefix_score + model.score([piece_id])
                    for prefix_score in best_scores[start]
                ]
            elif len(substring) == 1:
                fallback_ids = [
                    library.piece_to_id(f"<0x{byte:02X}>")
                    for byte in substring.encode()
                ]
                scores += [
                    prefix_score + model.score(fallback_ids)
                    for prefix_score in best_scores[start]
                ]
        best_scores.append(sorted(scores, reverse=True)[:n])
    return best_scores[-1]


def decode_paths(result: dict) -> list[list[int]]:
    paths = [list(result["ids"]) for _ in result["nbest"]]
    for path, entry in zip(paths, result["nbest"]):
        for edit in reversed(entry["edits"]):
            path[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
    return paths


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text(f"aehnrst  .\né漢🦩{SPACE_MARKER}", max_size=40), min_size=1, max_size=4
    ),
    n=st.integers(1, 12),
)
@example(texts=["the the the the the the", "aaaaaaaaaaaaaaaaaaaaaaa", "1", ""], n=30)
def test_segment_returns_nbest_distinct_segmentations(model, library, texts, n):
    results = pieces.segment(model, pa.array(texts), n).to_pylist()
    for text, result in zip(texts, results, strict=True):
        paths, scores = decode_paths(result), [
            entry["score"] for entry in result["nbest"]
        ]
        assert (
            scores
            == reference_nbest_scores(model, library, text, n)
            == [model.score(path) for path in paths]
        )
        assert paths[0] == result["ids"] and len(set(map(tuple, paths))) == len(paths)
        assert {library.decode(path) for path in paths} == {text}
        assert pieces.segment(model, pa.array([text]), n).to_pylist() == [result]


@pytest.mark.parametrize("steps", [1, 1024])
def test_unigram_ranking_matches_sentencepiece(tmp_path, steps):
    """Use a synthetic vocabulary whose scores are multiples of ``1 / steps``, so floating-point sums are exact."""
    rng = random.Random(0)
    model_path = tmp_path / "unigram.model"
    vocabulary = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product(f"abé{SPACE_MARKER}", repeat=length)
    ]
    model_path.write_bytes(
        make_unigram_model_proto(
            {text: -rng.randint(steps, 12 * steps) / steps for text in vocabulary}
        )
    )
    model = pieces.PieceModel(str(model_path))
    library = SentencePieceProcessor(model_file=str(model_path))
    texts = ["".join(rng.choices("aabbé ", k=length)) for length in range(1, 60)]
    for text, result in zip(
        texts, pieces.segment(model, pa.array(texts), 6).to_pylist(), strict=True
    ):
        expected = [
            sum(map(library.get_score, ids))
            for ids in library.nbest_encode_as_ids(text, 6)
        ]
        assert [entry["score"] for entry in result["nbest"]] == expected
        assert [
            sum(map(library.get_score, ids)) for ids in decode_paths(result)
        ] == expected
        assert {library.decode(ids) for ids in decode_paths(result)} == {text}


def test_best_path_scores_at_least_as_high_as_greedy_merges(model, library):
    text = "Unquestionably, the watershed's gauges overflowed yesterday."
    (result,) = pieces.segment(model, pa.array([text]), 1).to_pylist()
    assert result["nbest"][0]["score"] >= model.score(library.encode(text))
    assert model.decode(
        pa.array([[1, *library.encode(text), None, 2], None, [200]])
    ).to_pylist() == [text, "", "�"]


def test_edge_case_segmentations_round_trip(spark, model):
    docs = documents(
        spark, make_edge_case_rows(), "ids", "segmented", "entry", "rank", "decoded"
    )
    ranked_df = pieces.explode_segmentations(
        pieces.with_segmentations(docs, model, n=3)
    )
    rows = pieces.with_decoded_text(ranked_df, model).collect()
    assert sum(row.rank == 1 for row in rows) == len(make_edge_case_rows())
    assert sorted(row.rank for row in rows if row.doc_id in (0, 1, -5)) == [
        1,
        1,
        1,
        2,
        3,
    ]
    for row in rows:
        assert (row.decoded, row.score) == (row.text or "", model.score(row.ids))
        assert (row.segmented, row.entry) == ("own segmented", "own entry")


def test_empty_input_returns_no_rows(spark, model):
    assert (
        pieces.with_decoded_text(
            pieces.with_segmentations(documents(spark, []), model), model
        ).collect()
        == []
    )


def test_best_segmentations_round_trips_every_document(spark, tiny_dir):
    summary_df = queries.best_segmentations(spark, tiny_dir).selectExpr(
        "count(*)", "every(round_trip)", "max(size(nbest))"
    )
    assert summary_df.first() == (
        queries.corpus_table(spark, tiny_dir, "documents").count(),
        True,
        4,
    )


def test_best_segmentations_scores_match_exhaustive_search(
    spark, model, library, tmp_path
):
    texts = [*EDGE_CASE_TEXTS[:8], *(make_random_text(seed, 40) for seed in range(6))]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts,
        sorted(queries.best_segmentations(spark, tmp_path).collect()),
        strict=True,
    ):
        assert [entry.score for entry in row.nbest] == reference_nbest_scores(
            model, library, text or "", 4
        )
        assert {library.decode(path) for path in decode_paths(row)} == {text or ""}
