"""Compare word hashes and token IDs against a pure Python reference and the tokenizers library."""

import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spatecast.llm.arrays import split_rows
from spatecast.llm.queries import BYTE_BPE_FILE
from spatecast.llm.tokens import TokenEncoder, get_tokenizer_path
from spatecast.llm.words import Words, hash_ngrams
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.none()
    | st.text(
        " \n\t.,'sabl1é漢🙂\N{NO-BREAK SPACE}\N{EM SPACE}\x85\x1c\x00", max_size=40
    ),
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=2)


def encode_texts(encoder: TokenEncoder, texts: list) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in split_rows(*encoder.encode(pa.array(texts, pa.string())))
    ]


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS, pattern=st.sampled_from([(0,), (0, 1), (0, 2), (0, 1, 2)]))
def test_ngram_hashes_match_iff_words_match(texts, pattern):
    words = Words(pa.array(texts, pa.string()))
    pairs = set()
    for text, hashes in zip(
        texts,
        split_rows(*hash_ngrams(words.hashes(), words.offsets, pattern)),
        strict=True,
    ):
        expected_words = re.findall(r"[^ \t-\r]+", text or "")
        pairs |= set(
            zip(
                zip(*(expected_words[offset:] for offset in pattern)),
                hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_bare_words_ignore_case_and_punctuation():
    words = Words(
        pa.array(["«Élan», “SO”—extraordinarily!", "élan so extraordinarily"]),
        bare=True,
    )
    punctuated_hashes, normalized_hashes = split_rows(words.hashes(), words.offsets)
    assert punctuated_hashes.tolist() == normalized_hashes.tolist()


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_library_token_ids(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == [[*library_ids(text), 2] for text in texts]


def test_other_tokenizers_encode_full_texts_and_widen_ids_when_needed():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [None, "", "Mixed CASE,  it's plain."]
    encoder = TokenEncoder(path, end_id=70_000)
    tokenizer = Tokenizer.from_file(path)
    assert encoder.id_bytes == 4
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 70_000]
        for t in texts
    ]
