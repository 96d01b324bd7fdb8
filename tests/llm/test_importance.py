"""Test importance resampling against a reference that enumerates every n-gram. All texts are synthetic."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from spatecast.llm import importance, queries
from spatecast.llm.importance import ResamplingSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets_of(text: str | None, longest: int = 2) -> list[int]:
    words = tokenize(text)
    ngrams = (
        words[i : i + length]
        for length in range(1, longest + 1)
        for i in range(len(words) - length + 1)
    )
    return [crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def gumbel_noise(doc_id: object) -> int:
    hash_value = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("aB9É_ \n\x00🙂", max_size=12),
        max_size=6,
    ),
    st.integers(1, 4),
)
def test_ngram_hash_buckets_match_reference(texts, longest):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    buckets, offsets = importance.hash_ngrams_to_buckets(
        sliced, ResamplingSettings(max_words=longest)
    )
    actual = [
        doc_buckets[doc_buckets < 10_000].tolist()
        for doc_buckets in np.split(buckets, offsets[1:], axis=1)[:-1]
    ]
    assert actual == [buckets_of(text, longest) for text in texts]


def test_importance_sample_matches_reference_ranking(spark, sample_dir, tmp_path):
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts = dict(
        enumerate(
            [
                *sample_texts,
                *EDGE_CASE_TEXTS,
                make_random_text(0, 19),
                make_random_text(0, 20),
                make_random_text(1, 200_000),
            ],
            -3,
        )
    )
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    (tmp_path / "benchmark.parquet").symlink_to(f"{sample_dir}/benchmark.parquet")

    features = {doc_id: buckets_of(text) for doc_id, text in texts.items()}
    target_features = map(
        buckets_of, pq.read_table(tmp_path / "benchmark.parquet")["text"].to_pylist()
    )
    corpus_counts, target_counts = (
        Counter(bucket for buckets in dataset for bucket in buckets)
        for dataset in (features.values(), target_features)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[i] + 1) * corpus_total / ((corpus_counts[i] + 1) * target_total)
        for i in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weights = {
        doc_id: sum(log_ratios[i] for i in buckets) // max(len(buckets), 1)
        for doc_id, buckets in features.items()
    }
    scores = {
        doc_id: weight + gumbel_noise(doc_id) for doc_id, weight in weights.items()
    }
    ranked = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, text in texts.items()
        if len(tokenize(text)) >= 20
    )
    selected = ranked[: len(ranked) // 4]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(selected, 1)}

    assert len({score for score, _ in selected}) < len(selected)
    expected = [
        (
            doc_id,
            len(features[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in texts
    ]
    assert sorted(queries.importance_sample(spark, tmp_path).collect()) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(
        spark, make_edge_case_rows(), "weighed", "place", "lot", "rank", "weight"
    )
    empty_df = documents(spark, [])
    keep_all_settings = ResamplingSettings(min_words=1, percent=100)
    log_ratios = importance.fit_log_ratios(empty_df, empty_df)
    rows = importance.resample(
        importance.with_importance(docs_df, log_ratios), keep_all_settings
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    for row in rows:
        assert (row.n_features, row.weight, row.rank is None) == (
            len(buckets_of(row.text)),
            0,
            not tokenize(row.text),
        )
        assert row.score == gumbel_noise("" if row.doc_id is None else row.doc_id)
        assert (row.weighed, row.place, row.lot) == (
            "own weighed",
            "own place",
            "own lot",
        )
    ranks = sorted(row.rank for row in rows if row.rank)
    assert ranks == list(range(1, len(ranks) + 1))
    assert (
        importance.resample(importance.with_importance(empty_df, log_ratios)).collect()
        == []
    )
