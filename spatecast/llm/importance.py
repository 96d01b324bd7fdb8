"""Sample documents that resemble a target dataset, using importance resampling over hashed word n-grams.

See Xie et al., "Data selection for language models via importance resampling" (2023). Each bucket is scored by the
log ratio of its smoothed frequencies in the target and the corpus. A document's weight is the mean log ratio of its
n-grams. Adding Gumbel noise and taking the top-ranked documents gives a sample without replacement.

Texts are tokenized and dictionary-encoded with Arrow kernels. Each n-gram is then a pair of integer ids, so every
distinct n-gram is hashed once and its string is never built.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once
from spatecast.functions.naming import unique_column_name
from spatecast.llm.arrays import lengths_to_offsets
from spatecast.llm.tasks import iter_row_slices, sliced_udf
from spatecast.operators.ordering import random_tiebreaker, with_running_total
from spatecast.runtime import BroadcastValue, concurrently, materialize

# Log ratios, weights and noise are fixed-point integers (thousandths), so sums are independent of summation order.
SCALE = 1000

# Matches all non-alphanumeric ASCII characters in lowercased text.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for n-gram hashing and sampling.

    N-grams of up to ``max_words`` words are hashed into ``buckets`` buckets, which bounds the size of the collected
    and broadcast data. ``percent`` is the percentage to sample of the documents with at least ``min_words`` words.
    """

    buckets: int = 10_000
    max_words: int = 2
    min_words: int = 20
    percent: int = 25
    seed: int = 7


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts as one flat dictionary-encoded array, with each text's offset into it."""
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts.fill_null("")).cast(pa.binary()), _SEPARATORS
    )
    tokens = pc.list_flatten(token_lists)
    # Leading and trailing separators produce empty tokens.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        pc.dictionary_encode(tokens.filter(is_word)),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def _extend_crc32(checksums: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Update each running CRC-32 checksum with the corresponding suffix."""
    return np.fromiter(
        map(crc32, suffixes.tolist(), checksums.tolist()), np.int64, len(checksums)
    )


def hash_ngrams_to_buckets(
    texts: pa.Array, settings: ResamplingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket for each n-gram length and start position, along with each text's word offset.

    N-grams that would extend past the end of their text get the out-of-range sentinel ``settings.buckets``.
    """
    words, offsets = _dictionary_encode_words(texts)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = words.indices.to_numpy()
    buckets = np.full((settings.max_words, len(word_ids)), settings.buckets, np.int32)
    ngram_ids = word_ids
    checksums = _extend_crc32(np.zeros(len(vocabulary), np.int64), vocabulary)
    suffixes = np.array([b" "], object) + vocabulary
    for shift, row in enumerate(buckets):
        if shift:
            pairs = pc.dictionary_encode(
                ngram_ids[:-1].astype(np.int64) << 32 | word_ids[shift:]
            )
            ngram_ids = pairs.indices.to_numpy()
            unique_pairs = pairs.dictionary.to_numpy()
            checksums = _extend_crc32(
                checksums.take(unique_pairs >> 32),
                suffixes.take(unique_pairs & 0xFFFFFFFF),
            )
        row[: len(ngram_ids)] = (checksums % settings.buckets).take(ngram_ids)
        invalid_starts = (offsets[1:, None] - np.arange(1, shift + 1)).ravel()
        row[invalid_starts[invalid_starts >= 0]] = settings.buckets
    return buckets, offsets


def bucket_counts(
    df: DataFrame, settings: ResamplingSettings, text_column: str = "text"
) -> np.ndarray:
    """Count n-grams per bucket over the full texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets + 1, np.int64)
        for texts in iter_row_slices(batch.column(0) for batch in batches):
            counts += np.bincount(
                hash_ngrams_to_buckets(texts, settings)[0].ravel(),
                minlength=len(counts),
            )
        nonempty_buckets = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "count"]
        )

    partials_df = df.select(text_column).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    buckets, totals = (
        column.to_numpy()
        for column in partials_df.groupBy("bucket").sum("count").toArrow().columns
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[buckets] = totals
    return counts


def fit_log_ratios(
    df: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    text_column: str = "text",
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log ratio with add-one smoothing. Either DataFrame may be empty."""
    corpus_freq, target_freq = concurrently(
        df.sparkSession,
        lambda: bucket_counts(df, settings, text_column),
        lambda: bucket_counts(target_df, settings, text_column),
    )
    corpus_freq = corpus_freq + 1.0
    target_freq = target_freq + 1.0
    return np.floor(
        SCALE
        * np.log(target_freq * corpus_freq.sum() / (corpus_freq * target_freq.sum()))
    ).astype(np.int64)


def with_importance(
    df: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingSettings = ResamplingSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and the importance ``weight``, computed over each document's full text.

    ``n_features`` counts n-grams including duplicates, and ``weight`` is their mean log ratio, rounded down. Null
    texts and texts without words have weight 0, and duplicate texts have equal weights. Other columns are preserved
    unless they share a name with an output column, and empty input yields empty output.
    """
    broadcast = BroadcastValue(df.sparkSession, np.append(log_ratios, 0))
    names = ["n_words", "n_features", "weight"]

    def compute_weights(texts: pa.Array) -> pa.Array:
        buckets, offsets = hash_ngrams_to_buckets(texts, settings)
        totals = np.diff(
            lengths_to_offsets(broadcast.value.take(buckets).sum(axis=0))[offsets]
        )
        n_words = np.diff(offsets)
        n_features = np.maximum(
            n_words[:, None] - np.arange(settings.max_words), 0
        ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [n_words, n_features, totals // np.maximum(n_features, 1)], names
        )

    tmp_column = unique_column_name(df, "weighed")
    weight_udf = sliced_udf(
        compute_weights, ", ".join(f"{name} bigint" for name in names)
    )
    weighted_df = df.select("*", evaluate_once(**{tmp_column: weight_udf(text_column)}))
    return weighted_df.withColumns(
        {name: F.col(tmp_column)[name] for name in names}
    ).drop(tmp_column)


def _gumbel_noise(id_column: str, seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(
    weighted_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a ``score`` (weight plus Gumbel noise derived from the seed and id) and a ``rank`` for sampled rows.

    Ranks start at 1 in descending score order and are null for unsampled rows. Ties are broken by smaller id. A null
    id sorts first and gets the same noise as an empty string. Duplicate rows are ranked separately. Other columns are
    preserved and shuffled once, so drop large columns beforehand. Empty input yields empty output.
    """
    sort_key, tiebreaker, row_index = (
        unique_column_name(weighted_df, name) for name in ("place", "lot", "ahead")
    )
    is_short = F.col("n_words") < settings.min_words
    scored_df = weighted_df.withColumn(
        "score", F.col("weight") + _gumbel_noise(id_column, settings.seed)
    )
    sort_expr = F.struct(
        is_short.alias("is_short"),
        (-F.col("score")).alias("falling"),
        F.col(id_column).alias("id"),
    )
    materialized_df = materialize(
        scored_df.withColumns({sort_key: sort_expr, tiebreaker: random_tiebreaker()})
    )
    sample_size = materialized_df.filter(~is_short).count() * settings.percent // 100
    ranked_df = with_running_total(
        materialized_df, row_index, F.lit(1), [sort_key], F.col(tiebreaker)
    )
    is_sampled = ~is_short & (F.col(row_index) < sample_size)
    return ranked_df.withColumn("rank", F.when(is_sampled, F.col(row_index) + 1)).drop(
        sort_key, tiebreaker, row_index
    )
