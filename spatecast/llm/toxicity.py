"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013) uses per-feature learning
rates, so a rare insult is learnt from a few examples. L1 regularization leaves most weights at exactly zero,
so the model is a few kilobytes and scoring a corpus needs no shuffle.

Training is sharded and has two phases. First, each shard trains independently on the features of its own texts,
toxic or clean. Only features with a non-zero weight in at least one shard are collected, and the shards then
train the weights of those features jointly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from spatecast.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    slice_by_size,
    split_rows,
)
from spatecast.llm.columns import null_to_empty
from spatecast.llm.tasks import sliced_udf
from spatecast.llm.words import Words, hash_ngrams
from spatecast.runtime import BroadcastValue, materialize, short_lived_copies

THRESHOLD = 0.7

# With fewer bits, a long non-toxic text would be likely to have a hash collision with a toxic feature.
_HASH_BITS = 40
_SLICE_BYTES = 2**18
_VECTOR_COLUMNS = ["coordinates", "values"]


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the sample of labelled documents. ``patterns`` are the word positions of the n-grams and
    skip-grams. ``stem_bytes`` are the lengths of word prefixes used as extra features, so that inflections of a word
    share weights. ``alpha``, ``beta``, ``l1`` and ``l2`` are as defined in the paper. Each task runs ``passes`` epochs
    over about ``shard_bytes`` of text: once independently, then in each of the ``rounds`` of parameter averaging.
    """

    max_examples: int = 40_000
    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 1, 2), (0, 2))
    stem_bytes: tuple[int, ...] = (4, 5, 6)
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.01
    rounds: int = 3
    passes: int = 6
    shard_bytes: int = 12 * 2**20


def _hash_features(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of every feature occurrence, and the word count of each text."""
    words = Words(texts, bare=True)
    hashes = words.hashes()
    feature_groups = [
        hash_ngrams(hashes, words.offsets, pattern) for pattern in settings.patterns
    ]
    feature_groups += [words.stems(length) for length in settings.stem_bytes]
    features = np.concatenate([values for values, _ in feature_groups]) >> (
        64 - _HASH_BITS
    )
    return (
        features.view(np.int64),
        np.concatenate([element_row_indices(offsets) for _, offsets in feature_groups]),
        np.diff(words.offsets),
    )


def _length_scale(word_counts: np.ndarray | int) -> np.ndarray:
    return (100 / np.maximum(word_counts, 20)) ** 0.25


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Maps feature hashes to model coordinates."""

    features: np.ndarray
    settings: ToxicitySettings

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize the texts as a sparse CSR matrix: coordinates, values and row offsets.

        Counts are log-scaled and only mildly length-normalized, so a few insults are still detected in a long text.
        """
        features, rows, word_counts = _hash_features(texts, self.settings)
        coordinates = self._index.get_indexer(features)
        in_vocab = np.flatnonzero(coordinates >= 0)
        packed_keys, counts = np.unique(
            rows[in_vocab] << 32 | coordinates[in_vocab], return_counts=True
        )
        rows = packed_keys >> 32
        scale = _length_scale(word_counts)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return (
            (packed_keys & 0xFFFFFFFF).astype(np.int32),
            ((1 + np.log(counts)) * scale[rows]).astype(np.float32),
            offsets,
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained classifier: the features with non-zero weights, those weights, and the intercept."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        coordinates, values, offsets = self.vocabulary.vectors(texts)
        return _sigmoid(
            self.intercept
            + np.bincount(
                element_row_indices(offsets),
                self.weights[coordinates] * values,
                len(texts),
            )
        )


class Ftrl:
    """FTRL optimizer state: per coordinate, the adjusted gradient sum ``z`` and the squared gradient sum ``n``."""

    def __init__(self, z: np.ndarray, n: np.ndarray, settings: ToxicitySettings):
        self.z, self.n, self.settings = z, n, settings

    def stiffness(self, n: np.ndarray) -> np.ndarray:
        """Return the inverse learning rate for coordinates with squared gradient sums ``n``."""
        return (
            self.settings.beta + np.sqrt(n)
        ) / self.settings.alpha + self.settings.l2

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the closed-form optimal weights, which are zero wherever ``abs(z) <= l1``."""
        z = self.z[coordinates]
        return (z.clip(-self.settings.l1, self.settings.l1) - z) / self.stiffness(
            self.n[coordinates]
        )

    def learn(self, coordinates: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one update step for a single example."""
        weights = self.weights(coordinates)
        old_n = self.n[coordinates]
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        self.n[coordinates] = new_n = old_n + gradient * gradient
        self.z[coordinates] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.settings.alpha * weights
        )

    def make_passes(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Train on the examples in order for ``settings.passes`` epochs."""
        for coordinates, values, label in examples * self.settings.passes:
            self.learn(coordinates.astype(np.intp), values, label)


def sample_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    """Return one ``toxic`` label per id for up to ``limit`` valid ids with the lowest hashes.

    Ids are prefiltered to about twice ``limit``. Otherwise every partition would send ``limit`` rows to a single task.
    """
    valid_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col("toxic").try_cast("double").isin(0, 1)
    )
    (num_ids,) = valid_df.agg(F.approx_count_distinct("doc_id")).first()
    id_hash = F.xxhash64("doc_id")
    candidates_df = valid_df.where(
        id_hash / 2.0**64 + 0.5 <= (2 * limit + 100) / max(num_ids, 1)
    )
    deduplicated_df = candidates_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    return deduplicated_df.orderBy(id_hash, "doc_id").limit(limit)


def _sample_examples(docs_df: DataFrame, labels_df: DataFrame, limit: int) -> DataFrame:
    sampled_labels_df = F.broadcast(sample_labels(labels_df, limit))
    labelled_df = docs_df.select("doc_id", null_to_empty("text").alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    examples_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    return examples_df.select(
        "toxic", "text", F.xxhash64("text", "doc_id").alias("turn")
    )


def _iter_text_slices(shard: pa.Table) -> Iterator[tuple[pa.Array, list[int]]]:
    for row_slice in slice_by_size(
        pc.binary_length(shard["text"]).to_numpy(), _SLICE_BYTES
    ):
        yield shard["text"][row_slice].combine_chunks(), shard["toxic"][
            row_slice
        ].to_pylist()


def _build_shard_vocabulary(shard: pa.Table, settings: ToxicitySettings) -> Vocabulary:
    """Build a shard's vocabulary, pruning features that are too rare to get a non-zero weight.

    Pruning does not affect the result: each occurrence changes ``z`` by less than its feature value, so a rare
    enough feature cannot exceed ``l1`` within ``passes`` epochs.
    """
    count_cutoff = int(settings.l1 / (settings.passes * _length_scale(0)))
    hash_buffer = bytearray()
    for texts, _ in _iter_text_slices(shard):
        hash_buffer += _hash_features(texts, settings)[0].data
    features = np.frombuffer(hash_buffer, np.int64)
    features.sort()
    candidates = features[: max(len(features) - count_cutoff, 0)]
    keep_mask = candidates == features[count_cutoff:]
    keep_mask[1:] &= candidates[1:] != candidates[:-1]
    return Vocabulary(candidates[keep_mask], settings)


def _vectorize_with_intercept(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize the texts and append a constant feature of 1 for the intercept."""
    coordinates, values, offsets = vocabulary.vectors(texts)
    coordinates = np.insert(coordinates, offsets[1:], len(vocabulary.features))
    return (
        coordinates,
        np.insert(values, offsets[1:], 1),
        offsets + np.arange(len(offsets)),
    )


def _select_nonzero_features(shard: pa.Table, settings: ToxicitySettings) -> pa.Table:
    """Train on a single shard and return the features with non-zero weights."""
    vocabulary = _build_shard_vocabulary(shard, settings)
    examples = []
    for texts, labels in _iter_text_slices(shard.sort_by("turn")):
        coordinates, values, offsets = _vectorize_with_intercept(vocabulary, texts)
        examples += zip(
            split_rows(coordinates, offsets), split_rows(values, offsets), labels
        )
    optimizer = Ftrl(*np.zeros((2, len(vocabulary.features) + 1)), settings)
    optimizer.make_passes(examples)
    return pa.table({"feature": vocabulary.features[optimizer.weights()[:-1] != 0]})


def _vectorize_examples(examples_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary_bc = BroadcastValue(examples_df.sparkSession, vocabulary)

    def vectorize(texts: pa.Array) -> pa.Array:
        *arrays, offsets = _vectorize_with_intercept(vocabulary_bc.value, texts)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, array) for array in arrays],
            _VECTOR_COLUMNS,
        )

    vector = sliced_udf(
        vectorize, "coordinates array<int>, values array<float>", _SLICE_BYTES
    )("text")
    return examples_df.withColumn("vector", vector).select(
        "shard", "turn", "toxic", "vector.*"
    )


def _train_shard(shard: pa.Table, initial_state: Ftrl) -> pa.Table:
    """Train from ``initial_state`` and return one row per updated coordinate.

    ``seen`` is the increase in the squared gradient sum, and ``position`` is ``z`` scaled by the learning rate.
    """
    shard, optimizer = shard.sort_by("turn"), Ftrl(
        initial_state.z.copy(), initial_state.n.copy(), initial_state.settings
    )
    optimizer.make_passes(
        list(
            zip(
                *(shard[name].to_numpy() for name in _VECTOR_COLUMNS),
                shard["toxic"].to_pylist(),
            )
        )
    )
    updated = np.flatnonzero(optimizer.n > initial_state.n)
    scaled_z = optimizer.z / optimizer.stiffness(optimizer.n)
    return pa.table(
        {
            "coordinate": updated,
            "seen": (optimizer.n - initial_state.n)[updated],
            "position": scaled_z[updated],
        }
    )


def _train_round(shards: GroupedData, optimizer: Ftrl) -> None:
    """Train all shards in parallel and average each coordinate, weighted by each shard's squared gradients.

    Summing the updates would overcorrect errors common to many shards, and an unweighted mean would dilute
    features that occur in only one shard.
    """
    optimizer_bc = BroadcastValue(shards.session, optimizer)
    updates_df = shards.applyInArrow(
        lambda shard: _train_shard(shard, optimizer_bc.value),
        "coordinate bigint, seen double, position double",
    )
    weighted_mean = F.sum(F.col("seen") * F.col("position")) / F.sum("seen")
    merged = (
        updates_df.groupBy("coordinate").agg(F.sum("seen"), weighted_mean).toArrow()
    )
    optimizer_bc.destroy()
    coordinates, delta_n, scaled_z = (column.to_numpy() for column in merged.columns)
    optimizer.n[coordinates] += delta_n
    optimizer.z[coordinates] = scaled_z * optimizer.stiffness(optimizer.n[coordinates])


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the full ``text`` of at most ``max_examples`` documents, joined to ``labels_df`` on ``doc_id``.

    Labels with a null id, or whose ``toxic`` is neither 0 nor 1, are ignored. Ids are deduplicated, keeping the
    highest label and the first text in byte order. With no examples, the model scores everything 0.5.
    """
    with short_lived_copies():
        examples_df = materialize(
            _sample_examples(docs_df, labels_df, settings.max_examples)
        )
        (total_bytes,) = examples_df.agg(F.sum(F.octet_length("text"))).first()
        num_shards = math.ceil((total_bytes or 1) / settings.shard_bytes)
        examples_df = examples_df.withColumn(
            "shard", F.pmod("turn", F.lit(num_shards)).cast("int")
        )

        def group_by_shard(df: DataFrame) -> GroupedData:
            return df.repartitionById(num_shards, "shard").groupBy("shard")

        features_df = group_by_shard(examples_df).applyInArrow(
            lambda shard: _select_nonzero_features(shard, settings), "feature bigint"
        )
        vocabulary = Vocabulary(
            np.sort(features_df.distinct().toArrow()["feature"]), settings
        )
        # Restart from zero weights. Each shard relied on different common words, whose combined weights would dominate.
        optimizer = Ftrl(*np.zeros((2, len(vocabulary.features) + 1)), settings)
        vectors_df = materialize(_vectorize_examples(examples_df, vocabulary))
        for _ in range(settings.rounds):
            _train_round(group_by_shard(vectors_df), optimizer)
    weights = optimizer.weights()
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        Vocabulary(vocabulary.features[nonzero], settings),
        weights[nonzero],
        float(weights[-1]),
    )


def _score(spark: SparkSession, model: ToxicityModel, text_column: str) -> Column:
    model_bc = BroadcastValue(spark, model)
    return sliced_udf(
        lambda texts: pa.array(model_bc.value.scores(texts)), "double", _SLICE_BYTES
    )(text_column)


def with_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the text, so duplicate texts get identical scores. Null or empty texts are scored
    by the intercept alone. Other columns are preserved, and empty input gives empty output.
    """
    scored_df = docs_df.withColumn(
        "score", _score(docs_df.sparkSession, model, text_column)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs_df.where(_score(docs_df.sparkSession, model, text_column) < threshold)
