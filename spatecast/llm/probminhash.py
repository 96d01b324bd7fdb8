"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches that estimate it.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020). For texts with no repeated shingles, the measure equals the standard Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spatecast.llm.arrays import (
    GOLDEN_GAMMA,
    count_distinct,
    splitmix64,
    lengths_to_offsets,
    element_row_indices,
)
from spatecast.llm.words import Words, hash_ngrams


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, as sorted hashes, occurrence counts and per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles of ``size`` lower-case words. Shorter or empty texts are padded to a single shingle."""
        words = Words(texts)
        word_counts = np.diff(words.offsets)
        pad_lengths = np.maximum(size - word_counts, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0)
        return cls(
            *count_distinct(
                *hash_ngrams(
                    padded, lengths_to_offsets(word_counts + pad_lengths), range(size)
                )
            )
        )

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the probability Jaccard similarity of the texts at the given indices.

        This is the sum over shared shingles i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).
        After sorting by x / y, the maximum is the y term before i and the x term from i onward.
        """
        left, right = (
            slice(self.offsets[idx], self.offsets[idx + 1])
            for idx in (left_idx, right_idx)
        )
        positions = np.searchsorted(self.hashes[right], self.hashes[left])
        is_shared = self.hashes[right].take(positions, mode="clip") == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left].sum() - x.cumsum() + x
        y_prefix_sum = self.weights[right].sum() - y.sum() + y.cumsum() - y
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def sketches(self, n_registers: int) -> np.ndarray:
        """Return a sketch of ``n_registers`` bytes per text. The fraction of matching registers estimates similarity.

        Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register,
        which stores a one-byte hash of the earliest shingle. All processes advance together, and each stops once its
        time passes that of every register of its text, so most shingles of a long text need only one draw.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        min_seeds = np.zeros(n_texts * n_registers, np.uint64)
        seeds = self.hashes
        rates = self.weights
        text_idx = element_row_indices(self.offsets)
        last_times = np.zeros(len(self.hashes))
        n_draws = 0
        while len(seeds):
            # Grow the batch size, because the few shingles of a short text each need many arrivals.
            draw_idx = np.arange(
                n_draws, n_draws + max(n_draws // 2, 1), dtype=np.uint64
            )
            random_bits = splitmix64(seeds + draw_idx[:, None] * GOLDEN_GAMMA)
            uniform = ((random_bits >> 24).view(np.int64) + 1) * 2.0**-40
            times = last_times - np.log(uniform).cumsum(axis=0) / rates
            register_idx = text_idx * n_registers + (
                (random_bits & 0xFFFFFF) * n_registers >> 24
            ).view(np.int64)
            np.minimum.at(min_times, register_idx.ravel(), times.ravel())
            new_minima = np.flatnonzero(times == min_times[register_idx])
            min_seeds[register_idx.ravel()[new_minima]] = seeds[new_minima % len(seeds)]
            active = np.flatnonzero(
                times[-1]
                < min_times.reshape(n_texts, n_registers).max(axis=1)[text_idx]
            )
            seeds = seeds[active]
            rates = rates[active]
            text_idx = text_idx[active]
            last_times = times[-1][active]
            n_draws += len(draw_idx)
        return splitmix64(
            ~min_seeds.reshape(n_texts, n_registers)
            + np.arange(n_registers, dtype=np.uint64)
        ).astype(np.uint8)
