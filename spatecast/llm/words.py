"""Tokenize batches of text into 64-bit word hashes without creating Python strings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spatecast.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    element_row_indices,
    element_positions,
)

_IS_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_NOT_PUNCTUATION = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    mask = _IS_NOT_PUNCTUATION.take(data)
    # Exclude the UTF-8 bytes of Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+207F).
    symbol_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    punct_starts = three_byte_starts[data[three_byte_starts + 1] <= 0x81]
    mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return mask


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span by summing the hashes of its 8-byte blocks, each mixed with the remaining length."""
    uint64_view = _sliding_uint64_view(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            ^ remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[element_row_indices(offsets)]
    byte_offsets = 8 * (element_positions(offsets) + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
        offsets[:-1],
    )
    return hashes


class Words:
    """The lowercased words of ``texts``, split on ASCII whitespace, and also on punctuation if ``bare`` is set.

    ``offsets`` delimits the range of words that belongs to each text.
    """

    def __init__(self, texts: pa.Array, bare: bool = False):
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = _alphanumeric_mask(data) if bare else _IS_NOT_SPACE.take(data)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary & in_word[1:])
        self._lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self._starts
        self._data, self.offsets = data, np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each full word."""
        return hash_spans(self._data, self._starts, self._lengths)

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the first ``prefix_length`` bytes (at most 8) of each longer word. Return the hashes and offsets."""
        long_words = np.flatnonzero(self._lengths > prefix_length)
        prefixes = (
            _sliding_uint64_view(self._data)[self._starts[long_words]]
            & _LOW_BYTE_MASKS[prefix_length]
        )
        return splitmix64(prefixes), np.searchsorted(long_words, self.offsets)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, pattern: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram defined by ``pattern`` within each text. Return the hashes and their offsets.

    The pattern lists ascending word positions from 0: ``(0, 1, 2)`` is a trigram, and ``(0, 2)`` skips a word.
    """
    max_position = pattern[-1]
    num_windows = max(len(hashes) - max_position, 0)
    ngram_hashes = np.full(
        num_windows, sum(1 << position for position in pattern) % 2**64, np.uint64
    )
    for position in pattern:
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[position : position + num_windows]
    is_valid = np.ones(num_windows, bool)
    cross_text_starts = (offsets[1:, None] - np.arange(1, max_position + 1)).ravel()
    is_valid[
        cross_text_starts[(cross_text_starts >= 0) & (cross_text_starts < num_windows)]
    ] = False
    return splitmix64(ngram_hashes[is_valid]), lengths_to_offsets(
        np.maximum(np.diff(offsets) - max_position, 0)
    )
