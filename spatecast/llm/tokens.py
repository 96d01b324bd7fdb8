"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Ids are stored as one binary value per text: little-endian unsigned integers of two bytes, or four if the
vocabulary requires it. This halves shuffle and file sizes and avoids per-element processing in Spark.
"""

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from spatecast.llm.arrays import (
    to_binary_array,
    deduplicate_chunks,
    flatten_bytes,
    lengths_to_offsets,
    split_rows,
)
from spatecast.llm.tasks import sliced_udf
from spatecast.runtime import BroadcastValue
from spatecast.llm.words import hash_spans

# Larger slices have fewer distinct words per byte.
TEXT_SLICE_BYTES = 4 * 2**20

_CACHE_BYTES = 10 * 2**20
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_IS_NON_WHITESPACE_LEAD = np.array(
    [byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder) / name)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are a space before a non-whitespace character, and a full stop, comma or newline after a letter.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    delimiters = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == ord("\n"))
    )
    return np.concatenate(
        [
            spaces[_IS_NON_WHITESPACE_LEAD[data[spaces + 1]]],
            delimiters[_IS_LETTER[data[delimiters]]] + 1,
        ]
    )


def _has_single_leading_space(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    starts = offsets[:-1]
    return (
        (data[starts] == ord(" "))
        & (np.diff(offsets) > 1)
        & _IS_NON_WHITESPACE_LEAD[data.take(starts + 1, mode="clip")]
    )


def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in ascending order, and the word index for each hash."""
    data, offsets = flatten_bytes(words)
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
    order = np.argsort(hashes)
    return hashes[order], order


class _KnownWords(NamedTuple):
    """A cache of words and their token ids. ``entries`` maps each of the sorted ``hashes`` to its word index."""

    words: pa.Array
    ids: pa.Array
    hashes: np.ndarray
    entries: np.ndarray

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. Hash matches are verified by comparing bytes."""
        hashes, order = _sorted_hashes(words)
        candidates = np.empty(len(words), np.int64)
        candidates[order] = self.entries.take(
            np.searchsorted(self.hashes, hashes), mode="clip"
        )
        return np.where(pc.equal(self.words.take(candidates), words), candidates, -1)

    def extended(self, words: pa.Array, ids: pa.Array) -> "_KnownWords":
        hashes, order = _sorted_hashes(words)
        insert_at = np.searchsorted(self.hashes, hashes)
        index = np.insert(self.hashes, insert_at, hashes), np.insert(
            self.entries, insert_at, len(self.words) + order
        )
        return _KnownWords(
            pa.concat_arrays([self.words, words]),
            pa.concat_arrays([self.ids, ids]),
            *index,
        )


class TokenEncoder:
    """Encodes texts as ``tokenizers`` does with ``add_special_tokens=False``, and appends ``end_id`` to each.

    Special token strings in the input are treated as ordinary text. Byte-level BPE never merges across
    words, so for those tokenizers each distinct word is encoded only once, which is many times faster.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._goes_by_word = _is_plain_byte_level(config)
        self._known = _KnownWords(
            pa.array([b""]),
            pa.array([b""]),
            np.zeros(1, np.uint64),
            np.zeros(1, np.int32),
        )
        self.end_id = end_id
        self.id_bytes = (
            2
            if max(
                end_id + 1, len(config["model"]["vocab"]) + len(config["added_tokens"])
            )
            <= 2**16
            else 4
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._tokenizer.id_to_token(token))
                for token in range(self._tokenizer.get_vocab_size())
            ]
        )

    def _ask_library(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for batch in batched(inputs, 16)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), is_pretokenized, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), f"<u{self.id_bytes}"
        ), lengths_to_offsets([len(ids) for ids in id_lists])

    def _encode_words(self, words: pa.Array, num_prefixed: int) -> pa.Array:
        """Return the token ids of each word.

        The first ``num_prefixed`` words have a leading space, so they can be concatenated to save tokenizer calls
        without losing their boundaries.
        """
        data, offsets = flatten_bytes(words)
        joined = to_binary_array(
            data, np.append(offsets[:num_prefixed:256], offsets[num_prefixed])
        )
        inputs = [[chunk] for chunk in joined.cast(pa.string()).to_pylist()]
        inputs += map(
            list, batched(words[num_prefixed:].cast(pa.string()).to_pylist(), 256)
        )
        ids, _ = self._ask_library(inputs, is_pretokenized=True)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        words, occurrences, offsets = deduplicate_chunks(
            data, offsets, _word_starts(data)
        )
        indices = self._known.find(words)
        is_new = indices < 0
        has_leading_space = _has_single_leading_space(words)
        cached, prefixed, unprefixed = map(
            np.flatnonzero,
            (~is_new, is_new & has_leading_space, is_new & ~has_leading_space),
        )
        new_words = words.take(np.append(prefixed, unprefixed))
        new_ids = self._encode_words(new_words, len(prefixed))
        encoded = pa.concat_arrays([self._known.ids.take(indices[cached]), new_ids])
        indices[np.concatenate([cached, prefixed, unprefixed])] = np.arange(len(words))
        # Frequent words appear early, so the cache keeps its first entries and never evicts.
        if (
            len(new_words)
            and self._known.words.nbytes + new_words.nbytes <= _CACHE_BYTES
        ):
            self._known = self._known.extended(new_words, new_ids)
        ids, byte_offsets = flatten_bytes(encoded.take(indices[occurrences]))
        return ids.view(f"<u{self.id_bytes}"), byte_offsets[offsets] // self.id_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        if self._goes_by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = self._ask_library(
                texts.fill_null("").to_pylist(), is_pretokenized=False
            )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def with_token_ids(
    docs_df: DataFrame, encoder: TokenEncoder, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Null or empty texts get only the end id.

    Duplicate texts get identical ids. An existing ``ids`` column is replaced, other columns are preserved,
    and empty input gives empty output.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder_bc = BroadcastValue(docs_df.sparkSession, encoder)
    encode_udf = sliced_udf(
        lambda texts: to_binary_array(*encoder_bc.value.encode(texts)),
        "binary",
        TEXT_SLICE_BYTES,
    )
    return docs_df.withColumn("ids", encode_udf(text_column))


def _widen_to_uint32(values: pa.Array, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(values)
    return data.view(f"<u{id_bytes}").astype("<u4"), offsets // id_bytes


def unpack_ids(ids: Column | str, id_bytes: int) -> Column:
    """Unpack binary token ids into an integer array column."""

    def unpack(values: pa.Array) -> pa.Array:
        ids_u32, offsets = _widen_to_uint32(values, id_bytes)
        return pa.ListArray.from_arrays(offsets, ids_u32.astype(np.int32))

    return sliced_udf(unpack, "array<int>")(ids)


def ids_crc32(ids: Column | str, id_bytes: int) -> Column:
    """Compute the CRC-32 of the ids as little-endian 32-bit integers, independent of their stored width."""

    def compute_checksums(values: pa.Array) -> pa.Array:
        return pa.array(
            map(crc32, split_rows(*_widen_to_uint32(values, id_bytes))), pa.int64()
        )

    return sliced_udf(compute_checksums, "bigint")(ids)
