"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are hashed into a low-dimensional space. A Hilbert curve through that space provides
a sort key that largely preserves locality. Documents are concatenated in that order and split into fixed-length
sequences, so only the last sequence needs padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import collect_sorted_structs
from spatecast.functions.naming import let
from spatecast.llm.arrays import to_binary_array, count_distinct, splitmix64
from spatecast.llm.tasks import sliced_udf
from spatecast.llm.tokens import TEXT_SLICE_BYTES, TokenEncoder, unpack_ids
from spatecast.operators.ordering import random_tiebreaker, with_running_total
from spatecast.runtime import BroadcastValue, materialize

_KEY_BITS = 60


def project_token_ids(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Project each non-empty row of token ids to a point in the unit cube. The result has one row per dimension.

    A token's hash determines its sign in each dimension. Signed sums of the L2-normalized log counts are roughly
    standard normal, and a logistic function makes them roughly uniform. No corpus statistics are needed.
    """
    tokens, counts, offsets = count_distinct(ids.astype(np.uint32), offsets)
    weights = np.log1p(counts.astype(np.float32))
    signs = splitmix64(tokens.astype(np.uint64)).astype(np.uint32)
    norms = np.sqrt(np.add.reduceat(weights * weights, offsets[:-1]))
    totals = np.add.reduceat(weights, offsets[:-1])
    positive_sums = [
        np.add.reduceat(weights * (signs & (1 << axis) > 0), offsets[:-1])
        for axis in range(dimensions)
    ]
    return 0.5 + 0.5 * np.tanh(
        0.85 * (2 * np.array(positive_sums, np.float64) - totals) / norms
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. ``cells`` has one row of ``bits``-bit integers per dimension.

    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for bit in (1 << level for level in range(bits - 1, 0, -1)):
        for axis in axes:
            is_set = axis & bit > 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits level by level now gives the Gray-coded key.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ (axis >> level)) & 1
    return keys


def _encode_with_curve_keys(
    docs: DataFrame, encoder: TokenEncoder, dimensions: int
) -> DataFrame:
    broadcast_encoder = BroadcastValue(docs.sparkSession, encoder)
    bits = min(_KEY_BITS // dimensions, 30)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts)
        cells = np.minimum(
            project_token_ids(ids, offsets, dimensions) * 2**bits, 2**bits - 1
        )
        fields = [
            hilbert_keys(cells, bits),
            np.diff(offsets),
            to_binary_array(ids, offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["curve_key", "doc_tokens", "ids"])

    encoded = sliced_udf(
        encode_batch,
        "curve_key bigint, doc_tokens bigint, ids binary",
        TEXT_SLICE_BYTES,
    )("text")
    rows = docs.select("doc_id", encoded.alias("located")).select("doc_id", "located.*")
    return rows.withColumns({"content": F.xxhash64("ids"), "lot": random_tiebreaker()})


def _split_into_pieces(sequence_length: int, id_bytes: int) -> Column:
    """Split a document at sequence boundaries, based on its ``position`` in the concatenated token stream."""
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")

    def get_sequence_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        global_start = F.greatest(doc_start, sequence_id * sequence_length)
        start = global_start - doc_start
        length = F.least(doc_end, (sequence_id + 1) * sequence_length) - global_start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (global_start % sequence_length).alias("offset"),
            F.substring(
                ids, (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
            ).alias("ids"),
        )

    sequence_ids = F.sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    return let(
        F.col("ids"),
        lambda ids: F.transform(
            sequence_ids, lambda sequence_id: build_piece(ids, sequence_id)
        ),
    )


def pack_along_curve(
    docs: DataFrame,
    encoder: TokenEncoder,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize and pack the ``text`` of every row, returning one row per document piece.

    Each piece has its document's ``doc_id``, ``curve_key`` and ``doc_tokens``, its ``start`` and ``length`` within
    the document, its ``sequence_id`` and ``offset``, and its binary ``ids``. Other columns are dropped.
    A null or empty text encodes to just the end token, and a long text spans multiple sequences. Ties on the key are
    broken by ``doc_id``, nulls first, so a large group of duplicates is spread across tasks. Duplicate rows are
    packed separately, and empty input gives an empty result.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 30:
        raise ValueError(
            "A sequence needs at least one token, and the curve 1 to 30 dimensions."
        )
    encoded = materialize(_encode_with_curve_keys(docs, encoder, dimensions))
    sort_keys = ["curve_key", "doc_id", "content"]
    positioned = with_running_total(
        encoded, "position", F.col("doc_tokens"), sort_keys, F.col("lot")
    )
    return positioned.select(
        "doc_id",
        "curve_key",
        "doc_tokens",
        F.inline(_split_into_pieces(sequence_length, encoder.id_bytes)),
    )


def assemble_sequences(
    pieces: DataFrame, id_bytes: int, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``input_ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    ``pieces`` must come from ``pack_along_curve`` and contain no duplicates. Other columns are dropped, and empty
    input gives an empty result.
    """
    unpacked = pieces.withColumn("ids", unpack_ids("ids", id_bytes))
    sequences = unpacked.groupBy("sequence_id").agg(
        collect_sorted_structs("offset", "doc_id", "ids").alias("parts")
    )
    tokens = F.flatten("parts.ids")
    return sequences.select(
        "sequence_id",
        F.concat(
            tokens, F.array_repeat(F.lit(pad_id), sequence_length - F.size(tokens))
        ).alias("input_ids"),
        F.size(tokens).alias("n_tokens"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
