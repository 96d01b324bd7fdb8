"""N-best segmentation of whole texts with a SentencePiece model, and decoding of piece ids back to text.

The lattice of a text has a node at every byte boundary and an edge for every matching piece. A forward Viterbi
pass computes the best score of reaching each node. An A* search then runs backward from the end with those
scores as its heuristic. Because the heuristic is exact, paths are completed in descending score order.

Two optimisations keep this cheap for long texts. All paths converge at any byte boundary that no piece spans, so
texts are split there into roughly word-sized chunks and Viterbi runs once per distinct chunk. The N best paths also
differ from the best path only in the N - 1 chunks with the smallest runner-up loss, so only those are searched.
"""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spatecast.functions.lists import evaluate_once
from spatecast.functions.naming import unique_column_name
from spatecast.llm.arrays import (
    to_binary_array,
    deduplicate_chunks,
    flatten_bytes,
    lengths_to_offsets,
    element_positions,
    split_rows,
)
from spatecast.llm.tasks import sliced_udf
from spatecast.runtime import BroadcastValue

# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
_SCORE_UNIT = 2.0**-20
_INFINITE_COST = 2**61
# UTF-8 character length indexed by leading byte. Continuation bytes map to 0.
_CHARACTER_BYTES = np.repeat(np.array([1, 0, 2, 3, 4], np.int8), [128, 64, 32, 16, 16])

_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_NBEST_ENTRY_TYPE = pa.struct(
    [("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))]
)
_SEGMENTATION_SCHEMA = """ids array<int>,
    nbest array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"""


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model. SentencePiece does not expose the model type, but only unigram supports N-best."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class PieceModel:
    """The vocabulary and scores of a SentencePiece model file with byte fallback.

    Unigram scores are log probabilities and are used as is. A BPE model has only merge ranks, which are
    converted to log probabilities using Zipf's law. Texts are not normalised, so decoding is lossless.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ordinary_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.prefix = " " if model.normalize("a") != "a" else ""
        self.spellings = [b""] * len(ids)
        for piece_id in self.ordinary_ids:
            self.spellings[piece_id] = (
                model.id_to_piece(piece_id)
                .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
                .encode()
            )
        for byte, piece_id in enumerate(self.byte_ids):
            self.spellings[piece_id] = bytes([byte])

        scores = np.array([model.get_score(piece_id) for piece_id in self.ordinary_ids])
        if not _is_unigram(model):
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        # Score fallback bytes like SentencePiece scores unknown pieces: the minimum piece score minus 10.
        self.units = np.full(len(ids), round((scores.min() - 10) / _SCORE_UNIT))
        self.units[self.ordinary_ids] = np.rint(scores / _SCORE_UNIT)

    def score(self, ids: list[int]) -> float:
        """Return the log probability of a segmentation."""
        return float(self.units[ids].sum() * _SCORE_UNIT)

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie transitions, keyed by ``256 * node + byte``, and the piece id that each completes (-1 if none).

        Transition k leads to node k + 1.
        """
        transitions, terminals = {}, {}
        for piece_id in self.ordinary_ids:
            node = 0
            for byte in self.spellings[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminals[node] = piece_id
        return pd.Index(list(transitions)), np.array(
            [terminals.get(node, -1) for node in transitions.values()], np.int32
        )

    @cached_property
    def is_never_spanned(self) -> np.ndarray:
        """Lookup table indexed by ``256 * a + b``: true if ``b`` starts a character and never follows ``a`` in a piece."""
        table = np.tile(_CHARACTER_BYTES > 0, 256)
        table[
            [
                256 * first + second
                for piece_bytes in self.spellings
                for first, second in pairwise(piece_bytes)
            ]
        ] = False
        return table

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        data, offsets = flatten_bytes(self._spelling_array.take(id_lists.flatten()))
        raw_texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self.prefix)
                for text in raw_texts
            ],
            pa.string(),
        )


def _find_lattice_edges(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and id of every piece match within the chunks, longest first."""
    transitions, terminals = model.trie
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    has_piece = np.zeros(len(data), bool)
    edges = []
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - starts
    for length in count(1):
        transition_idx = transitions.get_indexer(
            256 * nodes + data[starts + length - 1]
        )
        starts = starts[transition_idx >= 0]
        transition_idx = transition_idx[transition_idx >= 0]
        is_piece = terminals[transition_idx] >= 0
        match_starts = starts[is_piece]
        has_piece[match_starts[_CHARACTER_BYTES[data[match_starts]] == length]] = True
        edges.append(
            (
                match_starts,
                np.full(len(match_starts), length, np.int16),
                terminals[transition_idx[is_piece]],
            )
        )
        can_extend = remaining_bytes[starts] > length
        starts = starts[can_extend]
        nodes = transition_idx[can_extend] + 1
        if not len(starts):
            break
    # Out-of-vocabulary characters fall back to bytes. Continuation bytes are only reachable via the leading byte.
    fallbacks = np.flatnonzero(~has_piece)
    edges.insert(
        0,
        (fallbacks, np.ones(len(fallbacks), np.int16), model.byte_ids[data[fallbacks]]),
    )
    return tuple(np.concatenate(field) for field in zip(*reversed(edges)))


class _Lattice:
    """The concatenated lattices of distinct chunks, with their forward Viterbi scores.

    Node k follows byte k - 1. Every chunk starts at node 0 and ends at its entry in ``last_nodes``.
    The incoming edges of node k range from ``first_edge[k]`` to ``first_edge[k + 1]``, longest first.
    """

    def __init__(self, model: PieceModel, chunks: pa.Array):
        data, offsets = flatten_bytes(chunks)
        starts, lengths, pieces = _find_lattice_edges(model, data, offsets)
        target_order = np.argsort(starts + lengths, kind="stable")
        byte_depths = element_positions(offsets)
        starts = starts[target_order]
        self.pieces = pieces[target_order]
        targets = starts + lengths[target_order]
        scores = model.units[self.pieces]
        self.sources = np.where(byte_depths[starts] == 0, 0, starts)
        self.last_nodes = offsets[1:]
        self.first_edge = lengths_to_offsets(
            np.bincount(targets, minlength=len(data) + 1)
        )

        self.forward = np.full(len(data) + 1, -_INFINITE_COST)
        self.forward[0] = 0
        edge_depths = byte_depths[targets - 1].astype(
            np.min_scalar_type(byte_depths.max(initial=0))
        )
        for edges in split_rows(
            np.argsort(edge_depths, kind="stable"),
            lengths_to_offsets(np.bincount(edge_depths)),
        ):
            np.maximum.at(
                self.forward,
                targets[edges],
                self.forward[self.sources[edges]] + scores[edges],
            )
        # An edge's loss is the best score at its target node minus the best score via that edge.
        self.losses = self.forward[targets] - self.forward[self.sources] - scores

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray]:
        """Return each chunk's best path and the loss of its second-best path. Ties prefer the longer last piece."""
        tight_edges = np.flatnonzero(self.losses == 0)
        best_edge = tight_edges[np.searchsorted(tight_edges, self.first_edge[1:-1])]
        alternative_losses = self.losses.copy()
        alternative_losses[best_edge] = _INFINITE_COST
        min_alternative_loss = np.minimum.reduceat(
            alternative_losses, self.first_edge[1:-1]
        )
        on_path = np.zeros(len(best_edge), bool)
        nodes = self.last_nodes
        while len(nodes):
            on_path[nodes - 1] = True
            nodes = self.sources[best_edge[nodes - 1]]
            nodes = nodes[nodes > 0]
        visited = np.flatnonzero(on_path)
        offsets = np.searchsorted(visited, np.append(0, self.last_nodes))
        paths = pa.ListArray.from_arrays(offsets, self.pieces[best_edge[visited]])
        return paths, np.minimum.reduceat(min_alternative_loss[visited], offsets[:-1])

    def search(self, chunk_ids: np.ndarray) -> Iterator[tuple[int, list[list[int]]]]:
        """Run backward A* over a sequence of chunks, yielding each path's loss and its piece ids per chunk.

        A hypothesis is a path from some node to the end. Its loss is the best score minus its own score and the
        forward score of its node. Ties expand the hypothesis nearest the start first, which keeps the queue small.
        """
        arrays = (self.first_edge, self.sources, self.pieces, self.losses)
        first_edge, sources, pieces, losses = map(memoryview, arrays)
        last_nodes = self.last_nodes[chunk_ids].tolist()
        tiebreaker = count()
        heap = [(0, len(last_nodes), 0, next(tiebreaker), None)]
        while heap:
            loss, chunk_idx, node, _, path = heapq.heappop(heap)
            if node == 0 and chunk_idx == 0:
                pieces_by_chunk = [[] for _ in last_nodes]
                while path:
                    chunk_idx, piece_id, path = path
                    pieces_by_chunk[chunk_idx].append(piece_id)
                yield loss, pieces_by_chunk
                continue
            if node == 0:
                chunk_idx, node = chunk_idx - 1, last_nodes[chunk_idx - 1]
            for edge in range(first_edge[node], first_edge[node + 1]):
                if losses[edge] < _INFINITE_COST // 2:
                    extended_path = (chunk_idx, pieces[edge], path)
                    heapq.heappush(
                        heap,
                        (
                            loss + losses[edge],
                            chunk_idx,
                            sources[edge],
                            next(tiebreaker),
                            extended_path,
                        ),
                    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values. Ties prefer the lower index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])


def segment(model: PieceModel, texts: pa.Array, n: int) -> pa.StructArray:
    """Compute ``ids`` and ``nbest`` for each text. See ``with_segmentations`` for the format."""
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise(model.prefix, texts, "")
    )
    data, offsets = flatten_bytes(prefixed)
    split_points = (
        np.flatnonzero(
            model.is_never_spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )
        + 1
    )
    distinct_chunks, chunk_ids, offsets = deduplicate_chunks(
        data, offsets, split_points
    )
    lattice = _Lattice(model, distinct_chunks)
    paths, runner_up_losses = lattice.best_paths()
    chunk_paths = paths.take(chunk_ids)
    ids = chunk_paths.values.to_numpy()
    id_offsets = chunk_paths.offsets.to_numpy()
    scores = np.diff(
        lengths_to_offsets(lattice.forward[lattice.last_nodes][chunk_ids])[offsets]
    ).tolist()

    nbest_lists = []
    for first_chunk, text_chunk_ids, score in zip(
        offsets, split_rows(chunk_ids, offsets), scores
    ):
        candidates = first_chunk + _smallest_k_indices(
            runner_up_losses[text_chunk_ids], n - 1
        )
        spans = zip(
            id_offsets[candidates].tolist(), id_offsets[candidates + 1].tolist()
        )
        baseline, nbest = [
            (start - int(id_offsets[first_chunk]), ids[start:end].tolist())
            for start, end in spans
        ], []
        for loss, pieces in islice(lattice.search(chunk_ids[candidates]), n):
            edits = [
                (start, len(old), new)
                for (start, old), new in zip(baseline, pieces)
                if new != old
            ]
            nbest.append(((score - loss) * _SCORE_UNIT, edits))
        nbest_lists.append(nbest)
    fields = [
        pa.ListArray.from_arrays(id_offsets[offsets], ids),
        pa.array(nbest_lists, pa.list_(_NBEST_ENTRY_TYPE)),
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "nbest"])


def with_segmentations(
    docs: DataFrame, model: PieceModel, n: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the best segmentation of each whole text, and ``nbest``, its ``n`` best segmentations.

    The segmentations differ in only a few words, so each is stored as a ``score`` and a list of ``edits`` to ``ids``.
    An edit replaces ``length`` ids at ``start`` with its own ids. Use ``explode_segmentations`` to apply the edits.
    Ties prefer the longer last piece. A text with fewer than ``n`` segmentations returns all of them, and a null or
    empty text returns only the empty segmentation. Duplicate texts get identical results, other columns are
    preserved, and empty input gives empty output.

    The best path matches SentencePiece's own encoding only for unigram models. For BPE models it nearly always
    differs, so do not feed these ids to a network trained only on the standard BPE encoding.
    """
    if n < 1:
        raise ValueError("Ask for at least one segmentation.")
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    result_col = unique_column_name(docs, "segmented")
    segment_udf = sliced_udf(
        lambda texts: segment(broadcast_model.value, texts, n),
        _SEGMENTATION_SCHEMA,
        2**21,
    )
    segmented_df = docs.select(
        "*", evaluate_once(**{result_col: segment_udf(text_col)})
    )
    return segmented_df.withColumns(
        {name: F.col(result_col)[name] for name in ("ids", "nbest")}
    ).drop(result_col)


def explode_segmentations(segmented_df: DataFrame) -> DataFrame:
    """Explode ``nbest`` into one row per segmentation, with its 1-based ``rank``, ``score`` and full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    pos_col = unique_column_name(segmented_df, "place")
    entry_col = unique_column_name(segmented_df, "entry")
    exploded_df = segmented_df.select(
        "*", F.posexplode("nbest").alias(pos_col, entry_col)
    )
    ids = F.aggregate(F.reverse(F.col(entry_col)["edits"]), F.col("ids"), apply_edit)
    ranked_df = exploded_df.withColumns(
        {"ids": ids, "rank": F.col(pos_col) + 1, "score": F.col(entry_col)["score"]}
    )
    return ranked_df.drop("nbest", pos_col, entry_col)


def with_decoded_text(
    df: DataFrame, model: PieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Decode the piece ids in ``ids_col`` into a ``decoded`` column, replacing any existing one.

    Control pieces, null ids and null lists decode to an empty string, and invalid UTF-8 bytes become U+FFFD.
    Duplicate rows get identical results, other columns are preserved, and empty input gives empty output.
    """
    broadcast_model = BroadcastValue(df.sparkSession, model)
    return df.withColumn(
        "decoded",
        sliced_udf(lambda id_lists: broadcast_model.value.decode(id_lists), "string")(
            ids_col
        ),
    )
