"""Exact top-k search by inner product.

The vector space is partitioned into cells, which are concatenated and split into blocks of bounded size. Each data
block is indexed by a cover tree, written once to shared storage. A task processes one block of queries, starting
with the most promising data blocks. It loads other trees only for queries whose results could still improve, given
the cells' centres and radii. Each tree is queried with a dual-tree search.

Pruning is effective only when the vectors are clustered; on uniformly distributed ones nearly all pairs are scored.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spatecast.llm.arrays import lengths_to_offsets
from spatecast.llm.cells import Cells, argmax_inner_product
from spatecast.llm.cover_tree import CoverTree, DualTreeSearch, select_top_k
from spatecast.llm.tasks import sliced_udf
from spatecast.runtime import BroadcastValue, materialize, scratch_folder, task_count
from spatecast.sinks.storage import SharedFolder, shared_folder

BLOCK_VALUES = 2**19
# Approximate number of vector components sampled to fit the cells. The cells affect performance, never results.
SAMPLE_VALUES = 2**21

_MAX_CELLS, _ROWS_PER_CELL = 8192, 32
_MIN_TREE_SIZE = 128


class _VectorSpace(NamedTuple):
    """The dimension and NumPy dtype used for vectors within a task."""

    width: int
    number: type

    def rows_in(self, num_values: int) -> int:
        """Return how many vectors use about as much memory as ``num_values`` scalars."""
        return math.ceil(num_values / max(self.width, 32))

    def points(self, vectors: pa.Array, dtype: type | None = None) -> np.ndarray:
        points = np.zeros((len(vectors), self.width), dtype or self.number)
        points[np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return points


@dataclass(frozen=True)
class VectorIndex:
    """The persisted cover trees, with the ``centres`` and ``radii`` that bound the non-empty cells.

    ``ends`` holds each cell's cumulative end offset. Each block covers ``block_rows`` consecutive offsets.
    """

    folder: SharedFolder
    centres: np.ndarray
    radii: np.ndarray
    ends: np.ndarray
    block_rows: int

    def tree(self, block_id: int) -> CoverTree | None:
        with self.folder.open(str(block_id)) as file:
            return (
                CoverTree.from_bytes(serialized)
                if (serialized := file.read())
                else None
            )

    def upper_bounds(self, points: np.ndarray, block_id: int) -> np.ndarray:
        """Return an upper bound on each point's score against the block, with a margin for rounding error."""
        first, last = self.ends.searchsorted(
            [block_id * self.block_rows, (block_id + 1) * self.block_rows - 1], "right"
        )
        centres = self.centres[first : last + 1]
        radii = self.radii[first : last + 1]
        padded_radii = radii + 1e-9 * (radii + np.linalg.norm(centres, axis=1))
        return (
            points @ centres.T + np.outer(np.linalg.norm(points, axis=1), padded_radii)
        ).max(axis=1)

    def search(
        self, query_ids: np.ndarray, points: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top ``k`` neighbours, as in ``DualTreeSearch``."""
        scores = np.full((len(query_ids), k), -np.inf, points.dtype)
        top_ids = np.zeros((len(query_ids), k), np.int64)

        def search_tree(block_id: int, query_mask: np.ndarray) -> None:
            if query_mask.any() and (data_tree := self.tree(block_id)):
                query_tree = CoverTree.build(
                    np.flatnonzero(query_mask), points[query_mask]
                )
                rows = query_tree.ids
                result = DualTreeSearch(
                    query_tree._replace(ids=query_ids[rows]),
                    data_tree,
                    k,
                    scores[rows, -1],
                )
                scores[rows], top_ids[rows] = select_top_k(
                    [scores[rows], result.scores], [top_ids[rows], result.ids], k
                )

        points_f64 = points.astype(np.float64)
        first_blocks = (
            self.ends[argmax_inner_product(points_f64, self.centres)] - 1
        ) // self.block_rows

        def can_improve(block_id: int) -> np.ndarray:
            return ~(self.upper_bounds(points_f64, block_id) < scores[:, -1])

        # While a tree is loaded, also run the queries already past their first block, to avoid reading it again.
        for block_id in np.unique(first_blocks).tolist():
            search_tree(
                block_id,
                (first_blocks == block_id)
                | ((first_blocks < block_id) & can_improve(block_id)),
            )
        for block_id in range(math.ceil(self.ends[-1] / self.block_rows)):
            search_tree(
                block_id,
                ((first_blocks > block_id) | (block_id not in first_blocks))
                & can_improve(block_id),
            )
        return scores, top_ids


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("bigint"),
        F.col(vector_column).cast(f"array<{element_type}>"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return typed_df.toDF("id", "vector").filter(F.col("id").isNotNull() & is_finite)


def _limit_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. Further copies cannot reach the top k and would only skew the block."""
    counts_df = df.groupBy("id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).cast("int").alias("repeats")
    )
    return counts_df.select(
        F.explode(F.array_repeat("id", "repeats")).alias("id"), "vector"
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return df.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents negative infinity and every integer up to ``max_sum`` exactly."""
    for dtype in (np.float64, np.longdouble):
        if max_sum * (1 + 1e-9) < 2 ** min(np.finfo(dtype).nmant + 1, 63):
            return dtype
    raise OverflowError(
        "The inner products may not fit in 64 bits. Scale the vectors down, or pass them as doubles."
    )


def _fit_cells(df: DataFrame, num_rows: int, space: _VectorSpace) -> Cells:
    fraction = min(space.rows_in(SAMPLE_VALUES) / num_rows, 1.0)
    sample = (
        df.select("vector")
        .sample(fraction, seed=0)
        .toArrow()["vector"]
        .combine_chunks()
    )
    points = (
        space.points(sample, np.float64) if len(sample) else np.zeros((1, space.width))
    )
    return Cells.fit(points, min(math.ceil(num_rows / _ROWS_PER_CELL), _MAX_CELLS))


def _assign_blocks(
    df: DataFrame, cells: BroadcastValue, space: _VectorSpace, block_rows: int
) -> tuple[DataFrame, pa.Table]:
    """Return the rows with their ``block``, and each non-empty ``cell`` with its ``radius`` and ``end`` offset.

    Rows are hash-distributed within a cell, so a cell with very many identical vectors spans many blocks.
    """

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            cells.value.assign(space.points(vectors, np.float64)), ["cell", "distance"]
        )

    assignment = sliced_udf(assign_cells, "cell bigint, distance double")(
        "vector"
    ).alias("place")
    assigned_df = materialize(
        df.select("*", assignment).select("id", "vector", "place.*")
    )
    cell_stats = assigned_df.groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("distance").alias("radius")
    )
    cell_stats = cell_stats.toArrow().sort_by("cell")
    sizes = np.bincount(cell_stats["cell"], cell_stats["rows"]).astype(np.int64)
    offsets = F.from_json(
        F.lit(str(lengths_to_offsets(sizes).tolist())), "array<bigint>"
    )
    cell = F.col("cell").cast("int")
    position = F.get(offsets, cell) + F.pmod(
        F.xxhash64("id", "vector"), F.get(offsets, cell + 1) - F.get(offsets, cell)
    )
    block_id = (
        F.call_function("div", position, F.lit(block_rows)).cast("int").alias("block")
    )
    return assigned_df.select(block_id, "id", "vector"), cell_stats.append_column(
        "end", [cell_stats["rows"].to_numpy().cumsum()]
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    return df.repartitionById(task_count(df.sparkSession), "block").groupBy("block")


def _build_index(
    df: DataFrame, cells: BroadcastValue, space: _VectorSpace, block_rows: int
) -> VectorIndex:
    spark, (blocks_df, cell_stats) = df.sparkSession, _assign_blocks(
        df, cells, space, block_rows
    )
    cell_ids, radii, ends = (
        cell_stats[name].to_numpy() for name in ("cell", "radius", "end")
    )
    folder = shared_folder(spark, scratch_folder(spark, "trees"))

    def write_tree(key: tuple, _: pa.Table, block: pa.Table) -> pa.Table:
        with folder.create(str(key[0].as_py())) as file:
            if len(block):
                points = space.points(block["vector"].combine_chunks())
                file.write(CoverTree.build(block["id"].to_numpy(), points).to_bytes())
        return pa.table({"rows": [len(block)]})

    # Write a file even for blocks that hashing leaves empty, so that a missing file is always an error.
    block_ids_df = spark.range(math.ceil(ends[-1] / block_rows)).select(
        F.col("id").cast("int").alias("block")
    )
    _group_by_block(block_ids_df).cogroup(_group_by_block(blocks_df)).applyInArrow(
        write_tree, "rows bigint"
    ).count()
    return VectorIndex(
        folder,
        cells.value.centres.take(cell_ids, axis=0, mode="wrap"),
        radii,
        ends,
        block_rows,
    )


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """For each query, return up to ``k`` rows of ``data_df`` with the highest inner products, excluding its own id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.
    Scores are doubles unless both inputs hold integers, in which case they are exact 64-bit integers and vectors
    that could overflow raise an error. Rows with a null id, a null vector, or a null or non-finite component are
    dropped, and short vectors are zero-padded. Duplicate data rows are separate candidates, and queries with the
    same id share one ranking. If either input is empty, so is the result. Each block holds about ``block_values``
    vector components.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    spark = data_df.sparkSession
    array_types = (
        df.select(vector_column).schema[0].dataType for df in (queries_df, data_df)
    )
    is_integral = all(
        isinstance(array_type.elementType, IntegralType) for array_type in array_types
    )
    sql_type, score_dtype = (
        ("bigint", np.int64) if is_integral else ("double", np.float64)
    )
    queries_df, data_df = (
        _select_valid_vectors(df, id_column, vector_column, sql_type)
        for df in (queries_df, data_df)
    )
    (query_count, data_count), dims, norms = zip(
        _compute_vector_stats(queries_df), _compute_vector_stats(data_df)
    )
    if not (query_count and data_count):
        return spark.createDataFrame(
            [], f"query_id bigint, rank int, vec_id bigint, score {sql_type}"
        )

    space = _VectorSpace(
        max(*dims, 1),
        _select_exact_dtype(math.prod(norms)) if is_integral else np.float64,
    )
    cells = BroadcastValue(spark, _fit_cells(data_df, data_count, space))
    block_rows = space.rows_in(block_values)
    # Use smaller blocks if there would otherwise be too few to keep all tasks busy.
    data_block_rows = min(
        block_rows, max(math.ceil(data_count / task_count(spark)), _MIN_TREE_SIZE)
    )
    query_block_rows = min(
        block_rows, math.ceil(query_count / spark.sparkContext.defaultParallelism)
    )
    index = BroadcastValue(
        spark,
        _build_index(_limit_duplicates(data_df, k), cells, space, data_block_rows),
    )

    def search_block(block: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        scores, top_ids = index.value.search(
            query_ids, space.points(block["vector"].combine_chunks()), k
        )
        valid_indices = np.nonzero(scores > -np.inf)
        columns = [
            query_ids[valid_indices[0]],
            top_ids[valid_indices],
            scores[valid_indices].astype(score_dtype),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    blocks_df, _ = _assign_blocks(queries_df.distinct(), cells, space, query_block_rows)
    matches_df = _group_by_block(blocks_df).applyInArrow(
        search_block, f"query_id bigint, vec_id bigint, score {sql_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
