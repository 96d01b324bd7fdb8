"""Test cover trees and dual-tree search against brute-force scoring of all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spatecast.llm import queries
from spatecast.llm.cover_tree import CoverTree, DualTreeSearch
from spatecast.llm.search import VectorIndex, top_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpora import get_physical_plan, run_reference_sql_on_table

SCHEMA = "vec_id bigint, embedding array<double>"


def make_points(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    if kind == "clustered":
        return (
            300 * rng.normal(size=(30, 8))[rng.integers(30, size=count)]
            + rng.normal(0, 9, (count, 8))
        ).round()
    points = (
        rng.integers(-2, 3, (count, 3))
        if kind == "tied"
        else rng.integers(-99, 99, (count, 24))
    )
    points[::3] = points[0]
    return points.astype(float)


def brute_force_neighbours(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(points @ points[query_id])
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("kind", ["clustered", "tied", "spread"])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(kind):
    tree = CoverTree.build(np.arange(300), make_points(kind, 300), leaf_size=1)
    assert sorted(tree.ids) == list(range(300))
    for node, radius in enumerate(tree.radius):
        assert (
            np.linalg.norm(
                tree.points[tree.members([node])] - tree.centres(node), axis=1
            ).max()
            <= radius + 1e-9
        )
        if len(children := tree.children(node)):
            assert tree.members(children).tolist() == tree.members([node]).tolist()
            assert tree.radius[children].max() <= radius / 1.3 + 1e-9
            assert all(
                np.linalg.norm(a - b) > radius / 1.3 - 1e-9
                for a, b in combinations(tree.centres(children), 2)
            )


@pytest.mark.parametrize("leaf_size", [1, 16])
@pytest.mark.parametrize("kind", ["clustered", "tied", "spread"])
def test_dual_tree_search_is_exact_and_prunes_clustered_points(kind, leaf_size):
    ids = np.arange(1500)
    points = make_points(kind, 1500)
    query_tree = CoverTree.build(ids[::10], points[::10], leaf_size)
    search = DualTreeSearch(query_tree, CoverTree.build(ids, points, leaf_size), k=5)
    rows = [
        (query_tree.ids[idx[0]], idx[1] + 1, search.ids[idx], score)
        for idx, score in np.ndenumerate(search.scores)
    ]
    assert sorted(rows) == brute_force_neighbours(points, range(0, 1500, 10), 5)
    assert kind != "clustered" or search.products < 0.3 * 150 * 1500


@pytest.mark.parametrize("kind", ["clustered", "tied"])
def test_multi_block_search_matches_brute_force(spark, kind):
    points = make_points(kind, 900)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    neighbours_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=4, block_values=32 * 120
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        points, range(0, 900, 3), 4
    )
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "Broadcast" not in get_physical_plan(neighbours_df)


def test_search_prunes_most_block_pairs_with_many_clusters(spark, monkeypatch):
    rng = np.random.default_rng(0)
    tree_loads = spark.sparkContext.accumulator(0)
    load_tree = VectorIndex.tree
    monkeypatch.setattr(
        VectorIndex,
        "tree",
        lambda index, block: tree_loads.add(1) or load_tree(index, block),
    )
    centres = rng.normal(size=(2000, 32))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = (
        centres[rng.integers(2000, size=80_000)] + rng.normal(0, 9, (80_000, 32))
    ).astype(np.int64)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(80_000), "embedding": list(points)})
    )
    actual = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5, block_values=32 * 100
    ).collect()

    top_matches = (
        (query_id, np.argsort(-(points @ points[query_id]), kind="stable")[:6])
        for query_id in range(0, 80_000, 1000)
    )
    expected = [
        (query_id, vec_id)
        for query_id, vec_ids in top_matches
        for vec_id in vec_ids[vec_ids != query_id][:5]
    ]
    assert (
        len(actual) == 5 * 1600
        and [row[::2] for row in sorted(actual) if row.query_id % 1000 == 0] == expected
    )
    # There are 800 data blocks and at least 16 query blocks.
    assert 0 < tree_loads.value < 0.15 * 800 * 16


def test_embedding_neighbours_scores_are_exact_beyond_double_precision(spark, tmp_path):
    vectors = [[1e6, (1 + i % 9) / 256] for i in range(120)]
    pq.write_table(
        pa.table({"vec_id": range(120), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    expected = brute_force_neighbours(
        (256 * np.array(vectors)).astype(np.int64), range(0, 120, 50), 5
    )
    assert (
        sorted(queries.embedding_neighbours(spark, tmp_path).collect()) == expected
        and expected[0][3] % 2
    )
    overflow_df = spark.range(2).selectExpr(
        "id AS vec_id", "array(4000000000) AS embedding"
    )
    with pytest.raises(OverflowError):
        top_inner_products(overflow_df, overflow_df, 1)


def test_top_inner_products_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [np.nan]),
        (8, [-np.inf, 9.0]),
    ]
    rows = [
        *[(1, [1.0, 2.0]), (2, [3.0])] * 2,
        (3, []),
        (4, [-1.0, -1.0, 5.0]),
        *invalid_rows,
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "vector", "block", "score"], F.lit("own"))
    )
    neighbours_df = top_inner_products(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), vectors_df, k=9
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
        (1, 3, 3, 0),
        (1, 4, 4, -3),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_embedding_neighbours_matches_reference_sql_and_excludes_non_finite_vectors(
    spark, sample_dir, tmp_path
):
    corrupted_embedding = F.expr(
        "array_append(embedding, float(decode(vec_id % 400, 0, 'nan', 1, 'inf', 2, NULL, '-0.3')))"
    )
    vectors_df = queries.corpus_table(spark, sample_dir, "embeddings")
    vectors_df.withColumn("embedding", corrupted_embedding).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        queries.embedding_neighbours(spark, tmp_path),
        run_reference_sql_on_table("embedding_neighbours", tmp_path, "embeddings"),
    )
