"""Test ProbMinHash sketches, exact similarity and near-duplicate classes against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spatecast.llm import near_duplicates, queries
from spatecast.llm.arrays import GOLDEN_GAMMA, splitmix64
from spatecast.llm.components import connected_components
from spatecast.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from spatecast.llm.probminhash import Shingles
from spatecast.runtime import task_count
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    make_random_text,
)


def count_shingles(text: str | None) -> Counter:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        frequency
        / sum(
            count * max(a / weight_x, b / weight_y)
            for (a, b), count in weight_pairs.items()
        )
        for (weight_x, weight_y), frequency in weight_pairs.items()
        if weight_x and weight_y
    )


def brute_force_classes(rows: list[tuple[int, str]]) -> dict[int, int]:
    shingles, classes = {doc_id: count_shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for first, second in combinations(shingles, 2):
        low, high = sorted([classes[first], classes[second]])
        is_candidate = low != high and not shingles[first].keys().isdisjoint(
            shingles[second]
        )
        if is_candidate and similarity(shingles[first], shingles[second]) >= 0.8 - 1e-9:
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return classes


def make_weighted_texts() -> list[str]:
    body = make_random_text(1, 60)
    phrase = " " + make_random_text(2, 8)
    return [
        body,
        replace_words(body, [9, 40]),
        body + phrase,
        body + phrase * 4,
        body + phrase * 30,
        phrase * 9,
        "a b",
        "",
    ]


def test_exact_and_estimated_similarity_match_reference():
    texts = make_weighted_texts()
    shingles = Shingles.of(pa.array(texts), 5)
    sketches = shingles.sketches(4096)
    for first, second in combinations(range(len(texts)), 2):
        expected = similarity(
            count_shingles(texts[first]), count_shingles(texts[second])
        )
        assert shingles.similarity(first, second) == pytest.approx(expected)
        assert np.mean(sketches[first] == sketches[second]) == pytest.approx(
            expected, abs=0.03
        )


def test_early_stopping_does_not_change_sketch_registers():
    shingles = Shingles.of(pa.array(make_weighted_texts()), 5)
    draw_indices = np.arange(600, dtype=np.uint64)[:, None]
    for text_index, sketch in enumerate(shingles.sketches(16)):
        span = slice(*shingles.offsets[text_index : text_index + 2])
        random_bits = splitmix64(shingles.hashes[span] + draw_indices * GOLDEN_GAMMA)
        arrival_times = (
            -np.log(((random_bits >> 24) + 1) / 2**40).cumsum(axis=0)
            / shingles.weights[span]
        )
        min_indices = [
            np.where((random_bits >> 20) % 16 == register, arrival_times, np.inf)
            .min(axis=0)
            .argmin()
            for register in range(16)
        ]
        assert (
            sketch.tolist()
            == (
                splitmix64(
                    ~shingles.hashes[span][min_indices] + np.arange(16, dtype=np.uint64)
                )
                % 256
            ).tolist()
        )


@pytest.fixture(scope="module")
def crowded_corpus():
    """Return rows and expected classes for a tight cluster, a borderline one, a chain, and texts sharing only a passage."""
    rng = random.Random(0)
    tight_base = make_random_text(1, 150)
    borderline_base = make_random_text(2, 100)
    passage = make_random_text(3, 90)
    texts = [replace_words(tight_base, [rng.randrange(150)], i) for i in range(90)] + [
        tight_base
    ] * 20
    texts += [
        replace_words(borderline_base, rng.sample(range(0, 100, 6), rng.randint(2, 3)))
        for _ in range(70)
    ]
    texts += [
        replace_words(make_random_text(4, 120), range(0, 12 * step, 6))
        for step in range(10)
    ]
    texts += [
        f"{passage} {make_random_text(seed, 16)}" for seed in range(10, 50)
    ] + make_weighted_texts()
    # Threshold boundary: the first pair shares 80 of 100 shingles, the second 79 of 100.
    texts += [
        make_random_text(5, 104),
        make_random_text(5, 84),
        make_random_text(6, 104),
        make_random_text(6, 83),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)), brute_force_classes(list(enumerate(texts)))


@pytest.mark.parametrize("block_texts", [256, 5])
def test_classes_match_brute_force_regardless_of_tile_size(
    spark, crowded_corpus, block_texts
):
    rows, expected = crowded_corpus
    classes_df = near_duplicate_classes(
        documents(spark, rows), NearDuplicateSettings(block_texts=block_texts)
    )
    assert sorted(classes_df.collect()) == sorted(expected.items())


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    remaining_tiles = near_duplicates._remaining_tiles
    tile_row_counts = []

    def spy_remaining_tiles(*args):
        tiles_df = remaining_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    rows = [
        (doc_id, f"{make_random_text(0, 104)} {make_random_text(doc_id, 14)}")
        for doc_id in range(1, 700)
    ]
    rows += [(-doc_id, replace_words(text, [117])) for doc_id, text in rows[:5]]
    classes_df = near_duplicate_classes(
        documents(spark, rows), NearDuplicateSettings(block_texts=8)
    )
    assert sorted(classes_df.collect()) == sorted(
        (doc_id, doc_id if doc_id > 5 else -abs(doc_id)) for doc_id, _ in rows
    )
    # Each text falls into about 15 buckets of 35 blocks each.
    assert tile_row_counts[0] < 2 * 15 * len(rows)


@pytest.mark.parametrize("low_block", ["id", "0L"])
def test_large_bucket_tiles_are_balanced_across_tasks(spark, low_block):
    num_tasks = task_count(spark)
    tile_exprs = (
        "3 AS band",
        "7L AS code",
        f"{low_block} AS low_block",
        "id AS high_block",
    )
    partitioned_df = near_duplicates._map_tiles(
        spark.range(1, 2 * num_tasks + 1).selectExpr(*tile_exprs),
        iter,
        "high_block bigint",
    )
    assert Counter(
        task for (task,) in partitioned_df.select(F.spark_partition_id()).collect()
    ) == dict.fromkeys(range(num_tasks), 2)


def test_edge_case_rows_are_classified_and_deduplicated(spark):
    long_near_duplicate = replace_words(
        make_random_text(1, 40_000), range(0, 40_000, 500)
    )
    shared_prefix_text = f"{make_random_text(1, 20_000)} {make_random_text(9, 20_000)}"
    rows = [
        *make_edge_case_rows(),
        (60, long_near_duplicate),
        (61, shared_prefix_text),
        (62, "  ONE\n"),
        (None, "twice"),
    ]
    docs = documents(spark, rows, "identity", "digest", "node", "class_id")
    expected = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (None, 0),
        (None, None),
        (60, -5),
        (62, 4),
        (None, 50),
    ]
    expected += [(doc_id, doc_id) for doc_id in (-5, 4, 5, 6, 7, 8, 9, 50, 50, 50, 61)]
    assert Counter(near_duplicate_classes(docs).collect()) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, -5, 0, 4, 5, 6, 7, 8, 9, 50, 50, 61]
    )


def test_removes_duplicates_with_auto_broadcast_disabled(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        *[(None, None)] * 3,
        *[(3, "c")] * 50,
        *[(4, "c")] * 2,
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        actual = (
            drop_near_duplicates(documents(spark, rows, "row", "count", "stays"))
            .select("doc_id", "text")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert Counter(actual) == Counter([(1, "a"), (2, "b"), (None, None), (3, "c")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(2000, 2001), (2001, 2000), (7, 7)]
    components = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint"), links_per_task=60
    ).toPandas()
    groups = sorted(sorted(nodes) for _, nodes in components.groupby("component").node)
    assert groups == [list(range(401)), list(range(1000, 1300)), [2000, 2001]]


def test_document_classes_matches_brute_force(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    expected = brute_force_classes(list(zip(table["doc_id"], table["text"])))
    assert sorted(queries.document_classes(spark, tiny_dir).collect()) == sorted(
        expected.items()
    )
