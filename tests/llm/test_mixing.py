"""Test source mixing against a brute-force flow search and reference targets, using synthetic texts."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from spatecast.llm import mixing, queries
from spatecast.llm.flow import STEPS_PER_EPOCH, Pattern, route
from spatecast.llm.mixing import MixSettings
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text


def compute_cost(size: int, words: int) -> int:
    """Return the total cost, where each word costs the index of the supply step it falls in."""
    return sum(
        next(s for s in range(99) if word < size * (s + 1) // STEPS_PER_EPOCH)
        for word in range(words)
    )


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


@pytest.mark.parametrize("seed", range(40))
def test_route_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [
        Pattern(sources, rng.randint(0, 3))
        for sources in rng.sample(["a", "b", "ab", "bc", "ac", "abc"], 3)
    ]
    quotas = {source: rng.randint(0, 4) for source in "abc"}

    def score_flows(flows) -> tuple[int, int]:
        allocated = sum(
            (
                Counter(dict(zip(sources, flow)))
                for (sources, _), flow in zip(patterns, flows)
            ),
            Counter(),
        )
        cost = sum(
            compute_cost(size, sum(flow)) for (_, size), flow in zip(patterns, flows)
        )
        return (allocated.total(), -cost) if allocated <= Counter(quotas) else (-1, 0)

    candidate_flows = [
        [
            flow
            for flow in product(*(range(quotas[source] + 1) for source in sources))
            if sum(flow) <= 2 * size
        ]
        for sources, size in patterns
    ]
    actual = route(patterns, quotas, max_epochs=2)
    assert all(tuple(flow) in allowed for flow, allowed in zip(actual, candidate_flows))
    assert score_flows(actual) == max(map(score_flows, product(*candidate_flows)))


def test_shared_documents_are_allocated_to_minimise_repetition(spark):
    sources = F.expr(
        "decode(id % 4, 0, array('code'), 1, array('web', 'code', 'web'), array('web'))"
    )
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), sources.alias("source"), F.lit(10).alias("size")
    )
    mixed_df = mixing.mix_sources(
        docs, make_weights_df(spark, code=1.0, web=1.0), MixSettings(budget=1)
    )
    draws_df = mixed_df.select(
        F.array_join("source", "+").alias("kind"), "taken", F.inline("draws")
    )
    assert sorted(
        draws_df.groupBy("kind", "taken", "source", "source_size", "target")
        .sum("words")
        .collect()
    ) == [
        ("code", 10, "code", 20_000, 20_000, 10_000),
        ("web", 10, "web", 30_000, 20_000, 20_000),
        ("web+code+web", 10, "code", 20_000, 20_000, 10_000),
        ("web+code+web", 10, "web", 30_000, 20_000, 0),
    ]


def test_whole_document_sampling_is_within_half_a_document_of_target_and_depends_on_seed(
    spark,
):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 9 = 0, 'rare', 'hot') AS source", "id % 41 AS size"
    )

    def mix(seed: int):
        settings = MixSettings(
            budget=0.8, max_epochs=3, whole_documents=True, seed=seed
        )
        return mixing.mix_sources(
            docs, make_weights_df(spark, hot=3.0, rare=1.0), settings
        )

    mixed_df, other_seed_df = (mix(seed) for seed in (1, 2))
    by_source = mixed_df.groupBy(F.col("draws")[0]["target"]).sum("taken").collect()
    assert len(by_source) == 2 and all(
        abs(target - taken) <= 21 for target, taken in by_source
    )
    repeats = mixing.repeated_rows(mixed_df).toPandas()
    assert (repeats.words == repeats["size"]).all() and repeats.words.sum() == sum(
        taken for _, taken in by_source
    )
    assert repeats.groupby("source").epoch.max().to_dict() == {"hot": 0, "rare": 1}
    assert mixed_df.exceptAll(other_seed_df).count() > 500


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (1, ["a"], 6),
        (1, ["a"], 6),
        (None, [None], 4),
        (2, None, 2),
        (3, [], 2),
        (4, ["a"], None),
        (5, ["b"], -3),
    ]
    docs = spark.createDataFrame(
        [*rows, (6, ["unweighted"], 20)],
        "doc_id bigint, source array<string>, size bigint",
    )
    docs = docs.withColumns(
        dict.fromkeys(["pattern", "Words", "start", "taken", "with.dot"], F.lit("own"))
    )
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 9.0),
        ("b", 1.0),
        ("unweighted", None),
        ("absent", 5.0),
    ]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    mixed_rows = mixing.mix_sources(docs, weights_df).collect()
    expected = [(1, 12), (1, 12), (None, 8), *((doc_id, 0) for doc_id in range(2, 7))]
    assert Counter((row.doc_id, row.taken) for row in mixed_rows) == Counter(expected)
    assert {
        (row.pattern, row.Words, row.start, row["with.dot"]) for row in mixed_rows
    } == {("own",) * 4}
    assert mixing.mix_sources(docs.limit(0), weights_df).collect() == []


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_source_mix_meets_targets_and_is_deterministic(spark, tmp_path):
    sources = [
        "hot",
        "hot",
        "hot",
        "Z",
        "a",
        "é",
        "\N{REPLACEMENT CHARACTER}",
        "🙂",
        "",
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 9000),
        *(make_random_text(seed, 1 + seed % 90) for seed in range(400)),
    ]
    rows = [
        (doc_id, text, sources[doc_id % 10]) for doc_id, text in enumerate(texts)
    ] + [(-1, " ", "blank")]
    spark.createDataFrame(rows, ["doc_id", "text", "source"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes, taken = Counter(), Counter()
    actual = queries.source_mix(spark, tmp_path).toArrow()
    for (doc_id, text, source), row in zip(
        sorted(rows), actual.sort_by("doc_id").to_pylist(), strict=True
    ):
        assert (row["doc_id"], row["size"]) == (
            doc_id,
            len(re.findall(r"[^\x20\x09-\x0D]+", text or "")),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        sizes[source] += row["size"]
        taken[source] += row["taken"]
    targets = reference_targets(sizes)
    for row in actual.to_pylist():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert taken == pytest.approx(targets, abs=0.5)

    rerun_session = spark.newSession()
    rerun_session.conf.set("spark.sql.shuffle.partitions", "11")
    assert_same_rows(queries.source_mix(rerun_session, tmp_path), actual, tolerance=0)
