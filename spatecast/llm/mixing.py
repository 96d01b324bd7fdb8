"""Mix sources to target weights without double-counting documents that belong to several sources.

1. Documents are aggregated by *pattern*, the set of sources they belong to.
2. A minimum-cost flow allocates each pattern's words to the quotas of its sources. Sources that overlap, directly
   or transitively, form a *family*. Each family is solved in one task, in parallel with the others.
3. A pattern's documents are arranged in a seeded cyclic order (the ``circle``), and its sources are assigned
   consecutive ranges (``arcs``). No document is resampled until all others in its pattern have been sampled as often.

Only aggregates are collected to the driver, and a skewed pattern is distributed across many tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spatecast.functions.lists import collect_sorted_structs
from spatecast.functions.naming import unique_column_name
from spatecast.llm.components import connected_components
from spatecast.llm.flow import Pattern, route
from spatecast.llm.tasks import Record, map_groups
from spatecast.operators.ordering import random_tiebreaker, with_running_total
from spatecast.runtime import materialize, short_lived_copies

# Maximum patterns per family of overlapping sources that fit in one task. Up to 18 sources can never exceed it.
MAX_FAMILY_PATTERNS = 2**18

_ROUTES_SCHEMA = """pattern array<string>, circle bigint,
    arcs array<struct<source: string, source_size: bigint, target: double, start: bigint, words: bigint>>"""


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus size that samples each document at most ``max_epochs`` times.

    The document at a quota boundary is truncated to meet the quota exactly. With ``whole_documents``, it is
    included in full if the quota covers more than half of it, and skipped otherwise.
    """

    budget: float = 1.5
    max_epochs: int = 2
    whole_documents: bool = False
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    names = docs.select(F.col(source_column).alias("source")).distinct()
    sources = materialize(names.withColumn("is_null", F.isnull("source")))
    ranked = with_running_total(
        sources, "rank", F.lit(1), ["is_null", "source"], F.xxhash64("source")
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def _source_pattern(docs: DataFrame, source_column: str) -> Column:
    is_array = isinstance(docs.select(source_column).schema[0].dataType, ArrayType)
    names = F.coalesce(source_column, F.array()) if is_array else F.array(source_column)
    return F.sort_array(F.array_distinct(names.cast("array<string>")))


def _source_key(source: Column | str) -> Column:
    """Wrap the source in a single-element array to make a null-safe join key."""
    return F.array(source).cast("array<string>").alias("key")


def _with_targets(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Allocate ``word_budget`` by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    weight = F.col("weight")
    limit = F.col("source_size") * max_epochs
    allocation, prev_capped_count = F.lit(0.0), None
    while True:
        is_capped = limit < allocation
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_capped_count is not None and capped_count <= prev_capped_count
        ):
            return sources.withColumn("target", F.least(allocation, limit))
        allocation = (word_budget - (capped_words or 0)) * weight / uncapped_weight
        prev_capped_count = capped_count


def _route_family(max_epochs: int, family: list[Record]) -> Iterator[Record]:
    family = sorted(family, key=lambda entry: repr(entry["pattern"]))
    quotas = {
        member["source"]: round(member["target"])
        for entry in family
        for member in entry["members"]
    }
    flows = route(
        [Pattern(entry["pattern"], entry["circle"]) for entry in family],
        quotas,
        max_epochs,
    )
    for entry, allocations in zip(family, flows):
        arcs = zip(entry["members"], accumulate(allocations, initial=0), allocations)
        yield entry | {
            "arcs": [
                member | {"start": start, "words": words}
                for member, start, words in arcs
            ]
        }


def _build_routes(
    patterns: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute the word range allocated to each source of a ``pattern``, given its total word count in ``circle``."""
    members = patterns.select("*", F.explode("pattern").alias("source")).withColumn(
        "key", _source_key("source")
    )
    source_weights = weights.groupBy(_source_key("source")).agg(
        F.sum(F.greatest("weight", F.lit(0.0))).alias("weight")
    )
    source_sizes = members.groupBy("key").agg(F.sum("circle").alias("source_size"))
    (corpus_size,) = patterns.agg(F.sum("circle")).first()
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )
    targets = _with_targets(
        sources, settings.budget * (corpus_size or 0), settings.max_epochs
    )

    first_node = F.xxhash64(F.get("pattern", 0))
    edges = members.filter(F.size("pattern") > 1).select(
        first_node.alias("left"), F.xxhash64("source").alias("right")
    )
    grouped = members.join(targets, "key").groupBy("pattern", "circle")
    grouped = grouped.agg(
        collect_sorted_structs("source", "source_size", "target").alias("members")
    ).withColumn("node", first_node)
    families = grouped.join(connected_components(edges.distinct()), "node", "left")
    families = materialize(
        families.withColumn("family", F.coalesce("component", "node"))
    )
    if (
        not families.groupBy("family")
        .count()
        .filter(F.col("count") > MAX_FAMILY_PATTERNS)
        .isEmpty()
    ):
        raise ValueError(
            f"The sources overlap in more than {MAX_FAMILY_PATTERNS} ways. Merge some of them."
        )
    return map_groups(
        families,
        ["family"],
        partial(_route_family, settings.max_epochs),
        _ROUTES_SCHEMA,
    )


def _words_before(
    position: Column,
    cycle_length: Column,
    start: Column,
    size: Column,
    whole_documents: bool,
) -> Column:
    """Count the words sampled before ``position`` from the document at ``start``, including earlier epochs."""
    full_epochs = F.call_function("div", position, cycle_length)
    offset = position % cycle_length - start
    remainder = (
        F.when(2 * offset > size, size).otherwise(0)
        if whole_documents
        else F.least(F.greatest(offset, F.lit(0)), size)
    )
    return F.when(cycle_length > 0, full_epochs * size + remainder).otherwise(0)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    source_column: str = "source",
    size_column: str = "size",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``taken``, each document's sampled word count including repeats, and ``draws``, its breakdown by source.

    ``source_column`` holds a name or an array of names, and ``weights`` has ``source`` and ``weight`` columns. Each
    draw holds the ``source``, its ``source_size`` and ``target``, and the ``words`` this document contributes to it.
    Targets are met exactly, unless sources overlap so much that some cannot be reached within ``max_epochs``.

    A null name is treated as a regular source, and a null or empty array means no source. Null or negative sizes and
    weights, and missing weights, count as 0. Multiple weights for a source are summed. Documents are ordered by a hash
    of the seed and their id, which may be null, so sampling is deterministic. Duplicate rows are separate documents.
    Other columns are preserved and shuffled once, so drop large ones first. Empty input gives an empty result.
    """
    if settings.max_epochs < 1 or settings.budget < 0:
        raise ValueError("Allow at least one epoch, and a budget that is not negative.")
    base_names = "pattern", "words", "turn", "lot", "start", "route"
    pattern_col, words_col, sort_col, tiebreaker_col, start_col, route_col = (
        temp_cols
    ) = [unique_column_name(docs, name) for name in base_names]
    temp_exprs = {
        pattern_col: _source_pattern(docs, source_column),
        words_col: F.greatest(F.col(size_column).cast("bigint"), F.lit(0)),
        sort_col: F.xxhash64(F.lit(settings.seed), id_column),
        tiebreaker_col: random_tiebreaker(),
    }
    prepared = materialize(docs.withColumns(temp_exprs))
    with short_lived_copies():
        patterns = materialize(
            prepared.groupBy(pattern_col)
            .agg(F.sum(words_col))
            .toDF("pattern", "circle")
        )
        routes = _build_routes(patterns, weights, settings).select(
            "pattern", F.struct("circle", "arcs")
        )
        routes = materialize(routes.toDF(pattern_col, route_col), lasting=True)
    positioned = with_running_total(
        prepared,
        start_col,
        F.col(words_col),
        [sort_col, id_column, words_col],
        F.col(tiebreaker_col),
        [pattern_col],
    )

    def build_draw(arc: Column) -> Column:
        words_before_start, words_before_end = (
            _words_before(
                position,
                F.col(route_col)["circle"],
                F.col(start_col),
                F.col(words_col),
                settings.whole_documents,
            )
            for position in (arc["start"], arc["start"] + arc["words"])
        )
        return arc.dropFields("start").withField(
            "words", words_before_end - words_before_start
        )

    draws = F.coalesce(F.transform(F.col(route_col)["arcs"], build_draw), F.array())
    sampled = (
        positioned.join(routes, pattern_col, "left")
        .withColumn("draws", draws)
        .drop(*temp_cols)
    )
    return sampled.withColumn(
        "taken",
        F.aggregate("draws.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def repeated_rows(mixed: DataFrame, size_column: str = "size") -> DataFrame:
    """Explode the mix into one row per sampled document and zero-based ``epoch``, with the number of ``words`` to use."""
    sampled_words = F.col("taken")
    length = F.col(size_column).cast("bigint")
    epochs = F.sequence(F.lit(0), F.call_function("div", sampled_words - 1, length))
    exploded = mixed.filter(sampled_words > 0).withColumn("epoch", F.explode(epochs))
    return exploded.withColumn(
        "words", F.least(length, sampled_words - F.col("epoch") * length)
    )
