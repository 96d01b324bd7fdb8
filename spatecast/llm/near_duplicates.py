"""Near-duplicate detection using ProbMinHash LSH banding and exact verification.

Two texts share an edge if their sketches match on a full band, their fraction of matching registers is consistent
with the threshold, and their exact similarity meets it. A duplicate class is a connected component of this graph.
Buckets are not capped and candidate pairs are never materialized: a bucket's members are compared in tiles of
bounded size, which emit only edges that merge components.

1. Exact duplicates are collapsed into one node.
2. Each node is assigned to one or two tiles. This takes linear time and nearly completes classes of any size.
3. In buckets that still contain several classes, every cross-class pair is compared in some tile, unless shingles
   that occur nowhere else prove that the pair cannot reach the threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.naming import unique_column_name
from spatecast.llm.arrays import to_binary_array, element_row_indices
from spatecast.llm.columns import content_digest, nulls_last
from spatecast.llm.components import connected_components
from spatecast.llm.probminhash import Shingles
from spatecast.llm.tasks import Record, map_groups, sliced_udf
from spatecast.runtime import materialize, short_lived_copies

_BUCKET_KEYS = ["band", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_TILE_MEMBER_SCHEMA = "band int, code bigint, low_block bigint, high_block bigint, node bigint, component bigint"
# Above this many blocks, counting a bucket's shingles is cheaper than comparing all its sketches.
_SKEWED_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    The default bands detect a pair with probability 0.9998 at similarity 0.8, and 0.999999 at similarity 0.85.
    A tile holds one or two blocks of a bucket, and a block holds about ``block_texts`` texts or ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_registers: int = 7
    block_texts: int = 256
    block_bytes: int = 4 * 2**20

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers: four standard deviations below the mean for a pair at the threshold."""
        return self.registers * self.threshold - 4 * math.sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )


def _row_key() -> Column:
    """Build a row key from the id and text digest. The struct keeps joins null-safe when the id is null."""
    return F.struct("doc_id", content_digest("text").alias("digest"))


def _distinct_texts(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return one node per distinct text, with its smallest ``doc_id``, its sketch and its size within a block."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = Shingles.of(texts, settings.shingle_words).sketches(
            settings.registers
        )
        return to_binary_array(
            sketches.ravel(), np.arange(len(texts) + 1) * settings.registers
        )

    size = F.greatest(
        F.octet_length("text"),
        F.lit(math.ceil(settings.block_bytes / settings.block_texts)),
    )
    rows = docs.select(
        "doc_id",
        content_digest("text").alias("digest"),
        F.least(size, F.lit(settings.block_bytes)).alias("size"),
        sliced_udf(compute_sketches, "binary", 2**19)("text").alias("sketch"),
    )
    deduplicated = rows.groupBy("digest").agg(
        *(F.min(name).alias(name) for name in ("doc_id", "size", "sketch"))
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _bucket_members(nodes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return the members of each LSH bucket that has more than one node, with the bucket's total size."""
    width = settings.band_registers
    band_hashes = F.array(
        *(
            F.xxhash64(F.substring("sketch", band * width + 1, width))
            for band in range(settings.bands)
        )
    )
    entries = nodes.select(
        "node", "size", F.posexplode(band_hashes).alias(*_BUCKET_KEYS)
    )
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("members"), F.sum("size").alias("bucket_size")
    )
    # Materialize first so adaptive query execution can split skewed buckets in the join.
    return entries.join(materialize(buckets.filter("members > 1")), _BUCKET_KEYS)


def _block_count(size: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(size / settings.block_bytes)


def _assign_random_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", *_BUCKET_KEYS), num_blocks)


def _build_initial_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign each node to one block of its largest bucket and one block of a random bucket.

    The largest bucket groups similar nodes together, and the random bucket connects those groups.
    """
    block = _assign_random_block(_block_count(F.col("bucket_size"), settings))
    tile = F.struct(*_BUCKET_KEYS, block.alias("low_block"), block.alias("high_block"))
    primary_tile = F.max_by(tile, F.struct("members", *_BUCKET_KEYS))
    random_tile = F.min_by(
        tile, F.when(F.col("members") > 2, F.xxhash64(*_BUCKET_KEYS, "node"))
    )
    assignments = members.groupBy("node").agg(
        F.array_distinct(F.array_compact(F.array(primary_tile, random_tile))).alias(
            "tiles"
        )
    )
    return assignments.select(
        "node", F.col("node").alias("component"), F.inline("tiles")
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain several groups, with the bucket's size and its ``largest`` group.

    The ``camp`` column identifies a group of nodes that need not be compared with each other, such as a component.
    """
    members = materialize(
        members.select(*_BUCKET_KEYS, "node", "size", "component", "camp")
    )
    groups = (
        members.groupBy(*_BUCKET_KEYS, "camp")
        .agg(F.sum("size").alias("size"))
        .groupBy(*_BUCKET_KEYS)
    )
    buckets = groups.agg(
        F.sum("size").alias("bucket_size"),
        F.max(F.struct("size", "camp")).alias("largest"),
    )
    return materialize(
        members.join(
            materialize(buckets.filter("largest.size < bucket_size")), _BUCKET_KEYS
        )
    )


def _shared_weight_fractions(
    nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the fraction of each node's weight that comes from shingles shared with another component."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        hashes, weights, offsets = Shingles.of(texts, settings.shingle_words)
        fractions = (
            weights
            / np.add.reduceat(weights, offsets[:-1])[element_row_indices(offsets)]
        )
        entries = pa.StructArray.from_arrays(
            [hashes.view(np.int64), fractions], ["shingle", "share"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    weighted_shingles = sliced_udf(
        compute_weights, "array<struct<shingle: bigint, share: double>>"
    )("text")
    shingles = nodes.select("node", "component", F.inline(weighted_shingles))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    shared_shingles = shingles.join(
        materialize(shingle_flags.filter("is_common")), "shingle"
    )
    return materialize(
        shared_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    )


def _prune_skewed_buckets(
    skewed: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep the members of skewed buckets that could still reach the threshold with another component in the bucket.

    Two texts whose shared weight fractions are at most a and b have similarity at most 1 / (1/a + 1/b - 1). A text
    therefore needs a fraction of at least the threshold, and texts whose fractions are too low to match each other
    get the same ``camp``. In linear time, this prunes the many texts that share only a boilerplate passage.
    """
    fractions = _shared_weight_fractions(
        skewed.select("node", "component").distinct().join(texts, "node"), settings
    )
    fraction = F.col("share") + 1e-6
    threshold = settings.threshold
    has_low_overlap = (fraction < 2 * threshold / (1 + threshold)) & (
        F.col("camp") != F.col("largest.camp")
    )
    candidates = skewed.join(fractions.filter(fraction >= threshold), "node")
    return candidates.withColumn(
        "camp", F.when(has_low_overlap, -1).otherwise(F.col("camp"))
    ).drop("share")


def _remaining_tiles(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles covering every pair in a bucket that could add an edge."""
    unresolved = _unresolved_members(members.withColumn("camp", F.col("component")))
    is_skewed = (
        F.col("bucket_size") - F.col("largest.size")
        > _SKEWED_BUCKET_BLOCKS * settings.block_bytes
    )
    if unresolved.filter(is_skewed).count():
        candidates = _prune_skewed_buckets(
            unresolved.filter(is_skewed), texts, settings
        )
        unresolved = _unresolved_members(
            unresolved.filter(~is_skewed).unionByName(candidates)
        )

    # Isolate the largest group in its own blocks, numbered last, unless the whole bucket fits in one block.
    isolated_size = F.when(
        F.col("bucket_size") > settings.block_bytes, F.col("largest.size")
    ).otherwise(0)
    mixed_blocks = _block_count(F.col("bucket_size") - isolated_size, settings)
    isolated_blocks = _block_count(isolated_size, settings)
    is_isolated = (isolated_size > 0) & (F.col("camp") == F.col("largest.camp"))
    assignments = unresolved.select(
        *_BUCKET_KEYS,
        "node",
        "component",
        "camp",
        F.when(is_isolated, mixed_blocks + _assign_random_block(isolated_blocks))
        .otherwise(_assign_random_block(mixed_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_isolated, mixed_blocks).otherwise(
                    mixed_blocks + isolated_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    return assignments.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[list[Record]], Iterator[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile, distributing each bucket's tiles across tasks round-robin.

    Only large buckets have expensive tiles, so this avoids task skew. A bucket's single-block tiles form one
    round-robin sequence, and the tiles that pair a given block with later blocks form another.
    """
    round_key = F.when(F.col("low_block") < F.col("high_block"), F.col("low_block"))
    return map_groups(
        tiles,
        _TILE_KEYS,
        func,
        schema,
        turn=F.hash(*_BUCKET_KEYS, round_key) + F.col("high_block"),
    )


def _column_to_array(tile: list[Record], name: str) -> np.ndarray:
    return np.array([member[name] for member in tile])


def _sketch_matrix(tile: list[Record]) -> np.ndarray:
    return np.frombuffer(
        b"".join(member["sketch"] for member in tile), np.uint8
    ).reshape(len(tile), -1)


def _select_candidates(
    settings: NearDuplicateSettings, tile: list[Record]
) -> Iterator[Record]:
    """Select the tile members that need exact verification. Each pair is handled only in its first matching band."""
    sketches = _sketch_matrix(tile)
    groups = _column_to_array(tile, "camp")
    blocks = _column_to_array(tile, "block")
    band, low_block, high_block = (
        tile[0][name] for name in ("band", "low_block", "high_block")
    )
    is_candidate = np.zeros(len(tile), bool)
    for member in np.flatnonzero(blocks == low_block):
        others = np.flatnonzero((blocks == high_block) & (groups != groups[member]))
        register_matches = sketches[others] == sketches[member]
        is_similar = (
            register_matches.sum(axis=1, dtype=np.uint16) >= settings.least_agreement
        )
        if is_similar.any():
            matches_by_band = register_matches[is_similar].reshape(
                -1, settings.bands, settings.band_registers
            )
            candidates = others[is_similar][
                ~matches_by_band[:, :band].all(axis=2).any(axis=1)
            ]
            is_candidate[candidates] = True
            is_candidate[member] |= len(candidates) > 0
    return (tile[member] for member in np.flatnonzero(is_candidate))


def _verify_candidates(
    settings: NearDuplicateSettings, exhaustive: bool, tile: list[Record]
) -> Iterator[Record]:
    """Yield verified edges that merge components in the tile, skipping pairs that are already connected.

    Each member is compared with earlier members, best sketch match first. Unless ``exhaustive`` is set, its
    comparisons stop at the first pair below the threshold.
    """
    sketches = _sketch_matrix(tile)
    components = _column_to_array(tile, "component")
    shingles = None
    for member in range(1, len(tile)):
        candidates = np.flatnonzero(components[:member] != components[member])
        match_counts = (sketches[candidates] == sketches[member]).sum(
            axis=1, dtype=np.uint16
        )
        is_similar = match_counts >= settings.least_agreement
        candidates = candidates[is_similar][np.argsort(match_counts[is_similar])]
        while len(candidates):
            candidate = candidates[-1]
            candidates = candidates[:-1]
            if shingles is None:
                shingles = Shingles.of(
                    pa.array([entry["text"] for entry in tile], pa.string()),
                    settings.shingle_words,
                )
            if shingles.similarity(member, candidate) >= settings.threshold - 1e-9:
                yield {"left": tile[member]["node"], "right": tile[candidate]["node"]}
                components[components == components[member]] = components[candidate]
                candidates = candidates[components[candidates] != components[candidate]]
            elif not exhaustive:
                break


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ``component`` of every node that has at least one edge."""
    members = materialize(_bucket_members(nodes, settings))
    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    candidates = materialize(
        candidates.select(
            "node", "sketch", F.struct("doc_id", "digest").alias("identity")
        )
    )
    texts = docs.select(_row_key().alias("identity"), "text").join(
        candidates, "identity"
    )
    texts = materialize(texts.drop("identity").dropDuplicates(["node"]))

    def find_edges(tiles: DataFrame, exhaustive: bool) -> DataFrame:
        verify = partial(_verify_candidates, settings, exhaustive)
        return _map_tiles(
            tiles.join(texts, "node"), verify, "left bigint, right bigint"
        )

    initial_components = connected_components(
        find_edges(_build_initial_tiles(members, settings), exhaustive=False)
    )
    tiles = _remaining_tiles(
        _with_components(members, initial_components), texts, settings
    )
    candidate_tiles = _map_tiles(
        tiles.join(texts.drop("text"), "node"),
        partial(_select_candidates, settings),
        _TILE_MEMBER_SCHEMA,
    )
    initial_edges = initial_components.select(
        F.col("node").alias("left"), F.col("component").alias("right")
    )
    return connected_components(
        find_edges(candidate_tiles, exhaustive=True).unionByName(initial_edges)
    )


def _select_representatives(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Map the ``digest`` of each distinct text to the id and digest of its class's representative row."""
    with short_lived_copies():
        nodes = materialize(_distinct_texts(docs, settings))
        components = _find_duplicate_components(docs, nodes, settings)
        labeled = materialize(
            _with_components(nodes.select("node", "doc_id", "digest"), components)
        )
        representatives = materialize(
            labeled.groupBy("component").agg(
                F.min(nulls_last("doc_id", "digest")).alias("first")
            )
        )
        representative_key = F.struct("first.doc_id", "first.digest").alias("keeper")
        return materialize(
            labeled.join(representatives, "component").select(
                "digest", representative_key
            ),
            lasting=True,
        )


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its class. Other columns are dropped.

    Full texts are compared, ignoring case and the type or amount of whitespace. Null, empty and blank texts form
    one class, and a text shorter than a shingle matches only texts with the same words. Duplicate rows are
    preserved, a class whose ids are all null has a null ``class_id``, and empty input gives an empty result.
    """
    rows = docs.select("doc_id", content_digest("text").alias("digest"))
    return rows.join(_select_representatives(docs, settings), "digest").select(
        "doc_id", F.col("keeper.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate class, with its columns unchanged.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "identity")
    representatives = (
        _select_representatives(docs, settings)
        .filter("digest = keeper.digest")
        .select(F.col("keeper").alias(key_col))
    )
    deduplicated = docs.withColumn(key_col, _row_key()).dropDuplicates([key_col])
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)
