"""Merkle manifest of a dataset, with inclusion proofs for individual documents.

Each group of documents has its own binary tree, and a top tree combines their subroots. A node is identified by
its ``tree``, its ``level`` above the leaves and its ``index`` within that level. All digests are hex-encoded SHA-256.

Proofs are derived from Octopus multiproofs (Aumasson and Endignoux, "Improving stateless hash-based signatures", 2018).
Adjacent leaves share most of their paths, and many path nodes can be computed from the leaves themselves. Each
partition of leaves therefore fetches only the nodes it cannot derive, in one join, and expands its proofs locally.
A full partition needs about one stored node per level above it, instead of one per leaf and level.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spatecast.functions.lists import explode_rows, evaluate_once
from spatecast.functions.naming import let, unique_column_name
from spatecast.llm.tasks import Record, map_groups
from spatecast.operators.joins import union_tables
from spatecast.operators.ordering import random_tiebreaker, with_running_total
from spatecast.runtime import concurrently, materialize, short_lived_copies, task_count

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE = -1

# A task processes up to 2**BLOCK_LEVELS nodes of a tree at a time, along with the levels above them.
BLOCK_LEVELS = 10

_NODE_SCHEMA = "tree bigint, width bigint, level int, index bigint, digest string"
_PARTITION_KEYS = ["leaf_tree", "block"]
_PROOF_STEP_TYPE = pa.struct({"sibling": pa.string(), "is_left": pa.bool_()})


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (null for an empty dataset) with its leaf and node tables.

    ``leaves`` holds each row's ``doc_id``, ``leaf`` digest, ``tree`` and ``position``, and the tree's ``width``.
    ``nodes`` holds every node. ``fields`` lists the columns hashed into a leaf, starting with the id column.
    """

    root: str | None
    trees: int
    fields: Sequence[str]
    leaves: DataFrame
    nodes: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so it serves as a completion marker."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = [
            (self.root, self.trees, list(self.fields))
        ], "root string, trees bigint, fields array<string>"
        self.nodes.sparkSession.createDataFrame(*metadata).coalesce(1).write.parquet(
            f"{path}/root"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        metadata, leaves, nodes = (
            spark.read.parquet(f"{path}/{name}") for name in ("root", "leaves", "nodes")
        )
        return cls(*metadata.first(), leaves, nodes)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def _ancestor_index(index: Column, levels: Column | int) -> Column:
    return F.call_function("shiftright", index, F.lit(levels))


def _is_root() -> Column:
    return _ancestor_index(F.col("width") - 1, F.col("level")) == 0


def _hash_parent_level(nodes: dict[int, str]) -> dict[int, str]:
    """Compute the parents of ``nodes``, which must include all siblings. An unpaired last node is hashed alone."""
    indices = {index >> 1 for index in nodes}
    return {
        i: sha256((nodes[2 * i] + nodes.get(2 * i + 1, "")).encode()).hexdigest()
        for i in indices
    }


def _hash_block(levels: int, block: list[Record]) -> Iterator[Record]:
    tree, width, base_level = (block[0][name] for name in ("tree", "width", "level"))
    nodes = {node["index"]: node["digest"] for node in block}
    for level in range(base_level, min(base_level + levels, (width - 1).bit_length())):
        nodes = _hash_parent_level(nodes)
        for index, digest in nodes.items():
            yield {
                "tree": tree,
                "width": width,
                "level": level + 1,
                "index": index,
                "digest": digest,
            }


def _build_trees(leaf_nodes: DataFrame, max_width: int, block_levels: int) -> DataFrame:
    """Return all nodes of the trees built from ``leaf_nodes``. Each pass reduces every aligned block to one node."""
    tiers = [leaf_nodes]
    for level in range(0, max(max_width - 1, 0).bit_length(), block_levels):
        pending = tiers[-1].filter((F.col("level") == level) & ~_is_root())
        blocks = pending.withColumn(
            "block", _ancestor_index(F.col("index"), block_levels)
        )
        tiers.append(
            materialize(
                map_groups(
                    blocks,
                    ["tree", "block"],
                    partial(_hash_block, block_levels),
                    _NODE_SCHEMA,
                )
            )
        )
    return union_tables(tiers)


def _build_leaves(
    docs: DataFrame, fields: Sequence[str], group_column: str
) -> DataFrame:
    # Wrap the group in a struct to make the join key null-safe.
    projected = docs.select(
        fields[0],
        leaf_digest(fields),
        F.struct(F.col(group_column).alias("name")),
        random_tiebreaker(),
    )
    with short_lived_copies():
        hashed = materialize(projected.toDF("doc_id", "leaf", "group", "lot"))
        groups = materialize(hashed.groupBy("group").agg(F.count("*").alias("width")))
        trees, positioned = concurrently(
            docs.sparkSession,
            lambda: with_running_total(
                groups, "tree", F.lit(1), ["group"], F.xxhash64("group")
            ),
            lambda: with_running_total(
                hashed,
                "position",
                F.lit(1),
                ["doc_id", "leaf"],
                F.col("lot"),
                ["group"],
            ),
        )
        leaves = positioned.join(materialize(trees), "group").select(
            "doc_id", "leaf", "tree", "position", "width"
        )
        return materialize(leaves, lasting=True)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_column: str = "lang",
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Build a manifest with one Merkle tree per value of ``group_column`` and a single root over those trees.

    Each leaf hashes a row's ``fields``, the first of which is the id. Leaves are sorted by id, then by digest, and
    groups are sorted bytewise, both ascending with nulls first. Duplicate rows get separate leaves, null and empty
    texts hash differently, and texts are hashed in full. Other columns are ignored. Empty input gives a null root.
    """
    leaves = _build_leaves(docs, fields, group_column)
    trees, max_width = leaves.agg(
        F.zeroifnull(F.max("tree") + 1), F.zeroifnull(F.max("width"))
    ).first()
    columns = StructType.fromDDL(_NODE_SCHEMA).names
    group_nodes = _build_trees(
        leaves.select("tree", "width", F.lit(0), "position", "leaf").toDF(*columns),
        max_width,
        block_levels,
    )
    top_literals = (F.lit(value).cast("bigint") for value in (TOP_TREE, trees))
    subroots = materialize(
        group_nodes.filter(_is_root())
        .select(*top_literals, F.lit(0), "tree", "digest")
        .toDF(*columns)
    )
    top_nodes = _build_trees(subroots, trees, block_levels)
    (root,) = top_nodes.filter(_is_root()).agg(F.max("digest")).first()
    return Manifest(root, trees, fields, leaves, group_nodes.unionByName(top_nodes))


def _required_siblings(positions: Column, width: Column) -> Column:
    """Return the ``level`` and ``index`` of each sibling that a tree's leaves at ``positions`` need but cannot derive."""

    def siblings_at_level(level: Column) -> Column:
        def missing_siblings(ancestors: Column) -> Column:
            return F.array_except(
                F.transform(ancestors, lambda index: index.bitwiseXOR(1)), ancestors
            )

        siblings = let(
            F.array_distinct(
                F.transform(positions, lambda leaf: _ancestor_index(leaf, level))
            ),
            missing_siblings,
        )
        existing = F.filter(
            siblings, lambda index: index <= _ancestor_index(width - 1, level)
        )
        return F.transform(
            existing, lambda index: F.struct(level.alias("level"), index.alias("index"))
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.length(F.bin(width - 1)) - 1), siblings_at_level
        )
    )


def _partition_columns(block_levels: int) -> list[Column]:
    return [
        F.col("tree").alias("leaf_tree"),
        _ancestor_index(F.col("position"), block_levels).alias("block"),
    ]


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Return the minimal set of nodes needed to compute the root from each partition of ``leaves``."""
    partitions = leaves.groupBy(*_partition_columns(block_levels), "width").agg(
        F.collect_set("position").alias("known")
    )
    group_tree = {
        "tree": F.col("leaf_tree"),
        "known": F.col("known"),
        "width": F.col("width"),
    }
    top_tree = {
        "tree": F.lit(TOP_TREE),
        "known": F.array("leaf_tree"),
        "width": F.lit(manifest.trees),
    }
    traversals = partitions.select(*_PARTITION_KEYS, explode_rows(group_tree, top_tree))
    required = traversals.select(
        *_PARTITION_KEYS,
        "tree",
        F.inline(_required_siblings(F.col("known"), F.col("width"))),
    )
    # Materialize first so Spark can tell whether this side is small enough to broadcast and avoid shuffling the nodes.
    return materialize(required).join(
        manifest.nodes.drop("width"), ["tree", "level", "index"]
    )


class _ProofPaths:
    """Proof paths from a set of leaves to the root. Steps shared by several paths are stored once."""

    def __init__(self, fetched: pa.Table, leaves: int):
        self._fetched: dict[tuple[int, int], dict[int, str]] = defaultdict(dict)
        for node in fetched.to_pylist():
            self._fetched[node["tree"], node["level"]][node["index"]] = node["digest"]
        self._steps: list[tuple[str, bool]] = []
        self._taken = np.zeros((leaves, 0), np.int64)

    def climb(
        self, tree: int, width: int, nodes: dict[int, str], positions: np.ndarray
    ) -> str:
        """Extend the paths through ``tree`` from ``positions`` among its leaf ``nodes``, and return its root."""
        for level in range((width - 1).bit_length()):
            nodes |= self._fetched[tree, level]
            ancestors, inverse = np.unique(positions >> level, return_inverse=True)
            self._taken = np.column_stack([self._taken, len(self._steps) + inverse])
            self._steps += [
                (nodes.get(index ^ 1, ""), index % 2 == 1)
                for index in ancestors.tolist()
            ]
            nodes = _hash_parent_level(nodes)
        return nodes[0]

    def proofs(self) -> pa.Array:
        offsets = np.arange(len(self._taken) + 1) * self._taken.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(self._steps, _PROOF_STEP_TYPE).take(self._taken.ravel())
        )


def _expand_multiproof(trees: int, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    rows = leaves["row"].combine_chunks()
    tree, width = (rows.field(name)[0].as_py() for name in ("tree", "width"))
    positions = rows.field("position").to_numpy()
    paths = _ProofPaths(fetched, len(rows))
    subroot = paths.climb(
        tree,
        width,
        dict(zip(positions.tolist(), rows.field("leaf").to_pylist())),
        positions,
    )
    paths.climb(TOP_TREE, trees, {tree: subroot}, np.full(len(rows), tree))
    return pa.table(
        {"row": rows, "subroot": pa.repeat(subroot, len(rows)), "proof": paths.proofs()}
    )


def with_proofs(
    manifest: Manifest, leaves: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to any subset of the manifest's ``leaves``. Other columns are preserved.

    A proof has one step per level up to the root. Each step holds the ``sibling`` digest (empty if there is no
    sibling) and ``is_left``, which is true if the sibling is the left child.
    """
    num_partitions = task_count(leaves.sparkSession)
    rows = leaves.drop("subroot", "proof")
    packed = rows.select(*_partition_columns(block_levels), F.struct("*").alias("row"))
    leaf_groups, node_groups = (
        df.repartition(num_partitions, *_PARTITION_KEYS).groupBy(*_PARTITION_KEYS)
        for df in (packed, build_multiproofs(manifest, leaves, block_levels))
    )
    proof_schema = StructType.fromDDL(
        "subroot string, proof array<struct<sibling: string, is_left: boolean>>"
    )
    expand = partial(_expand_multiproof, manifest.trees)
    proofs = leaf_groups.cogroup(node_groups).applyInArrow(
        lambda a, b: expand(a, b), StructType([packed.schema["row"], *proof_schema])
    )
    return proofs.select("row.*", "subroot", "proof")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from ``leaf`` and its ``proof``. No other manifest data is needed."""

    def hash_parent(node: Column, step: Column) -> Column:
        sibling = step["sibling"]
        return F.sha2(
            F.when(step["is_left"], F.concat(sibling, node)).otherwise(
                F.concat(node, sibling)
            ),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def verify_dataset(
    manifest: Manifest, docs: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Verify ``docs`` against the manifest, returning every leaf with its proof and a ``verified`` flag.

    ``folded_root`` is the root recomputed from the row of ``docs`` with the same id, using a null-safe match. It is
    null if the id is missing. If several rows share an id, an unchanged row takes precedence. Other columns are
    ignored; see ``find_unlisted_rows`` for extra rows.
    """
    join_key = F.struct(F.col("doc_id")).alias("key")
    actual = materialize(
        docs.select(manifest.fields[0], leaf_digest(manifest.fields)).toDF(
            "doc_id", "leaf"
        )
    )
    unchanged = actual.select("leaf", F.col("leaf").alias("unchanged")).distinct()
    by_id = actual.groupBy(join_key).agg(F.min("leaf").alias("by_id"))
    joined = (
        manifest.leaves.select("*", join_key)
        .join(unchanged, "leaf", "left")
        .join(by_id, "key", "left")
    )
    leaves = joined.select(
        *manifest.leaves.columns, F.coalesce("unchanged", "by_id").alias("shown_leaf")
    )
    proofs = with_proofs(manifest, materialize(leaves), block_levels)
    root = F.lit(manifest.root).cast("string").alias("root")
    recomputed = proofs.select(
        "*", root, evaluate_once(folded_root=folded_root("shown_leaf", "proof"))
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the changed or added rows of ``docs``: those that match no leaf in the manifest."""
    digests = manifest.leaves.select(
        F.col("leaf").alias(leaf_col := unique_column_name(docs, "leaf"))
    )
    return docs.join(
        digests, leaf_digest(manifest.fields) == F.col(leaf_col), "left_anti"
    )
