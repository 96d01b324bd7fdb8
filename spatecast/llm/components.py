"""Connected components of arbitrarily large graphs, using randomised contraction.

Each round merges every node into the neighbour with the lowest random priority, which shrinks the graph by a constant
factor regardless of its topology. Once the remaining edges fit in a single task, union-find completes the labelling.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import explode_rows
from spatecast.llm.tasks import Record, map_records
from spatecast.runtime import materialize

EDGES_PER_TASK = 250_000


def _union_find(links: Iterator[Record]) -> Iterator[Record]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for edge in links:
        min_root, max_root = sorted([find_root(edge["left"]), find_root(edge["right"])])
        parents[max_root] = min_root
    return ({"node": node, "component": find_root(node)} for node in parents)


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels_df``, leaving unmatched nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the ``left`` and ``right`` edge columns to the representative node of its ``component``.

    No join has an aggregate below it in the query plan, so adaptive query execution can split the skewed partitions
    of a very large component.
    """
    links = materialize(links.select("left", "right"))
    contractions = []
    while links.count() > links_per_task:
        nodes = F.col("left"), F.col("right")
        adjacency_df = links.select(
            explode_rows(
                *({"node": src, "neighbour": dst} for src in nodes for dst in nodes)
            )
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(contractions)), "neighbour")
        )
        labels_df = materialize(
            adjacency_df.groupBy("node").agg(representative.alias("component"))
        )
        edges_df = _relabel_nodes(
            _relabel_nodes(links, "left", labels_df), "right", labels_df
        ).filter(nodes[0] != nodes[1])
        links = materialize(
            edges_df.select(
                F.least(*nodes).alias("left"), F.greatest(*nodes).alias("right")
            ).distinct()
        )
        contractions.append(labels_df)
    components_df = materialize(
        map_records(links.coalesce(1), _union_find, "node bigint, component bigint")
    )
    for labels_df in reversed(contractions):
        components_df = materialize(
            _relabel_nodes(labels_df, "component", components_df).select(
                "node", "component"
            )
        )
    return components_df
