"""Cover trees over blocks of vectors, and the dual-tree search for the largest inner products between two.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and Ram,
"Dual-tree fast exact max-kernel search" (2014).
"""

import io
from typing import NamedTuple

import numpy as np

# Each level covers its points with balls that are smaller by this factor.
_BASE = 1.3
_SCORES_AT_ONCE = 2**20


class CoverTree(NamedTuple):
    """A tree in flat arrays, with the root as node 0.

    Node k holds the points from ``first[k]`` to ``end[k]``, all within ``radius[k]`` of the first one, its centre.
    Its children are the nodes from ``first_child[k]`` to ``first_child[k + 1]``. The first child has the same
    centre, and the centres of siblings are further apart than the radius with which they cover their points.
    """

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = 64
    ) -> "CoverTree":
        """Index at least one point. Up to ``leaf_size`` points, or any number of equal ones, stay in one leaf."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        first_child = []
        for first, end in spans:
            members = order[first:end]
            shifted = points[members] - points[members[0]]
            squares = np.einsum("ij,ij->i", shifted, shifted)
            radii.append(np.sqrt(squares.max()))
            first_child.append(len(spans))
            if end - first > leaf_size and 0 < radii[-1] < np.inf:
                balls = _cover(shifted, squares, radii[-1] / _BASE)
                order[first:end] = members[np.concatenate(balls)]
                ends = (first + np.cumsum([len(ball) for ball in balls])).tolist()
                spans += zip([first, *ends], ends)
        return cls(
            ids[order],
            points[order],
            *np.array(spans).T,
            np.array(radii),
            np.array([*first_child, len(spans)]),
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, stored: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(stored)))

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.first[nodes]]

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes] == self.first_child[nodes + 1]

    def children(self, node: int) -> np.ndarray:
        return np.arange(self.first_child[node], self.first_child[node + 1])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """The points of the nodes, node after node."""
        sizes = self.end[nodes] - self.first[nodes]
        return np.arange(sizes.sum()) + np.repeat(
            self.end[nodes] - sizes.cumsum(), sizes
        )

    def widest_inner(self, nodes: np.ndarray) -> float:
        """The largest radius among the nodes that have children, or 0."""
        return self.radius[nodes].max(where=~self.is_leaf(nodes), initial=0)

    def descend(self, nodes: np.ndarray) -> list[np.ndarray]:
        """The children of each inner node, and all leaves as one set in the place of the last one."""
        leaves = nodes[self.is_leaf(nodes)]
        heads = nodes[~self.is_leaf(nodes) | np.isin(nodes, leaves[-1:])]
        return [leaves if self.is_leaf(node) else self.children(node) for node in heads]


def _cover(points: np.ndarray, squares: np.ndarray, radius: float) -> list[np.ndarray]:
    """Balls that each take what is still free within ``radius`` of the first free point, which they list first."""
    free, balls = np.arange(len(points)), []
    while len(free):
        inside = (
            squares[free] + squares[free[0]] - 2 * (points[free] @ points[free[0]])
            <= radius * radius
        )
        inside[0] = True
        balls.append(free[inside])
        free = free[~inside]
    return balls


def best_of(
    scores: list[np.ndarray], ids: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """From columns of candidates, each row's ``k`` highest scores and their ids, with ties going to the smaller id."""
    scores = np.column_stack(scores)
    ids = np.column_stack(ids)
    top = np.lexsort([ids, -scores])[:, :k]
    return np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)


class DualTreeSearch:
    """For every point of ``queries``, the ``k`` points of ``data`` with another id and the largest inner products.

    ``scores`` and ``ids`` have a row for each query, best first, with ties going to the smaller id. Places that
    stay empty score minus infinity. ``products`` counts the pairs that had to be scored. Points below what a query
    has ``reached`` elsewhere may be missing.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        reached: np.ndarray | float = -np.inf,
    ):
        self.queries = queries
        self.data = data
        self.k = k
        self.products = 0
        self.scores = np.full((len(queries.ids), k), -np.inf, queries.points.dtype)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self._assured = np.maximum(self._greedy_kth_scores(), reached)
        waiting = [(np.array([0]), np.array([0]))]
        while waiting:
            waiting += self._visit(*waiting.pop())

    def _greedy_kth_scores(self) -> np.ndarray:
        """What each query reaches by following the best centres down the tree, so that pruning can start at once."""
        waiting = [(np.arange(len(self.queries.ids)), 0)]
        while waiting:
            rows, node = waiting.pop()
            children = self.data.children(node)
            children = children[
                self.data.end[children] - self.data.first[children] > self.k
            ]
            if len(children):
                choices = children[
                    (self.queries.points[rows] @ self.data.centres(children).T).argmax(
                        axis=1
                    )
                ]
                waiting += [
                    (rows[choices == child], child) for child in np.unique(choices)
                ]
            else:
                self._score(rows, self.data.members([node]))
        reached, self.scores = self.scores[:, -1], np.full_like(self.scores, -np.inf)
        return reached

    def _upper_bounds(
        self, centres: np.ndarray, radii: np.ndarray | float, data_nodes: np.ndarray
    ) -> np.ndarray:
        """For each ball of queries and each node, a score that no pair of theirs exceeds, with room for rounding."""
        others = self.data.centres(data_nodes)
        norms = np.linalg.norm(centres, axis=1)
        other_norms = np.linalg.norm(others, axis=1)
        reach = np.outer(norms + radii, other_norms + self.data.radius[data_nodes])
        return centres @ others.T + reach * (1 + 1e-9) - np.outer(norms, other_norms)

    def _kth_scores(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self._assured[rows])

    def _worst_kth_scores(self, query_nodes: np.ndarray) -> np.ndarray:
        sizes = self.queries.end[query_nodes] - self.queries.first[query_nodes]
        return np.minimum.reduceat(
            self._kth_scores(self.queries.members(query_nodes)), sizes.cumsum() - sizes
        )

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Prune the pairs of two sets of siblings, and return what to visit next, the most promising last."""
        if (
            len(query_nodes) > 1
            and len(query_nodes) * len(data_nodes) > _SCORES_AT_ONCE
        ):
            return [(half, data_nodes) for half in np.array_split(query_nodes, 2)]
        bounds = self._upper_bounds(
            self.queries.centres(query_nodes),
            self.queries.radius[query_nodes],
            data_nodes,
        )
        # An equal score could still win by its id, so only a lower one prunes.
        is_open = ~(bounds < self._worst_kth_scores(query_nodes)[:, None])
        if not is_open.any():
            return []
        stays = is_open.any(axis=0)
        query_nodes, data_nodes = query_nodes[is_open.any(axis=1)], data_nodes[stays]

        query_width = self.queries.widest_inner(query_nodes)
        data_width = self.data.widest_inner(data_nodes)
        if data_width > query_width:
            by_promise = data_nodes[np.argsort(bounds.max(axis=0)[stays])]
            return [(query_nodes, nodes) for nodes in self.data.descend(by_promise)]
        if query_width > 0:
            return [(nodes, data_nodes) for nodes in self.queries.descend(query_nodes)]
        self._score_leaves(self.queries.members(query_nodes), data_nodes)
        return []

    def _score_leaves(self, rows: np.ndarray, leaves: np.ndarray) -> None:
        """In one product, unless the leaves hold several points each and most queries can do without them."""
        candidates = self.data.members(leaves)
        if len(candidates) >= 4 * len(leaves):
            is_open = ~(
                self._upper_bounds(self.queries.points[rows], 0, leaves)
                < self._kth_scores(rows)[:, None]
            )
            if is_open.mean() < 0.5:
                for place in np.flatnonzero(is_open.any(axis=0)):
                    self._score(
                        rows[is_open[:, place]], self.data.members(leaves[[place]])
                    )
                return
        self._score(rows, candidates)

    def _score(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        candidates = candidates[np.argsort(self.data.ids[candidates])]
        points = self.data.points[candidates]
        candidate_ids = self.data.ids[candidates]
        self.products += len(queries) * len(candidates)
        for rows in np.array_split(
            queries, 1 + len(queries) * len(candidates) // _SCORES_AT_ONCE
        ):
            products = self.queries.points[rows] @ points.T
            products[self.queries.ids[rows, None] == candidate_ids] = -np.inf
            scores = [self.scores[rows]]
            ids = [self.ids[rows]]
            for _ in range(min(self.k, len(candidates))):
                # The first maximum is that of the smallest id.
                best = np.arange(len(rows)), products.argmax(axis=1)
                scores.append(products[best])
                ids.append(candidate_ids[best[1]])
                products[best] = -np.inf
            self.scores[rows], self.ids[rows] = best_of(scores, ids, self.k)
