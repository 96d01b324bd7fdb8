"""Partitioning of a vector space into small-radius cells, so that nearby vectors can be co-located in storage."""

from typing import NamedTuple

import numpy as np

from spatecast.llm.cover_tree import CoverTree

_PRODUCTS_PER_BATCH = 2**20
# A vector is an outlier if its distance to its centre exceeds the sample's maximum by this factor.
_OUTLIER_FACTOR = 1.3


def argmax_inner_product(
    points: np.ndarray, candidates: np.ndarray, penalties: np.ndarray | float = 0
) -> np.ndarray:
    """For each point, return the index of the candidate that maximizes the inner product minus its penalty."""
    batches = np.array_split(
        points, 1 + len(points) * len(candidates) // _PRODUCTS_PER_BATCH
    )
    return np.concatenate(
        [(batch @ candidates.T - penalties).argmax(axis=1) for batch in batches]
    )


class Cells(NamedTuple):
    """Nearest-centre partitioning with two cells per centre: one for vectors within ``reach``, one for outliers.

    Neighbouring cells have adjacent ids. Outlier cells come last so that they do not widen other blocks.
    """

    centres: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, max_centres: int) -> "Cells":
        """Select up to ``max_centres`` centres from the sample by farthest-first traversal (Gonzalez, 1985)."""
        scale = np.abs(sample).max() or 1
        points = (sample / scale).astype(np.float32)
        sq_norms = np.einsum("ij,ij->i", points, points)
        sq_dists = np.full(len(points), np.inf, np.float32)
        centre_ids = []
        while len(centre_ids) < max_centres and sq_dists.max() > 0:
            centre_ids.append(farthest := sq_dists.argmax())
            np.minimum(
                sq_dists,
                sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest]),
                out=sq_dists,
            )
            sq_dists[farthest] = 0
        tree = CoverTree.build(np.array(centre_ids), sample[centre_ids], leaf_size=8)
        return cls(tree.points, _OUTLIER_FACTOR * scale * float(sq_dists.max()) ** 0.5)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cell id and its distance to the nearest centre."""
        nearest = argmax_inner_product(
            points, self.centres, np.einsum("ij,ij->i", self.centres, self.centres) / 2
        )
        distances = np.linalg.norm(points - self.centres[nearest], axis=1)
        return nearest + len(self.centres) * (distances > self.reach), distances
