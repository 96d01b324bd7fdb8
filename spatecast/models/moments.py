"""Counts, means and cross-products of model rows: the sufficient statistics for a scaler and a ridge regression.

The moments of two sets of rows can be merged into those of their union (Chan, Golub and LeVeque, 1979). Each record
is therefore stored as partial aggregates, and only the affected ones are recomputed after a change. Products are
centered on each partial aggregate's own means, because raw sums of squares would lose the precision needed to
detect a constant column.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatecast.models.groups import Scaler, to_matrix, reduce_groups
from spatecast.operators.features import FEATURE_NAMES, LEVEL
from spatecast.settings import TOLERANCE

_COLUMNS = (*FEATURE_NAMES, LEVEL)
_SCHEMA = (
    "row_count bigint, last_date date, means array<double>, products array<double>"
)
# The cross-product matrix is symmetric, so only the upper triangle is stored.
_UPPER_TRIANGLE = np.triu_indices(len(_COLUMNS))


class Moments(NamedTuple):
    """Means and sums of centered cross-products for the features and the water level (the last column)."""

    row_count: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> "Moments":
        """Compute the moments of ``values``, using ``counts`` as frequency weights."""
        # Subtract the first row so that constant columns become exactly zero.
        shifted = values - values[0]
        shifted_mean = counts @ shifted / counts.sum()
        deviations = shifted - shifted_mean
        return cls(
            int(counts.sum()),
            values[0] + shifted_mean,
            (counts * deviations.T) @ deviations,
        )

    @classmethod
    def merged(cls, partial_moments: pa.Table) -> "Moments":
        """Merge partial moments from ``compute_moments`` by adding the between-group and within-group scatter."""
        partial_moments = partial_moments.sort_by("last_date")
        between = cls.of(
            to_matrix(partial_moments["means"]), partial_moments["row_count"].to_numpy()
        )
        within = np.zeros_like(between.products)
        within[_UPPER_TRIANGLE] = within.T[_UPPER_TRIANGLE] = to_matrix(
            partial_moments["products"]
        ).sum(axis=0)
        return between._replace(products=between.products + within)

    @property
    def feature_scaler(self) -> Scaler:
        std = np.sqrt(self.products.diagonal()[:-1] / self.row_count)
        return Scaler(self.means[:-1], np.where(std < TOLERANCE, 1.0, std))

    def ridge_weights(self, penalty: float) -> np.ndarray:
        """Solve for the weights of a ridge regression of the water level on the standardized features."""
        scale = self.feature_scaler.scale
        gram = self.products[:-1, :-1] / np.outer(scale, scale)
        return np.linalg.solve(
            gram + penalty * np.eye(len(gram)), self.products[:-1, -1] / scale
        )

    def errors(self, weights: np.ndarray, constant: float) -> tuple[float, float]:
        """Return the mean error and sum of squared errors of a linear model of the level on the unscaled features."""
        residual_weights = np.append(weights, -1)
        bias = constant + residual_weights @ self.means
        return (
            bias,
            max(residual_weights @ self.products @ residual_weights, 0)
            + self.row_count * bias**2,
        )


def _compute_group_moments(group: pa.Table, **_: object) -> dict:
    row_count, means, products = Moments.of(
        to_matrix(group["values"]), np.ones(len(group))
    )
    last_date = pc.max(group["date"]).as_py()
    return {
        "row_count": row_count,
        "last_date": last_date,
        "means": means,
        "products": products[_UPPER_TRIANGLE],
    }


def compute_moments(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the moments of complete feature rows per watershed and ``keys``. Each result row is about 5 KB."""
    vectors = df.select(
        "watershed_id", *keys, "date", F.array(*_COLUMNS).alias("values")
    )
    return reduce_groups(vectors, _compute_group_moments, _SCHEMA, *keys)


def explode_column_moments(partial_moments: DataFrame, *keys: str) -> DataFrame:
    """Explode each row into one per ``column_name``, with its ``mean`` and sum of squared deviations (``squares``)."""
    diagonal_indices = F.lit(np.flatnonzero(np.equal(*_UPPER_TRIANGLE)).tolist())
    squares = F.transform(diagonal_indices, lambda index: F.get("products", index))
    columns = F.inline(F.arrays_zip(F.lit(list(_COLUMNS)), "means", squares)).alias(
        "column_name", "mean", "squares"
    )
    return partial_moments.select("watershed_id", *keys, "row_count", columns)
