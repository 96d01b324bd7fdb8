"""Boundary geometry helpers. A feature's ``rings`` are arrays of ``[x, y]`` vertices; a point is a one-vertex ring."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

X, Y = 0, 1


def feature(geom_type: Column, rings: Column) -> Column:
    """Build a feature struct with the schema shared by all boundary readers."""
    return F.struct(geom_type.alias("geom_type"), rings.alias("rings"))


def map_vertices(rings: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every vertex of every ring."""
    return F.transform(rings, lambda ring: F.transform(ring, func))


def coordinates(rings: Column | str, axis: int) -> Column:
    """Return the ``X`` or ``Y`` coordinates of all vertices."""
    return F.transform(F.flatten(rings), lambda vertex: vertex[axis])


def _ring_edges(ring: Column) -> Column:
    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        return F.struct(
            start[X].alias("x1"),
            start[Y].alias("y1"),
            end[X].alias("x2"),
            end[Y].alias("y2"),
        )

    return F.transform(ring, build_edge)


def edges(rings: Column | str) -> Column:
    """Return all edges as ``(x1, y1, x2, y2)`` structs, including each ring's closing edge."""
    return F.flatten(F.transform(rings, _ring_edges))
