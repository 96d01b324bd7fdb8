"""Parse GeoJSON feature collections with Spark's JSON functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.geometry import X, Y, feature, map_vertices
from spatecast.functions.lists import evaluate_once
from spatecast.functions.parsing import is_json, parse_strict_json


def _geometries(text: Column) -> Column:
    """Extract each feature's geometry as a variant, so that a malformed one does not affect the others."""
    geometries = parse_strict_json(text, "features array<struct<geometry: variant>>")[
        "features"
    ]["geometry"]
    # The struct schema avoids parsing the properties, but fails if the array contains non-object elements.
    raw_features = parse_strict_json(text, "features array<variant>")["features"]
    fallback_geometries = F.transform(
        raw_features, lambda value: F.try_variant_get(value, "$.geometry", "variant")
    )
    return F.when(is_json(text), F.coalesce(geometries, fallback_geometries))


def _vertex(values: Column) -> Column:
    # Only JSON numbers cast successfully, because serialized strings keep their quotes.
    return F.array(
        *(F.to_json(F.get(values, axis)).try_cast("double") for axis in (X, Y))
    )


def _feature(geometry: Column) -> Column:
    """Convert a geometry to a feature. Unsupported or malformed values become null."""
    geom_type = F.try_variant_get(geometry, "$.type", "string")
    coordinates = F.to_json(F.try_variant_get(geometry, "$.coordinates", "variant"))
    # Wrap the coordinates so that every supported geometry has the nesting depth of a MultiPolygon.
    multi_polygon_json = (
        F.when(geom_type == "Point", F.concat(F.lit("[[["), coordinates, F.lit("]]]")))
        .when(geom_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]")))
        .when(geom_type == "MultiPolygon", coordinates)
    )
    polygons = parse_strict_json(
        multi_polygon_json, "array<array<array<array<variant>>>>"
    )
    return feature(geom_type, map_vertices(F.flatten(polygons), _vertex))


def _has_finite_coordinates(candidate: Column) -> Column:
    return F.forall(
        F.flatten(F.flatten(candidate["rings"])), lambda value: F.abs(value) < math.inf
    )


def decode_geojson(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the parsed point and polygon ``features``, and any parse error in ``problem``."""
    features = F.coalesce(
        F.filter(F.transform("geometries", _feature), _has_finite_coordinates),
        F.array(),
    )
    parse_error = F.when(
        F.isnull("geometries"), "not a JSON object with a list of features"
    )
    return (
        files.select(
            "*",
            evaluate_once(text=F.try_validate_utf8(F.col("file_bytes").cast("string"))),
        )
        .select("*", evaluate_once(geometries=_geometries(F.col("text"))))
        .select("*", evaluate_once(features=features, problem=parse_error))
        .drop("file_bytes", "text", "geometries")
    )
