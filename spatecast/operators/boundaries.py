"""Watershed boundaries: source file selection and planar geometry operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.geometry import X, Y, coordinates, edges
from spatecast.functions.lists import concat_ordered
from spatecast.operators.joins import join_by_watershed
from spatecast.sources.geojson import decode_geojson
from spatecast.sources.shapefile import decode_shapefiles

SHAPEFILE_KINDS = ("polygon_shp", "outlet_shp")

_GEOJSON_FEATURE = (
    '{"type":"Feature","properties":{},"geometry":{"type":"%s","coordinates":%s}}'
)
_GEOJSON_COLLECTION = '{"type":"FeatureCollection","bbox":%s,"features":[%s]}'


def explode_file_features(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode decoded files into one row per feature, numbered from 1 within each file."""
    return decoded.select(
        "*", F.posexplode("features").alias("position", "feature")
    ).select(
        "file_id",
        "watershed_id",
        *extra_cols,
        (F.col("position") + 1).alias("feature_no"),
        "feature.*"
    )


def decode_geojson_maps(files: DataFrame) -> DataFrame:
    """Decode the GeoJSON files."""
    return decode_geojson(files.filter("file_kind = 'geojson'"))


def decode_fallback_shapefiles(files: DataFrame) -> DataFrame:
    """Decode the shapefiles of watersheds that have no GeoJSON file."""
    shapefiles = files.filter(F.col("file_kind").isin(*SHAPEFILE_KINDS))
    return decode_shapefiles(
        shapefiles.join(
            files.filter("file_kind = 'geojson'"), "watershed_id", "left_anti"
        )
    )


def decode_map_files(files: DataFrame) -> DataFrame:
    """Decode each watershed's GeoJSON file, falling back to its shapefiles if it has none."""
    return decode_geojson_maps(files).unionByName(decode_fallback_shapefiles(files))


def malformed_files(decoded: DataFrame) -> DataFrame:
    """Return the files that could not be fully decoded, with the reason in ``problem``."""
    return decoded.filter("problem IS NOT NULL").select(
        "file_id", "watershed_id", "file_kind", "problem"
    )


def map_features(decoded: DataFrame) -> DataFrame:
    """Return one row per feature, numbered from 1 within each watershed. Outlets are ordered after the boundary."""
    prior_window = (
        Window.partitionBy("watershed_id")
        .orderBy(F.col("file_kind") == "outlet_shp", "file_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = decoded.withColumn(
        "earlier", F.coalesce(F.sum(F.size("features")).over(prior_window), F.lit(0))
    )
    feature_no = (F.col("earlier") + F.col("feature_no")).cast("int")
    return explode_file_features(with_offsets, "file_kind", "earlier").select(
        "watershed_id",
        feature_no.alias("feature_no"),
        "file_kind",
        "geom_type",
        "rings",
    )


def _bbox_aggregates() -> list[Column]:
    """Build the bounding box aggregates. Vertices are reduced within each row to avoid shuffling them."""
    xs = coordinates("rings", X)
    ys = coordinates("rings", Y)
    return [
        F.min(F.array_min(xs)).alias("min_x"),
        F.min(F.array_min(ys)).alias("min_y"),
        F.max(F.array_max(xs)).alias("max_x"),
        F.max(F.array_max(ys)).alias("max_y"),
    ]


def bounding_boxes(features: DataFrame) -> DataFrame:
    """Compute each watershed's planar bounding box, feature count and vertex count."""
    return (
        features.groupBy("watershed_id")
        .agg(
            F.count("*").alias("feature_count"),
            F.sum(F.size(F.flatten("rings"))).alias("vertex_count"),
            *_bbox_aggregates()
        )
        .filter("vertex_count > 0")
    )


def feature_collections(decoded: DataFrame, files: DataFrame) -> DataFrame:
    """Return GeoJSON text per watershed with features: the original file, or converted shapefiles with a bounding box."""
    nonempty_geojson = decoded.filter("file_kind = 'geojson' AND size(features) > 0")
    original_geojson = (
        files.filter("file_kind = 'geojson'")
        .join(nonempty_geojson, "file_id", "left_semi")
        .select("watershed_id", F.col("file_bytes").cast("string").alias("content"))
    )
    coords_json = F.when(
        F.col("geom_type") == "Point", F.to_json(F.col("rings")[0][0])
    ).otherwise(F.to_json("rings"))
    features_json = concat_ordered(
        F.format_string(_GEOJSON_FEATURE, "geom_type", coords_json),
        "feature_no",
        separator=",",
    )
    bbox_json = F.to_json(F.array("min_x", "min_y", "max_x", "max_y"))
    converted_shapefiles = (
        map_features(decoded.filter("file_kind != 'geojson'"))
        .groupBy("watershed_id")
        .agg(features_json.alias("features"), *_bbox_aggregates())
        .select(
            "watershed_id",
            F.format_string(_GEOJSON_COLLECTION, bbox_json, "features").alias(
                "content"
            ),
        )
    )
    return original_geojson.unionByName(converted_shapefiles)


def points_in_boundary(watersheds: DataFrame, features: DataFrame) -> DataFrame:
    """Test whether each forecast point is inside its watershed's polygons; null if polygons or coordinates are missing.

    Uses ray casting: a point is inside a feature if an eastward ray crosses an odd number of its edges.
    Only edges that span the point's latitude can affect the result, so only those are exploded into rows.
    """
    points = watersheds.select(
        "watershed_id", F.posexplode("forecast_points").alias("position", "point")
    ).select(
        "watershed_id",
        (F.col("position") + 1).alias("point_id"),
        "point.lat",
        "point.lon",
    )
    polygons = features.filter("geom_type != 'Point'").withColumn(
        "edges", edges("rings")
    )

    x, y, x1, y1, x2, y2 = map(F.col, ("lon", "lat", "x1", "y1", "x2", "y2"))
    candidate_edges = F.expr(
        "filter(edges, e -> lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"
    )
    cross_product = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    is_on_edge = (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2))
    crosses_ray = ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    is_testable = (F.count("feature_no") > 0) & x.isNotNull() & y.isNotNull()
    return (
        join_by_watershed(points, polygons, "left")
        .select(*points.columns, "feature_no", F.inline_outer(candidate_edges))
        .groupBy(*points.columns, "feature_no")
        .agg(
            ((F.count_if(is_on_edge) > 0) | (F.count_if(crosses_ray) % 2 == 1)).alias(
                "in_feature"
            )
        )
        .groupBy(*points.columns)
        .agg(F.when(is_testable, F.bool_or("in_feature")).alias("is_inside"))
    )
