"""Parse KML boundary exports."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.geometry import feature, map_vertices
from spatecast.functions.lists import evaluate_once
from spatecast.functions.parsing import readable_number

_PLACEMARKS_ARROW_TYPE = pa.list_(
    pa.struct({"geom_type": pa.string(), "rings": pa.list_(pa.string())})
)
_PLACEMARKS_SQL = "array<struct<geom_type: string, rings: array<string>>>"


def _parse_placemark(element: ElementTree.Element) -> dict | None:
    """Extract the coordinate strings of a placemark's point, or of its polygon's outer and inner rings."""
    if (point := element.find("{*}Point")) is not None:
        return {"geom_type": "Point", "rings": [point.findtext("{*}coordinates", "")]}
    if (polygon := element.find("{*}Polygon")) is not None:
        outer_ring = polygon.findtext("{*}outerBoundaryIs//{*}coordinates", "")
        inner_rings = [
            ring.text or ""
            for ring in polygon.iterfind("{*}innerBoundaryIs//{*}coordinates")
        ]
        return {"geom_type": "Polygon", "rings": [outer_ring, *inner_rings]}
    return None


def _parse_placemarks(data: bytes) -> list[dict] | None:
    try:
        root = ElementTree.fromstring(data, ElementTree.XMLParser(encoding="utf-8"))
    except ElementTree.ParseError:
        return None
    placemarks = (
        _parse_placemark(element)
        for element in root.iter()
        if element.tag.rpartition("}")[2] == "Placemark"
    )
    return list(filter(None, placemarks))


def _parse_kml_batch(files: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_placemarks(data.as_py()) for data in files], _PLACEMARKS_ARROW_TYPE
    )


def _read_ring(text: Column) -> Column:
    """Parse a ring of whitespace-separated vertices, each with two or three comma-separated coordinates."""
    vertices = F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)
    return F.transform(
        vertices, lambda vertex: F.transform(F.split(vertex, ","), readable_number)
    )


def _is_readable(candidate: Column) -> Column:
    def is_valid_vertex(coordinates: Column) -> Column:
        return F.size(coordinates).isin(2, 3) & F.forall(
            coordinates, lambda value: value.isNotNull()
        )

    def is_valid_ring(ring: Column) -> Column:
        has_valid_size = F.when(
            candidate["geom_type"] == "Point", F.size(ring) == 1
        ).otherwise(F.size(ring) > 0)
        return has_valid_size & F.forall(ring, is_valid_vertex)

    return F.forall(candidate["rings"], is_valid_ring)


def _drop_altitudes(candidate: Column) -> Column:
    return feature(
        candidate["geom_type"],
        map_vertices(candidate["rings"], lambda vertex: F.slice(vertex, 1, 2)),
    )


def decode_kml(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the parsed ``features``, and any parse error in ``problem``.

    Spark's XPath functions fail the job on a malformed file, so a Python UDF extracts the coordinate strings.
    Spark then parses the vertices and drops placemarks that contain an invalid one.
    """
    parsed = F.transform(
        "placemarks",
        lambda raw: feature(raw["geom_type"], F.transform(raw["rings"], _read_ring)),
    )
    features = F.coalesce(
        F.transform(F.filter(parsed, _is_readable), _drop_altitudes), F.array()
    )
    parse_error = F.when(F.isnull("placemarks"), "not well-formed XML")
    return (
        files.withColumn(
            "placemarks", F.arrow_udf(_parse_kml_batch, _PLACEMARKS_SQL)("file_bytes")
        )
        .select("*", evaluate_once(features=features, problem=parse_error))
        .drop("file_bytes", "placemarks")
    )
