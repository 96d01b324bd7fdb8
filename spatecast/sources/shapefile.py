"""Parse point and polygon shapefiles (.shp main files) according to the public ESRI technical description."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.geometry import feature
from spatecast.functions.lists import evaluate_once

_FILE_HEADER_BYTES = 100
_RECORD_HEADER, _RECORD_HEADER_BYTES = ">4xi", 8
_POLYGON_HEADER = "<36xII"
_POLYGON_HEADER_BYTES = 44
_POINT = (1).to_bytes(4, "little")
_POLYGON = (5).to_bytes(4, "little")
_MIN_RING_VERTICES = 4

_RECORD_ARROW_TYPE = pa.struct(
    {
        "geom_type": pa.string(),
        "starts": pa.list_(pa.int32()),
        "xy": pa.list_(pa.float64()),
    }
)
_CONTENTS_ARROW_TYPE = pa.struct(
    {"records": pa.list_(_RECORD_ARROW_TYPE), "is_damaged": pa.bool_()}
)
_CONTENTS_SQL = "records array<struct<geom_type: string, starts: array<int>, xy: array<double>>>, is_damaged boolean"


def _iter_record_bodies(data: bytes) -> Iterator[memoryview]:
    """Yield each record body, followed by an empty body if the file cannot be read to the end."""
    remaining = memoryview(data)[_FILE_HEADER_BYTES:]
    while (
        len(remaining) >= _RECORD_HEADER_BYTES
        and (num_words := struct.unpack_from(_RECORD_HEADER, remaining)[0]) >= 0
    ):
        end = _RECORD_HEADER_BYTES + 2 * num_words
        yield remaining[_RECORD_HEADER_BYTES:end]
        remaining = remaining[end:]
    if remaining or len(data) < _FILE_HEADER_BYTES:
        yield remaining[:0]


def _parse_record(body: memoryview) -> dict | None:
    """Parse a record into ring offsets and flat coordinates. Raises if the record is truncated."""
    (shape_type,) = struct.unpack_from("4s", body)
    if shape_type == _POINT:
        return {
            "geom_type": "Point",
            "starts": [0, 1],
            "xy": np.frombuffer(body, "<f8", 2, len(shape_type)),
        }
    if shape_type == _POLYGON:
        num_rings, num_vertices = struct.unpack_from(_POLYGON_HEADER, body)
        starts = np.frombuffer(body, "<i4", num_rings, _POLYGON_HEADER_BYTES)
        xy = np.frombuffer(
            body, "<f8", 2 * num_vertices, _POLYGON_HEADER_BYTES + starts.nbytes
        )
        return {
            "geom_type": "Polygon",
            "starts": [*starts.clip(0, num_vertices), num_vertices],
            "xy": xy,
        }
    return None


def _contents(data: bytes) -> dict:
    records, is_damaged = [], False
    for body in _iter_record_bodies(data):
        try:
            records.append(_parse_record(body))
        except (ValueError, struct.error):
            is_damaged = True
    return {"records": list(filter(None, records)), "is_damaged": is_damaged}


def _parse_shapefile_batch(files: pa.Array) -> pa.Array:
    return pa.array([_contents(data.as_py()) for data in files], _CONTENTS_ARROW_TYPE)


def _split_rings(record: Column) -> Column:
    """Split a record's flat coordinates into rings of vertices. Each ring ends where the next one starts."""
    starts, xy = record["starts"], record["xy"]

    def build_ring(start: Column, index: Column) -> Column:
        end = starts[index + 1]
        vertices = F.transform(
            F.sequence(start, end - 1), lambda vertex: F.slice(xy, 2 * vertex + 1, 2)
        )
        return F.when(end > start, vertices).otherwise(F.array())

    return F.transform(F.slice(starts, 1, F.size(starts) - 1), build_ring)


def _closed(ring: Column) -> Column:
    first = F.get(ring, 0)
    last = F.try_element_at(ring, F.lit(-1))
    return F.when(first != last, F.concat(ring, F.array(first))).otherwise(ring)


def _feature(record: Column) -> Column:
    rings = _split_rings(record)
    valid_rings = F.filter(
        F.transform(rings, _closed), lambda ring: F.size(ring) >= _MIN_RING_VERTICES
    )
    return feature(
        record["geom_type"],
        F.when(record["geom_type"] == "Point", rings).otherwise(valid_rings),
    )


def decode_shapefiles(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``features`` and a ``problem`` message, which is null for intact files.

    Python only unpacks the bytes. Spark splits the vertices into rings, closes open polygon rings
    and drops those that still have fewer than four vertices.
    """
    features = F.filter(
        F.transform("contents.records", _feature),
        lambda geometry: F.size(geometry["rings"]) > 0,
    )
    problem = F.when(F.col("contents.is_damaged"), "a record or the file is cut short")
    return (
        files.withColumn(
            "contents", F.arrow_udf(_parse_shapefile_batch, _CONTENTS_SQL)("file_bytes")
        )
        .select("*", evaluate_once(features=features, problem=problem))
        .drop("file_bytes", "contents")
    )
