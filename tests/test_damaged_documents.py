"""Fuzz tests that check parsing of synthetic weather responses and boundary files against single-file reference parsers."""

import json
import math
import random
import re
import struct
from datetime import date

from spatecast.plans import weather
from tests.builders import NOON, write_raw_tables, point

FUZZ_VALUES = [
    None,
    True,
    0,
    -2.5,
    "",
    "7",
    "text",
    "2026-06-15",
    [],
    [1, 2],
    [[1, 2]],
    {},
    {"time": []},
]


def mutate_json(value, rng: random.Random, rate: float):
    """Return a copy of a JSON value with random parts replaced, wrapped, stringified or dropped."""
    if rng.random() < rate:
        return rng.choice(
            [rng.choice(FUZZ_VALUES), [value], {"daily": value}, json.dumps(value)]
        )
    if isinstance(value, dict):
        members = rng.sample(list(value.items()), len(value))
        return {
            key: mutate_json(member, rng, rate)
            for key, member in members
            if rng.random() > rate / 3
        }
    if isinstance(value, list):
        return [
            mutate_json(element, rng, rate)
            for element in value
            if rng.random() > rate / 3
        ]
    return value


def make_corrupted_texts(document, count: int, rate: float) -> list[str]:
    rng = random.Random(count)
    texts = [json.dumps(mutate_json(document, rng, rate)) for _ in range(count)]
    for i in range(0, count, 6):
        offset = rng.randrange(len(texts[i]) + 1)
        texts[i] = (
            texts[i][:offset]
            + rng.choice(["", *'[]{},:"0 '])
            + texts[i][offset + rng.randrange(2) :]
        )
    return texts


def parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def get_nested_field(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_number(value) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


def reference_parse_date(raw_date) -> date | None:
    try:
        day = date.fromisoformat(
            re.fullmatch(r" *(\d{4}-\d\d-\d\d)([ T].*)?", raw_date)[1]
        )
    except (TypeError, ValueError):
        return None
    return day if 1678 <= day.year <= 2261 else None


def plain_answer(text: str) -> tuple[str, list[tuple]]:
    try:
        document = parse_strict_json(text)
    except ValueError:
        return "not_json", []
    points = document if isinstance(document, list) else [document]
    series = [
        (
            get_nested_field(point_data, "daily", "time"),
            get_nested_field(point_data, "daily", "precipitation_sum"),
        )
        for point_data in points
    ]
    if not series or not all(
        isinstance(values, list) for pair in series for values in pair
    ):
        return "bad_shape", []
    if any(len(days) != len(rain) for days, rain in series):
        return "unequal_lengths", []

    def parse_amount(value):
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+) *", value
        )
        return float(value) if is_number(value) or is_numeric_string else None

    rows = [
        (point_no, position, reference_parse_date(day), parse_amount(rain))
        for point_no, pair in enumerate(series, 1)
        for position, (day, rain) in enumerate(zip(*pair), 1)
    ]
    return ("ok", rows) if all(day for _, _, day, _ in rows) else ("bad_date", [])


def test_fuzzed_weather_responses_match_reference_parser(spark, tmp_path):
    texts = make_corrupted_texts(
        [point(0, [1.5, 2]), point(0, [None, "3"])], 1500, 0.05
    ) + make_corrupted_texts(point(0, [1]), 600, 0.15)
    data_dir = write_raw_tables(
        tmp_path,
        weather_responses=[
            (response_id, 1, "forecast", NOON, text)
            for response_id, text in enumerate(texts)
        ],
    )
    expected = dict(enumerate(map(plain_answer, texts)))
    assert len({status for status, _ in expected.values()}) == 5
    statuses = (
        weather.weather_response_check(spark, data_dir)
        .select("response_id", "status")
        .collect()
    )
    assert len(statuses) == len(texts)
    assert [
        (texts[response_id], status)
        for response_id, status in statuses
        if status != expected[response_id][0]
    ] == []
    rain_rows = (
        weather.weather_point_rain(spark, data_dir)
        .drop("watershed_id", "endpoint")
        .collect()
    )
    assert sorted(rain_rows) == [
        (response_id, *row)
        for response_id, (_, rows) in expected.items()
        for row in rows
    ]


def reference_parse_geojson(text: str):
    def is_coordinate_array(value, depth: int) -> bool:
        if not isinstance(value, list):
            return False
        return (
            all(is_coordinate_array(part, depth - 1) for part in value)
            if depth
            else len(value) >= 2 and all(map(is_number, value[:2]))
        )

    try:
        features = get_nested_field(parse_strict_json(text), "features")
    except ValueError:
        return
    for feature in features if isinstance(features, list) else []:
        geom_type, coordinates = (
            get_nested_field(feature, "geometry", key)
            for key in ("type", "coordinates")
        )
        polygons = {
            "Point": [[[coordinates]]],
            "Polygon": [coordinates],
            "MultiPolygon": coordinates,
        }.get(str(geom_type))
        if is_coordinate_array(polygons, 3):
            yield geom_type, [
                [vertex[:2] for vertex in ring]
                for polygon in polygons
                for ring in polygon
            ]


def group_features_by_file(features_df) -> dict:
    features_by_file = {}
    for row in features_df.orderBy("feature_no").collect():
        features_by_file.setdefault(row.file_id, []).append((row.geom_type, row.rings))
    return features_by_file
