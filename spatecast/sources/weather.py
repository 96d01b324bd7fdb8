"""Parse stored weather service responses: JSON with one daily precipitation series per forecast point."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatecast.functions.dates import run_zone_date
from spatecast.functions.lists import evaluate_once
from spatecast.functions.parsing import (
    is_json,
    parse_date_prefix,
    readable_date,
    readable_number,
    parse_strict_json,
)

# With an array schema, Spark parses a single object as a one-element array. Values are read as strings and cast later.
POINTS_TYPE = "array<struct<daily: struct<time: array<string>, precipitation_sum: array<string>>>>"


@cache
def _status() -> Column:
    has_no_points = F.expr("points IS NULL OR size(points) = 0")
    has_null_array = F.expr(
        "exists(points.daily, daily -> daily.time IS NULL OR daily.precipitation_sum IS NULL)"
    )
    has_length_mismatch = F.expr(
        "exists(points.daily, daily -> size(daily.time) != size(daily.precipitation_sum))"
    )
    distinct_days = F.array_distinct(F.flatten("points.daily.time"))
    return (
        F.when(~F.col("is_json"), "not_json")
        .when(has_no_points | has_null_array, "bad_shape")
        .when(has_length_mismatch, "unequal_lengths")
        .when(
            F.exists(distinct_days, lambda day: readable_date(day).isNull()), "bad_date"
        )
        .otherwise("ok")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``run_date``, ``points`` and ``status`` (``ok`` or the first validation failure).

    Only malformed responses keep their ``payload``.
    """
    return (
        responses.select(
            "*",
            evaluate_once(
                is_json=is_json("payload"),
                points=parse_strict_json("payload", POINTS_TYPE),
            ),
        )
        .withColumns({"run_date": run_zone_date("fetched_at"), "status": _status()})
        .withColumn("payload", F.when(F.col("status") != "ok", F.col("payload")))
        .drop("is_json")
    )


def response_report(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per response with its delivery count, status and, if valid, number of points."""
    key_cols = ["response_id", "watershed_id", "endpoint", "run_date"]
    return (
        parsed_responses.withColumn(
            "points", F.when(F.col("status") == "ok", F.size("points"))
        )
        .groupBy(*key_cols, "status", "points")
        .agg(F.count("*").alias("deliveries"))
        .select(*key_cols, "deliveries", "status", "points")
    )


def malformed_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the deduplicated responses to quarantine, with the failure reason and raw payload."""
    return (
        parsed_responses.filter("status != 'ok'")
        .select(
            "response_id", "watershed_id", "endpoint", "fetched_at", "status", "payload"
        )
        .dropDuplicates(["response_id"])
    )


def point_rain(valid_responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten the ``points`` of responses with status ``ok`` to one row per point and day, both numbered from 1."""
    return (
        valid_responses.select(
            *keep_cols, F.posexplode("points.daily").alias("point_index", "daily")
        )
        .select(
            *keep_cols,
            "point_index",
            "daily.precipitation_sum",
            F.posexplode("daily.time").alias("day_index", "day"),
        )
        .select(
            *keep_cols,
            (F.col("point_index") + 1).alias("point_id"),
            (F.col("day_index") + 1).alias("day_no"),
            parse_date_prefix("day").alias("date"),
            readable_number(F.get("precipitation_sum", "day_index")).alias("precip_mm"),
        )
    )
