"""Approximate aggregations. Sketches merge across partitions, so skewed watersheds add no extra cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_PERCENTILES = [5, 50, 90, 95, 99]
RAIN_PER_MILLE = [900, 950, 990, 995]

# A theta sketch with 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond.
_DISTINCT_SKETCH_BITS = 14


def _quantiles(
    df: DataFrame,
    keys: list[str],
    value: Column,
    ranks: list[int],
    of: int,
    accuracy: int,
) -> DataFrame:
    """Return one quantile per rank and group with a non-null ``value``. Rank error is about ``1 / accuracy``."""
    probabilities = [rank / of for rank in ranks]
    return (
        df.select(*keys, value.alias("value"))
        .groupBy(*keys)
        .agg(
            F.count("value").alias("size"),
            F.percentile_approx("value", probabilities, accuracy).alias("found"),
        )
        .select(*keys, "size", F.posexplode("found").alias("position", "value"))
        .select(*keys, F.get(F.lit(ranks), "position").alias("rank"), "size", "value")
    )


def level_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate water level percentiles per gauge from individual readings rather than daily means."""
    level = F.when(F.isnotnull("date"), F.col("wl_m"))
    quantiles_df = _quantiles(
        readings, ["watershed_id"], level, LEVEL_PERCENTILES, of=100, accuracy=2_000
    )
    return quantiles_df.withColumnsRenamed(
        {"rank": "percentile", "size": "reading_count", "value": "level_m"}
    )


def rain_extremes(climate_days: DataFrame) -> DataFrame:
    """Estimate upper quantiles of daily rainfall per watershed and climate period, including dry days."""
    keys = ["watershed_id", "climate_period"]
    rain = F.col("precip_mm_day")
    quantiles_df = _quantiles(
        climate_days, keys, rain, RAIN_PER_MILLE, of=1000, accuracy=10_000
    )
    return quantiles_df.withColumnsRenamed(
        {"rank": "per_mille", "size": "day_count", "value": "precip_mm_day"}
    )


def _approx_count_distinct(value: Column | str) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, _DISTINCT_SKETCH_BITS))


def network_coverage(readings: DataFrame) -> DataFrame:
    """Return monthly counts of readings with a level, and approximate distinct counts of gauges and gauge-days."""
    return (
        readings.withColumn(
            "month_start", F.when(F.isnotnull("wl_m"), F.trunc("date", "month"))
        )
        .groupBy("month_start")
        .agg(
            F.count("month_start").alias("reading_count"),
            _approx_count_distinct("watershed_id").alias("reporting_watersheds"),
            _approx_count_distinct(F.xxhash64("watershed_id", "date")).alias(
                "observed_days"
            ),
        )
        .filter("reading_count > 0")
    )
