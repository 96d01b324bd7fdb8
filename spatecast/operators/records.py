"""Summarise each gauge record in one row with the data needed to plan and initialise a forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatecast.functions.lists import collect_sorted_structs, tail
from spatecast.functions.windows import later_days
from spatecast.operators.features import LEVEL_LOOKBACK, MAX_LOOKBACK, RAIN_LOOKBACK
from spatecast.settings import SEQUENCE_STEPS

# Number of trailing observed days a recursive forecast needs to rebuild a sequence's last feature rows.
DATE_TAIL = SEQUENCE_STEPS - 1
RAIN_TAIL = RAIN_LOOKBACK + DATE_TAIL
LEVEL_TAIL = LEVEL_LOOKBACK + DATE_TAIL


def gauge_records(days: DataFrame) -> DataFrame:
    """Return one row per watershed with its record's date range and observed day count.

    The three ``_tail`` arrays hold the last observed days, and ``rain_only_days`` holds the days reported after them.
    """
    is_observed = F.col("wl_m").isNotNull()
    later_level_count = F.col("levels_later")
    observed_date = F.when(is_observed, F.col("date"))
    is_recent = is_observed & (later_level_count < max(RAIN_TAIL, LEVEL_TAIL))
    records = (
        days.withColumn("levels_later", F.count("wl_m").over(later_days()))
        .groupBy("watershed_id")
        .agg(
            F.max("date").alias("last_date"),
            F.count("wl_m").alias("observed_days"),
            F.min(observed_date).alias("first_observed"),
            F.max(observed_date).alias("last_observed"),
            collect_sorted_structs("date", "wl_m", "precip_mm", where=is_recent).alias(
                "recent"
            ),
            collect_sorted_structs(
                "date", "precip_mm", where=~is_observed & (later_level_count == 0)
            ).alias("rain_only_days"),
        )
    )
    tails = {
        "rain_tail": tail("recent.precip_mm", RAIN_TAIL),
        "level_tail": tail("recent.wl_m", LEVEL_TAIL),
        "date_tail": tail("recent.date", DATE_TAIL),
    }
    return records.withColumns(tails).drop("recent")


def context_tails(records: DataFrame) -> DataFrame:
    """Return each record's last observed days, flagging whether they suffice for a feature row and for a sequence."""
    observed_days = F.col("observed_days")
    return records.filter(observed_days > 0).select(
        "watershed_id",
        "last_observed",
        "rain_tail",
        "level_tail",
        "date_tail",
        (observed_days >= MAX_LOOKBACK).alias("row_ready"),
        (observed_days >= MAX_LOOKBACK + DATE_TAIL).alias("sequence_ready"),
    )
