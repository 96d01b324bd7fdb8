"""Partition gauge records by period so that updates avoid a full scan.

Features look back ``MAX_LOOKBACK`` *observed* days, which can span years after an outage. A compact summary of each
period determines how far a change propagates and stores the lookback days that later periods need.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.lists import collect_sorted_structs, tail
from spatecast.functions.windows import oldest_first, whole_record
from spatecast.operators.features import MAX_LOOKBACK, add_features
from spatecast.runtime import task_count
from spatecast.settings import STORAGE_PERIOD

PERIOD_KEYS = ["watershed_id", "period"]


def period_of(date_col: str = "date") -> Column:
    """Truncate ``date_col`` to the first day of its storage period."""
    return F.trunc(date_col, STORAGE_PERIOD).alias("period")


def features_by_period(observed: DataFrame) -> DataFrame:
    """Apply ``add_features`` in roughly balanced partitions that each hold a few periods or part of one.

    Feature rows are ten times larger than daily rows. The daily rows are therefore repartitioned by period first,
    with a copy of each period's lookback days, and features are computed in the partitions that will write them.
    """
    row_period = F.trunc("date", STORAGE_PERIOD)
    last_affected = F.coalesce(
        F.lead("date", MAX_LOOKBACK).over(oldest_first()),
        F.max("date").over(whole_record()),
    )
    target_periods = F.sequence(
        row_period,
        F.trunc("last_reached", STORAGE_PERIOD),
        F.expr(f"INTERVAL 1 {STORAGE_PERIOD}"),
    )
    replicated = observed.withColumn("last_reached", last_affected).withColumn(
        "period", F.explode(target_periods)
    )
    partitioned = replicated.drop("last_reached").repartitionByRange(
        task_count(observed.sparkSession), "period", "watershed_id"
    )
    return (
        add_features(partitioned, "period")
        .filter(F.col("period") == row_period)
        .drop("period")
    )


def period_summaries(observed: DataFrame) -> DataFrame:
    """Count the observed days per watershed and period, and collect the last ``MAX_LOOKBACK`` as ``tail``.

    ``tail_start`` is the first date of a full-length tail, or null if the tail is shorter.
    """
    collected = observed.groupBy("watershed_id", period_of()).agg(
        collect_sorted_structs("date", "wl_m", "precip_mm").alias("days")
    )
    return collected.select(
        *PERIOD_KEYS,
        F.size("days").alias("observed_days"),
        F.get("days.date", F.size("days") - MAX_LOOKBACK).alias("tail_start"),
        tail("days", MAX_LOOKBACK).alias("tail"),
    )


def find_affected_periods(changed_days: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the periods whose features may change (``is_affected``), plus those whose tails they need as lookback.

    The summaries may predate the change: observed days stay observed, so stale summaries can only widen the result.
    """
    changes = changed_days.groupBy("watershed_id", period_of()).agg(
        F.max("date").alias("last_change")
    )
    periods = (
        summaries.drop("tail")
        .join(changes, PERIOD_KEYS, "full")
        .fillna({"observed_days": 0})
    )
    period_window = Window.partitionBy("watershed_id").orderBy("period")
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = period_window.rowsBetween(1, Window.unboundedFollowing)

    # Period start and end are cumulative counts of the watershed's observed days.
    end = F.col("end")
    is_changed = F.isnotnull("last_change")
    start = end - F.col("observed_days")
    is_tail_changed = is_changed & (
        F.isnull("tail_start") | (F.col("last_change") >= F.col("tail_start"))
    )
    has_changed_lookback = (
        start - F.max(F.when(is_tail_changed, end)).over(preceding_window)
        < MAX_LOOKBACK
    )
    is_lookback_period = (
        F.min(F.when(F.col("is_affected"), start)).over(following_window) - end
        < MAX_LOOKBACK
    )
    return (
        periods.withColumn("end", F.sum("observed_days").over(period_window))
        .withColumn(
            "is_affected", is_changed | F.coalesce(has_changed_lookback, F.lit(False))
        )
        .withColumn("leads_in", is_lookback_period)
        .filter("is_affected OR leads_in")
        .select(*PERIOD_KEYS, "is_affected")
    )
