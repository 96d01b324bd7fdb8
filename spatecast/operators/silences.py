"""Sessionize gauge deliveries and detect outages.

A *delivery* is the arrival time of a reading with a valid date and level. A *session* is a sequence of a
watershed's deliveries, from ``first_delivery`` to ``last_delivery``, in which consecutive deliveries are at most
``max_gap`` apart. Merging sessions is order-independent and idempotent, and the gaps between sessions are the
outages (silences).
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spatecast.operators.gauge import parse_readings

SESSION_COLUMNS = ["watershed_id", "first_delivery", "last_delivery", "last_observed"]

_MICROSECOND = timedelta(microseconds=1)


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def deliveries(readings: DataFrame) -> DataFrame:
    """Convert each reading with a valid date, level and arrival time into a zero-length session."""
    valid_df = parse_readings(readings, "landed_at").dropna(
        subset=["date", "wl_m", "landed_at"]
    )
    return valid_df.select("watershed_id", "landed_at", "landed_at", "date").toDF(
        *SESSION_COLUMNS
    )


def _aggregate_sessions(sessions: GroupedData) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("last_delivery", "last_observed"))
    return sessions.agg(
        F.min("first_delivery").alias("first_delivery"), *max_exprs
    ).select(*SESSION_COLUMNS)


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge sessions at most ``max_gap`` apart, adding the latest date observed so far and the next delivery time.

    Sessions that start in the same ``max_gap``-wide time bucket always merge. Aggregating by bucket first allows a
    map-side combine, and bounds the row count by the time range regardless of how often the gauge reports.
    """
    max_gap_micros = max_gap // _MICROSECOND
    window = Window.partitionBy("watershed_id").orderBy("first_delivery")
    time_bucket = F.floor(F.unix_micros("first_delivery") / max_gap_micros)
    previous_end = F.max("last_delivery").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = (
        _aggregate_sessions(sessions.groupBy("watershed_id", time_bucket))
        .withColumn("wait", _micros_between(previous_end, "first_delivery"))
        .withColumn("spell", F.count_if(F.col("wait") > max_gap_micros).over(window))
    )
    return _aggregate_sessions(
        numbered_df.groupBy("watershed_id", "spell")
    ).withColumns(
        {
            "last_observed": F.max("last_observed").over(window),
            "resumed_at": F.lead("first_delivery").over(window),
        }
    )


def alert_status(now: Column, max_gap: timedelta) -> Column:
    """Return the outage status after a merged session: ``closed``, ``open``, or null until ``max_gap`` is exceeded."""
    is_overdue = _micros_between("last_delivery", now) > max_gap // _MICROSECOND
    return F.when(F.isnotnull("resumed_at"), "closed").when(is_overdue, "open")


def silence_report(alerts: DataFrame, now: datetime) -> DataFrame:
    """Return open and closed alerts with the outage duration in hours, measured up to ``now`` if ongoing."""
    micros = _micros_between("last_delivery", F.coalesce("resumed_at", F.lit(now)))
    hours = (micros / (timedelta(hours=1) // _MICROSECOND)).alias("silent_hours")
    valid_alerts = alerts.filter("status != 'withdrawn'")
    return valid_alerts.select(
        "watershed_id", "last_delivery", "resumed_at", hours, "last_observed"
    )
