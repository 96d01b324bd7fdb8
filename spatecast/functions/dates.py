"""Date and time helpers that are independent of the session time zone and system locale."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatecast.settings import RUN_ZONE

_SECONDS_PER_DAY = 86_400


def _to_run_zone(timestamp: datetime) -> datetime:
    if timestamp.tzinfo is None:
        raise ValueError(f"The instant {timestamp} needs a time zone.")
    return timestamp.astimezone(ZoneInfo(RUN_ZONE))


def get_run_date(timestamp: datetime) -> date:
    """Return the run date for ``timestamp`` in the run time zone."""
    return _to_run_zone(timestamp).date()


def format_timestamp(timestamp: datetime) -> str:
    """The instant as readers see it, such as ``2026-01-05 01:07 AM EST``."""
    local = _to_run_zone(timestamp)
    return (
        f"{local:%Y-%m-%d %I:%M} {'AM' if local.hour < 12 else 'PM'} {local.tzname()}"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``. A plain cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def run_zone_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in the run time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, RUN_ZONE))


def get_day_start(day: date) -> datetime:
    """Return the start of ``day`` in the run time zone."""
    return datetime.combine(day, time(tzinfo=ZoneInfo(RUN_ZONE)))


def is_on_run_date(timestamp: Column, day: date) -> Column:
    """Check whether ``timestamp`` falls on the given run date, using a range to allow predicate pushdown."""
    return (timestamp >= F.lit(get_day_start(day))) & (
        timestamp < F.lit(get_day_start(day + timedelta(days=1)))
    )


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number (1 to 12)."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def format_date(day: Column | str) -> Column:
    """Format a date for display, e.g. ``June 5, 2026``."""
    return F.date_format(day, "MMMM d, yyyy")


def format_month(day: Column | str) -> Column:
    """Format a date as month and year, e.g. ``Sep 2025``."""
    return F.date_format(day, "MMM yyyy")
