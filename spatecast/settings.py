"""Shared constants that define the forecast product."""

from datetime import UTC, date, datetime

# Time zone used to derive the run date ("today") from the run timestamp.
RUN_ZONE = "America/New_York"

# Default run timestamp. Jobs never read the system clock, so runs are reproducible.
DEFAULT_RUN_AT = datetime(2026, 6, 16, 2, 30, tzinfo=UTC)

# Timestamp of the previous run in jobs that simulate an incremental update.
DEFAULT_CUTOFF = datetime(2026, 6, 8, tzinfo=UTC)

# Partition granularity for daily tables. An update touches only the periods that contain a changed day.
STORAGE_PERIOD = "year"

HORIZON_DAYS = 14
SEQUENCE_STEPS = 14

# Start date of the history charts.
CHART_START = date(2025, 1, 1)

# Absolute tolerance for comparing levels, rainfall amounts and deviations.
TOLERANCE = 1e-9
