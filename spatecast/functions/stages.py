"""Flood stage classification. Requires the watershed's ``stage_thresholds_m`` struct in the same row as the level."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatecast.settings import TOLERANCE

# Flood thresholds in ascending order, and the five stages they separate. Each stage except the last
# is named after its exclusive upper threshold.
THRESHOLDS = ("action", "minor", "moderate", "major")
STAGES = (
    "Action stage",
    "Minor flood stage",
    "Moderate flood stage",
    "Major flood stage",
    "Above major flood stage",
)


def threshold(name: str) -> Column:
    """Return the watershed's named threshold, in metres."""
    return F.col(f"stage_thresholds_m.{name}")


@cache
def stage_rank(level_column: str) -> Column:
    """Return the stage rank (0 to 4). A level at a threshold is in the higher stage; null thresholds are skipped."""
    level = F.col(level_column)
    rank_cases = (
        F.when(level < threshold(name) - TOLERANCE, rank)
        for rank, name in enumerate(THRESHOLDS)
    )
    return F.coalesce(*rank_cases, F.when(level.isNotNull(), len(THRESHOLDS)))


@cache
def stage_name(level_column: str) -> Column:
    """Return the flood stage label, or null if the level is null."""
    return F.get(F.lit(list(STAGES)), stage_rank(level_column))
