"""The 33 predictors of a day's water level.

Lags and windows count a watershed's *observed* days, not calendar days, so they jump over outages.
No feature uses the day's own level. Each is declared once here; the columns below and the weights
that the recursive forecasts use are both derived from that declaration.
"""

import math
from functools import cache, reduce
from operator import add, sub
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.windows import oldest_first

RAIN, LEVEL = "precip_mm", "wl_m"
DAYS_PER_YEAR = 365.25

_LAG_PREFIXES = {RAIN: "precip_lag", LEVEL: "wl_lag"}


def _lag_name(source: str, steps_back: int) -> str:
    return f"{_LAG_PREFIXES[source]}_{steps_back}"


class HistoryFeature(NamedTuple):
    """A feature made from ``source`` between ``newest`` and ``oldest`` steps back."""

    name: str
    source: str
    combine: str
    newest: int
    oldest: int

    @property
    def weights(self) -> dict[int, float]:
        """The feature as a weighted sum: steps back -> weight."""
        if self.combine == "difference":
            return {self.newest: 1.0, self.oldest: -1.0}
        steps = range(self.newest, self.oldest + 1)
        return dict.fromkeys(steps, 1 / len(steps) if self.combine == "mean" else 1.0)

    def from_lags(self) -> Column:
        """The feature as arithmetic on the lag columns, which makes it null unless all its steps have a value."""
        lags = [
            F.col(_lag_name(self.source, steps_back)) for steps_back in self.weights
        ]
        if self.combine == "lag":
            return lags[0]
        total = reduce(sub if self.combine == "difference" else add, lags)
        return (total / len(lags) if self.combine == "mean" else total).alias(self.name)


HISTORY_FEATURES = (
    *(
        HistoryFeature(_lag_name(RAIN, steps), RAIN, "lag", steps, steps)
        for steps in range(15)
    ),
    *(
        HistoryFeature(f"precip_sum_{steps}d", RAIN, "sum", 0, steps - 1)
        for steps in (3, 7, 14, 30)
    ),
    *(
        HistoryFeature(_lag_name(LEVEL, steps), LEVEL, "lag", steps, steps)
        for steps in range(1, 8)
    ),
    *(
        HistoryFeature(f"wl_mean_previous_{steps}d", LEVEL, "mean", 1, steps)
        for steps in (3, 7, 14)
    ),
    HistoryFeature("wl_change_1d", LEVEL, "difference", 1, 2),
)
SEASONAL_FEATURES = ("sin_doy", "cos_doy", "month")
FEATURE_NAMES = (*(feature.name for feature in HISTORY_FEATURES), *SEASONAL_FEATURES)

# How many earlier steps a day's features reach back.
RAIN_LOOKBACK = max(
    feature.oldest for feature in HISTORY_FEATURES if feature.source == RAIN
)
LEVEL_LOOKBACK = max(
    feature.oldest for feature in HISTORY_FEATURES if feature.source == LEVEL
)
MAX_LOOKBACK = max(RAIN_LOOKBACK, LEVEL_LOOKBACK)


def seasonal_features(day: Column | str) -> list[Column]:
    """The features that depend on the date alone, in the order of ``SEASONAL_FEATURES``."""
    angle = 2 * math.pi * F.dayofyear(day) / DAYS_PER_YEAR
    return [F.sin(angle), F.cos(angle), F.month(day)]


@cache
def feature_names() -> Column:
    """``FEATURE_NAMES`` as a list column."""
    return F.lit(list(FEATURE_NAMES))


@cache
def feature_vector() -> Column:
    """A row's features as one list of doubles, in the order of ``FEATURE_NAMES``."""
    return F.array(*FEATURE_NAMES)


@cache
def _lag_columns(*keys: str) -> dict[str, Column]:
    window = Window.partitionBy(*keys, "watershed_id").orderBy("date")
    used = sorted(
        {
            (feature.source, steps_back)
            for feature in HISTORY_FEATURES
            for steps_back in feature.weights
        }
    )
    return {
        _lag_name(source, steps_back): F.lag(source, steps_back).over(window)
        for source, steps_back in used
    }


@cache
def _feature_columns() -> list[Column]:
    seasonal = (
        column.alias(name)
        for name, column in zip(SEASONAL_FEATURES, seasonal_features("date"))
    )
    return [*(feature.from_lags() for feature in HISTORY_FEATURES), *seasonal]


def add_features(observed: DataFrame, *keys: str) -> DataFrame:
    """Append the features to the observed days of each watershed and ``keys``. All lags share one shuffle and sort."""
    return observed.withColumns(_lag_columns(*keys)).select(
        *observed.columns, *_feature_columns()
    )


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """The rows that have every feature, which are those that have the one with the longest reach."""
    return features.filter(
        F.isnotnull(max(HISTORY_FEATURES, key=lambda feature: feature.oldest).name)
    )


def compute_affected_features(observed: DataFrame, changed: str) -> DataFrame:
    """The feature rows that the days flagged in column ``changed`` affect: their own and the following ones.

    Features are computed for those stretches and their lead-in only, not for the whole record.
    """
    stretches = observed.withColumns(
        {
            "is_affected": F.max(changed).over(
                oldest_first().rowsBetween(-MAX_LOOKBACK, 0)
            ),
            "is_needed": F.max(changed).over(
                oldest_first().rowsBetween(-MAX_LOOKBACK, MAX_LOOKBACK)
            ),
        }
    )
    return (
        add_features(stretches.filter("is_needed"))
        .filter("is_affected")
        .drop(changed, "is_affected", "is_needed")
    )
