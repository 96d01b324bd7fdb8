"""Simple, unoptimised pandas reference implementations of the model steps, used to validate the Spark jobs."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from tests.compare import run_reference_sql


def table(name: str, data_dir: str) -> pd.DataFrame:
    pdf = run_reference_sql(name, data_dir).to_pandas()
    return pdf.sort_values(
        [key for key in ("watershed_id", "date") if key in pdf], ignore_index=True
    )


def features(days: pd.DataFrame) -> np.ndarray:
    """Compute the 33 daily features for one watershed, with NaN where there is insufficient history."""
    rain = days.precip_mm
    prev_level = days.wl_m.shift(1)
    dates = pd.to_datetime(days.date).dt
    angle = 2 * np.pi * dates.dayofyear / 365.25
    return np.column_stack(
        [
            *(rain.shift(lag) for lag in range(15)),
            *(
                sum(rain.shift(lag) for lag in range(window))
                for window in (3, 7, 14, 30)
            ),
            *(prev_level.shift(lag) for lag in range(7)),
            *(
                sum(prev_level.shift(lag) for lag in range(window)) / window
                for window in (3, 7, 14)
            ),
            prev_level.diff(),
            np.sin(angle),
            np.cos(angle),
            dates.month,
        ]
    )


class ReferenceRidge:
    """Ridge regression on standardised features, solved by least squares with one L2 penalty row per weight."""

    def __init__(self, days: pd.DataFrame):
        feature_rows = features(days)[29:]
        levels = days.wl_m.to_numpy()[29:]
        self.center = feature_rows.mean(axis=0)
        self.scale = feature_rows.std(axis=0)
        self.intercept = levels.mean()
        design = np.vstack([(feature_rows - self.center) / self.scale, np.eye(33)])
        self.weights = np.linalg.lstsq(
            design, np.append(levels - self.intercept, np.zeros(33))
        )[0]

    def predict(self, feature_rows: np.ndarray) -> float:
        return float(
            self.intercept
            + (feature_rows[-1] - self.center) / self.scale @ self.weights
        )


def forecast_levels_recursively(
    predict: Callable[[np.ndarray], float], observed: pd.DataFrame, rain: pd.DataFrame
) -> list[float]:
    """Forecast one day at a time from the last 14 feature rows, and return the last 14 levels."""
    days = observed[["date", "wl_m", "precip_mm"]].to_dict("records")
    for day in rain.itertuples():
        days.append({"date": day.date, "wl_m": np.nan, "precip_mm": day.precip_mm})
        days[-1]["wl_m"] = predict(features(pd.DataFrame(days[-60:]))[-14:])
    return [day["wl_m"] for day in days[-14:]]
