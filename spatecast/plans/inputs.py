"""Shared definitions of the DataFrames that jobs derive from the raw inputs."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from spatecast.functions.dates import get_run_date
from spatecast.models import linear
from spatecast.operators import (
    boundaries,
    climate,
    features,
    gauge,
    horizon,
    rain,
    readiness,
    records,
    splits,
)
from spatecast.operators.merging import DAY_KEYS
from spatecast.runtime import concurrently, materialize, materialize_bucketed, spread
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sources.tables import read_table
from spatecast.sources.weather import parse_responses

_DAILY_VIEWS = {"gauge_days", "model_rows", "ready_rows"}


class InputRejectedError(ValueError):
    """Raised in strict mode for invalid input that a job would otherwise report and skip."""


def raise_on_findings(findings: DataFrame, message: str) -> None:
    """Raise ``InputRejectedError`` if ``findings`` is not empty, formatting ``message`` with its first sorted row."""
    if first_row := findings.orderBy(*findings.columns).first():
        raise InputRejectedError(message.format(**first_row.asDict()))


class Inputs:
    """Lazy views of a data directory as of a run timestamp.

    A view captures its dependencies on first access, so call ``share`` on upstream views first.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_at = run_at
        self.today = get_run_date(run_at)

    def share(self, *views: str) -> "Inputs":
        """Materialize the named views concurrently, so that downstream steps can reuse them.

        Daily views are bucketed by watershed and sorted by date to avoid later shuffles and sorts.
        """

        def materialize_view(name: str) -> None:
            df = getattr(self, name)
            setattr(
                self,
                name,
                (
                    materialize_bucketed(df, *DAY_KEYS)
                    if name in _DAILY_VIEWS
                    else materialize(df)
                ),
            )

        concurrently(self.spark, *(partial(materialize_view, name) for name in views))
        return self

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.spark, self.data_dir, name)

    def documents(self, name: str) -> DataFrame:
        """Read a table of whole files, repartitioning only if the scan has too few splits to parse on all cores."""
        df = self.table(name)
        needs_repartition = (
            df.rdd.getNumPartitions() < self.spark.sparkContext.defaultParallelism
        )
        return spread(df, df.columns[0]) if needs_repartition else df

    @cached_property
    def watersheds(self) -> DataFrame:
        return self.table("watersheds")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.table("rain_scenarios")

    @cached_property
    def gauge_days(self) -> DataFrame:
        """Water level and rainfall for every day on which a gauge reported."""
        return gauge.reported_days(self.table("gauge_readings")).select(
            "watershed_id", "date", "wl_m", "precip_mm"
        )

    @property
    def features(self) -> DataFrame:
        """Observed days with their feature columns."""
        return features.add_features(
            spread(gauge.observed_days(self.gauge_days), "watershed_id")
        )

    @cached_property
    def model_rows(self) -> DataFrame:
        """Days with complete features, split into training and test rows."""
        return splits.model_rows(self.features)

    @property
    def distinct_responses(self) -> DataFrame:
        """Weather responses for all run dates, deduplicated before parsing."""
        # Duplicates share the same endpoint. Including it in the key enables predicate pushdown on that column.
        return parse_responses(
            self.documents("weather_responses").dropDuplicates(
                ["response_id", "endpoint"]
            )
        )

    @cached_property
    def todays_responses(self) -> DataFrame:
        """Parsed weather responses for the run date, including duplicates."""
        return parse_responses(
            rain.filter_by_run_date(self.table("weather_responses"), self.today)
        )

    @cached_property
    def basin_rain(self) -> DataFrame:
        """One rainfall series per watershed from the run date's latest valid responses."""
        return rain.merged_basin_rain(rain.latest_responses(self.todays_responses))

    @cached_property
    def windows(self) -> DataFrame:
        """One row per configured watershed with its most recent observations and its forecast window."""
        return horizon.forecast_windows(
            self.watersheds, records.gauge_records(self.gauge_days), self.today
        )

    @cached_property
    def assessed(self) -> DataFrame:
        """Forecast windows with their forecast rainfall and readiness status."""
        return readiness.assess_readiness(self.windows, self.basin_rain)

    @property
    def ready(self) -> DataFrame:
        """Watersheds that pass every readiness check."""
        return self.assessed.filter("status = 'ok'")

    def of_ready(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the ready watersheds."""
        return df.join(self.ready, "watershed_id", "left_semi")

    @property
    def ready_days(self) -> DataFrame:
        """Observed days of the ready watersheds."""
        return self.of_ready(gauge.observed_days(self.gauge_days))

    @cached_property
    def ready_rows(self) -> DataFrame:
        """Model rows of the ready watersheds only, to avoid training models for rejected ones."""
        return splits.model_rows(
            features.add_features(spread(self.ready_days, "watershed_id"))
        )

    @cached_property
    def linear_models(self) -> DataFrame:
        """One ridge regression per watershed, fitted on all its model rows."""
        return linear.fit_models(splits.without_holdout(self.model_rows))

    @cached_property
    def linear_forecast(self) -> DataFrame:
        """Ridge regression forecasts for every scenario."""
        return linear.forecast(self.linear_models, self.ready, self.scenarios)

    @cached_property
    def climate_days(self) -> DataFrame:
        """Daily climate, averaged over the grid cells."""
        return climate.daily_means(self.table("climate_readings"))

    @cached_property
    def climate_months(self) -> DataFrame:
        """Monthly totals, from which both climate summaries are derived."""
        return climate.month_totals(self.climate_days)

    @property
    def climate_years(self) -> DataFrame:
        """Projected climate by year."""
        return climate.annual_projection(self.climate_months)

    @property
    def climatology(self) -> DataFrame:
        """Historical and projected climate by calendar month."""
        return climate.monthly_climatology(
            climate.month_year_means(self.climate_months)
        )

    @cached_property
    def map_files(self) -> DataFrame:
        """Decoded boundary files for each watershed's map."""
        return boundaries.decode_map_files(self.table("boundary_files"))

    @property
    def boundary(self) -> DataFrame:
        """Geographic features of each watershed's map."""
        return boundaries.map_features(self.map_files)
