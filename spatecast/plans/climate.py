"""Jobs that aggregate historical and projected climate data."""

from pyspark.sql import DataFrame, SparkSession

from spatecast.operators import climate, sketches
from spatecast.plans import exports
from spatecast.plans.inputs import Inputs
from spatecast.sinks.output import Output
from spatecast.sources.tables import read_table


def _comparison_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_means(
        climate.filter_comparison_years(read_table(spark, data_dir, "climate_readings"))
    )


def _climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_climatology(climate_month_year_means(spark, data_dir))


def climate_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per watershed, period and day, averaged over the grid cells."""
    return Inputs(spark, data_dir).climate_days


def climate_annual_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write total rainfall and mean temperature for each projected year, and export a CSV per watershed."""
    output = Output(spark, out_dir)
    annual_df = output.table("climate_annual").replace(
        Inputs(spark, data_dir).climate_years
    )
    exports.annual_climate(output, annual_df)
    return annual_df


def climate_annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watershed's annual projections from 2026 to 2100 as aligned chart series."""
    return climate.annual_series(
        climate.annual_projection(
            climate.month_totals(_comparison_daily_means(spark, data_dir))
        )
    )


def climate_month_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean rainfall and temperature for every month in the two comparison periods."""
    return climate.month_year_means(
        climate.month_totals(_comparison_daily_means(spark, data_dir))
    )


def climate_monthly_comparison(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write historical versus projected climate by calendar month, and export a CSV per watershed."""
    output = Output(spark, out_dir)
    monthly_df = output.table("climate_monthly").replace(
        climate.monthly_comparison(_climatology(spark, data_dir))
    )
    exports.monthly_climate(output, monthly_df)
    return monthly_df


def climate_monthly_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range for the monthly comparison charts, one row per variable and period."""
    return climate.monthly_envelope(_climatology(spark, data_dir))


def climate_change_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's projected change in rainfall and temperature, and its warming rate."""
    return climate.change_signal(_climatology(spark, data_dir))


def approx_climate_rain_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of historical and projected daily rainfall per watershed."""
    return sketches.rain_extremes(_comparison_daily_means(spark, data_dir))
