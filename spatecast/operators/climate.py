"""Roll up daily climate model extracts into annual summaries and a monthly historical vs. future comparison.

Each aggregation level averages the previous one, so days are weighted equally regardless of their
number of grid cells, and years are weighted equally regardless of their number of days.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.dates import month_name
from spatecast.functions.lists import explode_rows, collect_sorted_structs
from spatecast.functions.parsing import date_sort_key, readable_date, readable_number
from spatecast.operators.gauge import drop_null_dates
from spatecast.runtime import group_by_high_cardinality

# Inclusive year range used for each period in comparisons.
PERIOD_YEARS = {"historical": (1970, 2010), "future": (2026, 2100)}

_VARIABLES = ("precip", "tmean")
_STATISTICS = {"mean": F.avg, "min": F.min, "max": F.max}

# Maps each monthly comparison column to its (period, variable, statistic).
_BANDS = {
    f"{variable}_{statistic}_{period}": (period, variable, statistic)
    for period, variable, statistic in product(PERIOD_YEARS, _VARIABLES, _STATISTICS)
}


def _is_in_period(period: str) -> Column:
    return F.col("climate_period") == period


def filter_comparison_years(readings: DataFrame) -> DataFrame:
    """Drop raw rows that cannot fall within their period's year range, to avoid parsing and shuffling them."""
    date_key = date_sort_key("reading_date")
    is_historical, is_future = (
        _is_in_period(period) & (date_key >= str(start)) & (date_key < str(end + 1))
        for period, (start, end) in PERIOD_YEARS.items()
    )
    return readings.filter(is_historical | is_future)


def aggregate_lines_by_day(readings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate like ``daily_means``, adding ``line_count`` and grouping rows with unparseable dates under a null date."""
    parsed = readings.withColumns(
        {
            "date": readable_date(F.col("reading_date")),
            "precip_mm_day": readable_number(F.col("precip_mm_day")),
            "tmean_c": readable_number(F.col("tmean_c")),
        }
    )
    return group_by_high_cardinality(
        parsed, *keys, "watershed_id", "climate_period", "date"
    ).agg(
        F.avg("precip_mm_day").alias("precip_mm_day"),
        F.avg("tmean_c").alias("tmean_c"),
        F.count("date").alias("reading_count"),
        F.count("*").alias("line_count"),
    )


def daily_means(readings: DataFrame, *keys: str) -> DataFrame:
    """Average the grid cells per watershed, period and valid date."""
    return drop_null_dates(aggregate_lines_by_day(readings, *keys))


def month_totals(days: DataFrame) -> DataFrame:
    """Sum and count the daily means per month. Both the annual and monthly summaries are derived from these totals."""
    return days.groupBy(
        "watershed_id", "climate_period", F.trunc("date", "month").alias("month_start")
    ).agg(
        # Computing the year as an aggregate blocks predicate pushdown, which would parse each date twice.
        F.year(F.min("date")).alias("year"),
        F.count("*").alias("day_count"),
        F.sum("precip_mm_day").alias("precip_sum"),
        F.count("precip_mm_day").alias("precip_days"),
        F.sum("tmean_c").alias("tmean_sum"),
        F.count("tmean_c").alias("tmean_days"),
    )


def annual_projection(monthly_totals: DataFrame) -> DataFrame:
    """Compute total rainfall and mean temperature for each projected year, including incomplete years."""
    return (
        monthly_totals.filter(_is_in_period("future"))
        .groupBy("watershed_id", "year")
        .agg(
            F.coalesce(F.sum("precip_sum"), F.lit(0.0)).alias("annual_precip_mm"),
            F.try_divide(F.sum("tmean_sum"), F.sum("tmean_days")).alias("avg_tmean_c"),
            F.sum("day_count").alias("day_count"),
        )
    )


def annual_series(annual: DataFrame) -> DataFrame:
    """Collect each watershed's future years, rainfall and temperature into three aligned arrays for charting."""
    return (
        annual.filter(F.col("year").between(*PERIOD_YEARS["future"]))
        .groupBy("watershed_id")
        .agg(
            collect_sorted_structs(
                F.col("year").alias("years"), "annual_precip_mm", "avg_tmean_c"
            ).alias("charted")
        )
        .select(
            "watershed_id",
            "charted.years",
            "charted.annual_precip_mm",
            "charted.avg_tmean_c",
        )
    )


def month_year_means(monthly_totals: DataFrame) -> DataFrame:
    """Compute mean daily rainfall and temperature for each month of the comparison years."""
    is_historical, is_future = (
        _is_in_period(period) & F.col("year").between(*years)
        for period, years in PERIOD_YEARS.items()
    )
    return monthly_totals.filter(is_historical | is_future).select(
        "watershed_id",
        "climate_period",
        "year",
        F.month("month_start").alias("month"),
        "day_count",
        F.try_divide("precip_sum", "precip_days").alias("precip_monthly_mean"),
        F.try_divide("tmean_sum", "tmean_days").alias("tmean_monthly_mean"),
    )


def monthly_climatology(monthly_means: DataFrame) -> DataFrame:
    """Compute historical and future statistics per calendar month, for watersheds with data in both periods.

    Single-pass conditional aggregation avoids an outer join of the two periods.
    """
    means = {
        (period, variable): F.when(
            _is_in_period(period), F.col(f"{variable}_monthly_mean")
        )
        for period, variable in product(PERIOD_YEARS, _VARIABLES)
    }
    bands = (
        _STATISTICS[statistic](means[period, variable]).alias(name)
        for name, (period, variable, statistic) in _BANDS.items()
    )
    # A watershed has at most 1,392 of these rows, so the aggregation and the window can share one shuffle.
    by_month = monthly_means.repartition("watershed_id").groupBy(
        "watershed_id", "month"
    )
    monthly_stats = by_month.agg(
        *bands,
        F.bool_or(_is_in_period("historical")).alias("has_past"),
        F.bool_or(_is_in_period("future")).alias("has_future"),
        F.count(means["future", "tmean"]).alias("trend_years"),
        F.regr_slope(means["future", "tmean"], "year").alias("warming_c_per_year"),
    )
    watershed_window = Window.partitionBy("watershed_id")
    has_both_periods = F.bool_or("has_past").over(watershed_window) & F.bool_or(
        "has_future"
    ).over(watershed_window)
    return monthly_stats.withColumns(
        {"month_name": month_name("month"), "has_both": has_both_periods}
    ).filter("has_both")


def monthly_comparison(climatology: DataFrame) -> DataFrame:
    """Select the mean, minimum and maximum of the monthly means across years for each variable and period."""
    return climatology.select("watershed_id", "month", "month_name", *_BANDS)


def monthly_envelope(comparison: DataFrame) -> DataFrame:
    """Unpivot the monthly comparison to long format, with one mean/min/max band per variable and period."""
    bands = (
        {
            "variable": F.lit(variable),
            "climate_period": F.lit(period),
            **{
                f"{statistic}_value": F.col(f"{variable}_{statistic}_{period}")
                for statistic in _STATISTICS
            },
        }
        for variable, period in product(_VARIABLES, PERIOD_YEARS)
    )
    return comparison.select("*", explode_rows(*bands)).select(
        "watershed_id",
        "variable",
        "climate_period",
        "month",
        "month_name",
        "mean_value",
        "min_value",
        "max_value",
    )


def change_signal(climatology: DataFrame) -> DataFrame:
    """Compute the projected temperature change, precipitation ratio and warming rate for each month."""
    return climatology.select(
        "watershed_id",
        "month",
        (F.col("tmean_mean_future") - F.col("tmean_mean_historical")).alias(
            "tmean_change_c"
        ),
        F.try_divide("precip_mean_future", "precip_mean_historical").alias(
            "precip_ratio"
        ),
        "trend_years",
        (10 * F.col("warming_c_per_year")).alias("warming_c_per_decade"),
    )
