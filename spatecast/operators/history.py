"""Point-in-time reconstruction of the gauge data available at the start of each logged run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatecast.functions.dates import run_zone_date, utc_date
from spatecast.functions.lists import explode_rows
from spatecast.operators.gauge import parse_readings
from spatecast.operators.horizon import add_window
from spatecast.operators.joins import join_on_skewed_key


def _record_states(readings: DataFrame, since: Column) -> DataFrame:
    """Build the state history (SCD Type 2) of each watershed's gauge data, with each state valid until the next arrival.

    Only two arrivals per reading date can change the state: the first row and the first non-null level.
    Everything that landed before the timestamp ``since`` is collapsed into a single initial state.
    """
    landed_at = F.when(F.isnotnull("date"), F.col("landed_at"))
    arrivals = (
        parse_readings(readings, "landed_at")
        .groupBy("watershed_id", "date")
        .agg(
            F.min(landed_at).alias("reported_at"),
            F.min(F.when(F.isnotnull("wl_m"), landed_at)).alias("observed_at"),
        )
    )
    events = explode_rows(
        {"landed_at": F.col("reported_at"), "observed_date": F.lit(None).cast("date")},
        {"landed_at": F.col("observed_at"), "observed_date": F.col("date")},
    )
    changes = (
        arrivals.select("watershed_id", "date", events)
        .filter("landed_at IS NOT NULL")
        .groupBy("watershed_id", F.greatest("landed_at", since).alias("valid_from"))
        .agg(
            F.count("observed_date").alias("new_levels"),
            F.max("observed_date").alias("newest_observed"),
            F.max("date").alias("newest_reported"),
        )
    )
    history_window = Window.partitionBy("watershed_id").orderBy("valid_from")
    return changes.select(
        "watershed_id",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_until"),
        F.sum("new_levels").over(history_window).alias("observed_days"),
        F.max("newest_observed").over(history_window).alias("last_observed"),
        F.max("newest_reported").over(history_window).alias("last_date"),
    )


def windows_at_runs(
    runs: DataFrame, watersheds: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute each watershed's forecast window as of each run, in a single pass over the readings.

    States are matched to runs with an equi-join on the day, so the cost scales with the output size
    rather than with readings times runs.
    """
    run_time_range = runs.agg(
        F.unix_micros(F.min("started_at")), F.unix_micros(F.max("started_at"))
    ).first()
    first_run_at, last_run_at = (
        F.timestamp_micros(F.lit(micros or 0)) for micros in run_time_range
    )
    effective_dates = F.sequence(
        utc_date("valid_from"), utc_date(F.coalesce("valid_until", last_run_at))
    )
    states = (
        _record_states(
            readings.filter(F.col("landed_at") <= last_run_at), since=first_run_at
        )
        .join(watersheds.select("watershed_id", "start_mode"), "watershed_id")
        .withColumn("day", F.explode(effective_dates))
    )
    dated_runs = runs.withColumns(
        {"day": utc_date("started_at"), "run_date": run_zone_date("started_at")}
    )
    run_states = join_on_skewed_key(states, dated_runs, "day").filter(
        "valid_from <= started_at AND (valid_until IS NULL OR started_at < valid_until)"
    )
    return (
        add_window(run_states, F.col("run_date"))
        .filter("forecast_start IS NOT NULL")
        .select(
            "run_id",
            "watershed_id",
            "run_date",
            "observed_days",
            "last_observed",
            "forecast_start",
            "forecast_end",
            "needed_days",
            "rain_source",
        )
    )
