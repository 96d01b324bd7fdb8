"""Jobs that clean and profile gauge readings and summarise observed floods."""

from pyspark.sql import DataFrame, SparkSession

from spatecast.operators import floods, gauge, sketches
from spatecast.plans.inputs import Inputs
from spatecast.runtime import concurrently, spread
from spatecast.sinks.output import Output
from spatecast.sources.tables import read_table


def _load_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauge.parse_readings(read_table(spark, data_dir, "gauge_readings"))


def gauge_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed gauge readings with a valid date. Unparseable numbers become null."""
    return _load_typed_readings(spark, data_dir).filter("date IS NOT NULL")


def gauge_daily_clean(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a gap-free daily level and rainfall series per watershed, and report rows dropped for invalid dates."""
    readings = read_table(spark, data_dir, "gauge_readings")
    output = Output(spark, out_dir)
    stored_df, _ = concurrently(
        spark,
        lambda: output.table("gauge_daily").replace(
            gauge.fill_calendar(gauge.reported_days(readings))
        ),
        lambda: output.report(
            "undated_gauge_lines", gauge.count_undated_lines(readings)
        ),
    )
    return stored_df


def gauge_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, unparseable and late-arriving rows, and missing days, per gauge."""
    return gauge.quality_profile(read_table(spark, data_dir, "gauge_readings"))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation gaps that lag features skip, with the rainfall excluded from model inputs."""
    return gauge.observation_gaps(
        spread(Inputs(spark, data_dir).gauge_days, "watershed_id")
    )


def observed_flood_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observed day of each configured watershed by flood stage."""
    inputs = Inputs(spark, data_dir)
    return floods.classify_days(inputs.gauge_days, inputs.watersheds).drop(
        "precip_mm", "stage_thresholds_m"
    )


def flood_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-water event with its peak level, duration, and rainfall before and during the event."""
    inputs = Inputs(spark, data_dir)
    return floods.high_water_events(inputs.gauge_days, inputs.watersheds)


def annual_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watershed's annual peak level and number of days in each flood stage."""
    inputs = Inputs(spark, data_dir)
    return floods.yearly_stages(inputs.gauge_days, inputs.watersheds)


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gauge's water level percentiles, for comparison with its flood thresholds."""
    return sketches.level_quantiles(_load_typed_readings(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting gauges and gauge-days per month."""
    return sketches.network_coverage(_load_typed_readings(spark, data_dir))
