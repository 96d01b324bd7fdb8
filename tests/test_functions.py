"""Tests for the scalar functions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from spatecast.functions import dates, formatting, parsing, stages


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(function(F.col("x"))).collect()]

    return evaluate


def test_parses_valid_dates_and_returns_null_otherwise(apply):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "  1678-01-01 ": date(1678, 1, 1),
        "2261-12-31T23:59:59+14:00": date(2261, 12, 31),
        "2026-06-01 any\ntext": date(2026, 6, 1),
    }
    invalid = [
        None,
        "",
        "date",
        "2023-02-29",
        "2026-13-01",
        "1677-12-31",
        "2262-01-01",
        "06/14/2024",
        "2026-6-1",
    ]
    invalid += [
        "2026-06",
        "2026-06-011",
        "2026-06-01t1",
        "2026-06-01\n",
        "+2026-06-01",
        "２０２６-06-01",
    ]
    assert apply(parsing.readable_date, valid) == list(valid.values())
    assert set(apply(parsing.readable_date, invalid)) == {None}


def test_parses_valid_numbers_and_returns_null_otherwise(apply):
    valid = {
        " 1.25 ": 1.25,
        "+1250e-3": 1.25,
        "-.5": -0.5,
        "3.": 3.0,
        "1E2": 100.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "1,25",
        "1.2 m",
        "−1",
        "1d",
        "2f",
    ]
    invalid += ["0x10", "1_0", "1e", "- 1", "1\n", "٣"]
    assert apply(parsing.readable_number, valid) == list(valid.values())
    assert set(apply(parsing.readable_number, invalid)) == {None}


def test_csv_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,," é$\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['say "x", ' * 20_000, ""])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        return buffer.getvalue()

    assert apply(parsing.csv_fields, map(to_csv_line, records)) == records


def test_is_json_requires_single_complete_value(apply):
    valid = ["null", " [1, {}] ", '"text"', "1.5", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "[1",
        "[1] x",
        "[1]]",
        "1,2",
        '1,"a":2',
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "{}{}",
    ]
    assert apply(parsing.is_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_two_decimals_rounds_near_ties_to_even(apply):
    expected = {
        0.125: "0.12",
        2.675: "2.68",
        0.135: "0.14",
        -0.125: "-0.12",
        0.1250000005: "0.12",
        0.12500001: "0.13",
    }
    expected |= {-0.004: "0.00", -0.005: "0.00", 1234567.0: "1234567.00", None: None}
    assert apply(formatting.two_decimals, expected, "double") == list(expected.values())


def test_level_at_threshold_maps_to_higher_stage(spark):
    expected_ranks = {
        0.99: 0,
        1 - 1e-8: 0,
        1 - 1e-10: 1,
        1.0: 1,
        2.0: 2,
        2.99: 2,
        3.0: 3,
        4.0: 4,
        99.0: 4,
        None: None,
    }
    levels_df = spark.createDataFrame(
        [(level, (1.0, 2.0, 3.0, 4.0)) for level in expected_ranks],
        "x double, stage_thresholds_m struct<action: double, minor: double, moderate: double, major: double>",
    )
    actual = levels_df.select(stages.stage_rank("x"), stages.stage_name("x")).collect()
    assert [rank for rank, _ in actual] == list(expected_ranks.values())
    assert (actual[0][1], actual[-2][1], actual[-1][1]) == (
        "Action stage",
        "Above major flood stage",
        None,
    )


def test_run_date_uses_new_york_time_zone():
    assert dates.get_run_date(datetime(2026, 6, 16, 3, 59, tzinfo=UTC)) == date(
        2026, 6, 15
    )
    assert dates.get_run_date(datetime(2026, 6, 16, 4, 0, tzinfo=UTC)) == date(
        2026, 6, 16
    )
    assert (
        dates.format_timestamp(datetime(2026, 1, 5, 6, 7, tzinfo=UTC))
        == "2026-01-05 01:07 AM EST"
    )
    assert (
        dates.format_timestamp(datetime(2026, 7, 5, 16, 0, tzinfo=UTC))
        == "2026-07-05 12:00 PM EDT"
    )
    with pytest.raises(ValueError, match="time zone"):
        dates.get_run_date(datetime(2026, 6, 16))


@pytest.mark.parametrize(
    ("day", "hours"),
    [(date(2026, 3, 8), 23), (date(2026, 6, 15), 24), (date(2026, 11, 1), 25)],
)
def test_run_date_handles_daylight_saving_time(spark, day, hours):
    hourly_df = spark.range(365 * 24).selectExpr(
        "timestamp_seconds(1767225600 + 3600 * id) AS x"
    )
    assert hourly_df.filter(dates.is_on_run_date(hourly_df.x, day)).count() == hours
    assert hourly_df.filter(dates.run_zone_date("x") == day).count() == hours


def test_templates_preserve_text_unless_explicitly_escaped(apply):
    def render_markup(text):
        return formatting.render_template(
            "it's \\ <i>{x}{safe}</i>", safe=formatting.escape_markup(text)
        )

    assert apply(render_markup, ["<&'\">", None]) == [
        "it's \\ <i><&'\">&lt;&amp;&#39;&quot;&gt;</i>",
        None,
    ]
