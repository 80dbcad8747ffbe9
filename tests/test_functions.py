"""Edge case tests for parsing, time arithmetic and rounding. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillworks.functions.distances import nearest_centre
from tillworks.functions.money import rounded_mean, rounded_percent
from tillworks.functions.text import null_if_missing, parse_as, parse_count, parse_time
from tillworks.functions.times import days_between, hours_between, month_of
from tillworks.sources.local import create_local_dataframe


def assert_parses(spark, parser, expected):
    input_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert dict(input_df.select("text", parser(F.col("text"))).collect()) == expected


def test_null_markers_require_exact_case_sensitive_match(spark):
    unchanged = {text: text for text in (" NA", "na", "NAN", "none", " ", "NA NA")}
    assert_parses(
        spark,
        null_if_missing,
        unchanged | dict.fromkeys(["", "NA", "#N/A N/A", "-1.#QNAN", None]),
    )


def test_parse_count_rounds_half_to_even_and_returns_null_for_invalid_input(spark):
    numbers = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        ".5": 0,
        "5.": 5,
        "+7e0": 7,
        "25E-1": 2,
        "\t40.0\n": 40,
    }
    extremes = {
        "2147483647": 2**31 - 1,
        "-2147483648.5": -(2**31),
        "2.5000000000000000001": 3,
        "1e-999": 0,
    }
    invalid = [
        "2147483647.5",
        "1e999",
        "12,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1A",
        "٣",
        "\u00a04",
        ".",
        "1e",
        "",
        None,
    ]
    assert_parses(spark, parse_count, numbers | extremes | dict.fromkeys(invalid))


def test_parse_time_accepts_only_valid_timestamps_in_two_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    out_of_range = [
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01",
        "2024-13-01",
    ]
    other_formats = [
        "2024",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
    ]
    assert_parses(
        spark, parse_time, valid | dict.fromkeys(out_of_range + other_formats)
    )


def test_parse_time_accepts_fractional_seconds_when_enabled(spark):
    expected = {
        "2024-01-01 10:00:00.5": datetime(2024, 1, 1, 10, 0, 0, 500_000),
        "2024-01-01.5": None,
    }
    assert_parses(spark, lambda text: parse_time(text, fractions=True), expected)


def test_integer_parsing_does_not_trim_round_or_overflow(spark):
    expected = {"+005": 5, "-32768": -32768} | dict.fromkeys(
        ["32768", "4.0", " 4", "4\n", "4e0", "-"]
    )
    assert_parses(spark, lambda text: parse_as(text, "smallint"), expected)


def test_durations_ignore_dst_gap_in_session_time_zone(spark):
    row = (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 8, 30, 0, 360))
    timestamps = create_local_dataframe(
        spark, [row], "start timestamp_ntz, end timestamp_ntz"
    )
    actual = timestamps.select(
        hours_between("start", "end"), days_between("end", "start"), month_of("start")
    ).first()
    assert actual == (
        pytest.approx(6.0000001, abs=1e-12),
        pytest.approx(-6.0000001 / 24, abs=1e-12),
        date(2023, 3, 1),
    )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("104.69", 2, 52.34),
        ("104.71", 2, 52.36),
        ("-2.03", 2, -1.02),
        ("52345000000.01", 1_000_000_000, 52.35),
        ("1.00", 0, None),
    ],
)
def test_means_round_exact_quotient_half_to_even(spark, total, count, mean):
    assert (
        spark.range(1)
        .select(rounded_mean(F.lit(Decimal(total)), F.lit(count)))
        .first()[0]
        == mean
    )


def test_percentages_round_half_to_even(spark):
    percentages = spark.range(1, 4, 2).select(rounded_percent(F.col("id"), F.lit(800)))
    assert [percentage for (percentage,) in percentages.collect()] == [0.12, 0.38]


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    points = create_local_dataframe(spark, [(-3.0,), (0.0,), (0.1,)], "x double")
    assert [
        row[0]
        for row in points.select(nearest_centre(["x"], [(9,), (-1,), (1,)])).collect()
    ] == [1, 1, 2]
