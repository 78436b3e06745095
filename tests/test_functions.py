"""Tests for number and time parsing and geospatial functions. All malformed input is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cellfolio.functions import geo, text, times
from cellfolio.functions.columns import rounded_percentage
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(params=["spark", "strained"])
def check(request):
    """Return a helper that asserts a parser's output for each input, with and without ANSI mode."""
    session = request.getfixturevalue(request.param)

    def assert_parses(parser, valid_cases, invalid_inputs=()):
        expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
        input_df = create_df(session, "text string", [(value,) for value in expected])
        assert (
            dict(collect_sorted_rows(input_df.withColumn("value", parser("text"))))
            == expected
        )

    return assert_parses


def test_numeric_accepts_only_decimal_strings(check):
    valid_cases = {
        "9": 9,
        "9.0": 9,
        " 20 ": 20,
        "+1": 1,
        "-.5": -0.5,
        "7.": 7,
        "1E2": 100,
        "007": 7,
    }
    invalid_inputs = [
        "",
        " ",
        "\\N",
        "--",
        "NIL",
        "N/A",
        "1,280",
        "1 2",
        "e",
        ".",
        "９",
    ]
    accepted_by_casts = ["NaN", "inf", "-Infinity", "1d", "1f", "0x1p3", "9\n", "\t9"]
    check(text.numeric, valid_cases, invalid_inputs + accepted_by_casts)


def test_parses_plain_and_truncated_integers(check):
    check(
        text.plain_integer,
        {"007": 7, "999999999": 999999999},
        ["1234567890", " 7", "-7", "7.0"],
    )
    truncation_cases = {
        "00071": 71,
        " 71 ": 71,
        "71.9": 71,
        "-3.9": -3,
        "2147483647": 2147483647,
    }
    check(text.truncated_integer, truncation_cases, ["71A", "2147483648", "", "--"])


def test_timestamps_are_parsed_strictly_as_utc(check):
    valid_cases = {"2018-03-29 23:59:59.999": datetime(2018, 3, 29, 23, 59, 59, 999000)}
    out_of_range = [
        "2018-02-30 10:00:00.000",
        "2018-03-29 24:00:00.000",
        "0000-00-00 00:00:00.000",
    ]
    malformed = [
        "2018-03-29 10:00:00",
        "2018-3-29 10:00:00.000",
        "2018-03-29T10:00:00.000",
        "0",
    ]
    check(times.event_time, valid_cases, out_of_range + malformed)
    check(
        lambda name: times.to_utc_date(times.parse_period_time(name)),
        {
            "2018-03-29 23:00:00": date(2018, 3, 29),
            "1969-12-31 23:59:59": date(1969, 12, 31),
        },
        ["--", "2018-03-29 23:00:00 ", "2018-03-29 23:00:00.000"],
    )


def test_parses_compact_dates_and_months(check):
    check(
        times.compact_day,
        {"20160229": date(2016, 2, 29)},
        ["20180229", "00000101", "201803291"],
    )
    check(
        times.compact_month,
        {"201712": date(2017, 12, 1)},
        ["201713", "20171", "20171201"],
    )


def test_ratios_round_half_up_using_decimal_representation(spark):
    # The double nearest to 0.285 lies just below it.
    ratios_df = create_df(spark, "share double", [(0.285,), (0.125,)])
    rounded_df = ratios_df.select(
        rounded_percentage(F.col("share"), 2).alias("percent")
    )
    assert collect_sorted_rows(rounded_df) == [(0.13 * 100,), (0.29 * 100,)]


def test_distance_and_centroid_handle_antimeridian(spark):
    points_df = create_df(
        spark, "lon double, lat double", [(179.5, 0.0), (-179.5, 0.0)]
    )
    point = geo.position(F.col("lon"), F.col("lat"))
    [(distance_m, longitude)] = collect_sorted_rows(
        points_df.agg(
            geo.haversine_distance_m(F.min(point), F.max(point)).alias("metres"),
            geo.from_ecef(*map(F.avg, geo.to_ecef(point))).longitude.alias("east"),
        )
    )
    assert distance_m == pytest.approx(111_194.93)
    assert abs(longitude) == pytest.approx(180)
