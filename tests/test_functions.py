"""Tests for string parsing, time arithmetic, distances and labels."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from roadpace.functions import cells, clock, labels
from roadpace.functions.geo import haversine_km
from roadpace.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from roadpace.settings import RouteSpeedThresholds, StreamSettings, TrendSettings
from tests.builders import at, frame
from tests.comparison import collect_rows


def assert_expression_results(spark, input_type, expression, cases):
    input_df = frame(spark, struct(value=input_type), [(value,) for value in cases])
    assert (
        dict(collect_rows(input_df.select("value", expression.alias("result"))))
        == cases
    )


@pytest.mark.parametrize("session", ["spark", "far_away_spark"])
def test_timestamp_parsing(request, session):
    valid = {
        "2024-01-01": at("00:00:00"),
        " 2024-01-01 08:00:00 ": at("08:00:00"),
        "2024-01-01T08:00:00.1234569": at("08:00:00.123456"),
        "2024-01-01T08:00:00Z": at("08:00:00"),
        "2024-01-01T08:00:00-05:30": at("13:30:00"),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2024",
        "2024-02-30",
        "0000-00-00",
        "2024-01-01T24:00:00",
        "2024-01-01\n",
    ]
    cases = valid | dict.fromkeys([*invalid, "", None])
    assert_expression_results(
        request.getfixturevalue(session), STRING, cells.readable_time("value"), cases
    )


def test_number_parsing(spark):
    valid = {"98": 98.0, " -9.5 ": -9.5, "+.5": 0.5, "7.": 7.0, "1E2": 100.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "98d",
        "0x10",
        "98 km/h",
        "\t9",
        "٩",
        ".",
        "",
        None,
    ]
    assert_expression_results(
        spark, STRING, cells.readable_number("value"), valid | dict.fromkeys(invalid)
    )


def test_unsigned_integer_parsing(spark):
    cases = {" 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "-1", "+1", "1.0", ""]
    )
    assert_expression_results(spark, STRING, cells.readable_counter("value"), cases)


def test_buckets_are_right_closed_including_before_epoch(far_away_spark):
    cases = {
        at("08:10:00"): at("08:10:00"),
        at("08:10:00.000001"): at("08:20:00"),
        datetime(1969, 12, 31, 23, 55): datetime(1970, 1, 1),
    }
    assert_expression_results(
        far_away_spark, TIMESTAMP, clock.bucket_end("value", 10 * clock.MINUTE), cases
    )


def test_dates_are_utc_including_before_epoch(far_away_spark):
    cases = {
        at("00:00:00"): date(2024, 1, 1),
        datetime(1969, 12, 31, 23): date(1969, 12, 31),
    }
    assert_expression_results(far_away_spark, TIMESTAMP, clock.utc_date("value"), cases)


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((0, 0, 0, 1), 111.194927),
        ((0, 179.5, 0, -179.5), 111.194927),
        ((8, 0, -8, 180), 20015.0868),
    ],
)
def test_haversine(spark, points, km):
    distance = haversine_km(*map(lit, points))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(km)


def test_camera_names(spark):
    cases = {1: "Camera A", 26: "Camera Z", 27: "Camera 27", 0: "Camera 0"}
    assert_expression_results(spark, LONG, labels.camera_name(col("value")), cases)


def test_count_severity_thresholds_are_inclusive(spark):
    cases = {6: "green", 7: "orange", 9: "orange", 10: "red"}
    assert_expression_results(
        spark, LONG, labels.count_severity(col("value"), TrendSettings()), cases
    )


def test_route_severity_thresholds_are_exclusive(spark):
    cases = {110.0: "green", 120.0: "yellow", 130.0: "orange", 130.1: "red"}
    assert_expression_results(
        spark,
        DOUBLE,
        labels.route_severity(col("value"), RouteSpeedThresholds()),
        cases,
    )


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError):
        TrendSettings(frame_intervals=0)
    with pytest.raises(ValueError):
        StreamSettings(write_attempts=0)
