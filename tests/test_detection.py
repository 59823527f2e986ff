"""Tests for validation, violation detection and daily records against hand-computed results."""

from datetime import date

import pytest

from roadpace.operators import detection, records, validation
from roadpace.operators.road import Road, build_road_layout
from roadpace.plans.inputs import Inputs
from roadpace.schemas import (
    CAMERA,
    CAMERA_EVENT,
    CAMERA_OVERRIDE,
    READING_SCHEMA,
    VIOLATION_SCHEMA,
)
from tests.builders import SEGMENT_KM, THREE_CAMERAS, at, average, frame, instant
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

SEEN = {
    "SPEEDS": [(1, "08:00:00", "125"), (2, "08:00:30", "100"), (3, "08:01:10", "95")],
    "AT LIMIT": [(1, "08:01:00", "110"), (2, "08:01:33", "110")],
    "TOO SLOW": [(1, "08:02:00", "100"), (2, "08:02:33.000001", "100")],
    "SAME SECOND": [(1, "08:03:00.1", "100"), (2, "08:03:00.9", "100")],
    "TRIGGERS": [(1, "08:04:00", "100"), (1, "08:04:02", "100"), (2, "08:04:32", None)],
    "COPIED": [(1, "08:10:00", "140"), (1, "08:10:00", "140")],
    "BACKWARDS": [
        (2, "08:11:00", "100"),
        (1, "08:11:10", "100"),
        (3, "08:12:00", "NaN"),
    ],
    " ": [(9, "never", "-5")],
    "NO TIME": [(9, "never", "-5")],
    "NO CAMERA": [(9, "08:05:00", "-5")],
    "REVERSES": [(1, "08:05:00", "-1")],
}
VIOLATIONS = [
    instant("SPEEDS", 1, at("08:00:00"), 125),
    instant("SPEEDS", 3, at("08:01:10"), 95),
    average("SPEEDS", 1, at("08:00:00"), 30),
    average("SPEEDS", 2, at("08:00:30"), 40),
    average("TRIGGERS", 1, at("08:04:00"), 32),
    average("TRIGGERS", 1, at("08:04:02"), 30),
    instant("COPIED", 1, at("08:10:00"), 140),
]


@pytest.fixture(scope="module")
def detections(spark):
    rows = [
        (None, "1", camera_id, plate, f"2024-01-01T{time_of_day}", speed)
        for plate, readings in SEEN.items()
        for camera_id, time_of_day, speed in readings
    ]
    return validation.cast_camera_events(frame(spark, CAMERA_EVENT, rows))


@pytest.fixture(scope="module")
def valid(detections, road):
    return validation.valid_detections(detections, road)


def test_invalid_reason_is_first_failed_rule(detections, road):
    valid_df, invalid_df = validation.split_valid_invalid(detections, road)
    assert dict(collect_rows(invalid_df.select("car_plate", "invalid_reason"))) == {
        " ": "missing_car_plate",
        "NO TIME": "invalid_timestamp",
        "NO CAMERA": "unknown_camera_id",
        "REVERSES": "negative_speed",
    }
    assert_same_rows(
        valid_df.unionByName(invalid_df.drop("invalid_reason")), detections
    )


def test_match_passages_returns_all_pairs_within_window(valid, road):
    counts_df = detection.match_passages(valid, road).groupBy("car_plate").count()
    assert dict(collect_rows(counts_df)) == {
        "SPEEDS": 2,
        "AT LIMIT": 1,
        "SAME SECOND": 1,
        "TRIGGERS": 2,
    }


def test_detects_instant_and_average_violations(valid, road):
    assert_same_rows(detection.detect_all_violations(valid, road), VIOLATIONS)


def test_violation_detection_scans_camera_files_once(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    violations_df = detection.detect_all_violations(
        inputs.valid_detections(), inputs.road
    )
    for result_df in (violations_df, records.build_daily_records(violations_df)):
        assert result_df.collect()
        assert (
            get_physical_plan(result_df)
            .partition("== Initial Plan ==")[0]
            .count("FileScan")
            == 1
        )


def test_violations_are_unchanged_when_road_exceeds_broadcast_limit(spark, valid):
    road = Road(
        build_road_layout(frame(spark, CAMERA, THREE_CAMERAS)), max_broadcast_cameras=2
    )
    assert not road.fits_broadcast
    assert_same_rows(detection.detect_all_violations(valid, road), VIOLATIONS)


def test_violation_spanning_midnight_uses_start_date(spark, road):
    trip_df = frame(
        spark,
        READING_SCHEMA,
        [("P", 1, at("23:59:50"), 1.0), ("P", 2, at("00:00:20", 2), 1.0)],
    )
    records_df = records.build_daily_records(
        detection.detect_all_violations(trip_df, road)
    )
    assert collect_rows(records_df.drop("violations")) == [
        ("P", date(2024, 1, 1), 0, 1)
    ]


def test_nan_speed_is_not_a_violation(spark, road):
    reading_df = frame(spark, READING_SCHEMA, [("P", 1, at("08:00:00"), float("nan"))])
    assert detection.instant_violations(reading_df, road).isEmpty()


def test_override_applies_to_camera_and_incoming_segment(spark):
    overrides_df = frame(
        spark, CAMERA_OVERRIDE, [(1, "off", "5"), (2, "60", ""), (3, "0", "20.5")]
    )
    road = Road.from_tables(frame(spark, CAMERA, THREE_CAMERAS), overrides_df)
    assert_same_rows(
        road.segments,
        [(1, 2, SEGMENT_KM, 110.0, 60.0, 61.0), (2, 3, SEGMENT_KM, 60.0, 90.0, 20.5)],
    )


def test_merge_daily_records_is_commutative_and_idempotent(spark):
    columns = ["car_plate", "violation_date", "violations"]

    def merge_violations(existing, incoming):
        stored_df = records.build_daily_records(
            frame(spark, VIOLATION_SCHEMA, existing)
        )
        return records.merge_daily_records(
            stored_df, frame(spark, VIOLATION_SCHEMA, incoming)
        )[columns]

    expected = collect_rows(
        records.build_daily_records(frame(spark, VIOLATION_SCHEMA, VIOLATIONS))[columns]
    )
    assert_same_rows(merge_violations(VIOLATIONS[:3], VIOLATIONS[2:]), expected)
    assert_same_rows(merge_violations(VIOLATIONS[2:], VIOLATIONS[:3]), expected)
    assert_same_rows(merge_violations(VIOLATIONS, VIOLATIONS * 2), expected)
