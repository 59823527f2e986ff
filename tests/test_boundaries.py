"""Boundary-condition tests for queries, using small inputs and hand-computed expected results.

Tests use the ``THREE_CAMERAS`` road, with speed limits of 110, 110 and 90. All data is synthetic.
"""

from datetime import date

import pytest

from roadpace.plans.catalog import QUERIES
from roadpace.schemas import AVERAGE, INSTANTANEOUS
from tests.builders import (
    SEGMENT_KM,
    THREE_CAMERAS,
    to_violation_records,
    at,
    average,
    make_envelope,
    instant,
    write_tables,
)
from tests.comparison import assert_same_rows

DAY_ONE = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, **{"cameras": THREE_CAMERAS, **tables})
        )

    return run_query


def seen(plate, camera_id, time_of_day, speed=50):
    return ("id", "1", camera_id, plate, at(time_of_day).isoformat(), str(speed))


def feed(*messages):
    """Yield feed rows in arrival order from ``(camera_id, (plate, time_of_day), ...)`` tuples."""
    for message_id, (camera_id, *detections) in enumerate(messages):
        events = ((plate, at(time_of_day), 50) for plate, time_of_day in detections)
        yield message_id, f"topic-{camera_id}", at("12:00:00"), make_envelope(
            camera_id, *events
        )


def progress(time_of_day, batch_id=0, rates=(1.0, 1.0)):
    return ("q", batch_id, at(time_of_day).isoformat(), 1, *rates)


def test_outage_requires_gap_strictly_longer_than_one_hour(run):
    camera_1_events = [
        seen("A", 1, time_of_day)
        for time_of_day in ("08:00:00", "09:00:00", "10:00:00.5")
    ]
    other_events = [
        seen("B", 2, "09:00:00"),
        *[seen("B", 2, "09:30:00")] * 2,
        seen("C", 3, "09:30:00"),
    ]
    result = run("camera_outages", camera_events=camera_1_events + other_events)
    assert_same_rows(result, [(1, at("09:00:00"), at("10:00:00.5"), 3600.5, 1)])


def test_transit_duration_is_at_most_ten_minutes(run):
    start_events = [
        seen(plate, 1, "08:00:00") for plate in ("SEEN", "MISSED", "SLOW", "AT ONCE")
    ]
    end_events = [
        seen("SEEN", 2, "08:10:00"),
        seen("SEEN", 3, "08:10:00"),
        seen("MISSED", 3, "08:01:00"),
    ]
    out_of_window_events = [
        seen("SLOW", 3, "08:10:00.000001"),
        seen("AT ONCE", 3, "08:00:00"),
    ]
    result = run(
        "camera_capture_rates",
        camera_events=start_events + end_events + out_of_window_events,
    )
    assert_same_rows(result, [(2, 2, 1, 0.5)])


def test_evader_passes_both_cameras_at_or_below_speed_limit(run):
    evader_events = [
        seen("E", 1, "08:00:00", 110),
        seen("E", 2, "08:00:30", 110),
        seen("E", 3, "08:01:00", 91),
    ]
    ambiguous_events = [
        seen("D", 1, "08:00:00"),
        seen("D", 1, "08:00:00", "?"),
        seen("D", 2, "08:00:30"),
    ]
    result = run("camera_evaders", camera_events=evader_events + ambiguous_events)
    assert_same_rows(result, [("E", 2, 1, 1, SEGMENT_KM * 120, at("08:00:00"))])


def test_compliance_counts_speeding_only_strictly_above_limit(run):
    readings = [seen("A", 1, "08:00:00", speed) for speed in (110, 110, 130, 150, "")]
    result = run("camera_compliance", camera_events=readings)
    assert_same_rows(result, [(1, DAY_ONE, 3, 2, 1, 2 / 3, 130.0, 144.0)])


def test_lower_limit_adds_violations_and_shorter_window_removes_them(run):
    trip = [seen("A", 1, "08:00:00"), seen("A", 2, "08:00:30", 105)]
    result = run(
        "override_impact", camera_events=trip, camera_overrides=[(2, "100", "29")]
    )
    unaffected_rows = [
        (camera_id, violation_type, 0, 0, 0, 0)
        for camera_id in (1, 3)
        for violation_type in (INSTANTANEOUS, AVERAGE)
    ]
    assert_same_rows(
        result,
        [(2, INSTANTANEOUS, 0, 1, 1, 0), (2, AVERAGE, 1, 0, 0, 1), *unaffected_rows],
    )


def test_congestion_requires_three_readings_and_slow_majority(run):
    speeds_by_time = {
        "08:10:00": (10, 20, 90),
        "08:10:01": (10, 20, 30),
        "08:25:00": (10, 20, 55, 60),
        "08:35:00": (10, 20),
    }
    readings = [
        seen("A", 1, time_of_day, speed)
        for time_of_day, speeds in speeds_by_time.items()
        for speed in speeds
    ]
    result = run("congestion_episodes", camera_events=readings)
    assert_same_rows(result, [(1, at("08:00:00"), at("08:20:00"), 2, 6, 30.0)])


def test_repeated_batch_id_starts_new_run(run):
    metrics = [
        progress("08:00:00"),
        *[progress("08:01:00", 3)] * 2,
        progress("08:02:00", 3),
    ]
    assert_same_rows(
        run("monitor_runs", local_metrics=metrics),
        [
            ("local", "q", 1, at("08:00:00"), at("08:01:00"), 0, 3, 2, 2),
            ("local", "q", 2, at("08:02:00"), at("08:02:00"), 3, 3, 1, 0),
        ],
    )


def test_equal_or_nan_rates_end_backlog_episode(run):
    input_rates = [2.0, 9.0, 2.0, 1.0, 2.0, 2.0, float("nan"), 2.0]
    metrics = [
        progress(f"0{hour}:00:00", rates=(rate, 1.0))
        for hour, rate in enumerate(input_rates)
    ]
    result = run("backlog_episodes", cloud_metrics=metrics)
    assert_same_rows(result, [("cloud", "q", at("00:00:00"), at("02:00:00"), 3, 8.0)])


def test_cube_distinguishes_unregistered_plates_from_unknown_vehicle_types(run):
    records = to_violation_records(
        [instant("A", 1, at("08:00:00"), 120), instant("B", 1, at("08:00:00"), 140)]
    )
    registrations = [(1, "A", "Ann", "1 High St", "", "2020-01-01")]
    expected_by_type = [
        ("unknown", 1, 1, 120, 120),
        ("unregistered", 1, 1, 140, 140),
        (None, 2, 2, 130, 140),
    ]
    assert_same_rows(
        run(
            "violation_cube",
            violation_records=records,
            vehicle_registrations=registrations,
        ),
        [
            (day, camera_id, *row)
            for day in (DAY_ONE, None)
            for camera_id in (1, None)
            for row in expected_by_type
        ],
    )


def test_hotspot_radius_is_five_km(run):
    # Cameras 2 and 3 are 4.99 km and 5.004 km from camera 1, respectively.
    cameras = [
        (camera_id, 0.0, x, x, 100.0)
        for camera_id, x in enumerate((0.0, 0.0449, 0.045), 1)
    ]
    records = to_violation_records(
        [instant("A", 1, at("08:59:59"), 120), average("A", 1, at("08:00:00"), 20)]
    )
    result = run("violation_hotspots", cameras=cameras, violation_records=records)
    expected = [(1, 8, 2, 1, 1, 1), (2, 8, 3, 1, 1, 2), (3, 8, 2, 0, 0, 3)]
    assert_same_rows(result.filter("hour_of_day = 8 OR violation_count > 0"), expected)


def test_speeding_chain_spans_midnight_but_breaks_on_gap(run):
    start_time = at("23:59:50")
    contiguous_start = at("00:00:10", day=2)
    start_after_gap = at("00:00:11", day=2)
    violations = [
        average("A", 1, start_time, 20),
        average("A", 2, contiguous_start, 30),
        average("A", 2, start_after_gap, 30),
    ]
    assert_same_rows(
        run("speeding_chains", violation_records=to_violation_records(violations)),
        [
            ("A", start_time, 1, at("00:00:40", 2), 3, 2, 2, SEGMENT_KM * 180),
            ("A", start_after_gap, 2, at("00:00:41", 2), 3, 1, 1, SEGMENT_KM * 120),
        ],
    )


def test_worst_week_uses_seven_day_window_and_breaks_ties_by_earliest_date(run):
    days_by_plate = {"A": (1, 2, 7, 8), "TWICE": (1, 2), "NOREAD": (1, 2, 3)}
    violations = [
        instant(plate, 1, at("08:00:00", day), 120)
        for plate in days_by_plate
        for day in days_by_plate[plate]
    ]
    result = run("repeat_offenders", violation_records=to_violation_records(violations))
    assert_same_rows(result, [("A", 4, 4, 2, 3, date(2024, 1, 7))])


def test_linking_plates_requires_owner_name_and_address(run):
    registrations = [
        ("C", "Ann", "x"),
        ("B", "Ann", "x"),
        ("D", "Ann", ""),
        ("E", "Ann", ""),
    ]
    result = run(
        "owner_networks",
        vehicle_registrations=[
            (index, *row, "", "") for index, row in enumerate(registrations)
        ],
        registration_updates=[(1, "B", "Bo", "y", "", ""), (2, "A", "Bo", "y", "", "")],
        violation_records=to_violation_records([instant("C", 1, at("08:00:00"), 120)]),
    )
    assert_same_rows(
        result,
        [*((plate, "A", 3, 1) for plate in "ABC"), *zip("DE", "DE", (1, 1), (0, 0))],
    )


def test_flags_cloned_plates_when_implied_speed_exceeds_300_kmh(run):
    end_times = {"FAST": "08:00:12", "LEGAL": "08:00:12.01", "BOTH": "08:00:00"}
    events = [
        row
        for plate in end_times
        for row in (seen(plate, 1, "08:00:00"), seen(plate, 2, end_times[plate]))
    ]
    assert_same_rows(
        run("cloned_plate_suspects", camera_events=events).select(
            "car_plate", "implied_speed"
        ),
        [("FAST", SEGMENT_KM * 300), ("BOTH", None)],
    )


def test_lateness_is_measured_against_earlier_messages_only(run):
    messages = feed(
        (1, ("A", "09:00:00"), ("A", "01:00:00")),
        (1, ("A", "08:55:00"), ("A", "08:59:01")),
    )
    assert_same_rows(
        run("feed_lateness", feed_messages=messages),
        [("topic-1", 4, 2, 1, 1, 0, 300.0)],
    )


def test_late_violation_is_repaired_only_without_on_time_duplicate(run):
    messages = feed(
        (1, ("COPY", "08:00:00"), ("NEWER", "08:05:00")),
        (1, ("COPY", "08:00:00"), ("LATE", "08:00:00"), ("JUST", "08:00:01")),
        (2, ("COPY", "08:00:30"), ("LATE", "08:00:30"), ("JUST", "08:00:30")),
    )
    result = run("late_violation_repair", feed_messages=messages)
    assert_same_rows(result, [average("LATE", 1, at("08:00:00"), 30)])


TRIPS = [
    seen("A", 1, "08:00:00"),
    seen("A", 3, "08:30:00", 91),
    seen("A", 2, "09:00:00.000001", ""),
    seen("B", 1, "08:00:00"),
    seen("B", 3, "08:10:00", 90),
]


def test_gap_of_exactly_thirty_minutes_does_not_split_journey(run):
    assert_same_rows(
        run("vehicle_journeys", camera_events=TRIPS[:3]),
        [
            ("A", at("08:00:00"), at("08:30:00"), 1, 3, 2, 2, 91.0),
            ("A", at("09:00:00.000001"), at("09:00:00.000001"), 2, 2, 1, 1, None),
        ],
    )


def test_median_journey_duration_is_interpolated(run):
    result = run("origin_destination_matrix", camera_events=TRIPS)
    assert_same_rows(result, [(1, 3, 2, 2, 1, 1200.0), (2, 2, 1, 1, 0, 0.0)])


def test_replayed_event_uses_minimum_latency(run):
    cloud_rows = [
        ("a", None, 9),
        ("a", None, -1),
        ("b", None, 2),
        ("c", None, None),
        (None, None, 1),
    ]
    local_rows = [("a", None, 0), ("b", None, 2), ("c", None, 3)]
    assert_same_rows(
        run("paired_latency", cloud_latency=cloud_rows, local_latency=local_rows),
        [
            ("a", 2, 1, -1, 0, -1, "cloud"),
            ("b", 1, 1, 2, 2, 0, "tie"),
            ("c", 1, 1, None, 3, None, None),
        ],
    )


def test_latency_equal_to_iqr_fence_is_not_an_outlier(run):
    latency_rows = [
        (None, None, seconds) for seconds in (6, 7, 10, 11, 11, 11, 12, 15, 16)
    ]
    assert_same_rows(
        run("latency_outliers", local_latency=latency_rows),
        [("local", None, None, 6, "low", 7.0), ("local", None, None, 16, "high", 15.0)],
    )


def test_quarantine_replay_counts_only_new_violations(run):
    def make_null_camera_envelope(*events):
        return make_envelope(0, *events).replace('"camera_id": 0', '"camera_id": null')

    existing_event = ("KNOWN", at("08:00:30"), 120)
    new_event = ("P", at("08:00:30"), 120)
    payloads = [
        ("A", make_envelope(1, ("P", at("08:00:00"), 50))),
        ("B", make_envelope(2, existing_event)),
        (
            "B",
            make_null_camera_envelope(
                new_event, existing_event, ("P", at("08:00:30"), -1)
            ),
        ),
        ("C", make_null_camera_envelope(("P", at("08:01:00"), 50))),
        ("Z", make_null_camera_envelope(new_event)),
    ]
    messages = [
        (message_id, f"camera-events-{topic_suffix}", at("09:00:00"), payload)
        for message_id, (topic_suffix, payload) in enumerate(payloads)
    ]
    assert_same_rows(
        run("replay_quarantine", feed_messages=messages).drop("topic", "event_id"),
        [
            (2, 1, 2, None, 1, 2),
            (2, 2, 2, None, 0, 0),
            (2, 3, 2, "negative_speed", 0, 0),
            (3, 1, 3, None, 0, 1),
            (4, 1, None, "unknown_camera_id", 0, 0),
        ],
    )


def test_upserts_are_applied_in_message_order(run):
    existing_event = ("P", at("07:00:00"), 120)
    new_event = ("P", at("08:00:00"), 120)
    other_plate_event = ("Q", at("08:00:00"), 111)
    payloads = [
        make_envelope(1, existing_event),
        make_envelope(1, existing_event, new_event, new_event, other_plate_event),
        make_envelope(1, other_plate_event),
    ]
    result = run(
        "stream_store_upserts",
        feed_messages=[
            (n, "topic", at(f"09:0{n}:00"), payload)
            for n, payload in enumerate(payloads)
        ],
        violation_records=to_violation_records(
            [
                instant("P", 1, *existing_event[1:]),
                average("P", 1, existing_event[1], 20),
            ]
        ),
    )
    assert_same_rows(
        result.drop("violation_date"),
        [
            (0, "P", "unchanged", 0, 2),
            (1, "P", "updated", 1, 3),
            (1, "Q", "inserted", 1, 1),
            (2, "Q", "unchanged", 0, 1),
        ],
    )
