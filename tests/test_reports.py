"""Tests that report jobs write all output tables and apply their settings."""

from datetime import UTC, date, timedelta

import pytest

from roadpace.jobs import reports
from roadpace.operators import trends
from roadpace.plans import offenders_sql, summaries_sql, telemetry_sql
from roadpace.plans.inputs import Inputs
from roadpace.schemas import VIOLATION_SCHEMA, VIOLATION_RECORD_SCHEMA
from roadpace.settings import TrendSettings
from tests.builders import to_violation_records, at, average, frame, instant
from tests.comparison import assert_matches_sql, assert_same_rows

VIOLATIONS = [
    instant("A", 1, at("08:00:00"), 125),
    instant("A", 3, at("08:01:10"), 95),
    instant("B", 1, at("08:05:00"), 140),
    average("B", 1, at("08:07:00"), 20),
    instant("C", 1, at("08:10:01"), 120),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_trend_report_applies_custom_settings(spark, output):
    settings = TrendSettings(
        interval=timedelta(minutes=5),
        speed_spike_percent=5,
        count_spike_percent=100,
        red_count=2,
        orange_count=1,
        frame_intervals=3,
    )
    records_df = frame(spark, VIOLATION_RECORD_SCHEMA, to_violation_records(VIOLATIONS))
    report = reports.trend_report(records_df, output, settings)
    bucket_1, bucket_2, bucket_3, bucket_4 = (
        at(f"08:{minute:02}:00") for minute in (0, 5, 10, 15)
    )
    assert_same_rows(
        report["series"],
        [
            (bucket_1, 1, 125.0, 125.0, 125.0, False, False, "orange"),
            (bucket_2, 2, 117.5, 95.0, 140.0, True, False, "red"),
            (bucket_3, 0, 0.0, 0.0, 0.0, True, False, "green"),
            (bucket_4, 1, 120.0, 120.0, 120.0, False, False, "orange"),
        ],
    )
    assert_same_rows(
        report["percentiles"].select("bucket_end", "reading_count", "p25", "p95"),
        [
            (bucket_1, 1, 125.0, 125.0),
            (bucket_2, 3, 110.0, 138.5),
            (bucket_3, 3, 110.0, 138.5),
            (bucket_4, 4, 113.75, 137.75),
        ],
    )
    assert_same_rows(
        report["frame_extremes"],
        [
            (bucket_3, bucket_1, 125.0, bucket_1, 0.0, bucket_3),
            (bucket_4, bucket_2, 120.0, bucket_4, 0.0, bucket_3),
        ],
    )


def test_fills_empty_intervals_within_given_time_range(spark):
    interval = timedelta(minutes=10)
    points_df = trends.get_violation_points(frame(spark, VIOLATION_SCHEMA, VIOLATIONS))
    start, end = (
        at(time_str).replace(tzinfo=UTC) for time_str in ("07:45:00", "08:10:00")
    )
    stats_df = trends.compute_interval_speed_stats(points_df, interval)
    assert_same_rows(
        trends.fill_empty_intervals(stats_df, interval, start, end)[
            "bucket_end", "violation_count"
        ],
        [(at("07:50:00"), 0), (at("08:00:00"), 1), (at("08:10:00"), 2)],
    )


def test_daily_report_filters_by_date(inputs, output):
    report_date = date(2024, 3, 10)
    report = reports.daily_report(
        inputs.records(), inputs.vehicles(), output, report_date
    )
    reference_queries = {
        "top_violators": offenders_sql.DAILY_VIOLATOR_REPORT,
        "summary": summaries_sql.DAILY_SUMMARY,
    }
    for name, sql in reference_queries.items():
        assert not report[name].isEmpty()
        filtered_sql = f"FROM ({sql}) WHERE violation_date = '{report_date}'"
        assert_matches_sql(report[name], filtered_sql, inputs.data_dir)


def test_map_report_includes_routes_and_totals(inputs, output):
    report = reports.map_report(inputs.records(), inputs.road, output)
    assert_matches_sql(report["routes"], summaries_sql.ROUTE_SUMMARY, inputs.data_dir)
    assert_matches_sql(
        report["network"], summaries_sql.NETWORK_SUMMARY, inputs.data_dir
    )


def test_deployment_report_includes_series_and_histogram(inputs, output):
    report = reports.deployment_report(
        inputs.logs("latency"), inputs.logs("metrics"), output
    )
    assert_matches_sql(
        report["series"], telemetry_sql.THROUGHPUT_SERIES, inputs.data_dir
    )
    assert_matches_sql(
        report["histogram"], telemetry_sql.THROUGHPUT_HISTOGRAM, inputs.data_dir
    )


def test_speed_stats_from_counts_match_stats_from_raw_readings(spark):
    violations_df = frame(spark, VIOLATION_SCHEMA, VIOLATIONS + VIOLATIONS[:2] * 2)
    points_df = trends.get_violation_points(
        violations_df.union(violations_df.replace(95.0, None, "speed_reading"))
    )
    interval = timedelta(minutes=5)
    assert_same_rows(
        trends.compute_speed_stats_from_counts(
            trends.speed_counts(points_df, interval)
        ),
        trends.compute_interval_speed_stats(points_df, interval),
    )
