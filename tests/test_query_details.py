"""Tests for cases that row-set comparisons miss: ordering, degenerate statistics and extreme IDs."""

import json
from pathlib import Path

import pytest

from roadpace.plans import intake, registry, summaries, telemetry
from roadpace.plans.catalog import QUERIES
from tests.builders import at, write_tables
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (registry.vehicles_per_owner, lambda row: -row[1]),
        (registry.plate_multiplicity, lambda row: -row[1]),
        (summaries.available_dates, lambda row: row[0]),
        (summaries.daily_summary, lambda row: row[0]),
        (telemetry.throughput_series, lambda row: (row[0], row[3] is None, row[3])),
    ],
)
def test_query_results_are_sorted(spark, awkward_dir, query, sort_key):
    rows = collect_rows(query(spark, awkward_dir))
    assert rows == sorted(rows, key=sort_key)


def make_progress_rows(*sizes_and_rates):
    return [("q", 0, "2024-01-01", size, 7.0, rate) for size, rate in sizes_and_rates]


def test_histogram_assigns_identical_rates_to_first_bin(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, cloud_metrics=make_progress_rows((1, 1.0), (2, 1.0))
    )
    assert_same_rows(
        telemetry.throughput_histogram(spark, data_dir),
        [
            (
                deployment,
                bin_number,
                7.0,
                7.0,
                2 if (deployment, bin_number) == ("cloud", 1) else 0,
            )
            for deployment in ("cloud", "local")
            for bin_number in range(1, 11)
        ],
    )


def test_batch_cost_fit_returns_nulls_for_constant_size_or_duration(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cloud_metrics=make_progress_rows((10, 5.0), (10, 2.0)),
        local_metrics=make_progress_rows((10, 5.0), (20, 10.0)),
    )
    assert_same_rows(
        telemetry.batch_cost_fit(spark, data_dir),
        [("cloud", 2, None, None, None), ("local", 2, 2.0, 0.0, None)],
    )


def test_batch_gaps_handle_negative_and_max_long_ids(spark, tmp_path):
    max_long = 2**63 - 1
    messages = [
        (message_id, "topic", at("08:00:00"), json.dumps({"batch_id": batch_id}))
        for message_id, batch_id in enumerate([max_long, -3, 0, 1])
    ]
    assert_same_rows(
        intake.feed_batch_gaps(spark, write_tables(tmp_path, feed_messages=messages)),
        [("topic", -2, -1, 2), ("topic", 2, max_long - 1, max_long - 2)],
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [name for name in QUERIES if f"`{name}`" not in documentation]
