"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    desc,
    floor,
    format_string,
    lit,
    rand,
    timestamp_seconds,
    when,
)

from roadpace.operators import sketches
from roadpace.operators.records import sample_for_audit
from roadpace.plans import (
    cameras,
    detection,
    detection_sql,
    telemetry,
    telemetry_sql,
    traffic,
)
from roadpace.plans.inputs import Inputs
from roadpace.plans.inputs_sql import FILE_EVENTS
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def heavy_traffic(spark):
    """Rows exceeding every sketch's capacity. One plate has a third of them; speed equals rank."""
    row_id = col("id")
    plate = (
        when(row_id < 100_000, "THIRD")
        .when(row_id < 100_600, "FREQUENT")
        .when(row_id < 100_899, "RARE")
        .otherwise(row_id.cast("string"))
    )
    return spark.range(300_000).select(
        plate.alias("car_plate"),
        lit(1).alias("camera_id"),
        timestamp_seconds(row_id % 3 * 86_400).alias("event_time"),
        row_id.cast("double").alias("speed_reading"),
    )


def assert_ranks_close(result_df, exact_groups, quantiles, rank_error):
    """Check (key1, key2, count, *estimates) rows by rank against (key1, key2, sorted_values)."""
    estimates_by_key = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert estimates_by_key.keys() == {group[:2] for group in exact_groups}
    for *key, values in exact_groups:
        count, *estimates = estimates_by_key[tuple(key)]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = max(math.floor((quantile - rank_error) * count), 1)
            max_rank = min(math.ceil((quantile + rank_error) * count + 1), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_plates(spark, data_dir):
    sql = f"""WITH {FILE_EVENTS}
        SELECT camera_id, event_time::DATE AS event_date, count(DISTINCT car_plate)
        FROM valid GROUP BY CUBE (camera_id, event_date)"""
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(sql, data_dir)}
    estimates = collect_rows(traffic.approx_distinct_plates(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_running_speed_percentiles(spark, data_dir):
    sql = f"""WITH {FILE_EVENTS},
        days AS (
            SELECT camera_id, event_time::DATE AS event_date, list(speed_reading) AS speeds
            FROM valid WHERE speed_reading IS NOT NULL GROUP BY ALL
        )
        SELECT camera_id, event_date,
               list_sort(flatten(list(speeds) OVER (PARTITION BY camera_id ORDER BY event_date)))
        FROM days"""
    result_df = traffic.approx_running_percentiles(spark, data_dir)
    assert_ranks_close(
        result_df, fetch_sql_rows(sql, data_dir), (0.25, 0.5, 0.75, 0.9, 0.95), 0.01
    )


def test_hourly_latency_percentiles(spark, data_dir):
    sql = f"""SELECT deployment, date_trunc('hour', event_time), list_sort(list(latency_seconds))
        FROM ({telemetry_sql.STACKED_LATENCY}) WHERE latency_seconds IS NOT NULL GROUP BY ALL"""
    result_df = telemetry.approx_latency_percentiles(spark, data_dir)
    assert_ranks_close(
        result_df, fetch_sql_rows(sql, data_dir), (0.5, 0.95, 0.99), 0.005
    )


def test_frequent_plates(spark, data_dir):
    sql = f"""WITH {FILE_EVENTS}
        SELECT camera_id, car_plate, count(*), sum(count(*)) OVER (PARTITION BY camera_id)
        FROM valid GROUP BY camera_id, car_plate"""
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(cameras.approx_frequent_plates(spark, data_dir))
    }
    for camera_id, plate, count, total in fetch_sql_rows(sql, data_dir):
        if (camera_id, plate) in estimates:
            assert count >= 0.001 * total
            assert estimates.pop((camera_id, plate)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.002 * total
    assert not estimates


def test_sketches_stay_within_error_bounds_at_capacity(heavy_traffic):
    frequent_df = sketches.find_frequent_plates(heavy_traffic).select(
        "car_plate", "estimated_rows"
    )
    assert dict(collect_rows(frequent_df)) == pytest.approx(
        {"THIRD": 100_000, "FREQUENT": 600}, abs=300
    )

    estimates_df = sketches.estimate_distinct_plates(
        sketches.plate_sketches(heavy_traffic)
    )
    grand_total = estimates_df.filter(
        "camera_id IS NULL AND event_date IS NULL"
    ).first()
    assert grand_total.distinct_plates == pytest.approx(199_104, rel=0.05)

    last_day = (
        sketches.estimate_running_speed_percentiles(heavy_traffic)
        .orderBy(desc("event_date"))
        .first()
    )
    assert last_day[3:] == pytest.approx(
        [75_000, 150_000, 225_000, 270_000, 285_000], abs=3_000
    )


def test_audit_sample_takes_up_to_five_per_stratum_regardless_of_row_order(
    spark, data_dir
):
    def get_stratum(row):
        return row[1], row[2], row[4]

    population = fetch_sql_rows(detection_sql.EXPORT_VIOLATIONS, data_dir)
    sizes = Counter(map(get_stratum, population))
    sample = collect_rows(detection.violation_audit_sample(spark, data_dir))
    assert {row[:-1] for row in sample} <= set(population)
    assert Counter(map(get_stratum, set(sample))) == {
        key: min(size, 5) for key, size in sizes.items()
    }
    assert all(row[-1] == sizes[get_stratum(row)] for row in sample)
    shuffled_df = (
        Inputs(spark, data_dir)
        .violations()
        .repartition(7)
        .sortWithinPartitions(rand(1))
    )
    assert_same_rows(sample_for_audit(shuffled_df), sample)


def test_audit_sample_is_unbiased_within_strata(spark):
    rank = floor(col("id") / 400)
    violations_df = spark.range(400 * 100).select(
        format_string("P%03d", rank).alias("car_plate"),
        date_from_unix_date(lit(0)).alias("violation_date"),
        lit("INSTANTANEOUS").alias("violation_type"),
        *((col("id") % 400).alias(f"camera_id_{side}") for side in ("start", "end")),
        *(
            timestamp_seconds(rank).alias(f"timestamp_{side}")
            for side in ("start", "end")
        ),
        ((rank + 0.5) / 100).alias("speed_reading"),
    )
    assert (
        0.45
        < sample_for_audit(violations_df).agg(avg("speed_reading")).first()[0]
        < 0.55
    )
