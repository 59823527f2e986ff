"""Data skew tests: rows sharing a single hot key must be distributed across a stage's tasks."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from roadpace.operators import (
    convoys,
    detection,
    offenders,
    parts,
    records,
    registry,
    traffic,
)
from roadpace.operators.envelopes import pack_envelopes

NUM_TASKS = 8


@pytest.fixture(
    scope="module", params=["-1", "10MB"], ids=["shuffled", "broadcast allowed"]
)
def one_plate(request, spark):
    """Detections of one plate alternating between cameras 1 and 2 every 20 s for nine days."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    row_id = col("id")
    return session.range(40_000).select(
        lit("HOT").alias("car_plate"),
        (row_id % 2 + 1).alias("camera_id"),
        timestamp_seconds(row_id * 20).alias("event_time"),
        lit(150.0).alias("speed_reading"),
    )


def assert_no_skew(df):
    rows_per_task = (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    )
    assert rows_per_task.max() < 3 * rows_per_task.sum() / NUM_TASKS


def test_pair_detections_avoids_skew(one_plate, road):
    assert_no_skew(detection.pair_detections(one_plate, road))


def test_build_travel_legs_avoids_skew(one_plate, road):
    assert_no_skew(traffic.build_travel_legs(one_plate, road))


def test_owner_lookup_avoids_skew_with_frequent_ownership_changes(one_plate, road):
    exports_df = one_plate.select(
        "car_plate",
        col("event_time").alias("registration_date"),
        *(
            lit("made up").alias(name)
            for name in (*registry.OWNER_COLUMNS, "vehicle_type")
        ),
        *(lit(0).alias(name) for name in ("export_no", "line_no")),
    )
    assert_no_skew(registry.build_ownership_history(exports_df))
    violations_df = detection.normalize_instant(one_plate)
    assert_no_skew(offenders.build_violation_notices(violations_df, exports_df, road))


def test_find_encounters_avoids_skew_with_dense_traffic_at_one_camera(one_plate):
    row_id = unix_seconds("event_time") / 20
    dense_traffic_df = one_plate.select(
        (row_id % 5000).cast("string").alias("car_plate"),
        lit(1).alias("camera_id"),
        timestamp_seconds(row_id / 5).alias("event_time"),
    )
    max_gap = timedelta(seconds=2)
    assert_no_skew(
        convoys._find_encounters(
            convoys._assign_time_slots(dense_traffic_df, max_gap), max_gap
        ).select("camera_id")
    )


def test_build_sorted_runs_avoids_skew_for_single_date(one_plate):
    violations_df = detection.normalize_instant(one_plate).where(
        "violation_date = '1970-01-01'"
    )
    assert_no_skew(records.build_sorted_runs(violations_df).select(explode("entries")))


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_pack_envelopes_avoids_skew_for_constant_batch_id(
    one_plate, monkeypatch, too_many_to_broadcast
):
    if too_many_to_broadcast:
        monkeypatch.setattr(parts, "pinned_if_small", lambda large_groups: None)
    empty_columns = dict.fromkeys(("event_id", "event_time", "speed_reading"), lit(""))
    single_batch_df = one_plate.withColumns(
        {"batch_id": lit(7), "camera_id": lit(1), **empty_columns}
    )
    assert_no_skew(
        pack_envelopes(single_batch_df, target_events=200).select("batch_id")
    )


def test_pack_envelopes_avoids_skew_for_single_camera(one_plate):
    batches_df = one_plate.withColumns(
        {
            "batch_id": unix_seconds("event_time"),
            "camera_id": lit(1),
            **dict.fromkeys(("event_id", "event_time", "speed_reading"), lit("")),
        }
    )
    assert_no_skew(pack_envelopes(batches_df))
