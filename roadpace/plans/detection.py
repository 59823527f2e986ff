"""Batch queries for detecting and storing violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size

from roadpace.jobs import enforcement, readmission
from roadpace.operators import detection, feed_health, records
from roadpace.operators.road import build_segments, build_road_layout
from roadpace.operators.validation import valid_detections
from roadpace.plans.inputs import Inputs
from roadpace.schemas import RECORD_KEY_SCHEMA
from roadpace.settings import StreamSettings
from roadpace.sources.scratch import new_scratch_path
from roadpace.sources.violation_store import ViolationStore


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enforced segments with distance, limits and pairing window, after overrides."""
    inputs = Inputs(spark, data_dir)
    return build_segments(
        build_road_layout(inputs.table("cameras"), inputs.table("camera_overrides"))
    )


def instant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detections from the camera files that exceed the camera's base speed limit."""
    inputs = Inputs(spark, data_dir)
    return detection.instant_violations(inputs.valid_detections(), inputs.road).select(
        "event_id",
        "car_plate",
        "camera_id",
        "event_time",
        "speed_reading",
        "speed_limit",
    )


def match_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of detections of a plate at adjacent cameras within the travel window."""
    inputs = Inputs(spark, data_dir)
    return detection.match_passages(inputs.valid_detections(), inputs.road)


def average_speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages whose average speed exceeds the end camera's base speed limit."""
    inputs = Inputs(spark, data_dir)
    return detection.detect_average_speed_violations(
        inputs.valid_detections(), inputs.road
    ).select(
        "event_id_start",
        "event_id_end",
        "car_plate",
        "camera_id_start",
        "camera_id_end",
        "timestamp_start",
        "timestamp_end",
        "travel_time_hours",
        "avg_speed",
        "speed_limit",
    )


def all_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct violations of both types from the camera files, in a common schema."""
    inputs = Inputs(spark, data_dir)
    return detection.detect_all_violations(inputs.valid_detections(), inputs.road)


def daily_violation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group camera file violations into one sorted, deduplicated record per plate and date."""
    return records.build_daily_records(all_violations(spark, data_dir))


def merged_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored records with camera file violations, without writing the result."""
    stored_records = Inputs(spark, data_dir).records()
    return records.merge_daily_records(stored_records, all_violations(spark, data_dir))


def backfill_violation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store with camera file violations and return its flattened records."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    ViolationStore(spark, f"{output_dir}/violations").restore(inputs.records())
    store = enforcement.backfill(inputs.detections(), inputs.enforced_road, output_dir)
    records_with_size = store.write_records().withColumn(
        "record_size", size("violations").cast("long")
    )
    return records_with_size.select(
        *RECORD_KEY_SCHEMA.names, inline("violations"), "record_size"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected feed events and count the violations recovered by each.

    Missing camera IDs are inferred from the event's topic.
    """
    inputs = Inputs(spark, data_dir)
    messages = inputs.table("feed_messages")
    output_dir = new_scratch_path(spark, "replay")
    return readmission.replay_quarantine(messages, inputs.enforced_road, output_dir)


def late_violation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find average-speed violations the streaming job may have missed due to late feed events."""
    inputs = Inputs(spark, data_dir)
    valid_df = valid_detections(inputs.feed_events(), inputs.enforced_road)
    return feed_health.find_late_violations(
        valid_df, inputs.enforced_road, StreamSettings().lateness
    )


def export_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as a flat table partitioned by date and return the exported rows."""
    stored_records = Inputs(spark, data_dir).records()
    return enforcement.export_violations(
        stored_records, new_scratch_path(spark, "export")
    )


def override_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations added and removed by operator overrides, per camera and violation type."""
    inputs = Inputs(spark, data_dir)
    return detection.override_impact(
        inputs.valid_detections(), inputs.road, inputs.enforced_road
    )


def camera_evaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that speed between cameras but pass the cameras within the limit."""
    inputs = Inputs(spark, data_dir)
    return detection.camera_evaders(inputs.valid_detections(), inputs.road)


def violation_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five stored violations per date, camera and type."""
    return records.sample_for_audit(Inputs(spark, data_dir).violations())
