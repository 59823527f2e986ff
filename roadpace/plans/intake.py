"""Ingestion and data quality queries for the feed and the camera files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpace.jobs.enforcement import validate
from roadpace.jobs.publishing import quarantine_unusable_messages
from roadpace.operators import feed_health, telemetry
from roadpace.operators.validation import valid_detections
from roadpace.plans.inputs import Inputs
from roadpace.schemas import DETECTION_SCHEMA
from roadpace.sources.scratch import new_scratch_path


def decode_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each feed event into a typed detection, including duplicate and invalid events."""
    return (
        Inputs(spark, data_dir)
        .feed_events()
        .select("message_id", "event_no", *DETECTION_SCHEMA.names)
    )


def unusable_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that yield no detections, recording the reason for each."""
    messages = Inputs(spark, data_dir).table("feed_messages")
    return quarantine_unusable_messages(
        messages, new_scratch_path(spark, "unusable-messages")
    )


def validate_camera_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split camera file detections into valid and rejected tables and return their union."""
    inputs = Inputs(spark, data_dir)
    detections = inputs.detections().select(
        "event_id", "camera_id", "car_plate", "event_time", "speed_reading"
    )
    valid, rejected = validate(
        detections, inputs.road, new_scratch_path(spark, "validated")
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed event's latency from send time to message arrival, in whole seconds."""
    return telemetry.compute_event_latency(
        Inputs(spark, data_dir).feed_events(), col("received_at")
    )


def feed_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing batch IDs for each topic."""
    return feed_health.find_batch_gaps(Inputs(spark, data_dir).table("feed_messages"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-order and lateness statistics for each topic's valid events."""
    inputs = Inputs(spark, data_dir)
    return feed_health.compute_lateness_profile(
        valid_detections(inputs.feed_events(), inputs.road)
    )
