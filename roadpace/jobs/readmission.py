"""Reprocess quarantined events whose envelope is missing its camera ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when, zeroifnull

from roadpace.functions.labels import camera_topic
from roadpace.operators.detection import (
    detect_average_speed_violations,
    instant_violations,
    normalize_average,
    normalize_instant,
)
from roadpace.operators.envelopes import decode_events
from roadpace.operators.road import Road
from roadpace.operators.validation import tag_invalid
from roadpace.schemas import AVERAGE, INSTANTANEOUS, READING_SCHEMA, SIGHTING_SCHEMA
from roadpace.sources.location import Location, Place
from roadpace.sources.scratch import ScratchSpace
from roadpace.sources.tables import write_table
from roadpace.sources.violation_store import ViolationStore

_AUDIT_COLUMNS = (
    "message_id",
    "event_no",
    "topic",
    "event_id",
    "camera_id",
    "invalid_reason",
)


def replay_quarantine(messages: DataFrame, road: Road, output: Place) -> DataFrame:
    """Backfill rejected events' missing camera IDs from their topics and store any new violations.

    Under ``output``, the unmodified rejected events are written to ``rejects``, the recovered
    violations are merged into the ``violations`` store, and the result is written to
    ``replayed_rejects``. The job is idempotent.

    Returns:
        Every rejected event with its ``camera_id`` and ``invalid_reason`` after the repair, and
        the number of recovered violations of each type that involve it. The reason is null if
        the event is now valid.
    """
    output = Location.of(output)
    is_valid = col("invalid_reason").isNull()
    with ScratchSpace(messages.sparkSession) as scratch:
        events = scratch.materialize(
            tag_invalid(decode_events(messages), road), "detections"
        )
        repaired = _repair_rejects(
            write_table(events.filter(~is_valid), output / "rejects"), road
        )
        recovered = find_recovered_violations(
            events.filter(is_valid), repaired.filter(is_valid), road
        )
        recovered = scratch.materialize(recovered, "recovered")
        ViolationStore(messages.sparkSession, output / "violations").merge(recovered)
        return write_table(
            _with_violation_counts(repaired, recovered), output / "replayed_rejects"
        )


def find_recovered_violations(
    valid: DataFrame, repaired: DataFrame, road: Road
) -> DataFrame:
    """Return the distinct violations that are detected only when repaired events are included."""
    related_events = valid.join(
        repaired.select("car_plate").distinct(), "car_plate", "left_semi"
    )
    events = related_events.select(
        *READING_SCHEMA.names, lit(False).alias("is_new")
    ).union(repaired.select(*READING_SCHEMA.names, lit(True)))
    readings, sightings = (
        events.groupBy(*schema.names).agg(bool_and("is_new").alias("is_new"))
        for schema in (READING_SCHEMA, SIGHTING_SCHEMA)
    )
    instant = instant_violations(readings.filter("is_new"), road)
    average = detect_average_speed_violations(sightings, road).filter(
        "is_new_start OR is_new_end"
    )
    return normalize_instant(instant).unionByName(normalize_average(average))


def _repair_rejects(rejects: DataFrame, road: Road) -> DataFrame:
    camera_id = col("camera_id")
    topic_lookup = road.cameras.select(
        camera_topic(camera_id).alias("topic"), camera_id.alias("sender")
    )
    backfilled = rejects.join(road.broadcast(topic_lookup), "topic", "left").withColumn(
        "camera_id", coalesce(camera_id, "sender")
    )
    return tag_invalid(backfilled.drop("sender", "invalid_reason"), road)


def _with_violation_counts(repaired: DataFrame, recovered: DataFrame) -> DataFrame:
    def select_endpoint_readings(violation_type: str, endpoint: str) -> DataFrame:
        violations = recovered.filter(col("violation_type") == violation_type)
        columns = (
            "car_plate",
            f"camera_id_{endpoint}",
            f"timestamp_{endpoint}",
            "speed_reading",
        )
        return violations.select(*columns).toDF(*READING_SCHEMA.names)

    instant_counts = select_endpoint_readings(INSTANTANEOUS, "start").withColumn(
        "instant_count", lit(1).cast("long")
    )
    average_counts = (
        select_endpoint_readings(AVERAGE, "start")
        .union(select_endpoint_readings(AVERAGE, "end"))
        .groupBy(*SIGHTING_SCHEMA.names)
        .agg(count("*").alias("average_count"))
    )
    count_columns = (
        zeroifnull(when(col("invalid_reason").isNull(), col(name))).alias(name)
        for name in ("instant_count", "average_count")
    )
    return (
        repaired.join(instant_counts, READING_SCHEMA.names, "left")
        .join(average_counts, SIGHTING_SCHEMA.names, "left")
        .select(*_AUDIT_COLUMNS, *count_columns)
    )
