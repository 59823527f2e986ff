"""Type casting, validation and deduplication of detections for downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when

from roadpace.functions.cells import readable_counter, readable_number, readable_time
from roadpace.functions.evaluation import built_once, evaluate_once
from roadpace.functions.labels import camera_letter
from roadpace.operators.road import Road
from roadpace.schemas import (
    DETECTION_SCHEMA,
    READING_SCHEMA,
    SIGHTING_SCHEMA,
    UNREAD_PLATE,
)

# Rejection reasons, in rule evaluation order.
INVALID_REASONS = (
    "missing_car_plate",
    "invalid_timestamp",
    "unknown_camera_id",
    "negative_speed",
)

# Key columns that identify an event in the output of :func:`with_event_key`.
EVENT_KEY = ("event_id", "stand_in_id")


def cast_camera_events(camera_events: DataFrame) -> DataFrame:
    """Cast raw string rows from the camera files to the detection schema shared with the feed."""
    return camera_events.select(
        readable_counter("batch_id").alias("batch_id"),
        "camera_id",
        camera_letter(col("camera_id")).alias("producer_id"),
        "event_id",
        "car_plate",
        lit(None).cast("timestamp").alias("producer_sent_time"),
        evaluate_once(
            event_time=readable_time("event_time"),
            speed_reading=readable_number("speed_reading"),
        ),
    ).select(*DETECTION_SCHEMA.names)


def tag_invalid(detections: DataFrame, road: Road) -> DataFrame:
    """Add ``invalid_reason``: the first validation rule a detection fails, or null if it is valid.

    A null speed is valid because the sighting can still be used to compute an average speed.
    """
    known_cameras = road.cameras.select("camera_id", lit(True).alias("listed"))
    return detections.join(road.broadcast(known_cameras), "camera_id", "left").select(
        *detections.columns, _first_failed_rule().alias("invalid_reason")
    )


@built_once
def _first_failed_rule() -> Column:
    failure_conditions = (
        col("car_plate").isNull() | (trim("car_plate") == ""),
        col("event_time").isNull(),
        col("listed").isNull(),
        col("speed_reading") < 0,
    )
    return coalesce(
        *(
            when(cond, reason)
            for cond, reason in zip(failure_conditions, INVALID_REASONS)
        )
    )


def split_valid_invalid(
    detections: DataFrame, road: Road
) -> tuple[DataFrame, DataFrame]:
    """Split detections into valid rows and rejected rows with their ``invalid_reason``.

    Detections already tagged by :func:`tag_invalid` are not revalidated.
    """
    tagged = (
        detections
        if "invalid_reason" in detections.columns
        else tag_invalid(detections, road)
    )
    is_valid = col("invalid_reason").isNull()
    return tagged.filter(is_valid).drop("invalid_reason"), tagged.filter(~is_valid)


def valid_detections(detections: DataFrame, road: Road) -> DataFrame:
    """Return the detections that pass all validation rules."""
    return split_valid_invalid(detections, road)[0]


def with_event_key(events: DataFrame, fallback_cols: Sequence[str]) -> DataFrame:
    """Add ``stand_in_id``, a key built from ``fallback_cols`` when ``event_id`` is null."""
    return events.withColumn(
        "stand_in_id", when(col("event_id").isNull(), struct(*fallback_cols))
    )


def identified(df: DataFrame) -> DataFrame:
    """Keep rows whose plate was read successfully and therefore identifies a single vehicle."""
    return df.filter(col("car_plate") != UNREAD_PLATE)


def deduplicate_sightings(valid_df: DataFrame) -> DataFrame:
    """Return distinct (plate, camera, time) rows."""
    return valid_df.select(*SIGHTING_SCHEMA.names).distinct()


def deduplicate_readings(valid_df: DataFrame) -> DataFrame:
    """Return distinct (plate, camera, time, speed) rows, excluding null speeds."""
    return (
        valid_df.filter(col("speed_reading").isNotNull())
        .select(*READING_SCHEMA.names)
        .distinct()
    )


def get_sightings_with_max_speed(valid_df: DataFrame) -> DataFrame:
    """Return one row per plate, camera and time, with its maximum speed reading."""
    return valid_df.groupBy(*SIGHTING_SCHEMA.names).agg(
        F.max("speed_reading").alias("speed_reading")
    )
