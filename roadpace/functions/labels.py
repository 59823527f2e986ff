"""Display names, topic names and severity colours."""

from pyspark.sql import Column
from pyspark.sql.functions import char, concat, lit, when

from roadpace.settings import RouteSpeedThresholds, TrendSettings

TOPIC_PREFIX = "camera-events-"


def camera_letter(camera_id: Column) -> Column:
    """Return ``A`` to ``Z`` for cameras 1 to 26, and the id as a string for all others."""
    letter = char(camera_id + (ord("A") - 1))
    return when(camera_id.between(1, 26), letter).otherwise(camera_id.cast("string"))


def camera_name(camera_id: Column) -> Column:
    """Return the camera's display name for maps, such as ``Camera A``."""
    return concat(lit("Camera "), camera_letter(camera_id))


def camera_topic(camera_id: Column) -> Column:
    """Return the topic that the camera's batches are published to."""
    return concat(lit(TOPIC_PREFIX), camera_letter(camera_id))


def count_severity(count: Column, settings: TrendSettings) -> Column:
    """Map an interval's violation count to a severity colour."""
    return (
        when(count >= settings.red_count, "red")
        .when(count >= settings.orange_count, "orange")
        .otherwise("green")
    )


def route_severity(mean_speed: Column, thresholds: RouteSpeedThresholds) -> Column:
    """Map a road segment's mean violation speed to a severity colour."""
    return (
        when(mean_speed > thresholds.red, "red")
        .when(mean_speed > thresholds.orange, "orange")
        .when(mean_speed > thresholds.yellow, "yellow")
        .otherwise("green")
    )
