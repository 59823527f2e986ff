"""Instantaneous and average-speed violation detection, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from roadpace.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_div,
    seconds_between,
    utc_date,
    whole_seconds_between,
)
from roadpace.operators.road import Road
from roadpace.operators.validation import identified
from roadpace.schemas import (
    AVERAGE,
    INSTANTANEOUS,
    PASSAGE_SCHEMA,
    READING_SCHEMA,
    SIGHTING_SCHEMA,
)

_WINDOWS_PER_SLOT = 4
# Exceeds the full calendar range without overflowing slot arithmetic in 64-bit microseconds.
_UNBOUNDED_WINDOW_SECONDS = 1e12


def _exceeds_speed_limit() -> Column:
    return (col("speed_reading") > col("speed_limit")) & ~isnan("speed_reading")


def instant_violations(valid_df: DataFrame, road: Road) -> DataFrame:
    """Return detections strictly above their camera's limit, with ``speed_limit`` added."""
    return road.attach(valid_df, "speed_limit").filter(_exceeds_speed_limit())


def pair_detections(
    valid_df: DataFrame, road: Road, window_seconds: Column | None = None
) -> DataFrame:
    """Join each detection to those of the same plate at the next camera within the travel window.

    The output has the plate, both cameras, ``timestamp_start``, ``timestamp_end`` and the segment
    columns. Every other input column appears twice, suffixed with ``_start`` and ``_end``.

    To mitigate skew, the join key includes a time bucket (``slot``) a few windows long. This
    spreads a hot key, such as the placeholder for unread plates, across many tasks, and only rows
    close in time are compared.

    Args:
        window_seconds: Maximum travel time in seconds, as an expression over the segment columns.
            Defaults to the segment's ``window_seconds`` column.
    """
    segments = road.segments
    if window_seconds is not None:
        segments = segments.withColumn("window_seconds", window_seconds)
    capped_seconds = least("window_seconds", lit(_UNBOUNDED_WINDOW_SECONDS))
    segments = segments.withColumn(
        "reach", ceil(capped_seconds * MICROS_PER_SECOND) + 1
    )

    def add_column_suffix(suffix: str) -> DataFrame:
        renames = {
            name: f"{name}_{suffix}" for name in valid_df.columns if name != "car_plate"
        }
        return valid_df.withColumnsRenamed(
            {**renames, "event_time": f"timestamp_{suffix}"}
        )

    def to_slot(micros: Column) -> Column:
        return floor_div(micros, col("reach") * _WINDOWS_PER_SLOT)

    start_us = unix_micros("timestamp_start")
    starts = (
        add_column_suffix("start")
        .join(road.broadcast(segments), "camera_id_start")
        .withColumn(
            "slot",
            explode(sequence(to_slot(start_us), to_slot(start_us + col("reach")))),
        )
    )
    ends = (
        add_column_suffix("end")
        .join(
            road.broadcast(segments.select("camera_id_end", "reach")), "camera_id_end"
        )
        .withColumn("slot", to_slot(unix_micros("timestamp_end")))
    )
    travel_seconds = seconds_between("timestamp_start", "timestamp_end")
    return (
        starts.drop("reach")
        .join(ends.drop("reach"), ["car_plate", "camera_id_end", "slot"])
        .filter(travel_seconds.between(0, col("window_seconds")))
        .drop("slot")
    )


def select_passage_columns(pairs: DataFrame) -> DataFrame:
    """Select the plate and each side's event id, camera, time and speed from detection pairs."""
    renames = {"speed_reading_start": "speed_start", "speed_reading_end": "speed_end"}
    return pairs.withColumnsRenamed(renames).select(*PASSAGE_SCHEMA.names)


def match_passages(valid_df: DataFrame, road: Road) -> DataFrame:
    """Return all same-plate detection pairs at a segment's two cameras within its travel window."""
    return select_passage_columns(pair_detections(valid_df, road))


def detect_average_speed_violations(valid_df: DataFrame, road: Road) -> DataFrame:
    """Return pairs strictly above the segment limit, with ``travel_time_hours`` and ``avg_speed``.

    Both timestamps are first truncated to seconds, as some cameras only have second precision. A
    pair within the same second has no defined speed and is not a violation.
    """
    # Cap the configured window: pairs slower than the limit cannot be violations.
    max_travel_seconds = col("distance_km") / col("speed_limit") * SECONDS_PER_HOUR + 1
    hours = whole_seconds_between("timestamp_start", "timestamp_end") / SECONDS_PER_HOUR
    return (
        pair_detections(valid_df, road, least("window_seconds", max_travel_seconds))
        .withColumns(
            {"travel_time_hours": hours, "avg_speed": try_divide("distance_km", hours)}
        )
        .filter(col("avg_speed") > col("speed_limit"))
    )


def normalize_instant(violations: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert instantaneous violations to the storage schema, with identical start and end."""
    return violations.select(
        "car_plate",
        utc_date("event_time").alias("violation_date"),
        lit(INSTANTANEOUS).alias("violation_type"),
        col("camera_id").alias("camera_id_start"),
        col("camera_id").alias("camera_id_end"),
        col("event_time").alias("timestamp_start"),
        col("event_time").alias("timestamp_end"),
        "speed_reading",
        *extra_columns,
    )


def normalize_average(violations: DataFrame) -> DataFrame:
    """Convert average-speed violations to the storage schema, dated by their start time."""
    return violations.select(
        "car_plate",
        utc_date("timestamp_start").alias("violation_date"),
        lit(AVERAGE).alias("violation_type"),
        "camera_id_start",
        "camera_id_end",
        "timestamp_start",
        "timestamp_end",
        col("avg_speed").alias("speed_reading"),
    )


def detect_all_violations(valid_df: DataFrame, road: Road) -> DataFrame:
    """Return distinct violations of both types, deduplicating first to avoid join fan-out.

    The detections are scanned once. Each emits a sighting with a null speed and, if it exceeds the
    limit, a second row with the speed. One shuffle deduplicates both, and Spark reuses it for both
    violation types.
    """
    speed = col("speed_reading")
    speeds = when(_exceeds_speed_limit(), array(lit(None), speed))
    # A filter on a grouping key would be pushed below the shuffle and prevent exchange reuse, so
    # split the types on an aggregate and apply the join's null checks to both branches.
    deduplicated = (
        road.attach(valid_df, "speed_limit")
        .filter(isnotnull("car_plate") & isnotnull("event_time"))
        .select(*SIGHTING_SCHEMA.names, explode_outer(speeds).alias("speed_reading"))
        .groupBy(*READING_SCHEMA.names)
        .agg(bool_or(speed.isNotNull()).alias("too_fast"))
    )
    sightings = deduplicated.filter(~col("too_fast")).select(*SIGHTING_SCHEMA.names)
    average_violations = normalize_average(
        detect_average_speed_violations(sightings, road)
    )
    return normalize_instant(deduplicated.filter("too_fast")).unionByName(
        average_violations
    )


def camera_evaders(valid_df: DataFrame, road: Road) -> DataFrame:
    """Return plates that speed between two cameras while passing both within the limit.

    A sighting is within the limit only if all its readings are non-null and at or below the limit.
    """
    within_limit = coalesce(col("speed_reading") <= col("speed_limit"), lit(False))
    sightings = (
        road.attach(identified(valid_df), "speed_limit")
        .groupBy(*SIGHTING_SCHEMA.names)
        .agg(bool_and(within_limit).alias("within_limit"))
    )
    is_evasive = col("within_limit_start") & col("within_limit_end")
    return (
        detect_average_speed_violations(sightings, road)
        .groupBy("car_plate")
        .agg(
            count("*").alias("average_violations"),
            count_if(is_evasive).alias("evasive_violations"),
            count_distinct(when(is_evasive, col("camera_id_start"))).alias(
                "segment_count"
            ),
            F.max(when(is_evasive, col("avg_speed"))).alias("max_avg_speed"),
            F.max(when(is_evasive, col("timestamp_start"))).alias("last_evasion"),
        )
        .filter(col("evasive_violations") > 0)
    )


def override_impact(
    valid_df: DataFrame, base_road: Road, overridden_road: Road
) -> DataFrame:
    """Count violations per camera and type, with and without the operator's overrides.

    Detection runs once, using the lower limit and the longer window of the two configurations.
    Each resulting violation is then evaluated against both.
    """
    rule_columns = ("speed_limit", "next_limit", "window_seconds")
    camera_rules = base_road.cameras.select(
        "*", struct(*rule_columns).alias("old")
    ).join(
        overridden_road.cameras.select("camera_id", struct(*rule_columns).alias("new")),
        "camera_id",
    )
    strictest = Road(
        camera_rules.withColumns(
            {
                "speed_limit": least("old.speed_limit", "new.speed_limit"),
                "next_limit": least("old.next_limit", "new.next_limit"),
                "window_seconds": greatest("old.window_seconds", "new.window_seconds"),
            }
        )
    )

    def violates(rules: Column) -> Column:
        speed = col("speed_reading")
        in_window = (
            seconds_between("timestamp_start", "timestamp_end")
            <= rules["window_seconds"]
        )
        return when(
            col("violation_type") == AVERAGE, in_window & (speed > rules["next_limit"])
        ).otherwise(speed > rules["speed_limit"])

    violates_base = violates(col("old"))
    violates_override = violates(col("new"))
    counts = (
        strictest.attach(
            detect_all_violations(valid_df, strictest),
            "old",
            "new",
            on="camera_id_start",
        )
        .groupBy(col("camera_id_end").alias("camera_id"), "violation_type")
        .agg(
            count_if(violates_base).alias("base_count"),
            count_if(violates_override).alias("override_count"),
            count_if(violates_override & ~violates_base).alias("added_count"),
            count_if(violates_base & ~violates_override).alias("removed_count"),
        )
    )
    violation_types = explode(lit([INSTANTANEOUS, AVERAGE])).alias("violation_type")
    return (
        base_road.cameras.select("camera_id", violation_types)
        .join(counts, ["camera_id", "violation_type"], "left")
        .fillna(0)
    )
