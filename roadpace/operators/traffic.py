"""Analyses of all traffic, speeding or not: journeys, travel times, compliance and congestion."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    lag,
    size,
    struct,
    unix_micros,
)

from roadpace.functions.clock import (
    HOUR,
    MINUTE,
    SECONDS_PER_HOUR,
    bucket_end,
    floor_time,
    to_micros,
    seconds_between,
    shift_time,
    time_bucket_index,
    utc_date,
)
from roadpace.operators.ordered import with_lookback
from roadpace.operators.percentiles import compute_exact_percentiles
from roadpace.operators.road import Road
from roadpace.operators.validation import (
    deduplicate_readings,
    deduplicate_sightings,
    identified,
)
from roadpace.schemas import SIGHTING_SCHEMA
from roadpace.sources.scratch import materialize

# Session gap: a longer gap between a vehicle's sightings starts a new journey.
MAX_JOURNEY_GAP = 30 * MINUTE


def _endpoint_struct(time_col: str, camera_col: str) -> Column:
    return struct(col(time_col).alias("time"), col(camera_col).alias("camera_id"))


def _journey_endpoint_aggregates(first: Column, last: Column) -> list[Column]:
    return [
        F.min(first)["time"].alias("journey_start"),
        F.max(last)["time"].alias("journey_end"),
        F.min(first)["camera_id"].alias("entry_camera"),
        F.max(last)["camera_id"].alias("exit_camera"),
    ]


def build_partial_journeys(
    sightings: DataFrame, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Pre-aggregate distinct sightings into one partial journey per plate and time bucket.

    Buckets are ``max_gap`` wide, so a plate's sightings within a bucket always belong to the same
    journey. Each plate yields at most one row per bucket, regardless of how often it is seen.
    """
    endpoint = _endpoint_struct("event_time", "camera_id")
    return (
        sightings.groupBy(
            "car_plate", time_bucket_index("event_time", max_gap).alias("slot")
        )
        .agg(
            *_journey_endpoint_aggregates(endpoint, endpoint),
            count("*").alias("sighting_count"),
            *aggs,
        )
        .drop("slot")
    )


def merge_partial_journeys(
    partial_journeys: DataFrame, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge each plate's partial journeys that overlap or are at most ``max_gap`` apart."""
    plate_window = Window.partitionBy("car_plate").orderBy(
        "journey_start", "entry_camera"
    )
    previous_end = F.max("journey_end").over(
        plate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_journey = (
        seconds_between(previous_end, "journey_start") > max_gap.total_seconds()
    )
    first = _endpoint_struct("journey_start", "entry_camera")
    last = _endpoint_struct("journey_end", "exit_camera")
    return (
        partial_journeys.withColumn("sets_out", is_new_journey)
        .withColumn("journey", count_if("sets_out").over(plate_window))
        .groupBy("car_plate", "journey")
        .agg(
            *_journey_endpoint_aggregates(first, last),
            F.sum("sighting_count").alias("sighting_count"),
            *aggs,
        )
        .drop("journey")
    )


def vehicle_journeys(
    valid_df: DataFrame, road: Road, max_gap: timedelta = MAX_JOURNEY_GAP
) -> DataFrame:
    """Sessionize sightings into journeys with distinct camera count, max speed and ``sped`` flag."""
    sightings = (
        road.attach(identified(valid_df), "speed_limit")
        .groupBy(*SIGHTING_SCHEMA.names)
        .agg(
            F.max("speed_reading").alias("max_speed"),
            bool_or(col("speed_reading") > col("speed_limit")).alias("sped"),
        )
    )
    speed_aggs = [F.max("max_speed").alias("max_speed"), bool_or("sped").alias("sped")]
    partial_journeys = build_partial_journeys(
        sightings, max_gap, collect_set("camera_id").alias("cameras"), *speed_aggs
    )
    camera_count = size(array_distinct(flatten(collect_list("cameras"))))
    return merge_partial_journeys(
        partial_journeys,
        max_gap,
        camera_count.cast("long").alias("camera_count"),
        *speed_aggs,
    )


def origin_destination_matrix(journeys: DataFrame) -> DataFrame:
    """Compute journey, plate and speeding counts and median duration per entry and exit camera."""
    route_keys = ["entry_camera", "exit_camera"]
    seconds = seconds_between("journey_start", "journey_end").alias("seconds")
    durations = materialize(
        journeys.select(*route_keys, "car_plate", "sped", seconds), "journeys"
    )
    medians = compute_exact_percentiles(
        durations, route_keys, "seconds", {"median_seconds": 0.5}
    )
    return (
        durations.groupBy(*route_keys)
        .agg(
            count("*").alias("journey_count"),
            count_distinct("car_plate").alias("plate_count"),
            count_if("sped").alias("speeding_journeys"),
        )
        .join(medians.drop("value_count"), route_keys)
    )


def with_next_sighting(sightings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Add the camera and time of the plate's next sighting to each distinct sighting.

    Rows with no next sighting within ``max_gap`` are dropped.
    """

    def next_sighting_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "camera_id_to": lag("camera_id").over(window),
            "time_to": lag("event_time").over(window),
        }

    reverse_time = -unix_micros("event_time")
    return with_lookback(
        sightings,
        ["car_plate"],
        reverse_time,
        to_micros(max_gap),
        next_sighting_columns,
        ties=[desc("camera_id")],
    ).filter(seconds_between("event_time", "time_to") <= max_gap.total_seconds())


def build_travel_legs(
    sightings: DataFrame, road: Road, max_gap: timedelta = MAX_JOURNEY_GAP
) -> DataFrame:
    """Return distinct sightings whose plate is next seen at the next camera, with travel time."""
    transitions = road.attach(
        with_next_sighting(sightings, max_gap), "next_camera", "distance_km"
    )
    seconds = seconds_between("event_time", "time_to")
    return transitions.filter(
        (col("camera_id_to") == col("next_camera")) & (seconds > 0)
    ).select(*sightings.columns, "next_camera", "distance_km", seconds.alias("seconds"))


def compute_segment_travel_times(valid_df: DataFrame, road: Road) -> DataFrame:
    """Compute the median and 95th-percentile travel time per segment and hour."""
    legs = build_travel_legs(
        deduplicate_sightings(identified(valid_df)), road
    ).withColumn("hour_start", floor_time("event_time", HOUR))
    levels = {"median_seconds": 0.5, "p95_seconds": 0.95}
    hourly_percentiles = compute_exact_percentiles(
        legs, ["camera_id", "hour_start"], "seconds", levels
    )
    return road.attach(hourly_percentiles, "next_camera", "distance_km").select(
        col("camera_id").alias("camera_id_start"),
        "hour_start",
        col("next_camera").alias("camera_id_end"),
        col("value_count").alias("leg_count"),
        *levels,
        (col("distance_km") * SECONDS_PER_HOUR / col("median_seconds")).alias(
            "typical_speed"
        ),
    )


def compute_speed_compliance(valid_df: DataFrame, road: Road) -> DataFrame:
    """Compute speeding counts and share, plus mean and p85 speed, per camera and date."""
    group_keys = ["camera_id", "event_date"]
    readings = deduplicate_readings(valid_df).withColumn(
        "event_date", utc_date("event_time")
    )
    speed = col("speed_reading")
    limit = col("speed_limit")
    p85_speeds = compute_exact_percentiles(
        readings, group_keys, "speed_reading", {"p85_speed": 0.85}
    )
    return (
        road.attach(readings, "speed_limit")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("reading_count"),
            count_if(speed > limit).alias("speeding_count"),
            count_if(speed > limit + 20).alias("over_20_count"),
            (count_if(speed > limit) / count("*")).alias("speeding_share"),
            avg(speed).alias("avg_speed"),
        )
        .join(p85_speeds.drop("value_count"), group_keys)
    )


def congestion_episodes(
    valid_df: DataFrame,
    road: Road,
    interval: timedelta = 10 * MINUTE,
    min_readings: int = 3,
) -> DataFrame:
    """Find runs of consecutive buckets where most of a camera's readings are below half its limit."""
    is_slow = col("speed_reading") < col("speed_limit") / 2
    congested_buckets = (
        road.attach(deduplicate_readings(valid_df), "speed_limit")
        .groupBy("camera_id", bucket_end("event_time", interval).alias("bucket_end"))
        .agg(
            count("*").alias("readings"),
            count_if(is_slow).alias("slow"),
            F.sum("speed_reading").alias("speed_sum"),
        )
        .filter((col("readings") >= min_readings) & (2 * col("slow") > col("readings")))
    )
    # Gaps and islands: bucket index minus row number is constant across consecutive buckets.
    row_number = F.row_number().over(
        Window.partitionBy("camera_id").orderBy("bucket_end")
    )
    return (
        congested_buckets.withColumn(
            "run", time_bucket_index("bucket_end", interval) - row_number
        )
        .groupBy("camera_id", "run")
        .agg(
            shift_time(F.min("bucket_end"), -interval).alias("episode_start"),
            F.max("bucket_end").alias("episode_end"),
            count("*").alias("bucket_count"),
            F.sum("readings").alias("reading_count"),
            (F.sum("speed_sum") / F.sum("readings")).alias("avg_speed"),
        )
        .drop("run")
    )
