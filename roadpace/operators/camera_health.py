"""Camera health metrics: data quality, outages and capture rates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from roadpace.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    seconds_between,
    time_bucket_index,
    explode_time_buckets,
    utc_date,
)
from roadpace.operators.lookup import broadcast_if_small
from roadpace.operators.ordered import with_lookback
from roadpace.operators.road import Road
from roadpace.operators.validation import (
    INVALID_REASONS,
    deduplicate_sightings,
    identified,
)
from roadpace.schemas import UNREAD_PLATE
from roadpace.sources.scratch import materialize

# Position of a sighting relative to the camera being rated. Timestamp ties sort in this order,
# so a transit's window includes a simultaneous sighting at the camera but not one downstream.
_HERE, _UPSTREAM, _DOWNSTREAM = range(3)


def compute_data_quality(tagged: DataFrame) -> DataFrame:
    """Count rejects by reason, unread plates, null speeds and duplicate IDs per camera and date."""
    reason = col("invalid_reason")
    is_valid = reason.isNull()
    return tagged.groupBy("camera_id", utc_date("event_time").alias("event_date")).agg(
        count("*").alias("row_count"),
        count_if(is_valid).alias("valid_count"),
        *(count_if(reason == name).alias(name) for name in INVALID_REASONS),
        count_if(is_valid & (col("car_plate") == UNREAD_PLATE)).alias("unread_plates"),
        count_if(is_valid & col("speed_reading").isNull()).alias("missing_speeds"),
        (count("event_id") - count_distinct("event_id")).alias("repeated_ids"),
    )


def silences(valid: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find gaps between a camera's consecutive events that exceed ``gap_threshold``.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    events need sorting, regardless of the camera's event volume.
    """
    buckets = valid.groupBy(
        "camera_id", time_bucket_index("event_time", gap_threshold)
    ).agg(F.min("event_time").alias("silent_until"), F.max("event_time").alias("last"))
    previous_event_time = lag("last").over(
        Window.partitionBy("camera_id").orderBy("last")
    )
    return (
        buckets.select(
            "camera_id", previous_event_time.alias("silent_from"), "silent_until"
        )
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("silent_seconds") > gap_threshold.total_seconds())
    )


def find_outages(
    valid: DataFrame, road: Road, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find camera reporting gaps and count the sightings at adjacent cameras during each."""
    gaps = materialize(silences(valid, gap_threshold), "silences")
    gap_neighbours = (
        road.attach(gaps, "previous_camera", "next_camera")
        .withColumn("neighbour", explode(array("previous_camera", "next_camera")))
        .withColumn("day", explode_time_buckets("silent_from", "silent_until", DAY))
    )
    traffic = valid.select(
        col("camera_id").alias("neighbour"),
        time_bucket_index("event_time", DAY).alias("day"),
        "car_plate",
        "event_time",
    )
    event_time = col("event_time")
    neighbour_counts = (
        traffic.join(broadcast_if_small(gap_neighbours), ["neighbour", "day"])
        .filter((event_time > col("silent_from")) & (event_time < col("silent_until")))
        .groupBy("camera_id", "silent_from")
        .agg(
            count_distinct("car_plate", "neighbour", event_time).alias(
                "neighbour_sightings"
            )
        )
    )
    return gaps.join(neighbour_counts, ["camera_id", "silent_from"], "left").fillna(0)


def compute_capture_rates(
    valid: DataFrame, road: Road, max_transit_time: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute each camera's capture rate among vehicles seen both upstream and downstream of it."""

    def build_role(rated_camera: str, side: int) -> Column:
        return struct(col(rated_camera).alias("rated_camera"), lit(side).alias("side"))

    def get_next_sightings(window: WindowSpec) -> dict[str, Column]:
        def get_next_time(side: int) -> Column:
            return F.min(when(col("side") == side, col("event_time"))).over(window)

        return {
            "next_here": get_next_time(_HERE),
            "next_downstream": get_next_time(_DOWNSTREAM),
        }

    roles = array(
        build_role("camera_id", _HERE),
        build_role("next_camera", _UPSTREAM),
        build_role("previous_camera", _DOWNSTREAM),
    )
    sightings = (
        road.attach(
            deduplicate_sightings(identified(valid)), "previous_camera", "next_camera"
        )
        .select("car_plate", "event_time", inline(roles))
        .dropna()
    )
    linked = with_lookback(
        sightings,
        ["car_plate", "rated_camera"],
        -unix_micros("event_time"),
        to_micros(max_transit_time),
        get_next_sightings,
        ties=["side"],
    )
    within_max_transit = (
        seconds_between("event_time", "next_downstream")
        <= max_transit_time.total_seconds()
    )
    counts = (
        linked.filter((col("side") == _UPSTREAM) & within_max_transit)
        .groupBy(col("rated_camera").alias("camera_id"))
        .agg(
            count("*").alias("transit_count"),
            count_if(col("next_here") <= col("next_downstream")).alias(
                "captured_count"
            ),
        )
    )
    return (
        road.cameras.dropna(subset=["previous_camera", "next_camera"])
        .select("camera_id")
        .join(counts, "camera_id", "left")
        .fillna(0)
        .withColumn("capture_rate", try_divide("captured_count", "transit_count"))
    )
