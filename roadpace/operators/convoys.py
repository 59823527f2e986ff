"""Detect vehicles that travel together, e.g. when racing or escorting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from roadpace.functions.clock import (
    seconds_between,
    shift_time,
    time_bucket_index,
    explode_time_buckets,
)
from roadpace.operators.validation import deduplicate_sightings, identified
from roadpace.sources.scratch import materialize

_CAMERA_BUCKET_KEYS = ["camera_id", "slot"]
# In multiples of the maximum gap, so a third of the sightings are copied to the previous bucket.
_BUCKET_LENGTH = 3


def find_convoy_pairs(
    valid: DataFrame,
    max_gap: timedelta = timedelta(seconds=2),
    min_cameras: int = 3,
    crowd_size: int = 200,
) -> DataFrame:
    """Find plate pairs that passed at least ``min_cameras`` cameras at most ``max_gap`` apart.

    Sightings are self-joined on camera and a time bucket of a few seconds. A stuck clock can still
    put all of a camera's traffic into one bucket, so buckets larger than ``crowd_size`` use a
    skew-aware join. The threshold only selects the join strategy; the result is exact either way.
    """
    sightings = materialize(deduplicate_sightings(identified(valid)), "sightings")
    bucketed = _assign_time_slots(
        _filter_by_min_cameras(sightings, min_cameras), max_gap
    )
    bucket_sizes = bucketed.groupBy(*_CAMERA_BUCKET_KEYS).count()
    skewed_keys = materialize(
        bucket_sizes.filter(col("count") > crowd_size).drop("count"), "crowds"
    )
    if skewed_keys.isEmpty():
        encounters = _find_encounters(bucketed, max_gap)
    else:
        encounters = _find_encounters_with_skew(
            bucketed, skewed_keys, max_gap, min_cameras
        )

    pair_keys = {
        "plate_a": least("leader", "follower"),
        "plate_b": greatest("leader", "follower"),
    }
    per_camera = (
        encounters.withColumns(pair_keys)
        .groupBy(*pair_keys, "camera_id")
        .agg(
            count("*").alias("met"),
            F.min("led_at").alias("first"),
            F.max("led_at").alias("last"),
        )
    )
    return (
        per_camera.groupBy(*pair_keys)
        .agg(
            count("*").alias("camera_count"),
            F.sum("met").alias("encounter_count"),
            F.min("first").alias("first_encounter"),
            F.max("last").alias("last_encounter"),
        )
        .filter(col("camera_count") >= min_cameras)
    )


def _assign_time_slots(sightings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign each sighting to its time bucket, and to the previous one if it could match there."""
    buckets = explode_time_buckets(
        shift_time("event_time", -max_gap), "event_time", _BUCKET_LENGTH * max_gap
    )
    return sightings.withColumn("slot", buckets)


def _filter_by_min_cameras(sightings: DataFrame, min_cameras: int) -> DataFrame:
    """Keep sightings of plates that appear at ``min_cameras`` or more cameras in the input."""
    camera_counts = sightings.groupBy("car_plate").agg(
        count_distinct("camera_id").alias("cameras")
    )
    plates = materialize(
        camera_counts.filter(col("cameras") >= min_cameras), "widely-seen"
    )
    return sightings.join(plates, "car_plate", "left_semi")


def _find_encounters(
    bucketed: DataFrame, max_gap: timedelta, pairs: DataFrame | None = None
) -> DataFrame:
    """Return each encounter once, matched in the bucket of its earlier sighting.

    If ``pairs`` is given, only those plate pairs are considered.
    """
    event_bucket = time_bucket_index("event_time", _BUCKET_LENGTH * max_gap)
    leaders = bucketed.filter(col("slot") == event_bucket).select(
        *_CAMERA_BUCKET_KEYS,
        col("car_plate").alias("leader"),
        col("event_time").alias("led_at")
    )
    followers = bucketed.select(
        *_CAMERA_BUCKET_KEYS,
        col("car_plate").alias("follower"),
        col("event_time").alias("followed_at")
    )
    if pairs is None:
        # Fan-out is high, so force a sort-merge join to partition by bucket even on small inputs.
        joined = leaders.join(followers.hint("merge"), _CAMERA_BUCKET_KEYS)
    else:
        joined = leaders.join(pairs, "leader").join(
            followers, [*_CAMERA_BUCKET_KEYS, "follower"]
        )
    gap = seconds_between("led_at", "followed_at")
    is_ordered = (gap > 0) | ((gap == 0) & (col("leader") < col("follower")))
    return joined.filter(
        is_ordered
        & (gap <= max_gap.total_seconds())
        & (col("leader") != col("follower"))
    ).select("camera_id", "leader", "led_at", "follower", "followed_at")


def _find_encounters_with_skew(
    bucketed: DataFrame, skewed_keys: DataFrame, max_gap: timedelta, min_cameras: int
) -> DataFrame:
    """Find all encounters of pairs that can reach ``min_cameras``, pruning skewed buckets.

    Such a pair either has an encounter outside the skewed buckets, and can then be looked up in
    them by plate, or both its plates appear in skewed buckets at ``min_cameras`` or more cameras.
    """
    skewed = materialize(
        bucketed.join(skewed_keys, _CAMERA_BUCKET_KEYS, "left_semi"), "crowded"
    )
    candidates = bucketed.join(
        skewed_keys, _CAMERA_BUCKET_KEYS, "left_anti"
    ).unionByName(_filter_by_min_cameras(skewed, min_cameras))
    encounters = materialize(_find_encounters(candidates, max_gap), "encounters")
    known_pairs = encounters.select("leader", "follower").union(
        encounters.select("follower", "leader")
    )
    return encounters.unionByName(
        _find_encounters(skewed, max_gap, known_pairs.distinct())
    ).distinct()
