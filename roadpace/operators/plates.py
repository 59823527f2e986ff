"""Detect cloned and misread plates, and recover unread ones."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from roadpace.functions.clock import (
    MICROS_PER_SECOND,
    MICROSECOND,
    MINUTE,
    SECONDS_PER_HOUR,
    seconds_between,
    shift_time,
    time_bucket_index,
    explode_time_buckets,
)
from roadpace.functions.geo import haversine_km
from roadpace.operators.road import Road
from roadpace.operators.traffic import with_next_sighting
from roadpace.operators.validation import (
    deduplicate_sightings,
    identified,
    get_sightings_with_max_speed,
)
from roadpace.schemas import UNREAD_PLATE
from roadpace.sources.scratch import materialize

# Standard deviations of the arrival time and speed predicted from a neighbouring camera.
_TRAVEL_TIME_RELATIVE_STDDEV = 0.04
_CLOCK_STDDEV_SECONDS = 0.5
_SPEED_RELATIVE_STDDEV = 0.05
# Reject candidates whose arrival time is off by more than this many standard deviations.
_TOLERANCE_STDDEVS = 3
# Baseline likelihood that no candidate matches, included when normalising the confidence.
_UNKNOWN_VEHICLE_LIKELIHOOD = 0.05
# A sighting within this interval of the predicted arrival counts as the same passage.
_SAME_PASSAGE_WINDOW = 5 * MINUTE
# Bucket width equals the narrowest arrival tolerance range, so the join yields few false matches.
_ARRIVAL_SLOT_INTERVAL = timedelta(
    seconds=2 * _TOLERANCE_STDDEVS * _CLOCK_STDDEV_SECONDS
)
# Predictions clamp speed readings to at least this fraction of the speed limit.
_MIN_SPEED_RATIO = 0.05


def cloned_plate_suspects(
    valid_detections: DataFrame, road: Road, top_speed: float = 300
) -> DataFrame:
    """Return consecutive sightings of a plate that imply a speed above ``top_speed``."""
    # No two cameras are further apart than the road length, which bounds the time gap to search.
    road_km = road.segments.agg(zeroifnull(F.sum("distance_km"))).first()[0]
    max_gap = timedelta(hours=road_km / top_speed, seconds=1)

    def with_coordinates(df: DataFrame, side: str) -> DataFrame:
        renames = {name: f"{name}_{side}" for name in ("latitude", "longitude")}
        return road.attach(df, *renames, on=f"camera_id_{side}").withColumnsRenamed(
            renames
        )

    pairs = with_next_sighting(
        deduplicate_sightings(identified(valid_detections)), max_gap
    )
    pairs = pairs.withColumnsRenamed(
        {"camera_id": "camera_id_from", "event_time": "time_from"}
    )
    distance = haversine_km(
        "latitude_from", "longitude_from", "latitude_to", "longitude_to"
    )
    scaled_distance = col("distance_km") * SECONDS_PER_HOUR
    return (
        with_coordinates(with_coordinates(pairs, "from"), "to")
        .select(
            *pairs.columns,
            distance.alias("distance_km"),
            seconds_between("time_from", "time_to").alias("gap_seconds"),
        )
        .filter(scaled_distance > top_speed * col("gap_seconds"))
        .withColumn("implied_speed", try_divide(scaled_distance, "gap_seconds"))
    )


def find_misread_plate_candidates(
    valid_detections: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Match each detected but unregistered plate to the registered plates at edit distance 1.

    Two such plates become equal when at most one character is deleted from each, so these
    deletion variants serve as blocking keys: only plates that share one are compared.
    """
    # Key long plates by digest to avoid copying the full string into every per-character row.
    plate = col("car_plate")
    plate_id = when(length(plate) < 64, plate).otherwise(sha2(plate, 256))
    registered = registrations.select("car_plate").dropna().distinct()
    unregistered = materialize(
        deduplicate_sightings(identified(valid_detections))
        .groupBy("car_plate")
        .agg(count("*").alias("sighting_count"))
        .join(registered, "car_plate", "left_anti")
        .select(plate_id.alias("read_id"), plate.alias("read_plate"), "sighting_count"),
        "unregistered-plates",
    )
    registered = registered.select(
        plate_id.alias("registered_id"), plate.alias("registered_plate")
    )
    # Prevent a broadcast join: Spark's size estimate ignores the many variants per plate.
    return (
        _hash_deletion_variants(unregistered, "read_id", "read_plate")
        .hint("merge")
        .join(
            _hash_deletion_variants(registered, "registered_id", "registered_plate"),
            "variant",
        )
        .select("read_id", "registered_id")
        .distinct()
        .join(registered, "registered_id")
        .join(unregistered, "read_id")
        .filter(levenshtein("read_plate", "registered_plate", threshold=1) == 1)
        .select("read_plate", "registered_plate", "sighting_count")
        .withColumn(
            "candidate_count", count("*").over(Window.partitionBy("read_plate"))
        )
    )


def _hash_deletion_variants(
    plates: DataFrame, id_col: str, plate_col: str
) -> DataFrame:
    """Hash each full plate and each of its single-character deletion variants.

    A string's hash is the XOR of its (position, character) hashes. Every variant is derived from
    two running XORs, so the cost is linear in the plate's length.
    """
    full_window = (
        Window.partitionBy(id_col)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    char_hash = xxhash64("at", "character")
    shifted_hash = xxhash64(col("at") - 1, "character")
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    full_hash = when(col("at") == 0, bit_xor(char_hash).over(full_window))
    return (
        plates.select(id_col, posexplode(split(plate_col, "")).alias("at", "character"))
        .select(
            id_col,
            array(full_hash, prefix_hash.bitwiseXOR(suffix_hash)).alias("variants"),
        )
        .select(id_col, explode("variants").alias("variant"))
        .dropna()
        .distinct()
    )


def recover_unread_plates(valid_detections: DataFrame, road: Road) -> DataFrame:
    """Propose the most likely plate for each sighting whose plate was not read.

    A candidate was seen at a neighbouring camera and predicted to pass this one at about that time,
    but was not seen here. Each neighbour contributes a likelihood based on the time and speed
    errors. ``confidence`` is the best candidate's share of the total likelihood. The proposal is
    null if there are no candidates.
    """
    sightings = materialize(get_sightings_with_max_speed(valid_detections), "sightings")
    unread = sightings.filter(col("car_plate") == UNREAD_PLATE).drop("car_plate")

    tolerance_micros = col("spread_seconds") * (_TOLERANCE_STDDEVS * MICROS_PER_SECOND)
    earliest, latest = (
        shift_time("due_at", MICROSECOND, sign * tolerance_micros) for sign in (-1, 1)
    )
    predictions = _predict_missed_passages(identified(sightings), road).withColumn(
        "slot", explode_time_buckets(earliest, latest, _ARRIVAL_SLOT_INTERVAL)
    )

    time_error = seconds_between("due_at", "event_time") / col("spread_seconds")
    speed_error = (col("speed_reading") / col("due_speed") - 1) / _SPEED_RELATIVE_STDDEV
    speed_error = least(coalesce(F.abs(speed_error), lit(1.0)), lit(_TOLERANCE_STDDEVS))
    likelihood = exp(-(time_error**2 + speed_error**2) / 2)
    best_candidate = F.max(struct("evidence", "car_plate"))
    total_likelihood = F.sum("evidence") + _UNKNOWN_VEHICLE_LIKELIHOOD
    proposals = (
        unread.withColumn(
            "slot", time_bucket_index("event_time", _ARRIVAL_SLOT_INTERVAL)
        )
        .join(predictions, ["camera_id", "slot"])
        .filter(F.abs(time_error) <= _TOLERANCE_STDDEVS)
        .groupBy("camera_id", "event_time", "car_plate")
        .agg(F.sum(likelihood).alias("evidence"))
        .groupBy("camera_id", "event_time")
        .agg(
            best_candidate["car_plate"].alias("proposed_plate"),
            (best_candidate["evidence"] / total_likelihood).alias("confidence"),
            count("*").alias("candidate_count"),
        )
    )
    return unread.join(proposals, ["camera_id", "event_time"], "left").fillna(
        0, ["candidate_count"]
    )


def _predict_missed_passages(sightings: DataFrame, road: Road) -> DataFrame:
    """Predict each vehicle's arrival time and speed at neighbouring cameras that did not see it.

    Assumes that vehicles keep a constant ratio of speed to speed limit.
    """

    def get_neighbours(
        source_col: str, target_col: str, limit_cols: tuple[str, str], direction: int
    ) -> DataFrame:
        source_limit, target_limit = map(col, limit_cols)
        seconds_at_limit = col("distance_km") / col("speed_limit") * SECONDS_PER_HOUR
        return road.segments.select(
            col(source_col).alias("camera_id"),
            col(target_col).alias("neighbour"),
            (direction * seconds_at_limit * source_limit).alias("seconds_times_speed"),
            (target_limit / source_limit).alias("speed_factor"),
            (_MIN_SPEED_RATIO * source_limit).alias("slowest_speed"),
        )

    downstream = get_neighbours(
        "camera_id_start", "camera_id_end", ("start_limit", "speed_limit"), 1
    )
    upstream = get_neighbours(
        "camera_id_end", "camera_id_start", ("speed_limit", "start_limit"), -1
    )
    speed = greatest("speed_reading", "slowest_speed")
    offset_seconds = col("seconds_times_speed") / speed
    predictions = (
        sightings.join(road.broadcast(downstream.unionByName(upstream)), "camera_id")
        .dropna(subset="speed_reading")
        .select(
            "car_plate",
            col("neighbour").alias("camera_id"),
            shift_time(
                "event_time", MICROSECOND, offset_seconds * MICROS_PER_SECOND
            ).alias("due_at"),
            (
                F.abs(offset_seconds) * _TRAVEL_TIME_RELATIVE_STDDEV
                + _CLOCK_STDDEV_SECONDS
            ).alias("spread_seconds"),
            (speed * col("speed_factor")).alias("due_speed"),
        )
    )
    sighting_windows = sightings.select(
        col("car_plate").alias("seen_plate"),
        col("camera_id").alias("seen_by"),
        shift_time("event_time", -_SAME_PASSAGE_WINDOW).alias("seen_from"),
        shift_time("event_time", _SAME_PASSAGE_WINDOW).alias("seen_until"),
    ).withColumn(
        "slot",
        explode_time_buckets("seen_from", "seen_until", 4 * _SAME_PASSAGE_WINDOW),
    )
    join_conditions = [
        col("car_plate") == col("seen_plate"),
        col("camera_id") == col("seen_by"),
        time_bucket_index("due_at", 4 * _SAME_PASSAGE_WINDOW) == col("slot"),
        col("due_at").between(col("seen_from"), col("seen_until")),
    ]
    return predictions.join(sighting_windows, join_conditions, "left_anti")
