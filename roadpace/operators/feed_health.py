"""Feed health checks: missing batches, late events and violations missed due to late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_subtract

from roadpace.functions.clock import MINUTE, seconds_between, time_bucket_index
from roadpace.operators.detection import (
    detect_average_speed_violations,
    normalize_average,
)
from roadpace.operators.envelopes import ARRIVAL_ORDER, decode_envelopes
from roadpace.operators.ordered import (
    counter_block_id,
    max_before,
    with_running_aggregates,
)
from roadpace.operators.road import Road
from roadpace.schemas import SIGHTING_SCHEMA
from roadpace.sources.scratch import materialize

_ARRIVAL_BLOCK_INTERVAL = 10 * MINUTE
_LATENESS_THRESHOLDS_MINUTES = (1, 5, 60)


def find_batch_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing batch ids between received batches, per topic."""
    batches = decode_envelopes(messages).select("topic", "batch_id").distinct()
    received = materialize(batches, "arrived-batches").dropna()
    with_previous = with_running_aggregates(
        received,
        ["topic"],
        ["batch_id"],
        counter_block_id("batch_id"),
        previous=max_before("batch_id"),
    )
    first_missing = col("previous") + 1
    last_missing = col("batch_id") - 1
    return with_previous.filter(first_missing < col("batch_id")).select(
        "topic",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        try_subtract(last_missing, "previous").alias("missing_count"),
    )


def _with_lateness(events: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Add ``lateness``: seconds behind the maximum event time previously seen on the topic."""
    # Materialize because the running maximum reads its input twice and decoding is expensive.
    events = materialize(
        events.select("topic", *ARRIVAL_ORDER, *SIGHTING_SCHEMA.names), "feed-events"
    )
    block_id = time_bucket_index("received_at", _ARRIVAL_BLOCK_INTERVAL)
    lateness = greatest(seconds_between("event_time", "newest"), lit(0.0))
    with_max_time = with_running_aggregates(
        events, ["topic"], order_by, block_id, newest=max_before("event_time")
    )
    return with_max_time.withColumn("lateness", lateness)


def compute_lateness_profile(valid_df: DataFrame) -> DataFrame:
    """Summarize late event counts and maximum lateness per topic, relative to earlier messages."""
    # Sort by event time within a message so its events are not late relative to each other.
    events = _with_lateness(valid_df, ("received_at", "message_id", "event_time"))
    lateness = col("lateness")
    return events.groupBy("topic").agg(
        count("*").alias("event_count"),
        count_if(lateness > 0).alias("out_of_order"),
        *(
            count_if(lateness >= 60 * minutes).alias(f"late_{minutes}m")
            for minutes in _LATENESS_THRESHOLDS_MINUTES
        ),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def find_late_violations(
    valid_df: DataFrame, road: Road, allowed_lateness: timedelta
) -> DataFrame:
    """Return average-speed violations whose start or end sighting never arrived on time.

    These are the only violations a streaming job with ``allowed_lateness`` could have missed.
    """
    sightings = (
        _with_lateness(valid_df, ARRIVAL_ORDER)
        .groupBy(*SIGHTING_SCHEMA.names)
        .agg(F.min("lateness").alias("lateness"))
    )
    max_lateness = greatest("lateness_start", "lateness_end")
    violations = detect_average_speed_violations(sightings, road)
    return normalize_average(
        violations.filter(max_lateness >= allowed_lateness.total_seconds())
    )
