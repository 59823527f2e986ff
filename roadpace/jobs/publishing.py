"""Publish camera files to the feed and quarantine unusable rows and messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from roadpace.operators.envelopes import (
    decode_envelopes,
    flatten_events,
    pack_envelopes,
    split_by_batch_id,
    unusable_messages,
)
from roadpace.sources.csv_files import read_camera_events
from roadpace.sources.feed import Feed
from roadpace.sources.location import Location, Place
from roadpace.sources.tables import cached_on_disk, write_table


def publish_camera_files(
    spark: SparkSession,
    event_files: str | Mapping[int, str],
    feed: Feed,
    output: Place,
    target_events: int | None = None,
    single_line: bool = False,
) -> None:
    """Publish each camera's batches to its topic, reading the files only once.

    Rows without a valid batch id are quarantined in ``unbatched_rows`` under ``output``. Rerunning
    redelivers the messages but does not create duplicate violations.
    """
    with cached_on_disk(
        read_camera_events(spark, event_files, single_line)
    ) as camera_events:
        batched_df, unbatched_df = split_by_batch_id(camera_events)
        write_table(unbatched_df, Location.of(output) / "unbatched_rows")
        feed.publish(pack_envelopes(batched_df, target_events=target_events))


def extract_published_events(messages: DataFrame) -> DataFrame:
    """Return raw event fields and envelope headers for reconciliation with the source files."""
    envelopes = decode_envelopes(messages)
    return flatten_events(
        envelopes.withColumn("batch_size", size("events").cast("long"))
    ).select(
        "topic",
        "batch_id",
        "camera_id",
        "producer_id",
        "batch_size",
        "event_id",
        "car_plate",
        col("timestamp").alias("event_time"),
        "speed_reading",
    )


def quarantine_unusable_messages(messages: DataFrame, output: Place) -> DataFrame:
    """Write messages that yield no detections to ``unusable_messages``, and return them."""
    return write_table(
        unusable_messages(messages), Location.of(output) / "unusable_messages"
    )
