"""Streaming ingestion jobs that log latency, quarantine rejects and archive valid events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from roadpace.functions.clock import utc_date
from roadpace.operators.envelopes import ARRIVAL_ORDER, to_detections
from roadpace.operators.road import Road
from roadpace.operators.telemetry import compute_event_latency
from roadpace.operators.validation import (
    EVENT_KEY,
    split_valid_invalid,
    valid_detections,
    with_event_key,
)
from roadpace.schemas import (
    DATE,
    DOUBLE,
    LATENCY_SCHEMA,
    LONG,
    READING_SCHEMA,
    REJECT_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
)
from roadpace.sources.location import Place
from roadpace.sources.quarantine import Quarantine
from roadpace.streaming.runner import StreamingJob
from roadpace.streaming.sinks import BatchLog

ARCHIVED_EVENT_SCHEMA = struct(
    event_id=STRING,
    camera_id=LONG,
    car_plate=STRING,
    event_time=TIMESTAMP,
    speed_reading=DOUBLE,
    received_at=TIMESTAMP,
    event_date=DATE,
)


def deduplicate_by_arrival(
    events_df: DataFrame, fallback_key_cols: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Emit ``output_cols`` once per event ID, from its first arrival. Streams require update mode.

    Events without an ID are keyed by ``fallback_key_cols``. Duplicates can arrive at any time with
    any timestamp, so keys never expire. They are kept in Spark's state store, where a micro-batch
    looks up only its own keys. ``dropDuplicates`` is unsuitable because it keeps an arbitrary
    duplicate within a micro-batch.
    """
    batch_time = current_timestamp().alias("batch_time")
    arrival_struct = F.struct(
        "batch_time", *dict.fromkeys([*ARRIVAL_ORDER, *output_cols])
    )
    return (
        with_event_key(events_df.select("*", batch_time), fallback_key_cols)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min(arrival_struct).alias("first"),
            F.max("batch_time").alias("latest_batch_time"),
        )
        .filter(col("first.batch_time") == col("latest_batch_time"))
        .select(*(f"first.{name}" for name in output_cols))
    )


class LatencyJob(StreamingJob):
    """Logs the latency of every event, valid or not, from its send time to ``clock``."""

    name = "latency"

    def __init__(self, spark: SparkSession, output: Place, clock: Column | None = None):
        super().__init__(output)
        self.clock = clock
        self.log = BatchLog(spark, self.folder, LATENCY_SCHEMA)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return compute_event_latency(to_detections(source_df), self.clock)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.log.read()


class QuarantineJob(StreamingJob):
    """Quarantines rejected events with their reason, keeping the first arrival per event ID."""

    name = "quarantine"
    output_mode = "update"
    has_state = True

    def __init__(self, spark: SparkSession, output: Place, road: Road):
        super().__init__(output)
        self.road = road
        self.quarantine = Quarantine(spark, self.folder)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        _, rejects_df = split_valid_invalid(to_detections(source_df), self.road)
        return deduplicate_by_arrival(
            rejects_df, REJECT_SCHEMA.names, REJECT_SCHEMA.names
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write_first_arrivals(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.quarantine.read()


class ArchiveJob(StreamingJob):
    """Archives the first valid event per ID by date, dropping duplicates regardless of lateness."""

    name = "archive"
    output_mode = "update"
    has_state = True

    def __init__(self, spark: SparkSession, output: Place, road: Road):
        super().__init__(output)
        self.road = road
        self.archive = BatchLog(spark, self.folder, ARCHIVED_EVENT_SCHEMA, "event_date")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        valid_df = valid_detections(to_detections(source_df), self.road)
        dated_df = valid_df.withColumn("event_date", utc_date("event_time"))
        return deduplicate_by_arrival(
            dated_df, READING_SCHEMA.names, ARCHIVED_EVENT_SCHEMA.names
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.archive.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.archive.read()
