"""Stream-stream joins and windowed aggregations in Spark's state store, bounded by a watermark.

These jobs maintain no tables besides their output, so they suit short trigger intervals. The
trade-off is that a query has a single watermark. It follows the slowest configured topic, so state
grows while any topic is idle. Events behind the watermark are dropped and counted in the progress
log.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, window, zeroifnull

from roadpace.functions.clock import MICROSECOND, MINUTE, to_micros, shift_time
from roadpace.operators.detection import instant_violations, match_passages
from roadpace.operators.envelopes import to_detections
from roadpace.operators.road import Road
from roadpace.operators.trends import speed_aggregates
from roadpace.operators.validation import valid_detections
from roadpace.schemas import INTERVAL_STATS_SCHEMA, PASSAGE_SCHEMA, READING_SCHEMA
from roadpace.sources.location import Place
from roadpace.sources.tables import Table
from roadpace.streaming.runner import StreamingJob
from roadpace.streaming.sinks import BatchLog


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _get_valid_events(source: DataFrame, road: Road) -> DataFrame:
    """Return valid events, reusing the ``invalid_reason`` column if present.

    Transformations before the watermark run once per topic, so validate events upstream when there
    are many topics.
    """
    if "invalid_reason" in source.columns:
        return source.filter(col("invalid_reason").isNull()).drop("invalid_reason")
    return valid_detections(to_detections(source), road)


def apply_topic_watermarks(
    events: DataFrame, lateness: timedelta, topics: Sequence[str]
) -> DataFrame:
    """Apply a separate watermark to each of the given topics and union the streams.

    An event can only be dropped if it is late on its own topic, regardless of clock skew between
    cameras. After a restart, the watermark does not advance until every topic has new events.
    """
    if not topics:
        raise ValueError("a watermarked job needs its topics to be named")
    topic_streams = (
        events.filter(col("topic") == topic) for topic in dict.fromkeys(topics)
    )
    watermarked_streams = (
        stream.withWatermark("event_time", _format_interval(lateness))
        for stream in topic_streams
    )
    return reduce(DataFrame.union, watermarked_streams)


class WatermarkedPassageJob(StreamingJob):
    """Matches passages on all segments with a single stream-stream join."""

    name = "watermarked_passages"
    has_state = True

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        lateness: timedelta,
        topics: Sequence[str],
    ):
        super().__init__(output)
        self.road = road
        self.lateness = lateness
        self.topics = topics
        self.passages = BatchLog(spark, self.folder, PASSAGE_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        watermarked_df = apply_topic_watermarks(
            _get_valid_events(source, self.road), self.lateness, self.topics
        )
        # Spark needs a constant time bound to evict join state.
        max_window_seconds = self.road.segments.agg(
            zeroifnull(ceil(F.max("window_seconds")))
        ).first()[0]
        start = col("timestamp_start")
        end = col("timestamp_end")
        in_join_window = (end >= start) & (
            end <= start + lit(timedelta(seconds=max_window_seconds))
        )
        return match_passages(watermarked_df, self.road).filter(in_join_window)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.passages.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self.passages.read()


class WatermarkedIntervalStatsJob(StreamingJob):
    """Aggregates counts and speeds of distinct instantaneous violations per event-time bucket."""

    name = "watermarked_interval_stats"
    output_mode = "complete"
    has_state = True

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        lateness: timedelta,
        topics: Sequence[str],
        interval: timedelta = 10 * MINUTE,
    ):
        super().__init__(output)
        self.road = road
        self.lateness = lateness
        self.topics = topics
        self.interval = interval
        self.buckets = Table(spark, self.folder / "buckets", INTERVAL_STATS_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        valid_df = _get_valid_events(source, self.road)
        # Spark windows are [start, end). Shifting times back a microsecond makes them (start, end].
        shifted_df = valid_df.withColumn(
            "event_time", shift_time("event_time", -MICROSECOND)
        )
        return (
            instant_violations(
                apply_topic_watermarks(shifted_df, self.lateness, self.topics),
                self.road,
            )
            .dropDuplicates(READING_SCHEMA.names)
            .groupBy(window("event_time", _format_interval(self.interval)))
            .agg(*speed_aggregates())
            .withColumn("bucket_end", col("window.end"))
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.buckets.replace(batch)

    def read(self) -> DataFrame:
        return self.buckets.read()
