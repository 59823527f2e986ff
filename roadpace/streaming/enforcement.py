"""Streaming speed enforcement pipeline, from the event feed to the violation store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from roadpace.operators.detection import (
    detect_average_speed_violations,
    instant_violations,
    normalize_average,
    normalize_instant,
)
from roadpace.operators.envelopes import to_detections
from roadpace.operators.road import Road
from roadpace.operators.validation import valid_detections
from roadpace.schemas import READING_SCHEMA, SIGHTING_SCHEMA
from roadpace.settings import StreamSettings
from roadpace.sources.location import Location, Place
from roadpace.sources.violation_store import ViolationStore
from roadpace.streaming.intake import LatencyJob, QuarantineJob
from roadpace.streaming.landing import LandingTable
from roadpace.streaming.progress import ProgressLog
from roadpace.streaming.runner import StreamingJob, run_jobs
from roadpace.streaming.waiting import PendingEventBuffer, filter_new_pairs


class ViolationJob(StreamingJob):
    """Detects instantaneous and average-speed violations and upserts them into the daily records.

    Instantaneous violations are stored regardless of lateness. An average-speed violation can
    only be missed if one of its events exceeds the configured allowed lateness.
    """

    name = "violations"

    def __init__(
        self, spark: SparkSession, output: Place, road: Road, settings: StreamSettings
    ):
        super().__init__(output)
        self.road = road
        self.store = ViolationStore(spark, self.folder)
        self.waiting = PendingEventBuffer(
            spark, self.folder / "waiting", READING_SCHEMA, road, settings
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return valid_detections(to_detections(source_df), self.road)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.waiting.pairing(batch_df, batch_id) as events_df:
            instant_df = instant_violations(events_df.filter("is_new"), self.road)
            sightings_df = events_df.groupBy(*SIGHTING_SCHEMA.names).agg(
                bool_or("is_new").alias("is_new")
            )
            average_df = filter_new_pairs(
                detect_average_speed_violations(sightings_df, self.road)
            )
            self.store.merge(
                normalize_instant(instant_df)
                .distinct()
                .unionByName(normalize_average(average_df))
            )

    def read(self) -> DataFrame:
        return self.store.records()


class LiveEnforcement:
    """Pipeline writing the ``violations``, ``quarantine``, ``latency`` and ``progress`` tables.

    The feed is decoded once into ``detections``. The first three tables each stream from it with a
    separate query and checkpoint, so a slow store does not delay the logs used to diagnose it.
    Latency is measured up to ``clock``, which defaults to the decode time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        settings: StreamSettings = StreamSettings(),
        clock: Column | None = None,
    ):
        self.settings = settings
        self.detections = LandingTable(spark, output)
        self.violations = ViolationJob(spark, output, road, settings)
        self.quarantine = QuarantineJob(spark, output, road)
        self.latency = LatencyJob(
            spark, output, col("landed_at") if clock is None else clock
        )
        self.progress = ProgressLog(spark, Location.of(output) / "progress")

    def run(self, messages_df: DataFrame) -> None:
        """Process a stream of feed messages, resuming from the last checkpoint."""
        jobs = [self.violations, self.quarantine, self.latency]
        landing_query = None
        if self.settings.trigger_interval is None:
            self.detections.run(messages_df, self.settings)
        else:
            landing_query = self.detections.start(messages_df, self.settings)
        run_jobs(
            jobs,
            self.detections.read_stream(),
            self.settings,
            self.progress,
            landing_query,
        )
