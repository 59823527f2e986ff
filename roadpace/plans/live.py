"""Queries that run streaming jobs on a replay of the archived feed and return their output tables."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpace.functions.clock import DAY
from roadpace.operators.validation import tag_invalid
from roadpace.plans.inputs import Inputs
from roadpace.schemas import DETECTION_SCHEMA
from roadpace.settings import StreamSettings
from roadpace.sources.feed import FolderFeed
from roadpace.sources.location import Location
from roadpace.sources.master_tables import MasterTables
from roadpace.sources.scratch import ScratchSpace, materialize, new_scratch_path
from roadpace.streaming import intake, movement, speeding, watermarked
from roadpace.streaming.enforcement import LiveEnforcement
from roadpace.streaming.landing import LandingTable
from roadpace.streaming.progress import ProgressLog
from roadpace.streaming.registrations import RegistrationJob
from roadpace.streaming.replay import replay, republish
from roadpace.streaming.runner import StreamingJob, run_jobs
from roadpace.streaming.upserts import StoreUpsertJob

# Replay an archive of any size in this many equal time intervals, restarting between them.
REPLAY_STRETCHES = 2


def _replay_feed(inputs: Inputs) -> Iterator[DataFrame]:
    source_dir = new_scratch_path(inputs.spark, "feed")
    return replay(
        inputs.table("feed_messages"), "received_at", source_dir, REPLAY_STRETCHES
    )


def _run_on_feed(
    job: StreamingJob, inputs: Inputs, progress: ProgressLog | None = None
) -> DataFrame:
    for messages in _replay_feed(inputs):
        run_jobs([job], messages, progress=progress)
    return job.read()


def enforce_speed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline on a copy of the violation store and return its entries."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "live")
    pipeline = LiveEnforcement(
        spark, output_dir, inputs.enforced_road, clock=col("received_at")
    )
    pipeline.violations.store.restore(inputs.records())
    for messages in _replay_feed(inputs):
        pipeline.run(messages)
    return pipeline.violations.store.entries()


def enforce_speed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the streaming pipeline halfway through the feed and return the stored violations."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "live")
    for messages in _replay_feed(inputs):
        pipeline = LiveEnforcement(
            spark, output_dir, inputs.enforced_road, clock=col("received_at")
        )
        pipeline.run(messages)
    return pipeline.violations.store.entries()


def quarantine_invalid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed events with their rejection reason, deduplicated by event ID."""
    inputs = Inputs(spark, data_dir)
    return _run_on_feed(
        intake.QuarantineJob(spark, new_scratch_path(spark, "live"), inputs.road),
        inputs,
    )


def latency_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each event's latency from send time to message arrival, in seconds."""
    job = intake.LatencyJob(spark, new_scratch_path(spark, "live"), col("received_at"))
    return _run_on_feed(job, Inputs(spark, data_dir))


def progress_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the time, input row count and rates of each micro-batch of the latency job."""
    output_dir = new_scratch_path(spark, "live")
    progress = ProgressLog(spark, f"{output_dir}/progress")
    _run_on_feed(
        intake.LatencyJob(spark, output_dir), Inputs(spark, data_dir), progress
    )
    return progress.read()


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid events, deduplicating by event ID and keeping the first arrival."""
    inputs = Inputs(spark, data_dir)
    return _run_on_feed(
        intake.ArchiveJob(spark, new_scratch_path(spark, "live"), inputs.road), inputs
    )


def stream_instant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated instantaneous violations with their first arrival time."""
    inputs = Inputs(spark, data_dir)
    job = speeding.InstantViolationJob(
        spark, new_scratch_path(spark, "live"), inputs.road
    )
    return _run_on_feed(job, inputs)


def stream_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instantaneous violation counts and speed statistics per ten-minute window."""
    inputs = Inputs(spark, data_dir)
    job = speeding.IntervalStatsJob(spark, new_scratch_path(spark, "live"), inputs.road)
    return _run_on_feed(job, inputs)


def stream_sliding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instantaneous violations per camera in four-hour windows with a ten-minute slide."""
    inputs = Inputs(spark, data_dir)
    job = speeding.SlidingTrendJob(spark, new_scratch_path(spark, "live"), inputs.road)
    return _run_on_feed(job, inputs)


def stream_top_violators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten owners per date by instantaneous violation count."""
    inputs = Inputs(spark, data_dir)
    vehicles = materialize(inputs.vehicles(), "vehicles")
    job = speeding.LeaderboardJob(
        spark, new_scratch_path(spark, "live"), inputs.road, lambda: vehicles
    )
    return _run_on_feed(job, inputs)


def stream_offender_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per plate and date, triggered by the third instantaneous violation."""
    inputs = Inputs(spark, data_dir)
    job = speeding.OffenderAlertJob(spark, new_scratch_path(spark, "live"), inputs.road)
    return _run_on_feed(job, inputs)


def stream_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed event pairs for the same plate at adjacent cameras within the travel window."""
    inputs = Inputs(spark, data_dir)
    return _run_on_feed(
        movement.PassageJob(spark, new_scratch_path(spark, "live"), inputs.road), inputs
    )


def stream_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's journeys, including those still open at the end of the feed."""
    inputs = Inputs(spark, data_dir)
    return _run_on_feed(
        movement.JourneyJob(spark, new_scratch_path(spark, "live"), inputs.road), inputs
    )


def stream_unmatched_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings with no matching plate at the next camera within ten minutes."""
    inputs = Inputs(spark, data_dir)
    job = movement.UnmatchedEntryJob(
        spark, new_scratch_path(spark, "live"), inputs.road
    )
    _run_on_feed(job, inputs)
    job.close()
    return job.read()


def _run_watermarked(
    kind: type[StreamingJob], inputs: Inputs, lateness: timedelta
) -> DataFrame:
    spark = inputs.spark
    with ScratchSpace(spark) as scratch:
        events = scratch.materialize(
            tag_invalid(inputs.feed_events(), inputs.road), "detections"
        )
        # Each camera has its own topic. The job needs a topic to wait on even if the feed is empty.
        topics = [row.topic for row in events.select("topic").distinct().collect()] or [
            ""
        ]
        job = kind(
            spark, new_scratch_path(spark, "live"), inputs.road, lateness, topics
        )
        for stream in replay(
            events, "received_at", new_scratch_path(spark, "feed"), REPLAY_STRETCHES
        ):
            run_jobs([job], stream)
    return job.read()


def watermarked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages using a stream-stream join with a five-minute watermark per topic."""
    job_cls = watermarked.WatermarkedPassageJob
    return _run_watermarked(job_cls, Inputs(spark, data_dir), StreamSettings().lateness)


def watermarked_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statistics in ten-minute windows with a one-day watermark per topic."""
    return _run_watermarked(
        watermarked.WatermarkedIntervalStatsJob, Inputs(spark, data_dir), DAY
    )


def land_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed to topic directories and stream the events into an ORC table in two runs."""
    archive = Inputs(spark, data_dir).table("feed_messages")
    table = LandingTable(spark, Location(new_scratch_path(spark, "live"), "orc"))
    for messages in republish(
        archive, FolderFeed(new_scratch_path(spark, "topics")), REPLAY_STRETCHES
    ):
        table.run(messages)
    message_no = col("message_id").alias("message_no")
    return table.read().select("topic", message_no, "event_no", *DETECTION_SCHEMA.names)


def stream_store_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert instantaneous violations into a copy of the store and return the changes per message."""
    inputs = Inputs(spark, data_dir)
    job = StoreUpsertJob(spark, new_scratch_path(spark, "live"), inputs.road)
    job.store.restore(inputs.records())
    return _run_on_feed(job, inputs)


def stream_registration_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registration updates into the vehicle table and return each row's upsert outcome."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "live")
    master_tables = MasterTables(spark, f"{output_dir}/master")
    master_tables.replace_vehicles(inputs.vehicles())
    job = RegistrationJob(spark, output_dir, master_tables)
    updates = inputs.table("registration_updates")
    for stream in replay(updates, "line_no", f"{output_dir}/inbox", REPLAY_STRETCHES):
        run_jobs([job], stream)
    return job.read()
