"""Tests for streaming jobs with source lag, late data, restarts and write failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, regexp_replace

from roadpace.operators.records import flatten_records
from roadpace.plans import intake_sql, live, live_sql, registry_sql
from roadpace.plans.inputs import Inputs
from roadpace.schemas import FEED_MESSAGE
from roadpace.settings import StreamSettings
from roadpace.sources.feed import FolderFeed
from roadpace.sources.location import Location
from roadpace.sources.master_tables import MasterTables
from roadpace.streaming import intake, movement, runner, speeding
from roadpace.streaming.enforcement import LiveEnforcement, ViolationJob
from roadpace.streaming.landing import LandingTable
from roadpace.streaming.progress import ProgressLog
from roadpace.streaming.registrations import RegistrationJob
from roadpace.streaming.replay import split_by_range, replay
from roadpace.streaming.upserts import StoreUpsertJob
from tests.builders import at, average, make_envelope, frame, instant, messages
from tests.comparison import (
    assert_rows_between,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

SETTINGS = StreamSettings(first_retry_wait=timedelta(0))


def write_batches(job, *batches, first_id=0):
    for batch_id, batch_df in enumerate(batches, start=first_id):
        job.write(job.prepare(batch_df), batch_id)


def write_batches_with_retry(job, source_df, order_column):
    """Write four micro-batches, repeating the third to simulate a crash before its commit."""
    first, second, third, fourth = split_by_range(source_df, order_column, 4)
    write_batches(job, first, second, third)
    write_batches(job, third, fourth, first_id=2)


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between write and commit."""
    commits_dir = Path(job.folder.path, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_pairing_jobs_only_miss_results_from_late_events(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    bounds = {
        live.enforce_speed_stream: live_sql.ENFORCE_SPEED_STREAM_BOUNDS,
        live.enforce_speed_restart: live_sql.ENFORCE_SPEED_RESTART_BOUNDS,
        live.stream_passages: live_sql.STREAM_PASSAGES_BOUNDS,
        live.stream_unmatched_entries: live_sql.STREAM_UNMATCHED_ENTRIES_BOUNDS,
    }
    with ThreadPoolExecutor() as pool:
        results = pool.map(lambda query: query(spark, data_dir), bounds)
    for result_df, (lower_sql, upper_sql) in zip(results, bounds.values()):
        assert_rows_between(
            result_df,
            fetch_sql_rows(lower_sql, data_dir),
            fetch_sql_rows(upper_sql, data_dir),
        )


def test_exact_jobs_are_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    output_dir = str(tmp_path)
    job_args = (spark, output_dir, inputs.road)
    upsert_job = StoreUpsertJob(*job_args)
    upsert_job.store.restore(inputs.records())
    sql_by_job = {
        intake.LatencyJob(
            spark, output_dir, col("received_at")
        ): intake_sql.EVENT_LATENCY,
        upsert_job: live_sql.STREAM_STORE_UPSERTS,
        speeding.InstantViolationJob(*job_args): live_sql.STREAM_INSTANT_VIOLATIONS,
        speeding.IntervalStatsJob(*job_args): live_sql.STREAM_INTERVAL_STATS,
        speeding.SlidingTrendJob(*job_args): live_sql.STREAM_SLIDING_TREND,
        speeding.LeaderboardJob(
            *job_args, inputs.vehicles
        ): live_sql.STREAM_TOP_VIOLATORS,
        speeding.OffenderAlertJob(*job_args): live_sql.STREAM_OFFENDER_ALERTS,
        movement.JourneyJob(*job_args): live_sql.STREAM_JOURNEYS,
    }

    def run_and_verify(job):
        write_batches_with_retry(job, inputs.table("feed_messages"), "received_at")
        assert_matches_sql(job.read(), sql_by_job[job], awkward_dir)

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_and_verify, sql_by_job))


def test_pairing_job_writes_are_idempotent(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    output_dir = str(tmp_path)
    violation_job = ViolationJob(spark, output_dir, inputs.enforced_road, SETTINGS)
    passage_job = movement.PassageJob(spark, output_dir, inputs.road)
    unmatched_job = movement.UnmatchedEntryJob(spark, output_dir, inputs.road)
    feed_df = inputs.table("feed_messages")
    with ThreadPoolExecutor() as pool:
        jobs = (violation_job, passage_job, unmatched_job)
        list(
            pool.map(
                lambda job: write_batches_with_retry(job, feed_df, "received_at"), jobs
            )
        )
    unmatched_job.close()
    unmatched_job.close()
    for result_df, bounds in (
        (flatten_records(violation_job.read()), live_sql.ENFORCE_SPEED_RESTART_BOUNDS),
        (passage_job.read(), live_sql.STREAM_PASSAGES_BOUNDS),
        (unmatched_job.read(), live_sql.STREAM_UNMATCHED_ENTRIES_BOUNDS),
    ):
        assert_rows_between(
            result_df, *(fetch_sql_rows(sql, awkward_dir) for sql in bounds)
        )


def test_streaming_registration_upserts_match_batch_merge(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    master = MasterTables(spark, str(tmp_path / "master"))
    master.replace_vehicles(inputs.vehicles())
    job = RegistrationJob(spark, str(tmp_path), master)
    write_batches_with_retry(job, inputs.table("registration_updates"), "line_no")
    assert_matches_sql(job.read(), live_sql.STREAM_REGISTRATION_UPSERTS, awkward_dir)
    merge_sql = (
        f"SELECT * EXCLUDE (outcome) FROM ({registry_sql.MERGE_REGISTRATION_UPDATES})"
    )
    assert_matches_sql(master.vehicles(), merge_sql, awkward_dir)


def test_deduplication_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    sql_by_job = {
        intake.QuarantineJob(
            spark, str(tmp_path), inputs.road
        ): live_sql.QUARANTINE_INVALID_STREAM,
        intake.ArchiveJob(
            spark, str(tmp_path), inputs.road
        ): live_sql.STREAM_DISTINCT_EVENTS,
    }
    for stream_df in replay(
        inputs.table("feed_messages"), "received_at", f"{tmp_path}/inbox", 4
    ):
        runner.run_jobs(list(sql_by_job), stream_df)
    for job, sql in sql_by_job.items():
        delete_last_commit(job)
        runner.run_jobs([job], stream_df)
        assert_matches_sql(job.read(), sql, awkward_dir)


def test_archive_deduplicates_across_dates_without_reading_sink(spark, road, tmp_path):
    job = intake.ArchiveJob(spark, str(tmp_path), road)
    input_dir = str(tmp_path / "inbox")
    job.archive.table.read = None
    original_df = messages(spark, at("08:00:05"), ("P", 1, "08:00:00"))
    backdated_df = original_df.withColumn(
        "payload", regexp_replace("payload", "2024-", "2019-")
    )
    for batch_df in (original_df, original_df, backdated_df):
        batch_df.write.parquet(input_dir, mode="append")
        runner.run_jobs([job], spark.readStream.schema(FEED_MESSAGE).parquet(input_dir))
    assert collect_rows(spark.read.parquet(job.folder.path).select("event_time")) == [
        (at("08:00:00"),)
    ]


def get_pending_plates(job):
    return sorted(row.car_plate for row in job.waiting.last_saved()[0].collect())


def test_events_stay_in_state_until_lagging_camera_catches_up(spark, road, tmp_path):
    job = movement.PassageJob(spark, str(tmp_path), road)
    noon = at("12:00:00")
    write_batches(
        job, messages(spark, noon, ("P", 1, "08:00:00"), ("NEW1", 1, "12:00:00"))
    )
    assert get_pending_plates(job) == ["NEW1", "P"]

    catch_up_events = [
        ("P", 2, "08:00:30"),
        ("NEW2", 2, "12:00:00"),
        ("NEW3", 3, "12:00:00"),
    ]
    write_batches(job, messages(spark, noon, *catch_up_events), first_id=1)
    assert collect_rows(job.read().select("car_plate", "timestamp_end")) == [
        ("P", at("08:00:30"))
    ]
    assert get_pending_plates(job) == ["NEW1", "NEW2", "NEW3"]


def make_camera_message(spark, camera_id, *events):
    """Build one feed message for a camera, with ``received_at`` set to its last event time."""
    message = (
        1,
        f"topic-{camera_id}",
        events[-1][1],
        make_envelope(camera_id, *events),
    )
    return frame(spark, FEED_MESSAGE, [message])


@pytest.mark.parametrize(("prompt", "silent"), [(1, 2), (2, 1)])
def test_events_stay_in_state_during_long_camera_outage(
    spark, road, tmp_path, prompt, silent
):
    event_times = {1: at("07:59:50"), 2: at("08:00:10")}
    batches = [
        make_camera_message(
            spark,
            prompt,
            ("P", event_times[prompt], 50),
            ("LOST", event_times[prompt], 50),
        ),
        make_camera_message(spark, prompt, ("NOREAD", at("08:00:00", day=9), 50)),
        make_camera_message(spark, silent, ("NOREAD", at("07:30:00"), 50)),
        make_camera_message(spark, silent, ("P", event_times[silent], 50)),
        make_camera_message(spark, silent, ("NOREAD", at("08:00:00", day=20), 50)),
    ]
    job_args = (spark, str(tmp_path), road, SETTINGS)
    jobs = (
        ViolationJob(*job_args),
        movement.PassageJob(*job_args),
        movement.UnmatchedEntryJob(*job_args),
    )
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda job: write_batches(job, *batches), jobs))
    violation_job, passage_job, unmatched_job = jobs
    assert_same_rows(
        violation_job.store.entries(), [average("P", 1, event_times[1], 20)]
    )
    assert passage_job.read().count() == 1
    unmatched_job.close()
    assert_same_rows(
        unmatched_job.read().select("car_plate", "camera_id"),
        [("LOST", prompt), ("P", 2)],
    )


def test_rows_written_per_micro_batch_do_not_grow_with_history(spark, road, tmp_path):
    job, previous_files, rows_written = (
        ViolationJob(spark, str(tmp_path), road, SETTINGS),
        set(),
        [],
    )
    for batch_id in range(20):
        event_time = at("08:00:00") + timedelta(minutes=10 * batch_id)
        batch_df = make_camera_message(
            spark, 1, *(("NOREAD", event_time, 120 + speed) for speed in range(5))
        )
        write_batches(job, batch_df, first_id=batch_id)
        files = set(tmp_path.rglob("*.parquet"))
        rows_written.append(
            sum(pq.read_metadata(file).num_rows for file in files - previous_files)
        )
        previous_files = files
    # 5 violations + 5 carried-over events + 5 events buffered for idle camera 2 + 1 camera row.
    assert rows_written[1:] == [16] * 19
    assert [len(record.violations) for record in job.read().collect()] == [100]
    assert len(get_pending_plates(job)) == 100


def test_late_duplicate_on_another_topic_is_not_reported_as_unmatched(
    spark, road, tmp_path
):
    job = movement.UnmatchedEntryJob(spark, str(tmp_path), road)
    noon = at("12:00:00")
    trip = [("P", 1, "08:00:00"), ("P", 2, "08:01:00"), ("P", 3, "08:02:00")]
    later_events = [("NOREAD", camera_id, "12:00:00") for camera_id in (1, 2, 3)]
    misrouted_df = messages(spark, noon, trip[0]).withColumn("topic", lit("topic-3"))
    write_batches(job, messages(spark, noon, *trip, *later_events), misrouted_df)
    job.close()
    assert job.read().isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_live_enforcement_restarts_without_loss_or_duplicates(
    spark, road, tmp_path, file_format
):
    input_dir = str(tmp_path / "inbox")

    def restart():
        pipeline = LiveEnforcement(
            spark, Location(str(tmp_path), file_format), road, SETTINGS
        )
        pipeline.run(spark.readStream.schema(FEED_MESSAGE).parquet(input_dir))
        return pipeline

    first_batch = [("P", 1, "08:00:00", 120), ("", 1, "08:00:01")]
    messages(spark, at("08:00:05"), *first_batch).write.parquet(input_dir)
    restart()
    second_batch = [("P", 2, "08:00:30"), ("LATE", 1, "01:00:00", 130), *first_batch]
    messages(spark, at("08:00:35"), *second_batch).write.parquet(
        input_dir, mode="append"
    )
    restart()
    pipeline = restart()

    assert_same_rows(
        flatten_records(pipeline.violations.read()),
        [
            instant("P", 1, at("08:00:00"), 120),
            average("P", 1, at("08:00:00"), 30),
            instant("LATE", 1, at("01:00:00"), 130),
        ],
    )
    assert pipeline.quarantine.read().count() == 1
    assert pipeline.latency.read().count() == len(first_batch) + len(second_batch)
    assert_same_rows(
        pipeline.progress.read().select("query_name", "batch_id", "num_input_rows"),
        [
            (name, batch_id, len(events))
            for name in ("violations", "quarantine", "latency")
            for batch_id, events in enumerate((first_batch, second_batch))
        ],
    )


def test_progress_log_counts_all_input_messages(spark, sample_dir):
    batches = live.progress_log_stream(spark, sample_dir).orderBy("batch_id").collect()
    assert [batch.batch_id for batch in batches] == [0, 1]
    assert all(batch.processed_rows_per_second > 0 for batch in batches)
    feed_df = Inputs(spark, sample_dir).table("feed_messages")
    assert sum(batch.num_input_rows for batch in batches) == feed_df.count()


def test_progress_rows_survive_crash_before_polling(spark, road, tmp_path):
    jobs = intake.LatencyJob(spark, str(tmp_path)), intake.ArchiveJob(
        spark, str(tmp_path), road
    )
    progress = ProgressLog(spark, str(tmp_path / "progress"))
    feed_df = messages(spark, at("08:00:05"), ("P", 1, "08:00:00"))
    (stream_df,) = replay(feed_df, "received_at", str(tmp_path / "inbox"), stretches=1)
    for job in jobs:
        runner.start_job(job, stream_df, SETTINGS, progress).awaitTermination()
    progress_df = progress.read().select("query_name", "batch_id", "num_input_rows")
    assert_same_rows(progress_df, [("latency", 0, 1), ("archive", 0, None)])


def test_offender_alert_respects_topic_file_line_order(spark, road, tmp_path):
    lines = [
        make_envelope(1, ("P", at(f"08:0{minute}:00"), 150)) for minute in range(8)
    ]
    (tmp_path / "topics/topic=a").mkdir(parents=True)
    (tmp_path / "topics/topic=a/lines.txt").write_text("\n".join(lines))
    job = speeding.OffenderAlertJob(spark, str(tmp_path), road)
    runner.run_jobs([job], FolderFeed(f"{tmp_path}/topics").read_stream(spark))
    assert collect_rows(job.read().select("event_time")) == [(at("08:02:00"),)]


def test_landing_can_skip_backlog_of_subscribed_topics(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/topics", ("topic-1",))
    table = LandingTable(spark, Location(str(tmp_path), "orc", {"compression": "zlib"}))
    for plate in ("OLD", "NEW", "NEWER"):
        feed.publish(
            messages(
                spark, at("08:00:05"), (plate, 1, "08:00:00"), (plate, 2, "08:00:00")
            )
        )
        table.skip_backlog(feed.read_stream(spark))
        table.run(feed.read_stream(spark))
    assert_same_rows(
        table.read().select("car_plate", "camera_id"), [("NEW", 1), ("NEWER", 1)]
    )
    assert all(file.endswith(".zlib.orc") for file in table.read().inputFiles())


class FlakyLatencyJob(intake.LatencyJob):
    """Latency job that raises after writing its rows on the next ``failures`` attempts."""

    failures = 0

    def write(self, batch_df, batch_id):
        super().write(batch_df, batch_id)
        if self.failures:
            self.failures -= 1
            raise OSError("storage went away")


def test_write_is_attempted_three_times_with_backoff(spark, tmp_path, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(runner, "sleep", retry_delays.append)
    feed_df = messages(spark, at("08:00:05"), ("P", 1, "08:00:00"))
    (stream_df,) = replay(feed_df, "received_at", str(tmp_path / "inbox"), stretches=1)
    job = FlakyLatencyJob(spark, str(tmp_path), col("received_at"))

    job.failures = 5
    with pytest.raises(StreamingQueryException, match="storage went away"):
        runner.run_jobs([job], stream_df)
    assert (job.failures, retry_delays) == (2, [1, 2])
    assert not spark.streams.active

    runner.run_jobs([job], stream_df)
    assert collect_rows(job.read().select("latency_seconds")) == [(5,)]


def test_job_runs_with_processing_time_trigger(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = intake.LatencyJob(spark, str(tmp_path))
    progress = ProgressLog(spark, str(tmp_path / "progress"))
    stream_df = spark.readStream.schema(FEED_MESSAGE).parquet(str(input_dir))
    settings = StreamSettings(trigger_interval=timedelta(seconds=0.2))
    query = runner.start_job(job, stream_df, settings, progress)
    try:
        for plate in "PQ":
            query.processAllAvailable()
            progress.record({job.name: query})
            message_df = messages(spark, at("08:00:05"), (plate, 1, "08:00:00"))
            message_df.write.parquet(str(input_dir), mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    progress.record({job.name: query})
    assert job.read().count() == 2
    assert_same_rows(
        progress.read().select("batch_id", "num_input_rows"), [(0, 1), (1, 1)]
    )


def test_live_enforcement_runs_with_processing_time_trigger(spark, road, tmp_path):
    feed = FolderFeed(f"{tmp_path}/topics")
    feed.publish(messages(spark, at("08:00:05"), ("P", 1, "08:00:00", 120)))
    settings = StreamSettings(trigger_interval=timedelta(seconds=0.2))
    pipeline = LiveEnforcement(spark, str(tmp_path), road, settings)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(pipeline.run, feed.read_stream(spark))
        deadline = monotonic() + 120
        try:
            while (
                len(spark.streams.active) < 4
                and not future.done()
                and monotonic() < deadline
            ):
                sleep(0.1)
            feed.publish(messages(spark, at("08:00:35"), ("P", 2, "08:00:30")))
            for query in spark.streams.active * 2:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    expected = [
        instant("P", 1, at("08:00:00"), 120),
        average("P", 1, at("08:00:00"), 30),
    ]
    assert_same_rows(pipeline.violations.store.entries(), expected)
