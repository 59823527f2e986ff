"""Tests for watermarked streaming jobs that use Spark's state store."""

from pyspark.sql.functions import desc

from roadpace.functions.clock import DAY, MINUTE
from roadpace.plans import live, live_sql
from roadpace.plans.inputs import Inputs
from roadpace.schemas import FEED_MESSAGE
from roadpace.streaming.progress import ProgressLog
from roadpace.streaming.runner import run_jobs
from roadpace.streaming.watermarked import WatermarkedPassageJob
from tests.builders import THREE_CAMERAS, at, make_envelope, messages, write_tables
from tests.comparison import (
    assert_rows_between,
    assert_matches_sql,
    collect_rows,
    fetch_sql_rows,
)


def test_drops_no_events_within_allowed_lateness(spark, sample_dir):
    _, all_passages_sql = live_sql.STREAM_PASSAGES_BOUNDS
    passages_df = live._run_watermarked(
        WatermarkedPassageJob, Inputs(spark, sample_dir), DAY
    )
    assert_matches_sql(passages_df, all_passages_sql, sample_dir)
    interval_stats_df = live.watermarked_interval_stats(spark, sample_dir)
    assert_matches_sql(interval_stats_df, live_sql.STREAM_INTERVAL_STATS, sample_dir)


def test_five_minute_watermark_drops_only_passages_from_late_events(spark, awkward_dir):
    bounds = (
        fetch_sql_rows(sql, awkward_dir) for sql in live_sql.STREAM_PASSAGES_BOUNDS
    )
    assert_rows_between(live.watermarked_passages(spark, awkward_dir), *bounds)


def test_camera_clock_skew_does_not_drop_events_from_other_cameras(spark, tmp_path):
    feed = [
        (
            1,
            "topic-3",
            at("07:00:00"),
            make_envelope(3, ("FAST", at("07:00:00", day=5), 150)),
        ),
        (2, "topic-1", at("08:00:05"), make_envelope(1, ("P", at("08:00:00"), 150))),
        (3, "topic-2", at("08:00:35"), make_envelope(2, ("P", at("08:00:30"), 150))),
    ]
    data_dir = write_tables(tmp_path, cameras=THREE_CAMERAS, feed_messages=feed)
    assert live.watermarked_passages(spark, data_dir).count() == 1
    assert live.watermarked_interval_stats(spark, data_dir).count() == 3


def test_per_topic_watermark_waits_for_lagging_topic_and_bounds_state(
    spark, road, tmp_path
):
    topics = ["topic-1", "topic-2"]
    job = WatermarkedPassageJob(spark, str(tmp_path), road, 5 * MINUTE, topics)
    progress = ProgressLog(spark, str(tmp_path / "progress"))
    input_dir = str(tmp_path / "inbox")
    morning_events = [(f"P{i}", 1, "08:00:00") for i in range(20)]
    for batch in (
        [*morning_events, ("NOON", 1, "12:00:00")],
        [("P0", 2, "08:00:30"), ("NOON", 2, "12:30:00"), ("NEXT", 1, "12:30:00")],
        [("P1", 2, "08:00:30")],
    ):
        messages(spark, at("12:00:00"), *batch).write.parquet(input_dir, mode="append")
        run_jobs(
            [job],
            spark.readStream.schema(FEED_MESSAGE).parquet(input_dir),
            progress=progress,
        )

    assert collect_rows(job.read().select("car_plate")) == [("P0",)]
    latest_progress = progress.read().orderBy(desc("batch_id")).first()
    assert latest_progress.rows_dropped_as_late > 0
    assert 0 < latest_progress.state_rows < len(morning_events)
