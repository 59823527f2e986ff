"""Run streaming jobs and retry failed writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from time import sleep
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpace.session import session_setting
from roadpace.settings import StreamSettings
from roadpace.sources.location import Location, Place
from roadpace.streaming.progress import ProgressLog

# Spark retains progress for a query's last 100 micro-batches, so this poll interval misses none.
_POLL_SECONDS = 1
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_log = logging.getLogger(__name__)


class StreamingJob(ABC):
    """Base class for a streaming query that maintains tables under ``<output>/<name>``.

    The checkpoint is stored in the same directory, so the tables and their source offsets are
    always moved or deleted together.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    # Whether ``prepare`` uses Spark's state store.
    has_state: ClassVar[bool] = False

    def __init__(self, output: Place):
        self.folder = Location.of(output) / self.name

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that can run on a streaming DataFrame."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. Must be idempotent, even after a failed attempt."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""


def retry(write_fn: Callable[[], None], settings: StreamSettings) -> None:
    """Run a write, retrying with exponential backoff. Raise if the final attempt fails."""
    for attempt in range(settings.write_attempts - 1):
        try:
            return write_fn()
        except Exception:
            backoff_seconds = settings.first_retry_wait.total_seconds() * 2**attempt
            _log.exception("a write failed; trying again in %g s", backoff_seconds)
            sleep(backoff_seconds)
    return write_fn()


def start_query(
    writer: DataStreamWriter, output_dir: Location, settings: StreamSettings
) -> StreamingQuery:
    """Start a query checkpointed under ``output_dir``, resuming from any existing checkpoint."""
    if settings.trigger_interval is None:
        trigger = {"availableNow": True}
    else:
        trigger = {
            "processingTime": f"{settings.trigger_interval.total_seconds()} seconds"
        }
    checkpoint = (output_dir / "_checkpoint").path
    return writer.trigger(**trigger).start(
        queryName=output_dir.path, checkpointLocation=checkpoint
    )


def start_job(
    job: StreamingJob,
    source: DataFrame,
    settings: StreamSettings,
    progress: ProgressLog | None = None,
) -> StreamingQuery:
    """Start a job on a stream, resuming from its checkpoint if it has one.

    Each micro-batch is logged before it is committed, so a crash loses no progress log rows.
    """
    # Stateless jobs can defer ``prepare`` to foreachBatch, so the progress log can count input rows.
    measure_input = progress is not None and not job.has_state

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if measure_input:
            with progress.measuring(job.name, batch_id, batch):
                job.write(job.prepare(batch), batch_id)
        else:
            job.write(batch, batch_id)
            if progress:
                progress.note(job.name, batch_id)

    stream = source if measure_input else job.prepare(source)
    writer = stream.writeStream.outputMode(job.output_mode).foreachBatch(
        lambda batch, batch_id: retry(lambda: write_batch(batch, batch_id), settings)
    )
    with ExitStack() as stack:
        if job.has_state:
            # RocksDB keeps state on disk, so it is not limited by heap size. The number of state
            # partitions cannot change later, and each writes files in every micro-batch, so one per
            # core is enough.
            spark = source.sparkSession
            state_settings = {
                "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                ),
            }
            for name, value in state_settings.items():
                stack.enter_context(session_setting(spark, name, value))
        return start_query(writer, job.folder, settings)


def run_jobs(
    jobs: Sequence[StreamingJob],
    source: DataFrame,
    settings: StreamSettings = StreamSettings(),
    progress: ProgressLog | None = None,
    upstream: StreamingQuery | None = None,
) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise.

    Args:
        upstream: A running query that writes to the source. Monitored and stopped with the jobs.
    """
    queries = [upstream] if upstream else []
    stateful_queries: dict[str, StreamingQuery] = {}

    def log_progress() -> None:
        if progress:
            retry(lambda: progress.record(stateful_queries), settings)

    try:
        for job in jobs:
            queries.append(start_job(job, source, settings, progress))
            if job.has_state:
                stateful_queries[job.name] = queries[-1]
        # Poll every query without short-circuiting, since awaitTermination is what raises failures.
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            log_progress()
    finally:
        for query in queries:
            query.stop()
        log_progress()
