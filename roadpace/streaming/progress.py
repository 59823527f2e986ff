"""Log of row counts, input rates and processing rates for each micro-batch."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from roadpace.schemas import LONG, PROGRESS_SCHEMA, struct
from roadpace.sources.location import Place
from roadpace.sources.tables import Table, cached

_PROGRESS_LOG_SCHEMA = struct(
    PROGRESS_SCHEMA, state_rows=LONG, rows_dropped_as_late=LONG
)


class ProgressLog:
    """Stores one metrics row per query and micro-batch. Logging a batch again overwrites its row.

    Stateless jobs are measured during the write. Metrics for stateful jobs are only available from
    Spark after the batch completes, so a placeholder row is written first and updated later.
    """

    def __init__(self, spark: SparkSession, place: Place):
        self.table = Table(spark, place, _PROGRESS_LOG_SCHEMA, "query_name", "batch_id")
        self._last_start: dict[str, float] = {}
        self._last_completed: dict[str, int] = {}

    def read(self) -> DataFrame:
        """Return the metrics for all logged micro-batches."""
        return self.table.read()

    @contextmanager
    def measuring(
        self, query_name: str, batch_id: int, batch_df: DataFrame
    ) -> Iterator[None]:
        """Log metrics for the enclosed batch write. A run's first batch has an input rate of 0."""
        start_time = time.time()
        with cached(batch_df):
            row_count = batch_df.count()
            yield
        interval_seconds = start_time - self._last_start.get(query_name, float("-inf"))
        metrics = {
            "num_input_rows": row_count,
            "input_rows_per_second": row_count / interval_seconds,
            "processed_rows_per_second": row_count / (time.time() - start_time),
        }
        self._write(
            [_build_progress_header(query_name, batch_id, start_time) | metrics]
        )
        self._last_start[query_name] = start_time

    def note(self, query_name: str, batch_id: int) -> None:
        """Log a placeholder row for a written micro-batch until ``record`` adds its metrics."""
        self._write([_build_progress_header(query_name, batch_id, time.time())])

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log Spark's metrics for the micro-batches the queries completed since the last call."""
        rows = [
            _parse_query_progress(query_name, progress)
            for query_name, query in queries.items()
            for progress in query.recentProgress
            # Idle queries also report progress, using the ID of a batch that has not run yet.
            if "addBatch" in progress.durationMs
            and progress.batchId > self._last_completed.get(query_name, -1)
        ]
        if rows:
            self._write(rows)
            self._last_completed.update(
                (row["query_name"], row["batch_id"]) for row in rows
            )

    def _write(self, rows: list[dict]) -> None:
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(_PROGRESS_LOG_SCHEMA))
        self.table.replace_partitions(
            self.table.spark.createDataFrame(arrow_table, _PROGRESS_LOG_SCHEMA)
        )


def _build_progress_header(
    query_name: str, batch_id: int, epoch_seconds: float
) -> dict:
    timestamp = datetime.fromtimestamp(epoch_seconds, UTC).isoformat(
        timespec="milliseconds"
    )
    return {
        "query_name": query_name,
        "batch_id": batch_id,
        "progress_time": timestamp.replace("+00:00", "Z"),
    }


def _parse_query_progress(query_name: str, progress: StreamingQueryProgress) -> dict:
    state_ops = progress.stateOperators
    return {
        "query_name": query_name,
        "batch_id": progress.batchId,
        "progress_time": progress.timestamp,
        "num_input_rows": progress.numInputRows,
        "input_rows_per_second": progress.inputRowsPerSecond,
        "processed_rows_per_second": progress.processedRowsPerSecond,
        "state_rows": sum(operator.numRowsTotal for operator in state_ops),
        "rows_dropped_as_late": sum(
            operator.numRowsDroppedByWatermark for operator in state_ops
        ),
    }
